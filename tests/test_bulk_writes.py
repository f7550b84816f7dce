"""Tests that large tables are written without an extra shuffle. All clients and amounts are synthetic."""

from dataclasses import replace
from unittest import mock

import pytest

from tests.building import get_physical_plan, values, write_input_tables
from tidebook.plans.catalog import Catalog
from tidebook.silver.wealth import PROFILE_HISTORY_JOB, WEALTH_FACT_JOB
from tidebook.sources.store import Draft


@pytest.fixture(autouse=True)
def all_tables_are_large(monkeypatch) -> None:
    monkeypatch.setattr("tidebook.sources.store.MAX_GATHERED_ROWS", 0)


@pytest.mark.parametrize(
    "job", [WEALTH_FACT_JOB, PROFILE_HISTORY_JOB], ids=lambda job: job.table.name
)
def test_daily_tables_shuffle_each_input_once(
    spark, store, tmp_path, no_broadcast, job
):
    snapshots = [
        {"client_id": 1, "snap_date": snap_date, "adviser_code": "7"}
        for snap_date in ("2025-01-31", "2025-02-28")
    ]
    catalog = Catalog(
        spark, write_input_tables(tmp_path / "landed", client_snapshots=snapshots)
    )
    with mock.patch.object(
        Draft, "_write", autospec=True, side_effect=Draft._write
    ) as write_spy:
        with store.publishing() as draft:
            replace(job, monthly=True, reports=()).stage(catalog, draft)
    _, _, written_df, *_, should_repartition = write_spy.call_args.args
    assert should_repartition is False and get_physical_plan(written_df).count(
        "Exchange"
    ) == len(job.table.inputs)
    assert store.partitions(job.table.name) == ["202501", "202502"]
