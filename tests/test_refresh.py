"""Test refreshes and merges of stored tables, including restarts, failures and idempotency."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.building import crashing_on, make_df, values, write_input_tables
from tidebook.gold.net_flow_merge import (
    ADVISER_MERGE,
    CLIENT_MERGE,
    MergeRun,
    merge_net_flow,
    net_flow_client_merge,
)
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.run_log import RUN_LOG
from tidebook.quality.staleness import check_live_staleness
from tidebook.reports.satisfaction import survey_response_report
from tidebook.silver.clients import client_dim
from tidebook.silver.returns import RETURN_HISTORY, overwrite_returns_months
from tidebook.silver.surveys import survey_fact
from tidebook.sources.landed import MONTHLY_RETURNS, PEOPLE
from tidebook.sources.store import Store

FLOWS_SCHEMA = "as_of date, adviser_code string, inflow int"
SMALL_MERGE = replace(ADVISER_MERGE, compare=("inflow",), hashed=("as_of", "inflow"))


def test_catalog_override_rebuilds_only_dependent_tables(spark, tmp_path):
    ids_table = Table("ids", lambda people: people.select("crm_id"), (PEOPLE,))
    constant_table = Table("one", lambda: spark.range(1), ())
    catalog = Catalog(spark, write_input_tables(tmp_path, people=[("P1",)]))
    _, constant_df = catalog.get_all(ids_table, constant_table)
    overridden_catalog = catalog.with_rows(PEOPLE, make_df(spark, PEOPLE, [("P2",)]))
    assert (values(catalog[ids_table]), values(overridden_catalog[ids_table])) == (
        ["P1"],
        ["P2"],
    )
    assert overridden_catalog[constant_table] is constant_df


def test_rebuild_publishes_load_report(spark, store, tmp_path):
    client_dim(
        spark,
        write_input_tables(
            tmp_path, client_snapshots=[(1, "2024-01-01", "7", None, "f")]
        ),
        store.root,
    )
    assert values(Store(spark, store.root).read("client_mix")) == [
        ("Não definido", "F", 1)
    ]


def test_merge_is_window_scoped_atomic_and_idempotent(spark, store):
    initial_rows = [
        ("2025-01-31", "a", 1),
        ("2025-02-10", "a", 1),
        ("2025-02-28", "a", 1),
        ("2025-03-31", "a", 1),
    ]
    SMALL_MERGE.merge(
        store,
        make_df(spark, FLOWS_SCHEMA, initial_rows),
        MergeRun(date(2025, 4, 1), "FULL"),
    )
    january_dirs = store.folders(SMALL_MERGE.name, ["202501"])
    source_df = make_df(
        spark,
        FLOWS_SCHEMA,
        [
            ("2025-01-31", "a", 2),
            ("2025-02-28", "a", 2),
            ("2025-04-30", "a", 2),
            ("2025-05-01", "a", 2),
        ],
    )
    run = MergeRun(date(2025, 5, 1), start=date(2025, 2, 15))

    with crashing_on(RUN_LOG):
        SMALL_MERGE.merge(store, source_df, run)
    assert (
        values(store.read(SMALL_MERGE.name), "as_of", "adviser_code", "inflow")
        == initial_rows
    )

    actions = [
        action
        for _, action in values(
            SMALL_MERGE.merge(store, source_df, run), "as_of", "action"
        )
    ]
    assert actions == ["keep", "keep", "update", "delete", "insert"]
    assert store.folders(SMALL_MERGE.name, ["202501"]) == january_dirs
    merged_rows = values(store.read(SMALL_MERGE.name))
    assert values(SMALL_MERGE.merge(store, source_df, run), "action") == ["keep"] * 4
    assert values(store.read(SMALL_MERGE.name)) == merged_rows


def test_replay_is_repeatable_and_does_not_modify_live_table(spark, store, tmp_path):
    on_time_row = (1, "2025-01-10", "7", "ted", 1, 5, "2025-01-11")
    late_row = (1, "2025-01-09", "7", "ted", 1, 2, "2025-04-01")
    data_dir = write_input_tables(
        tmp_path,
        flow_ledger=[
            on_time_row,
            late_row,
            (1, "2025-05-10", "7", "ted", 1, 1, "2025-05-11"),
        ],
    )
    merge_net_flow(CLIENT_MERGE, store, data_dir, MergeRun(date(2025, 7, 1), "FULL"))
    for _ in range(2):
        assert values(
            net_flow_client_merge(spark, data_dir, store.root), "action", "inflow"
        ) == [("insert", 1), ("keep", 5)]
    assert values(Store(spark, store.root).read(CLIENT_MERGE.name), "inflow") == [1, 7]


def test_staleness_check_flags_changed_months_outside_merge_window(
    spark, store, tmp_path
):
    january_row = (1, "2025-01-10", "7", "ted", 1, 5)
    may_row = (1, "2025-05-10", "7", "ted", 1, 1)
    initial_dir = write_input_tables(tmp_path / "early", flow_ledger=[january_row])
    merge_net_flow(CLIENT_MERGE, store, initial_dir, MergeRun(date(2025, 2, 1), "FULL"))
    updated_dir = write_input_tables(
        tmp_path / "later",
        flow_ledger=[january_row, january_row, (2, *january_row[1:]), may_row],
    )
    merge_net_flow(
        CLIENT_MERGE,
        store,
        updated_dir,
        MergeRun(date(2025, 6, 1), start=date(2025, 5, 1)),
    )
    assert values(store.read(CLIENT_MERGE.name), "as_of", "first_flow")[1] == (
        "2025-05-10",
        "2025-01-10",
    )
    assert values(check_live_staleness(CLIENT_MERGE, store, updated_dir)) == [
        (202501, 1, 2, 1, 2, 5, 15, 1, 0, 1, 1, True),
        (202505, 1, 1, 1, 1, 1, 1, 0, 0, 0, 0, False),
    ]


@pytest.mark.parametrize("options", [{"mode": "PARTIAL"}, {"start": date(2026, 1, 1)}])
def test_merge_run_rejects_unknown_mode_or_empty_window(options):
    with pytest.raises(ValueError):
        MergeRun(date(2025, 5, 1), **options)


def test_reloading_returns_overwrites_whole_months_and_logs_row_counts(spark, store):
    def make_returns_df(*client_months):
        return make_df(
            spark,
            MONTHLY_RETURNS,
            [
                (client_id, "2025-05-01", 2025, month, 1, "2025-05-02")
                for client_id, month in client_months
            ],
        )

    overwrite_returns_months(store, make_returns_df((1, 1), (1, 2), (2, 2)))
    for _ in range(2):
        overwrite_returns_months(store, make_returns_df((1, 2)))
        assert values(store.read(RETURN_HISTORY), "client_id", "yyyymm") == [
            (1, 202501),
            (1, 202502),
        ]
    assert values(store.read(RUN_LOG), "counts.preserved", "counts.replaced") == [
        (0, 0),
        (1, 1),
        (1, 2),
    ]


def test_report_reads_stored_table_when_store_is_provided(spark, store, tmp_path):
    send_record = {"survey_id": "s", "side": "send", "adviser_code": "7"}
    survey_fact(
        spark,
        write_input_tables(tmp_path / "full", survey_records=[send_record]),
        store.root,
    )
    purged_dir = write_input_tables(tmp_path / "purged")
    assert values(
        survey_response_report(spark, purged_dir, store.root), "adviser_code", "surveys"
    ) == [("7", 1)]
    assert survey_response_report(spark, purged_dir).isEmpty()
