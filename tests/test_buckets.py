"""Tests that bucketed client tables join without a shuffle and refresh incrementally by month or by load."""

import re

from pyspark.sql import functions as F

from tests.building import make_df, get_physical_plan, values, write_input_tables
from tidebook.gold.client_360 import build_client_360
from tidebook.gold.client_mart import CLIENT_MART, open_client_mart
from tidebook.plans.catalog import Catalog, partition_column_note
from tidebook.plans.inputs import catalog_from_store
from tidebook.silver.colocated_flows import WEALTH_SERIES, value_transfers_bucketed
from tidebook.sources.buckets import create_bucket_join_session
from tidebook.sources.landed import CLIENT_SNAPSHOTS

TRANSFER_OUT_ROW = (1, "transferencia", "2025-07-20", None, "7", None, "concluido")


def make_snapshot(snap_date: str, net_wealth: int, adviser_code: str = "7") -> dict:
    return {
        "client_id": 1,
        "snap_date": snap_date,
        "adviser_code": adviser_code,
        "net_wealth": net_wealth,
    }


def test_client_360_does_not_shuffle_client_tables(
    spark, store, tiny_data, no_broadcast
):
    mart = open_client_mart(store, Catalog(spark, tiny_data), buckets=3)
    benchmark_df = make_df(spark, "yyyymm int, r_12m double", [(202501, 0.1)])
    plan = get_physical_plan(
        build_client_360(**mart, benchmark=benchmark_df, colocated=True)
    )
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"yyyymm"}
    assert (
        "Bucketed: true" in plan
        and "Bucketed: false" not in plan
        and "SortMergeJoin" in plan
    )
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_only_overwritten_partitions_are_rebucketed(spark, store):
    bucketed_table = CLIENT_MART["returns"]
    catalog = Catalog(spark, "unused")

    def publish_returns(rows: list[tuple], replaced_partitions: list[str]) -> None:
        returns_df = make_df(
            spark, "client_id bigint, yyyymm int, r_month double, r_12m double", rows
        )
        with store.publishing() as draft:
            draft.append(
                bucketed_table.source.name,
                returns_df,
                F.col("yyyymm"),
                replaced_partitions,
            )
            draft.note(partition_column_note(bucketed_table.source.name), "yyyymm")

    publish_returns([(1, 202501, 0.1), (1, 202502, 0.2), (2, 202503, 0.3)], [])
    assert [bucketed_table.update(store, catalog, 2) for _ in range(2)] == [
        ["202501", "202502", "202503"],
        [],
    ]
    publish_returns([(1, 202502, 0.5)], ["202502", "202503"])
    assert bucketed_table.update(store, catalog, 2) == ["202502"]
    assert values(
        bucketed_table.open(store, create_bucket_join_session(spark)),
        "yyyymm",
        "r_month",
    ) == [(202501, 0.1), (202502, 0.5)]


def test_transfer_valuation_does_not_shuffle_snapshots(
    spark, store, tiny_data, no_broadcast
):
    plan_lines = get_physical_plan(
        value_transfers_bucketed(store, Catalog(spark, tiny_data), buckets=3)
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
    )
    depth, ancestors = len(plan_lines[scan_index]), []
    for line in reversed(plan_lines[: scan_index + 1]):
        if (indent := re.search(r"\w", line).start()) < depth:
            depth = indent
            ancestors.append(line[indent:].split()[0])
    assert "SortMergeJoin" in ancestors and "Exchange" not in ancestors


def test_incremental_bucketed_table_reflects_replaced_files_and_compacted_loads(
    spark, store, tmp_path
):
    def get_wealth_before(data_dir: str) -> list[float]:
        return values(
            value_transfers_bucketed(store, catalog_from_store(store, data_dir), 2),
            "wealth_before",
        )

    for history in ([], [make_snapshot("2025-06-30", 100)]):
        data_dir = write_input_tables(
            tmp_path / "in", client_snapshots=history, account_moves=[TRANSFER_OUT_ROW]
        )
        assert get_wealth_before(data_dir) == [100 if history else None]
    for adviser_code, net_wealth, expected in (
        ("8", 20, 20),
        ("6", 30, 30),
        ("9", 10, 30),
    ):
        batch_df = make_df(
            spark,
            CLIENT_SNAPSHOTS,
            [make_snapshot("2025-07-15", net_wealth, adviser_code)],
        )
        with store.publishing() as draft:
            draft.append(CLIENT_SNAPSHOTS.name, batch_df)
        assert get_wealth_before(data_dir) == [expected]
    store.compact(max_folders=2)
    assert (
        get_wealth_before(data_dir) == [30]
        and len(store.note(WEALTH_SERIES.name)["parts"]) == 1
    )
