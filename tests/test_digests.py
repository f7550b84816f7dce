"""Tests that a digest-based diff matches a full join and reads only what differs. The tests inject the differences."""

from datetime import date

from pyspark.sql import functions as F

from tests.building import (
    counting_reads,
    make_df,
    get_physical_plan,
    session_settings,
    values,
)
from tests.comparison import connect_duckdb
from tidebook.cli import main
from tidebook.quality.copies import warehouse_diff
from tidebook.quality.digest_tree import (
    Layout,
    Version,
    compare_versions,
    find_differing_keys,
    publish_with_digests,
)

KEY = ("client_id", "day")
SCHEMA = "client_id bigint, day date, amount decimal(9,2), first string, last string, tags array<string>, rate double"


def test_diff_reports_injected_differences_and_prunes_matching_partitions(spark, store):
    days = ("2025-01-31", "2025-02-28", "2025-03-31")
    rows = {
        (client_id, day): [client_id, "a", None, ["x", None], 0.1]
        for client_id in range(500)
        for day in days
    }
    modified_rows = {
        key: list(row) for key, row in rows.items() if key != (1, days[1])
    } | {(None, days[1]): [0]}
    modified_rows[2, days[1]][0], modified_rows[3, days[1]][0] = 3, 2
    modified_rows[4, days[1]][1:3] = None, "a"
    modified_rows[5, days[1]][1] = "a "
    modified_rows[6, days[1]][3] = [None, "x"]
    modified_rows[7, days[0]][4] = 0.2
    current_df, copy_df = (
        make_df(spark, SCHEMA, [(*key, *row) for key, row in rows_by_key.items()])
        for rows_by_key in (rows, modified_rows)
    )
    publish_with_digests(store, "current", current_df, KEY)
    publish_with_digests(store, "copy", copy_df.repartition(3), KEY)

    diff_df, matched_count, read_count = compare_versions(
        Version(store, "copy"), Version(store, "current"), KEY
    )
    assert values(
        diff_df.selectExpr("key_values[0]", "difference", "changed_columns")
    ) == [
        (None, "extra", []),
        ("1", "missing", []),
        ("2", "changed", ["amount"]),
        ("3", "changed", ["amount"]),
        ("4", "changed", ["first", "last"]),
        ("5", "changed", ["first"]),
        ("6", "changed", ["tags"]),
    ]
    assert values(diff_df) == values(
        find_differing_keys(copy_df, current_df, Layout.of(current_df.schema, KEY))
    )
    assert read_count == 7 and 1480 < matched_count <= 1494
    assert {
        path.split("/")[-2] for path in diff_df.inputFiles() if store.root in path
    } == {"part=202502"}
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert "GreaterThanOrEqual(_slot," in get_physical_plan(diff_df.select("*"))


def test_diff_compares_any_two_versions_and_ignores_stale_digests(spark, store, capsys):
    labels_df = spark.range(100).withColumn("label", F.col("id").cast("string"))
    publish_with_digests(store, "labels", labels_df, ["id"])
    command = [
        "diff",
        "labels",
        "--out",
        store.root,
        "--key",
        "id",
        "--version",
        str(store.version),
    ]
    for replacement_df, exit_code in (
        (labels_df.repartition(5), 0),
        (labels_df.replace("7", "seven"), 1),
    ):
        with store.publishing() as transaction:
            transaction.replace("labels", replacement_df)
        assert main(command, spark) == exit_code
        assert (
            f"{100 - exit_code} parts agreed, {exit_code} were read"
            in capsys.readouterr().out
        )


def test_net_flow_uses_client_names_from_stored_dimension_of_same_version(spark, run):
    late_load = {"loaded_at": "2025-08-01"}
    snapshot = {"client_id": 1, "snap_date": "2025-01-31", "adviser_code": "7"}
    record = {"client_id": 1, "client_name": "Ana"}
    register_rows = [
        record,
        record,
        record | late_load | {"client_name": "Bia"},
        {"client_name": "Nobody"},
    ]
    with counting_reads(spark, "client_register") as read_counts:
        diff_df = run(
            warehouse_diff,
            client_snapshots=[
                snapshot,
                snapshot,
                snapshot | {"client_id": None},
                snapshot | late_load | {"client_id": 2},
            ],
            client_register=register_rows,
            flow_ledger=[
                (client_id, "2025-01-10", "7", "ted", 1, 5)
                for client_id in (1, 1, 2, 3, None)
            ],
        )
        assert values(diff_df) == [
            ("client_dim", ["1"], "changed", ["client_name"]),
            ("client_dim", ["2"], "missing", []),
            (
                "net_flow_by_client",
                ["2025-01-10", "1", "7"],
                "changed",
                ["client_name"],
            ),
            (
                "net_flow_by_client",
                ["2025-01-10", "2", "7"],
                "changed",
                ["client_name"],
            ),
            ("wealth_fact", ["2", "2025-01-31"], "missing", []),
        ]
    # Each of the two versions scans the register twice: once for the client dimension and once for the wealth fact.
    assert read_counts["client_register"].value == 2 * 2 * len(register_rows)
