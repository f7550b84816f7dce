"""Tests that the goal pipeline produces the same tables regardless of batching, interruptions or reruns."""

import logging
from datetime import datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import (
    crashing_on,
    make_df,
    logged_in_as,
    values,
    write_input_tables,
)
from tests.comparison import assert_matches_sql
from tidebook.cli import main
from tidebook.goals.access import (
    SECURED_GOAL_TABLES,
    register_secured_goal_views,
    target_row_access,
    filter_visible_targets,
)
from tidebook.goals.sheets import GOAL_AUDIT, ROW_STATUS
from tidebook.goals.validation import find_goal_inconsistencies, target_batch_report
from tidebook.plans.goals import goal_run
from tidebook.plans.statements import build_statement
from tidebook.sources.csv_export import export_csv
from tidebook.sources.store import Store

SQL_STATEMENT_BY_TABLE = {
    "indicator_landing": "indicator_sheet_load",
    "indicator_dim": "indicator_dim_merge",
    "assignment_history": "assignments_scd2",
    "targets": "targets_load",
    GOAL_AUDIT: "goal_run",
}
TARGET_SHEET_ROW = {"row_id": 1, "sheet": "targets", "crm_id": "P1"}


def write_sheets_as_of(data_dir: str, cutoff: datetime, folder: Path) -> str:
    folder.mkdir()
    for name in ("indicator_sheet", "goal_sheets", "people", "org_units"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        snapshot = (
            table.filter(pc.field("loaded_at") < cutoff) if "sheet" in name else table
        )
        pq.write_table(snapshot, folder / f"{name}.parquet")
    return str(folder)


def test_incremental_loads_with_crash_recovery_match_reference_sql(
    spark, tiny_data, store, tmp_path
):
    goal_run(
        spark,
        write_sheets_as_of(tiny_data, datetime(2024, 12, 1), tmp_path / "earlier"),
        store.root,
    )
    with crashing_on("targets"):
        goal_run(spark, tiny_data, store.root)
    goal_run(spark, tiny_data, store.root)

    final_store = Store(spark, store.root)
    for table, statement_name in SQL_STATEMENT_BY_TABLE.items():
        assert_matches_sql(
            final_store.read(table), build_statement(statement_name), tiny_data
        )
    rows_read, rows_faulty = (
        final_store.read(GOAL_AUDIT).groupBy().sum("rows_read", "rows_faulty").first()
    )
    assert dict(final_store.read(ROW_STATUS).groupBy("status").count().collect()) == {
        "processed": rows_read - rows_faulty,
        "failed": rows_faulty,
    }
    assert (
        final_store.read("target_landing")
        .groupBy("row_id")
        .count()
        .where("count > 1")
        .isEmpty()
    )


def test_failed_indicator_load_skips_downstream_steps(spark, store, tmp_path):
    with crashing_on("indicator_dim"):
        goal_run(
            spark,
            write_input_tables(tmp_path, goal_sheets=[TARGET_SHEET_ROW]),
            store.root,
        )
    assert all(
        table.startswith("indicator_") for table in Store(spark, store.root).tables()
    )


@pytest.mark.parametrize("mode", ["dry-run", "validate-only"])
def test_dry_run_modes_return_audit_without_writing(spark, store, tmp_path, mode):
    audit_df = goal_run(
        spark,
        write_input_tables(tmp_path, goal_sheets=[TARGET_SHEET_ROW]),
        store.root,
        mode,
    )
    assert values(audit_df, "sheet", "status") == [("targets", "ERROR")]
    assert not Path(store.root).exists()


def test_small_target_batch_logs_warning(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "tidebook"):
        target_batch_report(
            spark,
            write_input_tables(tmp_path, goal_sheets=[TARGET_SHEET_ROW]),
            min_rows=1,
        )
    assert "has 1 rows for 1 people" in caplog.text


def test_goal_checks_filter_by_person_and_period(spark):
    assignments_df = make_df(
        spark,
        "crm_id string, indicator_code string, quarter string, weight int",
        [
            ("P1", "A", "2025-Q1", 90),
            ("P1", "A", "2025-Q2", 100),
            ("P2", "A", "2025-Q1", 100),
        ],
    )
    targets_df = make_df(
        spark,
        "crm_id string, indicator_code string, yyyymm int, target_value int, minimum_value int, stretch_value int",
        [("P1", "A", 202501, 5, 6), ("P1", "A", 202502, 5, 6)],
    )
    indicators_df = make_df(
        spark, "indicator_code string, indicator_type string", [("A", "CARD")]
    )

    def run_checks(**filters):
        return values(
            find_goal_inconsistencies(
                assignments_df, targets_df, indicators_df, **filters
            ),
            "check_name",
            "period",
        )

    assert run_checks(crm_id="P1", month=202502) == [
        ("INCOHERENT_TARGET", "2025-02"),
        ("WEIGHT_SUM", "2025-Q1"),
    ]
    assert run_checks(quarter="2025-Q2") == [("ASSIGNMENT_WITHOUT_TARGET", "2025-Q2")]


def test_only_managers_see_other_peoples_targets(spark):
    targets_df = make_df(spark, "crm_id string", [("P1",), ("p1",), ("P2",)])
    assert values(filter_visible_targets(targets_df, "P1")) == ["P1"]
    assert filter_visible_targets(targets_df, "P3", is_manager=True).count() == 3


def test_goal_views_filter_by_session_user_and_match_access_audit(
    spark, store, tmp_path, capsys
):
    def get_visible_ids(user: str) -> list[list[str]]:
        with logged_in_as(spark, user):
            return [
                values(spark.sql(f"SELECT crm_id FROM {view}"))
                for view in SECURED_GOAL_TABLES
            ]

    owners = [None, "LOW", "P1", "P1", "p1"]
    expected_by_user = {
        "BOSS": owners,
        "LEAD": owners,
        "LOW": ["LOW"],
        "P1": ["P1", "P1"],
        "boss": [],
    }
    org_units = [
        (1, "Root", None, "BOSS"),
        (2, "Region", 1, "LEAD"),
        (3, "Office", 2, "LOW"),
        (4, "Unled", None, None),
    ]
    data_dir = write_input_tables(
        tmp_path / "in",
        people=[(user, "Name") for user in expected_by_user],
        org_units=org_units,
    )
    with store.publishing() as transaction:
        for name in SECURED_GOAL_TABLES:
            transaction.replace(name, make_df(spark, "crm_id string", zip(owners)))
    register_secured_goal_views(store)
    assert get_visible_ids("BOSS") == [[], []]

    audit_df = target_row_access(spark, data_dir, store.root)
    assert values(audit_df, "crm_id", "visible_rows") == [
        (user, len(rows)) for user, rows in expected_by_user.items()
    ]
    with logged_in_as(spark, "LOW"):
        assert (
            main(
                [
                    "sql",
                    "SELECT concat('rows: ', count(*)) FROM targets",
                    "--out",
                    store.root,
                ],
                spark,
            )
            == 0
        )
    assert "rows: 1" in capsys.readouterr().out
    for user, rows in (expected_by_user | {"stranger": []}).items():
        assert get_visible_ids(user) == [rows, rows]


def test_csv_export_replaces_previous_export_and_round_trips(spark, store):
    codes_df = make_df(
        spark,
        "code string, day date",
        [('a,"b"\nç\\', None), (" padded ", "2025-01-01"), (None, None)],
    )
    export_csv(store, "codes", codes_df.limit(1))
    assert values(export_csv(store, "codes", codes_df)) == values(codes_df)
    exported_df = spark.read.csv(
        f"{store.root}/exports",
        header=True,
        multiLine=True,
        escape='"',
        recursiveFileLookup=True,
    )
    assert exported_df.count() == 3
