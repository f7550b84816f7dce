"""Test that retention avoids unnecessary rewrites and never loses or duplicates rows. The data is synthetic."""

from datetime import date
from unittest import mock

import pytest

from tests.building import counting_reads, crashing_on, make_df, values
from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import month_from_column, yyyymm
from tidebook.operators.constraints import ConstraintViolationError
from tidebook.plans.catalog import partition_column_note
from tidebook.plans.retention import RetentionPolicy, expire
from tidebook.plans.run_log import RUN_LOG
from tidebook.sources.archive import WithArchives, archive_table_name
from tidebook.sources.store import Draft

SCHEMA = "day date, loaded_at timestamp_ntz"
EXPIRED_ROWS = [
    *[("2025-01-05", "2025-01-06")] * 2,
    ("2025-02-01", "2025-02-02"),
    (None, "2024-01-01"),
]
RETAINED_ROWS = [
    ("2025-02-20", "2025-02-21"),
    ("2025-03-01", "2025-03-02"),
    (None, None),
]
POLICY = RetentionPolicy("moves", "bronze", date(2025, 2, 10), "loaded_at")
ARCHIVE_TABLE = archive_table_name("moves")


def assert_expired_rows_archived(store) -> None:
    assert values(store.read("moves")) == values(
        make_df(store.spark, SCHEMA, RETAINED_ROWS)
    )
    assert values(store.read(ARCHIVE_TABLE)) == values(
        make_df(store.spark, SCHEMA, EXPIRED_ROWS)
    )


@pytest.mark.parametrize("gathered_rows", [0, 100])
def test_fully_expired_partition_is_archived_without_rewrite(
    spark, store, monkeypatch, gathered_rows
):
    monkeypatch.setattr("tidebook.sources.store.MAX_GATHERED_ROWS", gathered_rows)
    with store.publishing() as draft:
        draft.replace(
            "moves",
            make_df(spark, SCHEMA, EXPIRED_ROWS + RETAINED_ROWS),
            zero_if_null(yyyymm("day")),
        )
        draft.note(partition_column_note("moves"), "day")
    original_dirs, january_dirs, march_dirs = store.folders("moves"), *(
        store.folders("moves", [m]) for m in ("202501", "202503")
    )
    with crashing_on(ARCHIVE_TABLE):
        expire(store, POLICY)
    assert store.folders("moves") == original_dirs and ARCHIVE_TABLE not in store
    for _ in range(2):
        expire(store, POLICY)
        assert_expired_rows_archived(store)
    assert (
        store.folders(ARCHIVE_TABLE, ["202501"]),
        store.folders("moves", ["202503"]),
    ) == (january_dirs, march_dirs)
    assert values(WithArchives.of(store).read("moves", ["202502"]), "day") == [
        "2025-02-01",
        "2025-02-20",
    ]


def test_appended_rows_are_archived_unpartitioned_and_retained_months_move_later_without_rewrite(
    spark, store
):
    with store.publishing() as draft:
        draft.append("moves", make_df(spark, SCHEMA, EXPIRED_ROWS + RETAINED_ROWS))
    expire(store, POLICY)
    assert_expired_rows_archived(store)
    assert store.partitions(ARCHIVE_TABLE) == [""]
    february_dirs = store.folders("moves", ["202502"])
    expire(store, RetentionPolicy("moves", "bronze", date(2025, 3, 1), "loaded_at"))
    assert store.folders(
        ARCHIVE_TABLE, ["202502"]
    ) == february_dirs and store.partitions("moves") == ["0", "202503"]
    assert values(WithArchives.of(store).read("moves")) == values(
        make_df(spark, SCHEMA, EXPIRED_ROWS + RETAINED_ROWS)
    )


def test_table_partitioned_by_retention_month_is_scanned_once_and_not_rewritten(
    spark, store
):
    with store.publishing() as draft:
        draft.replace(
            "moves",
            make_df(spark, SCHEMA, EXPIRED_ROWS[:3] + RETAINED_ROWS[:2]),
            yyyymm("day"),
        )
        draft.note(partition_column_note("moves"), "day")
    with counting_reads(spark, "moves") as rows_read:
        with mock.patch.object(
            Draft, "_write", autospec=True, side_effect=Draft._write
        ) as write_spy:
            monthly_counts = expire(
                store, RetentionPolicy("moves", "silver", date(2025, 2, 10))
            )
    assert rows_read["moves"].value == 5 and [
        call.args[1] for call in write_spy.call_args_list
    ] == [RUN_LOG]
    assert sorted(map(tuple, monthly_counts)) == [
        (202501, 0, 2, 0),
        (202502, 2, 0, 0),
        (202503, 1, 0, 0),
    ]


@pytest.mark.parametrize("stored_by", ["yyyymm", "day", None])
def test_counts_for_null_months_invalid_months_and_duplicates_are_independent_of_partitioning(
    spark, store, stored_by
):
    expired_rows = [
        (202501, "2025-03-01"),
        (202501, "2025-03-01"),
        (0, None),
        (-88, "2025-03-01"),
    ]
    retained_rows = [(None, "2024-01-01"), (None, None), (202502, "2024-01-01")]
    partition_expr = stored_by and zero_if_null(month_from_column(stored_by))
    with store.publishing() as draft:
        draft.replace(
            "moves",
            make_df(spark, "yyyymm int, day date", expired_rows + retained_rows),
            partition_expr,
        )
        draft.note(partition_column_note("moves"), stored_by)
    for _ in range(2):
        monthly_counts = expire(
            store, RetentionPolicy("moves", "gold", date(2025, 2, 10))
        )
        assert {
            month.yyyymm: (month.kept, month.moved + month.earlier)
            for month in monthly_counts
        } == {None: (2, 0), -88: (0, 1), 0: (0, 1), 202501: (0, 2), 202502: (1, 0)}
        assert values(store.read("moves"), "yyyymm") == [None, None, 202502]
        assert values(store.read(ARCHIVE_TABLE), "yyyymm") == [-88, 0, 202501, 202501]
    assert values(store.read(RUN_LOG), "counts.archived") == [0, 4]


def test_empty_table_logs_audit_row_and_creates_no_archive(spark, store):
    with store.publishing() as draft:
        draft.replace("moves", make_df(spark, SCHEMA, []), yyyymm("day"))
    assert expire(store, POLICY) == [] and ARCHIVE_TABLE not in store
    assert values(store.read(RUN_LOG), "counts.archived") == [0]


def test_archive_row_count_mismatch_aborts_publish(spark, store):
    with store.publishing() as draft:
        draft.append("moves", make_df(spark, SCHEMA, EXPIRED_ROWS + RETAINED_ROWS))
    original_write = Draft._write
    original_version = store.version

    def write_dropping_duplicates(draft, table, df, *args):
        return original_write(draft, table, df.distinct(), *args)

    with mock.patch.object(Draft, "_write", write_dropping_duplicates), pytest.raises(
        ConstraintViolationError, match="4 rows .* but 3"
    ):
        expire(store, POLICY)
    assert store.version == original_version
