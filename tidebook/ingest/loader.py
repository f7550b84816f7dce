"""Load landing zone files into the store exactly once.

A feed's valid rows, its quarantined rows and one audit row per file are committed atomically. The audit table
also tracks which files have been processed, so a crash at any point neither loses a file nor loads it twice.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.measures import sum_or_zero
from tidebook.ingest import feeds
from tidebook.ingest.extracts import (
    extract_csv_records,
    inventory,
    extract_json_records,
)
from tidebook.ingest.feed import Feed
from tidebook.ingest.strategies import ReplaceMonths
from tidebook.plans.catalog import partition_column_note
from tidebook.plans.concurrency import run_concurrently
from tidebook.sources.drop_zone import FILE_COLUMNS
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Draft, Store, prepare_for_write

FILE_AUDIT = "file_audit"
QUARANTINE = "quarantine"
FAILED_STATUSES = ("bad_name", "unreadable", "bad_columns")

_AUDIT_COLUMNS = (
    "feed",
    "handler",
    "missing_columns",
    "unknown_columns",
    "dropped_columns",
)
# Fallback for files that match no registered feed: parses no fields and accepts any header.
_GENERIC_FEED = Feed(feeds.GENERIC_HANDLER, "", ())


def get_earliest_pending_arrival(store: Store, listed_files: DataFrame) -> datetime:
    """Return the earliest arrival time of the listed files with no audit row. Older files need not be reread."""
    if FILE_AUDIT not in store:
        return datetime.min
    pending_files = listed_files.join(
        store.read(FILE_AUDIT), list(FILE_COLUMNS), "left_anti"
    )
    return pending_files.agg(F.min("arrived_at")).first()[0] or datetime.max


def find_pending_files(store: Store, lines: DataFrame) -> DataFrame:
    """Return the inventory of files that have no audit row yet, each with its `handler`."""
    files = inventory(lines).withColumn(
        "handler", feeds.resolve_feed_handler(F.col("feed"))
    )
    if FILE_AUDIT in store:
        files = files.join(store.read(FILE_AUDIT), list(FILE_COLUMNS), "left_anti")
    return checkpoint(files)


def start_table(store: Store, feed: Feed, data_dir: str) -> None:
    """Initialize a feed's table from the landed history in `data_dir` before its first load.

    An append-only table references the historical files in place. A table whose months get overwritten
    needs its own copy, partitioned by month.
    """
    if feed.starts_from is None or feed.table in store:
        return
    history_df = feed.starts_from.read(store.spark, data_dir)
    with store.publishing() as draft:
        if isinstance(feed.strategy, ReplaceMonths):
            seed_df = history_df.where(feed.starts_where).select(
                *(field.column for field in feed.fields), "loaded_at"
            )
            seed_df, gather = prepare_for_write(seed_df, seed_df.count())
            draft.replace(feed.table, seed_df, feed.strategy.partition(), gather=gather)
            draft.note(partition_column_note(feed.table), feed.strategy.month_column)
        else:
            draft.adopt(feed.table, feed.starts_from.path(data_dir), history_df.schema)


def load_feed(
    store: Store, feed: Feed, lines: DataFrame, pending_files: DataFrame
) -> DataFrame:
    """Atomically load the feed's pending files and return the rows written to its table."""
    files = pending_files.where(F.col("handler") == feed.handler)
    records = extract_csv_records(lines.where(feed.may_own()), files)
    if feed is feeds.RATES:
        records = records.unionByName(extract_json_records(files))
    parsed_df = checkpoint(feed.typed(records))
    with store.publishing() as draft:
        load_table = partial(
            feed.strategy.load, draft, feed.table, feed.accepted(parsed_df)
        )
        written_df, *_ = run_concurrently(
            store.spark,
            load_table,
            *_audit_and_quarantine_writes(draft, feed, files, parsed_df)
        )
    return written_df


def audit_unmatched_files(draft: Draft, files: DataFrame, records: DataFrame) -> None:
    """Audit files that match no registered feed, and quarantine the rejected ones."""
    run_concurrently(
        draft.store.spark,
        *_audit_and_quarantine_writes(
            draft, _GENERIC_FEED, files, _GENERIC_FEED.typed(records)
        )
    )


def _file_status(is_empty: Column) -> Column:
    return (
        F.when(F.isnull("feed"), "bad_name")
        .when(~F.col("is_readable"), "unreadable")
        .when(is_empty, "empty")
        .when(F.col("lacks_columns"), "bad_columns")
        .otherwise("loaded")
    )


def _audit_and_quarantine_writes(
    draft: Draft, feed: Feed, files: DataFrame, parsed_df: DataFrame
) -> list[Callable[[], DataFrame]]:
    """Return two deferred writes: one audits every file, the other quarantines rejected rows and files."""
    files = files.withColumns(feed.header_findings())
    if "dropped_columns" not in files.columns:
        files = files.withColumn("dropped_columns", F.array().cast("array<string>"))
    counts_df = parsed_df.groupBy(*FILE_COLUMNS).agg(
        F.count("*").alias("rows_read"),
        F.count("reject_reason").alias("rows_rejected"),
        F.sum("values_nulled").alias("values_nulled"),
    )
    metadata_df = files.select(
        *FILE_COLUMNS,
        F.struct(*_AUDIT_COLUMNS, "is_readable", "lacks_columns").alias("file")
    )
    count_cols = counts_df.drop(*FILE_COLUMNS).columns
    audit_df = (
        metadata_df.unionByName(counts_df, allowMissingColumns=True)
        .groupBy(*FILE_COLUMNS)
        .agg(
            F.max("file").alias("file"),
            *(sum_or_zero(name, "bigint").alias(name) for name in count_cols)
        )
        .select(*FILE_COLUMNS, "file.*", *count_cols)
        .select(
            *FILE_COLUMNS,
            _file_status(F.col("rows_read") == 0).alias("status"),
            *count_cols,
            *_AUDIT_COLUMNS
        )
    )
    rejected_lines = parsed_df.where("reject_reason IS NOT NULL").select(
        *FILE_COLUMNS, "line_no", "reject_reason", "cells"
    )
    rejected_files = files.select(
        *FILE_COLUMNS, _file_status(F.lit(False)).alias("reject_reason")
    ).where("reject_reason <> 'loaded'")
    quarantine_df = rejected_lines.unionByName(rejected_files, allowMissingColumns=True)
    return [
        partial(draft.append, FILE_AUDIT, audit_df),
        partial(draft.append, QUARANTINE, quarantine_df),
    ]
