"""One job per feed: restore its archived files to a landing zone and load them into the store in `out_dir`.

Rejected rows go to the quarantine table and every file gets an audit row. Jobs are idempotent: rerunning
one with the same `out_dir` skips files that were already processed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.ingest import feeds
from tidebook.ingest.extracts import restore_landing_zone
from tidebook.ingest.feed import Feed
from tidebook.ingest.loader import load_feed, find_pending_files, start_table
from tidebook.plans.concurrency import run_concurrently
from tidebook.sources.landed import DROP_FILES
from tidebook.sources.store import Store


def _load_and_get_new_rows(feed: Feed, store: Store, data_dir: str) -> DataFrame:
    def discover_files() -> tuple[DataFrame, DataFrame]:
        lines = restore_landing_zone(
            feed.archived_lines(DROP_FILES.read(store.spark, data_dir))
        )
        return lines, find_pending_files(store, lines)

    (lines, pending_files), _ = run_concurrently(
        store.spark, discover_files, partial(start_table, store, feed, data_dir)
    )
    return load_feed(store, feed, lines, pending_files)


def _load_and_read_table(feed: Feed, store: Store, data_dir: str) -> DataFrame:
    _load_and_get_new_rows(feed, store, data_dir)
    return store.read(feed.table)


def ingest_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert client snapshots with a new (client, date, adviser) key. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.SNAPSHOTS, Store(spark, out_dir), data_dir)


def ingest_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load cash flows, overwriting each month that a delivery restates. Return the full ledger."""
    return _load_and_read_table(feeds.FLOWS, Store(spark, out_dir), data_dir)


def ingest_account_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load account events, overwriting restated months per event kind. Return the full event table."""
    return _load_and_read_table(feeds.ACCOUNT_EVENTS, Store(spark, out_dir), data_dir)


def ingest_transfers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append client transfer requests with normalized adviser codes. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.TRANSFERS, Store(spark, out_dir), data_dir)


def ingest_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert clients that are not yet in the register. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.REGISTER, Store(spark, out_dir), data_dir)


def ingest_rate_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert benchmark rates for new dates from JSON files. Return the full rate table."""
    return _load_and_read_table(feeds.RATES, Store(spark, out_dir), data_dir)


def ingest_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append in-house positions, rejecting files with missing columns. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.POSITIONS, Store(spark, out_dir), data_dir)


def ingest_external_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append statements of assets held at other institutions. Return the inserted rows."""
    return _load_and_get_new_rows(
        feeds.EXTERNAL_POSITIONS, Store(spark, out_dir), data_dir
    )


def ingest_consents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load data-sharing consents, overwriting each restated month. Return the full consent table."""
    return _load_and_read_table(feeds.CONSENTS, Store(spark, out_dir), data_dir)


def ingest_effort(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert adviser effort, keeping the latest record per adviser and month. Return the full table."""
    return _load_and_read_table(feeds.EFFORT, Store(spark, out_dir), data_dir)


def ingest_survey_sends(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append survey invitations, rejecting files with missing columns. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.SURVEY_SENDS, Store(spark, out_dir), data_dir)


def ingest_survey_answers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append survey answers, normalizing schema drift between files. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.SURVEY_ANSWERS, Store(spark, out_dir), data_dir)


def ingest_returns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append reported monthly returns, rejecting rows with no return value. Return the inserted rows."""
    return _load_and_get_new_rows(feeds.RETURNS, Store(spark, out_dir), data_dir)
