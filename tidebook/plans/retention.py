"""Data retention: move rows older than their layer's retention period from the stored tables to their archives.

A table and its archive are updated in one atomic commit, so an interrupted run neither loses nor duplicates rows. Later
loads and refreshes read both, which keeps trusted history correct even though the underlying raw rows expire much sooner.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import (
    month_column,
    month_from_column,
    month_of,
    get_month_expr,
    subtract_years,
    yyyymm,
)
from tidebook.ingest.feeds import FEEDS
from tidebook.ingest.loader import start_table
from tidebook.ingest.strategies import ReplaceMonths
from tidebook.ingest.tables import ARCHIVED_FEEDS
from tidebook.operators.constraints import ConstraintViolationError
from tidebook.operators.stacking import create_df_via_json, union_all
from tidebook.plans.catalog import partition_column_note
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.run_log import TimedStep
from tidebook.plans.warehouse import LAYERS, refresh_warehouse
from tidebook.silver.calendar import CALENDAR
from tidebook.silver.clients import CLIENT_DIM
from tidebook.sources import landed
from tidebook.sources.archive import archive_table_name, first_retained_month_key
from tidebook.sources.store import Store, prepare_for_write

RETENTION_JOB = "retention"

_BRONZE_TABLES = (
    landed.CLIENT_SNAPSHOTS,
    landed.FLOW_LEDGER,
    landed.ACCOUNT_MOVES,
    landed.CLIENT_REGISTER,
    landed.MONTHLY_RETURNS,
    landed.HOLDINGS,
    landed.SURVEY_RECORDS,
)
_RESTATED_MONTH_COLUMNS = {
    feed.table: feed.strategy.month_column
    for feed in FEEDS
    if isinstance(feed.strategy, ReplaceMonths)
}
_RESULT_SCHEMA = "table_name string, yyyymm int, layer string, cutoff date, kept_rows bigint, archived_rows bigint"


@dataclass(frozen=True)
class Periods:
    """Retention period for each layer. The calendar and the client dimension are retained indefinitely."""

    bronze_days: int = 90
    log_years: int = 1
    silver_years: int = 2
    gold_years: int = 5


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention rule for one table.

    A row expires if its `timed_by` timestamp is before `cutoff` or, when `timed_by` is unset, if its entire month is.
    """

    table: str
    layer: str
    cutoff: date
    timed_by: str | None = None

    def month(self, df: DataFrame) -> Column:
        """Return the month expression that determines a row's age."""
        return yyyymm(self.timed_by) if self.timed_by else get_month_expr(df)

    def is_expired(self, df: DataFrame) -> Column:
        """Return the predicate for expired rows. Undated rows never expire."""
        if self.timed_by:
            return F.isnotnull(self.timed_by) & (
                F.col(self.timed_by) < F.lit(self.cutoff).cast("timestamp_ntz")
            )
        return (self.month(df) < month_of(self.cutoff)).eqNullSafe(True)


def build_retention_policies(
    store: Store, run_date: date, periods: Periods
) -> list[RetentionPolicy]:
    """Build the retention policies for the stored tables. Feeds that are the only source of their history are exempt."""
    bronze_tables = dict.fromkeys(
        [
            *(table.name for table in _BRONZE_TABLES),
            *(f.table for f in FEEDS if f not in ARCHIVED_FEEDS),
        ]
    )
    years_by_layer = {"silver": periods.silver_years, "gold": periods.gold_years}
    policies = [
        *(
            RetentionPolicy(
                table, "bronze", run_date - timedelta(periods.bronze_days), "loaded_at"
            )
            for table in bronze_tables
        ),
        RetentionPolicy(
            landed.PROCESSING_LOG.name,
            "log",
            subtract_years(run_date, periods.log_years),
            "start_time",
        ),
        *(
            RetentionPolicy(
                job.table.name, layer, subtract_years(run_date, years_by_layer[layer])
            )
            for layer, jobs in LAYERS.items()
            for job in jobs
            if job.table not in (CALENDAR, CLIENT_DIM)
        ),
    ]
    return [policy for policy in policies if policy.table in store]


def register_landed_tables(store: Store, data_dir: str) -> None:
    """Register the landed tables that are not yet in the store. Their source files are never modified."""
    for feed in FEEDS:
        if feed.starts_from and feed.starts_from.name == feed.table:
            start_table(store, feed, data_dir)
    with store.publishing() as draft:
        for table in (*_BRONZE_TABLES, landed.PROCESSING_LOG):
            if table.name not in store:
                draft.adopt(
                    table.name,
                    table.path(data_dir),
                    table.read(store.spark, data_dir).schema,
                )


def expire(store: Store, policy: RetentionPolicy) -> list[Row]:
    """Move a table's expired rows to its archive and return the `count_retained` result for the published data.

    Fully expired partitions are reassigned to the archive as is. Only those that also hold retained rows are rewritten.
    """
    step = TimedStep(RETENTION_JOB, policy.table)
    df = store.read(policy.table)
    archive_table = archive_table_name(policy.table)
    # Keep any existing monthly partitioning. Otherwise partition by the policy's month, so few partitions are rewritten.
    partition_col = store.note(
        partition_column_note(policy.table)
    ) or _RESTATED_MONTH_COLUMNS.get(policy.table)
    is_expired = policy.is_expired(df)
    partition_expr = zero_if_null(
        month_from_column(partition_col) if partition_col else policy.month(df)
    )
    partitions = set(store.partitions(policy.table))
    # If the table is partitioned by the policy's month, partition names identify the expired months without a scan.
    is_partitioned_by_age = (
        not policy.timed_by
        and partition_col == month_column(df)
        and "" not in partitions
    )
    dated_partitions = partitions - {"0"} if is_partitioned_by_age else set()
    expired_by_name, month_counts = {
        month for month in dated_partitions if int(month) < month_of(policy.cutoff)
    }, []
    if partitions - dated_partitions:
        # Safe to collect: one row per calendar month.
        by_month = store.read(policy.table, partitions - dated_partitions).groupBy(
            partition_expr.cast("string")
        )
        month_counts = by_month.agg(
            F.count_if(is_expired), F.count_if(~is_expired)
        ).collect()
    expired_counts = {
        month: expired_count
        for month, expired_count, _ in month_counts
        if expired_count
    }
    fully_expired = expired_by_name | {
        month
        for month, _, kept_count in month_counts
        if not kept_count and month in partitions
    }
    # Appended loads stay in the unnamed partition until their retained rows are repartitioned by month here.
    partitions_to_rewrite = (
        partitions.intersection(["", *expired_counts.keys() - fully_expired])
        if expired_counts
        else set()
    )
    with store.publishing() as draft:
        kept_df = store.read(
            policy.table, partitions - fully_expired - partitions_to_rewrite
        )
        moved_df = draft.hand_over(policy.table, archive_table, fully_expired)
        if partitions_to_rewrite:
            affected_df = store.read(policy.table, partitions_to_rewrite)
            expired_df, gather = affected_df.where(is_expired), False
            if partition_col:
                expired_df, gather = prepare_for_write(
                    expired_df,
                    sum(
                        expired_counts[month]
                        for month in expired_counts.keys() - fully_expired
                    ),
                )
            copied_df, rewritten_df = run_concurrently(
                store.spark,
                partial(
                    draft.append,
                    archive_table,
                    expired_df,
                    partition_expr if partition_col else None,
                    gather=gather,
                ),
                partial(
                    draft.append,
                    policy.table,
                    affected_df.where(~is_expired),
                    partition_expr,
                    partitions_to_rewrite,
                ),
            )
            kept_df, moved_df = kept_df.union(rewritten_df), moved_df.union(copied_df)
        retention_counts = count_retained(
            policy, kept_df, moved_df, store.find(archive_table)
        )
        if (
            moved_count := sum(
                row.moved
                for row in retention_counts
                if str(row.yyyymm) not in expired_by_name
            )
        ) != sum(expired_counts.values()):
            raise ConstraintViolationError(
                f"{sum(expired_counts.values())} rows of {policy.table} expired, but {moved_count} were archived"
            )
        if not policy.timed_by:
            retention_key = first_retained_month_key(policy.table)
            draft.note(
                retention_key,
                max(month_of(policy.cutoff), store.note(retention_key, 0)),
            )
        archived_count = sum(row.moved for row in retention_counts)
        step.record(
            draft,
            message=f"{policy.layer}, before {policy.cutoff}",
            archived=archived_count,
        )
    return retention_counts


def count_retained(
    policy: RetentionPolicy,
    kept_df: DataFrame,
    moved_df: DataFrame,
    previously_archived_df: DataFrame | None,
) -> list[Row]:
    """Count the rows of a table and its archive in one pass, for reconciliation, the run log and the job result.

    Return one row per `yyyymm` with the counts `kept`, `moved` (archived by this run) and `earlier` (already archived).
    """
    dfs_by_status = {
        "kept": kept_df,
        "moved": moved_df,
        "earlier": previously_archived_df,
    }
    labeled_df = union_all(
        df.select(policy.month(df).alias("yyyymm"), F.lit(status).alias("place"))
        for status, df in dfs_by_status.items()
        if df is not None
    )
    count_exprs = (
        F.count_if(F.col("place") == status).alias(status) for status in dfs_by_status
    )
    return labeled_df.groupBy("yyyymm").agg(*count_exprs).collect()


def retention_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = date(2025, 9, 5),
    periods: Periods = Periods(),
) -> DataFrame:
    """Apply the retention periods to the warehouse in `out_dir`, building it first if needed.

    Return the retained and archived row counts per table and month.
    """
    store = Store(spark, out_dir)
    register_landed_tables(store, data_dir)
    if any(job.table.name not in store for jobs in LAYERS.values() for job in jobs):
        refresh_warehouse(store, data_dir)
    policies = build_retention_policies(store, run_date, periods)
    counts_per_policy = run_concurrently(
        spark, *(partial(expire, store, policy) for policy in policies)
    )
    result_rows = (
        (
            policy.table,
            row.yyyymm,
            policy.layer,
            str(policy.cutoff),
            row.kept,
            row.moved + row.earlier,
        )
        for policy, retention_counts in zip(policies, counts_per_policy)
        for row in retention_counts
    )
    return create_df_via_json(spark, result_rows, _RESULT_SCHEMA)
