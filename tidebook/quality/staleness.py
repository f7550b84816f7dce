"""Measure drift between the merged net flow tables and a full recomputation. Merges do not update old months.

Each side is aggregated by month and key range, with a digest of its rows. These aggregates give the counts and totals,
and resolve any range that matches or exists on only one side. Only the rows of the mismatched ranges are joined.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import sum_or_zero
from tidebook.functions.periods import is_in_months, yyyymm
from tidebook.gold.net_flow_merge import (
    ADVISER_MERGE,
    ADVISER_RUNS,
    CLIENT_MERGE,
    CLIENT_RUNS,
    MergedTable,
    MergeRun,
    replay_runs,
)
from tidebook.operators.digests import row_hash
from tidebook.operators.joins import make_dimension_joiner
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import open_catalog
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store

# A range covers 64 consecutive client ids, so a single 64-bit bitmap can record which of them are present.
RANGE_BITS = 6
ADVISER_RANGES = 4096

_SIDES = ("stored", "fresh")
_RANGE_KEY = ["_month", "_range"]
_DIFF_COLUMNS = ("missing_rows", "extra_rows", "changed_rows", "changed_amounts")


def _with_key_ranges(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    adviser_bucket = F.pmod(
        F.xxhash64(*(name for name in key if name != "as_of")), ADVISER_RANGES
    )
    key_range = (
        F.shiftright("client_id", RANGE_BITS) if "client_id" in key else adviser_bucket
    )
    return rows.withColumns(dict(zip(_RANGE_KEY, (yyyymm("as_of"), key_range))))


def summarise_key_ranges(
    stored: DataFrame, fresh: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Aggregate each side's rows, clients and net flow by month and key range, flagging ranges where both exist but differ."""
    client_bit = F.expr(
        f"shiftleft(1L, int(pmod(client_id, {2**RANGE_BITS})))"
        if "client_id" in key
        else "0L"
    )

    def tag_side(side: str, rows: DataFrame) -> DataFrame:
        tag_cols = {
            "side": F.lit(side),
            "hash": row_hash(rows, [*key, *values]),
            "bit": client_bit,
        }
        return (
            _with_key_ranges(rows, key)
            .withColumns(tag_cols)
            .select(*_RANGE_KEY, *tag_cols, "net_flow")
        )

    def side_col(side: str, name: str) -> Column:
        return F.when(F.col("side") == side, F.col(name))

    return (
        union_all(map(tag_side, _SIDES, (stored, fresh)))
        .groupBy(_RANGE_KEY)
        .agg(
            *(F.count(side_col(side, "side")).alias(f"{side}_rows") for side in _SIDES),
            *(
                F.bit_count(F.bit_or(side_col(side, "bit"))).alias(f"{side}_clients")
                for side in _SIDES
            ),
            *(
                F.sum(side_col(side, "net_flow")).alias(f"{side}_net")
                for side in _SIDES
            ),
            (F.sum(side_col("stored", "hash")) != F.sum(side_col("fresh", "hash")))
            .eqNullSafe(True)
            .alias("is_disputed"),
        )
    )


def count_differences(
    stored: DataFrame, fresh: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Count the rows per `as_of` month that are missing, extra, or differ in `values` or amounts, using a full outer join."""
    stored, fresh = (
        rows.select(*key, F.struct(*values).alias(side))
        for side, rows in zip(_SIDES, (stored, fresh))
    )
    conditions = (
        F.isnull("stored"),
        F.isnull("fresh"),
        F.col("stored") != F.col("fresh"),
        F.expr("stored.inflow <> fresh.inflow OR stored.redeemed <> fresh.redeemed"),
    )
    by_month = stored.join(fresh, list(key), "full").groupBy(
        yyyymm("as_of").alias("yyyymm")
    )
    return by_month.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in zip(_DIFF_COLUMNS, conditions)
        )
    )


def compare_months(
    stored: DataFrame, fresh: DataFrame, key: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return each side's totals per `as_of` month, with counts of the rows that are missing, extra or differ in `values`.

    Both sides must be unique by a non-null `key`. Each is scanned once in full, then again for mismatched months only.
    """
    ranges_df = checkpoint_as_parquet(
        summarise_key_ranges(stored, fresh, key, values), "key-ranges"
    )
    mismatched_df = ranges_df.where("is_disputed").select(_RANGE_KEY)
    # Safe to collect: the number of months is bounded by the calendar.
    in_mismatched_month = is_in_months(
        "as_of",
        [month for month, in mismatched_df.select("_month").distinct().collect()],
    )
    join_mismatched_ranges = make_dimension_joiner(mismatched_df)
    side_dfs = (
        join_mismatched_ranges(
            _with_key_ranges(rows.where(in_mismatched_month), key),
            _RANGE_KEY,
            "left_semi",
        )
        for rows in (stored, fresh)
    )
    range_metrics_df = ranges_df.withColumnRenamed("_month", "yyyymm").selectExpr(
        "*",
        "IF(stored_rows = 0, fresh_rows, 0) AS missing_rows",
        "IF(fresh_rows = 0, stored_rows, 0) AS extra_rows",
    )
    metrics_df = range_metrics_df.unionByName(
        count_differences(*side_dfs, key, values), allowMissingColumns=True
    )
    has_clients = F.lit("client_id" in key)
    monthly_df = metrics_df.groupBy("yyyymm").agg(
        *(
            sum_or_zero(f"{side}_rows", "bigint").alias(f"{side}_rows")
            for side in _SIDES
        ),
        *(
            F.when(has_clients, sum_or_zero(f"{side}_clients", "bigint")).alias(
                f"{side}_clients"
            )
            for side in _SIDES
        ),
        *(sum_or_zero(f"{side}_net").alias(f"{side}_net") for side in _SIDES),
        *(sum_or_zero(name, "bigint").alias(name) for name in _DIFF_COLUMNS),
    )
    return monthly_df.withColumn(
        "is_stale", F.expr("missing_rows + extra_rows + changed_rows > 0")
    )


def check_live_staleness(table: MergedTable, store: Store, data_dir: str) -> DataFrame:
    """Compare the live merged table with a recomputation from the current facts, without modifying the store."""
    fresh = checkpoint_as_parquet(
        open_catalog(store.spark, data_dir, store.root).build(table.source),
        "fresh-flows",
    )
    return compare_months(store.read(table.name), fresh, table.source.key, table.shown)


def net_flow_staleness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the two runs of both merges, and report which months are stale after each run and by how much."""
    store = Store(spark, out_dir)
    catalog = Catalog(spark, data_dir)

    def replay_and_compare(
        table: MergedTable, runs: tuple[MergeRun, MergeRun]
    ) -> DataFrame:
        replay_result, fresh = run_concurrently(
            spark,
            partial(replay_runs, table, store, catalog, *runs),
            partial(catalog.share, table.source),
        )
        return union_all(
            compare_months(stored, fresh, table.source.key, table.shown).select(
                F.lit(table.source.name).alias("table_name"),
                F.lit(run_number).alias("after_run"),
                "*",
            )
            for run_number, stored in enumerate(
                (replay_result.after_earlier, replay_result.after_current), start=1
            )
        )

    tasks = (
        partial(replay_and_compare, ADVISER_MERGE, ADVISER_RUNS),
        partial(replay_and_compare, CLIENT_MERGE, CLIENT_RUNS),
    )
    return union_all(run_concurrently(spark, *tasks))
