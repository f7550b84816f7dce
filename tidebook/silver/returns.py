"""Client portfolio returns, compounded over seven rolling and period-to-date horizons."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.horizons import (
    ROLLING_HORIZONS,
    TO_DATE_HORIZONS,
    compound_rates,
    compound_trailing_rates,
    trailing_rows_window,
    period_to_date_window,
)
from tidebook.functions.periods import position_in_period
from tidebook.operators.latest import last_per_key
from tidebook.plans.catalog import Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.rebuild import DrivingInput, Rebuild
from tidebook.plans.run_log import TimedStep
from tidebook.sources.landed import MONTHLY_RETURNS, loaded_before
from tidebook.sources.store import Store


def filter_valid_month_reports(returns: DataFrame) -> DataFrame:
    """Keep the reports whose month is between 1 and 12, and add a `yyyymm` column."""
    return returns.where("ret_month BETWEEN 1 AND 12").withColumn(
        "yyyymm", F.expr("ret_year * 100 + ret_month")
    )


def get_latest_reports(returns: DataFrame) -> DataFrame:
    """Deduplicate to one `return_pct` per client and month by latest report, then latest load, then highest value."""
    valid_reports = filter_valid_month_reports(returns).select(
        "client_id", "yyyymm", "report_date", "loaded_at", "return_pct"
    )
    latest = last_per_key(
        valid_reports,
        ["client_id", "yyyymm"],
        ["report_date", "loaded_at", "return_pct"],
    )
    return latest.select("client_id", "yyyymm", "return_pct")


def build_compounded_returns(returns: DataFrame) -> DataFrame:
    """Compute each client's monthly return as a fraction, with rolling and period-to-date compounded returns.

    Windows are row-based, so a missing month extends them further back; only year-to-date is bounded by its
    calendar period. In the first month of a period, the to-date value equals that month's return, even if null.
    """
    partition_cols = ["client_id"]
    r_month = F.col("r_month")
    horizons = {
        name: compound_rates(r_month, trailing_rows_window(partition_cols, num_rows))
        for name, num_rows in ROLLING_HORIZONS.items()
    }
    for name, months in TO_DATE_HORIZONS.items():
        position = position_in_period("yyyymm", months)
        if name == "ytd":
            to_date_return = compound_rates(
                r_month, period_to_date_window(partition_cols, months)
            )
        else:
            to_date_return = compound_trailing_rates(
                r_month, partition_cols, position, months
            )
        horizons[name] = F.when(position == 1, r_month).otherwise(to_date_return)
    monthly = get_latest_reports(returns).selectExpr(
        "client_id", "yyyymm", "double(return_pct) / 100 AS r_month"
    )
    return monthly.withColumns({f"r_{name}": value for name, value in horizons.items()})


RETURNS = Table(
    "returns_compounded",
    build_compounded_returns,
    (MONTHLY_RETURNS,),
    key=("client_id", "yyyymm"),
)
RETURNS_JOB = Rebuild(RETURNS, bulk=DrivingInput(MONTHLY_RETURNS))
RETURN_HISTORY = "return_history"


def overwrite_returns_months(store: Store, returns: DataFrame) -> list[int]:
    """Overwrite only the month partitions of the stored history that `returns` covers, for all clients.

    The landing table is purged periodically, so a full rebuild would lose the older months.
    Return the months written.
    """
    step = TimedStep("returns_reload", RETURN_HISTORY)
    with store.publishing() as txn:
        written_months = txn.replace_partitions(
            RETURN_HISTORY, build_compounded_returns(returns), F.col("yyyymm")
        )
        preserved_count = replaced_count = 0
        if RETURN_HISTORY in store:
            preserved_months = set(store.partitions(RETURN_HISTORY)) - set(
                written_months
            )
            preserved_count, replaced_count = run_concurrently(
                store.spark,
                store.read(RETURN_HISTORY, preserved_months).count,
                store.read(RETURN_HISTORY, written_months).count,
            )
        step.record(txn, preserved=preserved_count, replaced=replaced_count)
    return [int(month) for month in written_months]


def returns_compounded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the compounded client returns."""
    return RETURNS_JOB.run(spark, data_dir, out_dir)


def returns_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    purged_on: date = date(2025, 1, 1),
) -> DataFrame:
    """Build the return history in two batches: the rows loaded before `purged_on`, then the rows loaded since.

    `is_fresh` flags the rows written by the second batch.
    """
    returns = MONTHLY_RETURNS.read(spark, data_dir)
    store = Store(spark, out_dir)
    overwrite_returns_months(store, returns.where(loaded_before(purged_on)))
    fresh_months = overwrite_returns_months(
        store, returns.where(~loaded_before(purged_on))
    )
    return store.read(RETURN_HISTORY).withColumn(
        "is_fresh", F.col("yyyymm").isin(fresh_months)
    )
