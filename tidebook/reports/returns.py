"""Portfolio return reports: monthly client rankings and quartiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.operators.ranking import with_rank
from tidebook.plans.inputs import load
from tidebook.silver.returns import get_latest_reports
from tidebook.sources.landed import MONTHLY_RETURNS
from tidebook.sources.scratch import checkpoint

# Each quartile's rank error is at most 1 / QUARTILE_ACCURACY of the month's client count.
QUARTILE_ACCURACY = 1000


def _get_latest_returns(returns: DataFrame) -> DataFrame:
    return get_latest_reports(returns.where("return_pct IS NOT NULL"))


def rank_returns(returns: DataFrame) -> DataFrame:
    """Compute each client's exact rank by return within each month."""
    return with_rank(
        checkpoint(_get_latest_returns(returns)),
        ["yyyymm"],
        "return_pct",
        "place",
        size="participants",
    )


def estimate_quartiles(returns: DataFrame) -> DataFrame:
    """Estimate monthly return quartiles with a mergeable sketch. Results are observed values, not interpolated."""
    quartiles = F.percentile_approx("return_pct", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    return (
        _get_latest_returns(returns)
        .groupBy("yyyymm")
        .agg(
            F.count("*").alias("clients"),
            quartiles[0].alias("q25"),
            quartiles[1].alias("q50"),
            quartiles[2].alias("q75"),
        )
    )


def client_return_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all clients by portfolio return for each month."""
    return rank_returns(*load(spark, data_dir, out_dir, MONTHLY_RETURNS))


def approx_return_quartiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report approximate monthly return quartiles, for benchmarking a client without a full ranking."""
    return estimate_quartiles(*load(spark, data_dir, out_dir, MONTHLY_RETURNS))
