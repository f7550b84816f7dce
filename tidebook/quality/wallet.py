"""Sanity checks on wealth and share of wallet in the trusted tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import WEALTH_TYPE, sum_or_zero
from tidebook.plans.inputs import load
from tidebook.silver.wealth import PROFILE_HISTORY, WEALTH_FACT
from tidebook.sources.scratch import checkpoint


def find_excess_wallet_shares(wealth_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the daily client snapshots with a share of wallet above 100 percent, flagging the `top_n` highest."""
    output_cols = (
        "client_id",
        "snap_date",
        "adviser_code",
        "net_wealth",
        "declared_total",
        "sow_pct",
        "external_wealth",
    )
    excess_df = checkpoint(wealth_df.where("sow_pct > 100").select(*output_cols))
    sort_key = F.struct(
        (-F.col("sow_pct")).alias("shortfall"), "client_id", "snap_date"
    )
    cutoff = (
        excess_df.select(sort_key.alias("place"))
        .orderBy("place")
        .limit(top_n)
        .agg(F.max("place"))
        .scalar()
    )
    return excess_df.withColumn("is_worst", sort_key <= cutoff)


def summarise_wallet_profiles(profiles_df: DataFrame) -> DataFrame:
    """Aggregate clients, wealth and mean share of wallet by status for every date, and by company segment for the latest."""
    unpivoted_df = profiles_df.unpivot(
        ["snap_date", "net_wealth", "sow_fraction"],
        ["status", "company_segment"],
        "dimension",
        "label",
    )
    grouped = unpivoted_df.dropna(subset="label").groupBy(
        "dimension", "snap_date", F.lower(F.trim("label")).alias("label")
    )
    metrics_df = checkpoint(
        grouped.agg(
            F.count("*").alias("clients"),
            sum_or_zero("net_wealth", WEALTH_TYPE).alias("net_wealth"),
            (100 * F.avg("sow_fraction")).alias("mean_sow_pct"),
        )
    )
    is_latest = F.col("snap_date") == metrics_df.agg(F.max("snap_date")).scalar()
    return metrics_df.where((F.col("dimension") == "status") | is_latest)


def wallet_share_excess(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the daily snapshots in which a client's in-house wealth exceeds their declared total."""
    return find_excess_wallet_shares(*load(spark, data_dir, out_dir, WEALTH_FACT))


def wealth_by_status_and_segment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Break down clients and wealth by active/inactive status over time, and by company segment on the latest date."""
    return summarise_wallet_profiles(*load(spark, data_dir, out_dir, PROFILE_HISTORY))
