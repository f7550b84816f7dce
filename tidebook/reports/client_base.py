"""Client base reports: cohort retention, share of wallet and active client counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import safe_percent
from tidebook.functions.periods import month_index, yyyymm
from tidebook.plans.inputs import load
from tidebook.silver.wealth import PROFILE_HISTORY
from tidebook.sources.landed import CLIENT_SNAPSHOTS

# 2**14 registers give a standard error of about 0.8% with a sketch size of at most 16 KiB.
SKETCH_PRECISION = 14

# Per output column, the condition for including month `seen_in`'s sketch in the estimate `months_later` months on.
_SKETCH_WINDOWS = {
    "clients_month": "months_later = 0",
    "clients_ytd": "seen_in % 100 + months_later <= 12",
    "clients_12m": "months_later < 12",
}
_SHARE_BAND = """
    CASE WHEN sow_fraction = 0 THEN '0%' WHEN sow_fraction <= 0.25 THEN '1-25%'
         WHEN sow_fraction <= 0.5 THEN '26-50%' WHEN sow_fraction <= 0.75 THEN '51-75%'
         ELSE '76-100%' END AS share_band"""


def compute_cohort_retention(profiles: DataFrame) -> DataFrame:
    """Compute client count, retention and share of wallet per cohort on each month's last snapshot date.

    Profiles are scanned once. The aggregate has one row per date and cohort, so the calendar bounds its size.
    """
    is_first_snapshot = F.col("snap_date") == F.min("snap_date").over(
        Window.partitionBy("client_id")
    )
    daily_stats = (
        profiles.withColumn("is_debut", is_first_snapshot)
        .groupBy("snap_date", "cohort")
        .agg(
            F.count_if("is_debut").alias("debuts"),
            F.count("*").alias("clients"),
            F.expr("count_if(status = 'ATIVO') AS active"),
            F.avg("months_as_client").alias("mean_months"),
            F.avg("sow_fraction").alias("mean_sow"),
        )
    )
    cohort_stats = daily_stats.withColumn("yyyymm", yyyymm("snap_date")).withColumns(
        {
            "cohort_size": F.sum("debuts").over(Window.partitionBy("cohort")),
            "month_end": F.max("snap_date").over(Window.partitionBy("yyyymm")),
        }
    )
    retention_pct = safe_percent("active", "clients").alias("retention_pct")
    return cohort_stats.where("snap_date = month_end").select(
        "yyyymm",
        "cohort",
        "cohort_size",
        "clients",
        "active",
        retention_pct,
        "mean_months",
        "mean_sow",
    )


def count_wallet_share_bands(profiles: DataFrame) -> DataFrame:
    """Count clients with declared wealth per snapshot date and share-of-wallet band."""
    band_counts = (
        profiles.where("sow_fraction IS NOT NULL")
        .groupBy("snap_date", F.expr(_SHARE_BAND))
        .agg(F.count("*").alias("clients"))
    )
    # Window partitions are small: each date has one row per band.
    return band_counts.withColumn(
        "clients_pct",
        safe_percent("clients", F.sum("clients").over(Window.partitionBy("snap_date"))),
    )


def estimate_active_clients(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct active clients per segment for each month, year to date and trailing twelve months.

    A single pass builds one HyperLogLog sketch per segment and month. Each sketch is then merged into the
    estimates for its own month and the next eleven, so client IDs are never shuffled.
    """
    sketches = (
        snapshots.where("is_active")
        .groupBy("segment", yyyymm("snap_date").alias("seen_in"))
        .agg(F.hll_sketch_agg("client_id", SKETCH_PRECISION).alias("sketch"))
    )
    exploded_sketches = sketches.withColumn(
        "months_later", F.explode(F.sequence(F.lit(0), F.lit(11)))
    )
    estimates = exploded_sketches.groupBy(
        "segment", month_index("seen_in") + F.col("months_later")
    ).agg(
        F.expr("max(seen_in) FILTER (WHERE months_later = 0) AS yyyymm"),
        *(
            F.expr(
                f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE {condition})) AS {name}"
            )
            for name, condition in _SKETCH_WINDOWS.items()
        ),
    )
    return estimates.where("yyyymm IS NOT NULL").select(
        "segment", "yyyymm", *_SKETCH_WINDOWS
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report month-end retention and share of wallet for each client cohort."""
    return compute_cohort_retention(*load(spark, data_dir, out_dir, PROFILE_HISTORY))


def wallet_share_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report a histogram of share of wallet (the share of declared wealth held in house) per snapshot date."""
    return count_wallet_share_bands(*load(spark, data_dir, out_dir, PROFILE_HISTORY))


def approx_active_clients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report approximate active client counts per segment: monthly, year to date and trailing twelve months."""
    return estimate_active_clients(*load(spark, data_dir, out_dir, CLIENT_SNAPSHOTS))
