"""Client wealth reports: distribution, growth, top clients and prospects."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import WEALTH_TYPE, mean, safe_percent, sum_or_zero
from tidebook.functions.periods import count_month_boundaries, yyyymm
from tidebook.gold.wealth import MONTH_END_WEALTH, WEALTH_BANDS
from tidebook.operators.latest import filter_to_latest
from tidebook.operators.ranking import top_n_per_group
from tidebook.plans.inputs import load
from tidebook.silver.clients import CURRENT_REGISTER, deduplicate_daily_snapshots
from tidebook.sources.landed import CLIENT_SNAPSHOTS

_IS_PROSPECT = "sow_pct < 30 AND potential > 1000000"


def find_top_prospects(month_end_wealth: DataFrame, places: int = 50) -> DataFrame:
    """Return each month's top `places` clients by external wealth, among those with a low share of wallet."""
    prospects = month_end_wealth.where(_IS_PROSPECT).withColumn(
        "yyyymm", yyyymm("snap_date")
    )
    return top_n_per_group(
        prospects, ["yyyymm"], [F.desc("potential"), F.asc("client_id")], places
    ).select(
        "yyyymm",
        "place",
        "client_id",
        "adviser_code",
        "net_wealth",
        "declared_total",
        "sow_pct",
        "potential",
    )


def summarise_wealth_bands(month_end_wealth: DataFrame) -> DataFrame:
    """Aggregate client count and wealth per month and wealth band."""
    band_stats = month_end_wealth.groupBy(
        yyyymm("snap_date").alias("yyyymm"), "wealth_band"
    ).agg(
        F.count("*").alias("clients"),
        sum_or_zero("net_wealth", WEALTH_TYPE).alias("net_wealth"),
        mean("net_wealth").alias("mean_wealth"),
        mean("sow_pct").alias("mean_sow_pct"),
    )
    # Window partitions are small: each month has one row per band.
    monthly_client_count = F.sum("clients").over(Window.partitionBy("yyyymm"))
    return band_stats.select(
        "yyyymm",
        F.array_position(F.lit(list(WEALTH_BANDS)), F.col("wealth_band"))
        .cast("int")
        .alias("band_no"),
        "wealth_band",
        "clients",
        safe_percent("clients", monthly_client_count).alias("clients_pct"),
        "net_wealth",
        "mean_wealth",
        "mean_sow_pct",
    )


def compute_wealth_growth(
    month_end_wealth: DataFrame, min_months: int = 6
) -> DataFrame:
    """Compute first and latest wealth and mean monthly change for clients with at least `min_months` of history."""
    client_stats = month_end_wealth.groupBy("client_id").agg(
        F.count("*").alias("months"),
        F.min_by("net_wealth", "snap_date").alias("first_wealth"),
        F.max_by("net_wealth", "snap_date").alias("latest_wealth"),
        mean("change_1").alias("mean_change_pct"),
    )
    return client_stats.where(F.col("months") >= min_months)


def find_largest_clients(snapshots: DataFrame, places: int = 100) -> DataFrame:
    """Return the top `places` active clients by in-house wealth in the latest snapshot."""
    output_columns = ("segment", "net_wealth", "declared_wealth", "revenue_month")
    latest_snapshot = deduplicate_daily_snapshots(
        filter_to_latest(snapshots, "snap_date"),
        *output_columns,
        "signup_date",
        "is_active"
    )
    tenure_months = count_month_boundaries("signup_date", "snap_date").alias(
        "months_as_client"
    )
    active_clients = latest_snapshot.where("is_active").select(
        "client_id", "adviser_code", *output_columns, tenure_months
    )
    return active_clients.orderBy(F.desc("net_wealth"), "client_id").limit(places)


def summarise_declared_wealth(current_register: DataFrame) -> DataFrame:
    """Aggregate declared wealth by adviser, by segment and by fee model.

    The adviser breakdown includes only clients with positive declared wealth.
    """
    unpivoted = current_register.unpivot(
        "declared_total", ["adviser_code", "segment", "fee_based"], "dimension", "value"
    )
    label = F.expr("coalesce(lower(trim(value)), '') AS label")
    return (
        unpivoted.where("dimension <> 'adviser_code' OR declared_total > 0")
        .groupBy("dimension", label)
        .agg(
            F.count("*").alias("clients"),
            sum_or_zero("declared_total").alias("declared_total"),
            mean("declared_total").alias("mean_declared"),
        )
    )


def wealth_opportunities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = 50
) -> DataFrame:
    """Report each month's top `places` prospects by capture potential."""
    return find_top_prospects(*load(spark, data_dir, out_dir, MONTH_END_WEALTH), places)


def wealth_band_distribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the monthly distribution of clients and wealth across wealth bands."""
    return summarise_wealth_bands(*load(spark, data_dir, out_dir, MONTH_END_WEALTH))


def wealth_evolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_months: int = 6
) -> DataFrame:
    """Report wealth growth for each client with at least `min_months` of history."""
    return compute_wealth_growth(
        *load(spark, data_dir, out_dir, MONTH_END_WEALTH), min_months
    )


def top_clients_by_wealth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = 100
) -> DataFrame:
    """Report the network's top `places` active clients by in-house wealth."""
    return find_largest_clients(
        *load(spark, data_dir, out_dir, CLIENT_SNAPSHOTS), places
    )


def register_breakdown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report declared wealth by adviser, by segment and by fee model."""
    return summarise_declared_wealth(*load(spark, data_dir, out_dir, CURRENT_REGISTER))
