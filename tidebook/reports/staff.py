"""Staff reports: roster, headcount, effort metrics and adviser books of business."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import WEALTH_TYPE, mean, sum_or_zero
from tidebook.ingest.tables import EFFORT
from tidebook.operators.joins import join_dimension
from tidebook.operators.ranking import with_rank
from tidebook.plans.inputs import load
from tidebook.silver.staff import STAFF, current_membership, explode_memberships
from tidebook.sources.landed import CLIENT_SNAPSHOTS, ORG_UNITS, PEOPLE
from tidebook.sources.scratch import checkpoint

ASSET_CLASSES = ("fixed_income", "equities", "funds", "real_estate", "pension")
# Minimum number of active clients for the mean product count to be meaningful.
MIN_CLIENTS_FOR_MEAN = 10


def compute_average_effort(effort: DataFrame) -> DataFrame:
    """Compute monthly means of effort and its prospecting and relationship components across all advisers."""
    mean_exprs = (
        mean(name).alias(f"mean_{name}")
        for name in ("effort", "prospecting", "relationship")
    )
    return effort.groupBy("yyyymm").agg(F.count("*").alias("advisers"), *mean_exprs)


def rank_effort(effort: DataFrame) -> DataFrame:
    """Rank advisers by effort per month, adding the change from their previous record and the monthly mean."""
    previous_effort = F.lag("effort").over(
        Window.partitionBy("adviser_code").orderBy("yyyymm")
    )
    effort_with_change = checkpoint(
        effort.select(
            "adviser_code",
            "yyyymm",
            "effort",
            (F.col("effort") - previous_effort).alias("effort_change"),
        )
    )
    # Small enough to broadcast: one row per calendar month.
    monthly_means = effort_with_change.groupBy("yyyymm").agg(
        mean("effort").alias("month_mean")
    )
    ranked = with_rank(effort_with_change, ["yyyymm"], "effort", "place").join(
        F.broadcast(monthly_means), "yyyymm"
    )
    return ranked.select(
        "adviser_code", "yyyymm", "effort", "place", "effort_change", "month_mean"
    )


def build_roster(
    staff: DataFrame, units: DataFrame, snapshots: DataFrame, run_year: int
) -> DataFrame:
    """Build the staff roster with tenure, current unit, chronological unit history and a `has_clients` flag."""
    sorted_memberships = F.sort_array(F.collect_list(F.struct("entered_on", "unit_id")))
    unit_histories = (
        explode_memberships(units)
        .groupBy("crm_id")
        .agg(sorted_memberships["unit_id"].alias("unit_history"))
    )
    advisers_with_clients = snapshots.selectExpr(
        "adviser_code", "true AS has_clients"
    ).distinct()
    return join_dimension(
        staff.join(unit_histories, "crm_id", "left"),
        advisers_with_clients,
        ["adviser_code"],
    ).select(
        "crm_id",
        "person_name",
        "adviser_level",
        F.isnull("ended_on").alias("is_active"),
        (run_year - F.year("started_on")).alias("tenure_years"),
        current_membership().unit_id.alias("unit_id"),
        F.coalesce("unit_history", F.array()).alias("unit_history"),
        F.isnotnull("has_clients").alias("has_clients"),
    )


def count_advisers_by_level(people: DataFrame) -> DataFrame:
    """Count total, active and inactive advisers per level."""
    return (
        people.where("adviser_code IS NOT NULL")
        .groupBy("adviser_level")
        .agg(
            F.count("*").alias("advisers"),
            F.count_if(F.isnull("ended_on")).alias("active"),
            F.count("ended_on").alias("inactive"),
        )
    )


def summarise_adviser_books(snapshots: DataFrame) -> DataFrame:
    """Aggregate wealth, net flow, revenue, active clients and products per client by adviser and snapshot date."""
    product_count_sql = " + ".join(
        f"IF({asset_class} > 0, 1, 0)" for asset_class in ASSET_CLASSES
    )
    mean_products = F.expr(
        f"avg(IF(net_wealth > 0, {product_count_sql}, 0)) FILTER (WHERE is_active)"
    )
    active_clients = F.count_if("is_active")
    return snapshots.groupBy("adviser_code", "snap_date").agg(
        *(
            sum_or_zero(name, WEALTH_TYPE).alias(name)
            for name in ("net_wealth", "net_flow_month", "revenue_month")
        ),
        active_clients.alias("active_clients"),
        F.when(active_clients >= MIN_CLIENTS_FOR_MEAN, mean_products).alias(
            "mean_products"
        ),
    )


def effort_averages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report network-wide mean effort per month, split into prospecting and relationship work."""
    return compute_average_effort(*load(spark, data_dir, out_dir, EFFORT))


def effort_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the monthly adviser effort ranking, with the change from the previous value and the overall mean."""
    return rank_effort(*load(spark, data_dir, out_dir, EFFORT))


def staff_roster(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run_year: int = 2025
) -> DataFrame:
    """Report each staff member's tenure, current unit, membership history and whether they have clients."""
    return build_roster(
        *load(spark, data_dir, out_dir, STAFF, ORG_UNITS, CLIENT_SNAPSHOTS), run_year
    )


def staff_by_level(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report adviser headcount per level."""
    return count_advisers_by_level(*load(spark, data_dir, out_dir, PEOPLE))


def adviser_book_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report each adviser's book of business per snapshot date. A client with two advisers counts for both."""
    return summarise_adviser_books(*load(spark, data_dir, out_dir, CLIENT_SNAPSHOTS))
