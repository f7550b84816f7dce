"""Client net flow reports: withdrawal streaks, yearly rankings and comparison by client type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import safe_divide, sum_or_zero
from tidebook.gold.net_flow import CLIENT_FLOWS, IS_REPORTED_FILTER
from tidebook.operators.ranking import RankSpec, with_ranks
from tidebook.plans.inputs import load
from tidebook.silver.clients import CLIENT_DIM, UNDEFINED
from tidebook.sources.scratch import checkpoint


def find_negative_flow_streaks(
    client_flows: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find each client's streaks of at least `min_months` months of negative net flow.

    Months with no activity do not break a streak.
    """
    monthly_flows = (
        client_flows.where(IS_REPORTED_FILTER)
        .groupBy("client_id", "as_of")
        .agg(sum_or_zero("net_flow").alias("net_flow"))
    )
    client_window = Window.partitionBy("client_id").orderBy("as_of")
    flows_with_streak_id = monthly_flows.withColumns(
        {
            "breaks_so_far": F.count_if(F.col("net_flow") >= 0).over(client_window),
            "is_last": F.lead("as_of").over(client_window).isNull(),
        }
    )
    streaks = (
        flows_with_streak_id.where("net_flow < 0")
        .groupBy("client_id", "breaks_so_far")
        .agg(
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            F.count("*").alias("months"),
            sum_or_zero("net_flow").alias("net_flow"),
            F.bool_or("is_last").alias("is_ongoing"),
        )
    )
    return streaks.where(F.col("months") >= min_months).drop("breaks_so_far")


def aggregate_client_years(client_flows: DataFrame, clients: DataFrame) -> DataFrame:
    """Aggregate flows per client and calendar year, adding client type and counts of active months and advisers."""
    sum_columns = ("net_flow", "inflow", "redeemed", "n_inflows", "n_redemptions")
    yearly_flows = (
        client_flows.where(IS_REPORTED_FILTER)
        .groupBy("client_id", F.year("as_of").alias("flow_year"))
        .agg(
            *(sum_or_zero(name).alias(name) for name in sum_columns),
            # Count months with a bitmask: a second distinct count would make Spark duplicate rows (Expand).
            F.expr("bigint(bit_count(bit_or(shiftleft(1, month(as_of))))) AS months"),
            F.count_distinct("adviser_code").alias("advisers"),
        )
    )
    return yearly_flows.join(
        clients.select("client_id", "client_type"), "client_id", "left"
    ).fillna(UNDEFINED, "client_type")


def rank_client_years(client_years: DataFrame) -> DataFrame:
    """Rank clients by net flow within each year, both overall and by client type."""
    yearly_flows = checkpoint(
        client_years.selectExpr(
            "client_id",
            "flow_year",
            "client_type",
            "net_flow",
            "months",
            "advisers",
            "advisers > 3 AS is_hopping",
        )
    )
    overall_spec = RankSpec(["flow_year"], "net_flow")
    by_type_spec = RankSpec(["flow_year", "client_type"], "net_flow")
    return with_ranks(
        yearly_flows, {"place": overall_spec, "place_in_type": by_type_spec}
    )


def compare_client_types(client_years: DataFrame) -> DataFrame:
    """Compute client count, net flow and mean ticket sizes per year and type (individual, company or undefined)."""
    return client_years.groupBy("flow_year", "client_type").agg(
        F.count("*").alias("clients"),
        sum_or_zero("net_flow").alias("net_flow"),
        safe_divide(F.sum("inflow"), F.sum("n_inflows")).alias("mean_inflow"),
        safe_divide(F.sum("redeemed"), F.sum("n_redemptions")).alias("mean_redemption"),
    )


def redemption_streaks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, min_months: int = 3
) -> DataFrame:
    """Report at-risk clients with at least `min_months` consecutive periods of net withdrawals."""
    return find_negative_flow_streaks(
        *load(spark, data_dir, out_dir, CLIENT_FLOWS), min_months
    )


def client_flow_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all clients by yearly net flow, flagging those with more than three advisers in the year."""
    return rank_client_years(
        aggregate_client_years(
            *load(spark, data_dir, out_dir, CLIENT_FLOWS, CLIENT_DIM)
        )
    )


def flow_by_client_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare yearly net flow and ticket size between individuals and companies."""
    return compare_client_types(
        aggregate_client_years(
            *load(spark, data_dir, out_dir, CLIENT_FLOWS, CLIENT_DIM)
        )
    )
