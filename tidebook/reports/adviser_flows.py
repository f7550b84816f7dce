"""Net flow by adviser, by channel and for the whole network."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import (
    MONEY_TYPE,
    zero_if_null,
    safe_percent,
    sum_or_zero,
)
from tidebook.functions.periods import yyyymm
from tidebook.gold.net_flow import ADVISER_FLOWS, NET_FLOW_BY_ADVISER
from tidebook.operators.ranking import top_n_per_group
from tidebook.plans.inputs import load
from tidebook.sources.landed import FLOW_LEDGER, PEOPLE


def aggregate_network_flows(adviser_flows_df: DataFrame) -> DataFrame:
    """Aggregate inflow, redemptions and net flow per month across the whole network."""
    return adviser_flows_df.groupBy("as_of").agg(
        F.count("*").alias("advisers"),
        *(
            sum_or_zero(amount).alias(amount)
            for amount in ("inflow", "redeemed", "net_flow")
        )
    )


def rank_top_advisers(net_flows_df: DataFrame, places: int = 20) -> DataFrame:
    """Return each month's top advisers by net flow, with their share of the month's total inflow."""
    # One row per calendar month, so small enough to broadcast.
    totals_df = aggregate_network_flows(net_flows_df).selectExpr(
        "as_of", "inflow AS month_inflow"
    )
    top_advisers_df = top_n_per_group(
        net_flows_df, ["as_of"], [F.desc("net_flow")], places
    )
    return top_advisers_df.join(F.broadcast(totals_df), "as_of").select(
        "as_of",
        "adviser_code",
        "adviser_name",
        "unit_name",
        "net_flow",
        "clients_in",
        F.col("place").cast("bigint"),
        safe_percent("inflow", "month_inflow").alias("inflow_share_pct"),
    )


def flag_advisers_at_risk(
    adviser_flows_df: DataFrame, people_df: DataFrame, run_date: date
) -> DataFrame:
    """Compute risk indicators per active adviser: negative months, withdrawal-only clients and three months of inactivity."""
    is_negative = F.col("net_flow") < 0
    withdrawal_only_count = F.sum("clients_only_out")
    metrics_df = adviser_flows_df.groupBy("adviser_code").agg(
        F.count_if(is_negative).alias("negative_months"),
        sum_or_zero("net_flow", where=is_negative).alias("negative_sum"),
        F.when(
            withdrawal_only_count > 5,
            safe_percent(withdrawal_only_count, F.sum("clients_in")),
        ).alias("only_out_pct"),
        F.max("as_of").alias("last_as_of"),
    )
    active_advisers_df = people_df.where(
        "adviser_code IS NOT NULL AND ended_on IS NULL"
    )
    return active_advisers_df.join(metrics_df, "adviser_code", "left").select(
        "crm_id",
        "adviser_code",
        zero_if_null("negative_months").alias("negative_months"),
        zero_if_null("negative_sum").alias("negative_sum"),
        (zero_if_null("negative_months") > 3).alias("is_draining"),
        "only_out_pct",
        "last_as_of",
        (
            F.isnull("last_as_of")
            | (F.col("last_as_of") < F.add_months(F.lit(run_date), -3))
        ).alias("is_idle"),
    )


def aggregate_by_channel(ledger_df: DataFrame) -> DataFrame:
    """Aggregate inflow, outflow and net flow per channel and month, with a running total. Amounts keep their stored sign."""
    direction = F.col("direction")
    monthly_df = ledger_df.groupBy("channel", yyyymm("flow_date").alias("yyyymm")).agg(
        F.count("*").alias("operations"),
        F.count_distinct("client_id").alias("clients"),
        sum_or_zero("amount", where=direction == 1).alias("inflow"),
        sum_or_zero("amount", where=direction == -1).alias("outflow"),
    )
    net_flow = F.col("inflow") + F.col("outflow")
    running_total = F.sum(net_flow).over(
        Window.partitionBy("channel").orderBy("yyyymm")
    )
    return monthly_df.withColumns(
        {
            "net_flow": net_flow.cast(MONEY_TYPE),
            "running_net": running_total.cast(MONEY_TYPE),
        }
    )


def network_flow_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return monthly inflow, redemptions and net flow across all advisers."""
    return aggregate_network_flows(*load(spark, data_dir, out_dir, ADVISER_FLOWS))


def adviser_league(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, places: int = 20
) -> DataFrame:
    """Return the top advisers by net flow for each month."""
    return rank_top_advisers(
        *load(spark, data_dir, out_dir, NET_FLOW_BY_ADVISER), places
    )


def adviser_flow_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_date: date = date(2025, 7, 15),
) -> DataFrame:
    """Flag active advisers with repeated net outflows or no recent flows."""
    return flag_advisers_at_risk(
        *load(spark, data_dir, out_dir, ADVISER_FLOWS, PEOPLE), run_date
    )


def flow_by_channel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return monthly cash flow per payment channel."""
    return aggregate_by_channel(*load(spark, data_dir, out_dir, FLOW_LEDGER))
