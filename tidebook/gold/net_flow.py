"""Monthly net money flow per adviser and per client."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import (
    MONEY_TYPE,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tidebook.functions.periods import count_month_boundaries, yyyymm
from tidebook.operators.joins import join_dimension
from tidebook.plans.catalog import Table
from tidebook.plans.inputs import open_catalog
from tidebook.silver.clients import CLIENT_DIM, UNDEFINED
from tidebook.silver.flows import GROSS_INFLOWS, REDEMPTIONS
from tidebook.silver.staff import ADVISERS, NO_UNIT, membership_as_of
from tidebook.sources.scratch import checkpoint

UNKNOWN_ADVISER = "Assessor não identificado"
UNKNOWN_CLIENT = "Cliente não identificado"
IS_REPORTED_FILTER = "as_of IS NOT NULL"


def sum_client_months(inflows: DataFrame, redemptions: DataFrame) -> DataFrame:
    """Aggregate both fact tables in one pass to one row per month, client and adviser.

    All other net flow tables derive from this one, so a client with millions of transactions is pre-aggregated
    map-side and distinct client counts become plain row counts.
    """
    is_inflow = F.col("is_inflow")
    transactions_df = inflows.withColumn("is_inflow", F.lit(True)).unionByName(
        redemptions.withColumn("is_inflow", F.lit(False))
    )
    return transactions_df.groupBy(
        yyyymm("flow_date").alias("yyyymm"), "client_id", "adviser_code"
    ).agg(
        sum_or_zero("total_amount", where=is_inflow).alias("inflow"),
        sum_or_zero("total_amount", where=~is_inflow).alias("redeemed"),
        sum_or_zero("transfer_amount").alias("net_transfer"),
        F.count_if(is_inflow).alias("n_inflows"),
        F.count_if(~is_inflow).alias("n_redemptions"),
        F.min("flow_date").alias("first_flow"),
        F.max(F.when(is_inflow, F.col("flow_date"))).alias("last_inflow"),
        F.max(F.when(~is_inflow, F.col("flow_date"))).alias("last_redemption"),
    )


def add_month_end_metrics(
    monthly_df: DataFrame, closings: DataFrame | None = None
) -> DataFrame:
    """Add net flow, mean transaction amounts and `as_of`, the month's last inflow date across all advisers.

    A month with no inflows has a null `as_of` and is not reported. The input is scanned twice unless `closings`
    (yyyymm, as_of) is provided, which is needed when the input holds only a subset of each month's rows.
    """
    if closings is None:
        closings = monthly_df.groupBy("yyyymm").agg(F.max("last_inflow").alias("as_of"))
    # Safe to broadcast: one row per calendar month.
    return monthly_df.join(F.broadcast(closings), "yyyymm", "left").withColumns(
        {
            "net_flow": (F.col("inflow") + F.col("redeemed")).cast(MONEY_TYPE),
            "mean_inflow": zero_if_null(safe_divide("inflow", "n_inflows")),
            "mean_redemption": zero_if_null(safe_divide("redeemed", "n_redemptions")),
        }
    )


def _adviser_labels() -> dict[str, Column]:
    return {
        "adviser_name": F.coalesce("person_name", F.lit(UNKNOWN_ADVISER)),
        "unit_name": F.coalesce(membership_as_of("as_of").unit_name, F.lit(NO_UNIT)),
    }


def build_client_flows(
    client_months: DataFrame, closings: DataFrame | None = None
) -> DataFrame:
    """Build flow amounts per month, client and adviser, including unreported months, before names are joined."""
    return add_month_end_metrics(
        checkpoint(client_months.drop("net_transfer")), closings
    )


def build_adviser_flows(client_months: DataFrame) -> DataFrame:
    """Aggregate flow amounts and client counts per `as_of` and adviser, before names are joined."""
    has_inflows = F.col("n_inflows") > 0
    has_redemptions = F.col("n_redemptions") > 0
    monthly_df = client_months.groupBy("yyyymm", "adviser_code").agg(
        *(
            sum_or_zero(amount_col).alias(amount_col)
            for amount_col in ("inflow", "redeemed", "net_transfer")
        ),
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("n_inflows", "n_redemptions")
        ),
        F.count_if(has_inflows).alias("clients_in"),
        F.count_if(has_redemptions).alias("clients_out"),
        F.count_if(has_inflows & has_redemptions).alias("clients_both"),
        F.count_if(~has_redemptions).alias("clients_only_in"),
        F.count_if(~has_inflows).alias("clients_only_out"),
        F.max("last_inflow").alias("last_inflow"),
    )
    return add_month_end_metrics(checkpoint(monthly_df)).where(IS_REPORTED_FILTER)


def build_net_flow_by_adviser(
    adviser_flows: DataFrame, advisers: DataFrame
) -> DataFrame:
    """Enrich adviser flows with the adviser's name, employment status and unit on the `as_of` date."""
    status = (
        F.when(F.isnull("crm_id"), UNDEFINED)
        .when(F.isnull("ended_on"), "Ativo")
        .otherwise("Inativo")
    )
    return (
        adviser_flows.join(advisers, "adviser_code", "left")
        .withColumns(_adviser_labels())
        .select(
            "as_of",
            "adviser_code",
            "crm_id",
            "adviser_name",
            status.alias("adviser_status"),
            "unit_name",
            "inflow",
            "redeemed",
            "net_flow",
            (F.col("net_flow") - F.col("net_transfer"))
            .cast(MONEY_TYPE)
            .alias("net_cash"),
            "net_transfer",
            "mean_inflow",
            "mean_redemption",
            "clients_in",
            "clients_out",
            "clients_both",
            "clients_only_in",
            "clients_only_out",
        )
    )


def build_flow_histories(dated: DataFrame) -> DataFrame:
    """Aggregate the `first_flow`, `last_inflow` and `last_redemption` dates to one row per client."""
    return dated.groupBy("client_id").agg(
        F.min("first_flow").alias("first_flow"),
        F.max("last_inflow").alias("last_inflow"),
        F.max("last_redemption").alias("last_redemption"),
    )


def build_net_flow_by_client(
    client_flows: DataFrame,
    histories: DataFrame,
    clients: DataFrame,
    advisers: DataFrame,
) -> DataFrame:
    """Enrich client flows with names, tenure, and the client's all-time first and last transaction dates."""
    profiles_df = histories.join(
        clients.select("client_id", "client_name", "client_type", "signup_date"),
        "client_id",
        "left",
    )
    amounts_df = client_flows.where(IS_REPORTED_FILTER).drop(
        "first_flow", "last_inflow", "last_redemption"
    )
    careers_df = advisers.select("adviser_code", "person_name", "career")
    # Join advisers last to keep their names out of the shuffle on client_id.
    enriched_df = join_dimension(
        amounts_df.join(profiles_df, "client_id"),
        careers_df,
        ["adviser_code"],
        keys_like=amounts_df,
    )
    return enriched_df.withColumns(_adviser_labels()).select(
        "as_of",
        "client_id",
        "adviser_code",
        F.coalesce("client_name", F.lit(UNKNOWN_CLIENT)).alias("client_name"),
        F.coalesce("client_type", F.lit(UNDEFINED)).alias("client_type"),
        "adviser_name",
        "unit_name",
        "inflow",
        "redeemed",
        "net_flow",
        "n_inflows",
        "n_redemptions",
        "mean_inflow",
        "mean_redemption",
        count_month_boundaries("signup_date", "as_of").alias("months_as_client"),
        "first_flow",
        "last_inflow",
        "last_redemption",
    )


CLIENT_MONTHS = Table("client_months", sum_client_months, (GROSS_INFLOWS, REDEMPTIONS))
ADVISER_FLOWS = Table("adviser_flows", build_adviser_flows, (CLIENT_MONTHS,))
CLIENT_FLOWS = Table("client_flows", build_client_flows, (CLIENT_MONTHS,))
FLOW_HISTORIES = Table("flow_histories", build_flow_histories, (CLIENT_FLOWS,))
NET_FLOW_BY_ADVISER = Table(
    "net_flow_by_adviser",
    build_net_flow_by_adviser,
    (ADVISER_FLOWS, ADVISERS),
    key=("as_of", "adviser_code"),
)
NET_FLOW_BY_CLIENT = Table(
    "net_flow_by_client",
    build_net_flow_by_client,
    (CLIENT_FLOWS, FLOW_HISTORIES, CLIENT_DIM, ADVISERS),
    key=("as_of", "client_id", "adviser_code"),
)


def net_flow_by_adviser(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly net flow per adviser, with client counts, mean transaction amounts, status and unit."""
    return open_catalog(spark, data_dir, out_dir).build(NET_FLOW_BY_ADVISER)


def net_flow_by_client(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build monthly net flow per client and adviser, with tenure, transaction counts and first and last flow dates."""
    return open_catalog(spark, data_dir, out_dir).build(NET_FLOW_BY_CLIENT)
