"""Client 360 table for dashboards and models, with one row per client and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null, sum_or_zero
from tidebook.functions.periods import yyyymm
from tidebook.gold.net_flow import CLIENT_FLOWS, IS_REPORTED_FILTER
from tidebook.gold.wealth import WEALTH_BY_CLIENT
from tidebook.plans.catalog import Table
from tidebook.plans.rebuild import Rebuild
from tidebook.silver.benchmark import BENCHMARK
from tidebook.silver.clients import CLIENT_DIM
from tidebook.silver.returns import RETURNS
from tidebook.silver.surveys import SURVEY_FACT
from tidebook.silver.wealth import PROFILE_HISTORY

_CLIENT_MONTH_KEY = ["client_id", "yyyymm"]
AMOUNT_COLUMNS = ("inflow", "redeemed", "net_flow")


def _collect_score_histories(surveys: DataFrame) -> DataFrame:
    """Collect each client's `answers`, newest first, keeping only the latest per month to bound the array size."""
    scored_df = surveys.dropna(subset=["client_id", "adviser_class", "answered_on"])
    latest_answer = F.max(F.struct("answered_on", "survey_id", "adviser_score")).alias(
        "answer"
    )
    monthly_df = scored_df.groupBy("client_id", yyyymm("answered_on")).agg(
        latest_answer
    )
    return monthly_df.groupBy("client_id").agg(
        F.sort_array(F.collect_list("answer"), asc=False).alias("answers")
    )


def build_client_360(
    wealth: DataFrame,
    profiles: DataFrame,
    client_flows: DataFrame,
    returns: DataFrame,
    benchmark: DataFrame,
    clients: DataFrame,
    surveys: DataFrame,
    colocated: bool = False,
) -> DataFrame:
    """Build one row per client and month with wealth or flows, adding returns and the latest score as of that month.

    Set `colocated` when the inputs are bucketed by client. This avoids a full outer join, which would lose the
    partitioning and force another shuffle.
    """
    snapshot_key = ["client_id", "snap_date"]
    month_end_df = (
        wealth.select(
            *snapshot_key, "adviser_code", "unit_name", "net_wealth", "potential"
        )
        .join(
            profiles.select(*snapshot_key, "status", "months_as_client"),
            snapshot_key,
            "left",
        )
        .withColumn("yyyymm", yyyymm("snap_date"))
    )
    flows_df = (
        client_flows.where(IS_REPORTED_FILTER)
        .groupBy(_CLIENT_MONTH_KEY)
        .agg(*(sum_or_zero(name).alias(name) for name in AMOUNT_COLUMNS))
    )
    # Reduce to one row per calendar month; the value is the same on every day of the month.
    monthly_benchmark_df = benchmark.groupBy("yyyymm").agg(
        F.max("r_12m").alias("benchmark_12m")
    )
    latest_answer = F.get(
        F.filter(
            "answers", lambda answer: yyyymm(answer.answered_on) <= F.col("yyyymm")
        ),
        0,
    )

    def enrich(client_months_df: DataFrame) -> DataFrame:
        return (
            client_months_df.join(
                returns.select(*_CLIENT_MONTH_KEY, "r_month", "r_12m"),
                _CLIENT_MONTH_KEY,
                "left",
            )
            .join(F.broadcast(monthly_benchmark_df), "yyyymm", "left")
            .join(
                clients.select("client_id", "client_name", "client_type"),
                "client_id",
                "left",
            )
            .join(_collect_score_histories(surveys), "client_id", "left")
            .withColumn("answer", latest_answer)
            .select(
                *_CLIENT_MONTH_KEY,
                "client_name",
                "client_type",
                "adviser_code",
                "unit_name",
                "status",
                "months_as_client",
                "net_wealth",
                "potential",
                *(zero_if_null(name).alias(name) for name in AMOUNT_COLUMNS),
                "r_month",
                "r_12m",
                "benchmark_12m",
                F.col("answer.adviser_score").alias("last_score"),
                F.col("answer.answered_on").alias("last_answered_on"),
            )
        )

    if not colocated:
        return enrich(month_end_df.join(flows_df, _CLIENT_MONTH_KEY, "full"))
    unmatched_flows_df = flows_df.join(month_end_df, _CLIENT_MONTH_KEY, "left").where(
        "snap_date IS NULL"
    )
    return enrich(month_end_df.join(flows_df, _CLIENT_MONTH_KEY, "left")).union(
        enrich(unmatched_flows_df)
    )


CLIENT_360 = Table(
    "client_360",
    build_client_360,
    (
        WEALTH_BY_CLIENT,
        PROFILE_HISTORY,
        CLIENT_FLOWS,
        RETURNS,
        BENCHMARK,
        CLIENT_DIM,
        SURVEY_FACT,
    ),
    key=tuple(_CLIENT_MONTH_KEY),
)


def client_360(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of each client's monthly wealth, flows, return against the benchmark and latest score."""
    return Rebuild(CLIENT_360).run(spark, data_dir, out_dir)
