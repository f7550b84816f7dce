"""Satisfaction survey reports: response rates, status funnel, complaints and NPS by reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import safe_percent
from tidebook.functions.periods import yyyymm
from tidebook.operators.shares import with_percent_of_total
from tidebook.plans.inputs import load
from tidebook.silver.surveys import DETRACTOR, PROMOTER, SURVEY_FACT

_IS_COMPLAINT = f"adviser_class = '{DETRACTOR}' AND length(rtrim(remark)) > 10"
_POOLED_NPS = f"""
    try_divide(100 * (count_if(adviser_class = '{PROMOTER}') - count_if(adviser_class = '{DETRACTOR}')),
               count(adviser_class)) AS pooled_nps"""


def summarise_responses(surveys: DataFrame) -> DataFrame:
    """Compute all-time response rate, days to respond, pooled NPS (-100 to 100) and complaint count per adviser."""
    response_days = F.datediff("answered_on", "delivered_on")
    return (
        surveys.where("adviser_code IS NOT NULL")
        .groupBy("adviser_code")
        .agg(
            F.count("*").alias("surveys"),
            F.count("answered_on").alias("answered"),
            safe_percent(F.count("answered_on"), F.count("*")).alias("response_pct"),
            F.avg(response_days).alias("mean_days"),
            F.min(response_days).alias("min_days"),
            F.max(response_days).alias("max_days"),
            F.expr(_POOLED_NPS),
            F.count_if(F.expr(_IS_COMPLAINT)).alias("complaints"),
        )
    )


def count_survey_statuses(surveys: DataFrame) -> DataFrame:
    """Count surveys by delivery month and status, with each status's share of the monthly total."""
    delivered_surveys = surveys.where("delivered_on IS NOT NULL")
    status_counts = delivered_surveys.groupBy(
        yyyymm("delivered_on").alias("yyyymm"), "status"
    ).agg(F.count("*").alias("surveys"))
    return with_percent_of_total(status_counts, "surveys", within=["yyyymm"])


def list_complaints(surveys: DataFrame) -> DataFrame:
    """Return detractor responses with a remark longer than 10 characters, ignoring trailing spaces."""
    return surveys.where(_IS_COMPLAINT).select(
        "survey_id",
        "client_id",
        "adviser_code",
        "answered_on",
        "adviser_score",
        "reason",
        "remark",
    )


def compute_nps_by_reason(surveys: DataFrame) -> DataFrame:
    """Compute response count, distinct adviser count and pooled NPS for each reason given by clients."""
    return (
        surveys.where("reason IS NOT NULL")
        .groupBy("reason")
        .agg(
            F.count("*").alias("answers"),
            F.count_distinct("adviser_code").alias("advisers"),
            F.expr(_POOLED_NPS),
        )
    )


def survey_response_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report response rate, response time, pooled net promoter score and complaints per adviser."""
    return summarise_responses(*load(spark, data_dir, out_dir, SURVEY_FACT))


def survey_status_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report monthly survey counts by status (bounced, expired, completed, etc.)."""
    return count_survey_statuses(*load(spark, data_dir, out_dir, SURVEY_FACT))


def survey_complaints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the full text of detractor complaints for follow-up."""
    return list_complaints(*load(spark, data_dir, out_dir, SURVEY_FACT))


def nps_by_reason(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the net promoter score by response reason."""
    return compute_nps_by_reason(*load(spark, data_dir, out_dir, SURVEY_FACT))
