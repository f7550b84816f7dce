"""Asset capture potential reports, based on clients' consents to share external data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import mean, sum_or_zero
from tidebook.ingest.tables import CONSENTS
from tidebook.plans.inputs import load

_IS_RECEIVED = "status = 'recebido'"


def _potential_aggregates() -> list[Column]:
    """Return aggregates for client count, external assets and mean share of wallet, over received consents only."""
    is_received = F.expr(_IS_RECEIVED)
    return [
        F.count_distinct(F.when(is_received, F.col("client_id"))).alias("clients"),
        sum_or_zero(F.expr("auc * (1 - sow)"), "double", where=is_received).alias(
            "potential"
        ),
        mean(F.when(is_received, F.col("sow"))).alias("mean_sow"),
    ]


def aggregate_potential_by_adviser(consents: DataFrame) -> DataFrame:
    """Aggregate granted consents, their running total and capture potential per adviser and month."""
    monthly_stats = consents.groupBy("adviser_code", "yyyymm").agg(
        F.count("granted_on").alias("consents"), *_potential_aggregates()
    )
    running_total = F.sum("consents").over(
        Window.partitionBy("adviser_code").orderBy("yyyymm")
    )
    return monthly_stats.select(
        "adviser_code",
        "yyyymm",
        "consents",
        running_total.alias("consents_to_date"),
        "clients",
        "potential",
        "mean_sow",
    )


def aggregate_potential_by_institution(consents: DataFrame) -> DataFrame:
    """Aggregate capture potential per competing institution and month."""
    return (
        consents.where(f"{_IS_RECEIVED} AND institution <> ''")
        .groupBy("institution", "yyyymm")
        .agg(*_potential_aggregates())
    )


def consent_potential(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report capture potential and cumulative consents per adviser and month."""
    return aggregate_potential_by_adviser(*load(spark, data_dir, out_dir, CONSENTS))


def consent_institutions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report monthly capture potential by competing institution."""
    return aggregate_potential_by_institution(*load(spark, data_dir, out_dir, CONSENTS))
