"""Satisfaction survey fact table: one row per survey, deduplicated from repeated exports of send and answer records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import label_by_threshold
from tidebook.plans.catalog import Table
from tidebook.plans.rebuild import DrivingInput, Rebuild, build_unique_key_check
from tidebook.sources.landed import SURVEY_RECORDS

DETRACTOR = "Detrator"
NEUTRAL = "Neutro"
PROMOTER = "Promotor"


def score_class(score: Column | str) -> Column:
    """Return the Net Promoter Score class of a score from 0 to 10, or null if the score is missing or negative."""
    return label_by_threshold(
        score, None, ((0, DETRACTOR), (7, NEUTRAL), (9, PROMOTER))
    )


def get_latest_survey_records(records: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each survey's latest `send` and `answer` as structs, breaking ties by the greatest column values.

    A single aggregation replaces two deduplications and a full outer join. Any `extra_aggs` are computed per survey
    and added as columns named after their keywords.
    """
    detail_cols = [
        name
        for name in records.columns
        if name not in ("survey_id", "side", "remark", "loaded_at")
    ]

    def latest_record(side: str, *extra_cols: str) -> Column:
        return F.max(
            F.when(
                F.col("side") == side, F.struct("loaded_at", *detail_cols, *extra_cols)
            )
        )

    # The long `remark` text is the last tie-breaker. A separate aggregate lets Spark prune the column when unused.
    return (
        records.where("survey_id IS NOT NULL AND side IN ('send', 'answer')")
        .groupBy("survey_id")
        .agg(
            latest_record("send").alias("send"),
            latest_record("answer").alias("answer"),
            latest_record("answer", "remark").alias("remarked"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
    )


def merged_survey_columns() -> dict[str, Column]:
    """Return the output columns built from the `send` and `answer` structs. Shared fields prefer the answer's value."""

    def coalesce_answer_and_send(name: str) -> Column:
        return F.coalesce(f"answer.{name}", f"send.{name}")

    return {
        "survey_id": F.col("survey_id"),
        "client_id": coalesce_answer_and_send("client_id"),
        "adviser_code": coalesce_answer_and_send("adviser_code"),
        "delivered_on": F.col("send.delivered_on"),
        "answered_on": coalesce_answer_and_send("answered_on"),
        "status": F.col("send.status"),
        "opened": F.col("send.opened"),
        "adviser_score": F.col("answer.adviser_score"),
        "firm_score": F.col("answer.firm_score"),
        "adviser_class": score_class("answer.adviser_score"),
        "firm_class": score_class("answer.firm_score"),
        "would_recommend": F.col("answer.would_recommend"),
        "reason": F.col("answer.reason"),
    }


def build_survey_fact(records: DataFrame) -> DataFrame:
    """Merge each survey's latest send and answer records into one row."""
    output_cols = (
        column.alias(name) for name, column in merged_survey_columns().items()
    )
    return get_latest_survey_records(records).select(*output_cols, "remarked.remark")


SURVEY_FACT = Table(
    "survey_fact",
    build_survey_fact,
    (SURVEY_RECORDS,),
    key=("survey_id",),
    by_month="answered_on",
)
SURVEY_FACT_JOB = Rebuild(
    SURVEY_FACT,
    checks=(build_unique_key_check(SURVEY_FACT),),
    bulk=DrivingInput(SURVEY_RECORDS),
)


def survey_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the survey fact table, and check that `survey_id` is unique."""
    return SURVEY_FACT_JOB.run(spark, data_dir, out_dir)
