"""Maintain one current row per satisfaction survey as send and answer exports arrive in any order.

The stream itself is stateless. Each stored row holds the survey's highest-ranked send and answer so far, and each
micro-batch is merged with the stored rows that share its survey IDs. Late-arriving exports are therefore never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import yyyymm
from tidebook.operators.joins import make_dimension_joiner
from tidebook.silver.surveys import get_latest_survey_records, merged_survey_columns
from tidebook.sources.landed import SURVEY_RECORDS
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store
from tidebook.streaming.runtime import REPLAY_WAVES, run_available_now, replay_in_waves

SURVEY_STATE = "live_surveys"

_SURVEY_COLUMNS = (
    "survey_id",
    "client_id",
    "adviser_code",
    "delivered_on",
    "answered_on",
    "status",
    "adviser_score",
    "adviser_class",
)


def upsert_survey_records(store: Store, records_df: DataFrame) -> None:
    """Upsert survey records, keeping the highest-ranked ones so that the merge is idempotent and order-independent.

    The table is partitioned by the month of each survey's first export, because a batch mostly updates recent surveys.
    The affected partitions are looked up by survey ID, and only those are read in full and rewritten.
    """
    first_month = zero_if_null(F.min(yyyymm("loaded_at")))
    latest_df = checkpoint_as_parquet(
        get_latest_survey_records(records_df, first_month=first_month).drop("remarked"),
        "surveys",
    )
    affected_partitions, unchanged_df = [], None
    if SURVEY_STATE in store:
        join_batch_ids = make_dimension_joiner(latest_df.select("survey_id"))
        matched_df = join_batch_ids(
            store.read(SURVEY_STATE).select("survey_id", "first_month"),
            ["survey_id"],
            "left_semi",
        )
        affected_partitions = [
            str(month)
            for (month,) in matched_df.select("first_month").distinct().collect()
        ]
        existing_df = store.read(SURVEY_STATE, affected_partitions)
        unchanged_df = join_batch_ids(existing_df, ["survey_id"], "left_anti")
        candidates_df = latest_df.union(
            join_batch_ids(
                existing_df.select(latest_df.columns), ["survey_id"], "left_semi"
            )
        )
        latest_df = candidates_df.groupBy("survey_id").agg(
            F.max("send").alias("send"),
            F.max("answer").alias("answer"),
            F.min("first_month").alias("first_month"),
        )
    output_columns = merged_survey_columns()
    upserts_df = latest_df.select(
        *(output_columns[name].alias(name) for name in _SURVEY_COLUMNS),
        "send",
        "answer",
        "first_month"
    )
    with store.publishing() as draft:
        draft.append(
            SURVEY_STATE,
            upserts_df if unchanged_df is None else upserts_df.union(unchanged_df),
            F.col("first_month"),
            affected_partitions,
        )


def update_survey_state(store: Store, input_dir: str) -> None:
    """Incrementally update the stored surveys from the Parquet exports in `input_dir`."""
    records_df = SURVEY_RECORDS.watch(store.spark, input_dir)
    run_available_now(
        records_df,
        store,
        SURVEY_STATE,
        lambda batch_df, _: upsert_survey_records(store, batch_df),
    )


def stream_survey_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = REPLAY_WAVES,
) -> DataFrame:
    """Replay the survey exports as a stream, and return the final row for each survey."""
    store = Store(spark, out_dir)
    for input_dir in replay_in_waves(
        store, SURVEY_STATE, SURVEY_RECORDS.read(spark, data_dir), "loaded_at", waves
    ):
        update_survey_state(store, input_dir)
    return store.read(SURVEY_STATE).select(*_SURVEY_COLUMNS)
