"""Watch a drop zone and ingest the files of every feed as they arrive."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidebook.ingest import feeds
from tidebook.operators.stacking import create_literal_df, union_all
from tidebook.plans.drop_zone import load_drop_zone, start_tables
from tidebook.sources.drop_zone import read_deliveries, watch_deliveries, write_batch
from tidebook.sources.landed import DROP_FILES
from tidebook.sources.store import Store
from tidebook.streaming.runtime import REPLAY_WAVES, replay_in_waves, start

_STREAM_NAME = "drop_zone"
# Each feed, keyed by the name of the standalone batch job that loads it.
_FEEDS_BY_JOB_NAME = {
    "ingest_snapshots": feeds.SNAPSHOTS,
    "ingest_flows": feeds.FLOWS,
    "ingest_account_events": feeds.ACCOUNT_EVENTS,
    "ingest_transfers": feeds.TRANSFERS,
    "ingest_register": feeds.REGISTER,
    "ingest_rate_feed": feeds.RATES,
    "ingest_positions": feeds.POSITIONS,
    "ingest_external_positions": feeds.EXTERNAL_POSITIONS,
    "ingest_consents": feeds.CONSENTS,
    "ingest_effort": feeds.EFFORT,
    "ingest_survey_sends": feeds.SURVEY_SENDS,
    "ingest_survey_answers": feeds.SURVEY_ANSWERS,
    "ingest_returns": feeds.RETURNS,
}


def start_drop_zone_stream(
    store: Store,
    zone_dir: str,
    data_dir: str | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a stream that loads the deliveries in `zone_dir`, once or at the trigger interval `every` until stopped."""

    def load_batch(deliveries_df: DataFrame, _: int) -> None:
        load_drop_zone(store, read_deliveries(deliveries_df, zone_dir), data_dir)

    return start(
        watch_deliveries(store.spark, zone_dir), store, _STREAM_NAME, load_batch, every
    )


def count_loaded_rows(store: Store) -> DataFrame:
    """Count each feed's stored rows by load time, excluding landed history registered as external data."""
    feed_dfs = (
        store.read(feed.table, adopted=False).select(
            F.lit(job_name).alias("job_name"), "loaded_at"
        )
        for job_name, feed in _FEEDS_BY_JOB_NAME.items()
        if feed.table in store
    )
    empty_df = create_literal_df(
        store.spark, [], "job_name string, loaded_at timestamp_ntz"
    )
    return (
        union_all([empty_df, *feed_dfs])
        .groupBy("job_name", "loaded_at")
        .agg(F.count("*").alias("row_count"))
    )


def stream_drop_zone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = REPLAY_WAVES,
) -> DataFrame:
    """Replay all archived files into a watched drop zone in arrival order, and return the row count of each load."""
    store = Store(spark, out_dir)
    start_tables(store, data_dir)
    for zone_dir in replay_in_waves(
        store,
        _STREAM_NAME,
        DROP_FILES.read(spark, data_dir),
        "arrived_at",
        waves,
        write=write_batch,
    ):
        start_drop_zone_stream(store, zone_dir).awaitTermination()
    return count_loaded_rows(store)
