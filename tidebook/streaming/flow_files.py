"""Load cash movement files as they arrive in the drop zone."""

from pyspark.sql import DataFrame, SparkSession

from tidebook.ingest.feeds import FLOWS
from tidebook.ingest.loader import load_feed, find_pending_files, start_table
from tidebook.sources.drop_zone import (
    FILE_COLUMNS,
    read_deliveries,
    watch_deliveries,
    write_batch,
)
from tidebook.sources.landed import DROP_FILES
from tidebook.sources.store import Store
from tidebook.streaming.runtime import REPLAY_WAVES, run_available_now, replay_in_waves


def apply_flow_files(store: Store, batch_df: DataFrame) -> None:
    """Load a batch of complete files, skipping already processed files and deduplicating redelivered lines."""
    deduplicated_df = batch_df.dropDuplicates([*FILE_COLUMNS, "line_no", "cells"])
    load_feed(store, FLOWS, deduplicated_df, find_pending_files(store, batch_df))


def ingest_new_flow_files(store: Store, zone_dir: str) -> None:
    """Incrementally load new cash movement files from the drop zone into the stored ledger."""
    deliveries_df = watch_deliveries(store.spark, zone_dir).where(FLOWS.may_own())
    run_available_now(
        deliveries_df,
        store,
        FLOWS.table,
        lambda batch_df, _: apply_flow_files(
            store, read_deliveries(batch_df, zone_dir)
        ),
    )


def stream_flow_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = REPLAY_WAVES,
) -> DataFrame:
    """Replay the archived cash movement files as a stream on top of the landed ledger, and return the final ledger."""
    store = Store(spark, out_dir)
    start_table(store, FLOWS, data_dir)
    archived_lines_df = FLOWS.archived_lines(DROP_FILES.read(spark, data_dir))
    for zone_dir in replay_in_waves(
        store, FLOWS.table, archived_lines_df, "arrived_at", waves, write=write_batch
    ):
        ingest_new_flow_files(store, zone_dir)
    return store.read(FLOWS.table)
