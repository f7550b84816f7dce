"""Upsert register files into one current record per client."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tidebook.ingest import feeds
from tidebook.ingest.strategies import KeepLatest
from tidebook.ingest.tables import feed_table
from tidebook.operators.merge import count_actions, merge_changes, surviving
from tidebook.plans.catalog import Catalog
from tidebook.plans.run_log import TimedStep
from tidebook.silver.clients import CURRENT_REGISTER
from tidebook.sources.landed import DROP_FILES
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

UPSERTED_REGISTER = "upserted_register"

_MERGE_KEY = ("client_id",)


def upsert_register(store: Store, lines: DataFrame, initial_df: DataFrame) -> DataFrame:
    """Upsert each client's latest register record into the target table, initialized from `initial_df`.

    Return every client with its merge `action`. A change to `loaded_at` alone does not count as an update.
    """
    step = TimedStep("merge", UPSERTED_REGISTER)
    source_df = feed_table(
        replace(feeds.REGISTER, strategy=KeepLatest(_MERGE_KEY)), lines
    )
    target_df = (
        store.read(UPSERTED_REGISTER) if UPSERTED_REGISTER in store else initial_df
    )
    changes_df = checkpoint(
        merge_changes(
            target_df,
            source_df,
            _MERGE_KEY,
            source_df.drop(*_MERGE_KEY, "loaded_at").columns,
        )
    )
    with store.publishing() as draft:
        draft.replace(UPSERTED_REGISTER, surviving(changes_df))
        step.record(draft, **count_actions(changes_df))
    return changes_df


def register_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the landing zone register files into the current register, and log insert and update counts."""
    return upsert_register(
        Store(spark, out_dir),
        *Catalog(spark, data_dir).get_all(DROP_FILES, CURRENT_REGISTER)
    )
