"""Build both flow fact tables, valuing transfers against a copy of the snapshots bucketed by client.

The snapshots are the largest input and are append-only, while transfers are few. Each snapshot load is therefore
shuffled once, into the bucketed copy, and later valuations shuffle only the transfers.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.operators.joins import get_shuffle_partitions
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import catalog_from_store
from tidebook.silver.flows import (
    GROSS_INFLOWS_JOB,
    REDEMPTIONS_JOB,
    TRANSFER_DAYS,
    value_transfer_days,
)
from tidebook.sources.archive import WithArchives
from tidebook.sources.buckets import PART_COLUMN, IncrementalBucketedCopy
from tidebook.sources.landed import ACCOUNT_MOVES, CLIENT_SNAPSHOTS
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store


def _aggregate_daily_wealth(snapshots: DataFrame) -> DataFrame:
    """Per client and day, keep the wealth of the lowest adviser code and the earliest sign-up date across advisers."""
    daily = snapshots.groupBy("client_id", "snap_date", PART_COLUMN).agg(
        F.min(F.struct("adviser_code", "net_wealth")).alias("seen"),
        F.min("signup_date").alias("signup_date"),
    )
    return daily.select("client_id", "snap_date", "seen.*", "signup_date", PART_COLUMN)


WEALTH_SERIES = IncrementalBucketedCopy(
    CLIENT_SNAPSHOTS, "client_id", _aggregate_daily_wealth
)


def value_transfers_bucketed(
    store: Store, catalog: Catalog, buckets: int | None = None
) -> DataFrame:
    """Update the bucketed copy and value the transfer days against it. `buckets` defaults to its current count."""
    moves = catalog[ACCOUNT_MOVES]
    buckets = (
        buckets
        or store.note(WEALTH_SERIES.name, {}).get("buckets")
        or get_shuffle_partitions(moves)
    )
    WEALTH_SERIES.update(store, catalog, buckets)
    return value_transfer_days(
        moves, WEALTH_SERIES.open(store, store.spark), colocated=True
    )


def flow_facts_colocated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild gross inflows and redemptions and publish them together. Return their union, labelled by `fact`."""
    store = Store(spark, out_dir)
    jobs = (GROSS_INFLOWS_JOB, REDEMPTIONS_JOB)
    catalog = catalog_from_store(WithArchives.of(store), data_dir)
    valued_days = checkpoint_as_parquet(
        value_transfers_bucketed(store, catalog, buckets), "transfer-days"
    )
    with store.publishing() as txn:
        run_concurrently(
            spark,
            *(
                partial(job.stage, catalog.with_rows(TRANSFER_DAYS, valued_days), txn)
                for job in jobs
            )
        )
    return union_all(
        store.read(job.table.name).select(F.lit(job.table.name).alias("fact"), "*")
        for job in jobs
    )
