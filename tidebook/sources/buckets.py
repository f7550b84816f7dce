"""Bucketed copies of tables. Each is shuffled by its key once, so later joins and aggregations on it need no shuffle.

Copies are updated incrementally, by month or by load, so a daily run only re-buckets the data that changed. Spark reads
bucketing metadata only from its catalog, so a copy is registered there as an external table whenever it is opened.
This does not require a metastore.
"""

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import month_from_column
from tidebook.plans.catalog import Catalog, Table, partition_column_note
from tidebook.session import get_session_with_settings
from tidebook.sources import files
from tidebook.sources.archive import WithArchives
from tidebook.sources.landed import LandedTable
from tidebook.sources.store import Store

PART_COLUMN = "part"


def create_bucket_join_session(spark: SparkSession) -> SparkSession:
    """Derive a session in which tables bucketed by client can also be joined on client and month without a shuffle."""
    return get_session_with_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


@dataclass(frozen=True)
class BucketedCopy:
    """A copy of `source`, transformed by `narrow`, then bucketed and sorted by `key`.

    `narrow` must preserve `PART_COLUMN` and return only a few rows per key and day, to avoid skewed buckets.
    """

    source: Table | LandedTable
    key: str
    narrow: Callable[[DataFrame], DataFrame]
    monthly: bool = True

    @property
    def name(self) -> str:
        """The copy's folder name and metadata key."""
        return f"{self.source.name}_by_{self.key}"

    def update(self, store: Store, catalog: Catalog, num_buckets: int) -> list[str]:
        """Re-bucket the changed months and return them. A source that is not stored is built and copied in full."""
        partition_column = (
            store.note(partition_column_note(self.source.name))
            if self.monthly
            else None
        )
        if partition_column:
            origins = {
                month: store.folders(self.source.name, [month])
                for month in store.partitions(self.source.name)
            }
        else:
            origins = {
                "0": (
                    store.folders(self.source.name)
                    if self.source.name in store
                    else uuid.uuid4().hex
                )
            }
        metadata = store.note(self.name, {})
        parts = metadata["parts"] if metadata.get("buckets") == num_buckets else {}
        parts = {
            month: part
            for month, part in parts.items()
            if part["origin"] == origins.get(month)
        }
        stale_months = sorted(origins.keys() - parts.keys())
        if not stale_months and parts == metadata.get("parts"):
            return []
        df = (
            store.read(self.source.name, stale_months)
            if partition_column
            else catalog[self.source]
        )
        df = self.narrow(
            df.withColumn(
                PART_COLUMN,
                (
                    zero_if_null(month_from_column(partition_column))
                    if partition_column
                    else F.lit(0)
                ),
            )
        )
        self._publish(
            store,
            parts,
            df,
            {month: origins[month] for month in stale_months},
            num_buckets,
        )
        return stale_months

    def open(self, store: Store, session: SparkSession) -> DataFrame:
        """Register and read the latest published copy. `session` should come from `create_bucket_join_session`."""
        metadata = store.note(self.name)
        root = files.qualify_path(session, store.root)
        table = f"{self.name}_{hashlib.sha256(f'{root} {metadata}'.encode()).hexdigest()[:16]}"

        def location_clause(folder: str) -> str:
            return (
                "LOCATION '"
                + f"{root}/{folder}".replace("\\", "\\\\").replace("'", "\\'")
                + "'"
            )

        session.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({metadata["columns"]}) USING parquet PARTITIONED BY ({PART_COLUMN})
            CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {metadata["buckets"]} BUCKETS {location_clause(self.name)}"""
        )
        non_empty_folders = {
            month: part["folder"]
            for month, part in metadata["parts"].items()
            if part["folder"]
        }
        if partition_specs := [
            f"PARTITION ({PART_COLUMN} = {month}) {location_clause(folder)}"
            for month, folder in non_empty_folders.items()
        ]:
            session.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )
        return session.table(table).drop(PART_COLUMN)

    def _publish(
        self,
        store: Store,
        unchanged_parts: dict,
        df: DataFrame,
        origins: dict,
        num_buckets: int,
    ) -> None:
        """Write `df` and publish it together with `unchanged_parts`. `origins` maps each new partition to its source."""
        folder = self._write(store, df, num_buckets)
        parts = dict(unchanged_parts)
        written_names = files.list_names(store.spark, f"{store.root}/{folder}")
        for part, origin in origins.items():
            part_folder = (
                f"{folder}/{PART_COLUMN}={part}"
                if f"{PART_COLUMN}={part}" in written_names
                else None
            )
            parts[part] = {"origin": origin, "folder": part_folder}
        with store.publishing() as transaction:
            transaction.note(
                self.name,
                {
                    "buckets": num_buckets,
                    "columns": df.schema.toNullable().toDDL(),
                    "parts": parts,
                },
            )

    def _write(self, store: Store, df: DataFrame, num_buckets: int) -> str:
        """Write one file per partition and bucket to a new folder, and return its path relative to the store root."""
        version = uuid.uuid4().hex
        folder = f"{self.name}/{version}"
        table = f"{self.name}_{version}"
        writer = df.repartition(num_buckets, self.key).write.partitionBy(PART_COLUMN)
        writer.bucketBy(num_buckets, self.key).sortBy(self.key).saveAsTable(
            table,
            "parquet",
            path=files.qualify_path(store.spark, f"{store.root}/{folder}"),
        )
        # The table is external, so dropping it does not delete its files.
        store.spark.sql(f"DROP TABLE {table}")
        return folder


class IncrementalBucketedCopy(BucketedCopy):
    """A bucketed copy of an append-only landed table. Each update adds the new loads as one more partition.

    Rows for the same key and day may span several partitions. When the store compacts small loads, their partitions
    are merged too.
    """

    def update(self, store: Store, catalog: Catalog, num_buckets: int) -> list[str]:
        """Bucket the source folders not yet in any partition, including archived ones, and return them."""
        store_with_archives = WithArchives.of(store)
        landed_path = files.qualify_path(
            store.spark, self.source.path(catalog.data_dir)
        )
        folders = (
            store_with_archives.folders(self.source.name)
            if self.source.name in store_with_archives
            else [landed_path]
        )
        # Stored folders are immutable, but landed files can be overwritten in place.
        fingerprints = {
            folder: (
                list(files.get_fingerprint(store.spark, landed_path))
                if folder == landed_path
                else []
            )
            for folder in folders
        }

        def is_current(part: dict) -> bool:
            return all(
                fingerprints.get(folder) == fingerprint
                for folder, fingerprint in part["origin"].items()
            )

        metadata = store.note(self.name, {})
        parts = metadata["parts"] if metadata.get("buckets") == num_buckets else {}
        parts = {part_id: part for part_id, part in parts.items() if is_current(part)}
        bucketed_folders = {
            folder for part in parts.values() for folder in part["origin"]
        }
        new_folders = {
            folder: fingerprint
            for folder, fingerprint in fingerprints.items()
            if folder not in bucketed_folders
        }
        if new_folders or parts != metadata.get("parts"):
            part_id = max(map(int, parts), default=0) + 1
            df = store_with_archives.scan(
                catalog[self.source].schema, new_folders
            ).withColumn(PART_COLUMN, F.lit(part_id))
            self._publish(
                store, parts, self.narrow(df), {str(part_id): new_folders}, num_buckets
            )
        return list(new_folders)
