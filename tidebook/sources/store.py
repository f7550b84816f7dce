"""Atomic output tables on plain Parquet, using the write-audit-publish pattern.

Spark writes every result to a new folder. A small versioned JSON manifest lists the folders that make up each
table, and the result becomes visible when the next manifest is committed. A job that fails partway therefore
leaves the previous tables intact, and a table is committed together with its audit rows and progress metadata.
This module never deletes files. A store supports one writer process at a time; a second writer fails on commit.
"""

import copy
import json
import math
import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidebook.sources import files
from tidebook.sources.scratch import new_scratch_path

MAX_FOLDERS = 32
SMALL_FOLDER_BYTES = 128 * 1024 * 1024
# Up to this row count, writing one file per partition is worth the cost of a shuffle.
MAX_GATHERED_ROWS = 250_000
# Small enough to sort by partition in memory, large enough to give each partition a reasonably sized file.
ROWS_PER_WRITER = 1_000_000
# Amounts and IDs use only a few of their eight bytes, and Snappy compresses that padding poorly.
BULK_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_UNPARTITIONED = ""


class UnknownTable(LookupError):
    """Raised when the requested table has not been published."""


class Store:
    """Manages the output tables under `root`, which defaults to a new folder in the shared scratch space.

    A store opened at an earlier `version` is read-only.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self._lock = threading.Lock()
        if version is None:
            file_names = files.list_names(spark, f"{self.root}/_manifests")
            version = max(
                (int(name[:-5]) for name in file_names if name.endswith(".json")),
                default=0,
            )
        self.version = version
        self._manifest = {"tables": {}, "notes": {}}
        if version:
            self._manifest = json.loads(
                files.read_text(spark, self._manifest_path(version))
            )

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"]

    def tables(self) -> list[str]:
        """Return the names of the published tables."""
        return sorted(self._manifest["tables"])

    def schema(self, table: str) -> StructType:
        """Return the schema of a published table."""
        return StructType.fromJson(self._entry(table)["schema"])

    def partitions(self, table: str) -> list[str]:
        """Return a table's partition values, or an empty list if it has not been published."""
        return sorted(self._entry(table)["folders"]) if table in self else []

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the Parquet folders of a table or the given partitions, relative to `root` unless external."""
        folders_by_partition = self._entry(table)["folders"]
        selected_partitions = (
            folders_by_partition
            if partitions is None
            else folders_by_partition.keys() & set(partitions)
        )
        return [
            folder
            for value in sorted(selected_partitions)
            for folder in folders_by_partition[value]
        ]

    def scan(self, schema: StructType, folders: Collection[str]) -> DataFrame:
        """Read the given folders, whether or not they have been published."""
        if not folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        paths = (
            folder if _is_external_folder(folder) else f"{self.root}/{folder}"
            for folder in folders
        )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        adopted: bool = True,
    ) -> DataFrame:
        """Read the current snapshot of a table or the given partitions, including external data if `adopted` is set."""
        folders = [
            folder
            for folder in self.folders(table, partitions)
            if adopted or not _is_external_folder(folder)
        ]
        return self.scan(self.schema(table), folders)

    def find(
        self, table: str, partitions: Collection[str] | None = None
    ) -> DataFrame | None:
        """Like `read`, but return None if the table does not exist yet."""
        return self.read(table, partitions) if table in self else None

    def note(self, key: str, default=None):
        """Return a progress metadata value that a job committed along with its tables."""
        return self._manifest["notes"].get(key, default)

    @contextmanager
    def publishing(self) -> Iterator["Draft"]:
        """Stage changes and commit them atomically if the block exits without an exception."""
        draft = Draft(self)
        yield draft
        with self._lock:
            manifest = copy.deepcopy(self._manifest)
            for apply_change in draft.changes:
                apply_change(manifest)
            files.create_text_atomically(
                self.spark, self._manifest_path(self.version + 1), json.dumps(manifest)
            )
            self.version, self._manifest = self.version + 1, manifest

    def compact(
        self, max_folders: int = MAX_FOLDERS, small_bytes: int = SMALL_FOLDER_BYTES
    ) -> None:
        """Merge the small folders of each table that appends have given too many. Large ones are never rewritten."""
        for table in self.tables():
            if (
                len(unpartitioned_folders := self.folders(table, [_UNPARTITIONED]))
                <= max_folders
            ):
                continue
            managed_folders = (
                folder
                for folder in unpartitioned_folders
                if not _is_external_folder(folder)
            )
            small_folders = [
                folder
                for folder in managed_folders
                if files.get_fingerprint(self.spark, f"{self.root}/{folder}")[0]
                < small_bytes
            ]
            if len(small_folders) >= max_folders:
                with self.publishing() as draft:
                    draft.append(
                        table,
                        self.scan(self.schema(table), small_folders).hint("rebalance"),
                        None,
                        [_UNPARTITIONED],
                    )
                    draft.keep(
                        table,
                        [
                            folder
                            for folder in unpartitioned_folders
                            if folder not in small_folders
                        ],
                    )

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise UnknownTable(f"{self.root} has no table {table}")
        return self._manifest["tables"][table]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"


class Draft:
    """A transaction of staged changes that are not visible until committed."""

    def __init__(self, store: Store):
        self.store = store
        self.changes: list[Callable[[dict], None]] = []

    def forget(self, table: str) -> None:
        """Drop a table from the manifest without deleting its files."""
        self.changes.append(lambda manifest: manifest["tables"].pop(table, None))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        counter: Observation | None = None,
        gather: bool = True,
    ) -> DataFrame:
        """Overwrite the table with `df`, and return the written rows, read back for validation."""
        self.forget(table)
        return self.append(table, df, partition, counter=counter, gather=gather)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        replacing: Collection[str] = (),
        counter: Observation | None = None,
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ) -> DataFrame:
        """Append `df` after dropping the partitions listed in `replacing`, and return the written rows, read back.

        New columns are added to the schema and are null in existing rows. `counter` observes the row count of `df`.
        Rows within each partition's files are sorted by `sort_by`.
        Use `gather=False` for bulk data: the shuffle is skipped, and each task writes one zstd-compressed file for
        every partition it has rows for.
        """
        written_folders = self._write(table, df, partition, counter, sort_by, gather)
        self._add(table, df.schema, written_folders, replacing)
        return self.store.scan(df.schema, written_folders.values())

    def replace_partitions(
        self, table: str, df: DataFrame, partition: Column
    ) -> list[str]:
        """Overwrite only the partitions present in `df`, and return their values."""
        written_folders = self._write(table, df, partition)
        self._add(table, df.schema, written_folders, replacing=written_folders)
        return list(written_folders)

    def adopt(self, table: str, path: str, schema: StructType) -> None:
        """Register external Parquet data in a table without copying it. The data must remain at `path`."""
        self._add(
            table, schema, {_UNPARTITIONED: files.qualify_path(self.store.spark, path)}
        )

    def keep(self, table: str, folders: Collection[str]) -> None:
        """Restore the given unpartitioned folders after this draft has replaced them."""
        self.changes.append(
            lambda manifest: manifest["tables"][table]["folders"][
                _UNPARTITIONED
            ].extend(folders)
        )

    def hand_over(
        self, table: str, target_table: str, partitions: Collection[str]
    ) -> DataFrame:
        """Move published partitions from `table` to `target_table` without copying data, and return their rows."""
        schema = self.store.schema(table)
        self._add(table, schema, {}, replacing=partitions)
        for value in partitions:
            for folder in self.store.folders(table, [value]):
                self._add(target_table, schema, {value: folder})
        return self.store.read(table, partitions)

    def note(self, key: str, value) -> None:
        """Store a small JSON metadata value, such as the ID of the last applied batch."""
        self.changes.append(lambda manifest: manifest["notes"].update({key: value}))

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None,
        counter: Observation | None = None,
        sort_by: Sequence[str] = (),
        gather: bool = True,
    ) -> dict[str, str]:
        """Write `df` to a new folder, and return a mapping of partition value to folder."""
        folder = f"{re.sub(r'[^0-9A-Za-z]', '_', table)}/{uuid.uuid4().hex}"
        path = f"{self.store.root}/{folder}"
        if partition is not None:
            df = (rebalance_by_partition(df, partition) if gather else df).withColumn(
                "part", partition
            )
            if sort_by:
                df = df.sortWithinPartitions("part", *sort_by)
        if counter is not None:
            # Observe in the final stage, where Spark counts each partition once even if its task is retried.
            df = df.observe(counter, F.count("*").alias("rows"))
        writer = df.write if gather else df.write.options(**BULK_COMPRESSION_OPTIONS)
        if partition is None:
            writer.parquet(path)
            return {_UNPARTITIONED: folder}
        writer.parquet(path, partitionBy="part")
        partition_dirs = [
            name
            for name in files.list_names(self.store.spark, path)
            if name.startswith("part=")
        ]
        return {
            name.removeprefix("part="): f"{folder}/{name}" for name in partition_dirs
        }

    def _add(
        self,
        table: str,
        schema: StructType,
        new_folders: dict[str, str],
        replacing: Collection[str] = (),
    ):
        def update_manifest(manifest: dict) -> None:
            entry = manifest["tables"].setdefault(
                table, {"schema": schema.jsonValue(), "folders": {}}
            )
            entry["schema"] = _merge_schemas(
                table, StructType.fromJson(entry["schema"]), schema
            ).jsonValue()
            for value in replacing:
                entry["folders"].pop(value, None)
            for value, folder in new_folders.items():
                entry["folders"].setdefault(value, []).append(folder)

        self.changes.append(update_manifest)


def rebalance_by_partition(df: DataFrame, partition: Column) -> DataFrame:
    """Shuffle `df` so that each small partition goes to one task and large ones are split across tasks."""
    return df.withColumn("part", partition).hint("rebalance", "part").drop("part")


def get_max_write_tasks(spark: SparkSession, row_count: int) -> int | None:
    """Return the task limit for a shuffle-free write, or None if `row_count` is small enough to shuffle."""
    if row_count <= MAX_GATHERED_ROWS:
        return None
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_WRITER)
    )


def prepare_for_write(df: DataFrame, row_count: int) -> tuple[DataFrame, bool]:
    """Prepare `df` for a partitioned write of about `row_count` rows, and return it with the `gather` flag to use."""
    max_tasks = get_max_write_tasks(df.sparkSession, row_count)
    return (df.coalesce(max_tasks), False) if max_tasks else (df, True)


def _is_external_folder(folder: str) -> bool:
    return ":/" in folder


def _merge_schemas(table: str, stored: StructType, incoming: StructType) -> StructType:
    stored_types = {field.name: field.dataType.simpleString() for field in stored}
    for field in incoming:
        if (
            field.name in stored_types
            and stored_types[field.name] != field.dataType.simpleString()
        ):
            raise TypeError(
                f"{table}.{field.name} is {stored_types[field.name]}, not {field.dataType.simpleString()}"
            )
    return StructType(
        [*stored, *(field for field in incoming if field.name not in stored_types)]
    )
