"""The drop zone: delivered files stored in a directory layout that Spark can list, prune and split.

    batch=<id>/content=list/                                           manifest: each delivery's path and arrival time
    batch=<id>/content=lines/feed=<feed>/delivery=<hash>@<arrival>/    the delivery's lines

A batch is committed with one atomic rename, so readers never see a partial delivery. Folder name lengths do not depend
on file name lengths. Lines are stored as JSON, one `{"line_no": 1, "cells": ["..."]}` per line of the export. They carry
their line numbers and contain no raw line breaks, so a file of any size can be written and read in parallel.

In a *bundled* batch, all deliveries of a feed share one folder, and the `member` column identifies each line's file.
This avoids the small files problem: the number of files to write, list and open scales with data volume rather than
with the number of deliveries.

Every reader returns the *lines* schema: `file_path`, `arrived_at`, `line_no`, `cells`. An unreadable line has
null `cells`.
"""

import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidebook.operators.joins import join_dimension
from tidebook.plans.concurrency import run_concurrently
from tidebook.sources import files

FILE_COLUMNS = ("file_path", "arrived_at")
LINES_PER_PART = 250_000
MANIFESTS_PER_TRIGGER = 1_000

_MANIFEST_SCHEMA = "file_path string, arrived_at string, delivery string, member string"
_LINES_SCHEMA = (
    "line_no int, cells array<string>, member string, feed string, delivery string"
)
_BUNDLE_PREFIX = "bundle-"


def file_name() -> Column:
    """Return the part of `file_path` after the last '/'."""
    return F.substring_index("file_path", "/", -1)


def feed_from_file_name() -> Column:
    """Extract the feed name: the lower-cased file name before its last '_'. Cheap enough to evaluate on every row."""
    name = file_name()
    return F.lower(
        F.left(name, F.length(name) - F.length(F.substring_index(name, "_", -1)) - 1)
    )


def feed_folder(feed: Column) -> Column:
    """Return a truncated, sanitised folder name for a feed. Feeds with unusual names may map to the same folder."""
    sanitised = F.regexp_replace(F.left(feed, F.lit(64)), "[^a-z0-9]", "_")
    return F.when(sanitised != "", sanitised).otherwise("unnamed")


def write_batch(lines: DataFrame, folder: str) -> None:
    """Write archived lines to a new staging folder, which the caller must rename to `<zone>/<name>=<value>`."""
    # Avoid `date_format`: it converts through the session time zone, where DST gaps make some local times invalid.
    arrived_at = F.col("arrived_at").cast("string")
    path_hash = F.md5(F.concat(F.lit(uuid.uuid4().hex), "file_path"))
    delivery = F.concat_ws("@", path_hash, F.translate(arrived_at, " :", "T~")).alias(
        "delivery"
    )
    manifest = (
        lines.select(*FILE_COLUMNS).distinct().select("file_path", arrived_at, delivery)
    )
    partitioned_lines = lines.repartition(
        *FILE_COLUMNS, F.floor(F.col("line_no") / LINES_PER_PART)
    ).select(
        "line_no", "cells", feed_folder(feed_from_file_name()).alias("feed"), delivery
    )
    _write_manifest_and_lines(manifest, partitioned_lines, folder)


def write_bundles(lines: DataFrame, folder: str) -> None:
    """Like `write_batch`, but write all deliveries of a feed to one folder."""
    arrived_at = F.col("arrived_at").cast("string")
    feed = feed_folder(feed_from_file_name()).alias("feed")
    delivery = F.concat(F.lit(f"{_BUNDLE_PREFIX}{uuid.uuid4().hex}-"), "feed")
    member = F.md5(F.concat_ws("@", "file_path", arrived_at)).alias("member")
    manifest = (
        lines.select(*FILE_COLUMNS)
        .distinct()
        .select("file_path", arrived_at, member, feed)
        .withColumn("delivery", delivery)
    )
    partitioned_lines = (
        lines.select("line_no", "cells", member, feed)
        .hint("rebalance", "feed")
        .withColumn("delivery", delivery)
    )
    _write_manifest_and_lines(manifest.drop("feed"), partitioned_lines, folder)


def _write_manifest_and_lines(
    manifest: DataFrame, partitioned_lines: DataFrame, folder: str
) -> None:
    run_concurrently(
        partitioned_lines.sparkSession,
        partial(manifest.write.json, f"{folder}/content=list"),
        partial(
            partitioned_lines.write.partitionBy("feed", "delivery").json,
            f"{folder}/content=lines",
        ),
    )


def write_deliveries(lines: DataFrame, zone: str, bundled: bool = False) -> None:
    """Atomically append archived lines to the `zone` folder as one batch.

    A corrupt line in a bundle cannot be traced to its source file, so it fails the read. Only set `bundled` for data
    that can be redelivered.
    """
    batch_id = uuid.uuid4().hex
    (write_bundles if bundled else write_batch)(lines, f"{zone}/_incoming/{batch_id}")
    files.move(
        lines.sparkSession, f"{zone}/_incoming/{batch_id}", f"{zone}/batch={batch_id}"
    )


def arrived_since(cutoff: datetime) -> Column:
    """Return a predicate matching files that arrived at or after `cutoff`."""
    return F.col("arrived_at") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def _list_content_folders(spark: SparkSession, zone: str, content: str) -> list[str]:
    return [
        f"{zone}/{name}/content={content}"
        for name in files.list_names(spark, zone)
        if "=" in name
    ]


def _read_manifests(
    reader: DataFrameReader | DataStreamReader, folders: str | list[str]
) -> DataFrame:
    manifest = (
        reader.schema(_MANIFEST_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(folders)
    )
    batch = F.regexp_extract("_metadata.file_path", r"([^/]+)/content=list/[^/]+\z", 1)
    return manifest.withColumns(
        {"arrived_at": F.col("arrived_at").cast("timestamp_ntz"), "batch": batch}
    )


def list_deliveries(spark: SparkSession, zone: str) -> DataFrame:
    """Return the `FILE_COLUMNS` of every delivery under `zone`, reading only the manifests."""
    return _read_manifests(
        spark.read, _list_content_folders(spark, zone, "list")
    ).select(*FILE_COLUMNS)


def watch_deliveries(spark: SparkSession, zone: str) -> DataFrame:
    """Stream one manifest row per delivery, so a file is never split across micro-batches. See `read_deliveries`."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=MANIFESTS_PER_TRIGGER, **files.NO_MAX_FILE_AGE_OPTIONS
    )
    return _read_manifests(reader, f"{zone}/*=*/content=list")


def read_deliveries(manifest: DataFrame, zone: str) -> DataFrame:
    """Read the lines for rows from `watch_deliveries`, scanning only their batches. Duplicate deliveries are read once."""
    folders = [
        f"{zone}/{batch}/content=lines"
        for (batch,) in manifest.select("batch").distinct().collect()
    ]
    stored_lines = (
        manifest.sparkSession.read.schema(_LINES_SCHEMA)
        .option("basePath", zone)
        .json(folders)
    )
    corrupt_line_error = F.raise_error(
        F.concat(F.lit("A line is damaged in "), "delivery")
    )
    member = F.coalesce(
        "member",
        F.when(F.col("delivery").startswith(_BUNDLE_PREFIX), corrupt_line_error),
        F.lit(""),
    )
    deduplicated = (
        manifest.groupBy(*FILE_COLUMNS)
        .agg(F.min(F.struct("delivery", "member")).alias("place"))
        .select(*FILE_COLUMNS, "place.*")
    )
    lines = join_dimension(
        stored_lines.withColumn("member", member),
        deduplicated.fillna("", "member"),
        ["delivery", "member"],
        "inner",
    )
    return lines.select(*FILE_COLUMNS, "line_no", "cells")


def read_drop_zone(
    spark: SparkSession, zone: str, since: datetime = datetime.min
) -> DataFrame:
    """Read the lines of the deliveries under `zone`. `since` and filters on `file_path` prune whole partitions."""
    return read_deliveries(
        _read_manifests(spark.read, _list_content_folders(spark, zone, "list")).where(
            arrived_since(since)
        ),
        zone,
    )
