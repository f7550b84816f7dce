"""Discover new files in a folder of plain-text exports and load them as raw strings."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.ingest.loader import FILE_AUDIT
from tidebook.ingest.strategies import write_and_verify
from tidebook.operators.joins import join_dimension
from tidebook.sources import files
from tidebook.sources.drop_zone import FILE_COLUMNS
from tidebook.sources.exports import build_file_metadata, is_invisible, read_exports
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store

FILES_PER_BATCH = 1_000
# Check the listing against the audit table in batches of this size, so only new files accumulate on the driver.
_LISTING_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class ExportFolder:
    """Export folder settings: path, file format, batch size, and whether undeclared feeds drop empty columns."""

    path: str
    delimiter: str = ","
    encoding: str = "utf-8"
    files_per_batch: int = FILES_PER_BATCH
    drop_empty_columns: bool = False

    def pending(
        self, store: Store, unwatched_only: bool = False
    ) -> list[files.FileEntry]:
        """Return the files that have no audit row, without writing anything.

        With `unwatched_only`, return only those a file stream would miss: empty, hidden, or redelivered under the
        same name.
        """
        listing = files.walk(store.spark, self.path)
        pending_files = []
        while batch := list(islice(listing, _LISTING_BATCH_SIZE)):
            unaudited = _find_unaudited_files(store, batch)
            pending_files += (
                entry
                for entry, is_redelivery in unaudited
                if not unwatched_only or is_redelivery or is_invisible(entry)
            )
        return pending_files

    def batches(
        self, spark: SparkSession, exports: Iterable[files.FileEntry]
    ) -> Iterator[DataFrame]:
        """Yield the lines of the given files in arrival order, `files_per_batch` files at a time."""
        remaining_files = iter(
            sorted(exports, key=lambda export: (export.modified, export.path))
        )
        while batch := list(islice(remaining_files, self.files_per_batch)):
            yield checkpoint_as_parquet(
                read_exports(spark, self.path, self.delimiter, self.encoding, batch),
                "exports",
            )


def _find_unaudited_files(
    store: Store, entries: list[files.FileEntry]
) -> list[tuple[files.FileEntry, bool]]:
    """Return the files with no audit row, each with a flag for whether an earlier delivery of its path was audited."""
    if FILE_AUDIT not in store:
        return [(export, False) for export in entries]
    audit_df = store.read(FILE_AUDIT).select(
        "file_path", F.col("arrived_at").alias("audited_at")
    )
    joined_df = build_file_metadata(store.spark, entries).join(
        audit_df, "file_path", "left"
    )
    audit_status_df = joined_df.groupBy("file_path", "modified", "size").agg(
        F.expr("count(audited_at) > 0 AS is_known"),
        F.expr("any(audited_at <=> arrived_at) AS is_audited"),
    )
    return [
        (files.FileEntry(*row[:3]), row.is_known)
        for row in audit_status_df.where("NOT is_audited").collect()
    ]


def _get_cell_by_header(header: str) -> Column:
    return F.nullif(
        F.get("cells", F.array_position("header", header).cast("int") - 1), F.lit("")
    ).alias(header)


def load_free_text(
    store: Store, folder: ExportFolder, table: str, columns: Sequence[str]
) -> DataFrame:
    """Append the records from the folder's new files to `table` as raw strings, and return the table.

    The schema is `FILE_COLUMNS`, `line_no` and `columns`, which are matched by name to each file's header line, in any
    order. Empty and missing cells become null, and only data lines with no cells are skipped. Audit rows are committed
    together with the records.
    """
    for lines_df in folder.batches(store.spark, folder.pending(store)):
        headers_df = lines_df.groupBy(*FILE_COLUMNS).agg(
            F.expr("max(IF(line_no = 1, cells, NULL)) AS header")
        )
        records_df = join_dimension(
            lines_df.where("line_no > 1 AND size(cells) > 0"),
            headers_df,
            FILE_COLUMNS,
            "inner",
        )
        output_df = records_df.select(
            *FILE_COLUMNS, "line_no", *map(_get_cell_by_header, columns)
        )
        with store.publishing() as txn:
            counts_df = (
                write_and_verify(partial(txn.append, table), output_df)
                .groupBy(*FILE_COLUMNS)
                .count()
            )
            status = F.expr(
                "CASE WHEN header IS NULL THEN 'unreadable' WHEN count > 0 THEN 'loaded' ELSE 'empty' END"
            )
            audit_df = headers_df.join(counts_df, list(FILE_COLUMNS), "left").select(
                *FILE_COLUMNS,
                status.alias("status"),
                zero_if_null("count").alias("rows_read"),
                F.lit(table).alias("handler"),
                F.array_except(F.lit(list(columns)), "header").alias("missing_columns"),
            )
            txn.append(FILE_AUDIT, audit_df)
    if table in store:
        return store.read(table)
    empty_df = read_exports(store.spark, folder.path, only=[])
    return empty_df.select(
        *FILE_COLUMNS,
        "line_no",
        *(F.lit(None).cast("string").alias(name) for name in columns),
    )
