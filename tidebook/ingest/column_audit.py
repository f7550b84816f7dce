"""Detect schema drift in drop zone files: new, missing, duplicate or empty columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.ingest.extracts import (
    extract_csv_records,
    inventory,
    restore_landing_zone,
)
from tidebook.ingest.feeds import GENERIC_HANDLER, resolve_feed_handler
from tidebook.ingest.loader import find_pending_files
from tidebook.ingest.other_feeds import count_filled_cells, land_other_feeds
from tidebook.operators.joins import join_dimension
from tidebook.sources.drop_zone import FILE_COLUMNS
from tidebook.sources.landed import DROP_FILES
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store

COLUMN_AUDIT = "column_audit"


def audit_columns(records_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return one row per header cell and one per missing column, for each file that has records.

    Each file is compared with files from the same feed that arrived on earlier days. Only the first-seen date of each
    header is needed, which avoids a pairwise join between files.
    """
    headers = F.transform("header", lambda cell: F.coalesce(cell, F.lit("")))
    fill_counts_df = files_df.join(count_filled_cells(records_df), list(FILE_COLUMNS))
    file_headers_df = checkpoint_as_parquet(
        fill_counts_df.select(
            *FILE_COLUMNS,
            "feed",
            F.to_date("arrived_at").alias("day"),
            headers.alias("headers"),
            "filled",
        ),
        "files",
    )
    header_cells_df = file_headers_df.select(
        "*", F.posexplode("headers").alias("index", "header")
    )
    first_seen_df = header_cells_df.groupBy("feed", "header").agg(
        F.min("day").alias("header_since")
    )
    first_seen_df = first_seen_df.join(
        file_headers_df.groupBy("feed").agg(F.min("day").alias("feed_since")), "feed"
    )
    first_seen_df = checkpoint_as_parquet(first_seen_df, "headers")

    filled_count = zero_if_null(F.get("filled", "index"))
    status_expr = """CASE WHEN array_position(headers, header) <= index THEN 'doubled'
                     WHEN day > feed_since AND day = header_since THEN 'new' ELSE 'known' END"""
    present_df = join_dimension(
        header_cells_df, first_seen_df, ["feed", "header"], "inner"
    ).select(
        *FILE_COLUMNS,
        (F.col("index") + 1).alias("column_no"),
        "header",
        "feed",
        F.expr(status_expr).alias("status"),
        filled_count.alias("filled"),
        (
            (filled_count == 0)
            & (resolve_feed_handler(F.col("feed")) == GENERIC_HANDLER)
        ).alias("is_dropped"),
    )
    missing_df = join_dimension(
        file_headers_df, first_seen_df, ["feed"], "inner"
    ).where("header_since < day AND NOT array_contains(headers, header)")
    return present_df.union(
        missing_df.selectExpr(
            *FILE_COLUMNS, "0", "header", "feed", "'missing'", "0", "false"
        )
    )


def extract_column_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load archived files from undeclared feeds, dropping empty columns, and audit every file's columns."""
    store = Store(spark, out_dir)
    lines_df = restore_landing_zone(DROP_FILES.read(spark, data_dir))
    land_other_feeds(
        store, lines_df, find_pending_files(store, lines_df), drop_empty_columns=True
    )
    files_df = checkpoint_as_parquet(inventory(lines_df), "inventory")
    with store.publishing() as txn:
        txn.replace(
            COLUMN_AUDIT,
            audit_columns(extract_csv_records(lines_df, files_df), files_df),
        )
    return store.read(COLUMN_AUDIT)
