"""Export a table as CSV files for external consumers."""

import uuid

from pyspark.sql import DataFrame

from tidebook.sources import files
from tidebook.sources.store import Store

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_folder(store: Store, name: str) -> str:
    """Return the fixed folder that external consumers read. It contains only the latest export with this name."""
    return f"{store.root}/exports/{name}"


def export_csv(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Write `df` as UTF-8 CSV files, replacing any previous export with this name, and return the rows as read back.

    The files are written to a staging folder and then renamed into place. The previous export moves to `_superseded`
    and, like an old table version, is kept for the store's retention period.
    """
    spark = store.spark
    folder = export_folder(store, name)
    version = f"{name}-{uuid.uuid4().hex}"
    df.write.options(**_CSV_OPTIONS).csv(f"{store.root}/_incoming/{version}")
    if files.list_names(spark, folder):
        files.move(spark, folder, f"{store.root}/_superseded/{version}")
    files.move(spark, f"{store.root}/_incoming/{version}", folder)
    return spark.read.schema(df.schema).options(**_CSV_OPTIONS).csv(folder)
