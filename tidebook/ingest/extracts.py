"""Extract records from drop zone files: parse file names, locate headers, and strip title and footer lines.

No step collects a whole file in a single task. File-level metadata is aggregated to one inventory
row per file and joined back to the lines.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.cells import as_iso_date, is_blank
from tidebook.operators.joins import join_dimension
from tidebook.sources.drop_zone import (
    FILE_COLUMNS,
    write_deliveries,
    feed_from_file_name,
    file_name,
    read_drop_zone,
)
from tidebook.sources.landed import DROP_FILES
from tidebook.sources.scratch import new_scratch_path

RATE_FEED = "cdi"
RATE_FIELDS = ("data", "valor")

_CSV_NAME_PATTERN = r"(?s)^.+_(?:\d{4}-\d\d-\d\d|acumulado)\.csv\z"
_JSON_NAME_PATTERN = rf"^{RATE_FEED}_\d{{4}}-\d\d-\d\d\.json\z"
_FOOTER_LINE_COUNT = 2

# Header and footer layouts used by the source systems.
_HEADER_LINE_EXPR = "IF(startswith(feed, 'nps_'), 3, 1)"
_HAS_FOOTER_EXPR = (
    "startswith(feed, 'contas_') OR startswith(feed, 'oi_') OR feed = 'iea'"
)
_IS_FILTER_NOTE_EXPR = "startswith(feed, 'contas_') AND contains(lower(concat_ws('|', cells)), 'filtros aplicados:')"
_IS_BODY_EXPR = f"line_no > {_HEADER_LINE_EXPR} AND NOT ({_IS_FILTER_NOTE_EXPR})"


def inventory(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its `feed`, `file_date`, `header`, first footer line and any JSON `entries`.

    `feed` is null unless the file name matches `<feed>_<valid date>.csv`, `<feed>_acumulado.csv` or the rate file
    pattern.
    """
    flagged_df = lines_df.withColumn("feed", feed_from_file_name()).selectExpr(
        *FILE_COLUMNS,
        "feed",
        "cells IS NULL OR line_no IS NULL AS is_damaged",
        f"IF(line_no = {_HEADER_LINE_EXPR}, cells, NULL) AS header",
        f"IF(({_HAS_FOOTER_EXPR}) AND {_IS_BODY_EXPR}, line_no, NULL) AS tail_no",
    )
    # Spark applies the row_number limit before the shuffle, so each input partition sends at most three rows per file.
    priority_window = Window.partitionBy(*FILE_COLUMNS).orderBy(
        F.desc("is_damaged"), F.isnull("header"), F.desc("tail_no")
    )
    files_df = (
        flagged_df.withColumn("position", F.row_number().over(priority_window))
        .where(F.col("position") <= 1 + _FOOTER_LINE_COUNT)
        .groupBy(*FILE_COLUMNS, "feed")
        .agg(
            F.bool_or("is_damaged").alias("is_damaged"),
            F.max("header").alias("header"),
            F.min("tail_no").alias("footer_no"),
        )
    )
    is_json = file_name().rlike(_JSON_NAME_PATTERN)
    file_date = as_iso_date(F.regexp_extract("file_path", r"_([\d-]{10})\.\w+\z", 1))
    has_valid_suffix = file_date.isNotNull() | F.col("file_path").endswith(
        "_acumulado.csv"
    )
    has_valid_name = has_valid_suffix & (is_json | file_name().rlike(_CSV_NAME_PATTERN))
    return files_df.select(
        *FILE_COLUMNS,
        F.when(has_valid_name, F.col("feed")).alias("feed"),
        file_date.alias("file_date"),
        F.when(is_json, F.lit(list(RATE_FIELDS)))
        .otherwise(F.col("header"))
        .alias("header"),
        "footer_no",
        is_json.alias("is_json"),
        F.when(is_json, _parse_json_array(F.get("header", 0))).alias("entries"),
        "is_damaged",
    ).withColumn(
        "is_readable", F.expr("NOT is_damaged AND (NOT is_json OR entries IS NOT NULL)")
    )


def _parse_json_array(text: Column) -> Column:
    """Parse a complete JSON array into an array of JSON strings, or return null for any other input."""
    elements = F.from_json(text, "array<string>", {"allowSingleQuotes": "false"})
    return F.when(text.rlike(r"(?s)^\s*\[.*\]\s*\z"), elements)


def extract_csv_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the data lines of the readable CSV files in the inventory, each with its file's header."""
    csv_files_df = files_df.where(
        "feed IS NOT NULL AND is_readable AND NOT is_json AND header IS NOT NULL"
    ).select(*FILE_COLUMNS, "feed", "file_date", "header", "footer_no")
    return (
        join_dimension(lines_df, csv_files_df, FILE_COLUMNS, "inner")
        .where(f"{_IS_BODY_EXPR} AND (footer_no IS NULL OR line_no < footer_no)")
        .where(~is_blank(F.concat_ws("", "cells")))
        .select(*FILE_COLUMNS, "line_no", "feed", "file_date", "header", "cells")
    )


def extract_json_records(files_df: DataFrame) -> DataFrame:
    """Return the records of the readable rate files in the inventory, in the CSV record schema and numbered from 1."""
    entries_df = files_df.where("feed IS NOT NULL AND is_readable AND is_json").select(
        *FILE_COLUMNS, "feed", "file_date", "header", F.posexplode("entries")
    )
    entry = F.from_json("col", ", ".join(f"{name} string" for name in RATE_FIELDS))
    cells = F.array(*(entry[name] for name in RATE_FIELDS))
    return entries_df.select(
        *FILE_COLUMNS,
        (F.col("pos") + 1).alias("line_no"),
        "feed",
        "file_date",
        "header",
        cells.alias("cells"),
    )


def pad_or_truncate(cells: Column, width: Column, fill_value: str | None) -> Column:
    """Truncate `cells` or pad it with `fill_value` to exactly `width` elements."""
    return F.slice(
        F.concat(cells, F.array_repeat(F.lit(fill_value).cast("string"), width)),
        1,
        width,
    )


def restore_landing_zone(archived_df: DataFrame) -> DataFrame:
    """Write archived lines to a new drop zone with one folder per feed, then read them back."""
    drop_zone_path = new_scratch_path(archived_df.sparkSession, "drop-zone")
    write_deliveries(archived_df, drop_zone_path, bundled=True)
    return read_drop_zone(archived_df.sparkSession, drop_zone_path)


def read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read drop zone CSV data lines as strings, padded or truncated to the header width, with empty cells as null."""
    lines_df = restore_landing_zone(DROP_FILES.read(spark, data_dir))
    cells = F.transform(
        pad_or_truncate(F.col("cells"), F.size("header"), None),
        lambda cell: F.when(cell != "", cell),
    )
    return (
        extract_csv_records(lines_df, inventory(lines_df))
        .withColumn("cells", cells)
        .drop("header")
    )
