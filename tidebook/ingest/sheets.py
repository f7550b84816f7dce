"""Parse manually maintained spreadsheets with ragged rows, ignoring the notes that follow a run of empty lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.cells import is_blank
from tidebook.ingest.extracts import pad_or_truncate
from tidebook.operators.joins import join_dimension
from tidebook.sources.drop_zone import FILE_COLUMNS, file_name
from tidebook.sources.landed import DROP_FILES

SHEET_PREFIX = "planilha_"


def _is_empty_line() -> Column:
    return is_blank(F.get("cells", 0))


def _find_sheet_bounds(lines: DataFrame, gap_lines: int, block_lines: int) -> DataFrame:
    """Return `width` and `end_no` for each sheet that has a header.

    `end_no` is a line number within the first gap (`gap_lines` consecutive empty lines), or null if there is none.
    Each block of lines is encoded as a pattern such as '##..#', where '.' marks an empty line. A gap either lies
    within one block or crosses a block boundary; detecting the latter needs only the suffixes of preceding blocks.
    """
    gap_pattern = "." * gap_lines
    is_header = F.col("line_no") == 1
    marker = F.when(~is_header & _is_empty_line(), ".").otherwise("#").alias("mark")
    blocks = lines.groupBy(
        *FILE_COLUMNS, F.floor(F.col("line_no") / block_lines).alias("block")
    ).agg(
        F.sort_array(F.collect_list(F.struct("line_no", marker))).alias("marks"),
        F.max(F.when(is_header, F.size("cells"))).alias("width"),
    )
    block_pattern = F.array_join("marks.mark", "")
    block_summaries = blocks.select(
        *FILE_COLUMNS,
        "block",
        "width",
        F.get("marks.line_no", 0).alias("first_no"),
        F.get("marks.line_no", F.instr(block_pattern, gap_pattern) - 1).alias(
            "inner_gap_no"
        ),
        F.left(block_pattern, F.lit(gap_lines - 1)).alias("head"),
        F.right(block_pattern, F.lit(gap_lines - 1)).alias("tail"),
    )
    lookback_window = (
        Window.partitionBy(*FILE_COLUMNS).orderBy("block").rowsBetween(-gap_lines, -1)
    )
    preceding_suffix = F.right(
        F.array_join(F.collect_list("tail").over(lookback_window), ""),
        F.lit(gap_lines - 1),
    )
    end_no = F.when(
        F.concat(preceding_suffix, "head").contains(gap_pattern), F.col("first_no")
    ).otherwise(F.col("inner_gap_no"))
    return (
        block_summaries.withColumn("end_no", end_no)
        .groupBy(*FILE_COLUMNS)
        .agg(F.max("width").alias("width"), F.min("end_no").alias("end_no"))
        .where("width IS NOT NULL")
    )


def parse_fixed_width_rows(
    lines: DataFrame, gap_lines: int = 5, block_lines: int = 16_384
) -> DataFrame:
    """Return each sheet's data rows up to the first `gap_lines` consecutive empty lines.

    Rows are padded with '' or truncated to the header width. A line with a blank first cell counts as empty
    and is skipped.
    """
    lines = lines.where("line_no >= 1")
    cells = F.transform(
        pad_or_truncate(F.col("cells"), F.col("width"), ""),
        lambda cell: F.coalesce(cell, F.lit("")),
    )
    non_empty_lines = lines.where((F.col("line_no") > 1) & ~_is_empty_line())
    return (
        join_dimension(
            non_empty_lines,
            _find_sheet_bounds(lines, gap_lines, block_lines),
            FILE_COLUMNS,
            "inner",
        )
        .where("end_no IS NULL OR line_no < end_no")
        .select(*FILE_COLUMNS, "line_no", cells.alias("cells"))
    )


def ragged_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of the landing zone spreadsheets, normalized to each sheet's header width."""
    return parse_fixed_width_rows(
        DROP_FILES.read(spark, data_dir).where(file_name().startswith(SHEET_PREFIX))
    )
