"""Read raw CSV and JSON exports into the same *lines* schema that the drop zone returns.

Titles and footers are located by position, but Spark's CSV reader drops blank lines and cannot split a file with
multiline cells. Files are therefore read as text splits and reassembled into records by a parallel prefix scan over a
state machine. At each line break, the parser is either between records or inside a quoted cell. Each physical line
defines a transition: its end state for each of the two start states. Transitions are composed within each split and
then across splits, which gives every split its start state without reading the preceding splits sequentially.

A quote opens a quoted cell only at the start of the cell. Anywhere else outside quotes, it is a literal character.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.operators.stacking import create_df_via_json, union_all
from tidebook.sources import files
from tidebook.sources.drop_zone import FILE_COLUMNS

ENCODINGS = {"utf-8": "UTF-8", "latin-1": "ISO-8859-1"}

_SPLIT_COLUMNS = (*FILE_COLUMNS, "split")
# File and folder names that Spark ignores as hidden metadata or in-progress copies.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^/=]*(/|\Z))|\._COPYING_(/|\Z)")
_QUOTED_CELL_PATTERN = '"(?:[^"]++|"")*+"'


def is_invisible(export: files.FileEntry) -> bool:
    """Return whether Spark's batch and streaming readers skip a file because it is empty or has a hidden path."""
    return not export.size or bool(_HIDDEN_PATH_PATTERN.search(export.path))


def build_file_metadata(
    spark: SparkSession, exports: Sequence[files.FileEntry]
) -> DataFrame:
    """Build one row per file with `FILE_COLUMNS`, `modified` and `size`. `arrived_at` is the modification time."""
    metadata = create_df_via_json(
        spark, exports, "file_path string, modified long, size long"
    )
    return metadata.withColumn(
        "arrived_at", F.expr("convert_timezone('UTC', timestamp_millis(modified))")
    )


def watch_exports(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream each new file's `file_path`, oldest first and up to `files_per_batch` at a time, without opening it."""
    options = {
        "recursiveFileLookup": True,
        "ignoreMissingFiles": True,
        "maxFilesPerTrigger": files_per_batch,
    }
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    new_files = reader.load(
        folder, "binaryFile", **options, **files.NO_MAX_FILE_AGE_OPTIONS
    )
    return new_files.select(
        _relative_path(spark, F.col("path"), folder).alias("file_path")
    )


def read_exports(
    spark: SparkSession,
    folder: str,
    delimiter: str = ",",
    encoding: str = "utf-8",
    only: Sequence[files.FileEntry] | None = None,
) -> DataFrame:
    """Read the lines of all files under `folder`. If `only` is given, read those files without listing the folder.

    Whitespace and line breaks inside cells are preserved. Every file produces at least one line: a blank line for an
    empty file, and a single-cell line for a JSON file. A file that has a hidden path, is not valid in `encoding`, or
    ends inside a quoted cell produces a single line with null `cells`.
    """
    if encoding not in ENCODINGS or len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(
            f"Exports need a delimiter of one plain character, and one of {', '.join(ENCODINGS)}."
        )
    exports = list(files.walk(spark, folder)) if only is None else only
    skipped_files = build_file_metadata(spark, list(filter(is_invisible, exports)))
    dfs = [
        skipped_files.selectExpr(
            *FILE_COLUMNS,
            "1 AS line_no",
            "IF(size = 0, array_repeat('', 0), NULL) AS cells",
        )
    ]
    paths = [export.path for export in exports if not is_invisible(export)]
    if json_paths := [path for path in paths if path.endswith(".json")]:
        cells = F.when(
            F.col("is_legible"), F.array(F.ltrim("text", F.lit("\N{BYTE ORDER MARK}")))
        )
        json_documents = _read_text_rows(
            spark, folder, json_paths, encoding, whole_files=True
        )
        dfs.append(
            json_documents.select(
                *FILE_COLUMNS, F.lit(1).alias("line_no"), cells.alias("cells")
            )
        )
    if csv_paths := [path for path in paths if not path.endswith(".json")]:
        dfs.append(
            _parse_csv_lines(
                _read_text_rows(spark, folder, csv_paths, encoding, whole_files=False),
                delimiter,
            )
        )
    return union_all(dfs)


def _relative_path(spark: SparkSession, location: Column, folder: str) -> Column:
    return F.substr(location, F.lit(len(files.qualify_path(spark, folder)) + 2))


def _read_text_rows(
    spark: SparkSession, folder: str, paths: list[str], encoding: str, whole_files: bool
) -> DataFrame:
    """Read one `text` row per file or per LF-delimited line, with its input `split` and its `position` in that split."""
    # Disable globbing so that brackets and asterisks in file names are treated literally.
    reader = spark.read.options(recursiveFileLookup=True, __globPaths__=False)
    location = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    text = (
        F.col("value")
        if encoding == "utf-8"
        else F.decode(F.col("value").cast("binary"), ENCODINGS[encoding])
    )
    return reader.text(
        [f"{folder}/{path}" for path in paths], whole_files, lineSep="\n"
    ).select(
        _relative_path(spark, location, folder).alias("file_path"),
        F.expr("convert_timezone('UTC', _metadata.file_modification_time)").alias(
            "arrived_at"
        ),
        F.col("_metadata.file_block_start").alias("split"),
        # Safe under retries: this only orders lines within a split, which every task attempt reads in the same order.
        F.monotonically_increasing_id().alias("position"),
        text.alias("text"),
        F.is_valid_utf8(text).alias("is_legible"),
    )


def _build_cell_patterns(delimiter: str) -> tuple[str, str]:
    """Return the regex patterns for the delimiter and for one cell that is either unquoted or has its closing quote."""
    delimiter_pattern = f"\\x{{{ord(delimiter):x}}}"
    return (
        delimiter_pattern,
        f'(?:{_QUOTED_CELL_PATTERN}|(?!"))[^{delimiter_pattern}]*+',
    )


def _with_quote_transitions(text_rows: DataFrame, delimiter: str) -> DataFrame:
    """Split text into physical lines, keeping their line breaks, and add each line's quote state transition.

    `from_outside` and `from_inside` are 1 if the line ends inside quotes when it starts in that state.
    """
    delimiter_pattern, cell_pattern = _build_cell_patterns(delimiter)
    terminated_text = F.concat("text", F.lit("\n"))
    line = F.col("text")
    # A bare carriage return is also a line terminator.
    has_bare_cr = F.instr("text", "\r").between(1, F.length("text") - 1)
    physical_lines = F.when(
        has_bare_cr, F.split(terminated_text, r"(?<=\r)(?!\n)")
    ).otherwise(F.array(terminated_text))

    def ends_inside_quotes(quote_prefix: str) -> Column:
        is_closed = F.concat(F.lit(quote_prefix), line).rlike(
            rf"\A{cell_pattern}(?:{delimiter_pattern}{cell_pattern})*+\z"
        )
        return (
            F.when(line.contains('"'), ~is_closed)
            .otherwise(bool(quote_prefix))
            .cast("int")
        )

    lines = text_rows.select(
        *_SPLIT_COLUMNS,
        "position",
        "is_legible",
        F.posexplode(physical_lines).alias("piece", "text"),
    )
    return lines.withColumns(
        {"from_outside": ends_inside_quotes(""), "from_inside": ends_inside_quotes('"')}
    )


def _compose_transitions(
    transitions: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Replace each transition with the cumulative one, and add the state before each row as `if_outside` and `if_inside`.

    A transition either resets the state to a constant, preserves it or toggles it. The current state is therefore the
    value of the last reset, or the initial state if there was none, XORed with the parity of the toggles since then.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    toggle_count = F.col("swaps")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + toggle_count),
        ignorenulls=True,
    ).over(running_window)
    initial_states = {"outside": 0, "inside": 1}
    states_after = {
        f"from_{name}": (F.coalesce(last_reset, F.lit(state)) + toggle_count) % 2
        for name, state in initial_states.items()
    }
    states_before = {
        f"if_{name}": F.lag(f"from_{name}", 1, state).over(running_window)
        for name, state in initial_states.items()
    }
    return (
        transitions.withColumn(
            "swaps", F.count_if(from_outside > from_inside).over(running_window)
        )
        .withColumns(states_after)
        .withColumns(states_before)
    )


def _parse_csv_lines(text_rows: DataFrame, delimiter: str) -> DataFrame:
    split_window = Window.partitionBy(*_SPLIT_COLUMNS).orderBy("position", "piece")
    lines = _compose_transitions(
        _with_quote_transitions(text_rows, delimiter), split_window
    )
    split_summaries = (
        lines.withColumn("number", F.row_number().over(split_window))
        .groupBy(*_SPLIT_COLUMNS)
        .agg(
            *(
                F.max_by(f"from_{state}", "number").alias(f"from_{state}")
                for state in ("outside", "inside")
            ),
            *(
                F.count_if(F.col(f"if_{state}") == 0).alias(f"starts_{state}")
                for state in ("outside", "inside")
            ),
            F.every("is_legible").alias("is_legible"),
        )
    )
    # These window partitions stay small: one row per split of a file.
    file_window = Window.partitionBy(*FILE_COLUMNS)
    running_window = file_window.orderBy("split")
    record_start_count = F.expr("IF(if_outside = 1, starts_inside, starts_outside)")
    ends_outside_quotes = F.max_by("from_outside", "split").over(file_window) == 0
    splits = _compose_transitions(split_summaries, running_window).select(
        *_SPLIT_COLUMNS,
        (F.col("if_outside") == 1).alias("begins_inside"),
        (F.sum(record_start_count).over(running_window) - record_start_count).alias(
            "records_before"
        ),
        (F.every("is_legible").over(file_window) & ends_outside_quotes).alias(
            "is_whole"
        ),
    )
    is_record_start = F.expr("IF(begins_inside, if_inside, if_outside) = 0")
    is_record_end = F.expr("IF(begins_inside, from_inside, from_outside) = 0")
    line_no = (
        F.col("records_before") + F.count_if(is_record_start).over(split_window)
    ).cast("int")
    numbered_lines = lines.join(
        splits.where("is_whole"), list(_SPLIT_COLUMNS)
    ).withColumn("line_no", line_no)

    # Only multiline records need another shuffle.
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("split", "position", "piece", "text")))[
            "text"
        ],
        "",
    )
    multiline_records = (
        numbered_lines.where(~(is_record_start & is_record_end))
        .groupBy(*FILE_COLUMNS, "line_no")
        .agg(record_text.alias("text"))
    )
    records = (
        numbered_lines.where(is_record_start & is_record_end)
        .select(multiline_records.columns)
        .union(multiline_records)
    )
    cells = _split_cells(F.rtrim("text", F.lit("\r\n")), delimiter)
    malformed_files = splits.where("NOT is_whole").select(*FILE_COLUMNS).distinct()
    return records.select(*FILE_COLUMNS, "line_no", cells.alias("cells")).unionByName(
        malformed_files, allowMissingColumns=True
    )


def _split_cells(record: Column, delimiter: str) -> Column:
    """Split a record into cells. Unquoted empty cells become null, and text after a closing quote is appended to its cell."""
    delimiter_pattern, cell_pattern = _build_cell_patterns(delimiter)

    def unquote(raw_cell: Column) -> Column:
        closing_quote_pos = F.length(
            F.regexp_extract(raw_cell, _QUOTED_CELL_PATTERN, 0)
        )
        unescaped = F.replace(
            F.substr(raw_cell, F.lit(2), closing_quote_pos - 2), F.lit('""'), F.lit('"')
        )
        return F.when(
            raw_cell.startswith('"'),
            F.concat(unescaped, F.substr(raw_cell, closing_quote_pos + 1)),
        ).when(raw_cell != "", raw_cell)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record),
        F.lit(f"{delimiter_pattern}({cell_pattern})"),
    )
    return F.when(record == "", F.array()).otherwise(F.transform(raw_cells, unquote))
