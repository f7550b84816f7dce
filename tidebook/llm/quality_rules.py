"""Remove boilerplate lines repeated across a host's documents, and reject low-quality or mostly boilerplate documents.

Menus, banners and footers are detected by frequency alone. Before comparison, lines are lowercased, numbers are
replaced with 0 and whitespace is collapsed. A single pass over the texts computes statistics and line hashes, and all
verdicts are derived from those narrow rows. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import let
from tidebook.llm.corpus import (
    enrich_with_lookup,
    enrich_with_sparse_lookup,
    unique_column_name,
    row_key,
    sanitize_text,
)
from tidebook.llm.text_statistics import text_statistics
from tidebook.operators.joins import join_dimension
from tidebook.sources.scratch import checkpoint_as_parquet

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
VERDICT_COLUMNS = (
    *STATISTIC_COLUMNS,
    "base_failed",
    "n_removed_lines",
    "n_removed_words",
    "depleted",
    "kept",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than `line_documents` distinct texts of its host, regardless of host size.
    A document must have at least `min_words` words both before and after line removal. At most `max_removed_percent`
    of its words may be removed, and at most `max_repeat_percent` may be repeats.

    Near-duplicates of one article deplete each other, just like pages that share a template. To retain one copy, set
    `spare_originals`: a document that would be depleted then keeps the lines for which it has the lowest doc_id.
    """

    line_documents: int = 5
    min_words: int = 20
    max_removed_percent: int = 50
    max_repeat_percent: int = 30
    spare_originals: bool = False

    def depletes(self, n_words: Column, n_removed: Column) -> Column:
        """Return whether removing `n_removed` of a document's `n_words` words leaves too little content."""
        return (n_removed > 0) & (
            (n_words - n_removed < self.min_words)
            | (100 * n_removed > self.max_removed_percent * n_words)
        )


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return doc_id, the five `text_statistics` and the quality columns for each row, without shuffling any text.

    The quality columns are base_failed (too short or too repetitive), n_removed_lines, n_removed_words, depleted (too
    little content remains), and kept (neither failed nor depleted).

    No rows are dropped, and duplicate rows get the same result. A null text is treated as empty and therefore fails.
    Null hosts are grouped as one host, and a null id is allowed but never counts as the lowest. Limits are inclusive.
    Lines without words are never removed. Texts are never truncated, and an empty input returns an empty result.
    """
    return _compute_verdicts(docs, host, limits).select(
        "key.row.doc_id", *VERDICT_COLUMNS
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the `evaluate_quality` columns and clean_text to `docs`, overwriting existing columns of the same name."""

    def build_output_columns(verdict: Column) -> dict[str, Column]:
        return {name: verdict[name] for name in VERDICT_COLUMNS} | {
            "clean_text": _remove_lines(sanitize_text(), verdict.lines)
        }

    return enrich_with_lookup(
        docs,
        _host_row_key(host),
        _compute_verdicts(docs, host, limits).distinct(),
        build_output_columns,
    )


def filter_by_quality(
    docs: DataFrame,
    host: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns and boilerplate removed from `text`."""
    kept_col = unique_column_name(docs, "kept")

    def apply_verdict(verdict: Column) -> dict[str, Column]:
        return {
            kept_col: F.coalesce(verdict.kept, F.lit(True)),
            "text": _remove_lines(sanitize_text(), verdict.lines),
        }

    affected_df = _compute_verdicts(docs, host, limits).where(
        "NOT kept OR n_removed_lines > 0"
    )
    changes_df = affected_df.select(
        "key", "kept", F.when(F.col("kept"), F.col("lines")).alias("lines")
    ).distinct()
    return (
        enrich_with_sparse_lookup(docs, _host_row_key(host), changes_df, apply_verdict)
        .where(F.col(kept_col))
        .drop(kept_col)
    )


def _host_row_key(host: str) -> Column:
    return F.struct(F.xxhash64(host).alias("host"), row_key().alias("row"))


def _hash_lines(text: Column, host: Column) -> Column:
    """Return `number`, `line` (hash of host and normalized line) and `words` (word count) for each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
        line_struct = F.struct(
            line_number.alias("number"),
            F.xxhash64(host, line).alias("line"),
            n_words.alias("words"),
        )
        return F.when(line != "", line_struct)

    normalized_text = F.regexp_replace(
        F.lower(text), r"[\x20\t\x0B\f\r]{2,}|[\t\x0B\f\r]", " "
    )
    lines = F.transform(
        F.split(F.regexp_replace(normalized_text, "[0-9]+", "0"), "\n"),
        lambda line: F.trim(line),
    )
    return F.array_compact(F.transform(lines, hash_line))


def _compute_verdicts(
    docs: DataFrame, host: str, limits: QualityThresholds
) -> DataFrame:
    """Return each row's `key`, the `VERDICT_COLUMNS`, and the line numbers to remove (`lines`)."""
    texts_df = docs.select(
        _host_row_key(host).alias("key"), sanitize_text().alias("text")
    )
    text = F.col("text")
    metric_cols = (
        text_statistics(text).alias("counts"),
        _hash_lines(text, F.col("key.host")).alias("hashed"),
    )
    metrics_df = checkpoint_as_parquet(texts_df.select("key", *metric_cols), "measures")

    def build_verdict_columns(removal: Column) -> dict[str, Column]:
        n_words = F.col("n_words")
        n_removed = F.coalesce(removal.words, F.lit(0))
        is_failed = (n_words < limits.min_words) | (
            100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
        )
        is_depleted = limits.depletes(n_words, n_removed)
        return {
            "base_failed": is_failed,
            "n_removed_lines": F.coalesce(F.array_size(removal.lines), F.lit(0)).cast(
                "long"
            ),
            "n_removed_words": n_removed,
            "depleted": is_depleted,
            "kept": ~is_failed & ~is_depleted,
            "lines": removal.lines,
        }

    removals_df = _find_boilerplate_lines(
        metrics_df.select("key", "counts.n_words", F.inline("hashed")), limits
    )
    return enrich_with_lookup(
        metrics_df.select("key", "counts.*"),
        F.col("key"),
        removals_df,
        build_verdict_columns,
    )


def _find_boilerplate_lines(
    lines_df: DataFrame, limits: QualityThresholds
) -> DataFrame:
    """Return `key`, the line numbers to remove (`lines`) and their word count (`words`) per document with boilerplate."""
    doc_id = F.col("key.row.doc_id")
    n_texts = F.count_distinct("key.row.text_hash")
    line_counts_df = lines_df.groupBy("line").agg(
        n_texts.alias("texts"), F.min(doc_id).alias("first")
    )
    frequent_df = line_counts_df.where(F.col("texts") > limits.line_documents).drop(
        "texts"
    )
    is_original = (
        F.lit(limits.spare_originals) & (doc_id == F.col("first")).eqNullSafe(True)
    ).alias("is_own")
    boilerplate_df = (
        join_dimension(lines_df, frequent_df, ["line"], "inner")
        .select("key", "n_words", "number", "words", is_original)
        .distinct()
    )

    def aggregate_removals(should_remove: Column) -> Column:
        line_numbers, word_counts = (
            F.when(should_remove, F.col(name)) for name in ("number", "words")
        )
        return F.struct(
            F.sort_array(F.collect_list(line_numbers)).alias("lines"),
            F.sum(word_counts).alias("words"),
        )

    removals_df = boilerplate_df.groupBy("key", "n_words").agg(
        aggregate_removals(F.lit(True)).alias("all"),
        aggregate_removals(~F.col("is_own")).alias("others"),
    )
    selected_removal = F.when(
        limits.depletes(F.col("n_words"), F.col("all.words")), F.col("others")
    ).otherwise(F.col("all"))
    return removals_df.select("key", selected_removal.alias("loss")).select(
        "key", "loss.*"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda line_number: lines[line_number]), "\n"
        )

    return F.when(
        F.array_size(line_numbers) > 0, let(F.split(text, "\n"), join_remaining_lines)
    ).otherwise(text)
