"""Per-document text quality statistics, using built-in Spark functions. Words are split on ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidebook.llm.arrays import let, array_sum

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts for a non-null text.

    n_words         words
    word_chars      code points in words
    n_symbols       characters matching `SYMBOLS`
    n_dup_lines     non-blank lines that duplicate an earlier line
    n_repeat_words  words covered by a window of `REPEAT_WINDOW` words that occurs more than once
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]")
    )

    def compute_stats(words: Column) -> Column:
        stats = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in stats.items())
        )

    return let(F.array_remove(F.split(text, f"[{SPACE}]"), ""), compute_stats)


def _count_repeated_words(words: Column) -> Column:
    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - REPEAT_WINDOW + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    def count_duplicate_coverage(window_hashes: Column) -> Column:
        indexed_hashes = F.transform(
            window_hashes,
            lambda window_hash, i: F.struct(window_hash.alias("hashed"), i.alias("at")),
        )
        all_distinct = F.size(F.array_distinct(window_hashes)) == F.size(window_hashes)
        return F.when(all_distinct, 0).otherwise(
            let(
                let(F.sort_array(indexed_hashes), _duplicate_window_starts),
                _count_covered_words,
            )
        )

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
        count_duplicate_coverage,
    )


def _duplicate_window_starts(ordered: Column) -> Column:
    """Return the sorted start positions of duplicate windows. `ordered` must be sorted by hash."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window.hashed.isin(
            F.get(ordered, i - 1).hashed, F.get(ordered, i + 1).hashed
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next window's start to avoid double counting."""
    return array_sum(
        F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
    )
