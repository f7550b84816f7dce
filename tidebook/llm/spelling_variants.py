"""Group rare spelling variants in a corpus under more frequent words at edit distance 1.

Neighbors are found by composing the vocabulary's minimal acceptor with a one-edit transducer and with itself. The
vocabulary grows with the corpus, so it is never loaded into a single task. One edit leaves half of a word unchanged,
so words are partitioned by each half. Each partition starts the composition from the state where its shared letters
end, and builds an acceptor only for the remaining letters. Oversized partitions are split again.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.acceptors import build_minimal_acceptor, find_one_edit_pairs
from tidebook.llm.corpus import sanitize_text
from tidebook.operators.joins import join_dimension, make_dimension_joiner
from tidebook.operators.stacking import union_all
from tidebook.sources.scratch import checkpoint_as_parquet

LETTERS = r"[A-Za-zÀ-ÿ]+"

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PAIR_SCHEMA = {"word": "string", "n": "long", "other": "string", "other_n": "long"}
_PAIRS_PER_BATCH = 20_000


@dataclass(frozen=True)
class SpellingConfig:
    """Thresholds for grouping spelling variants.

    Words need at least `min_length` code points and `min_count` occurrences. A preferred form must be at least
    `dominance` times as frequent as its variant. Partitions with more than `partition_words` words are split, which
    bounds task memory without affecting results.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    partition_words: int = 50_000

    def __post_init__(self):
        if self.min_length < 1 or self.dominance <= 1:
            raise ValueError(
                "A word needs a code point, and a form must be commoner than its variant."
            )


def extract_word_occurrences(docs: DataFrame, letters: str = LETTERS) -> DataFrame:
    """Return a (doc_id, word) row for every maximal run of `letters` in each full text, lowercasing only A-Z.

    Null or empty text yields no rows. Duplicate rows and null ids are processed normally; other columns are ignored.
    """
    words_df = docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(sanitize_text(), F.lit(letters), 0)).alias(
            "word"
        ),
    )
    # `lower` is much faster than `translate`, but it also changes non-ASCII letters, so use it only for ASCII words.
    ascii_lowered = F.when(F.octet_length("word") == F.length("word"), F.lower("word"))
    return words_df.withColumn(
        "word",
        ascii_lowered.otherwise(F.translate("word", _UPPER_CASE, _UPPER_CASE.lower())),
    )


def group_spellings(
    occurrences: DataFrame, config: SpellingConfig = SpellingConfig()
) -> DataFrame:
    """Map each word that meets the length and frequency thresholds to its preferred spelling.

    `occurrences` has one row per occurrence of a `word`. The result has one row per word, with columns:

        word    the word itself
        form    its most frequent neighbor (ties broken by code-point order), or null if below the dominance ratio
        root    the last word in the chain of `form` links, which may be the word itself
        n       number of occurrences
        n_near  number of neighbors at edit distance 1
        form_n  number of occurrences of `form`

    Null words, empty words and other columns are ignored. There is no maximum word length. Empty input yields no rows.
    """
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # A single condition is not pushed below the aggregate, so it is evaluated per word rather than per occurrence.
    meets_thresholds = F.when(
        F.col("n") >= config.min_count, F.length("word") >= config.min_length
    )
    vocabulary = checkpoint_as_parquet(
        word_counts.where(meets_thresholds), "vocabulary"
    )

    symmetric_pairs = find_near_word_pairs(
        vocabulary, config.partition_words
    ).selectExpr(
        f"stack(2, word, n, other, other_n, other, other_n, word, n) AS ({', '.join(_PAIR_SCHEMA)})"
    )
    most_frequent = F.min(
        F.when(F.isnotnull("other"), F.struct(-F.col("other_n"), "other", "other_n"))
    )
    neighbor_stats = (
        symmetric_pairs.unionByName(vocabulary, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("other").alias("n_near"), most_frequent.alias("commonest"))
    )
    form = F.when(
        F.col("commonest.other_n") >= config.dominance * F.col("n"), F.col("commonest")
    )
    forms = neighbor_stats.select(
        "word", form.other.alias("form"), "n", "n_near", form.other_n.alias("form_n")
    )
    forms = checkpoint_as_parquet(forms, "forms")
    return forms.join(_resolve_roots(forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_near_word_pairs(
    vocabulary: DataFrame, partition_words: int = SpellingConfig.partition_words
) -> DataFrame:
    """Return one (word, n, other, other_n) row per unordered pair of words at edit distance 1.

    `vocabulary` must have one (word, n) row per distinct word.
    """

    def iter_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, width, is_last), partition_rows in groupby(rows, itemgetter(0, 1, 2)):
            *_, infixes, words, counts = zip(*partition_rows)
            if len(infixes) == 1:
                continue
            for left, right in find_one_edit_pairs(build_minimal_acceptor(infixes)):
                # Deduplicate: emit a pair only from the partition for its shorter word's length and first mismatch.
                if len(infixes[left]) == width and (
                    is_last or not infixes[right].startswith(infixes[left])
                ):
                    yield words[left], counts[left], words[right], counts[right]

    def iter_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = iter_pairs(batches)
        while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(dict(zip(_PAIR_SCHEMA, zip(*chunk))))

    partitioned_df = _partition_vocabulary(vocabulary, partition_words).selectExpr(
        "part",
        "stop - start AS width",
        "stop = size AS is_last",
        "substr(word, start + 1, stop - start + length(word) - size) AS rest",
        "word",
        "n",
    )
    sorted_df = partitioned_df.repartition("part").sortWithinPartitions("part", "rest")
    return sorted_df.mapInArrow(
        iter_pair_batches,
        ", ".join(f"{name} {data_type}" for name, data_type in _PAIR_SCHEMA.items()),
    )


def _partition_vocabulary(vocabulary: DataFrame, partition_words: int) -> DataFrame:
    """Assign each word to multiple partitions so that any two words at edit distance 1 share a partition.

    A partition holds words of `size` or `size + 1` code points that differ only between `start` and `stop`. Once that
    range is a single code point, the partition size is bounded by the alphabet size.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("size")
    pending_df = vocabulary.select("word", "n", sizes).selectExpr(
        "*", "0 AS start", "size AS stop"
    )
    finalized_dfs = []
    while True:
        pending_df = _split_partitions(pending_df)
        partition_counts = pending_df.where("stop - start > 1").groupBy("part").count()
        oversized_df = checkpoint_as_parquet(
            partition_counts.where(F.col("count") > partition_words).select("part"),
            "crowded",
        )
        if oversized_df.isEmpty():
            return union_all([*finalized_dfs, pending_df])
        join_oversized = make_dimension_joiner(oversized_df)
        finalized_dfs.append(join_oversized(pending_df, ["part"], "left_anti"))
        pending_df = checkpoint_as_parquet(
            join_oversized(pending_df, ["part"], "left_semi"), "crowded-words"
        )


def _split_partitions(words_df: DataFrame) -> DataFrame:
    """Emit a row for each half of a word's span, with a partition key `part` built from the letters outside it."""

    def make_span(start: Column, stop: Column) -> Column:
        return F.struct(start.alias("start"), stop.alias("stop"))

    start, stop = F.col("start"), F.col("stop")
    midpoint = F.shiftright(start + stop, 1)
    halves = F.when(
        stop - start > 1, F.array(make_span(start, midpoint), make_span(midpoint, stop))
    )
    shared_affixes = F.concat(
        F.left("word", start), F.right("word", F.col("size") - stop)
    )
    spans_df = words_df.select(
        "word", "n", "size", F.inline(halves.otherwise(F.array(make_span(start, stop))))
    )
    return spans_df.withColumn("part", F.concat_ws(" ", start, stop, shared_affixes))


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Return (word, root) for each word that has a form, using pointer jumping.

    Each self-join doubles the number of hops followed. Chains are short because each hop multiplies the count `n`.
    """
    roots_df = forms.where("form IS NOT NULL").select(
        "word", F.col("form").alias("root")
    )
    while True:
        joined_df = checkpoint_as_parquet(
            join_dimension(roots_df, roots_df.toDF("root", "further"), ["root"]),
            "roots",
        )
        if joined_df.where("further IS NOT NULL").isEmpty():
            return roots_df
        roots_df = joined_df.select("word", F.coalesce("further", "root").alias("root"))
