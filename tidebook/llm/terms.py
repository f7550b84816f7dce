"""Term counting and feature selection for binary text classification.

A term is either a lowercase word or a stem such as `idio*`, which matches all longer words with that prefix.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.words import TokenizedTexts, fold, in_chunks, tokenize

STEM_MARKER = "*"
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Prevent a single text from making a term look discriminative. Texts are weighted by their positive-class probability.
MAX_USES, MIN_POSITIVE_TEXTS = 8, 1.5


class TermCounts(NamedTuple):
    """Sparse term counts in COO format, sorted by text: term `terms[i]` occurs `counts[i]` times in text `texts[i]`."""

    texts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def count_terms(
    words: TokenizedTexts, terms: Sequence[str], ambiguous: Sequence[str] = ()
) -> TermCounts:
    """Count each of the distinct `terms` per text. An `ambiguous` word counts only if its text has another match."""
    term_array = pa.array(terms, pa.large_string())
    stem_lengths = {len(term) - 1 for term in terms if term.endswith(STEM_MARKER)}
    forms = (
        words.vocabulary,
        *(_extract_stems(words.vocabulary, length) for length in stem_lengths),
    )
    term_ids = np.array(
        [pc.index_in(form, term_array).fill_null(-1).to_numpy() for form in forms]
    )
    is_match = (term_ids >= 0).any(axis=0)[words.codes]
    text_ids = words.owners()[is_match]
    word_ids = words.codes[is_match]
    is_ambiguous = pc.is_in(
        words.vocabulary, pa.array(ambiguous, pa.large_string())
    ).to_numpy(zero_copy_only=False)
    is_confirmed = ~is_ambiguous[word_ids] | (np.bincount(text_ids)[text_ids] > 1)
    matched_term_ids = term_ids[:, word_ids[is_confirmed]]
    flat_indices = (text_ids[is_confirmed] * len(terms) + matched_term_ids)[
        matched_term_ids >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    return TermCounts(*np.divmod(flat_indices, max(len(terms), 1)), counts)


def select_discriminative_terms(
    examples: DataFrame, min_evidence: float, min_precision: float
) -> list[str]:
    """Select the terms most associated with the positive class, where `target` is each text's probability of it.

    Within a text, a word counts once and a stem counts once per distinct word, capped at `MAX_USES`. A term needs at
    least `min_precision` of its uses in positive texts and a log-likelihood ratio (Dunning, 1993) of at least
    `min_evidence` against the base rate. All qualifying terms are returned, highest ratio first. `examples` is a
    bounded sample, which also bounds the number of terms collected.
    """
    text_length = F.length("text")
    (base_rate,) = examples.agg(
        F.try_divide(F.sum(text_length * F.col("target")), F.sum(text_length))
    ).first()
    if base_rate is None or not 0 < base_rate < 1:
        return []
    partial_stats = examples.select("text", "target").mapInArrow(
        _count_term_stats, "term string, uses double, hits double, texts double"
    )
    term_stats = partial_stats.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("uses", "hits", "texts"))
    )
    uses, hits = F.col("uses"), F.col("hits")
    class_stats = ((hits, base_rate), (uses - hits, 1 - base_rate))
    llr = 2 * sum(
        F.when(observed > 1e-6, observed * F.log(observed / (uses * prior))).otherwise(
            0
        )
        for observed, prior in class_stats
    )
    is_candidate = (F.col("texts") >= MIN_POSITIVE_TEXTS) & (
        hits >= uses * max(min_precision, base_rate)
    )
    ranked_terms = term_stats.where(is_candidate & (llr >= min_evidence)).orderBy(
        F.round(llr, 6).desc(), "term"
    )
    return [row.term for row in ranked_terms.collect()]


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's stem of the given length, or null if the word is not longer than `length`."""
    stems = pc.utf8_replace_slice(words, length, 2**31 - 1, STEM_MARKER)
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _count_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per chunk and term: `uses`, uses in positive texts (`hits`) and positive `texts`."""
    for chunk in in_chunks(batches):
        words, targets = tokenize(fold(chunk["text"])), chunk["target"].to_numpy()
        occurrences = pa.table({"text": words.owners(), "word": words.codes})
        distinct_words = occurrences.group_by(
            ["text", "word"], use_threads=False
        ).aggregate([])
        for form in (
            words.vocabulary,
            *(_extract_stems(words.vocabulary, length) for length in STEM_LENGTHS),
        ):
            terms = form.dictionary_encode()
            pairs = pa.table(
                {
                    "text": distinct_words["text"],
                    "term": terms.indices.take(distinct_words["word"]),
                }
            ).drop_null()
            pairs = pairs.group_by(["text", "term"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            uses, positive_prob = (
                np.minimum(pairs["count_all"].to_numpy(), MAX_USES),
                targets[pairs["text"].to_numpy()],
            )
            sums = {
                name: np.bincount(
                    pairs["term"].to_numpy(), weights, len(terms.dictionary)
                ).astype(float)
                for name, weights in (
                    ("uses", uses),
                    ("hits", uses * positive_prob),
                    ("texts", positive_prob),
                )
            }
            yield pa.record_batch({"term": terms.dictionary.cast(pa.string()), **sums})
