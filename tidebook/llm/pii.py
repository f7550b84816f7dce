"""Detect personally identifiable information (PII) using weak supervision, with no hand-labeled data.

1. High-recall patterns generate candidate spans, and regex, gazetteer and context labelers vote on each
   (`pii_labelers`).
2. Expectation-maximization (Dawid and Skene, 1979) estimates each labeler's reliability from the votes across the
   corpus. Spark aggregates the votes to one count per vote pattern, of which there are at most a few thousand.
3. The resulting posteriors are used to train a logistic classifier on span shape, words, context and votes. This
   classifier makes the final prediction.

Spans of the base kinds (email, ip, card, phone) are well-formed by construction and are always reported.
"""

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tidebook.llm.corpus import deterministic_random, sanitize_text
from tidebook.llm.logistic import LinearModel, fit_logistic, sigmoid
from tidebook.llm.pii_labelers import BASE_KINDS, PII_KINDS, PiiKind, Mention
from tidebook.llm.spans import mask_spans
from tidebook.llm.words import slice_by_text_bytes
from tidebook.sources.scratch import checkpoint_as_parquet

NUM_FEATURES = 2**16
CONTEXT_CHARACTERS = 48
# Prior distribution of a labeler's votes (against, abstain, for) on non-PII spans and on PII spans.
EXPECTED_VOTES = np.array([[0.5, 0.45, 0.05], [0.05, 0.45, 0.5]])
# The prior's weight is a fixed pseudo-count plus a fraction of observed spans, preventing label switching at any scale.
PRIOR_SPANS, PRIOR_SHARE = 20, 0.1

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
            "votes": pa.list_(pa.int8()),
            "features": pa.list_(pa.int32()),
        }
    )
)


class LabelerReliabilities(NamedTuple):
    """Label model for one PII kind: the fraction of spans that are PII, and `rates[labeler, is_pii, vote + 1]`."""

    prevalence: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of PII for each row of votes."""
        log_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])
        prior_log_odds = np.log(self.prevalence / (1 - self.prevalence))
        return sigmoid(
            prior_log_odds
            + log_ratios[np.arange(len(log_ratios)), votes + 1].sum(axis=-1)
        )


class PiiModel(NamedTuple):
    """The label model for each PII kind, and the span classifier trained on their posteriors."""

    reliabilities: dict[str, LabelerReliabilities]
    classifier: LinearModel


def find_personal_data(
    docs: DataFrame, threshold: float = 0.5, max_training_spans: int = 50_000
) -> DataFrame:
    """Return doc_id and `spans` of (kind, start, end, probability) for each input row, sorted by start, then kind.

    The model is trained on `docs`, which is scanned once. Only the classifier is fitted on a sample, of at most
    `max_training_spans` spans. Offsets are in code points. Null or empty texts have no spans, and texts are never
    truncated. Duplicate rows and null ids are preserved. `threshold` is inclusive.
    Other columns are ignored, and an empty input returns an empty result.
    """
    candidates_df = _materialize_candidates(docs)
    model = _train_from_candidates(candidates_df, max_training_spans)
    return candidates_df.select(
        "doc_id",
        _filter_accepted_spans(F.col("candidates"), model, threshold).alias("spans"),
    )


def train_pii_model(docs: DataFrame, max_training_spans: int = 50_000) -> PiiModel:
    """Train the same model as `find_personal_data`, for reuse on these or other documents."""
    return _train_from_candidates(_materialize_candidates(docs), max_training_spans)


def redact_personal_data(
    docs: DataFrame,
    model: PiiModel,
    threshold: float = 0.5,
    placeholder: str = "[PERSONAL]",
) -> DataFrame:
    """Replace PII spans in `text` with `placeholder`, without a shuffle. Null texts and other columns are unchanged."""
    spans = _filter_accepted_spans(
        _extract_candidates(sanitize_text()), model, threshold
    )
    return docs.withColumn(
        "text", mask_spans(F.make_valid_utf8("text"), spans, placeholder)
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, prior: float, steps: int = 100
) -> LabelerReliabilities:
    """Fit the label model by expectation-maximization over the distinct rows of `votes`, weighted by `counts`."""
    one_hot_votes = votes[:, :, None] == np.arange(-1, 2)
    model = LabelerReliabilities(prior, np.tile(EXPECTED_VOTES, (votes.shape[1], 1, 1)))
    for _ in range(steps):
        posteriors = model.posterior(votes)
        expected_counts = counts[:, None] * np.column_stack(
            [1 - posteriors, posteriors]
        )
        class_sizes = expected_counts.sum(axis=0)
        prior_weights = PRIOR_SPANS + PRIOR_SHARE * class_sizes
        vote_counts = (
            np.einsum("pc,plv->lcv", expected_counts, one_hot_votes)
            + prior_weights[:, None] * EXPECTED_VOTES
        )
        prevalence = (class_sizes[1] + prior * prior_weights.sum()) / (
            class_sizes.sum() + prior_weights.sum()
        )
        model = LabelerReliabilities(
            float(prevalence), vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
    return model


def _materialize_candidates(docs: DataFrame) -> DataFrame:
    return checkpoint_as_parquet(
        docs.select("doc_id", _extract_candidates(sanitize_text()).alias("candidates")),
        "candidates",
    )


def _train_from_candidates(
    candidates_df: DataFrame, max_training_spans: int
) -> PiiModel:
    spans_df = candidates_df.select("doc_id", F.inline("candidates"))
    vote_patterns = sorted(spans_df.groupBy("kind", "votes").count().collect())
    reliabilities, sample_fractions = {}, []
    for kind in PII_KINDS:
        kind_patterns = [row for row in vote_patterns if row.kind == kind.name]
        votes = np.array([row.votes for row in kind_patterns], int).reshape(
            len(kind_patterns), len(kind.labelers)
        )
        counts = np.array([row["count"] for row in kind_patterns], float)
        reliabilities[kind.name] = estimate_reliabilities(votes, counts, kind.prior)
        sample_fractions += [
            F.lit(kind.name),
            F.lit(max_training_spans / len(PII_KINDS) / max(counts.sum(), 1)),
        ]
    # Stratify the sample with an equal quota per kind, so that the classifier also learns rare kinds.
    sample_key = (
        deterministic_random("doc_id", "start", "features")
        / F.create_map(*sample_fractions)[F.col("kind")]
    )
    sample = (
        spans_df.where(sample_key < 1)
        .orderBy(sample_key)
        .limit(max_training_spans)
        .select("kind", "votes", "features")
        .collect()
    )
    targets = [reliabilities[row.kind].posterior(np.array(row.votes)) for row in sample]
    return PiiModel(
        reliabilities,
        fit_logistic(
            [row.features for row in sample], targets, NUM_FEATURES, penalty=1.0
        ),
    )


def _filter_accepted_spans(
    candidates: Column, model: PiiModel, threshold: float
) -> Column:
    def score_span(span: Column) -> Column:
        probability = model.classifier.probability(span.features).alias("probability")
        return F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end")), probability
        )

    return F.filter(
        F.transform(candidates, score_span),
        lambda span: span.kind.isin(*BASE_KINDS) | (span.probability >= threshold),
    )


def _extract_candidates(text: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def extract_candidates_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_chunk_candidates(texts[chunk])
                for chunk in slice_by_text_bytes(texts)
            ]
        )

    return extract_candidates_udf(text)


def _extract_chunk_candidates(texts: pa.Array) -> pa.Array:
    hint_matches = np.array(
        [
            pc.match_substring_regex(texts, kind.hint).to_numpy(zero_copy_only=False)
            for kind in PII_KINDS
        ]
    )
    candidates = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(hint_matches.any(axis=0)):
        text, kinds = texts[row].as_py(), [
            kind for kind, is_match in zip(PII_KINDS, hint_matches[:, row]) if is_match
        ]
        candidates[row] = [
            _featurize_candidate(text, *span)
            for span in sorted(_find_spans(text, kinds), key=lambda span: span[0])
        ]
    return pa.array(candidates, _CANDIDATES_TYPE)


def _find_spans(text: str, kinds: list[PiiKind]) -> Iterator[tuple[int, int, PiiKind]]:
    """Yield all spans of the base kinds, then the spans of other kinds that do not overlap them."""
    base_spans = [
        (*span, kind) for kind in kinds if kind.base for span in kind.find(text)
    ]
    yield from base_spans
    base_intervals = sorted(span[:2] for span in base_spans)
    max_ends = [0, *accumulate((end for _, end in base_intervals), max)]
    for kind in kinds:
        if not kind.base:
            yield from (
                (*span, kind)
                for span in kind.find(text)
                if max_ends[bisect_left(base_intervals, span[1:])] <= span[0]
            )


def _featurize_candidate(text: str, start: int, end: int, kind: PiiKind) -> tuple:
    """Return a candidate's offsets, kind, labeler votes and hashed features."""
    span = text[start:end]
    before = text[max(start - CONTEXT_CHARACTERS, 0) : start]
    after = text[end : end + CONTEXT_CHARACTERS]
    mention = Mention(span, _letter_runs(span.lower()), before.lower(), after.lower())
    votes = {name: labeler(mention) for name, labeler in kind.labelers.items()}
    features = {
        "any",
        "shape " + re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", span)),
        *(f"vote {name} {vote}" for name, vote in votes.items()),
        *(f"word {word}" for word in mention.words),
        *(f"before {word}" for word in _letter_runs(mention.before)[-3:]),
        *(f"after {word}" for word in _letter_runs(mention.after)[:2]),
    }
    feature_indices = sorted(
        {
            zlib.crc32(f"{kind.name} {feature}".encode()) % NUM_FEATURES
            for feature in features
        }
    )
    return start, end, kind.name, list(votes.values()), feature_indices


def _letter_runs(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text)
