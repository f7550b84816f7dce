"""Score toxicity by weak supervision (Ratner et al., 2017).

1. Lexicon and pattern voters (labeling functions) are applied to every document. Optional seed labels add lexicons of
   corpus-specific abusive words and stems.
2. A generative label model learns the voters' accuracies and correlations from the votes on the whole corpus, which
   Spark aggregates to a count per vote pattern.
3. Its posteriors train a linear classifier on terms and patterns, which generalizes to words that no voter covers.

A score depends only on the text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.corpus import deterministic_random, sanitize_text
from tidebook.llm.label_model import LabelModel, fit_label_model
from tidebook.llm.logistic import LinearModel, fit_logistic, sigmoid
from tidebook.llm.minhash import Banding, sketch
from tidebook.llm.terms import STEM_MARKER, count_terms, select_discriminative_terms
from tidebook.llm.toxicity_voters import AMBIGUOUS_WORDS, STRONG, Voters
from tidebook.llm.words import slice_by_text_bytes, fold, to_list_array, tokenize
from tidebook.sources.scratch import checkpoint_as_parquet

# Priors: the fraction of toxic documents, and the weight of a reliable term or pattern.
EXPECTED_PREVALENCE, EXPECTED_WEIGHT = 0.05, 2.5
# Term counts are scaled by the inverse square root of the text length, with a factor of 1 at this many words.
REFERENCE_WORDS = 100
# Sampled texts that share a MinHash band are treated as near-duplicates, and only one is used for training.
_NEAR_DUPLICATE_BANDING = Banding(bands=6, rows=3)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits and training hyperparameters. The label model is always fitted on all documents."""

    max_seed_documents: int = 20_000
    max_training_documents: int = 30_000
    min_evidence: float = 15.0
    penalty: float = 1.0


class ToxicityModel(NamedTuple):
    """A trained toxicity model. The classifier's features are `terms`, followed by the voters' patterns."""

    voters: Voters
    label_model: LabelModel
    terms: list[str]
    classifier: LinearModel


def train_toxicity_model(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    voters: Voters = Voters(),
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on `docs` and optional `seeds`, which hold doc_id and toxic (0 or 1) for a subset of them.

    Seeds with a null or an unmatched doc_id are ignored; a document with conflicting seeds counts as toxic. Without
    seeds the voters are the only supervision, and without documents the model uses only their terms and patterns.
    """
    if seeds is None:
        seeds = docs.select("doc_id", F.lit(0).alias("toxic")).limit(0)
    valid_seeds = seeds.select("doc_id", F.col("toxic").cast("double")).dropna()
    seeds = checkpoint_as_parquet(
        valid_seeds.groupBy("doc_id").agg(F.max("toxic").alias("target")), "seeds"
    )
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    voters = Voters(
        voters.lexicons | _learn_seed_lexicons(docs, seeds, config), voters.patterns
    )

    doc_votes = docs.select("doc_id", _packed_votes(voters).alias("votes")).join(
        seeds, "doc_id", "left"
    )
    vote_patterns = sorted(
        doc_votes.fillna(-1, "target").groupBy("votes", "target").count().collect()
    )
    packed = [bytes(row.votes) for row in vote_patterns]
    labels, counts = (
        np.array([row[name] for row in vote_patterns], np.int64)
        for name in ("target", "count")
    )
    labels = np.where(labels < 0, np.nan, labels)
    label_model = fit_label_model(
        _unpack_votes(packed, voters),
        counts,
        labels,
        voters.expected,
        EXPECTED_PREVALENCE,
    )

    @F.arrow_udf("double")
    def posterior_udf(votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_unpack_votes(votes.to_pylist(), voters)))

    sampled_ids = _sample_ids(docs, int(counts.sum()), config.max_training_documents)
    sample = docs.join(F.broadcast(sampled_ids.join(seeds, "doc_id", "left")), "doc_id")
    examples = _deduplicate_examples(
        sample.withColumn(
            "target", F.coalesce("target", posterior_udf(_packed_votes(voters)))
        )
    )
    discriminative_terms = select_discriminative_terms(
        examples, config.min_evidence, 0.5
    )
    terms = sorted({*voters.terms, *discriminative_terms})
    classifier = _fit_classifier(
        examples,
        voters,
        terms,
        _build_prior(voters, label_model, terms),
        config.penalty,
    )
    return ToxicityModel(voters, label_model, terms, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each full text is toxic as `output_col`, replacing any existing column of that name.

    No shuffle is needed. All rows are preserved, and identical texts get identical scores. A null or empty text scores
    the same as a text with no sign of abuse. Empty input returns an empty result.
    """

    def score_chunk(texts: pa.Array) -> np.ndarray:
        text_indices, feature_indices, values = _extract_features(
            texts, model.voters, model.terms
        )
        margins = np.bincount(
            text_indices, model.classifier.weights[feature_indices] * values, len(texts)
        )
        return sigmoid(margins + model.classifier.bias)

    @F.arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [score_chunk(texts[rows]) for rows in slice_by_text_bytes(texts)]
            )
        )

    return docs.withColumn(output_col, toxicity_udf(sanitize_text()))


def _sample_ids(df: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Deterministically sample at most `limit` ids from `row_count` rows. The limit makes it safe to broadcast."""
    sampled_ids = (
        df.select("doc_id")
        .where(deterministic_random("doc_id") * row_count < limit)
        .distinct()
    )
    return sampled_ids.orderBy(deterministic_random("doc_id")).limit(limit)


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Return text and target, deduplicated by doc_id and MinHash band so near-duplicates don't inflate term evidence."""
    bands = sketch(F.col("text"), 3, _NEAR_DUPLICATE_BANDING).bands.alias("bands")
    key = F.xxhash64("doc_id", "text").alias("key")
    sample = checkpoint_as_parquet(
        sample.select(key, "doc_id", "text", "target", bands), "sample"
    )
    buckets = sample.select(
        "key", F.explode(F.array_append("bands", F.xxhash64("doc_id"))).alias("mark")
    )
    min_keys = buckets.groupBy("mark").agg(F.min("key").alias("first"))
    duplicate_keys = (
        buckets.join(min_keys, "mark")
        .where(F.col("key") != F.col("first"))
        .select("key")
        .distinct()
    )
    deduplicated = sample.join(
        F.broadcast(duplicate_keys), "key", "left_anti"
    ).dropDuplicates(["key"])
    return checkpoint_as_parquet(deduplicated.select("text", "target"), "examples")


def _learn_seed_lexicons(
    docs: DataFrame, seeds: DataFrame, config: TrainingConfig
) -> dict[str, list[str]]:
    sampled_seeds = seeds.join(
        _sample_ids(seeds, seeds.count(), config.max_seed_documents), "doc_id"
    )
    examples = _deduplicate_examples(docs.join(F.broadcast(sampled_seeds), "doc_id"))
    terms = select_discriminative_terms(examples, config.min_evidence, 0.6)
    stems = dict.fromkeys(
        term.removesuffix(STEM_MARKER) for term in terms if term.endswith(STEM_MARKER)
    )
    lexicons = {
        "seed words": [term for term in terms if not term.endswith(STEM_MARKER)],
        # Keep only the shortest stem of each word to avoid double counting.
        "seed stems": [
            stem + STEM_MARKER
            for stem in stems
            if not any(stem[:n] in stems for n in range(len(stem)))
        ],
    }
    return {name: terms for name, terms in lexicons.items() if terms}


def _packed_votes(voters: Voters) -> Column:
    """Return the votes on the `text` column, packed as one bit per vote."""

    @F.arrow_udf("binary")
    def vote_udf(texts: pa.Array) -> pa.Array:
        votes = [
            voters.vote(texts[rows], tokenize(fold(texts[rows])))
            for rows in slice_by_text_bytes(texts)
        ]
        return pa.array(
            [row.tobytes() for row in np.packbits(np.concatenate(votes), axis=1)],
            pa.binary(),
        )

    return vote_udf("text")


def _unpack_votes(packed: list[bytes], voters: Voters) -> np.ndarray:
    rows = np.frombuffer(b"".join(packed), np.uint8).reshape(
        -1, (len(voters.names) + 7) // 8
    )
    return np.unpackbits(rows, axis=1, count=len(voters.names)).astype(np.int64)


def _build_prior(
    voters: Voters, label_model: LabelModel, terms: list[str]
) -> LinearModel:
    """Build the classifier's prior, weighting each lexicon's terms by the accuracy the label model estimated for it.

    A lexicon's dense vote requires two hits, so each term gets half of that vote's log-likelihood ratio.
    """
    log_ratios = dict(
        zip(voters.names, np.log(label_model.firing[:, 1] / label_model.firing[:, 0]))
    )
    term_weights = dict.fromkeys(terms, 0.0)
    for name, lexicon_terms in voters.lexicons.items():
        lexicon_weight = min(log_ratios[f"{name}: dense"] / 2, EXPECTED_WEIGHT)
        term_weights |= {
            term: max(term_weights[term], lexicon_weight) for term in lexicon_terms
        }
    pattern_weights = (
        EXPECTED_WEIGHT * (pattern.expected == STRONG)
        for pattern in voters.patterns.values()
    )
    log_odds = np.log(EXPECTED_PREVALENCE / (1 - EXPECTED_PREVALENCE))
    return LinearModel(np.array([*term_weights.values(), *pattern_weights]), log_odds)


def _extract_features(
    texts: pa.Array, voters: Voters, terms: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as arrays of text indices, feature indices and values, sorted by text index."""
    words = tokenize(fold(texts))
    term_counts = count_terms(words, terms, AMBIGUOUS_WORDS)
    scale = np.sqrt(2 * REFERENCE_WORDS / (words.counts() + REFERENCE_WORDS))
    pattern_indices, matched_texts = np.nonzero(
        np.reshape(voters.match_patterns(texts), (-1, len(texts)))
    )
    text_indices = np.concatenate([term_counts.texts, matched_texts])
    feature_indices = np.concatenate([term_counts.terms, len(terms) + pattern_indices])
    values = np.concatenate(
        [
            term_counts.counts * scale[term_counts.texts],
            np.full(len(matched_texts), 2.0),
        ]
    )
    order = np.argsort(text_indices, kind="stable")
    return text_indices[order], feature_indices[order], values[order]


def _fit_classifier(
    examples: DataFrame,
    voters: Voters,
    terms: list[str],
    prior: LinearModel,
    penalty: float,
) -> LinearModel:
    def featurize_chunk(texts: pa.Array) -> pa.Array:
        text_indices, features, values = _extract_features(texts, voters, terms)
        counts = np.bincount(text_indices, minlength=len(texts))
        return pa.StructArray.from_arrays(
            [to_list_array(features, counts), to_list_array(values, counts)],
            ["features", "values"],
        )

    @F.arrow_udf("struct<features: array<long>, values: array<double>>")
    def featurize_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize_chunk(texts[rows]) for rows in slice_by_text_bytes(texts)]
        )

    rows = sorted(
        examples.select("target", featurize_udf("text").alias("found"))
        .select("target", "found.*")
        .collect()
    )
    targets, features, values = ([row[i] for row in rows] for i in range(3))
    return fit_logistic(features, targets, len(prior.weights), penalty, values, prior)
