"""Tests for the label model and the toxicity classifier. All abusive texts are synthetic."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.building import make_df, values
from tests.llm.samples import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    get_preserved_columns,
    make_docs_df,
    prose,
    add_colliding_columns,
)
from tidebook.llm.label_model import NO_PARENT, fit_label_model
from tidebook.llm.queries import toxicity_scores
from tidebook.llm.toxicity import score_toxicity, train_toxicity_model
from tidebook.llm.toxicity_voters import AMBIGUOUS_WORDS, LEXICONS, Voters
from tidebook.llm.words import fold, tokenize

SEED_LABELS_SCHEMA = "doc_id bigint, toxic int"
VOCABULARY = prose("vocabulary", 1500).split(" ")


def make_text_with_words(seed: object, *words: str) -> str:
    rng = random.Random(str(seed))
    all_words = [*rng.choices(VOCABULARY, k=rng.randint(30, 120)), *words]
    return " ".join(rng.sample(all_words, len(all_words)))


def score_texts(spark, model, *texts: str | None) -> list[float]:
    return [
        score
        for _, score in values(
            score_toxicity(make_docs_df(spark, texts), model), "doc_id", "score"
        )
    ]


def test_label_model_recovers_accuracies_without_double_counting_correlated_voters():
    rng = np.random.default_rng(10)
    true_labels = (rng.random(50_000) < 0.2).astype(int)
    firing_rates = np.array(
        [[0.02, 0.7], [0.05, 0.6], [0.02, 0.5], [0.03, 0.6], [0.2, 0.3]]
    )
    votes = rng.random((len(true_labels), 5)) < firing_rates[:, true_labels].T
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(int),
        axis=0,
        return_counts=True,
    )
    model = fit_label_model(
        patterns,
        counts,
        np.full(len(counts), np.nan),
        np.tile([0.05, 0.4], (6, 1)),
        0.1,
    )
    assert np.allclose(
        model.firing[:5], firing_rates, atol=0.03
    ) and model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies()[:5] == pytest.approx(
        [true_labels[fired].mean() for fired in votes.T], abs=0.03
    )
    assert model.parents.tolist() == [NO_PARENT] * 5 + [4]
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]]))[0] < 0.05


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    rng = random.Random(11)
    insults = ["idiot", "moron", "scum", "worthless", "loser"]
    toxic_texts = [
        make_text_with_words(n, *rng.sample(insults, 2), "blarghead") for n in range(60)
    ]
    model = train_toxicity_model(
        make_docs_df(
            spark, toxic_texts + [make_text_with_words(n) for n in range(60, 500)]
        )
    )
    clean_score, lexicon_score, threat_score, learned_score = score_texts(
        spark,
        model,
        make_text_with_words("new"),
        "“Idiot”, MORON!",
        "I will hurt you.",
        "blarghead blarghead",
    )
    assert clean_score < 0.1 and min(lexicon_score, threat_score, learned_score) > 0.3


def test_learns_stems_from_seed_labels_and_counts_near_duplicates_once(spark):
    near_duplicates = [f"{prose('rant', 200)} zorgu{n} zorgu{n}x" for n in range(80)]
    toxic_texts = near_duplicates + [
        make_text_with_words(n, *(f"zorgu{n}{suffix}" for suffix in "abc"))
        for n in range(40)
    ]
    texts = toxic_texts + [make_text_with_words(n) for n in range(100, 500)]
    seed_labels_df = make_df(
        spark,
        SEED_LABELS_SCHEMA,
        [(n, int(n < len(toxic_texts))) for n in range(0, len(texts), 2)],
    )
    model = train_toxicity_model(make_docs_df(spark, texts), seed_labels_df)
    unseen_forms_score, shared_text_score = score_texts(
        spark,
        model,
        make_text_with_words("new", "zorguing", "zorgued"),
        prose("rant", 30),
    )
    assert unseen_forms_score > 0.3 > shared_text_score


def test_votes_posteriors_and_scores_match_python_reference_with_over_100_voters(spark):
    rng = random.Random(12)
    extra_lexicons = {word: [word, f"{word}x*"] for word in VOCABULARY[:50]}
    abusive_terms = [
        "Idiot",
        "trash",
        "clown",
        "merde",
        "shut up",
        f"{VOCABULARY[0]}xyz",
    ]
    texts = [
        make_text_with_words(n, *rng.choices(abusive_terms, k=rng.choice([0, 0, 1, 3])))
        for n in range(150)
    ]
    model = train_toxicity_model(
        make_docs_df(spark, texts), voters=Voters(LEXICONS | extra_lexicons)
    )
    voters = model.voters
    label_model = model.label_model
    votes = voters.vote(pa.array(texts), tokenize(fold(pa.array(texts))))
    assert votes.shape[1] > 100

    def match_terms(words: list[str], terms: list[str]) -> list[str]:
        matches = [
            (
                word,
                [term for term in terms if re.fullmatch(term.replace("*", ".+"), word)],
            )
            for word in words
        ]
        matches = [(word, word_terms) for word, word_terms in matches if word_terms]
        return [
            term
            for word, word_terms in matches
            if len(matches) > 1 or word not in AMBIGUOUS_WORDS
            for term in word_terms
        ]

    for text, fired, posterior, score in zip(
        texts, votes, label_model.posterior(votes), score_texts(spark, model, *texts)
    ):
        words = text.lower().split()
        pattern_matches = [
            bool(re.search(pattern.regex, text)) for pattern in voters.patterns.values()
        ]
        matched_terms = match_terms(words, voters.terms)
        counts = [
            sum(term in terms for term in matched_terms)
            for terms in voters.lexicons.values()
        ]
        assert fired.tolist() == [
            *(
                n >= threshold
                for n in counts
                for threshold in (1, max(2, 0.008 * len(words)))
            ),
            *pattern_matches,
        ]
        joint_probs = [1 - label_model.prevalence, label_model.prevalence]
        for voter, parent in enumerate(label_model.parents):
            rates = label_model.rates[
                voter, :, 0 if parent == NO_PARENT else fired[parent]
            ]
            joint_probs = joint_probs * (rates if fired[voter] else 1 - rates)
        assert posterior == pytest.approx(joint_probs[1] / sum(joint_probs), abs=1e-9)
        weights, bias = model.classifier
        margin = sum(
            weights[model.terms.index(term)] for term in match_terms(words, model.terms)
        )
        margin = (
            bias
            + margin * math.sqrt(200 / (len(words) + 100))
            + 2 * weights[len(model.terms) :] @ pattern_matches
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)


def test_ambiguous_word_alone_is_not_toxic(spark, small_data):
    docs_df, labels_df = (
        spark.read.parquet(f"{small_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    benign_texts = ("Take out the trash.", "The clown came to the party.")
    abusive_texts = ("You are trash.", "Pathetic clown", "I will kill you")
    scores = score_texts(
        spark, train_toxicity_model(docs_df, labels_df), *benign_texts, *abusive_texts
    )
    assert max(scores[:2]) < 0.3 < min(scores[2:])


def test_precision_and_recall_on_held_out_documents(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, medium_data).where("held_out").join(labels_df, "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(toxic * predicted)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.85
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_training_on_edge_case_or_empty_input_produces_usable_model(spark, rows):
    seed_labels_df = add_colliding_columns(
        make_df(
            spark,
            SEED_LABELS_SCHEMA,
            [(None, 1), (1, None), (4, 0), (4, 1), (6, 0), (404, 1)],
        )
    )
    model = train_toxicity_model(
        add_colliding_columns(documents(spark, rows)), seed_labels_df
    )
    toxic_suffix_row = (8, prose("long", 60_000) + " stupid idiot" * 500, None)
    scored_df = score_toxicity(
        add_colliding_columns(documents(spark, [*EDGE_CASE_ROWS, toxic_suffix_row])),
        model,
    )
    assert get_preserved_columns(scored_df) == set(COLLIDING_COLUMNS) - {"score"}
    *benign_scores, abusive_score = [
        row.score for row in scored_df.select("score").collect()
    ]
    assert (
        len(benign_scores) == len(EDGE_CASE_ROWS)
        and len(set(benign_scores)) == 1
        and 0 < benign_scores[0] < 0.3 < abusive_score <= 1
    )
