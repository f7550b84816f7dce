"""A generative label model that learns the accuracies and correlations of labeling functions that fire or abstain.

Each labeling function (LF) depends on the latent class and on at most one other LF: a tree-augmented naive Bayes model
(Friedman, Geiger and Goldszmidt, 1997), fitted by structural expectation-maximisation. Two LFs that fire together
regardless of class become neighbours in the tree, so their agreement is not counted as independent evidence.
"""

from typing import NamedTuple

import numpy as np

from tidebook.llm.logistic import sigmoid

NO_PARENT = -1
# Prior strength per class: a fixed pseudo-count plus a fraction of the observed documents.
PRIOR_DOCUMENTS, PRIOR_SHARE = 10, 0.01
# Upweight labeled documents so that the unlabeled majority does not make the classes drift (Nigam et al., 2000).
LABELED_WEIGHT = 10
# An edge must explain this fraction of an LF's entropy. Weaker edges only absorb signal that the class should explain.
MIN_DEPENDENCE = 0.1


class LabelModel(NamedTuple):
    """Parameters of the label model.

    `rates[lf, class, parent fired]` is the conditional probability that an LF fires. `firing[lf, class]` is the same
    probability marginalised over the parent's vote.
    """

    prevalence: float
    parents: np.ndarray
    rates: np.ndarray
    firing: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive class for each row of 0/1 votes."""
        firing_probs = self.rates[
            np.arange(len(self.parents)), :, _parent_votes(votes, self.parents)
        ]
        log_likelihoods = np.log(
            np.where(votes[:, :, None] == 1, firing_probs, 1 - firing_probs)
        ).sum(axis=1)
        return sigmoid(
            np.log(self.prevalence / (1 - self.prevalence))
            + log_likelihoods[:, 1]
            - log_likelihoods[:, 0]
        )

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the fraction of the documents it fires on that are positive."""
        joint_probs = self.firing * [1 - self.prevalence, self.prevalence]
        return joint_probs[:, 1] / joint_probs.sum(axis=1)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    prior_rates: np.ndarray,
    prevalence: float,
    steps: int = 50,
) -> LabelModel:
    """Fit the model to rows of 0/1 `votes` that occur `counts` times. `labels` is each row's class, or NaN if unlabeled.

    `prior_rates[lf, class]` and `prevalence` are rough estimates of the firing rates and the positive class fraction.
    They initialise EM and determine which latent class is the positive one.
    """
    counts = np.where(np.isnan(labels), counts, LABELED_WEIGHT * counts)
    model = LabelModel(
        prevalence,
        np.full(len(prior_rates), NO_PARENT),
        np.stack([prior_rates] * 2, axis=2),
        prior_rates,
    )
    for _ in range(steps):
        positive_probs = np.where(np.isnan(labels), model.posterior(votes), labels)
        class_counts = counts[:, None] * np.column_stack(
            [1 - positive_probs, positive_probs]
        )
        class_totals = class_counts.sum(axis=0)
        pseudo_counts = PRIOR_DOCUMENTS + PRIOR_SHARE * class_totals
        marginal_rates = (votes.T @ class_counts + pseudo_counts * prior_rates) / (
            class_totals + pseudo_counts
        )
        parents = _learn_dependency_tree(votes, class_counts)
        parent_one_hot = _parent_votes(votes, parents)[:, :, None] == np.arange(2)
        state_counts = np.einsum("pc,pvg->vcg", class_counts, parent_one_hot)
        firing_counts = np.einsum(
            "pc,pvg->vcg", class_counts, parent_one_hot * votes[:, :, None]
        )
        # Smooth towards the LF's marginal rate, which dominates when a parent state is rarely observed.
        rates = (firing_counts + PRIOR_DOCUMENTS * marginal_rates[:, :, None]) / (
            state_counts + PRIOR_DOCUMENTS
        )
        rates[parents == NO_PARENT] = marginal_rates[parents == NO_PARENT, :, None]
        fitted_prevalence = (class_totals[1] + prevalence * pseudo_counts.sum()) / (
            class_totals.sum() + pseudo_counts.sum()
        )
        model = LabelModel(float(fitted_prevalence), parents, rates, marginal_rates)
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return np.where(parents == NO_PARENT, 0, votes[:, parents])


def _pairwise_mutual_information(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain, within one class, from modelling each pair of LFs jointly."""
    gain = np.zeros((votes.shape[1],) * 2)
    for left in (votes, 1 - votes):
        for right in (votes, 1 - votes):
            joint_counts = (left.T * weights) @ right
            expected_counts = np.outer(weights @ left, weights @ right) / max(
                weights.sum(), 1e-12
            )
            gain += joint_counts * np.log(
                (joint_counts + 1e-12) / (expected_counts + 1e-12)
            )
    return gain


def _learn_dependency_tree(votes: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest of the dependency graph (Prim's algorithm).

    Only edges whose gain exceeds both the BIC penalty and the `MIN_DEPENDENCE` threshold are considered.
    """
    mutual_info = sum(
        _pairwise_mutual_information(votes, weights) for weights in class_counts.T
    )
    entropies = mutual_info.diagonal()
    gain = mutual_info - np.maximum(
        np.log(max(class_counts.sum(), 2)),
        MIN_DEPENDENCE * np.minimum.outer(entropies, entropies),
    )
    parents = np.full(len(gain), NO_PARENT)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.flatnonzero(unvisited)[best_gain[unvisited].argmax()]
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node, improved]
    return parents
