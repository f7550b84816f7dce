"""Logistic regression over sparse features: fitted on a bounded sample, applied to all rows."""

from collections import deque
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class LinearModel(NamedTuple):
    """A linear model with one weight per feature index and a bias (the log-odds of a row with no features)."""

    weights: np.ndarray
    bias: float

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for an array of feature indices.

        The weights are embedded in the query plan as a literal, which avoids a join.
        """
        weights = _array_literal(self.weights)
        margin = F.aggregate(
            features, F.lit(self.bias), lambda acc, feature: acc + weights[feature]
        )
        return (1 + F.tanh(margin / 2)) / 2


def _array_literal(values: np.ndarray) -> Column:
    """Build an array literal with one bulk transfer to the JVM. `F.lit` would make a Py4J call per element."""
    gateway = SparkSession.active().sparkContext._gateway
    java_array = gateway.new_array(gateway.jvm.double, len(values))
    gateway.jvm.java.nio.ByteBuffer.wrap(
        values.astype(">f8").tobytes()
    ).asDoubleBuffer().get(java_array)
    return F.lit(java_array)


def sigmoid(margin: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(margin / 2)) / 2


def fit_logistic(
    features: Sequence[Sequence[int]],
    targets: Sequence[float],
    num_features: int,
    penalty: float,
    values: Sequence[Sequence[float]] | None = None,
    prior: LinearModel | None = None,
) -> LinearModel:
    """Minimise the cross-entropy plus `penalty` / 2 times the squared L2 distance from `prior` (zero by default).

    Each example lists feature indices below `num_features`. Feature values default to 1 unless `values` is given.
    Targets may be hard labels or soft labels such as posteriors. With no examples, the result is the prior.
    """
    row_indices = np.repeat(
        np.arange(len(features)), [len(example) for example in features]
    )
    col_indices = np.fromiter(chain.from_iterable(features), np.int64, len(row_indices))
    feature_values = (
        np.ones(len(row_indices))
        if values is None
        else np.fromiter(chain.from_iterable(values), float, len(row_indices))
    )
    targets = np.asarray(targets, float)
    prior_params = (
        np.zeros(num_features + 1)
        if prior is None
        else np.append(prior.weights, prior.bias)
    )
    # Features absent from all examples keep their prior weights. The bias is the last parameter.
    active_indices, col_indices = np.unique(col_indices, return_inverse=True)
    active_indices = np.append(active_indices, num_features)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = (
            np.bincount(row_indices, params[col_indices] * feature_values, len(targets))
            + params[-1]
        )
        errors = sigmoid(margins) - targets
        prior_delta = params - prior_params[active_indices]
        loss = (
            np.sum(np.logaddexp(0, margins) - targets * margins)
            + penalty / 2 * prior_delta @ prior_delta
        )
        gradient = np.append(
            np.bincount(
                col_indices,
                errors[row_indices] * feature_values,
                len(active_indices) - 1,
            ),
            errors.sum(),
        )
        return loss, gradient + penalty * prior_delta

    fitted_params = prior_params.copy()
    fitted_params[active_indices] = _minimize_lbfgs(
        objective, prior_params[active_indices]
    )
    return LinearModel(fitted_params[:-1], float(fitted_params[-1]))


def _minimize_lbfgs(
    objective: Callable,
    params: np.ndarray,
    max_steps: int = 300,
    history_size: int = 10,
) -> np.ndarray:
    """Minimise `objective` using L-BFGS with backtracking line search.

    `objective` must be strictly convex and return its value and gradient.
    """
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=history_size)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-9 * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply `gradient` by the approximate inverse Hessian, using the L-BFGS two-loop recursion.

    `history` holds (step, gradient difference) pairs from previous iterations.
    """
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
