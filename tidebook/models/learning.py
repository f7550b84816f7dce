"""Fit, save and apply generalised linear models.

Training is distributed with Spark ML and uses all rows. With about a dozen features, Newton's method converges
to the exact optimum in a few passes over the data, so the same input produces the same model.
"""

import uuid
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.regression import GeneralizedLinearRegressionModel as LinearModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.sources.store import Draft

# Partial sums are merged in non-deterministic order, so scores are rounded to hide floating-point noise in the fit.
SCORE_DECIMALS = 6
_RIDGE_REG_PARAM = 0.001


def _assemble_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows
    )


def _fit(
    rows: DataFrame, features: Sequence[str], label: Column, family: str
) -> LinearModel:
    # Two all-zero pseudo-observations, labelled 0 and 1, keep the model finite on empty or single-class data.
    prior_df = rows.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in features), "id"
    )
    training_df = rows.select(*features, label.cast("double").alias("label")).union(
        prior_df
    )
    return GeneralizedLinearRegression(family=family, regParam=_RIDGE_REG_PARAM).fit(
        _assemble_features(training_df, features)
    )


def fit_chance(
    rows: DataFrame, features: Sequence[str], happened: Column
) -> LinearModel:
    """Fit a logistic regression that predicts the probability that `happened` is true."""
    return _fit(rows, features, happened, "binomial")


def fit_log_size(
    rows: DataFrame, features: Sequence[str], amount: Column
) -> LinearModel:
    """Fit least squares on the log of non-zero absolute amounts, so a few very large clients cannot dominate the fit."""
    return _fit(rows.where(amount != 0), features, F.log(F.abs(amount)), "gaussian")


def with_predictions(
    rows: DataFrame, features: Sequence[str], **models: LinearModel
) -> DataFrame:
    """Add each model's prediction as a column named after its keyword argument."""
    scored = _assemble_features(rows, features)
    for name, model in models.items():
        scored = model.transform(scored).withColumnRenamed("prediction", name)
    return scored.select(
        *rows.columns, *(F.round(name, SCORE_DECIMALS).alias(name) for name in models)
    )


def save_and_reload_model(draft: Draft, name: str, model: LinearModel) -> LinearModel:
    """Save a model to the store, record its path under `<name>.folder`, and return the reloaded model."""
    model_dir = f"models/{name}/{uuid.uuid4().hex}"
    model.save(f"{draft.store.root}/{model_dir}")
    draft.note(f"{name}.folder", model_dir)
    return LinearModel.load(f"{draft.store.root}/{model_dir}")
