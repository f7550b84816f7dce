"""Predict which clients will withdraw more than they deposit in the next quarter."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.models.features import (
    FEATURES,
    build_features,
    filter_cash_movements,
    is_latest,
    is_month_complete,
)
from tidebook.models.learning import (
    LinearModel,
    fit_chance,
    save_and_reload_model,
    with_predictions,
)
from tidebook.operators.stacking import create_literal_df
from tidebook.plans.inputs import load
from tidebook.sources.landed import CLIENT_SNAPSHOTS, FLOW_LEDGER
from tidebook.sources.store import Store

FEATURE_TABLE = "client_month_features"
RISK_TABLE = "redemption_risk"
QUALITY_TABLE = "redemption_risk_quality"
NEXT_QUARTER_NET = "round(net_1 + net_2 + net_3, 2)"


def fit_risk(
    table: DataFrame, features: Sequence[str], known_before: date
) -> LinearModel:
    """Train the risk model on every client-month whose following quarter ended before `known_before`."""
    return fit_chance(
        table.where(is_month_complete(3, known_before)),
        features,
        F.expr(NEXT_QUARTER_NET) < 0,
    )


def with_outcome(
    scored: DataFrame, ledger: DataFrame, quarter_start: date
) -> DataFrame:
    """Return each client's risk with the label `withdrew`: a net outflow in the three months from `quarter_start`."""
    in_quarter = (F.col("flow_date") >= quarter_start) & (
        F.col("flow_date") < F.add_months(F.lit(quarter_start), 3)
    )
    net_flows = (
        filter_cash_movements(ledger)
        .where(in_quarter)
        .groupBy("client_id")
        .agg(F.sum("amount").alias("net"))
    )
    return scored.join(net_flows, "client_id", "left").selectExpr(
        "client_id", "risk", "coalesce(net < 0, false) AS withdrew"
    )


def compute_roc_auc(outcomes: DataFrame) -> DataFrame:
    """Return a single row with the ROC AUC of `risk` against `withdrew`."""
    labelled = outcomes.selectExpr("risk AS rawPrediction", "double(withdrew) AS label")
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(
        labelled
    )
    return create_literal_df(outcomes.sparkSession, [(auc,)], "area_under_roc double")


def redemption_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter_start: date = date(2025, 4, 1),
) -> DataFrame:
    """Score the clients in the month before `quarter_start` using only earlier data, and backtest on that quarter.

    Publishes the feature table, the model, the scores and the holdout ROC AUC.
    """
    ledger, snapshots = load(spark, data_dir, out_dir, FLOW_LEDGER, CLIENT_SNAPSHOTS)
    features = list(FEATURES)
    with Store(spark, out_dir).publishing() as draft:
        features_df = draft.replace(
            FEATURE_TABLE, build_features(ledger, snapshots, quarter_start)
        )
        model = save_and_reload_model(
            draft, RISK_TABLE, fit_risk(features_df, features, quarter_start)
        )
        scored = with_predictions(
            features_df.where(is_latest(quarter_start)), features, risk=model
        )
        outcomes = draft.replace(
            RISK_TABLE, with_outcome(scored, ledger, quarter_start)
        )
        draft.replace(QUALITY_TABLE, compute_roc_auc(outcomes))
    return outcomes
