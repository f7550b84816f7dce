"""Forecast each client's net cash flow for the next three months.

Monthly flows are zero-inflated and heavy-tailed, so outliers would dominate a plain regression. Instead, three
models estimate the probability of a non-zero flow, the probability that such a flow is an inflow, and its typical size.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null, sum_or_zero
from tidebook.functions.periods import first_day, month_of, yyyymm
from tidebook.models.features import (
    FEATURES,
    MONTHS_AHEAD,
    build_features,
    filter_cash_movements,
    is_latest,
    is_month_complete,
)
from tidebook.models.learning import fit_chance, fit_log_size, with_predictions
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import load
from tidebook.sources.landed import CLIENT_SNAPSHOTS, FLOW_LEDGER
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

FORECAST_TABLE = "net_flow_forecast"
ERROR_TABLE = "net_flow_forecast_error"


def forecast_flows(features_df: DataFrame, known_before: date) -> DataFrame:
    """Return a `forecast` for each client in the latest known month, for each of the following three months.

    Client behaviour changes slowly, so the one-month-ahead prediction is reused for all three horizons.
    """
    features_df = checkpoint(features_df)
    features = list(FEATURES)
    next_month_net = F.col("net_1")
    training_df = features_df.where(is_month_complete(1, known_before))
    activity_model, inflow_model, size_model = run_concurrently(
        features_df.sparkSession,
        partial(fit_chance, training_df, features, next_month_net != 0),
        partial(
            fit_chance,
            training_df.where(next_month_net != 0),
            features,
            next_month_net > 0,
        ),
        partial(fit_log_size, training_df, features, next_month_net),
    )
    forecast_months = F.array(
        *(
            yyyymm(F.add_months(first_day("yyyymm"), horizon))
            for horizon in MONTHS_AHEAD
        )
    )
    latest_df = features_df.where(is_latest(known_before))
    return with_predictions(
        latest_df,
        features,
        moves=activity_model,
        comes_in=inflow_model,
        log_size=size_model,
    ).select(
        "client_id",
        F.explode(forecast_months).alias("yyyymm"),
        F.expr("round(moves * (2 * comes_in - 1) * exp(log_size), 2) AS forecast"),
    )


def with_actuals(
    forecasts: DataFrame, ledger: DataFrame, first_month: date
) -> DataFrame:
    """Add the `actual` flow and a `naive` baseline forecast that repeats the last known month."""
    last_known_month = (first_month - timedelta(days=1)).replace(day=1)
    recent_flows = filter_cash_movements(ledger).where(
        F.col("flow_date").between(
            last_known_month, F.add_months(F.lit(first_month), 3)
        )
    )
    actuals = recent_flows.groupBy(
        "client_id", yyyymm("flow_date").alias("yyyymm")
    ).agg(sum_or_zero("amount").alias("actual"))
    naive_forecasts = actuals.where(
        F.col("yyyymm") == month_of(last_known_month)
    ).selectExpr("client_id", "actual AS naive")
    return (
        forecasts.join(actuals, ["client_id", "yyyymm"], "left")
        .join(naive_forecasts, "client_id", "left")
        .withColumns({"actual": zero_if_null("actual"), "naive": zero_if_null("naive")})
    )


def compute_forecast_error(evaluation_df: DataFrame) -> DataFrame:
    """Compute, per month, the absolute error of the forecast and the naive baseline, and the directional accuracy."""
    return evaluation_df.groupBy("yyyymm").agg(
        F.expr("sum(abs(forecast - actual)) AS absolute_error"),
        F.expr("double(sum(abs(naive - actual))) AS naive_absolute_error"),
        F.expr(
            "100 * avg(int(sign(forecast) = sign(actual))) FILTER (WHERE actual <> 0) AS right_sign_pct"
        ),
    )


def net_flow_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: date = date(2025, 4, 1),
) -> DataFrame:
    """Forecast three months from `first_month` using only earlier data, and publish the forecast and error tables."""
    ledger, snapshots = load(spark, data_dir, out_dir, FLOW_LEDGER, CLIENT_SNAPSHOTS)
    forecasts = forecast_flows(
        build_features(ledger, snapshots, first_month), first_month
    )
    with Store(spark, out_dir).publishing() as draft:
        evaluation_df = draft.replace(
            FORECAST_TABLE, with_actuals(forecasts, ledger, first_month)
        )
        draft.replace(ERROR_TABLE, compute_forecast_error(evaluation_df))
    return evaluation_df.drop("naive")
