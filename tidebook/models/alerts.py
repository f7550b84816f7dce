"""Redemption alerts for advisers: clients likely to redeem next quarter, with expected date, amount and risk signals."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import MONEY_TYPE, label_by_threshold, zero_if_null
from tidebook.functions.periods import month_index, yyyymm
from tidebook.models.features import (
    FEATURES,
    build_features,
    is_latest,
    is_month_complete,
)
from tidebook.models.learning import fit_log_size, with_predictions
from tidebook.models.redemption_risk import NEXT_QUARTER_NET, fit_risk
from tidebook.operators.latest import first_per_key
from tidebook.operators.ranking import with_rank
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import load
from tidebook.silver.returns import get_latest_reports
from tidebook.silver.surveys import SURVEY_FACT
from tidebook.sources.landed import CLIENT_SNAPSHOTS, FLOW_LEDGER, MONTHLY_RETURNS
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

ALERT_TABLE = "redemption_alerts"
QUARTER_DAYS = 90

_FEATURES = (*FEATURES, "return_3m", "is_detractor")
# Priority is based on the amount at risk: redemption probability times expected amount.
_PRIORITY_THRESHOLDS = ((10_000, "MEDIUM"), (50_000, "HIGH"))
_SIGNALS = {
    "mostly_withdrawing": "debit_tilt_3m > 0",
    "falling_wealth": "wealth_trend < -0.05",
    "negative_returns": "return_3m < 0",
    "detractor": "is_detractor = 1",
}


def with_experience_features(
    features_df: DataFrame, returns: DataFrame, surveys: DataFrame, known_before: date
) -> DataFrame:
    """Add each client's three-month mean return and a flag for whether their latest survey score was below 7."""
    latest_returns = get_latest_reports(
        returns.where(F.col("report_date") < known_before)
    )
    scores = (
        surveys.where(
            (F.col("answered_on") < known_before)
            & F.expr("adviser_score >= 0 AND client_id IS NOT NULL")
        )
        .groupBy("client_id", yyyymm("answered_on").alias("yyyymm"))
        .agg(F.min("adviser_score").alias("score"))
    )
    client_window = Window.partitionBy("client_id").orderBy(month_index("yyyymm"))
    # tanh bounds each return so that a misreported value cannot dominate.
    return_3m = zero_if_null(
        F.avg(F.tanh(F.col("return_pct") / 10)).over(client_window.rangeBetween(-2, 0))
    )
    is_detractor = zero_if_null(
        (F.last("score", ignorenulls=True).over(client_window) < 7).cast("double")
    )
    joined = features_df.join(latest_returns, ["client_id", "yyyymm"], "left").join(
        scores, ["client_id", "yyyymm"], "left"
    )
    return joined.select(
        *features_df.columns,
        return_3m.alias("return_3m"),
        is_detractor.alias("is_detractor"),
    )


def _expected_redemption_date(as_of: date) -> Column:
    """Estimate the next debit date from the client's average debit interval, clamped to the coming quarter."""
    days_ahead = F.ceil(365 / (F.col("debits_12m") + 1)) - zero_if_null(
        F.datediff(F.lit(as_of), "last_debit")
    )
    return F.date_add(
        F.lit(as_of),
        F.least(F.greatest(days_ahead, F.lit(1)), F.lit(QUARTER_DAYS)).cast("int"),
    )


def _get_current_advisers(snapshots: DataFrame, as_of: date) -> DataFrame:
    month_to_date = snapshots.where(
        F.col("snap_date").between(as_of.replace(day=1), as_of)
    )
    client_advisers = month_to_date.select("client_id", "snap_date", "adviser_code")
    return first_per_key(
        client_advisers, ["client_id"], [-F.unix_date("snap_date"), "adviser_code"]
    )


def build_alerts(
    features_df: DataFrame, snapshots: DataFrame, as_of: date, min_risk: float
) -> DataFrame:
    """Build one alert per client with positive wealth and a risk of at least `min_risk`, ranked by amount at risk.

    The expected amount is predicted from historical net withdrawals and capped at the client's wealth.
    """
    known_before = as_of + timedelta(days=1)
    features_df = checkpoint(features_df)
    net_withdrawal = F.least(F.expr(NEXT_QUARTER_NET), F.lit(0))
    risk_model, size_model = run_concurrently(
        features_df.sparkSession,
        partial(fit_risk, features_df, _FEATURES, known_before),
        partial(
            fit_log_size,
            features_df.where(is_month_complete(3, known_before)),
            _FEATURES,
            net_withdrawal,
        ),
    )
    eligible_clients = features_df.where(
        is_latest(known_before) & (F.col("wealth") > 0)
    )
    scored = with_predictions(
        eligible_clients, _FEATURES, risk=risk_model, log_size=size_model
    )
    at_risk = scored.where(F.col("risk") >= min_risk)
    expected_amount = F.least(F.exp("log_size"), "wealth").cast(MONEY_TYPE)
    alerts = at_risk.join(_get_current_advisers(snapshots, as_of), "client_id").select(
        F.lit(as_of).alias("as_of"),
        "client_id",
        "adviser_code",
        "risk",
        _expected_redemption_date(as_of).alias("expected_on"),
        expected_amount.alias("expected_amount"),
        (F.col("risk") * expected_amount).cast(MONEY_TYPE).alias("amount_at_risk"),
        F.array_compact(
            F.array(
                *(
                    F.when(F.expr(condition), name)
                    for name, condition in _SIGNALS.items()
                )
            )
        ).alias("signals"),
    )
    ranked = with_rank(checkpoint(alerts), ["as_of"], "amount_at_risk", "place")
    return ranked.withColumn(
        "priority", label_by_threshold("amount_at_risk", "LOW", _PRIORITY_THRESHOLDS)
    )


def redemption_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date | None = None,
    min_risk: float = 0.5,
) -> DataFrame:
    """Build and publish the alerts for the quarter after `as_of`, which defaults to the latest snapshot date."""
    ledger, snapshots, returns, surveys = load(
        spark,
        data_dir,
        out_dir,
        FLOW_LEDGER,
        CLIENT_SNAPSHOTS,
        MONTHLY_RETURNS,
        SURVEY_FACT,
    )
    as_of = as_of or snapshots.agg(F.max("snap_date")).first()[0] or date.today()
    known_before = as_of + timedelta(days=1)
    features_df = with_experience_features(
        build_features(ledger, snapshots, known_before), returns, surveys, known_before
    )
    with Store(spark, out_dir).publishing() as draft:
        return draft.replace(
            ALERT_TABLE, build_alerts(features_df, snapshots, as_of, min_risk)
        )
