"""Detect scorecard results that are anomalous for the person, regardless of their target.

The fixed validation thresholds only check achievement, so they miss sharp drops that stay within range and
raise false positives on badly set targets. This module estimates each series' own baseline and spread instead.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null, safe_divide
from tidebook.goals.assignments import PERSON_INDICATOR_KEY
from tidebook.operators.joins import join_dimension
from tidebook.plans.inputs import load
from tidebook.scorecard.card import CARD_KEY, SCORECARD
from tidebook.scorecard.validation import IS_IMPLAUSIBLE
from tidebook.sources.scratch import checkpoint

# The standard cut-off for robust z-scores (Iglewicz and Hoaglin, 1993).
OUTLIER_THRESHOLD = 3.5
# Prior weight, in months, for shrinking a series' spread towards its indicator's pooled spread.
PRIOR_MONTHS = 4
# Counts change in steps of one, so floor their spread to avoid flagging a single step in a constant series.
MIN_COUNT_SPREAD = 0.5
# The median deviation across n people is shrunk by a factor of n / (n + PRIOR_PEERS).
PRIOR_PEERS = 1

# Converts mean absolute deviation to standard deviation for a normal distribution.
_MEAN_ABS_DEV_TO_SIGMA = math.sqrt(math.pi / 2)


def _with_spreads(deviations: DataFrame) -> DataFrame:
    """Add the `spread` of each series' `deviation` and its leave-one-out estimate, `spread_of_others`."""
    series_window = Window.partitionBy(*PERSON_INDICATOR_KEY)
    abs_deviation = F.abs("deviation")
    with_totals = checkpoint(
        deviations.withColumns(
            {
                "summed": F.sum(abs_deviation).over(series_window),
                "months": F.count("*").over(series_window),
            }
        )
    )
    indicator_stats = with_totals.groupBy("indicator_code").agg(
        F.avg(abs_deviation).alias("pooled"),
        F.when(F.every(F.col("realized") % 1 == 0), MIN_COUNT_SPREAD).alias("least"),
    )
    smoothed_sum = F.col("summed") + PRIOR_MONTHS * F.col("pooled")
    effective_months = F.col("months") + PRIOR_MONTHS
    return join_dimension(with_totals, indicator_stats, ["indicator_code"]).select(
        *deviations.columns,
        "months",
        (_MEAN_ABS_DEV_TO_SIGMA * smoothed_sum / effective_months).alias("spread"),
        F.greatest(
            _MEAN_ABS_DEV_TO_SIGMA
            * (smoothed_sum - abs_deviation)
            / (effective_months - 1),
            "least",
        ).alias("spread_of_others"),
    )


def _remove_common_trend(deviations: DataFrame) -> DataFrame:
    """Subtract the indicator's monthly median deviation, in units of the series' spread, from each `deviation`."""
    with_spreads = _with_spreads(deviations)
    shrinkage_factor = F.count("*") / (F.count("*") + PRIOR_PEERS)
    common_trend = with_spreads.groupBy("indicator_code", "yyyymm").agg(
        (
            shrinkage_factor
            * F.percentile_approx(safe_divide("deviation", "spread"), 0.5)
        ).alias("common")
    )
    residual = F.col("deviation") - zero_if_null("common") * F.col("spread")
    return (
        join_dimension(with_spreads, common_trend, ["indicator_code", "yyyymm"])
        .withColumn("deviation", residual)
        .select(deviations.columns)
    )


def _z_score() -> Column:
    """Convert the deviation to a standard normal z-score.

    A baseline and spread estimated from a few months are noisy, so the raw ratio has the heavy tails of
    Student's t and would flag short series too often. Wallace's (1959) approximation corrects for this.
    """
    months = F.col("months")
    t_stat = zero_if_null(
        safe_divide(
            "deviation", F.col("spread_of_others") * F.sqrt(1 + math.pi / 2 / months)
        )
    )
    degrees_of_freedom = months + PRIOR_MONTHS - 2
    return F.signum(t_stat) * F.sqrt(
        (degrees_of_freedom - 0.5) * F.log1p(t_stat * t_stat / degrees_of_freedom)
    )


def score_anomalies(
    scorecard: DataFrame, outlier_threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return each result with its baseline (`usual`) and an `anomaly_score` in standard deviations.

    The baseline is the median of the person's series. Monthly effects common to everyone, such as a market fall,
    are removed. The residual is scaled by a leave-one-out spread, so an outlier cannot mask itself.
    """
    results = scorecard.where("realized IS NOT NULL").select(
        *CARD_KEY, "realized", "achievement"
    )
    with_baseline = results.withColumn(
        "usual",
        F.median(F.col("realized").cast("double")).over(
            Window.partitionBy(*PERSON_INDICATOR_KEY)
        ),
    )
    deviations = _remove_common_trend(
        with_baseline.withColumn("deviation", F.col("realized") - F.col("usual"))
    )
    score = F.round(_z_score(), 4)
    is_anomaly = F.abs(score) > outlier_threshold
    return _with_spreads(deviations).select(
        *with_baseline.columns,
        score.alias("anomaly_score"),
        is_anomaly.alias("is_anomaly"),
        (is_anomaly & F.expr(f"({IS_IMPLAUSIBLE}) IS NOT TRUE")).alias(
            "missed_by_limits"
        ),
    )


def scorecard_anomalies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every scorecard result against its baseline and flag the outliers."""
    return score_anomalies(*load(spark, data_dir, out_dir, SCORECARD))
