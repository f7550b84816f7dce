"""Scorecard views: pivot, total scores, rankings, dashboard and time series.

A person has one row per indicator and month, so every window partition is bounded by the indicator and month counts.
Ranks across people use distributed ranking. Achievements and scores have two decimal places and a narrow range, so
their cardinality stays low regardless of the number of people.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.horizons import trailing_rows_window, moving_mean
from tidebook.functions.measures import (
    label_by_threshold,
    growth_pct,
    mean,
    zero_if_null,
    safe_percent,
    safe_divide,
    sum_or_zero,
)
from tidebook.functions.periods import first_day, count_month_boundaries, month_label
from tidebook.goals.assignments import PERSON_INDICATOR_KEY
from tidebook.operators.ranking import RankSpec, with_ranks
from tidebook.plans.inputs import load, open_catalog
from tidebook.scorecard.card import CARD_KEY, IS_CARD, SCORECARD
from tidebook.silver.staff import STAFF, current_membership
from tidebook.sources.landed import PEOPLE
from tidebook.sources.scratch import checkpoint

PIVOTED_INDICATORS = (
    "NET_FLOW",
    "GROSS_IN",
    "BIG_OPENINGS",
    "LOYALTY",
    "BIG_CLIENTS",
    "IDLE_SHARE",
)

_PIVOTED_COLUMNS = {
    "realized": "realized",
    "target": "target_value",
    "achievement": "achievement",
    "weighted": "weighted",
}
_SCORE_THRESHOLDS = ((80, "REGULAR"), (100, "BOM"), (120, "EXCELENTE"))
_TIER = """
    CASE WHEN rank_indicator <= 3 THEN 'TOP 3'
         WHEN rank_indicator <= 10 THEN 'TOP 10'
         WHEN rank_indicator <= ceil(participants * 0.25) THEN 'PRIMEIRO QUARTIL'
         WHEN rank_indicator <= ceil(participants * 0.50) THEN 'SEGUNDO QUARTIL'
         WHEN rank_indicator <= ceil(participants * 0.75) THEN 'TERCEIRO QUARTIL'
         ELSE 'QUARTO QUARTIL' END"""
_TREND = "CASE sign(slope) WHEN 1 THEN 'CRESCENTE' WHEN -1 THEN 'DECRESCENTE' WHEN 0 THEN 'ESTAVEL' END"
_PERSON_MONTH = ["crm_id", "yyyymm"]
_IS_SCORED = f"{IS_CARD} AND NOT has_error"
_MIN_WEIGHT_SUM = 99


def pivot_cards(
    card: DataFrame, indicators: Sequence[str] = PIVOTED_INDICATORS
) -> DataFrame:
    """Pivot the CARD rows to one row per person and month, with four columns for each listed indicator."""
    pivot_aggs = (
        F.max(F.when(F.col("indicator_code") == code, F.col(column))).alias(
            f"{code.lower()}_{suffix}"
        )
        for code in indicators
        for suffix, column in _PIVOTED_COLUMNS.items()
    )
    return card.where(IS_CARD).groupBy(_PERSON_MONTH).agg(*pivot_aggs)


def compute_total_scores(card: DataFrame) -> DataFrame:
    """Compute the total score for each person and month whose error-free CARD weights sum to at least 99."""
    totals = (
        card.where(_IS_SCORED)
        .groupBy(_PERSON_MONTH)
        .agg(
            sum_or_zero("weighted", "decimal(15,2)").alias("score"),
            sum_or_zero("weight").alias("weight_sum"),
            F.count("*").alias("cards"),
            F.expr("count_if(status = 'SUPERADO') AS exceeded"),
            F.expr("count_if(status = 'ATINGIDO') AS reached"),
            mean("achievement").alias("mean_achievement"),
            F.expr("max(achievement) - min(achievement) AS spread"),
        )
    )
    return totals.where(F.col("weight_sum") >= _MIN_WEIGHT_SUM)


def classify_scores(card: DataFrame) -> DataFrame:
    """Return total scores with their class and their percentile within the month."""
    scores = checkpoint(compute_total_scores(card))
    rank_specs = {"from_bottom": RankSpec(["yyyymm"], "score", size="scored")}
    ranked = with_ranks(scores, rank_specs, highest_first=False, few_values=True)
    return ranked.select(
        *_PERSON_MONTH,
        "score",
        label_by_threshold("score", "ABAIXO", _SCORE_THRESHOLDS).alias("score_class"),
        zero_if_null(safe_percent(F.col("from_bottom") - 1, F.col("scored") - 1)).alias(
            "percentile"
        ),
        *scores.drop(*_PERSON_MONTH, "score").columns,
    )


def rank_people(card: DataFrame, staff: DataFrame) -> DataFrame:
    """Rank achievements per indicator and within the current team, and total scores overall and per adviser level."""
    staff_units = staff.select(
        "crm_id", "adviser_level", current_membership().unit_id.alias("unit_id")
    )
    month_window = Window.partitionBy(_PERSON_MONTH)
    weighted_sum, weight_sum = (
        F.sum(F.expr(f"IF({_IS_SCORED}, {name}, NULL)")).over(month_window)
        for name in ("weighted", "weight")
    )
    score = F.when(weight_sum >= _MIN_WEIGHT_SUM, zero_if_null(weighted_sum)).alias(
        "score"
    )
    # The score repeats on each of a person's rows for the month, so only the first row counts towards score ranks.
    is_first = F.row_number().over(month_window.orderBy("indicator_code")) == 1
    results = card.select(*CARD_KEY, "achievement", score, is_first.alias("is_first"))
    rank_specs = {
        "rank_indicator": RankSpec(
            ["yyyymm", "indicator_code"], "achievement", size="participants"
        ),
        "rank_team": RankSpec(["yyyymm", "indicator_code", "unit_id"], "achievement"),
        "rank_overall": RankSpec(["yyyymm"], "score", counted="is_first"),
        "rank_level": RankSpec(
            ["yyyymm", "adviser_level"], "score", counted="is_first"
        ),
    }
    ranked = with_ranks(
        checkpoint(results.join(staff_units, "crm_id", "left")),
        rank_specs,
        few_values=True,
    )
    return ranked.where("achievement IS NOT NULL").selectExpr(
        *CARD_KEY,
        "achievement",
        "rank_indicator",
        "participants",
        "rank_team",
        "rank_overall",
        "rank_level",
        "concat(rank_indicator, '/', participants) AS place",
        f"{_TIER} AS tier",
    )


def build_dashboard(card: DataFrame, people: DataFrame) -> DataFrame:
    """Enrich each scorecard row with labels, tenure, `realized` lagged by 1 and 12 rows, and monthly totals."""
    series_window = Window.partitionBy(*PERSON_INDICATOR_KEY).orderBy("yyyymm")
    latest_month = card.agg(F.max("yyyymm")).scalar()
    scores = compute_total_scores(card).select(*_PERSON_MONTH, "score")
    # Repartition by person so that the join with people and both windows share one shuffle.
    enriched = (
        card.join(scores, _PERSON_MONTH, "left")
        .repartition("crm_id")
        .join(people, "crm_id", "left")
    )
    return enriched.select(
        *CARD_KEY,
        "person_name",
        month_label("yyyymm").alias("period_label"),
        (F.col("yyyymm") == latest_month).alias("is_current_period"),
        count_month_boundaries("started_on", first_day("yyyymm")).alias(
            "tenure_months"
        ),
        "realized",
        F.lag("realized", 1).over(series_window).alias("realized_prev"),
        F.lag("realized", 12).over(series_window).alias("realized_prev_12"),
        "achievement",
        "score",
        F.count_if("has_error")
        .over(Window.partitionBy(_PERSON_MONTH))
        .alias("error_count"),
    )


def build_timeseries(card: DataFrame) -> DataFrame:
    """Compute moving averages, growth, trend and all-time rank of `realized` per person and indicator."""
    series_window = Window.partitionBy(*PERSON_INDICATOR_KEY).orderBy("yyyymm")
    rolling_totals = card.withColumns(
        {
            "sum_3": F.sum("realized").over(
                trailing_rows_window(PERSON_INDICATOR_KEY, 3)
            ),
            "count_3": F.count("realized").over(
                trailing_rows_window(PERSON_INDICATOR_KEY, 3)
            ),
        }
    )
    # Cross-multiply instead of dividing, so that rounding cannot make two equal means differ.
    slope = F.col("sum_3") * F.lag("count_3").over(series_window) - F.lag("sum_3").over(
        series_window
    ) * F.col("count_3")
    rank_window = Window.partitionBy(*PERSON_INDICATOR_KEY).orderBy(F.desc("realized"))
    return rolling_totals.withColumn("slope", slope).select(
        *CARD_KEY,
        "realized",
        safe_divide("sum_3", "count_3").alias("mean_3"),
        moving_mean("realized", trailing_rows_window(PERSON_INDICATOR_KEY, 12)).alias(
            "mean_12"
        ),
        growth_pct("realized", F.lag("realized", 1).over(series_window)).alias(
            "mom_pct"
        ),
        growth_pct("realized", F.lag("realized", 12).over(series_window)).alias(
            "yoy_pct"
        ),
        F.expr(_TREND).alias("trend"),
        F.when(F.isnotnull("realized"), F.rank().over(rank_window))
        .cast("bigint")
        .alias("history_rank"),
    )


def scorecard_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the scorecard pivoted to one row per person and month."""
    return pivot_cards(*load(spark, data_dir, out_dir, SCORECARD))


def scorecard_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the total weighted score per person and month, with class, percentile and consistency metrics."""
    return classify_scores(*load(spark, data_dir, out_dir, SCORECARD))


def scorecard_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank people each month by indicator, within their team, overall and within their level."""
    return rank_people(*load(spark, data_dir, out_dir, SCORECARD, STAFF))


def scorecard_dashboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the denormalised scorecard table used by the dashboards."""
    catalog = open_catalog(spark, data_dir, out_dir)
    return build_dashboard(catalog.share(SCORECARD), catalog[PEOPLE])


def scorecard_timeseries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the monthly time series of results per person and indicator."""
    return build_timeseries(*load(spark, data_dir, out_dir, SCORECARD))
