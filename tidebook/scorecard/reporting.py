"""Score advisers using formulas over the reporting tables, with the same targets for all advisers."""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.gold.activations import ACTIVATIONS
from tidebook.gold.effort import EFFORT_BY_ADVISER
from tidebook.gold.net_flow import NET_FLOW_BY_ADVISER
from tidebook.gold.nps import NPS_BY_ADVISER
from tidebook.gold.performance import RETURN_VS_BENCHMARK
from tidebook.operators.stacking import create_literal_df
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import open_catalog
from tidebook.scorecard.card import achievement, achievement_status, weighted
from tidebook.scorecard.formulas import evaluate_formulas
from tidebook.sources.store import Store

REPORTING_CARD = "reporting_scorecard"
REPORTING_FAILURES = "reporting_formula_failures"
# Maps each allowed source table to its date column.
SOURCES = {
    NET_FLOW_BY_ADVISER: "as_of",
    RETURN_VS_BENCHMARK: "yyyymm",
    ACTIVATIONS: "yyyymm",
    EFFORT_BY_ADVISER: "yyyymm",
    NPS_BY_ADVISER: "yyyymm",
}

_CATALOGUE_SCHEMA = """indicator_code string, formula string, weight decimal(18,2), target_value decimal(18,2),
    aggregation string, indicator_type string, is_inverted boolean"""


class Indicator(NamedTuple):
    """An indicator definition in a catalogue; `weight` is a percentage."""

    indicator_code: str
    formula: str
    weight: float
    target_value: float
    aggregation: str = "SUM"
    indicator_type: str = "CARD"
    is_inverted: bool = False


STANDARD_CATALOGUE = (
    Indicator("NET_FLOW", "net_flow FROM net_flow_by_adviser", 40, 500_000),
    Indicator(
        "ABOVE_BENCHMARK",
        "share_above FROM return_vs_benchmark WHERE horizon = 'month'",
        10,
        0.5,
    ),
    Indicator(
        "BIG_OPENINGS",
        "activations_large FROM activations_by_adviser WHERE horizon = 'month'",
        20,
        2,
    ),
    Indicator("EFFORT", "effort FROM effort_by_adviser", 30, 1),
)


def score_advisers(results: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return one row per indicator for each adviser and month with any result, including the month's total `score`."""
    failed = results.where("failure IS NOT NULL").selectExpr(
        "indicator_code", "true AS has_error"
    )
    definitions = indicators.join(failed, "indicator_code", "left").fillna(
        False, "has_error"
    )
    # Both the collected list and the map are bounded by the catalogue size.
    catalogue = definitions.agg(
        F.collect_list(F.struct(*definitions.drop("formula").columns))
    ).scalar()
    monthly_results = (
        results.where("failure IS NULL")
        .groupBy("adviser_code", "yyyymm")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("indicator_code", "realized"))
            ).alias("by_indicator")
        )
    )
    scored = (
        monthly_results.withColumn("catalogue", catalogue)
        .select("adviser_code", "yyyymm", "by_indicator", F.inline("catalogue"))
        .withColumn("realized", F.try_element_at("by_indicator", "indicator_code"))
        .withColumn("achievement", achievement())
        .withColumn("weighted", weighted())
    )
    score = zero_if_null(
        F.sum("weighted").over(Window.partitionBy("adviser_code", "yyyymm"))
    ).cast("decimal(15,2)")
    return scored.select(
        "adviser_code",
        "yyyymm",
        "indicator_code",
        "weight",
        "target_value",
        "realized",
        "achievement",
        "weighted",
        achievement_status().alias("status"),
        score.alias("score"),
        "has_error",
    )


def reporting_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    catalogue: Iterable[Indicator] = STANDARD_CATALOGUE,
    month: int | None = None,
) -> DataFrame:
    """Compute and store scores for all months, or overwrite a single `month`, and store any formula failures.

    `catalogue` also accepts rows collected from a table with the same fields as `Indicator`.
    """
    store, catalogue = Store(spark, out_dir), list(catalogue)
    formula_text = " ".join(indicator.formula or "" for indicator in catalogue).lower()
    used_sources = {
        table: date_column
        for table, date_column in SOURCES.items()
        if table.name in formula_text
    }
    catalog = open_catalog(spark, data_dir, out_dir)
    if month:
        catalog = catalog.within_months(used_sources, month, month)
    date_columns = {
        table.name: date_column for table, date_column in used_sources.items()
    }
    indicators = create_literal_df(spark, catalogue, _CATALOGUE_SCHEMA).withColumn(
        "is_active", F.lit(True)
    )
    results = evaluate_formulas(
        indicators,
        dict(zip(date_columns, catalog.get_all(*used_sources))),
        date_columns,
    )
    failures = results.where("failure IS NOT NULL").select("indicator_code", "failure")
    partitions = [str(month)] if month else store.partitions(REPORTING_CARD)
    with store.publishing() as draft:
        run_concurrently(
            spark,
            partial(
                draft.append,
                REPORTING_CARD,
                score_advisers(results, indicators),
                F.col("yyyymm"),
                partitions,
            ),
            partial(draft.replace, REPORTING_FAILURES, failures),
        )
    return store.read(REPORTING_CARD)
