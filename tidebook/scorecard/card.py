"""Scorecard calculation: each person's result against their target, per indicator and month."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import label_by_threshold
from tidebook.functions.periods import quarter_start
from tidebook.goals.assignments import PERSON_INDICATOR_KEY, CURRENT_ASSIGNMENTS
from tidebook.goals.indicators import INDICATOR_DIM
from tidebook.goals.targets import TARGETS
from tidebook.operators.joins import join_dimension
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.inputs import open_catalog
from tidebook.plans.run_log import TimedStep
from tidebook.scorecard.formulas import FORMULA_RESULTS, SOURCES
from tidebook.sources.landed import PEOPLE
from tidebook.sources.store import Store

# The last month whose results are final.
CLOSING_MONTH = 202506
CARD_KEY = (*PERSON_INDICATOR_KEY, "yyyymm")
IS_CARD = "indicator_type = 'CARD'"

_STATUS_THRESHOLDS = ((80, "PARCIAL"), (100, "ATINGIDO"), (120, "SUPERADO"))
_PERCENT_TYPE = "decimal(5,2)"


def achievement() -> Column:
    """Return `realized` as a percentage of `target_value`, clamped to [-999.99, 999.99].

    Inverted indicators use 200 minus the percentage.
    """
    # Values beyond these bounds exceed the cap for any target. The narrower type preserves more scale in the division.
    realized_sql = "CAST(greatest(least(realized, 999999999999999999), -999999999999999999) AS decimal(22,4))"
    raw_pct = F.expr(f"100 * {realized_sql} / target_value")
    adjusted_pct = F.when(F.col("is_inverted"), 200 - raw_pct).otherwise(raw_pct)
    clamped_pct = F.greatest(F.least(adjusted_pct, F.expr("999.99")), F.expr("-999.99"))
    return F.when(
        F.expr("realized IS NOT NULL AND target_value <> 0"), clamped_pct
    ).cast(_PERCENT_TYPE)


def weighted() -> Column:
    """Return a CARD row's contribution to the total score, `achievement * weight / 100`; null for other rows."""
    return F.expr(f"IF({IS_CARD}, achievement * weight / 100, NULL)").cast(
        _PERCENT_TYPE
    )


def achievement_status() -> Column:
    """Map `achievement` to its status label."""
    return label_by_threshold("achievement", "NAO_ATINGIDO", _STATUS_THRESHOLDS)


def explode_assignment_months(
    standing: DataFrame, closing_month: int = CLOSING_MONTH
) -> DataFrame:
    """Explode each current assignment into one row per closed month of its quarter."""
    first_month = quarter_start("quarter")
    return standing.withColumn(
        "yyyymm", F.explode(F.sequence(first_month, first_month + 2))
    ).where(F.col("yyyymm") <= closing_month)


def build_monthly_targets(targets: DataFrame) -> DataFrame:
    """Collect targets per person and month into a `by_indicator` map, bounded by the indicator catalogue size."""
    targets_by_indicator = F.map_from_entries(
        F.collect_list(F.struct("indicator_code", "target_value"))
    )
    return targets.groupBy("crm_id", "yyyymm").agg(
        targets_by_indicator.alias("by_indicator")
    )


def build_scorecard(
    standing: DataFrame,
    monthly_targets: DataFrame,
    results: DataFrame,
    indicators: DataFrame,
    people: DataFrame,
    closing_month: int = CLOSING_MONTH,
) -> DataFrame:
    """Build one row per assignment and month, for months in which the person has at least one target.

    COUNT indicators with no source rows default to 0 unless their formula failed; other missing results stay null.
    """
    failed_results = results.where("failure IS NOT NULL").select(
        "indicator_code", "failure"
    )
    indicator_metadata = indicators.join(
        failed_results, "indicator_code", "left"
    ).selectExpr(
        "indicator_code",
        "indicator_type",
        "is_inverted",
        "aggregation",
        "failure IS NOT NULL AS has_error",
    )
    valid_results = results.where("failure IS NULL").select(
        "indicator_code", "adviser_code", "yyyymm", "realized"
    )
    enriched_assignments = (
        join_dimension(
            explode_assignment_months(standing, closing_month),
            indicator_metadata,
            ["indicator_code"],
            "inner",
        )
        .join(people.select("crm_id", "adviser_code"), "crm_id", "left")
        .join(monthly_targets, ["crm_id", "yyyymm"])
        .withColumn("target_value", F.try_element_at("by_indicator", "indicator_code"))
        .join(valid_results, ["indicator_code", "adviser_code", "yyyymm"], "left")
        .withColumn(
            "realized",
            F.expr(
                "coalesce(realized, IF(aggregation = 'COUNT' AND NOT has_error, 0, NULL))"
            ),
        )
    )
    return enriched_assignments.withColumn("achievement", achievement()).select(
        *CARD_KEY,
        "indicator_type",
        "weight",
        "target_value",
        "realized",
        "achievement",
        weighted().alias("weighted"),
        achievement_status().alias("status"),
        "has_error",
    )


MONTHLY_TARGETS = Table(
    "monthly_targets", build_monthly_targets, (TARGETS,), key=("crm_id", "yyyymm")
)
SCORECARD = Table(
    "scorecard",
    build_scorecard,
    (CURRENT_ASSIGNMENTS, MONTHLY_TARGETS, FORMULA_RESULTS, INDICATOR_DIM, PEOPLE),
    key=CARD_KEY,
)


def calculate_scorecard(
    catalog: Catalog, month: int | None = None, closing_month: int = CLOSING_MONTH
) -> DataFrame:
    """Calculate the scorecard for all months, or for one `month` with the formula sources filtered to that month."""
    if month is None:
        return catalog.build(SCORECARD, closing_month=closing_month)
    return calculate_scorecard(
        catalog.within_months(SOURCES, month, month), None, closing_month
    ).where(F.col("yyyymm") == month)


def scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: int | None = None,
    closing_month: int = CLOSING_MONTH,
) -> DataFrame:
    """Calculate and write the scorecard, or overwrite one `month` partition, and log the number of failed results."""
    store = Store(spark, out_dir)
    step = TimedStep("scorecard", str(month or "all months"))
    scorecard_df = calculate_scorecard(
        open_catalog(spark, data_dir, out_dir), month, closing_month
    )
    partitions_to_replace = [str(month)] if month else store.partitions(SCORECARD.name)
    with store.publishing() as transaction:
        written_df = transaction.append(
            SCORECARD.name,
            scorecard_df,
            F.col("yyyymm"),
            replacing=partitions_to_replace,
        )
        success_count, failure_count = written_df.selectExpr(
            "count_if(NOT has_error)", "count_if(has_error)"
        ).first()
        step.record(
            transaction,
            "WARNING" if failure_count else "SUCCESS",
            good=success_count,
            failed=failure_count,
        )
    return store.read(SCORECARD.name)
