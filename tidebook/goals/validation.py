"""Data quality checks for goal sheet loads and consistency checks across the trusted goal tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import MONEY_TYPE, mean, sum_or_zero
from tidebook.functions.periods import first_day, quarter_label
from tidebook.goals.assignments import PERSON_INDICATOR_KEY, CURRENT_ASSIGNMENTS
from tidebook.goals.indicators import INDICATOR_DIM
from tidebook.goals.targets import (
    TARGET_ROWS,
    TARGET_SERIES_KEY,
    TARGETS,
    TYPED_TARGETS,
    find_incomplete_years,
)
from tidebook.operators.joins import join_dimension
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import load, open_catalog
from tidebook.plans.rebuild import Rebuild
from tidebook.sources.store import Store

logger = logging.getLogger(__name__)


def _format_findings(
    check_name: str, violations: DataFrame, period_col: str, value_col: str
) -> DataFrame:
    return violations.select(
        F.lit(check_name).alias("check_name"),
        *PERSON_INDICATOR_KEY,
        F.col(period_col).alias("period"),
        F.col(value_col).cast(MONEY_TYPE).alias("found"),
    )


def find_goal_inconsistencies(
    standing: DataFrame,
    targets: DataFrame,
    indicators: DataFrame,
    quarter: str | None = None,
    month: int | None = None,
    crm_id: str | None = None,
) -> DataFrame:
    """Return one row per weight, assignment or target that fails a consistency check.

    `quarter` ('2025-Q1'), `month` (202501) and `crm_id` are optional filters. `month` also restricts the
    quarterly checks to the quarter containing it.
    """
    assignments = join_dimension(
        standing,
        indicators.select("indicator_code", "indicator_type"),
        ["indicator_code"],
    )
    period_targets = targets.withColumns(
        {
            "quarter": quarter_label(first_day("yyyymm")),
            "month": F.date_format(first_day("yyyymm"), "yyyy-MM"),
        }
    )
    month_quarter = quarter_label(first_day(F.lit(month))) if month else None
    for column, filter_value in (
        ("crm_id", crm_id),
        ("quarter", quarter),
        ("quarter", month_quarter),
    ):
        if filter_value is not None:
            assignments = assignments.where(F.col(column) == filter_value)
            period_targets = period_targets.where(F.col(column) == filter_value)
    monthly_targets = (
        period_targets.where(F.col("yyyymm") == month) if month else period_targets
    )

    card_assignments = assignments.where("indicator_type = 'CARD'")
    weight_sums = card_assignments.groupBy("crm_id", "quarter").agg(
        F.sum("weight").alias("weight"), F.lit("*").alias("indicator_code")
    )
    non_card_weights = assignments.where(
        "indicator_type IN ('GATILHO', 'KPI') AND weight > 0"
    )
    unmatched_assignments = card_assignments.join(
        period_targets, [*PERSON_INDICATOR_KEY, "quarter"], "left_anti"
    )
    unmatched_targets = monthly_targets.join(
        standing, [*PERSON_INDICATOR_KEY, "quarter"], "left_anti"
    )
    out_of_bounds_targets = monthly_targets.where(
        "minimum_value > target_value OR stretch_value < target_value"
    )
    return union_all(
        [
            _format_findings(
                "WEIGHT_SUM", weight_sums.where("weight <> 100"), "quarter", "weight"
            ),
            _format_findings("NON_CARD_WEIGHT", non_card_weights, "quarter", "weight"),
            _format_findings(
                "ASSIGNMENT_WITHOUT_TARGET", unmatched_assignments, "quarter", "weight"
            ),
            _format_findings(
                "TARGET_WITHOUT_ASSIGNMENT", unmatched_targets, "month", "target_value"
            ),
            _format_findings(
                "INCOHERENT_TARGET", out_of_bounds_targets, "month", "target_value"
            ),
        ]
    )


def count_findings(findings: DataFrame) -> DataFrame:
    """Count the findings per check."""
    return findings.groupBy("check_name").agg(F.count("*").alias("findings"))


def list_missing_months(typed_targets: DataFrame) -> DataFrame:
    """List the missing month numbers for each (load, person, indicator) key with an incomplete year."""
    return find_incomplete_years(typed_targets).selectExpr(
        *TARGET_SERIES_KEY,
        "bit_count(months) AS months_found",
        "filter(sequence(1, 12), month -> getbit(months, month - 1) = 0) AS missing_months",
    )


def summarise_target_loads(validated: DataFrame) -> DataFrame:
    """Aggregate counts, missing values and totals per load and target month, including invalid and duplicate rows."""
    return validated.groupBy("loaded_at", "period_start").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("crm_id").alias("people"),
        F.count_distinct("indicator_code").alias("indicators"),
        F.count_if(F.col("target_value") == 0).alias("zero_targets"),
        F.count_if(F.isnull("stretch_value")).alias("missing_stretch"),
        F.count_if(F.isnull("minimum_value")).alias("missing_minimum"),
        F.count_if(F.array_contains("errors", "INVALID_LOGIC")).alias("invalid_logic"),
        sum_or_zero("target_value").alias("target_sum"),
        mean("target_value").alias("target_mean"),
    )


def find_suspect_loads(
    targets: DataFrame, min_rows: int, max_rows: int, min_people: int
) -> DataFrame:
    """Return the target loads whose row or people count suggests a truncated or duplicated sheet."""
    load_stats = targets.groupBy("loaded_at").agg(
        F.count("*").alias("row_count"), F.count_distinct("crm_id").alias("people")
    )
    return load_stats.where(
        ~F.col("row_count").between(min_rows, max_rows) | (F.col("people") < min_people)
    )


GOAL_FINDINGS = Table(
    "goal_findings",
    find_goal_inconsistencies,
    (CURRENT_ASSIGNMENTS, TARGETS, INDICATOR_DIM),
)
GOAL_FINDINGS_JOB = Rebuild(
    GOAL_FINDINGS,
    reports=(Table("goal_finding_counts", count_findings, (GOAL_FINDINGS,)),),
)


def goal_validation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter: str | None = None,
    month: int | None = None,
    crm_id: str | None = None,
) -> DataFrame:
    """Check the trusted goal tables against each other, and store the findings with a summary per check."""
    store = Store(spark, out_dir)
    catalog = open_catalog(spark, data_dir, out_dir)
    run_concurrently(
        spark,
        *(partial(catalog.share, table) for table in (CURRENT_ASSIGNMENTS, TARGETS)),
    )
    with store.publishing() as txn:
        return GOAL_FINDINGS_JOB.stage(
            catalog, txn, quarter=quarter, month=month, crm_id=crm_id
        )


def target_year_completeness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the missing months for each person and indicator with an incomplete target load."""
    return list_missing_months(
        open_catalog(spark, data_dir, out_dir).build(TYPED_TARGETS)
    )


def target_batch_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_rows: int = 1_000,
    max_rows: int = 5_000_000,
    min_people: int = 20,
) -> DataFrame:
    """Return data quality metrics per target load and month. Log a warning for each load of unexpected size."""
    typed, validated = load(spark, data_dir, out_dir, TYPED_TARGETS, TARGET_ROWS)
    for suspect_load in find_suspect_loads(
        typed, min_rows, max_rows, min_people
    ).toLocalIterator():
        logger.warning("the target load of %s has %d rows for %d people", *suspect_load)
    return summarise_target_loads(validated)
