"""Monthly targets per person and indicator."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.cells import as_iso_date, as_number, trim_to_null
from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import first_day, yyyymm
from tidebook.goals.assignments import (
    PERSON_INDICATOR_KEY,
    filter_and_enrich_goals,
    normalize_key_columns,
)
from tidebook.goals.indicators import INDICATOR_DIM
from tidebook.goals.sheets import (
    GoalSheet,
    count_errors,
    collect_failed_checks,
    errors_as_json,
    errors_from_json,
)
from tidebook.operators.joins import join_dimension
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.rebuild import Rebuild
from tidebook.silver.staff import STAFF
from tidebook.sources.landed import GOAL_SHEETS
from tidebook.sources.store import Store

ALL_MONTHS_MASK = 0b1111_1111_1111
TARGET_SERIES_KEY = ("loaded_at", *PERSON_INDICATOR_KEY)
TARGET_VALUE_COLUMNS = ("target_value", "stretch_value", "minimum_value")

_TARGET_KEY = (*PERSON_INDICATOR_KEY, "yyyymm")


def type_targets(goal_sheets: DataFrame) -> DataFrame:
    """Parse the target rows into typed columns. A missing target becomes 0; a stretch or minimum of 0 becomes null."""

    def parse_amount(col_name: str) -> Column:
        return as_number(col_name, "decimal(18,2)")

    raw_targets = goal_sheets.where("sheet = 'targets'").withColumn(
        "day", as_iso_date("period_start")
    )
    return raw_targets.select(
        "row_id",
        "loaded_at",
        *normalize_key_columns(),
        F.trunc("day", "month").alias("period_start"),
        F.last_day("day").alias("period_end"),
        zero_if_null(parse_amount("target_value")).alias("target_value"),
        F.nullif(parse_amount("stretch_value"), F.lit(0)).alias("stretch_value"),
        F.nullif(parse_amount("minimum_value"), F.lit(0)).alias("minimum_value"),
        trim_to_null("target_value").isNull().alias("lacks_target"),
    )


def find_incomplete_years(typed: DataFrame) -> DataFrame:
    """Return the (load, person, indicator) keys with missing months.

    `months` is a bitmask of the months present, where bit 0 is January.
    """
    months_mask = F.expr(
        "coalesce(bit_or(shiftleft(1, month(period_start) - 1)), 0) AS months"
    )
    return (
        typed.groupBy(*TARGET_SERIES_KEY)
        .agg(months_mask)
        .where(F.col("months") != ALL_MONTHS_MASK)
        .dropna(subset=list(PERSON_INDICATOR_KEY))
    )


def validate_targets(typed: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add `errors` to the typed target rows. Bounds are swapped for inverted indicators, where lower is better."""
    enriched = join_dimension(
        typed, indicators.select("indicator_code", "is_inverted"), ["indicator_code"]
    )
    checks = {
        "EMPTY_REQUIRED_FIELD": "crm_id IS NULL OR indicator_code IS NULL OR period_start IS NULL OR lacks_target",
        "INCOMPLETE_YEAR": "months IS NOT NULL",
        "INVALID_LOGIC": """stretch_value IS NOT NULL AND minimum_value IS NOT NULL AND NOT IF(is_inverted,
            target_value BETWEEN stretch_value AND minimum_value,
            target_value BETWEEN minimum_value AND stretch_value)""",
    }
    return join_dimension(
        enriched, find_incomplete_years(typed), TARGET_SERIES_KEY
    ).select(
        *typed.drop("lacks_target").columns,
        F.coalesce("is_inverted", F.lit(False)).alias("is_inverted"),
        collect_failed_checks(
            {name: F.expr(condition) for name, condition in checks.items()}
        ).alias("errors"),
    )


def _get_latest_revisions(revisions: DataFrame, *value_columns: str) -> DataFrame:
    """Deduplicate to one row per target, keeping the latest `value_columns` and the earliest `created_at`."""
    merged = revisions.groupBy(*_TARGET_KEY).agg(
        F.max(F.struct("loaded_at", "row_id", *value_columns)).alias("latest"),
        F.min("created_at").alias("created_at"),
    )
    return merged.select(*_TARGET_KEY, "latest.*", "created_at")


def apply_target_loads(
    validated: DataFrame,
    indicators: DataFrame,
    staff: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Upsert the valid rows into `stored`. The latest row per key overwrites earlier values, even with nulls."""
    valid_rows = validated.where("size(errors) = 0").withColumns(
        {"yyyymm": yyyymm("period_start"), "created_at": F.col("loaded_at")}
    )
    targets = filter_and_enrich_goals(
        _get_latest_revisions(valid_rows, *TARGET_VALUE_COLUMNS),
        indicators,
        staff,
        first_day("yyyymm"),
    )
    if stored is not None:
        existing = stored.withColumn(
            "loaded_at", F.coalesce("modified_at", "created_at")
        )
        targets = _get_latest_revisions(
            targets.unionByName(existing, allowMissingColumns=True),
            *TARGET_VALUE_COLUMNS,
            "unit_id",
        )
    modified_at = F.nullif("loaded_at", "created_at").alias("modified_at")
    return targets.select(
        *_TARGET_KEY, *TARGET_VALUE_COLUMNS, "unit_id", "created_at", modified_at
    )


TYPED_TARGETS = Table(
    "typed_targets", type_targets, (GOAL_SHEETS,), key=("row_id",), shared=True
)
TARGET_ROWS = Table(
    "target_rows", validate_targets, (TYPED_TARGETS, INDICATOR_DIM), key=("row_id",)
)
TARGETS = Table(
    "targets", apply_target_loads, (TARGET_ROWS, INDICATOR_DIM, STAFF), key=_TARGET_KEY
)
TARGET_SHEET_JOB = GoalSheet(
    "targets",
    TARGET_ROWS,
    landing=(
        Table("target_landing", errors_as_json, (TARGET_ROWS,)),
        Table("target_error_counts", count_errors, (TARGET_ROWS,)),
    ),
    trusted=Rebuild(TARGETS),
)


def target_sheet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest the target sheet, write its error counts, and return all rows with their errors."""
    return errors_from_json(
        TARGET_SHEET_JOB.land(Store(spark, out_dir), Catalog(spark, data_dir))
    )


def targets_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the unprocessed target loads into the stored target table and return the full table."""
    return TARGET_SHEET_JOB.promote(Store(spark, out_dir), Catalog(spark, data_dir))
