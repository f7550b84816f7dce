"""Quarterly assignments of weighted indicators to people."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.cells import as_iso_date, as_number, typed_code, trim_to_null
from tidebook.functions.measures import zero_if_null, row_md5
from tidebook.functions.periods import quarter_label
from tidebook.goals.indicators import INDICATOR_DIM, INDICATOR_TYPES
from tidebook.goals.sheets import (
    GoalSheet,
    count_errors,
    collect_failed_checks,
    errors_as_json,
    errors_from_json,
)
from tidebook.operators.constraints import repeated_keys
from tidebook.operators.joins import join_dimension
from tidebook.operators.latest import last_per_key
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.rebuild import Rebuild
from tidebook.silver.staff import STAFF, membership_as_of
from tidebook.sources.landed import GOAL_SHEETS
from tidebook.sources.store import Store

# Fallback unit for the goals of people with no unit membership.
DEFAULT_UNIT_ID = 1
ASSIGNMENT_TYPES = (*INDICATOR_TYPES, "METRICA")
PERSON_INDICATOR_KEY = ("crm_id", "indicator_code")


def normalize_key_columns() -> list[Column]:
    """Return the normalized `crm_id` and `indicator_code` columns of a goal sheet."""
    return [
        F.upper(trim_to_null("crm_id")).alias("crm_id"),
        typed_code("indicator_code").alias("indicator_code"),
    ]


def filter_and_enrich_goals(
    goals: DataFrame, indicators: DataFrame, staff: DataFrame, as_of_date: Column
) -> DataFrame:
    """Filter goals to known staff and active indicators, and add each person's `unit_id` on `as_of_date`."""
    active_indicators = indicators.where("is_active").select("indicator_code")
    staff_goals = join_dimension(
        goals, active_indicators, ["indicator_code"], "left_semi"
    ).join(staff.select("crm_id", "career"), "crm_id")
    return staff_goals.withColumn(
        "unit_id",
        F.coalesce(membership_as_of(as_of_date).unit_id, F.lit(DEFAULT_UNIT_ID)),
    ).drop("career")


def validate_assignments(goal_sheets: DataFrame, indicators: DataFrame) -> DataFrame:
    """Normalize the assignment rows and add an `errors` column. Non-CARD indicators get a weight of 0."""
    is_card = F.col("indicator_type") == "CARD"
    assignments = (
        goal_sheets.where("sheet = 'assignments'")
        .withColumn("indicator_type", F.upper(trim_to_null("indicator_type")))
        .select(
            "row_id",
            "loaded_at",
            *normalize_key_columns(),
            "indicator_type",
            zero_if_null(F.when(is_card, as_number("weight", "decimal(18,2)"))).alias(
                "weight"
            ),
            as_iso_date("valid_from").alias("valid_from"),
            as_iso_date("valid_to").alias("valid_to"),
        )
    )
    weight_group_key = ["loaded_at", "crm_id", "valid_from"]
    unbalanced_groups = (
        assignments.where(is_card & F.isnull("valid_to"))
        .groupBy(weight_group_key)
        .agg(F.expr("abs(sum(weight) - 100) > 0.01 AS is_unbalanced"))
        .where("is_unbalanced")
    )
    known_codes = indicators.selectExpr("indicator_code", "true AS is_known")
    checks = {
        "EMPTY_REQUIRED_FIELD": F.expr(
            "crm_id IS NULL OR indicator_code IS NULL OR indicator_type IS NULL"
        ),
        "INVALID_CARD_WEIGHT": is_card & F.expr("weight <= 0 OR weight > 100"),
        "INVALID_INDICATOR_CODE": F.expr(
            "indicator_code IS NOT NULL AND is_known IS NULL"
        ),
        "INVALID_INDICATOR_TYPE": ~F.col("indicator_type").isin(*ASSIGNMENT_TYPES),
        "INVALID_WEIGHT_SUM": is_card & F.col("is_unbalanced"),
    }
    return join_dimension(
        join_dimension(assignments, known_codes, ["indicator_code"]),
        unbalanced_groups,
        weight_group_key,
    ).select(
        *assignments.columns,
        collect_failed_checks(checks).alias("errors"),
        row_md5(*PERSON_INDICATOR_KEY, "valid_from").alias("row_hash"),
    )


def explode_assignment_quarters(
    validated: DataFrame, indicators: DataFrame, staff: DataFrame
) -> DataFrame:
    """Build each load's new history rows: one per quarter an assignment overlaps in its first calendar year."""
    quarters = (
        validated.where("size(errors) = 0 AND valid_from IS NOT NULL")
        .selectExpr("*", "explode(sequence(quarter(valid_from), 4)) AS quarter_no")
        .selectExpr(
            "*", "make_date(year(valid_from), 3 * quarter_no - 2, 1) AS first_day"
        )
        .where("valid_to IS NULL OR first_day <= valid_to")
        .select(*PERSON_INDICATOR_KEY, "first_day", "loaded_at", "row_id", "weight")
    )
    deduplicated = last_per_key(
        quarters, [*PERSON_INDICATOR_KEY, "first_day", "loaded_at"], ["row_id"]
    )
    return filter_and_enrich_goals(
        deduplicated, indicators, staff, F.col("first_day")
    ).select(
        *PERSON_INDICATOR_KEY,
        quarter_label("first_day").alias("quarter"),
        "loaded_at",
        "weight",
        "unit_id",
        F.col("first_day").alias("valid_from"),
        F.last_day(F.add_months("first_day", 2)).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def apply_assignment_loads(
    validated: DataFrame,
    indicators: DataFrame,
    staff: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Apply the loads to `stored` in chronological order and return the SCD Type 2 history.

    A load expires the current rows of every (person, indicator) key it contains, even in an invalid row, and
    then inserts its own. Each row is therefore expired by the next load with its key, so a single join suffices.
    """
    new_rows = explode_assignment_quarters(validated, indicators, staff)
    history = new_rows.withColumn("since", F.struct("loaded_at"))
    if stored is not None:
        # Stored rows predate every incoming load, which is represented by a null `loaded_at`.
        null_load_key = F.struct(F.lit(None).cast("timestamp_ntz").alias("loaded_at"))
        history = history.unionByName(
            stored.withColumn("since", F.when(F.col("is_current"), null_load_key))
        )
    previous_load = F.lag("loaded_at").over(
        Window.partitionBy(*PERSON_INDICATOR_KEY).orderBy("loaded_at")
    )
    expirations = (
        validated.select(*PERSON_INDICATOR_KEY, "loaded_at")
        .distinct()
        .select(
            *PERSON_INDICATOR_KEY,
            F.struct(previous_load.alias("loaded_at")).alias("since"),
            F.date_sub(F.to_date("loaded_at"), 1).alias("closed_on"),
        )
    )
    return (
        history.join(expirations, [*PERSON_INDICATOR_KEY, "since"], "left")
        .withColumn("valid_to", F.coalesce("closed_on", "valid_to"))
        .withColumn("is_current", F.col("is_current") & F.isnull("closed_on"))
        .select(new_rows.columns)
    )


def build_standing_assignments(history: DataFrame) -> DataFrame:
    """Return the latest loaded weight for each person, indicator and quarter, regardless of `is_current`."""
    weights = history.select(*PERSON_INDICATOR_KEY, "quarter", "loaded_at", "weight")
    return last_per_key(
        weights, [*PERSON_INDICATOR_KEY, "quarter"], ["loaded_at"]
    ).drop("loaded_at")


def find_repeated_current_rows(history: DataFrame) -> DataFrame:
    """Return the (person, indicator, quarter) keys that have more than one current row."""
    return repeated_keys(
        history.where("is_current"), [*PERSON_INDICATOR_KEY, "quarter"]
    )


ASSIGNMENT_ROWS = Table(
    "assignment_rows",
    validate_assignments,
    (GOAL_SHEETS, INDICATOR_DIM),
    key=("row_id",),
)
ASSIGNMENT_HISTORY = Table(
    "assignment_history",
    apply_assignment_loads,
    (ASSIGNMENT_ROWS, INDICATOR_DIM, STAFF),
    key=(*PERSON_INDICATOR_KEY, "quarter", "loaded_at"),
)
CURRENT_ASSIGNMENTS = Table(
    "standing_assignments",
    build_standing_assignments,
    (ASSIGNMENT_HISTORY,),
    key=(*PERSON_INDICATOR_KEY, "quarter"),
    shared=True,
)
ASSIGNMENT_SHEET_JOB = GoalSheet(
    "assignments",
    ASSIGNMENT_ROWS,
    landing=(
        Table("assignment_landing", errors_as_json, (ASSIGNMENT_ROWS,)),
        Table("assignment_error_counts", count_errors, (ASSIGNMENT_ROWS,)),
    ),
    trusted=Rebuild(
        ASSIGNMENT_HISTORY,
        checks=(
            Table(
                "repeated_current_assignments",
                find_repeated_current_rows,
                (ASSIGNMENT_HISTORY,),
            ),
        ),
    ),
)


def assignment_sheet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate and ingest the assignment sheet, write its error counts, and return all rows with their errors."""
    return errors_from_json(
        ASSIGNMENT_SHEET_JOB.land(Store(spark, out_dir), Catalog(spark, data_dir))
    )


def assignments_scd2(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the unprocessed assignment loads to the stored SCD Type 2 history and return the full history."""
    return ASSIGNMENT_SHEET_JOB.promote(Store(spark, out_dir), Catalog(spark, data_dir))
