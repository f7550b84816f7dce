"""The indicator catalogue: indicator definitions and their formulas."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.functions.cells import (
    first_matching_keyword,
    typed_code,
    typed_flag,
    trim_to_null,
)
from tidebook.goals.sheets import GoalSheet, collect_failed_checks
from tidebook.operators.latest import last_per_key
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.rebuild import Rebuild
from tidebook.sources.landed import INDICATOR_SHEET
from tidebook.sources.store import Store

# Listed in priority order, for notes or formulas that match more than one keyword.
INDICATOR_TYPES = ("CARD", "GATILHO", "PPI", "KPI")
FORMULA_SOURCE_TABLES = (
    "flow_ledger",
    "survey_fact",
    "account_moves",
    "client_snapshots",
)

_INPUT_COLUMNS = (
    "indicator_name",
    "category",
    "unit",
    "aggregation",
    "formula",
    "is_inverted",
    "is_active",
)
VERSIONED_COLUMNS = (
    "indicator_name",
    "indicator_type",
    "category",
    "unit",
    "aggregation",
    "formula",
    "source_table",
    "is_inverted",
    "is_active",
)


def validate_indicator_rows(sheet: DataFrame) -> DataFrame:
    """Parse the catalogue rows into typed columns and flag a missing code or name in `errors`."""
    typed = sheet.select(
        "row_id",
        typed_code("indicator_code").alias("indicator_code"),
        "loaded_at",
        trim_to_null("indicator_name").alias("indicator_name"),
        first_matching_keyword("notes", INDICATOR_TYPES, default="KPI").alias(
            "indicator_type"
        ),
        *(
            trim_to_null(name).alias(name)
            for name in ("category", "unit", "aggregation", "formula")
        ),
        *(typed_flag(name).alias(name) for name in ("is_inverted", "is_active")),
    )
    errors = collect_failed_checks(
        {
            "EMPTY_CODE": F.isnull("indicator_code"),
            "EMPTY_NAME": F.isnull("indicator_name"),
        }
    )
    return typed.withColumn("errors", errors)


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their errors."""
    return validated.where("size(errors) > 0")


def build_indicator_loads(validated: DataFrame) -> DataFrame:
    """Keep the last valid row per indicator code and load, and classify it as 'new', 'changed' or 'same'."""
    deduplicated = last_per_key(
        validated.where("size(errors) = 0"), ["indicator_code", "loaded_at"], ["row_id"]
    )
    current_values = F.struct(*_INPUT_COLUMNS)
    previous_values = F.lag(current_values).over(
        Window.partitionBy("indicator_code").orderBy("loaded_at")
    )
    change_kind = (
        F.when(previous_values.isNull(), "new")
        .when(previous_values.eqNullSafe(current_values), "same")
        .otherwise("changed")
    )
    return deduplicated.withColumn("change_kind", change_kind).drop("row_id", "errors")


def apply_indicator_defaults(loads: DataFrame) -> DataFrame:
    """Fill in the default category and aggregation, and derive `source_table` from the formula."""
    return loads.withColumns(
        {
            "category": F.coalesce("category", F.lit("OUTROS")),
            "aggregation": F.coalesce(F.upper("aggregation"), F.lit("SUM")),
            "source_table": first_matching_keyword(
                "formula", FORMULA_SOURCE_TABLES, default="custom"
            ),
        }
    )


def merge_indicator_loads(
    loads: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Merge the loads into the `stored` dimension chronologically, incrementing `version` only on a change."""
    audit_columns = {
        "version": F.lit(1),
        "created_at": F.col("loaded_at"),
        "modified_at": F.col("loaded_at"),
    }
    candidates = apply_indicator_defaults(loads).withColumns(audit_columns)
    if stored is not None:
        # A stored row has a null `loaded_at`, so it sorts first. Its `version` counts all of its versions so far.
        candidates = candidates.unionByName(stored, allowMissingColumns=True)
    indicator_window = Window.partitionBy("indicator_code").orderBy("loaded_at")
    versions = (
        candidates.withColumn("values", F.struct(*VERSIONED_COLUMNS))
        .withColumn("previous", F.lag("values").over(indicator_window))
        .where("previous IS DISTINCT FROM values")
    )
    merged = versions.groupBy("indicator_code").agg(
        F.max_by("values", F.struct("loaded_at")).alias("values"),
        F.sum("version").cast("int").alias("version"),
        F.min("created_at").alias("created_at"),
        F.max("modified_at").alias("modified_at"),
    )
    return merged.select(
        "indicator_code", "values.*", "version", "created_at", "modified_at"
    )


INDICATOR_ROWS = Table(
    "indicator_rows", validate_indicator_rows, (INDICATOR_SHEET,), key=("row_id",)
)
INDICATOR_LOADS = Table("indicator_landing", build_indicator_loads, (INDICATOR_ROWS,))
INDICATOR_DIM = Table(
    "indicator_dim",
    merge_indicator_loads,
    (INDICATOR_LOADS,),
    key=("indicator_code",),
    shared=True,
)
INDICATOR_SHEET_JOB = GoalSheet(
    "indicators",
    INDICATOR_ROWS,
    landing=(
        INDICATOR_LOADS,
        Table("indicator_quarantine", rejected_rows, (INDICATOR_ROWS,)),
    ),
    trusted=Rebuild(INDICATOR_DIM),
)


def indicator_sheet_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each catalogue load, flagging new and changed indicators and quarantining invalid rows."""
    return INDICATOR_SHEET_JOB.land(Store(spark, out_dir), Catalog(spark, data_dir))


def indicator_dim_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the unprocessed catalogue loads into the stored indicator dimension."""
    return INDICATOR_SHEET_JOB.promote(Store(spark, out_dir), Catalog(spark, data_dir))
