"""The audit trail of the goal tables: every version of each indicator, weight and target, and who loaded it.

The log is append-only. A version is valid until the next one starts, so `valid_to` is derived at read time.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidebook.goals.assignments import (
    ASSIGNMENT_ROWS,
    PERSON_INDICATOR_KEY,
    filter_and_enrich_goals,
    explode_assignment_quarters,
)
from tidebook.goals.indicators import (
    INDICATOR_DIM,
    INDICATOR_LOADS,
    VERSIONED_COLUMNS,
    apply_indicator_defaults,
)
from tidebook.goals.targets import TARGET_ROWS, TARGET_VALUE_COLUMNS
from tidebook.operators.latest import last_per_key
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog, Table
from tidebook.silver.staff import STAFF
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store

GOAL_CHANGES = "goal_changes"
CHANGE_KEY = ("table_name", *PERSON_INDICATOR_KEY, "period")

_WATERMARK_KEY = f"{GOAL_CHANGES}.logged_up_to"


def _project_tracked_columns(
    table_name: str,
    df: DataFrame,
    crm_id: Column,
    period: Column,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Project a goal table to the common schema: tracked column names in `names`, string values in `texts`."""
    column_names = sorted(tracked_columns)
    string_values = F.array(*(F.col(name).cast("string") for name in column_names))
    projected = df.select(
        F.lit(table_name),
        crm_id,
        "indicator_code",
        period,
        "loaded_at",
        F.lit(column_names),
        string_values,
    )
    return projected.toDF(*CHANGE_KEY, "valid_from", "names", "texts")


def accepted_values(
    indicator_loads: DataFrame,
    assignments: DataFrame,
    targets: DataFrame,
    indicators: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Return the tracked values per key and load, limited to rows that the trusted tables accept."""
    valid_targets = targets.where("size(errors) = 0").select(
        *PERSON_INDICATOR_KEY,
        "period_start",
        "loaded_at",
        "row_id",
        *TARGET_VALUE_COLUMNS,
    )
    revisions = last_per_key(
        valid_targets, [*PERSON_INDICATOR_KEY, "period_start", "loaded_at"], ["row_id"]
    )
    monthly_targets = filter_and_enrich_goals(
        revisions, indicators, staff, F.col("period_start")
    )
    crm_id, wildcard = F.col("crm_id"), F.lit("*")
    projections = (
        _project_tracked_columns(
            "indicators",
            apply_indicator_defaults(indicator_loads),
            wildcard,
            wildcard,
            VERSIONED_COLUMNS,
        ),
        _project_tracked_columns(
            "assignments",
            explode_assignment_quarters(assignments, indicators, staff),
            crm_id,
            F.col("quarter"),
            ["weight"],
        ),
        _project_tracked_columns(
            "targets",
            monthly_targets,
            crm_id,
            F.col("period_start").cast("string").substr(1, 7),
            TARGET_VALUE_COLUMNS,
        ),
    )
    return union_all(projections)


def find_changes(
    accepted: DataFrame, existing_log: DataFrame | None = None
) -> DataFrame:
    """Return the new versions to append to `existing_log`. Expects at most one row per key and load."""
    snapshots = accepted.withColumn("known_versions", F.lit(None).cast("int"))
    if existing_log is not None:
        latest_versions = last_per_key(
            existing_log.select(*accepted.columns, "version"), CHANGE_KEY, ["version"]
        )
        snapshots = snapshots.union(latest_versions)
    key_window = Window.partitionBy(*CHANGE_KEY).orderBy("valid_from")
    versions = (
        snapshots.withColumn("previous", F.lag("texts").over(key_window))
        .where("previous IS DISTINCT FROM texts")
        .withColumn(
            "version",
            F.sum(F.coalesce("known_versions", F.lit(1))).over(key_window).cast("int"),
        )
        .where("known_versions IS NULL")
    )
    is_insert = F.isnull("previous")

    def filter_changed(array_col: str) -> Column:
        return F.filter(
            array_col,
            lambda _, i: is_insert
            | ~F.get("previous", i).eqNullSafe(F.get("texts", i)),
        )

    return versions.select(
        *accepted.columns,
        "version",
        F.when(is_insert, "I").otherwise("U").alias("operation"),
        filter_changed("names").alias("changed_columns"),
        F.coalesce(filter_changed("previous"), F.array()).alias("old_values"),
        filter_changed("texts").alias("new_values"),
        F.session_user().alias("changed_by"),
    )


def log_changes(store: Store, accepted: DataFrame) -> None:
    """Atomically append the changes from loads newer than each table's watermark and advance the watermarks."""
    watermarks = store.note(_WATERMARK_KEY, {})
    for table_name, watermark in watermarks.items():
        is_after_watermark = F.col("valid_from") > F.lit(watermark).cast(
            "timestamp_ntz"
        )
        accepted = accepted.where(
            (F.col("table_name") != table_name) | is_after_watermark
        )
    pending = checkpoint_as_parquet(accepted, "goal-values")
    new_watermarks = dict(
        pending.groupBy("table_name").agg(F.max("valid_from").cast("string")).collect()
    )
    if new_watermarks or GOAL_CHANGES not in store:
        with store.publishing() as txn:
            txn.append(
                GOAL_CHANGES,
                find_changes(pending, store.find(GOAL_CHANGES, new_watermarks)),
                F.col("table_name"),
            )
            txn.note(_WATERMARK_KEY, watermarks | new_watermarks)


def get_goals_as_of(store: Store, as_of: datetime) -> DataFrame:
    """Return each key's version at `as_of`, with `followed` mapping tracked column names to string values."""
    history = store.read(GOAL_CHANGES).where(
        F.col("valid_from") <= F.lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    output_columns = (*CHANGE_KEY, "version", "valid_from", "changed_by")
    latest_versions = last_per_key(
        history.select(*output_columns, "names", "texts"), CHANGE_KEY, ["version"]
    )
    return latest_versions.select(
        *output_columns, F.map_from_arrays("names", "texts").alias("followed")
    )


GOAL_VALUES = Table(
    "goal_values",
    accepted_values,
    (INDICATOR_LOADS, ASSIGNMENT_ROWS, TARGET_ROWS, INDICATOR_DIM, STAFF),
)


def goal_change_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Log changes from new sheet loads and return every version with its old and new values and validity period."""
    store = Store(spark, out_dir)
    log_changes(store, Catalog(spark, data_dir)[GOAL_VALUES])
    valid_to = (
        F.lead("valid_from")
        .over(Window.partitionBy(*CHANGE_KEY).orderBy("version"))
        .alias("valid_to")
    )
    return store.read(GOAL_CHANGES).select(
        *CHANGE_KEY,
        "version",
        "operation",
        "valid_from",
        valid_to,
        "changed_columns",
        "old_values",
        "new_values",
        "changed_by",
    )
