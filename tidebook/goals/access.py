"""Row-level security for targets and weights, and a masked export of the assignments.

The views resolve the session user at query time and look that user up in the stored managers table.
They only restrict access through SQL; the underlying files need their own permissions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.goals.assignments import ASSIGNMENT_HISTORY, ASSIGNMENT_ROWS
from tidebook.goals.targets import TARGETS
from tidebook.operators.joins import join_dimension
from tidebook.plans.inputs import load
from tidebook.sources.csv_export import export_csv
from tidebook.sources.landed import ORG_UNITS, PEOPLE
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

GOAL_MANAGERS = "goal_managers"
SECURED_GOAL_TABLES = (TARGETS.name, ASSIGNMENT_HISTORY.name)


def mask_assignments(validated: DataFrame) -> DataFrame:
    """Return the valid assignments with `crm_id` replaced by a code that cannot be traced back to the person."""
    masked_code = F.format_string("AAI%03d", F.pmod("row_id", 999))
    return validated.where("size(errors) = 0").select(
        "row_id",
        masked_code.alias("masked_code"),
        "indicator_code",
        "weight",
        "valid_from",
        "valid_to",
    )


def get_top_managers(units: DataFrame) -> DataFrame:
    """Return the `crm_id` of the leaders of root units and their direct child units."""
    root_units = units.where("parent_id IS NULL")
    child_units = join_dimension(
        units, root_units.selectExpr("unit_id AS parent_id"), ["parent_id"], "left_semi"
    )
    return root_units.unionByName(child_units).selectExpr("leader_crm_id AS crm_id")


def filter_visible_targets(
    targets: DataFrame, viewer_crm_id: str, is_manager: bool = False
) -> DataFrame:
    """Return the targets a viewer can access: all rows for a manager, otherwise only their own."""
    return targets if is_manager else targets.where(F.col("crm_id") == viewer_crm_id)


def filter_for_session_user(goals: DataFrame, managers: DataFrame | None) -> DataFrame:
    """Return the session user's rows, or all rows if that user matches a `crm_id` in `managers`."""
    is_session_user = F.col("crm_id") == F.session_user()
    return goals.where(
        is_session_user
        if managers is None
        else is_session_user | managers.where(is_session_user).exists()
    )


def register_secured_goal_views(store: Store) -> None:
    """Register the stored targets and weights as temp views with row-level security.

    No user has manager access until the managers table has been written.
    """
    for table_name in SECURED_GOAL_TABLES:
        if table_name in store:
            filter_for_session_user(
                store.read(table_name), store.find(GOAL_MANAGERS)
            ).createOrReplaceTempView(table_name)


def audit_target_access(
    targets: DataFrame, viewers: DataFrame, managers: DataFrame
) -> DataFrame:
    """Count the rows and people that `filter_visible_targets` exposes to each viewer.

    Uses aggregated counts to avoid a cross join of viewers and target rows.
    """
    row_counts = checkpoint(
        targets.groupBy("crm_id").agg(F.count("*").alias("own_rows"))
    )
    total_rows = row_counts.agg(zero_if_null(F.sum("own_rows"))).scalar()
    total_people = row_counts.agg(F.count("*")).scalar()
    manager_flags = (
        managers.select("crm_id").distinct().withColumn("is_manager", F.lit(True))
    )
    is_manager = F.isnotnull("is_manager")
    return (
        viewers.join(row_counts, "crm_id", "left")
        .join(manager_flags, "crm_id", "left")
        .select(
            "crm_id",
            is_manager.alias("is_manager"),
            F.when(is_manager, total_rows)
            .otherwise(zero_if_null("own_rows"))
            .alias("visible_rows"),
            F.when(is_manager, total_people)
            .otherwise(F.isnotnull("own_rows").cast("bigint"))
            .alias("visible_people"),
        )
    )


def masked_assignments_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the assignments as CSV for non-production use, with person identifiers masked."""
    masked = mask_assignments(*load(spark, data_dir, out_dir, ASSIGNMENT_ROWS))
    return export_csv(Store(spark, out_dir), "masked_assignments", masked)


def target_row_access(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    managers: DataFrame | None = None,
) -> DataFrame:
    """Write the managers table used by the secured goal views and return each person's target access counts.

    `managers` defaults to the leaders of the top two levels of the org hierarchy.
    """
    targets, people, units = load(spark, data_dir, out_dir, TARGETS, PEOPLE, ORG_UNITS)
    manager_ids = (
        (get_top_managers(units) if managers is None else managers)
        .select("crm_id")
        .dropna()
        .distinct()
    )
    with Store(spark, out_dir).publishing() as txn:
        stored_managers = txn.replace(GOAL_MANAGERS, manager_ids)
    return audit_target_access(targets, people, stored_managers)
