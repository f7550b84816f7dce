"""Scorecard SQL views with row-level security based on the session user.

Access rules are computed once and stored as a table. The views filter that table on `session_user()` at query time,
and the audit aggregates the same table, so the two stay consistent. The views only restrict access through SQL; the
store's underlying files need their own permissions.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import sum_or_zero
from tidebook.operators.hierarchy import climb
from tidebook.operators.joins import join_dimension
from tidebook.operators.stacking import union_all
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import load
from tidebook.scorecard import views
from tidebook.scorecard.card import SCORECARD, scorecard
from tidebook.silver.staff import STAFF, current_membership
from tidebook.sources.landed import ORG_UNITS
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Store

VIEWERS, VIEW_ACCESS = "viewers", "view_access"
# Ordered from least to most privileged.
ADVISER, MANAGER, EXECUTIVE = ROLES = ("adviser", "manager", "executive")
# Maps each view name to a builder that takes the scorecard and staff DataFrames.
VIEWS = {
    "scorecard_pivot": lambda card, _: views.pivot_cards(card),
    "scorecard_score": lambda card, _: views.classify_scores(card),
    "scorecard_ranking": views.rank_people,
    "scorecard_dashboard": views.build_dashboard,
    "scorecard_timeseries": lambda card, _: views.build_timeseries(card),
}
ADVISER_VIEWS = ("scorecard_ranking", "scorecard_dashboard")


def derive_viewer_roles(staff: DataFrame, units: DataFrame) -> DataFrame:
    """Return (crm_id, viewer_role): adviser for all staff, plus manager for unit leaders (executive for root units)."""
    leaders = units.select(
        "leader_crm_id", F.when(F.isnull("parent_id"), EXECUTIVE).otherwise(MANAGER)
    )
    return staff.select("crm_id", F.lit(ADVISER).alias("viewer_role")).union(leaders)


def build_access_rules(viewers: DataFrame, units: DataFrame) -> DataFrame:
    """Return one (viewer, view_name, crm_id) row per access grant. A null crm_id grants access to all rows.

    A manager's team is every current member of a unit they lead or of its descendants, so the rules have one row per
    person and hierarchy level.
    """
    ancestors = climb(units, "unit_id", "parent_id").select(
        "unit_id", F.explode("chain").alias("led_id")
    )
    leaders = join_dimension(
        ancestors,
        units.selectExpr("unit_id AS led_id", "leader_crm_id AS viewer"),
        ["led_id"],
        "inner",
    )
    memberships = viewers.select(
        "crm_id", current_membership().unit_id.alias("unit_id")
    )
    teams = join_dimension(
        memberships, leaders.drop("led_id"), ["unit_id"], "inner"
    ).select("crm_id", "viewer")

    role = F.col("viewer_role")
    roles = viewers.select(F.col("crm_id").alias("viewer"), "viewer_role").dropna()
    base_grants = roles.withColumn("crm_id", F.when(role != EXECUTIVE, F.col("viewer")))
    grants = base_grants.unionByName(
        join_dimension(teams, roles.where(role == MANAGER), ["viewer"], "inner")
    ).distinct()
    allowed_views = F.when(role == ADVISER, F.lit(list(ADVISER_VIEWS))).otherwise(
        F.lit(list(VIEWS))
    )
    return grants.select(
        "viewer", F.explode(allowed_views).alias("view_name"), "crm_id"
    )


def publish_access_rules(
    store: Store, staff: DataFrame, units: DataFrame, roles: DataFrame | None = None
) -> None:
    """Store access rules based on each person's highest role. Users with no role or not in `staff` get no access."""
    role_order = F.lit(list(ROLES))
    roles = derive_viewer_roles(staff, units) if roles is None else roles
    valid_roles = roles.where(F.col("viewer_role").isin(*ROLES))
    highest_roles = valid_roles.groupBy("crm_id").agg(
        F.max_by(
            "viewer_role", F.array_position(role_order, F.col("viewer_role"))
        ).alias("viewer_role")
    )
    with store.publishing() as draft:
        viewers = draft.replace(VIEWERS, staff.join(highest_roles, "crm_id", "left"))
        draft.replace(
            VIEW_ACCESS,
            build_access_rules(viewers, units).sortWithinPartitions("viewer"),
        )


def _build_unfiltered_views(store: Store, card_table: str) -> dict[str, DataFrame]:
    tasks = (
        partial(builder, store.read(card_table), store.read(VIEWERS))
        for builder in VIEWS.values()
    )
    return dict(zip(VIEWS, run_concurrently(store.spark, *tasks)))


def _register_filtered_views(
    store: Store, unfiltered_views: dict[str, DataFrame]
) -> None:
    for name, df in unfiltered_views.items():
        grants = store.read(VIEW_ACCESS).where(
            (F.col("viewer") == F.session_user()) & (F.col("view_name") == name)
        )
        has_full_access = grants.where("crm_id IS NULL").exists()
        df.where(has_full_access).unionByName(
            df.join(grants, "crm_id", "left_semi")
        ).createOrReplaceTempView(name)


def register_secured_views(store: Store, card_table: str = SCORECARD.name) -> None:
    """Register the five secured temp views of a stored scorecard. Rows are filtered last, so ranks remain global."""
    _register_filtered_views(store, _build_unfiltered_views(store, card_table))


def audit_access(
    unfiltered_views: dict[str, DataFrame], viewers: DataFrame, access_rules: DataFrame
) -> DataFrame:
    """Summarise each viewer's access to each view, pre-aggregating per person to avoid a viewer-by-row join."""
    view_rows = union_all(
        view.select(
            F.lit(name).alias("view_name"),
            "crm_id",
            (
                F.col("rank_indicator")
                if "rank_indicator" in view.columns
                else F.lit(0)
            ).alias("rank"),
        )
        for name, view in unfiltered_views.items()
    )
    metrics = {
        "visible_rows": F.count("*"),
        "visible_people": F.lit(1),
        "rank_sum": F.sum("rank"),
    }
    sums = [sum_or_zero(name, "bigint").alias(name) for name in metrics]
    by_person = view_rows.groupBy("view_name", "crm_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    by_person = checkpoint_as_parquet(by_person, "view-counts")
    # Safe to broadcast: one row per view.
    view_totals = F.broadcast(by_person.groupBy("view_name").agg(*sums))
    visible_counts = access_rules.join(by_person, ["view_name", "crm_id"]).unionByName(
        access_rules.where("crm_id IS NULL").join(view_totals, "view_name")
    )
    by_viewer = visible_counts.groupBy(
        F.col("viewer").alias("crm_id"), "view_name"
    ).agg(*sums)
    all_pairs = viewers.select(
        "crm_id",
        F.explode(F.lit(list(unfiltered_views))).alias("view_name"),
        "viewer_role",
    )
    return all_pairs.join(by_viewer, ["crm_id", "view_name"], "left").fillna(
        0, list(metrics)
    )


def secured_scorecard_views(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    roles: DataFrame | None = None,
) -> DataFrame:
    """Publish the access rules, register the secured views, and return the access audit per person and view."""
    store = Store(spark, out_dir)
    if SCORECARD.name not in store:
        scorecard(spark, data_dir, store.root)
        store = Store(spark, store.root)
    publish_access_rules(
        store, *load(spark, data_dir, out_dir, STAFF, ORG_UNITS), roles
    )
    unfiltered_views = _build_unfiltered_views(store, SCORECARD.name)
    _register_filtered_views(store, unfiltered_views)
    return audit_access(unfiltered_views, store.read(VIEWERS), store.read(VIEW_ACCESS))
