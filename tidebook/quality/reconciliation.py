"""Reconciliation checks between warehouse layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null, safe_percent, sum_or_zero
from tidebook.functions.periods import month_of, yyyymm
from tidebook.goals.assignments import (
    ASSIGNMENT_HISTORY,
    ASSIGNMENT_ROWS,
    PERSON_INDICATOR_KEY,
)
from tidebook.goals.targets import TARGETS, TYPED_TARGETS
from tidebook.gold.net_flow import (
    CLIENT_FLOWS,
    CLIENT_MONTHS,
    NET_FLOW_BY_ADVISER,
    NET_FLOW_BY_CLIENT,
    add_month_end_metrics,
)
from tidebook.gold.performance import REPORT_START, wealthy_months
from tidebook.operators.constraints import assert_no_violations
from tidebook.plans.inputs import load, open_catalog
from tidebook.silver.calendar import CALENDAR
from tidebook.silver.clients import CLIENT_DIM
from tidebook.silver.flows import GROSS_INFLOWS, REDEMPTIONS
from tidebook.silver.returns import RETURNS
from tidebook.silver.wealth import WEALTH_FACT
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

UNSYNCED_GOALS = "unsynced_goals"

_IS_NET_FLOW_CONSISTENT = "net_flow = inflow + redeemed"
_ARE_CLIENT_COUNTS_CONSISTENT = "clients_only_in + clients_both = clients_in AND clients_only_out + clients_both = clients_out"


def mark_synced(
    sheet_name: str, landed_df: DataFrame, trusted_df: DataFrame
) -> DataFrame:
    """Return each (person, indicator) pair in a sheet, with `is_synced` set if it exists in the trusted table."""
    pairs_df = (
        landed_df.selectExpr(*PERSON_INDICATOR_KEY, "false AS is_trusted")
        .union(trusted_df.selectExpr(*PERSON_INDICATOR_KEY, "true"))
        .dropna()
    )
    flagged_df = pairs_df.groupBy(*PERSON_INDICATOR_KEY).agg(
        F.expr("any(is_trusted) AS is_synced"),
        F.expr("any(NOT is_trusted) AS is_landed"),
    )
    return flagged_df.where("is_landed").select(
        F.lit(sheet_name).alias("sheet"), *PERSON_INDICATOR_KEY, "is_synced"
    )


def compute_sync_rate(pairs_df: DataFrame) -> DataFrame:
    """Compute the percentage of landed people that reached the trusted table, per sheet and indicator."""
    landed_count = F.count("*")
    synced_count = F.count_if("is_synced")
    return pairs_df.groupBy("sheet", "indicator_code").agg(
        landed_count.alias("landed_people"),
        synced_count.alias("synced_people"),
        (landed_count - synced_count).alias("missing_people"),
        safe_percent(synced_count, landed_count).alias("sync_pct"),
    )


def reconcile_flows(
    calendar_df: DataFrame,
    facts_df: DataFrame,
    by_adviser_df: DataFrame,
    by_client_df: DataFrame,
) -> DataFrame:
    """Report row counts and reconcile net flow per calendar month across the facts and both reporting tables.

    `broken_rows` counts the reporting rows whose amounts or client counts are internally inconsistent.
    """
    sources = {
        "fact": facts_df.selectExpr(
            "flow_date AS day", "total_amount AS net", "true AS adds_up"
        ),
        "adviser": by_adviser_df.selectExpr(
            "as_of AS day",
            "net_flow AS net",
            f"{_IS_NET_FLOW_CONSISTENT} AND {_ARE_CLIENT_COUNTS_CONSISTENT} AS adds_up",
        ),
        "client": by_client_df.selectExpr(
            "as_of AS day", "net_flow AS net", f"{_IS_NET_FLOW_CONSISTENT} AS adds_up"
        ),
    }
    monthly_df = calendar_df.select("yyyymm").distinct()
    for source, df in sources.items():
        totals_df = df.groupBy(yyyymm("day").alias("yyyymm")).agg(
            F.count("*").alias(f"{source}_rows"),
            sum_or_zero("net").alias(f"{source}_net"),
            F.expr(f"count_if(adds_up IS NOT TRUE) AS {source}_broken"),
        )
        monthly_df = monthly_df.join(totals_df, "yyyymm", "left")
    filled_df = monthly_df.withColumns(
        {name: zero_if_null(name) for name in monthly_df.drop("yyyymm").columns}
    )
    return filled_df.selectExpr(
        "yyyymm",
        *(f"{source}_{metric}" for metric in ("rows", "net") for source in sources),
        """CASE WHEN fact_rows = 0 THEN 'no_data'
                WHEN fact_net = adviser_net AND fact_net = client_net THEN 'ok' ELSE 'mismatch' END AS status""",
        "adviser_broken + client_broken AS broken_rows",
    )


def count_funnel(
    returns_df: DataFrame, wealth_df: DataFrame, clients_df: DataFrame
) -> DataFrame:
    """Count clients at each funnel stage: has a reportable return, was also wealthy that month, is also an individual."""
    reportable_df = returns_df.where(F.col("yyyymm") >= month_of(REPORT_START))
    per_client_df = (
        reportable_df.join(
            wealthy_months(wealth_df).withColumn("is_wealthy", F.lit(True)),
            ["client_id", "yyyymm"],
            "left",
        )
        .groupBy("client_id")
        .agg(F.bool_or("is_wealthy").alias("is_wealthy"))
    )
    stage_counts_df = per_client_df.join(clients_df, "client_id", "left").selectExpr(
        "count(*) AS all",
        "count_if(is_wealthy) AS wealthy",
        "count_if(is_wealthy AND cpf IS NOT NULL) AS personal",
    )
    return stage_counts_df.unpivot([], stage_counts_df.columns, "stage", "clients")


def goal_layer_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the sync rate from the goal sheets to the trusted tables, and store the unsynced pairs for follow-up."""
    store = Store(spark, out_dir)
    catalog = open_catalog(spark, data_dir, out_dir)
    assignments_df = mark_synced(
        "assignments", catalog[ASSIGNMENT_ROWS], catalog[ASSIGNMENT_HISTORY]
    )
    pairs_df = checkpoint(
        assignments_df.union(
            mark_synced("targets", catalog[TYPED_TARGETS], catalog[TARGETS])
        )
    )
    with store.publishing() as draft:
        draft.replace(UNSYNCED_GOALS, pairs_df.where("NOT is_synced").drop("is_synced"))
    return compute_sync_rate(pairs_df)


def flow_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile net flow month by month between the facts and both reporting tables.

    Raises `ConstraintViolationError` if a reporting row is internally inconsistent.
    """
    catalog = open_catalog(spark, data_dir, out_dir)
    reporting_tables = (NET_FLOW_BY_ADVISER, NET_FLOW_BY_CLIENT)
    if out_dir is None:
        # Nothing is persisted, so derive both reporting tables from one shared aggregate of the facts.
        catalog = catalog.with_rows(
            CLIENT_FLOWS, add_month_end_metrics(catalog.share(CLIENT_MONTHS))
        )
    inflows_df, redemptions_df, by_adviser_df, by_client_df = catalog.get_all(
        GROSS_INFLOWS, REDEMPTIONS, *reporting_tables
    )
    monthly_df = checkpoint(
        reconcile_flows(
            catalog[CALENDAR],
            inflows_df.unionByName(redemptions_df),
            by_adviser_df,
            by_client_df,
        )
    )
    assert_no_violations(
        monthly_df.where("broken_rows > 0"), "net flow rows do not add up"
    )
    return monthly_df.drop("broken_rows")


def return_coverage_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the clients remaining after each filter of the return report."""
    return count_funnel(
        *load(spark, data_dir, out_dir, RETURNS, WEALTH_FACT, CLIENT_DIM)
    )
