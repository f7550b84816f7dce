"""Client-level tables bucketed by client ID, and the jobs that join them without a shuffle."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tidebook.functions.measures import sum_or_zero
from tidebook.functions.periods import yyyymm
from tidebook.gold.client_360 import AMOUNT_COLUMNS, CLIENT_360, build_client_360
from tidebook.gold.net_flow import NET_FLOW_BY_CLIENT
from tidebook.gold.wealth import WEALTH_BY_CLIENT
from tidebook.operators.joins import get_shuffle_partitions
from tidebook.operators.latest import last_per_key
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import catalog_from_store
from tidebook.silver.benchmark import BENCHMARK
from tidebook.silver.clients import CLIENT_DIM
from tidebook.silver.returns import RETURNS
from tidebook.silver.surveys import SURVEY_FACT
from tidebook.silver.wealth import PROFILE_HISTORY
from tidebook.sources.buckets import (
    PART_COLUMN,
    BucketedCopy,
    create_bucket_join_session,
)
from tidebook.sources.store import Store


def _make_bucketed_projection(
    source: Table, *columns: str, monthly: bool = True
) -> BucketedCopy:
    return BucketedCopy(
        source,
        "client_id",
        lambda df: df.select("client_id", *columns, PART_COLUMN),
        monthly,
    )


def _aggregate_monthly_flows(flows: DataFrame) -> DataFrame:
    """Sum flows per client and month across all advisers."""
    grouped = flows.groupBy(
        "client_id", yyyymm("as_of").alias("yyyymm"), "as_of", PART_COLUMN
    )
    return grouped.agg(*(sum_or_zero(name).alias(name) for name in AMOUNT_COLUMNS))


def _get_latest_daily_answers(surveys: DataFrame) -> DataFrame:
    """Return the latest scored answer per client and day."""
    scored_df = surveys.select(
        "client_id",
        "answered_on",
        "survey_id",
        "adviser_score",
        "adviser_class",
        PART_COLUMN,
    ).dropna()
    return last_per_key(
        scored_df, ["client_id", "answered_on", PART_COLUMN], ["survey_id"]
    )


CLIENT_MART = {
    "wealth": _make_bucketed_projection(
        WEALTH_BY_CLIENT,
        "snap_date",
        "adviser_code",
        "unit_name",
        "net_wealth",
        "potential",
    ),
    "profiles": _make_bucketed_projection(
        PROFILE_HISTORY, "snap_date", "status", "months_as_client"
    ),
    "client_flows": BucketedCopy(
        NET_FLOW_BY_CLIENT, "client_id", _aggregate_monthly_flows
    ),
    "returns": _make_bucketed_projection(RETURNS, "yyyymm", "r_month", "r_12m"),
    "clients": _make_bucketed_projection(
        CLIENT_DIM, "client_name", "client_type", monthly=False
    ),
    "surveys": BucketedCopy(SURVEY_FACT, "client_id", _get_latest_daily_answers),
}


def open_client_mart(
    store: Store, catalog: Catalog, buckets: int | None = None
) -> dict[str, DataFrame]:
    """Refresh the bucketed copies and return them by name.

    `buckets` defaults to the existing bucket count, or to the number of shuffle partitions on the first run.
    """
    previous_metadata = store.note(CLIENT_MART["clients"].name, {})
    buckets = (
        buckets
        or previous_metadata.get("buckets")
        or get_shuffle_partitions(store.spark.range(0))
    )
    run_concurrently(
        store.spark,
        *(
            partial(copy.update, store, catalog, buckets)
            for copy in CLIENT_MART.values()
        )
    )
    session = create_bucket_join_session(store.spark)
    return {name: copy.open(store, session) for name, copy in CLIENT_MART.items()}


def client_360_colocated(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Rebuild the client 360 table from the bucketed copies, shuffling only the months that changed."""
    store = Store(spark, out_dir)
    catalog = catalog_from_store(store, data_dir)
    mart_tables, benchmark_df = run_concurrently(
        spark,
        partial(open_client_mart, store, catalog, buckets),
        partial(catalog.share, BENCHMARK),
    )
    with store.publishing() as txn:
        txn.replace(
            CLIENT_360.name,
            build_client_360(**mart_tables, benchmark=benchmark_df, colocated=True),
        )
    return store.read(CLIENT_360.name)
