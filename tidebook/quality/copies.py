"""Compare a stored copy of warehouse tables with the current tables and report every key that differs."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.gold.net_flow import NET_FLOW_BY_CLIENT
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import catalog_as_of, open_catalog
from tidebook.plans.run_log import TimedStep
from tidebook.quality.digest_tree import (
    SLOT,
    Version,
    compare_versions,
    publish_with_digests,
)
from tidebook.silver.clients import CLIENT_DIM
from tidebook.silver.surveys import SURVEY_FACT
from tidebook.silver.wealth import WEALTH_FACT
from tidebook.sources.store import Store

# Net flow runs after the client dimension so that it can read the stored versions instead of recomputing them.
_TABLE_CHAINS = ((CLIENT_DIM, NET_FLOW_BY_CLIENT), (WEALTH_FACT,), (SURVEY_FACT,))
COMPARED_TABLES = tuple(table for chain in _TABLE_CHAINS for table in chain)


def warehouse_diff(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    copied_on: date = date(2025, 7, 1),
) -> DataFrame:
    """Write four tables in their current state and as of `copied_on`, and return the keys that differ.

    The run log records how many hash tree leaves of each table matched and how many had their rows read.
    """
    store = Store(spark, out_dir)
    current_catalog = open_catalog(spark, data_dir, out_dir)
    catalogs = {
        "copy": catalog_as_of(current_catalog, copied_on, *COMPARED_TABLES),
        "current": current_catalog,
    }

    def publish_version(table: Table, label: str, catalog: Catalog) -> Version:
        if CLIENT_DIM in table.inputs:
            catalog = catalog.with_rows(
                CLIENT_DIM, store.read(f"{label}_{CLIENT_DIM.name}").drop(SLOT)
            )
        publish_with_digests(store, f"{label}_{table.name}", catalog[table], table.key)
        return Version(store, f"{label}_{table.name}")

    def compare_table(table: Table) -> DataFrame:
        versions = run_concurrently(
            spark,
            *(partial(publish_version, table, *side) for side in catalogs.items()),
        )
        step = TimedStep("warehouse_diff", table.name)
        diff_df, leaves_matched, leaves_read = compare_versions(*versions, table.key)
        with store.publishing() as draft:
            step.record(
                draft,
                "WARNING" if leaves_read else "SUCCESS",
                parts_agreed=leaves_matched,
                parts_read=leaves_read,
            )
        return diff_df.select(F.lit(table.name).alias("table_name"), "*")

    def compare_sequentially(*tables: Table) -> DataFrame:
        return union_all(compare_table(table) for table in tables)

    return union_all(
        run_concurrently(
            spark, *(partial(compare_sequentially, *chain) for chain in _TABLE_CHAINS)
        )
    )
