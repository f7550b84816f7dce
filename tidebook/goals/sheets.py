"""Shared ingestion logic for the three goal sheets: land the rows, then apply each new load to a trusted table.

All pending loads are applied in one set-based pass, which is equivalent to applying them sequentially.
The table, the source row statuses and the audit records are committed atomically, so a load is never
partially applied or applied twice.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.operators.joins import join_dimension
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.rebuild import Rebuild
from tidebook.sources.store import Store

GOAL_AUDIT = "goal_audit"
ROW_STATUS = "goal_row_status"


def collect_failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return a sorted array of the names of the checks whose failure condition is true."""
    failed_names = F.concat_ws(
        " ", *(F.when(checks[name], name) for name in sorted(checks))
    )
    return F.array_remove(F.split(failed_names, " "), "")


def errors_as_json(rows: DataFrame) -> DataFrame:
    """Serialize `errors` to JSON for the landing table, so that any tool can display it."""
    return rows.withColumn("errors", F.to_json("errors"))


def errors_from_json(landing_df: DataFrame) -> DataFrame:
    """Parse `errors` from JSON back into an array. The inverse of `errors_as_json`."""
    return landing_df.withColumn("errors", F.from_json("errors", "array<string>"))


def count_errors(rows: DataFrame) -> DataFrame:
    """Count the rows per load and error code."""
    errors = rows.select("loaded_at", F.explode("errors").alias("error"))
    return errors.groupBy("loaded_at", "error").agg(F.count("*").alias("row_count"))


def _filter_new_loads(rows: DataFrame, processed: DataFrame | None) -> DataFrame:
    if processed is None:
        return rows
    return join_dimension(
        rows, processed.select("loaded_at").distinct(), ["loaded_at"], "left_anti"
    ).select(rows.columns)


@dataclass(frozen=True)
class GoalSheet:
    """Ingestion job for a goal sheet. `validated` has one row per sheet row, with `row_id`, `loaded_at` and `errors`.

    The build function of the `trusted` table receives the existing table as the `stored` keyword argument.
    """

    name: str
    validated: Table
    landing: tuple[Table, ...]
    trusted: Rebuild

    def audit(self, validated: DataFrame) -> DataFrame:
        """Build one audit record per load, with its total and invalid row counts and the resulting status."""
        load_stats = validated.groupBy("loaded_at").agg(
            F.count("*").alias("rows_read"),
            F.count_if(F.size("errors") > 0).alias("rows_faulty"),
        )
        status = "CASE rows_faulty WHEN 0 THEN 'SUCCESS' WHEN rows_read THEN 'ERROR' ELSE 'WARNING' END"
        return load_stats.select(
            F.lit(self.name).alias("sheet"), "*", F.expr(status).alias("status")
        )

    def land(self, store: Store, catalog: Catalog) -> DataFrame:
        """Append new loads to the landing tables and return the first landing table."""
        catalog.share(self.validated)
        new_rows_by_table = {
            table.name: _filter_new_loads(catalog[table], store.find(table.name))
            for table in self.landing
        }
        with store.publishing() as txn:
            run_concurrently(
                store.spark,
                *(
                    partial(txn.append, name, rows)
                    for name, rows in new_rows_by_table.items()
                )
            )
        return store.read(self.landing[0].name)

    def promote(self, store: Store, catalog: Catalog) -> DataFrame:
        """Apply loads with no audit record to the trusted table, record their row statuses, and return the table."""
        applied_loads = (
            store.read(GOAL_AUDIT).where(F.col("sheet") == self.name)
            if GOAL_AUDIT in store
            else None
        )
        pending = _filter_new_loads(catalog.share(self.validated), applied_loads)
        status = F.when(F.size("errors") > 0, "failed").otherwise("processed")
        row_statuses = pending.select(
            F.lit(self.name).alias("sheet"),
            "row_id",
            "loaded_at",
            status.alias("status"),
        )
        table = self.trusted.table
        pending_catalog = catalog.with_rows(self.validated, pending)
        with store.publishing() as txn:
            run_concurrently(
                store.spark,
                partial(
                    self.trusted.stage,
                    pending_catalog,
                    txn,
                    stored=store.find(table.name),
                ),
                partial(txn.append, ROW_STATUS, row_statuses),
                partial(txn.append, GOAL_AUDIT, self.audit(pending)),
            )
        return store.read(table.name)
