"""Atomically replace a stored table together with its load reports."""

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import month_column, month_from_column
from tidebook.operators.constraints import repeated_keys, assert_no_violations
from tidebook.plans.catalog import Catalog, Table, partition_column_note
from tidebook.plans.changes import record_basis
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import catalog_from_store
from tidebook.plans.tallies import IncrementalAggregate
from tidebook.sources.archive import WithArchives, is_retained
from tidebook.sources.landed import LandedTable
from tidebook.sources.store import Draft, Store, prepare_for_write


def build_unique_key_check(table: Table, counter: Observation | None = None) -> Table:
    """Build the uniqueness check for a table's declared key. `counter` observes the number of checked `rows`."""
    return Table(
        f"{table.name}_repeated_keys",
        partial(repeated_keys, key=table.key, counter=counter),
        (table,),
    )


def store_report(report: Table, catalog: Catalog, draft: Draft) -> None:
    """Recompute a load report and overwrite it in the draft."""
    draft.replace(report.name, catalog.build(report))


class DrivingInput(NamedTuple):
    """The input whose row count determines the size of a table.

    Set `key` if every step groups or joins on it, so the input is shuffled only once. The key must not be skewed.
    """

    source: Table | LandedTable
    key: str | None = None


@dataclass(frozen=True)
class Rebuild:
    """Full-refresh job for `table`. `checks` must return no rows, and `reports` are stored alongside the table.

    If `monthly` is set, a dated table is partitioned by month regardless of its own `by_month` setting.
    When the table is patched, reports with an aggregate in `tallies` are updated incrementally from the changed rows.
    If the driving input `bulk` is large, the tasks that compute the table also write it, avoiding a final shuffle.
    """

    table: Table
    reports: tuple[Table, ...] = ()
    checks: tuple[Table, ...] = ()
    monthly: bool = False
    tallies: tuple[IncrementalAggregate, ...] = ()
    bulk: DrivingInput | None = None

    @property
    def input_reports(self) -> tuple[Table, ...]:
        """Reports that depend only on the inputs, such as excluded rows. They can change even if the table does not."""
        return tuple(
            report
            for report in self.reports
            if self.table.name not in report.upstream()
        )

    def with_key_check(self, counter: Observation | None = None) -> "Rebuild":
        """Return a copy of the job that also checks key uniqueness, if the table declares a key."""
        key_checks = (
            [build_unique_key_check(self.table, counter)] if self.table.key else []
        )
        checks_by_name = {check.name: check for check in (*self.checks, *key_checks)}
        return replace(self, checks=tuple(checks_by_name.values()))

    def stage(self, catalog: Catalog, draft: Draft, **options) -> DataFrame:
        """Build the table with `options` and write it, then run its checks and reports on the written rows."""
        written_df, *_ = run_concurrently(
            catalog.spark,
            partial(self._write, catalog, draft, **options),
            *(
                partial(store_report, report, catalog, draft)
                for report in self.input_reports
            ),
        )
        self.review(catalog, draft, written_df, written_df)
        return written_df

    def _write(self, catalog: Catalog, draft: Draft, **options) -> DataFrame:
        driving_input = (
            self.bulk
            if self.bulk and self.bulk.source.name in self.table.upstream()
            else None
        )
        input_catalog = catalog
        if driving_input and driving_input.key:
            # Materialize shared inputs first, so that other jobs using this catalog can reuse them.
            catalog.get_all(*self.table.inputs)
            input_catalog = catalog.with_rows(
                driving_input.source,
                catalog[driving_input.source].repartition(driving_input.key),
            )
        table_name = self.table.name
        df = input_catalog.build(self.table, **options)
        date_col = month_column(df)
        df = df.where(is_retained(draft.store, table_name, month_from_column(date_col)))
        partition_col = (
            date_col if self.monthly and date_col in df.columns else self.table.by_month
        )
        df, gather = prepare_for_write(
            df,
            (
                catalog.count(driving_input.source)
                if driving_input and partition_col
                else 0
            ),
        )
        written_df = draft.replace(
            table_name,
            df,
            zero_if_null(month_from_column(partition_col)) if partition_col else None,
            gather=gather,
        )
        draft.note(partition_column_note(table_name), partition_col)
        record_basis(draft, table_name, None)
        for aggregate in self.tallies:
            aggregate.discard(draft)
        return written_df

    def review(
        self,
        catalog: Catalog,
        draft: Draft,
        full_df: DataFrame,
        written_df: DataFrame,
        changes_df: DataFrame | None = None,
    ) -> None:
        """Run the checks and store the reports for `full_df`. Keys are checked only in `written_df`, the months just written.

        `changes_df` is the `row_balance` against the published table, if known.
        """
        staged_catalog = catalog.with_rows(self.table, full_df)
        aggregates = () if changes_df is None else self.tallies
        handled_reports = {
            *(aggregate.report for aggregate in aggregates),
            *(report.name for report in self.input_reports),
        }

        def run_check(check: Table) -> None:
            is_key_check = check.name == build_unique_key_check(self.table).name
            assert_no_violations(
                (
                    check.build(written_df)
                    if is_key_check
                    else staged_catalog.build(check)
                ),
                check.name,
            )

        run_concurrently(
            catalog.spark,
            *(partial(run_check, check) for check in self.checks),
            *(
                partial(store_report, report, staged_catalog, draft)
                for report in self.reports
                if report.name not in handled_reports
            ),
            *(
                partial(aggregate.follow, draft, self.table.name, changes_df, full_df)
                for aggregate in aggregates
            ),
        )

    def run(
        self, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> DataFrame:
        """Rebuild the table, publish it in `out_dir` and return it."""
        store = Store(spark, out_dir)
        with store.publishing() as draft:
            self.stage(catalog_from_store(WithArchives.of(store), data_dir), draft)
        return store.read(self.table.name)
