"""Catalog of derived tables and their dependencies, so that each chain of transformations is defined once."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.periods import first_day
from tidebook.plans.concurrency import run_concurrently
from tidebook.sources.landed import LandedTable
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a derived table. `build` is a plain function that takes the DataFrames of `inputs`.

    A `shared` table is checkpointed, either because it is read several times or because it is small and can be
    computed concurrently. Tables read by incremental jobs are partitioned by the month of the `by_month` date column.
    """

    name: str
    build: Callable[..., DataFrame]
    inputs: tuple["Table | Landed", ...]
    key: tuple[str, ...] = ()
    shared: bool = False
    by_month: str | None = None

    def upstream(self) -> set[str]:
        """Return the names of all direct and transitive dependencies."""
        return {
            name for table in self.inputs for name in (table.name, *table.upstream())
        }


def partition_column_note(table: str) -> str:
    """Return the metadata key that records which column a stored table's monthly partitions are derived from."""
    return f"{table}.stored_by"


class Catalog:
    """Resolves table definitions to DataFrames over the landed data in `data_dir`.

    A table is looked up by name in `overrides`, then in `store`, and is built only if neither has it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[str, DataFrame] | None = None,
        store: Store | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._given = dict(overrides or {})
        self._store = store
        self._built: dict[Table | LandedTable, DataFrame] = {}
        self._shared: dict[Table, DataFrame] = {}
        self._locks: dict[Table | LandedTable | str, threading.Lock] = {}
        self.row_counts: dict[str, int] = {}

    def __getitem__(self, table: Table | LandedTable) -> DataFrame:
        if isinstance(table, LandedTable):
            return self._once(
                self._built, table, partial(table.read, self.spark, self.data_dir)
            )
        if table.shared or table in self._shared:
            return self.share(table)
        return self._once(self._built, table, partial(self.build, table))

    def get_all(self, *tables: Table | LandedTable) -> list[DataFrame]:
        """Resolve several tables at once, computing the checkpoints they depend on concurrently."""
        run_concurrently(
            self.spark,
            *(
                partial(self.__getitem__, table)
                for table in tables
                if isinstance(table, Table)
            ),
        )
        return [self[table] for table in tables]

    def build(self, table: Table, **options) -> DataFrame:
        """Recompute a table from its inputs, passing `options` to its build function."""
        return table.build(*self.get_all(*table.inputs), **options)

    def share(self, table: Table) -> DataFrame:
        """Checkpoint a table that the current job will read several times."""
        return self._once(self._shared, table, lambda: checkpoint(self.build(table)))

    def count(self, table: Table | LandedTable) -> int:
        """Return a table's row count, computing it only if it is not already cached in `row_counts`."""
        with self._locks.setdefault(table.name, threading.Lock()):
            if table.name not in self.row_counts:
                self.row_counts[table.name] = self[table].count()
        return self.row_counts[table.name]

    def _once(
        self, cache: dict, table: Table | LandedTable, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        if table.name in self._given:
            return self._given[table.name]
        with self._locks.setdefault(table, threading.Lock()):
            if table not in cache:
                is_stored = self._store is not None and table.name in self._store
                cache[table] = self._store.read(table.name) if is_stored else compute()
        return cache[table]

    def folders_of(
        self,
        table: Table | LandedTable,
        date_col: str,
        month_filter: Callable[[int], bool],
    ) -> DataFrame:
        """Read a table, pruning partitions with `month_filter` if it is partitioned by the month of `date_col`."""
        if (
            self._store is None
            or table.name in self._given
            or self._store.note(partition_column_note(table.name)) != date_col
        ):
            return self[table]
        months = [
            month
            for month in self._store.partitions(table.name)
            if month_filter(int(month))
        ]
        return self._store.read(table.name, months)

    def within_months(
        self,
        date_cols: Mapping[Table | LandedTable, str],
        start_month: int,
        end_month: int,
    ) -> "Catalog":
        """Return a catalog with the given tables filtered to `start_month` through `end_month`, inclusive.

        `date_cols` maps each table to its date column or `yyyymm`. The filter is pushed down to the scans, and
        partitions are pruned for tables partitioned by the month of that column.
        """
        catalog = self
        self.get_all(*date_cols)
        for table, date_col in date_cols.items():
            df = self.folders_of(
                table, date_col, lambda month: start_month <= month <= end_month
            )
            bounds = (
                (start_month, end_month)
                if date_col == "yyyymm"
                else (
                    first_day(F.lit(start_month)),
                    F.last_day(first_day(F.lit(end_month))),
                )
            )
            catalog = catalog.with_rows(
                table, df.where(F.col(date_col).between(*bounds))
            )
        return catalog

    def with_rows(self, table: Table | LandedTable, df: DataFrame) -> "Catalog":
        """Return a catalog with `table` overridden by `df`, reusing cached tables that do not depend on it."""
        new_catalog = Catalog(
            self.spark, self.data_dir, self._given | {table.name: df}, self._store
        )
        for cache, new_cache in (
            (self._built, new_catalog._built),
            (self._shared, new_catalog._shared),
        ):
            new_cache.update(
                {
                    cached: cached_df
                    for cached, cached_df in cache.copy().items()
                    if table.name not in cached.upstream()
                }
            )
        return new_catalog
