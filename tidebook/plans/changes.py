"""Change data capture: track a table's source versions, the input rows changed since, and the output they affect.

Store folders are immutable, so any rows that differ between two versions are in folders listed by only one of them.
A table therefore only needs to record the store version it was built from.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import is_in_months, month_from_column
from tidebook.operators.joins import make_dimension_joiner
from tidebook.operators.merge import row_balance
from tidebook.operators.stacking import union_all
from tidebook.plans.catalog import Catalog, Table
from tidebook.sources import files
from tidebook.sources.archive import WithArchives, first_retained_month_key
from tidebook.sources.landed import LandedTable
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Draft, Store

_HAS_KEY = "_has_key"


class Basis(NamedTuple):
    """The source state a stored table was built from: the store `version` and the `landed` file fingerprints.

    If the table was patched rather than rebuilt, its change log (see `changes_table_name`) holds the changes since
    the basis with version `previous`.
    """

    version: int
    landed: dict[str, list[int]]
    previous: int | None = None

    @classmethod
    def of(cls, store: Store, table_name: str) -> "Basis | None":
        """Return the basis a table was published with, if any."""
        metadata = store.note(f"{table_name}.basis")
        return metadata and cls(*metadata)

    @classmethod
    def now(cls, store: Store, table: Table, data_dir: str) -> "Basis":
        """Return the basis a table would have if built from this version of the store."""
        landed_inputs = set(_iter_landed_inputs(table, store))
        return cls(
            store.version,
            {
                source.name: list(
                    files.get_fingerprint(store.spark, source.path(data_dir))
                )
                for source in landed_inputs
            },
        )


def record_basis(draft: Draft, table_name: str, basis: Basis | None) -> None:
    """Record a table's basis in the draft. Without one, the next incremental refresh recomputes the whole table."""
    draft.note(f"{table_name}.basis", basis)


def _iter_landed_inputs(table: Table, store: Store) -> Iterator[LandedTable]:
    for source in table.inputs:
        if isinstance(source, LandedTable):
            yield source
        elif source.name not in store:
            yield from _iter_landed_inputs(source, store)


def changes_table_name(table_name: str) -> str:
    """Return the name of a table's change log, which holds the `row_balance` of its last patch for downstream tables."""
    return f"changes_{table_name}"


def diff_table_folders(
    before: Store, after: Store, table_name: str
) -> tuple[set[str], set[str]]:
    """Return the folders removed from and added to a table between two store versions."""
    old_folders, new_folders = (
        set(store.folders(table_name) if table_name in store else ())
        for store in (before, after)
    )
    return old_folders - new_folders, new_folders - old_folders


def changed_rows(
    before: Store, after: Store, table_name: str, *columns: Column | str
) -> DataFrame | None:
    """Return the `row_balance` of `columns` between two versions of a table, or None if it was not written to.

    If the versions are a single patch apart, the stored change log is used to avoid diffing the partitions again.
    """
    old_basis = Basis.of(before, table_name)
    new_basis = Basis.of(after, table_name)
    retention_key = first_retained_month_key(table_name)
    is_unaffected_by_retention = isinstance(after, WithArchives) or before.note(
        retention_key
    ) == after.note(retention_key)
    if (
        old_basis
        and new_basis
        and new_basis.previous == old_basis.version
        and is_unaffected_by_retention
    ):
        grouped_changes = after.read(changes_table_name(table_name)).groupBy(*columns)
        return grouped_changes.agg(F.sum("balance").alias("balance")).where(
            "balance <> 0"
        )
    removed, added = diff_table_folders(before, after, table_name)
    if not removed and not added:
        return None
    old_df, new_df = (
        after.scan(after.schema(table_name), folders).select(*columns)
        for folders in (removed, added)
    )
    return (
        row_balance(old_df, new_df)
        if removed
        else new_df.withColumn("balance", F.lit(1).cast("bigint"))
    )


@dataclass(frozen=True)
class Scope:
    """A subset of a table: all rows in `months` (0 for undated rows), plus all rows matching one of `keys`."""

    months: frozenset[int] = frozenset()
    keys: DataFrame | None = None

    @classmethod
    def of(cls, months: Iterable[int] = (), *key_dfs: DataFrame | None) -> "Scope":
        """Create a scope from `months` and the distinct non-null keys in any number of single-column DataFrames."""
        provided_dfs = [df for df in key_dfs if df is not None]
        distinct_keys_df = (
            checkpoint_as_parquet(union_all(provided_dfs).dropna().distinct(), "scope")
            if provided_dfs
            else None
        )
        return cls(
            frozenset(months),
            (
                None
                if distinct_keys_df is None or distinct_keys_df.isEmpty()
                else distinct_keys_df
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.months) or self.keys is not None

    def inside(
        self, df: DataFrame, date_col: str, pruned_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows within the scope. `pruned_df` is an optional, cheaper source for the scope's months."""
        in_scope_months = is_in_months(date_col, self.months)
        months_df = (df if pruned_df is None else pruned_df).where(in_scope_months)
        return (
            months_df
            if self.keys is None
            else months_df.union(self._matched(df.where(~in_scope_months), "left_semi"))
        )

    def picked(
        self, df: DataFrame, date_col: str, skew_reference_df: DataFrame
    ) -> DataFrame:
        """Return the same rows as `inside` in a single pass, for inputs that are expensive to compute.

        Hot keys are detected from `skew_reference_df`.
        """
        in_scope_months = is_in_months(date_col, self.months)
        if self.keys is None:
            return df.where(in_scope_months)
        flagged_df = self._among_keys(df, self.keys.columns, "left", skew_reference_df)
        return flagged_df.where(in_scope_months | F.isnotnull(_HAS_KEY)).select(
            df.columns
        )

    def outside(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return the rows outside the scope."""
        other_months_df = df.where(~is_in_months(date_col, self.months))
        return (
            other_months_df
            if self.keys is None
            else self._matched(other_months_df, "left_anti")
        )

    @cached_property
    def _among_keys(self):
        return make_dimension_joiner(self.keys.withColumn(_HAS_KEY, F.lit(True)))

    def _matched(self, df: DataFrame, how: str) -> DataFrame:
        return self._among_keys(df, self.keys.columns, how).select(df.columns)


class Patch(NamedTuple):
    """Recomputed `rows` that are correct and complete within `scope`, or for the whole table if `scope` is None."""

    scope: Scope | None
    rows: DataFrame


@dataclass(frozen=True)
class StoreDiff:
    """Changes between the store at the last refresh of `table` (`before`) and the one `catalog` reads (`after`)."""

    table: Table
    catalog: Catalog
    before: Store
    after: Store

    def rows(self, source: str, *columns: Column | str) -> DataFrame | None:
        """Return the `row_balance` of `columns` in a stored table, or None if it was not written to."""
        return changed_rows(self.before, self.after, source, *columns)

    def keys(self, source: str, key: str, *columns: Column | str) -> DataFrame | None:
        """Return the `key` of rows that were inserted, deleted, or updated in any of `columns`."""
        changes_df = self.rows(source, key, *columns)
        return None if changes_df is None else changes_df.select(key)

    def months(self, source: str, date_col: str, *columns: Column | str) -> set[int]:
        """Return the months with changed rows (0 for undated rows). The result is bounded by the calendar."""
        changes_df = self.rows(source, date_col, *columns)
        return (
            set()
            if changes_df is None
            else collect_distinct_months(changes_df, date_col)
        )

    def stored_months(self) -> list[int]:
        """Return the table's month partitions in ascending order."""
        return sorted(map(int, self.after.partitions(self.table.name)))

    def narrowed(
        self, scope: Scope, date_cols: dict[Table | LandedTable, str]
    ) -> Catalog:
        """Return the catalog with the given inputs filtered to `scope`. `date_cols` maps each to its date column."""
        catalog = self.catalog
        for source, date_col in date_cols.items():
            pruned_df = self.catalog.folders_of(
                source, date_col, scope.months.__contains__
            )
            catalog = catalog.with_rows(
                source, scope.inside(self.catalog[source], date_col, pruned_df)
            )
        return catalog

    def patch(
        self, scope: Scope, date_cols: dict[Table | LandedTable, str], **options
    ) -> Patch | None:
        """Build the patch for a table whose in-scope rows depend only on the in-scope rows of the given inputs."""
        return (
            Patch(scope, self.narrowed(scope, date_cols).build(self.table, **options))
            if scope
            else None
        )


def collect_distinct_months(df: DataFrame, date_col: str) -> set[int]:
    """Collect the distinct months in `date_col`, using 0 for undated rows."""
    return {
        month
        for (month,) in df.select(zero_if_null(month_from_column(date_col)))
        .distinct()
        .collect()
    }
