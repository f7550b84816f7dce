"""Load reports maintained incrementally from a table's changed rows, so that a daily run need not scan the history.

Each report is backed by a state table holding the row count and summed amounts of every group. Applying signed row
changes keeps the state exact, and a group is dropped when its count reaches zero. Distinct counts, minima and maxima
therefore stay correct when rows are deleted, even though they could not be updated by subtraction in the report itself.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.measures import sum_or_zero
from tidebook.sources.archive import first_retained_month_key
from tidebook.sources.store import Draft


@dataclass(frozen=True)
class IncrementalAggregate:
    """Definition of the incremental aggregate behind the report named `report`.

    Rows are counted and `amounts` summed for each grouping set in `groupings`. `finish` builds the report from that state.
    """

    report: str
    groupings: tuple[tuple[str, ...], ...]
    finish: Callable[[DataFrame], DataFrame]
    amounts: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The name of the state table, and of the metadata entry that marks it as valid."""
        return f"tally_{self.report}"

    def folded(
        self, changes_df: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        """Merge `changes_df` into the `stored` state. Each change has a signed `balance` of rows inserted or deleted.

        Output rows hold the `grouping` index, the grouping columns (null outside that set), `row_count` and the amounts.
        """
        keys = list(dict.fromkeys(chain(*self.groupings)))

        def build_grouping_struct(index: int) -> Column:
            key_cols = (
                F.when(F.lit(key in self.groupings[index]), F.col(key)).alias(key)
                for key in keys
            )
            return F.struct(F.lit(index).alias("grouping"), *key_cols)

        expanded_df = changes_df.select(
            F.inline(F.array(*map(build_grouping_struct, range(len(self.groupings))))),
            F.col("balance").alias("row_count"),
            *(
                (F.col("balance") * F.col(amount)).alias(amount)
                for amount in self.amounts
            ),
        )
        if stored is not None:
            expanded_df = expanded_df.unionByName(stored)
        sums = (F.sum(name).alias(name) for name in ("row_count", *self.amounts))
        return expanded_df.groupBy("grouping", *keys).agg(*sums).where("row_count <> 0")

    def follow(
        self, draft: Draft, table: str, changes_df: DataFrame, full_df: DataFrame
    ) -> None:
        """Update the state table and its report after `changes_df` was applied to `table`, which now holds `full_df`.

        `full_df` is read only if no state exists yet, or the table has since been rebuilt or trimmed by retention.
        """
        store = draft.store
        retention_marker = {"kept_from": store.note(first_retained_month_key(table))}
        if store.note(self.name) == retention_marker:
            state_df = self.folded(changes_df, store.read(self.name))
        else:
            state_df = self.folded(
                full_df.withColumn("balance", F.lit(1).cast("bigint"))
            )
        draft.replace(self.report, self.finish(draft.replace(self.name, state_df)))
        draft.note(self.name, retention_marker)

    def discard(self, draft: Draft) -> None:
        """Drop the state table and its metadata entry because the source table is being replaced."""
        draft.forget(self.name)
        draft.note(self.name, None)


def aggregate_row_count() -> Column:
    """Return an aggregate for the source table's row count. Every grouping set covers all rows, so only the first is summed."""
    return sum_or_zero(F.when(F.col("grouping") == 0, F.col("row_count")), "bigint")
