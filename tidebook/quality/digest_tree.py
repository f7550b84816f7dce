"""Compare two stored versions of a table using a Merkle-style hash tree, reading only the rows under mismatched leaves.

Each key maps to a *section* (the month of its date column if it has one, otherwise one of a few hash partitions) and to
a *slot* (a hash bucket within it). The tree holds the summed row hashes of every section, branch of 256 slots, and slot.
Tables are partitioned by section and sorted by slot within files, so matching sections are pruned and Parquet skips the
pages of matching branches. All rows of a client share a slot, so a changed client affects only one slot per month.
"""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StructType

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import month_from_column
from tidebook.operators.digests import to_comparable_column, row_hash
from tidebook.operators.joins import join_dimension, make_dimension_joiner
from tidebook.sources.scratch import checkpoint_as_parquet
from tidebook.sources.store import Draft, Store

SLOT = "_slot"
SLOT_BITS, BRANCH_BITS, HASH_SECTIONS = 16, 8, 16
SECTIONS = "sections"
BRANCHES = "branches"
LEAVES = "leaves"

# Number of low bits dropped from a slot to get its node id at each level of the tree.
_LEVEL_SHIFTS = {SECTIONS: SLOT_BITS, BRANCHES: BRANCH_BITS, LEAVES: 0}
_NODE_KEY = ["_section", "_node"]


class Layout(NamedTuple):
    """A table's `key` columns, the `values` columns to compare, and the key column that partitions it by month, if any."""

    key: list[str]
    values: list[str]
    dated_by: str | None

    @classmethod
    def of(
        cls, schema: StructType, key: Sequence[str], include_doubles: bool = False
    ) -> "Layout":
        """Infer the layout from a schema. Doubles are excluded by default because rounding depends on evaluation order."""
        compared_cols = (
            field.name
            for field in schema
            if include_doubles or not isinstance(field.dataType, DoubleType)
        )
        date_cols = (
            name
            for name in key
            if name == "yyyymm" or isinstance(schema[name].dataType, DateType)
        )
        return cls(
            list(key), sorted(set(compared_cols) - {*key, SLOT}), next(date_cols, None)
        )

    def section(self) -> Column:
        """Return the expression for a row's section (partition)."""
        if self.dated_by:
            return zero_if_null(month_from_column(self.dated_by))
        return F.pmod(F.shiftright(self._entity_hash(), SLOT_BITS), HASH_SECTIONS).cast(
            "int"
        )

    def slot(self) -> Column:
        """Return the expression for a row's slot (hash bucket)."""
        return F.pmod(self._entity_hash(), 2**SLOT_BITS).cast("int")

    def _entity_hash(self) -> Column:
        return F.xxhash64(
            F.lit(0), *(name for name in self.key if name != self.dated_by)
        )


def build_digest_tree(df: DataFrame, layout: Layout) -> DataFrame:
    """Return `level`, `_section`, `_node`, `digest` and `leaves` for every non-empty node. Only aggregates are shuffled."""
    hashed_df = df.select(
        layout.section(), layout.slot(), row_hash(df, layout.key + layout.values)
    )
    leaves_df = (
        hashed_df.toDF("_section", SLOT, "digest")
        .groupBy("_section", SLOT)
        .agg(F.sum("digest").alias("digest"))
    )
    stack_args = (
        col
        for level, shift in _LEVEL_SHIFTS.items()
        for col in (F.lit(level), F.shiftright(SLOT, shift))
    )
    nodes_df = leaves_df.select(
        "*", F.stack(F.lit(len(_LEVEL_SHIFTS)), *stack_args).alias("level", "_node")
    )
    return nodes_df.groupBy("level", *_NODE_KEY).agg(
        F.sum("digest").alias("digest"), F.count("*").alias("leaves")
    )


def publish_with_digests(
    store: Store, table: str, df: DataFrame, key: Sequence[str]
) -> None:
    """Overwrite a table, partitioned by section and sorted by slot, and store the hash tree of the written rows."""
    layout = Layout.of(df.schema, key)

    def overwrite(
        draft: Draft,
        name: str,
        content_df: DataFrame,
        partition: Column,
        *sort_cols: str,
    ) -> DataFrame:
        draft.forget(name)
        return draft.append(name, content_df, partition, sort_by=sort_cols)

    with store.publishing() as draft:
        written_df = overwrite(
            draft, table, df.withColumn(SLOT, layout.slot()), layout.section(), SLOT
        )
        overwrite(
            draft,
            _digest_table_name(table),
            build_digest_tree(written_df, layout),
            F.col("level"),
            *_NODE_KEY,
        )
    with store.publishing() as draft:
        draft.note(_digest_table_name(table), [*layout, store.folders(table)])


def _digest_table_name(table: str) -> str:
    return f"digests_{table}"


@dataclass(frozen=True)
class Version:
    """A reference to a table in a specific version of a store."""

    store: Store
    table: str

    def has_tree(self, layout: Layout) -> bool:
        """Return whether a hash tree is stored for this layout and the table has not been written to since."""
        return self.store.note(_digest_table_name(self.table)) == [
            *layout,
            self.store.folders(self.table),
        ]

    def levels(self, layout: Layout) -> dict[str, DataFrame]:
        """Return the hash tree's nodes by level. Building them costs one table scan if no valid tree is stored."""
        if self.has_tree(layout):
            return {
                level: self.store.read(_digest_table_name(self.table), [level])
                for level in _LEVEL_SHIFTS
            }
        tree_df = checkpoint_as_parquet(
            build_digest_tree(self.store.read(self.table), layout), "digests"
        )
        return {
            level: tree_df.where(F.col("level") == level) for level in _LEVEL_SHIFTS
        }

    def rows_in(
        self, layout: Layout, sections: Collection[int], branches: Collection[int]
    ) -> DataFrame:
        """Read the rows in the given sections and branches, adding the `_section` and `_node` of their leaf."""
        if self.has_tree(layout):
            df = self.store.read(self.table, list(map(str, sections)))
        else:
            df = (
                self.store.read(self.table)
                .where(layout.section().isin(*sections))
                .withColumn(SLOT, layout.slot())
            )
        return df.where(_in_branches(branches)).withColumns(
            {"_section": layout.section(), "_node": F.col(SLOT)}
        )


def _in_branches(branches: Collection[int]) -> Column:
    """Build a slot filter with one range predicate for each run of consecutive branches."""
    runs = (
        [branch for _, branch in run]
        for _, run in groupby(
            enumerate(sorted(branches)), lambda pair: pair[1] - pair[0]
        )
    )
    predicates = (
        F.col(SLOT).between(run[0] << BRANCH_BITS, (run[-1] + 1 << BRANCH_BITS) - 1)
        for run in runs
    )
    return reduce(operator.or_, predicates, F.lit(False))


class VersionComparison(NamedTuple):
    """The keys that differ, the number of leaves that matched, and the number of leaves whose rows were read."""

    differences: DataFrame
    parts_agreed: int
    parts_read: int


def compare_versions(
    copy: Version, current: Version, key: Sequence[str], include_doubles: bool = False
) -> VersionComparison:
    """Find every key that differs between two versions of a table. Both must be unique by `key`; neither is modified.

    `key_values` is the key cast to strings. `difference` is 'missing' from the copy, 'extra' in it, or 'changed', in
    which case `changed_columns` lists the differing columns in sorted order. Comparisons are null-safe.
    """
    layout = Layout.of(current.store.schema(current.table), key, include_doubles)
    versions = (copy, current)
    if layout != Layout.of(copy.store.schema(copy.table), key, include_doubles):
        raise ValueError(
            f"The two versions of {current.table} do not have the same columns."
        )
    trees = [version.levels(layout) for version in versions]

    def compare_level(level: str, node_filter: Column) -> DataFrame:
        nodes_df = trees[0][level].union(trees[1][level]).where(node_filter)
        is_match = (F.count("*") == 2) & (F.min("digest") == F.max("digest"))
        return nodes_df.groupBy(_NODE_KEY).agg(
            is_match.alias("agrees"), F.max("leaves").alias("leaves")
        )

    # Safe to collect: the number of sections is bounded by the calendar, and each has at most 256 branches.
    section_nodes = compare_level(SECTIONS, F.lit(True)).collect()
    mismatched_sections = [
        section for section, _, is_match, _ in section_nodes if not is_match
    ]
    branches_df = checkpoint_as_parquet(
        compare_level(BRANCHES, F.col("_section").isin(mismatched_sections)), "branches"
    )
    internal_nodes = section_nodes + branches_df.collect()
    mismatched_branches = {
        branch
        for _, branch, is_match, _ in internal_nodes[len(section_nodes) :]
        if not is_match
    }

    branch = F.shiftright("_node", BRANCH_BITS)
    candidates_df = compare_level(
        LEAVES,
        F.col("_section").isin(mismatched_sections) & branch.isin(*mismatched_branches),
    )
    mismatched_df = branches_df.where("NOT agrees").selectExpr(
        "_section", "_node AS branch"
    )
    leaves_df = checkpoint_as_parquet(
        join_dimension(
            candidates_df.withColumn("branch", branch),
            mismatched_df,
            mismatched_df.columns,
            "left_semi",
        ),
        "leaves",
    )
    leaves_matched, leaves_read = leaves_df.selectExpr(
        "count_if(agrees)", "count_if(NOT agrees)"
    ).first()

    join_mismatched_leaves = make_dimension_joiner(
        leaves_df.where("NOT agrees").select(_NODE_KEY)
    )
    side_dfs = (
        version.rows_in(layout, mismatched_sections, mismatched_branches)
        for version in versions
    )
    diff_df = find_differing_keys(
        *(join_mismatched_leaves(df, _NODE_KEY, "left_semi") for df in side_dfs), layout
    )
    return VersionComparison(
        diff_df,
        leaves_matched + sum(node.leaves for node in internal_nodes if node.agrees),
        leaves_read,
    )


def find_differing_keys(
    copy_df: DataFrame, current_df: DataFrame, layout: Layout
) -> DataFrame:
    """Diff two DataFrames with a full outer join. See `compare_versions` for the output columns."""

    def to_key_value_structs(df: DataFrame, side: str) -> DataFrame:
        values = F.struct(
            F.lit(True),
            *(to_comparable_column(df, name).alias(name) for name in layout.values),
        )
        return df.select(F.struct(*layout.key).alias("key"), values.alias(side))

    old, new = F.col("copy"), F.col("current")
    changed_cols = F.array_compact(
        F.array(
            *(F.when(~old[name].eqNullSafe(new[name]), name) for name in layout.values)
        )
    )
    diff_type = (
        F.when(old.isNull(), "missing").when(new.isNull(), "extra").otherwise("changed")
    )
    return (
        to_key_value_structs(copy_df, "copy")
        .join(to_key_value_structs(current_df, "current"), "key", "full")
        .where(~old.eqNullSafe(new))
        .select(
            F.array(*(F.col("key")[name].cast("string") for name in layout.key)).alias(
                "key_values"
            ),
            diff_type.alias("difference"),
            F.when(diff_type == "changed", changed_cols)
            .otherwise(F.array())
            .cast("array<string>")
            .alias("changed_columns"),
        )
    )
