"""Update the stored net flow tables incrementally by merging a date window instead of rewriting them."""

from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import row_sha256
from tidebook.functions.periods import month_of, yyyymm
from tidebook.gold.net_flow import (
    FLOW_HISTORIES,
    NET_FLOW_BY_ADVISER,
    NET_FLOW_BY_CLIENT,
    build_flow_histories,
)
from tidebook.operators.merge import count_actions, merge_changes, surviving
from tidebook.plans.catalog import Catalog, Table
from tidebook.plans.concurrency import run_concurrently
from tidebook.plans.inputs import open_catalog
from tidebook.plans.run_log import TimedStep
from tidebook.silver.flows import GROSS_INFLOWS, REDEMPTIONS, TRANSFER_DAYS
from tidebook.sources.landed import ACCOUNT_MOVES, FLOW_LEDGER, loaded_before
from tidebook.sources.scratch import checkpoint
from tidebook.sources.store import Store

MERGE_MODES = ("FULL", "INCREMENTAL")
DEFAULT_WINDOW_START = date(2020, 1, 1)


@dataclass(frozen=True)
class MergeRun:
    """Parameters for one merge run over the `as_of` dates from `start` to `end`.

    In FULL mode, an omitted bound leaves that side of the window unbounded. In INCREMENTAL mode, `start` defaults to
    `DEFAULT_WINDOW_START` and `end` to the day before the run.
    """

    run_date: date
    mode: str = "INCREMENTAL"
    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.mode not in MERGE_MODES:
            raise ValueError(
                f"mode must be one of {', '.join(MERGE_MODES)}, not {self.mode!r}"
            )
        start, end = self.window
        if start > end:
            raise ValueError(f"the window starts on {start}, after its end on {end}")

    @property
    def window(self) -> tuple[date, date]:
        """The inclusive range of `as_of` dates that the run may modify."""
        if self.mode == "FULL":
            return self.start or date.min, self.end or date.max
        return (
            self.start or DEFAULT_WINDOW_START,
            self.end or self.run_date - timedelta(days=1),
        )


@dataclass(frozen=True)
class MergedTable:
    """A merge target for `source`, partitioned by month. A row is updated when any `compare` column changes.

    `hashed` lists the expressions in the row hash, and `shown` lists the non-key columns included in merge reports.
    """

    name: str
    source: Table
    compare: tuple[str, ...]
    hashed: tuple[str, ...]
    shown: tuple[str, ...]

    def merge(self, store: Store, source_df: DataFrame, run: MergeRun) -> DataFrame:
        """Atomically insert, update and delete rows in the run's window, without scanning other month partitions.

        Returns every row stored before or after the merge, with the `action` applied to it.
        """
        step = TimedStep("merge", self.name)
        key = self.source.key
        start, end = run.window
        in_window = F.col("as_of").between(start.isoformat(), end.isoformat())
        stored_months = set(store.partitions(self.name))
        affected_months = {
            month
            for month in stored_months
            if month_of(start) <= int(month) <= month_of(end)
        }
        incoming_df = source_df.where(in_window).withColumns(
            {
                "loaded_on": F.lit(run.run_date),
                "row_hash": row_sha256(*map(F.expr, self.hashed)),
            }
        )
        with store.publishing() as txn:
            if affected_months:
                target_df = store.read(self.name, affected_months)
                merged_df = merge_changes(
                    target_df.where(in_window),
                    incoming_df,
                    key,
                    self.compare,
                    delete_missing=True,
                )
                changes_df = checkpoint(
                    merged_df.unionByName(
                        _with_action(target_df.where(~in_window), "keep")
                    )
                )
                txn.append(
                    self.name,
                    surviving(changes_df),
                    yyyymm("as_of"),
                    replacing=affected_months,
                )
            else:
                changes_df = _with_action(
                    txn.append(self.name, incoming_df, yyyymm("as_of")), "insert"
                )
            step.record(txn, **count_actions(changes_df))
        return changes_df.unionByName(
            _with_action(store.read(self.name, stored_months - affected_months), "keep")
        )


def _with_action(df: DataFrame, action: str) -> DataFrame:
    return df.withColumn("action", F.lit(action))


ADVISER_MERGE = MergedTable(
    "merged_net_flow_by_adviser",
    NET_FLOW_BY_ADVISER,
    compare=(
        "inflow",
        "redeemed",
        "clients_in",
        "clients_out",
        "adviser_name",
        "adviser_status",
        "unit_name",
    ),
    hashed=("as_of", "adviser_code", "inflow", "redeemed", "clients_in"),
    shown=(
        "adviser_name",
        "adviser_status",
        "unit_name",
        "inflow",
        "redeemed",
        "net_flow",
        "clients_in",
        "clients_out",
    ),
)
CLIENT_MERGE = MergedTable(
    "merged_net_flow_by_client",
    NET_FLOW_BY_CLIENT,
    compare=(
        "inflow",
        "redeemed",
        "n_inflows",
        "n_redemptions",
        "client_name",
        "adviser_name",
        "months_as_client",
        "last_inflow",
        "last_redemption",
    ),
    hashed=(
        "as_of",
        "client_id",
        "adviser_code",
        "inflow",
        "redeemed",
        "coalesce(months_as_client, 0)",
    ),
    shown=(
        "inflow",
        "redeemed",
        "net_flow",
        "n_inflows",
        "n_redemptions",
        "months_as_client",
        "last_inflow",
        "last_redemption",
    ),
)
# Default (earlier, current) run pairs to replay.
ADVISER_RUNS = (MergeRun(date(2025, 3, 15)), MergeRun(date(2025, 7, 15)))
CLIENT_RUNS = (
    MergeRun(date(2025, 3, 15), "FULL"),
    MergeRun(date(2025, 7, 15), start=date(2025, 2, 1)),
)


class MergeReplay(NamedTuple):
    """Table snapshots after each of two runs, plus every row with the `action` applied by the second run."""

    after_earlier: DataFrame
    after_current: DataFrame
    actions: DataFrame


def build_window_catalog(catalog: Catalog, run: MergeRun) -> Catalog:
    """Return a catalog that aggregates only the months in the run's window.

    Other months contribute only three dates per client, which are read on demand with a column-pruned scan.
    """
    if run.window == (date.min, date.max):
        return catalog
    inflows_df, redemptions_df = catalog.get_all(GROSS_INFLOWS, REDEMPTIONS)
    flow_dates_df = inflows_df.selectExpr(
        "client_id", "flow_date AS first_flow", "flow_date AS last_inflow"
    ).unionByName(
        redemptions_df.selectExpr(
            "client_id", "flow_date AS first_flow", "flow_date AS last_redemption"
        ),
        True,
    )
    window_catalog = catalog.within_months(
        {GROSS_INFLOWS: "flow_date", REDEMPTIONS: "flow_date"},
        *map(month_of, run.window),
    )
    return window_catalog.with_rows(FLOW_HISTORIES, build_flow_histories(flow_dates_df))


def merge_net_flow(
    table: MergedTable, store: Store, data_dir: str, run: MergeRun
) -> DataFrame:
    """Run one merge from the stored or landed fact tables and return each row with its merge action."""
    catalog = build_window_catalog(open_catalog(store.spark, data_dir, store.root), run)
    return table.merge(store, catalog.build(table.source), run)


def replay_runs(
    table: MergedTable,
    store: Store,
    today: Catalog,
    earlier: MergeRun,
    current: MergeRun,
) -> MergeReplay:
    """Replay two merge runs to show how late-arriving rows changed months that were already reported.

    `earlier` runs on the transactions loaded before its run date, then `current` runs on today's data. The replay
    writes to a separate table that is reset each time. The live table is neither read nor modified.
    """
    table = replace(table, name=f"replayed_{table.source.name}")
    with store.publishing() as txn:
        txn.forget(table.name)
    # Names and transfer valuations do not depend on a transaction's load date, so both runs share them.
    dimensions = (
        source
        for source in table.source.inputs
        if FLOW_LEDGER.name not in source.upstream()
    )
    run_concurrently(
        store.spark,
        *(partial(today.share, source) for source in (TRANSFER_DAYS, *dimensions)),
    )
    earlier_catalog = today.with_rows(TRANSFER_DAYS, today[TRANSFER_DAYS])
    for fact_table in (FLOW_LEDGER, ACCOUNT_MOVES):
        earlier_catalog = earlier_catalog.with_rows(
            fact_table, today[fact_table].where(loaded_before(earlier.run_date))
        )
    _, current_source_df = run_concurrently(
        store.spark,
        lambda: table.merge(
            store,
            build_window_catalog(earlier_catalog, earlier).build(table.source),
            earlier,
        ),
        lambda: build_window_catalog(today, current).build(table.source),
    )
    after_earlier_df = store.read(table.name)
    actions_df = table.merge(store, current_source_df, current)
    report_df = actions_df.select(
        *table.source.key, "action", *table.shown, "loaded_on", "row_hash"
    )
    return MergeReplay(after_earlier_df, store.read(table.name), report_df)


def net_flow_adviser_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: tuple[MergeRun, MergeRun] = ADVISER_RUNS,
) -> DataFrame:
    """Merge adviser net flow in two runs and return each row with the action applied by the second run."""
    return replay_runs(
        ADVISER_MERGE, Store(spark, out_dir), Catalog(spark, data_dir), *runs
    ).actions


def net_flow_client_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    runs: tuple[MergeRun, MergeRun] = CLIENT_RUNS,
) -> DataFrame:
    """Run a full load of client net flow, merge a recent window, and return each row with its merge action."""
    return replay_runs(
        CLIENT_MERGE, Store(spark, out_dir), Catalog(spark, data_dir), *runs
    ).actions
