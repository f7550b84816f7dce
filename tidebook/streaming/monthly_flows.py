"""Maintain monthly cash totals per adviser as ledger rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import MONEY_TYPE, sum_or_zero
from tidebook.functions.periods import yyyymm
from tidebook.silver.flows import IS_CASH_INFLOW, IS_CASH_REDEMPTION
from tidebook.sources.landed import FLOW_LEDGER
from tidebook.sources.store import Store
from tidebook.streaming.runtime import (
    REPLAY_WAVES,
    UpsertSink,
    run_available_now,
    replay_in_waves,
)

MONTHLY_CASH = "live_monthly_cash"


def aggregate_monthly_cash(ledger_df: DataFrame) -> DataFrame:
    """Aggregate cash totals by adviser and month from a batch or streaming DataFrame.

    No watermark is set, because late-arriving rows must always be counted. State is one row per adviser and month.
    """
    inflow = sum_or_zero("amount", where=F.expr(IS_CASH_INFLOW))
    redeemed = sum_or_zero("amount", where=F.expr(IS_CASH_REDEMPTION))
    return ledger_df.groupBy("adviser_code", yyyymm("flow_date").alias("yyyymm")).agg(
        F.count("*").alias("movements"),
        inflow.alias("inflow"),
        redeemed.alias("redeemed"),
        (inflow + redeemed).cast(MONEY_TYPE).alias("net_flow"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def update_monthly_cash(store: Store, input_dir: str) -> None:
    """Incrementally update the stored totals from the Parquet ledger files in `input_dir`."""
    ledger_df = FLOW_LEDGER.watch(store.spark, input_dir)
    sink = UpsertSink(
        store, MONTHLY_CASH, ("adviser_code", "yyyymm"), partition="yyyymm"
    )
    run_available_now(aggregate_monthly_cash(ledger_df), store, MONTHLY_CASH, sink)


def stream_monthly_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    waves: int = REPLAY_WAVES,
) -> DataFrame:
    """Replay the ledger as a stream in load order, and return the final totals."""
    store = Store(spark, out_dir)
    for input_dir in replay_in_waves(
        store, MONTHLY_CASH, FLOW_LEDGER.read(spark, data_dir), "loaded_at", waves
    ):
        update_monthly_cash(store, input_dir)
    return store.read(MONTHLY_CASH)
