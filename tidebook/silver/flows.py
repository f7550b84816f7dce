"""Inflow and redemption fact tables: cash movements, plus client transfers valued at a wealth snapshot.

Amounts are signed throughout. Redemptions are negative, so net flow is always a plain sum.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.functions.measures import sum_or_zero
from tidebook.operators.asof import colocated_values_as_of, values_as_of
from tidebook.operators.joins import join_dimension
from tidebook.plans.catalog import Table
from tidebook.plans.rebuild import DrivingInput, Rebuild
from tidebook.plans.tallies import IncrementalAggregate
from tidebook.sources.landed import ACCOUNT_MOVES, CLIENT_SNAPSHOTS, FLOW_LEDGER

# A transfer within this many days of the sign-up date counts as a new account.
NEW_ACCOUNT_DAYS = 30

IS_TRANSFER = "kind = 'transferencia'"
IS_COMPLETED = "lower(trim(status)) = 'concluido'"
IS_CASH_INFLOW = "direction = 1 AND amount > 0"
IS_CASH_REDEMPTION = "direction = -1 AND amount < 0"

_AMOUNT_TYPE = "decimal(18,2)"
_CLIENT_DAY = ("client_id", "flow_date")


def _is_external_firm(code_col: str) -> Column:
    return F.coalesce(code_col, F.lit("")) == ""


def _get_completed_transfers(moves: DataFrame) -> DataFrame:
    completed = moves.where(f"{IS_TRANSFER} AND {IS_COMPLETED}").dropna(
        subset=["client_id", "move_date"]
    )
    return completed.selectExpr(
        "client_id", "move_date AS flow_date", "adviser_code", "origin_code"
    )


def value_transfer_days(
    moves: DataFrame, snapshots: DataFrame, colocated: bool = False
) -> DataFrame:
    """Look up the sign-up date and the first, previous and next wealth per client and day with a completed transfer.

    Set `colocated` when the snapshots are bucketed by client, to avoid shuffling them.
    """
    asof_join = colocated_values_as_of if colocated else values_as_of
    wealth_series = snapshots.selectExpr(
        "client_id",
        "snap_date AS flow_date",
        "adviser_code",
        "net_wealth",
        "signup_date",
    )
    joined = asof_join(
        _get_completed_transfers(moves),
        wealth_series,
        *_CLIENT_DAY,
        least_ever=["signup_date"],
    )
    wealth_cols = (
        F.col(f"{position}.net_wealth").cast(_AMOUNT_TYPE).alias(f"wealth_{position}")
        for position in ("first", "before", "after")
    )
    return joined.select(*_CLIENT_DAY, "signup_date", *wealth_cols)


def _union_cash_and_transfers(cash: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union ledger rows and valued transfers into a common fact table schema."""
    common_cols = ("client_id", "flow_date", "adviser_code")
    amount = F.col("amount").cast(_AMOUNT_TYPE)
    zero = F.lit(0).cast(_AMOUNT_TYPE)
    cash_rows = cash.select(
        *common_cols,
        F.col("channel").alias("origin"),
        F.lit("N/A").alias("transfer_type"),
        amount.alias("cash_amount"),
        zero.alias("transfer_amount"),
        amount.alias("total_amount"),
    )
    transfer_rows = transfers.select(
        *common_cols,
        F.lit("Transferência").alias("origin"),
        "transfer_type",
        zero.alias("cash_amount"),
        amount.alias("transfer_amount"),
        amount.alias("total_amount"),
    )
    return cash_rows.unionByName(transfer_rows)


def build_gross_inflows(
    ledger: DataFrame, moves: DataFrame, valued_days: DataFrame
) -> DataFrame:
    """Build one row per cash credit and per completed inbound transfer with a positive value.

    A new account is valued at its first snapshot. An older account transferred from another firm is valued at the
    first snapshot on or after the transfer date. Other transfers between internal advisers are excluded.
    """
    is_new_account = F.abs(F.datediff("flow_date", "signup_date")) <= NEW_ACCOUNT_DAYS
    transfers = (
        join_dimension(
            _get_completed_transfers(moves).where(~_is_external_firm("adviser_code")),
            valued_days,
            _CLIENT_DAY,
            "inner",
        )
        .where(
            F.isnotnull("signup_date")
            & (is_new_account | _is_external_firm("origin_code"))
        )
        .withColumn(
            "transfer_type",
            F.when(is_new_account, "nova conta").otherwise(
                "transferencia de escritorio"
            ),
        )
        .withColumn(
            "amount",
            F.when(is_new_account, F.col("wealth_first")).otherwise(
                F.col("wealth_after")
            ),
        )
    )
    return _union_cash_and_transfers(
        ledger.where(IS_CASH_INFLOW), transfers.where("amount > 0")
    )


def build_redemptions(
    ledger: DataFrame, moves: DataFrame, valued_days: DataFrame
) -> DataFrame:
    """Build one row per cash debit and per transfer to another firm, valued at the client's preceding snapshot."""
    outbound = _get_completed_transfers(moves).where(
        _is_external_firm("adviser_code") & ~_is_external_firm("origin_code")
    )
    transfers = join_dimension(outbound, valued_days, _CLIENT_DAY, "inner").selectExpr(
        *_CLIENT_DAY,
        "origin_code AS adviser_code",
        "'saída' AS transfer_type",
        "-wealth_before AS amount",
    )
    return _union_cash_and_transfers(
        ledger.where(IS_CASH_REDEMPTION), transfers.where("amount < 0")
    )


def total_by_origin(flows: DataFrame) -> DataFrame:
    """Aggregate the row count and total amount of either fact table by origin and transfer type."""
    return flows.groupBy("origin", "transfer_type").agg(
        F.count("*").alias("movements"),
        sum_or_zero("total_amount").alias("total_amount"),
    )


def _origin_totals_from_aggregate(tally: DataFrame) -> DataFrame:
    """Compute the `total_by_origin` result from an incremental aggregate with the same grouping keys."""
    return tally.groupBy("origin", "transfer_type").agg(
        F.sum("row_count").alias("movements"),
        sum_or_zero("total_amount").alias("total_amount"),
    )


TRANSFER_DAYS = Table(
    "transfer_days", value_transfer_days, (ACCOUNT_MOVES, CLIENT_SNAPSHOTS), shared=True
)
_INPUTS = (FLOW_LEDGER, ACCOUNT_MOVES, TRANSFER_DAYS)
GROSS_INFLOWS = Table(
    "gross_inflows", build_gross_inflows, _INPUTS, by_month="flow_date"
)
REDEMPTIONS = Table("redemptions", build_redemptions, _INPUTS, by_month="flow_date")
GROSS_INFLOWS_JOB = Rebuild(
    GROSS_INFLOWS,
    reports=(Table("inflow_origins", total_by_origin, (GROSS_INFLOWS,)),),
    tallies=(
        IncrementalAggregate(
            "inflow_origins",
            (("origin", "transfer_type"),),
            _origin_totals_from_aggregate,
            amounts=("total_amount",),
        ),
    ),
    bulk=DrivingInput(FLOW_LEDGER),
)
REDEMPTIONS_JOB = Rebuild(REDEMPTIONS, bulk=DrivingInput(FLOW_LEDGER))


def gross_inflows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the gross inflows, and report their totals by origin and transfer type."""
    return GROSS_INFLOWS_JOB.run(spark, data_dir, out_dir)


def redemptions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the redemptions: cash debits and outbound transfers."""
    return REDEMPTIONS_JOB.run(spark, data_dir, out_dir)
