"""The client-month feature table: point-in-time features for each client as of each month end."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null
from tidebook.functions.periods import month_index, month_of, yyyymm

MONTHS_AHEAD = (1, 2, 3)

# Scale-free measures of the direction, frequency and size of a client's cash flows.
FEATURES = {
    "debit_tilt_3m": "ln((debits_3m + 1) / (credits_3m + 1))",
    "debit_tilt_12m": "ln((debits_12m + 1) / (credits_12m + 1))",
    "debit_tilt_ever": "ln((debits_ever + 1) / (credits_ever + 1))",
    "activity_3m": "log1p(debits_3m + credits_3m)",
    "activity_12m": "log1p(debits_12m + credits_12m)",
    "has_moved": "double(usual_log_size IS NOT NULL)",
    "log_flow_size": "coalesce(double(usual_log_size), 0)",
    "log_wealth": "log1p(greatest(wealth, 0))",
    "wealth_trend": "coalesce(try_divide(double(wealth - wealth_before), abs(wealth) + abs(wealth_before)), 0)",
    "was_active": "IF(is_active, 1d, 0d)",
}


def filter_cash_movements(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows with a known direction."""
    return ledger.where("direction IN (1, -1)")


def _aggregate_client_months(
    ledger: DataFrame, snapshots: DataFrame, known_before: date
) -> DataFrame:
    flows = filter_cash_movements(ledger).selectExpr(
        "client_id", "flow_date AS day", "amount"
    )
    positions = snapshots.selectExpr(
        "client_id",
        "snap_date AS day",
        "net_wealth",
        "is_active",
        "true AS is_snapshot",
    )
    events = flows.unionByName(positions, allowMissingColumns=True).where(
        F.col("day") < known_before
    )
    return events.groupBy("client_id", yyyymm("day").alias("yyyymm")).agg(
        F.expr("sum(amount) AS net"),
        F.expr("count_if(amount < 0) AS debits"),
        F.expr("count_if(amount > 0) AS credits"),
        F.expr("max(IF(amount < 0, day, NULL)) AS last_debit"),
        F.expr("max(net_wealth) AS wealth"),
        F.expr("every(is_active) AS is_active"),
        F.expr("any(is_snapshot) AS has_snapshot"),
    )


def build_features(
    ledger: DataFrame, snapshots: DataFrame, known_before: date
) -> DataFrame:
    """Build one row per client and month with a snapshot, using only rows dated before `known_before`.

    Besides `FEATURES`, the result includes the labels `net_1` to `net_3`, the net cash flow of the following
    months. A label is complete only where `is_month_complete` is true for its horizon.
    """
    client_window = Window.partitionBy("client_id").orderBy("month_no")
    lookback_windows = {
        "3m": client_window.rangeBetween(-2, 0),
        "12m": client_window.rangeBetween(-11, 0),
        "ever": client_window,
    }
    rolling_counts = {
        f"{name}_{period}": F.sum(name).over(window)
        for period, window in lookback_windows.items()
        for name in ("debits", "credits")
    }
    labels = {
        f"net_{horizon}": zero_if_null(
            F.sum("net").over(client_window.rangeBetween(horizon, horizon))
        )
        for horizon in MONTHS_AHEAD
    }
    history_stats = {
        "usual_log_size": F.avg(F.log(F.abs("net"))).over(client_window),
        "wealth_before": F.avg("wealth").over(client_window.rangeBetween(-3, -1)),
        "last_debit": F.max("last_debit").over(client_window),
    }
    monthly = _aggregate_client_months(ledger, snapshots, known_before).withColumns(
        {
            "month_no": month_index("yyyymm"),
            "net": F.col("net").cast("double"),
            "wealth": F.col("wealth").cast("double"),
        }
    )
    return (
        monthly.withColumns(rolling_counts | labels | history_stats)
        .where("has_snapshot")
        .selectExpr(
            "client_id",
            "yyyymm",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
            *labels,
            "wealth",
            "debits_12m",
            "last_debit",
        )
    )


def is_latest(known_before: date) -> Column:
    """Return whether a row belongs to the latest month, the one containing the day before `known_before`."""
    return F.col("yyyymm") == month_of(known_before - timedelta(days=1))


def is_month_complete(months_ahead: int, known_before: date) -> Column:
    """Return whether the month `months_ahead` months after a row's `yyyymm` ended before `known_before`."""
    return (
        month_index("yyyymm") + months_ahead
        < known_before.year * 12 + known_before.month - 1
    )
