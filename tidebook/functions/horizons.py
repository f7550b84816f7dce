"""Window helpers for the seven reporting horizons: month, rolling 3/6/12 months, and quarter/half/year to date.

The windows expect a `yyyymm` column and at most a few rows per entity and month, so that partition size
is bounded by the number of months.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.functions.measures import zero_if_null, safe_divide
from tidebook.functions.periods import month_index, period_index

# Horizon name -> length in months.
ROLLING_HORIZONS = {"3m": 3, "6m": 6, "12m": 12}
TO_DATE_HORIZONS = {"qtd": 3, "htd": 6, "ytd": 12}
HORIZONS = ("month", *ROLLING_HORIZONS, *TO_DATE_HORIZONS)

EntityKey = Sequence[Column | str]


def trailing_rows_window(entity_key: EntityKey, num_rows: int) -> WindowSpec:
    """Return a window over an entity's last `num_rows` rows. Missing months extend the time span it covers."""
    return (
        Window.partitionBy(*entity_key).orderBy("yyyymm").rowsBetween(1 - num_rows, 0)
    )


def trailing_months_window(entity_key: EntityKey, months: int) -> WindowSpec:
    """Return a window over an entity's last `months` calendar months, including all rows of the current month."""
    return (
        Window.partitionBy(*entity_key)
        .orderBy(month_index("yyyymm"))
        .rangeBetween(1 - months, 0)
    )


def period_to_date_window(entity_key: EntityKey, period_months: int) -> WindowSpec:
    """Return a window over an entity's rows since the start of the quarter (3), half-year (6) or year (12)."""
    return Window.partitionBy(
        *entity_key, period_index("yyyymm", period_months)
    ).orderBy("yyyymm")


def moving_mean(value: Column | str, window: WindowSpec) -> Column:
    """Return the unrounded mean of the non-null values in the window."""
    return safe_divide(F.sum(value).over(window), F.count(value).over(window))


def _growth_factor(rate: Column | str) -> Column:
    return F.product(zero_if_null(rate) + 1)


def compound_rates(rate: Column | str, window: WindowSpec) -> Column:
    """Compound the rates in the window, treating null as 0. Uses a product to support losses of 100% or more."""
    return _growth_factor(rate).over(window) - 1


def compound_trailing_rates(
    rate: Column | str, entity_key: EntityKey, num_rows: Column, max_rows: int
) -> Column:
    """Compound an entity's last `num_rows` rates, where `num_rows` varies per row between 1 and `max_rows`."""
    growth = _growth_factor(rate)
    window = Window.partitionBy(*entity_key).orderBy("yyyymm")
    return (
        F.element_at(
            F.array(
                *(
                    growth.over(window.rowsBetween(-lookback, 0))
                    for lookback in range(max_rows)
                )
            ),
            num_rows,
        )
        - 1
    )


def unpivot_horizons(metrics_by_horizon: Mapping[str, Mapping[str, Column]]) -> Column:
    """Generate one row per horizon from `{horizon: {column name: value}}`."""
    structs = (
        F.struct(
            F.lit(horizon).alias("horizon"),
            *(value.alias(name) for name, value in metrics.items())
        )
        for horizon, metrics in metrics_by_horizon.items()
    )
    return F.inline(F.array(*structs))
