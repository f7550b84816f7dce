"""As-of lookups: find the nearest observation on or before, and on or after, a given date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def values_as_of(
    asked: DataFrame,
    series: DataFrame,
    by: str,
    day: str,
    least_ever: Sequence[str] = (),
) -> DataFrame:
    """Return as-of values for each distinct `(by, day)` in `asked`, to be joined back on those two columns.

    The structs `before`, `after` and `first` hold the remaining columns of the key's latest observation on or before
    that day, its next one on or after that day, and its earliest overall. Same-day ties resolve to the minimum struct,
    and null fields in it stay null. Each `least_ever` column holds its minimum over all of the key's rows.

    Lookups and observations are pre-aggregated to one timeline row per key and day, so each window partition is
    bounded by the number of days, however many rows a key has on either side.
    """
    value_struct = F.struct(*series.drop(by, day, *least_ever).columns)
    lookup_keys = asked.select(by, day, F.lit(True).alias("is_asked"))
    timeline = (
        series.select(by, day, value_struct.alias("seen"), *least_ever)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .dropna(subset=[by, day])
        .groupBy(by, day)
        .agg(*(F.min(name).alias(name) for name in ("seen", "is_asked", *least_ever)))
        # Spark pushes this semi join below the aggregate when the key set is small enough to broadcast.
        .join(asked.select(by).distinct(), by, "left_semi")
    )
    asc_window, desc_window = (
        Window.partitionBy(by).orderBy(order(day)) for order in (F.asc, F.desc)
    )
    unbounded_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    filled_timeline = timeline.select(
        by,
        day,
        "is_asked",
        F.last("seen", ignorenulls=True).over(asc_window).alias("before"),
        F.last("seen", ignorenulls=True).over(desc_window).alias("after"),
        F.first("seen", ignorenulls=True).over(unbounded_window).alias("first"),
        *(F.min(name).over(unbounded_window).alias(name) for name in least_ever),
    )
    return filled_timeline.where("is_asked").drop("is_asked")


def colocated_values_as_of(
    asked: DataFrame,
    series: DataFrame,
    by: str,
    day: str,
    least_ever: Sequence[str] = (),
) -> DataFrame:
    """Compute `values_as_of` for a `series` that is bucketed by its key, shuffling only the lookup keys.

    A union with the lookup keys would lose the bucketing. Instead, each key's observations are collected into a sorted
    array with one element per day, which is searched for each of that key's lookups.
    """
    value_struct = F.struct(*series.drop(by, day, *least_ever).columns)
    min_aggs = [F.min(name).alias(name) for name in least_ever]
    # Deduplicating on the key alone would give this side its own partitioning, and Spark might shuffle `series` to match.
    lookup_keys = asked.select(by, day).dropna().distinct()
    matched_series = series.dropna(subset=day).join(lookup_keys, by, "left_semi")
    daily = matched_series.groupBy(by, day).agg(
        F.min(value_struct).alias("seen"), *min_aggs
    )
    timelines = daily.groupBy(by).agg(
        F.sort_array(F.collect_list(F.struct(day, "seen"))).alias("timeline"), *min_aggs
    )
    num_on_or_before = F.size(
        F.filter("timeline", lambda point: point[day] <= F.col(day))
    )
    num_before = F.size(F.filter("timeline", lambda point: point[day] < F.col(day)))
    indices = {"before": num_on_or_before - 1, "after": num_before, "first": F.lit(0)}
    as_of_columns = (
        F.get("timeline", index).seen.alias(name) for name, index in indices.items()
    )
    return lookup_keys.join(timelines, by, "left").select(
        by, day, *as_of_columns, *least_ever
    )
