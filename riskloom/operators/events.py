"""Event studies: mean volatility in the rows just before and just after events.

For an event on day ``e`` and window ``w``, "before" is the last ``w`` rows
dated in ``[e - 2w days, e)`` and "after" the first ``w`` rows in ``[e, e + 2w
days]`` (the event day counts as after). The calendar range is turned into an
equi-join: each event is exploded into its ``4w + 1`` candidate days, which
meet the series on date, so no inequality join is ever planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EVENT_WINDOW = 5


def event_days(events: DataFrame, window: int = EVENT_WINDOW) -> DataFrame:
    """``(event_date, date, side)`` for every calendar day an event's window can use."""
    span = 2 * window
    d = events.select("event_date", F.explode(F.sequence(F.lit(-span), F.lit(span))).alias("_off"))
    return d.select(
        "event_date",
        F.date_add("event_date", F.col("_off")).alias("date"),
        F.when(F.col("_off") < 0, F.lit("before")).otherwise(F.lit("after")).alias("side"),
    )


def window_means(series: DataFrame, events: DataFrame, value: str, keys: list[str], window: int = EVENT_WINDOW) -> DataFrame:
    """Per key and event: mean of the ``window`` nearest rows on each side, and their difference.

    Only keys with at least one row near an event appear.
    """
    days = event_days(events.select("event_date").distinct(), window)
    hits = series.select(*keys, "date", value).join(days, "date")
    nearest = Window.partitionBy(*keys, "event_date", "side").orderBy(
        F.when(F.col("side") == "before", -F.datediff("date", "event_date")).otherwise(F.datediff("date", "event_date"))
    )
    kept = hits.withColumn("_rn", F.row_number().over(nearest)).where(F.col("_rn") <= window)
    means = kept.groupBy(*keys, "event_date").agg(
        F.avg(F.when(F.col("side") == "before", F.col(value))).alias("vol_before"),
        F.avg(F.when(F.col("side") == "after", F.col(value))).alias("vol_after"),
    )
    return means.withColumn("vol_change", F.col("vol_after") - F.col("vol_before"))


def event_study(series: DataFrame, events: DataFrame, value: str, window: int = EVENT_WINDOW) -> DataFrame:
    """Every event row (its own columns kept) with before/after means of a date-keyed series."""
    means = window_means(series, events, value, [], window)
    return events.join(means, "event_date", "left")
