"""Wide daily macro table, as-of matching, and the macro overlay on market volatility.

The macro table has one row per calendar date that any series observed, so it
is bounded by the calendar (a few hundred rows a year) whatever the size of the
price panel. Windows ordered by date alone (forward fill, previous-row change,
as-of carry) run only over this date axis, never over the ticker panel; the
panel meets it through an equi-join on date, which Spark may broadcast because
the date axis is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import nan_to_null, safe_corr, strip_ws

MACRO_SERIES = ("cash_rate", "cpi", "unemployment", "aud_usd", "iron_ore_price")
# Slow series carry their last value forward; market series are never filled.
FILLED_SERIES = ("cash_rate", "cpi", "unemployment")


def normalize_points(points: DataFrame) -> DataFrame:
    """Known series only, names trimmed and lower-cased, NaN and NULL values dropped."""
    p = points.select(
        F.lower(strip_ws("series")).alias("series"),
        "obs_date",
        nan_to_null("value").alias("value"),
        "loaded_at",
    )
    return p.where(F.col("series").isin(*MACRO_SERIES) & F.col("value").isNotNull())


def latest_points(points: DataFrame) -> DataFrame:
    """Per ``(series, obs_date)`` the value loaded last; among equal load times the larger value."""
    p = normalize_points(points)
    won = p.groupBy("series", "obs_date").agg(F.max(F.struct("loaded_at", "value")).alias("w"))
    return won.select("series", "obs_date", F.col("w.loaded_at").alias("loaded_at"), F.col("w.value").alias("value"))


def widen(latest: DataFrame) -> DataFrame:
    """One row per observed date with a column per series (NULL where unobserved)."""
    return latest.groupBy(F.col("obs_date").alias("date")).agg(
        *[F.max(F.when(F.col("series") == s, F.col("value"))).alias(s) for s in MACRO_SERIES]
    )


def fill_slow_series(wide: DataFrame) -> DataFrame:
    """Forward-fill the slow series in date order over the (calendar-bounded) macro table."""
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return wide.select(
        "date", *[F.last(s, ignorenulls=True).over(w).alias(s) if s in FILLED_SERIES else F.col(s) for s in MACRO_SERIES]
    )


def macro_table(points: DataFrame) -> DataFrame:
    """The stored wide daily macro table."""
    return fill_slow_series(widen(latest_points(points)))


def asof_table(macro: DataFrame, dates: DataFrame) -> DataFrame:
    """For each date of ``dates``, the whole macro row with the greatest date on or before it.

    Dates before any macro row get NULLs. Built over the union of the two date
    axes only (both calendar-bounded): macro rows sort before query dates of the
    same day, and ``last(..., ignorenulls)`` carries the latest macro row forward.
    """
    row = F.struct(F.col("date").alias("macro_date"), *MACRO_SERIES)
    m = macro.select("date", F.lit(0).alias("_side"), row.alias("_m"))
    q = dates.select("date").distinct().select("date", F.lit(1).alias("_side"), F.lit(None).cast(m.schema["_m"].dataType).alias("_m"))
    w = Window.orderBy("date", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = m.unionByName(q).withColumn("_asof", F.last("_m", ignorenulls=True).over(w))
    out = carried.where(F.col("_side") == 1)
    return out.select("date", F.col("_asof.macro_date").alias("macro_date"), *[F.col(f"_asof.{s}").alias(s) for s in MACRO_SERIES])


def asof_join(panel: DataFrame, macro: DataFrame) -> DataFrame:
    """Each panel row beside the latest macro row on or before its date (equi-join on date)."""
    return panel.join(asof_table(macro, panel.select("date")), "date", "left")


def macro_correlation(market: DataFrame, macro: DataFrame, value: str = "market_vol") -> DataFrame:
    """Pearson correlation of the market series with each macro level, matched as of each date."""
    matched = asof_join(market, macro)
    stacked = matched.select(
        value,
        F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.col(s).alias("level")) for s in MACRO_SERIES])).alias("p"),
    )
    return stacked.groupBy(F.col("p.series").alias("series")).agg(safe_corr(value, F.col("p.level")).alias("correlation"))


def rate_changes(macro: DataFrame) -> DataFrame:
    """Macro rows whose cash rate differs from the previous row's (both present)."""
    prev = F.lag("cash_rate").over(Window.orderBy("date"))
    c = macro.select("date", "cash_rate", (F.col("cash_rate") - prev).alias("change"))
    return c.where(F.col("change").isNotNull() & (F.col("change") != 0)).select(
        F.col("date").alias("event_date"), "cash_rate", "change"
    )


def latest_macro(macro: DataFrame) -> DataFrame:
    """Newest macro row's cash rate and exchange rate, with the cash-rate move from the row before."""
    w = Window.orderBy(F.desc("date"))
    ranked = macro.select("date", "cash_rate", "aud_usd", F.lead("cash_rate").over(w).alias("_prev"), F.row_number().over(w).alias("_rn"))
    return ranked.where("_rn = 1").select("date", "cash_rate", "aud_usd", (F.col("cash_rate") - F.col("_prev")).alias("cash_rate_change"))
