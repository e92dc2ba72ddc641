"""Macro jobs: the wide macro table and its overlay on market volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expr import strip_ws
from riskloom.operators import events as EV
from riskloom.operators import macro as MC
from riskloom.plans import market
from riskloom.session import materialize
from riskloom.sources.tables import read_table


def macro(spark: SparkSession, base: str) -> DataFrame:
    return MC.macro_table(read_table(spark, base, "macro_points"))


def macro_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Wide daily macro table: newest value per series and date, slow series forward-filled."""
    return macro(spark, base)


def macro_asof_join(spark: SparkSession, base: str) -> DataFrame:
    """Each volatility row beside the latest macro row on or before its date.

    The panel is written once: its distinct dates feed the calendar-sized
    as-of table, and the panel then meets that small table on date without
    computing the volatility chain a second time.
    """
    vol = materialize(market.volatility(spark, base))
    j = MC.asof_join(vol, macro(spark, base))
    return j.select("ticker", "date", "rolling_vol", "macro_date", *MC.MACRO_SERIES)


def vol_macro_join(spark: SparkSession, base: str) -> DataFrame:
    """Volatility rows beside the macro values of exactly the same date (no as-of carry)."""
    m = macro(spark, base).select("date", "cash_rate", "cpi", "aud_usd", "iron_ore_price")
    return market.regimes(spark, base).join(m, "date", "left").select(
        "date", "ticker", "rolling_vol", "regime", "cash_rate", "cpi", "aud_usd", "iron_ore_price"
    )


def macro_vs_volatility(spark: SparkSession, base: str) -> DataFrame:
    m = macro(spark, base).select("date", "cash_rate", "cpi", "aud_usd", "iron_ore_price")
    mv = market.market_volatility(spark, base).withColumnRenamed("market_vol", "avg_rolling_vol")
    return mv.join(m, "date", "left").select("date", "avg_rolling_vol", "cash_rate", "cpi", "aud_usd", "iron_ore_price")


def macro_volatility_correlation(spark: SparkSession, base: str) -> DataFrame:
    return MC.macro_correlation(market.market_volatility(spark, base), macro(spark, base))


def rate_events(spark: SparkSession, base: str) -> DataFrame:
    return MC.rate_changes(macro(spark, base))


def rate_event_study(spark: SparkSession, base: str) -> DataFrame:
    """Market volatility in the five rows before and after each cash-rate change."""
    study = EV.event_study(market.market_volatility(spark, base), rate_events(spark, base), "market_vol")
    return study.select("event_date", "cash_rate", "change", "vol_before", "vol_after", "vol_change")


def ticker_event_window(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, volatility in its five rows before and after each cash-rate change."""
    means = EV.window_means(market.volatility(spark, base), rate_events(spark, base), "rolling_vol", ["ticker"])
    return means.select("ticker", "event_date", "vol_before", "vol_after", "vol_change")


def market_event_study(spark: SparkSession, base: str) -> DataFrame:
    """Market volatility around each listed market event day."""
    ev = read_table(spark, base, "market_events").groupBy("event_date").agg(
        F.count_distinct(F.lower(strip_ws("event_type"))).alias("n_types")
    )
    study = EV.event_study(market.market_volatility(spark, base), ev, "market_vol")
    return study.select("event_date", "n_types", "vol_before", "vol_after", "vol_change")


def latest_macro(spark: SparkSession, base: str) -> DataFrame:
    return MC.latest_macro(macro(spark, base))

