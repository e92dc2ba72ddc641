"""Daily returns, rolling volatility and per-ticker performance figures.

All windows here are ``partitionBy(ticker).orderBy(date)``: they share one
exchange and one sort, and each partition holds one row per trading day of a
ticker, so no window ever sees an unbounded group.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import TRADING_DAYS, VOL_WINDOW
from riskloom.operators.prices import clean_prices


def by_date(key: str = "ticker") -> Window:
    return Window.partitionBy(key).orderBy("date")


def running(key: str = "ticker") -> Window:
    return by_date(key).rowsBetween(Window.unboundedPreceding, 0)


def daily_returns(prices: DataFrame, price_col: str = "adj_close", keep_first: bool = False) -> DataFrame:
    """Simple and log return against the previous row, however many days apart."""
    prev = F.lag(price_col).over(by_date())
    out = prices.select(
        "date",
        "ticker",
        (F.try_divide(F.col(price_col), prev) - 1).alias("daily_return"),
        F.log(F.try_divide(F.col(price_col), prev)).alias("log_return"),
        prev.isNotNull().alias("_has_prev"),
    )
    if not keep_first:
        out = out.where("_has_prev")
    return out.drop("_has_prev")


def returns_table(prices: DataFrame) -> DataFrame:
    """Stored returns: cleaned bars, then returns; a ticker's first row has none."""
    return daily_returns(clean_prices(prices))


def packed_returns(returns: DataFrame, value: str = "daily_return") -> DataFrame:
    """One row per ticker and year, with its ``days`` since 1970 and their returns ``r`` as arrays.

    Joins that send a ticker's returns to many places move some 9 bytes a
    return in this form, since keys are not repeated and equal calendars compress.
    """
    point = F.struct(F.unix_date("date").alias("day"), F.col(value).alias("r"))
    years = returns.groupBy("ticker", F.year("date").alias("year")).agg(F.sort_array(F.collect_list(point)).alias("points"))
    return years.select("ticker", "year", F.col("points.day").alias("days"), F.col("points.r").alias("r"))


def unpacked(packed: DataFrame) -> DataFrame:
    """A row for each ``date`` and its ``r`` of packed returns, beside their other columns."""
    others = [c for c in packed.columns if c not in ("days", "r")]
    points = packed.select(*others, F.explode(F.arrays_zip("days", "r")).alias("_point"))
    return points.select(*others, F.date_from_unix_date("_point.days").alias("date"), F.col("_point.r").alias("r"))


def with_volatility(
    returns: DataFrame, window: int = VOL_WINDOW, annualize: bool = True, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Returns and beside them the sample deviation of the last ``window`` rows, NULL where not all of them are present."""
    frame = by_date().rowsBetween(1 - window, 0)
    scale = math.sqrt(trading_days) if annualize else 1.0
    vol = F.when(
        F.count("daily_return").over(frame) == window,
        F.stddev_samp("daily_return").over(frame) * F.lit(scale),
    )
    return returns.withColumn("rolling_vol", vol)


def rolling_volatility(
    returns: DataFrame, window: int = VOL_WINDOW, annualize: bool = True, trading_days: int = TRADING_DAYS
) -> DataFrame:
    """Sample deviation of the last ``window`` rows, only where all of them are present."""
    vol = with_volatility(returns, window, annualize, trading_days)
    return vol.select("date", "ticker", "rolling_vol").where(F.col("rolling_vol").isNotNull())


def cumulative_growth(returns: DataFrame, key: str = "ticker", value: str = "daily_return") -> DataFrame:
    """Running product of ``1 + r`` (missing as 0): a growth factor, 1 not subtracted."""
    growth = F.product(1 + F.coalesce(F.col(value), F.lit(0.0))).over(running(key))
    return returns.select(key, "date", growth.alias("growth"))


def drawdown_series(levels: DataFrame, level: str, key: str = "ticker") -> DataFrame:
    """``level / running max - 1`` per key, with the key's minimum beside it."""
    peak = F.max(level).over(running(key))
    dd = F.col(level) / peak - 1
    out = levels.select(key, "date", dd.alias("drawdown"))
    return out.withColumn("max_drawdown", F.min("drawdown").over(Window.partitionBy(key)))


def sharpe(values: DataFrame, key: str, value: str, risk_free_rate: float = 0.0, trading_days: int = TRADING_DAYS) -> DataFrame:
    """``mean(x) / std(x) * sqrt(days)`` with ``x = r - rf/days``; NULL for a zero or undefined std."""
    x = F.col(value) - F.lit(risk_free_rate / trading_days)
    sd = F.stddev_samp(x)
    return values.groupBy(key).agg(
        F.when(sd > 0, F.avg(x) / sd * F.lit(math.sqrt(trading_days))).alias("sharpe")
    )


def date_by_ticker(returns: DataFrame, value: str = "daily_return") -> DataFrame:
    """Wide matrix with one row per date and one column per ticker, both in order; missing returns are NULL.

    The names are read first (one per ticker, as the result's header needs), so
    the number of columns has no limit of its own and rows are aggregated once.
    """
    named = returns.where("ticker IS NOT NULL")
    tickers = sorted(r["ticker"] for r in named.select("ticker").distinct().collect())
    return named.groupBy("date").pivot("ticker", tickers).agg(F.first(value)).orderBy("date")
