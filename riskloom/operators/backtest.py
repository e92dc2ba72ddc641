"""Looking back on portfolio risk: VaR exceptions, event stress and risk figures as of earlier dates."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from fractions import Fraction

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import TRADING_DAYS, utc_date
from riskloom.operators.portfolio import drawdown
from riskloom.operators.returns import running
from riskloom.operators.skew import salted_fanout_join
from riskloom.session import materialize

FORECAST_DAYS = 252
EVENT_ROWS = 5
EVENT_SPAN_DAYS = 10


EXCEPTIONS = "portfolio_id long, n_days long, exceptions_95 long, exceptions_99 long, worst_excess_95 double, worst_excess_99 double"


def _exceptions(days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        losses = -pdf.sort_values("date")["portfolio_return"].to_numpy(dtype=float)
        row = {"portfolio_id": pdf["portfolio_id"].iloc[0], "n_days": len(losses) - days}
        if row["n_days"] < 1:
            return pd.DataFrame(columns=[c.split()[0] for c in EXCEPTIONS.split(", ")])
        past, now = sliding_window_view(losses, days)[:-1], losses[days:]
        for q in (95, 99):
            position = (days - 1) * Fraction(q, 100)
            k = int(position)
            around = np.partition(past, [k, min(k + 1, days - 1)], axis=1)
            forecast = around[:, k]
            if position > k:
                forecast = forecast + (around[:, k + 1] - forecast) * float(position - k)
            beyond = (now - forecast)[now > forecast]
            row[f"exceptions_{q}"] = len(beyond)
            row[f"worst_excess_{q}"] = beyond.max() if len(beyond) else None
        return pd.DataFrame([row])

    return run


def var_exceptions(series: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Per portfolio, how often and how far losses exceeded the VaR of the ``days`` rows before.

    Dates with fewer earlier rows have no forecast; portfolios without any forecast have no row.
    """
    known = series.where(F.col("portfolio_return").isNotNull())
    return known.groupBy("portfolio_id").applyInPandas(_exceptions(days), EXCEPTIONS)


def event_returns(series: DataFrame, events: DataFrame, rows: int = EVENT_ROWS, span: int = EVENT_SPAN_DAYS) -> DataFrame:
    """Return and worst day of each portfolio over the first ``rows`` dates from each event day on.

    ``series`` has every portfolio on every date of one calendar, so the dates
    of an event's window are chosen once, from the calendar.
    """
    days = events.select("event_date").distinct().select(
        "event_date", F.explode(F.sequence("event_date", F.date_add("event_date", span))).alias("date")
    )
    first = Window.partitionBy("event_date").orderBy("date")
    window = days.join(series.select("date").distinct(), "date").withColumn("_row", F.row_number().over(first)).where(F.col("_row") <= rows)
    return series.join(window, "date").groupBy("event_date", "portfolio_id").agg(
        F.count("*").alias("n_days"),
        (F.product(1 + F.col("portfolio_return")) - 1).alias("event_return"),
        F.min("portfolio_return").alias("worst_day_return"),
    )


HISTORY = "portfolio_id long, cutoff date, date date, volatility double, var_95 double, cvar_95 double, var_99 double, cvar_99 double, sharpe double, drawdown double"


def _tail(ordered: list[float], level: float) -> tuple[float, float]:
    """Interpolated quantile of sorted losses, and the mean loss at or beyond it."""
    position = (len(ordered) - 1) * Fraction(str(level))
    k = int(position)
    var = ordered[k] + (ordered[k + 1] - ordered[k]) * float(position - k) if position > k else ordered[k]
    beyond = ordered[bisect_left(ordered, var):]
    return var, sum(beyond) / len(beyond) if beyond else var


def _month_ends(pdf: pd.DataFrame) -> pd.DataFrame:
    """Risk figures of one portfolio at each month's end, from one pass over its days."""
    days = pdf.sort_values("date")
    months = [d.year * 12 + d.month for d in days["date"]]
    ordered, growth, peak, worst = [], 1.0, None, None
    mean = squares = 0.0
    held, rows = None, []
    for i, (date, r, traded) in enumerate(zip(days["date"], days["portfolio_return"].tolist(), days["traded"].tolist())):
        insort(ordered, -r)
        step = r - mean
        mean += step / (i + 1)
        squares += step * (r - mean)
        growth *= 1 + r
        peak = growth if peak is None else max(peak, growth)
        if peak:
            worst = min(growth / peak - 1, 0.0 if worst is None else worst)
        held = date if traded else held
        if held and (i + 1 == len(months) or months[i + 1] != months[i]):
            sd = math.sqrt(squares / i) if i else None
            year = math.sqrt(TRADING_DAYS)
            sharpe = mean / sd * year if sd else None
            rows.append((date, held, sd if sd is None else sd * year, *_tail(ordered, 0.95), *_tail(ordered, 0.99), sharpe, worst))
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in HISTORY.split(", ")[1:]])
    out.insert(0, "portfolio_id", pdf["portfolio_id"].iloc[0])
    return out


def month_end_risk(series: DataFrame, daily: DataFrame | None = None) -> DataFrame:
    """The risk summary as a run at each month's last date would have given it, with that ``cutoff``.

    ``series`` has each portfolio on every date of one calendar, ``daily`` the dates on which some
    holding has a return (by default those that ``series`` marks as ``traded``): they date a run's row,
    and a portfolio takes part from its first one on.
    A portfolio's days are read once; its losses are kept in order, so that each month's quantiles are looked up.
    """
    if daily is not None:
        traded = daily.select("portfolio_id", "date", F.lit(True).alias("traded"))
        series = series.join(traded, ["portfolio_id", "date"], "left").na.fill(False, ["traded"])
    return series.groupBy("portfolio_id").applyInPandas(_month_ends, HISTORY)


def track_record(history: DataFrame, returns: DataFrame) -> DataFrame:
    """What each portfolio returned day by day with the holdings stored at the time.

    ``history`` has the accepted holdings with the time ``valid_from`` of their submission. A
    submission counts from the day after it on, so the last one of a day decides, and a missing return counts 0.
    Holdings without any return ever give no rows while they are held.
    """
    returns = materialize(returns.select("ticker", "date", "daily_return"))
    in_order = Window.partitionBy("portfolio_id").orderBy("day")
    submissions = history.groupBy("portfolio_id", utc_date("valid_from").alias("day")).agg(F.max("valid_from").alias("valid_from"))
    last_date = F.lit(returns.agg(F.max("date")).first()[0]).cast("date")
    until = F.least(F.coalesce(F.lead("day").over(in_order), last_date), last_date)
    held = submissions.select("portfolio_id", "valid_from", F.date_add("day", 1).alias("first"), until.alias("until")).where("first <= until")
    traded = history.join(returns, "ticker", "left_semi").select("portfolio_id", "valid_from").distinct()
    held = materialize(held.join(traded, ["portfolio_id", "valid_from"], "left_semi"))

    calendar = F.broadcast(returns.select("date").distinct())
    days = held.select("portfolio_id", "valid_from", F.explode(F.sequence("first", "until")).alias("date")).join(calendar, "date")
    # Ticker and month as one key: a period meets only the months that it covers.
    months = F.explode(F.sequence(F.trunc("first", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    tickers = history.join(held, ["portfolio_id", "valid_from"]).select("portfolio_id", "valid_from", "first", "until", "weight", "ticker", months)
    tickers = tickers.withColumn("spot", F.struct("ticker", "month")).drop("ticker", "month")
    values = returns.select(F.struct("ticker", F.trunc("date", "month").alias("month")).alias("spot"), "date", "daily_return")
    paid = salted_fanout_join(tickers, values, "spot", "portfolio_id").where(F.col("date").between(F.col("first"), F.col("until")))
    sums = paid.groupBy("portfolio_id", "date").agg(F.sum(F.col("weight") * F.col("daily_return")).alias("portfolio_return"))
    series = days.join(sums, ["portfolio_id", "date"], "left").na.fill(0.0, ["portfolio_return"])
    grown = series.withColumn("growth", F.product(1 + F.col("portfolio_return")).over(running("portfolio_id")))
    return grown.select(
        "portfolio_id", "date", F.col("valid_from").alias("held_since"), "portfolio_return", "growth", drawdown(F.col("growth"), "portfolio_id").alias("drawdown")
    )
