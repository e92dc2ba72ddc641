"""Holdings validation, portfolio return series and portfolio risk figures.

All figures are grouped by ``portfolio_id``; one job summarises every
portfolio. The return series runs on the whole universe calendar: a day on
which no holding traded enters VaR as a zero return.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import TRADING_DAYS, WEIGHT_TOLERANCE, norm_ticker
from riskloom.functions.quantiles import grouped_quantiles, quantile_columns
from riskloom.operators.returns import running
from riskloom.session import materialize, materialize_observed

# Standard normal quantile z and the CVaR multiplier phi(z) / (1 - c) at each confidence level.
GAUSSIAN_MULTIPLIERS = {
    0.95: (1.6448536270, 2.0627128075),
    0.99: (2.3263478740, 2.6652142203),
}
CONFIDENCE_LEVELS = (0.95, 0.99)
# Holdings that one task keeps in memory.
BLOCK_HOLDINGS = 4_000_000


def latest_submission(holdings: DataFrame) -> DataFrame:
    """Rows of each portfolio's newest submission, tickers normalised."""
    newest = F.max("submitted_at").over(Window.partitionBy("portfolio_id"))
    h = holdings.withColumn("_newest", newest).where(F.col("submitted_at") == F.col("_newest"))
    return h.select("portfolio_id", norm_ticker("ticker").alias("ticker"), "weight", "submitted_at")


def submission_checks(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One row per portfolio's newest submission with its rejection reason (NULL if accepted)."""
    return judge_submissions(latest_submission(holdings), portfolios)


def judge_submissions(rows: DataFrame, portfolios: DataFrame) -> DataFrame:
    """One row per submission among ``rows`` (tickers normalised) with its rejection reason (NULL if accepted)."""
    known = portfolios.select("portfolio_id").distinct().withColumn("_known", F.lit(True))
    per = rows.groupBy("portfolio_id", "submitted_at").agg(
        F.sum("weight").alias("weight_sum"),
        F.count("*").alias("_rows"),
        F.count_distinct("ticker").alias("_tickers"),
        F.count("ticker").alias("_named"),
    )
    per = per.join(known, "portfolio_id", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_portfolio"))
        .when(F.col("_tickers") < F.col("_named"), F.lit("duplicate_ticker"))
        .when(F.abs(F.col("weight_sum") - 1) > WEIGHT_TOLERANCE, F.lit("weights_not_one"))
    )
    return per.select("portfolio_id", "submitted_at", reason.alias("reason"), "weight_sum")


def holdings_violations(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    return submission_checks(holdings, portfolios).where(F.col("reason").isNotNull())


def current_holdings(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Accepted newest submissions: ``(portfolio_id, ticker, weight)``, weights as given."""
    ok = submission_checks(holdings, portfolios).where(F.col("reason").isNull()).select("portfolio_id")
    return latest_submission(holdings).join(ok, "portfolio_id", "left_semi").select("portfolio_id", "ticker", "weight")


def holdings_history(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Every accepted submission's holdings with the period in which they were the stored ones.

    A rejected submission changes nothing; ``valid_to`` is NULL for the holdings still stored.
    """
    rows = holdings.select("portfolio_id", norm_ticker("ticker").alias("ticker"), "weight", "submitted_at")
    accepted = judge_submissions(rows, portfolios).where(F.col("reason").isNull() & F.col("submitted_at").isNotNull())
    following = F.lead("submitted_at").over(Window.partitionBy("portfolio_id").orderBy("submitted_at"))
    periods = accepted.select("portfolio_id", "submitted_at", following.alias("valid_to"))
    return rows.join(periods, ["portfolio_id", "submitted_at"]).select(
        "portfolio_id", "ticker", "weight", F.col("submitted_at").alias("valid_from"), "valid_to"
    )


def equal_weights(holdings: DataFrame, portfolios: DataFrame) -> DataFrame:
    """``1 / n`` per ticker of each portfolio's newest ticker list; repeated tickers reject the list."""
    latest = latest_submission(holdings).join(portfolios.select("portfolio_id"), "portfolio_id", "left_semi")
    whole = Window.partitionBy("portfolio_id")
    marked = latest.withColumn("_n", F.count("*").over(whole)).withColumn(
        "_dups", F.count("*").over(Window.partitionBy("portfolio_id", "ticker"))
    )
    bad = marked.where((F.col("_dups") > 1) | F.col("ticker").isNull()).select("portfolio_id").distinct()
    good = marked.join(bad, "portfolio_id", "left_anti")
    return good.select("portfolio_id", "ticker", (F.lit(1.0) / F.col("_n")).alias("weight"))


def packed_holdings(holdings: DataFrame) -> DataFrame:
    """One row per portfolio with its tickers and their weights as arrays: about half the memory where rows are sorted."""
    lists = holdings.groupBy("portfolio_id").agg(F.collect_list(F.struct("ticker", "weight")).alias("held"))
    return lists.select("portfolio_id", F.col("held.ticker").alias("tickers"), F.col("held.weight").alias("weights"))


def unpacked_holdings(packed: pa.Table) -> pa.Table:
    packed = packed.combine_chunks()
    each = np.repeat(np.arange(len(packed)), pc.list_value_length(packed["tickers"]).to_numpy())
    return pa.table({
        "portfolio_id": packed["portfolio_id"].take(pa.array(each)),
        "ticker": pc.list_flatten(packed["tickers"]),
        "weight": pc.list_flatten(packed["weights"]),
    })


def _sums_by_day(held: pa.Table, returns: pa.Table) -> pa.Table:
    """Weighted returns of the portfolios in ``held`` on every day in ``returns``, and whether a holding ``traded``.

    A day without any known product of weight and return has NULL.
    """
    held = unpacked_holdings(held)
    day = np.unique(returns["date"].cast("int32").to_numpy())
    tickers, ids = pc.unique(held["ticker"]), pc.unique(held["portfolio_id"])
    returns = returns.filter(pc.is_in(returns["ticker"], value_set=tickers))
    ticker = pc.index_in(held["ticker"], value_set=tickers).to_numpy()
    portfolio = pc.index_in(held["portfolio_id"], value_set=ids).to_numpy()
    weight = held["weight"].cast("float64")
    spot = np.searchsorted(day, returns["date"].cast("int32").to_numpy()) * len(tickers) + pc.index_in(returns["ticker"], value_set=tickers).to_numpy()

    def by_day(of_returns: np.ndarray) -> np.ndarray:
        return np.bincount(spot, of_returns, len(day) * len(tickers)).reshape(len(day), len(tickers))

    def by_portfolio(of_holdings: np.ndarray, of_returns: np.ndarray) -> np.ndarray:
        sums = [np.bincount(portfolio, of_holdings * now[ticker], len(ids)) for now in by_day(of_returns)]
        return np.concatenate([np.empty(0), *sums])

    total = by_portfolio(weight.fill_null(0.0).to_numpy(), returns["r"].fill_null(0.0).to_numpy())
    traded = by_portfolio(np.ones(len(held)), np.ones(len(returns))) > 0
    known = traded
    if weight.null_count or returns["r"].null_count:
        known = by_portfolio(weight.is_valid().to_numpy().astype(float), returns["r"].is_valid().to_numpy().astype(float)) > 0
    return pa.table({
        "portfolio_id": ids.take(pa.array(np.tile(np.arange(len(ids)), len(day)))),
        "date": pa.array(np.repeat(day, len(ids)).astype(np.int32)).cast("date32"),
        "portfolio_return": pa.array(total, mask=~known),
        "traded": pa.array(traded),
    })


def _traded_sums(held: pa.Table, returns: pa.Table) -> pa.Table:
    """``_sums_by_day`` on the days on which a holding traded."""
    sums = _sums_by_day(held, returns)
    return sums.filter(sums["traded"]).drop_columns("traded")


def weighted_returns(holdings: DataFrame, returns: DataFrame, block_holdings: int = BLOCK_HOLDINGS) -> DataFrame:
    """Sum of ``weight * daily_return`` per portfolio and date, on dates some holding has a return."""
    return sum_by_month(holdings, returns, _traded_sums, "", block_holdings)


def sum_by_month(holdings: DataFrame, returns: DataFrame, sums: Callable, more: str, block_holdings: int) -> DataFrame:
    """What ``sums`` makes of holdings and returns: ``portfolio_id``, ``date``, ``portfolio_return`` and ``more``.

    A task sums one month for a block of portfolios. So a return travels once a block and
    a holding once a month, and neither goes to every place where the two meet.
    ``returns`` is read twice and should come from a written table.
    """
    held, size = materialize_observed(holdings.where("ticker IS NOT NULL").select("portfolio_id", "ticker", "weight"), {"n": F.count("*")})
    blocks = max(1, math.ceil(size["n"] / block_holdings))
    values = returns.select("ticker", "date", F.col("daily_return").alias("r"), F.trunc("date", "month").alias("month"))
    months = F.broadcast(returns.select(F.trunc("date", "month").alias("month")).distinct())
    left = packed_holdings(held).withColumn("block", F.pmod(F.xxhash64("portfolio_id"), F.lit(blocks)).cast("int")).crossJoin(months)
    right = values.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    kind = holdings.schema["portfolio_id"].dataType.simpleString()
    return left.groupBy("month", "block").cogroup(right.groupBy("month", "block")).applyInArrow(
        sums, f"portfolio_id {kind}, date date, portfolio_return double{more}")


def return_series(holdings: DataFrame, returns: DataFrame, block_holdings: int = BLOCK_HOLDINGS) -> DataFrame:
    """Portfolio return on every calendar date, a missing holding return counting 0, and whether a holding ``traded``.

    Portfolios none of whose tickers has a return are left out. The task that sums
    a month knows all its dates, so the series is complete without a join. It is
    written once, since most uses read it in several branches.
    """
    days = materialize(sum_by_month(holdings, returns, _sums_by_day, ", traded boolean", block_holdings).na.fill(0.0, ["portfolio_return"]))
    idle = days.groupBy("portfolio_id").agg(F.bool_or("traded").alias("traded")).where("NOT traded")
    return days.join(F.broadcast(idle.select("portfolio_id")), "portfolio_id", "left_anti")


def drawdown(growth, key: str):
    """Fall from the highest growth so far; NULL while that is zero, after a total loss on the first day."""
    return F.try_divide(growth, F.max(growth).over(running(key))) - 1


def drawdown_series(series: DataFrame, key: str = "portfolio_id", value: str = "portfolio_return") -> DataFrame:
    """``G_t / max(G_s, s <= t) - 1`` with ``G`` the compounded growth; the peak starts at ``G_1``."""
    growth = F.product(1 + F.col(value)).over(running(key))
    g = series.withColumn("_g", growth)
    return g.select(key, "date", drawdown(F.col("_g"), key).alias("drawdown"))


def historical_var(series: DataFrame, key: str = "portfolio_id", value: str = "portfolio_return", levels=CONFIDENCE_LEVELS) -> DataFrame:
    """Per key, VaR (interpolated quantile of losses) and CVaR (mean loss at or beyond VaR)."""
    losses = series.select(key, (-F.col(value)).alias("loss"))
    names = [f"var_{int(round(c * 100))}" for c in levels]
    var = grouped_quantiles(losses, [key], "loss", list(levels), names)
    tail = losses.join(var, key)
    aggs = []
    for name in names:
        cname = "c" + name
        aggs.append(F.max(name).alias(name))
        aggs.append(F.coalesce(F.avg(F.when(F.col("loss") >= F.col(name), F.col("loss"))), F.max(name)).alias(cname))
    return tail.groupBy(key).agg(*aggs)


def risk_summary(series: DataFrame, last_dates: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Annualised volatility, historical VaR/CVaR at 95% and 99%, Sharpe and maximum drawdown.

    Every window here is partitioned by portfolio, so the series is exchanged
    once; the quantile ranks, the compounding and the final aggregate all run
    on that one partitioning.
    """
    r = F.col("portfolio_return")
    names = [f"var_{int(round(c * 100))}" for c in CONFIDENCE_LEVELS]
    s = quantile_columns(series.withColumn("loss", -r), ["portfolio_id"], "loss", list(CONFIDENCE_LEVELS), names)
    growth = F.product(1 + r).over(running("portfolio_id"))
    s = s.withColumn("_g", growth)
    s = s.withColumn("_dd", drawdown(F.col("_g"), "portfolio_id"))
    sd = F.stddev_samp(r)
    aggs = [
        (sd * F.lit(math.sqrt(trading_days))).alias("volatility"),
        F.when(sd > 0, F.avg(r) / sd * F.lit(math.sqrt(trading_days))).alias("sharpe"),
        F.min("_dd").alias("drawdown"),
    ]
    for name in names:
        aggs.append(F.max(name).alias(name))
        aggs.append(F.coalesce(F.avg(F.when(F.col("loss") >= F.col(name), F.col("loss"))), F.max(name)).alias("c" + name))
    out = s.groupBy("portfolio_id").agg(*aggs).join(last_dates, "portfolio_id")
    return out.select(
        "portfolio_id", "date", "volatility", "var_95", "cvar_95", "var_99", "cvar_99", "sharpe", "drawdown"
    )


def parametric_var(series: DataFrame, key: str = "portfolio_id", value: str = "portfolio_return") -> DataFrame:
    """Gaussian one-day VaR ``-mu + z s`` and CVaR ``-mu + s phi(z)/(1-c)``; NULL without a sample std."""
    stats = series.groupBy(key).agg(F.avg(value).alias("_mu"), F.stddev_samp(value).alias("_s"))
    cols = []
    for c in CONFIDENCE_LEVELS:
        z, k = GAUSSIAN_MULTIPLIERS[c]
        tag = int(round(c * 100))
        cols.append(F.when(F.col("_s").isNotNull(), -F.col("_mu") + F.lit(z) * F.col("_s")).alias(f"var_{tag}"))
        cols.append(F.when(F.col("_s").isNotNull(), -F.col("_mu") + F.lit(k) * F.col("_s")).alias(f"cvar_{tag}"))
    return stats.select(key, *cols)


def var_by_regime(series: DataFrame, overview: DataFrame) -> DataFrame:
    """Historical 95% VaR per portfolio over the days of each market regime."""
    days = series.join(overview.select("date", "market_regime"), "date")
    losses = days.select("portfolio_id", "market_regime", (-F.col("portfolio_return")).alias("loss"))
    var = grouped_quantiles(losses, ["portfolio_id", "market_regime"], "loss", [0.95], ["var_95"])
    n = losses.groupBy("portfolio_id", "market_regime").agg(F.count("*").alias("n_days"))
    return n.join(var, ["portfolio_id", "market_regime"]).select("portfolio_id", "market_regime", "n_days", "var_95")


def sector_exposure(holdings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Sum of weights per portfolio and sector over listed holdings; a NULL sector stays NULL."""
    listed = holdings.join(stocks.select("ticker", "sector"), "ticker")
    return listed.groupBy("portfolio_id", "sector").agg(F.sum("weight").alias("total_weight"))
