"""Shrunk covariance per portfolio and the Euler split of portfolio risk.

The Ledoit-Wolf (2004) shrinkage toward a scaled identity uses the dates where
every held ticker of a portfolio has a return. It therefore differs by
portfolio, as it must: a slice of one global shrunk matrix would be a different
estimator. All it needs are sums over dates. So one task forms them for a year
and a block of portfolios, where a ticker's returns arrive once however many
portfolios hold it, and a portfolio then adds up its years.

The sums hold a product for each pair of tickers, and for more than ``PAIRED`` tickers
they outgrow the returns. These portfolios' returns (hot tickers salted) are gathered in one
task each; those with more than ``WIDE`` tickers are spread over many tasks.

For gathered returns only ``Sigma w`` is needed, never ``Sigma`` itself: ``S w = X'(X w) / n``, and
``sum(S_ij^2)`` is also the sum of squares of the products of all pairs of
dates, whose number the calendar bounds.

Ledoit-Wolf on ``n`` complete dates and ``p`` tickers, ``x`` centred per ticker::

    S = X'X / n                 mu = trace(S) / p          F = sum(S_ij^2)
    d2 = F / p - mu^2           b2 = (mean_t((sum_i x_ti^2)^2) - F) / (p n)
    delta = min(b2, d2) / d2 (0 when min(b2, d2) <= 0)
    Sigma = days * ((1 - delta) S + delta mu I)
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import TRADING_DAYS
from riskloom.operators.pairs import dates_by_tickers, pairwise_moments, return_matrix
from riskloom.operators.returns import packed_returns, unpacked
from riskloom.operators.skew import salted_fanout_join
from riskloom.session import materialize, materialize_observed

CONTRIBUTION_SCHEMA = (
    "portfolio_id long, ticker string, weight double, sigma_w double, portfolio_var double, "
    "shrinkage double, n_dates long, status string"
)
HISTORY_SCHEMA = f"{CONTRIBUTION_SCHEMA}, cutoff date, date date"
# Sums over the complete dates of a year, of returns ``x`` less each ticker's level and their sum of squares ``a`` a date.
SUMS_SCHEMA = "portfolio_id long, n long, x array<double>, xx array<double>, xa array<double>, a double, aa double"
PAIRED = 500
# Holdings whose sums one task forms.
BLOCK_HOLDINGS = 1_000_000
# Portfolios with more tickers are spread over tasks, each with about so many returns.
WIDE = 2_000
TASK_CELLS = 4_000_000
SAMPLE_VARIANCE_SCHEMA = "portfolio_id long, variance double"


def ledoit_wolf(x: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Shrunk covariance (not annualised), shrinkage ``delta`` and target scale ``mu``."""
    n, p = x.shape
    xc = x - x.mean(axis=0)
    s = xc.T @ xc / n
    mu = float(np.trace(s)) / p
    f = float((s * s).sum())
    d2 = f / p - mu * mu
    b2 = (float(((xc * xc).sum(axis=1) ** 2).mean()) - f) / (p * n)
    shrink = min(b2, d2)
    delta = shrink / d2 if shrink > 0 else 0.0
    return (1 - delta) * s + delta * mu * np.eye(p), delta, mu


def shrunk_product(x: np.ndarray, w: np.ndarray) -> tuple[np.ndarray, float]:
    """``Sigma w`` (not annualised) and the shrinkage ``delta`` of ``ledoit_wolf``, without forming ``Sigma``."""
    n, p = x.shape
    xc = x - x.mean(axis=0)
    gram = (xc @ xc.T if n < p else xc.T @ xc) / n
    squares = (xc * xc).sum(axis=1)
    delta, mu = shrinkage(n, p, squares.sum(), (gram * gram).sum(), (squares**2).sum())
    return (1 - delta) * (xc.T @ (xc @ w)) / n + delta * mu * w, delta


def shrinkage(n: int, p: int, total: float, f: float, fourth: float) -> tuple[float, float]:
    """``delta`` and ``mu`` from the sum of squares, ``F``, and the sum of the dates' squared sums of squares."""
    mu = total / (n * p)
    d2 = f / p - mu * mu
    shrink = min((fourth / n - f) / (p * n), d2)
    return (shrink / d2 if shrink > 0 else 0.0), mu


def contribution_rows(pid: int, tickers, w: np.ndarray, n: int, trading_days: int, product: Callable) -> pd.DataFrame:
    """The contributions of a portfolio with ``n`` complete dates, or the reason why there are none."""
    p = len(tickers)
    if p < 2 or n < 2:
        return pd.DataFrame(
            [{"portfolio_id": pid, "ticker": None, "weight": None, "sigma_w": None, "portfolio_var": None,
              "shrinkage": None, "n_dates": n, "status": "too_few_dates" if p >= 2 else "too_few_tickers"}]
        )
    sw, delta = product()
    sw = sw * trading_days
    return pd.DataFrame(
        {
            "portfolio_id": pid,
            "ticker": tickers,
            "weight": w,
            "sigma_w": sw,
            "portfolio_var": float(w @ sw),
            "shrinkage": delta,
            "n_dates": n,
            "status": "ok",
        }
    )


def _contributions(trading_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        _, tickers, wide = return_matrix(pdf)
        complete = wide[~np.isnan(wide).any(axis=1)]
        w = ticker_weights(pdf)
        return contribution_rows(int(pdf["portfolio_id"].iloc[0]), tickers, w, len(complete), trading_days, lambda: shrunk_product(complete, w))

    return run


def ticker_weights(rows: pd.DataFrame) -> np.ndarray:
    """The weights of one portfolio's tickers, in the tickers' order."""
    return rows.drop_duplicates("ticker").sort_values("ticker")["weight"].to_numpy(dtype=float)


class GrowingProduct:
    """``shrunk_product`` of the first ``n`` rows of ``x``, for one greater ``n`` after the other.

    The products of tickers, by far the most work, are carried on, so that each row's are formed once for all ``n``.
    """

    def __init__(self, x: np.ndarray, w: np.ndarray):
        self.x, self.w = x, w
        self.level = x.mean(axis=0) if len(x) else 0.0
        self.gram, self.n = np.zeros((len(w), len(w))), 0

    def upto(self, n: int) -> tuple[np.ndarray, float]:
        new = self.x[self.n:n] - self.level
        self.gram += new.T @ new
        self.n = n
        mean = self.x[:n].mean(axis=0)
        xc = self.x[:n] - mean
        gram = self.gram / n - np.outer(mean - self.level, mean - self.level)
        squares = (xc * xc).sum(axis=1)
        delta, mu = shrinkage(n, len(self.w), squares.sum(), (gram * gram).sum(), (squares**2).sum())
        return (1 - delta) * (xc.T @ (xc @ self.w)) / n + delta * mu * self.w, delta


def _past_contributions(trading_days: int, cutoffs: list):
    """``_contributions`` of the returns up to each cutoff, for the tickers that have one by then."""
    ends = np.array(cutoffs, dtype="datetime64[D]").astype(int)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days, tickers, wide = return_matrix(pdf)
        weights, known = ticker_weights(pdf), ~np.isnan(wide)
        first = np.where(known.any(axis=0), known.argmax(axis=0), len(days))
        parts, runs, held = [], [], None
        for cutoff, end in zip(cutoffs, np.searchsorted(days, ends, side="right")):
            now = np.flatnonzero(first < end)
            if len(now) < 2:
                continue
            if held is None or len(now) > len(held):
                held = now
                complete = np.flatnonzero(known[:, held].all(axis=1))
                x, w = wide[np.ix_(complete, held)], weights[held]
                # More tickers than dates: products of dates are smaller than those of tickers.
                product = GrowingProduct(x, w).upto if len(held) <= len(days) else lambda n, x=x, w=w: shrunk_product(x[:n], w)
            n = int(np.searchsorted(complete, end))
            if n < 2:
                continue
            sw, delta = product(n)
            parts.append((held, w, sw * trading_days))
            runs.append((float(w @ sw) * trading_days, delta, n, cutoff, dt.date(1970, 1, 1) + dt.timedelta(int(days[end - 1]))))
        if not runs:
            return pd.DataFrame(columns=[c.split()[0] for c in HISTORY_SCHEMA.split(", ")])
        held, w, sw = (np.concatenate(c) for c in zip(*parts))
        each = np.repeat(np.arange(len(runs)), [len(p[0]) for p in parts])
        variance, delta, n, cutoff, date = (np.array(c)[each] for c in zip(*runs))
        return pd.DataFrame({
            "portfolio_id": int(pdf["portfolio_id"].iloc[0]), "ticker": tickers.to_numpy()[held], "weight": w, "sigma_w": sw,
            "portfolio_var": variance, "shrinkage": delta, "n_dates": n, "status": "ok", "cutoff": cutoff, "date": date,
        })

    return run


def holding_returns(holdings: DataFrame, returns: DataFrame) -> DataFrame:
    """Every holding with its returns, packed by year: ``(portfolio_id, ticker, weight, days, r)``."""
    pairs = salted_fanout_join(holdings.select("portfolio_id", "ticker", "weight"), packed_returns(returns), "ticker", "portfolio_id")
    return pairs.select("portfolio_id", "ticker", "weight", "days", "r")


def risk_contributions(holdings: DataFrame, returns: DataFrame, trading_days: int = TRADING_DAYS, paired: int = PAIRED) -> DataFrame:
    """Per portfolio and kept holding: weight, ``(Sigma w)_i``, ``w' Sigma w``, shrinkage; plus status rows.

    ``returns`` is read several times and should come from a written table.
    """
    sizes = holdings.groupBy("portfolio_id").count()
    if (sizes.agg(F.max("count")).first()[0] or 0) <= paired:
        return summed_contributions(holdings, returns, trading_days)
    broad = materialize(sizes.where(F.col("count") > paired).select("portfolio_id"))
    narrow = summed_contributions(holdings.join(broad, "portfolio_id", "left_anti"), returns, trading_days)
    return narrow.unionByName(gathered_contributions(holdings.join(broad, "portfolio_id", "left_semi"), returns, trading_days))


def by_ticker(held: pd.DataFrame) -> pd.DataFrame:
    """Holdings in the order that the arrays of their sums have."""
    return held.drop_duplicates(["portfolio_id", "ticker"]).sort_values(["portfolio_id", "ticker"])


def _sums_of_year(held: pa.Table, packed: pa.Table) -> pa.Table:
    """The sums of ``SUMS_SCHEMA`` for each portfolio in ``held`` with complete dates in a year of packed returns."""
    found = []
    tickers = pc.unique(held["ticker"]).sort()
    packed = packed.filter(pc.is_in(packed["ticker"], value_set=tickers))
    if len(packed):
        held = by_ticker(held.select(["portfolio_id", "ticker", "level"]).to_pandas())
        day = pc.list_flatten(packed["days"]).to_numpy()
        day = day - day.min()
        seen = np.bincount(day) > 0
        row = np.repeat(pc.index_in(packed["ticker"], value_set=tickers).to_numpy(), pc.list_value_length(packed["days"]).to_numpy())
        wide = np.full((len(tickers), np.count_nonzero(seen)), np.nan)
        wide[row, (np.cumsum(seen) - 1)[day]] = pc.list_flatten(packed["r"]).to_numpy()
        ticker = pc.index_in(pa.array(held["ticker"], tickers.type), value_set=tickers).to_numpy()
        ids, starts = np.unique(held["portfolio_id"].to_numpy(), return_index=True)
        for pid, own, level in zip(ids, np.split(ticker, starts[1:]), np.split(held["level"].to_numpy(), starts[1:])):
            x = wide[own]
            x = x[:, ~np.isnan(x).any(axis=0)] - level[:, None]
            if x.shape[1]:
                a = (x * x).sum(axis=0)
                found.append((pid, x.shape[1], x.sum(axis=1), (x @ x.T)[np.triu_indices(len(x))], x @ a, a.sum(), a @ a))
    kinds = [pa.int64(), pa.int64(), *[pa.list_(pa.float64())] * 3, pa.float64(), pa.float64()]
    names = [c.split()[0] for c in SUMS_SCHEMA.split(", ")]
    return pa.table({name: pa.array([f[i] for f in found], kind) for i, (name, kind) in enumerate(zip(names, kinds))})


def shrunk_product_of_sums(sums: pd.DataFrame, w: np.ndarray) -> tuple[np.ndarray, float]:
    """``shrunk_product`` from the sums of one or more years."""
    n, p = int(sums["n"].sum()), len(w)
    mean, xa = np.sum(sums["x"].to_list(), axis=0) / n, np.sum(sums["xa"].to_list(), axis=0)
    xx = np.zeros((p, p))
    xx[np.triu_indices(p)] = np.sum(sums["xx"].to_list(), axis=0)
    xx += np.triu(xx, 1).T
    s, c, a = xx / n - np.outer(mean, mean), mean @ mean, sums["a"].sum()
    # A date's sum of squares around the means is a - 2 mean'x + c.
    fourth = sums["aa"].sum() + 4 * mean @ xx @ mean - 4 * mean @ xa + 2 * c * a - 3 * n * c * c
    delta, mu = shrinkage(n, p, a - n * c, (s * s).sum(), fourth)
    return (1 - delta) * s @ w + delta * mu * w, delta


def summed_contributions(holdings: DataFrame, returns: DataFrame, trading_days: int, block_holdings: int = BLOCK_HOLDINGS) -> DataFrame:
    """The result of ``grouped_contributions``, from sums that are formed year by year for blocks of portfolios."""
    # Returns less a level near their mean: their products lose no digits, and constant returns have none.
    levels = returns.groupBy("ticker").agg(F.avg("daily_return").alias("level"))
    # A small file may list millions of holdings: never broadcast them.
    held, size = materialize_observed(
        holdings.select("portfolio_id", "ticker", "weight").hint("merge").join(levels, "ticker"), {"n": F.count("*")})
    blocks = max(1, math.ceil(size["n"] / block_holdings))
    years = F.broadcast(returns.select(F.year("date").alias("year")).distinct())
    left = held.drop("weight").withColumn("block", F.pmod(F.xxhash64("portfolio_id"), F.lit(blocks)).cast("int")).crossJoin(years)
    right = packed_returns(returns).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    sums = left.groupBy("year", "block").cogroup(right.groupBy("year", "block")).applyInArrow(_sums_of_year, SUMS_SCHEMA)

    def contributions(own: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
        own = by_ticker(own)
        w = own["weight"].to_numpy(dtype=float)
        return contribution_rows(int(own["portfolio_id"].iloc[0]), own["ticker"], w, int(sums["n"].sum()), trading_days, lambda: shrunk_product_of_sums(sums, w))

    return held.groupBy("portfolio_id").cogroup(sums.groupBy("portfolio_id")).applyInPandas(contributions, CONTRIBUTION_SCHEMA)


def gathered_contributions(holdings: DataFrame, returns: DataFrame, trading_days: int = TRADING_DAYS, wide: int = WIDE) -> DataFrame:
    """``risk_contributions`` of portfolios with many tickers, each with all its returns in one place or in few."""
    sizes = holdings.groupBy("portfolio_id").count()
    if (sizes.agg(F.max("count")).first()[0] or 0) <= wide:
        return grouped_contributions(holding_returns(holdings, returns), trading_days)
    broad = materialize(sizes.where(F.col("count") > wide).select("portfolio_id"))
    narrow = grouped_contributions(holding_returns(holdings.join(broad, "portfolio_id", "left_anti"), returns), trading_days)
    return narrow.unionByName(spread_contributions(holding_returns(holdings.join(broad, "portfolio_id", "left_semi"), returns), trading_days))


def grouped_contributions(rows: DataFrame, trading_days: int) -> DataFrame:
    return rows.groupBy("portfolio_id").applyInPandas(_contributions(trading_days), CONTRIBUTION_SCHEMA)


def contribution_history(holdings: DataFrame, returns: DataFrame, cutoffs: list, trading_days: int = TRADING_DAYS) -> DataFrame:
    """``risk_contributions`` as runs at each of the ``cutoff`` dates would have given them, with the run's last ``date``.

    A portfolio's returns are gathered once for all runs. Runs with too few tickers or complete dates have no rows.
    """
    return holding_returns(holdings, returns).groupBy("portfolio_id").applyInPandas(_past_contributions(trading_days, cutoffs), HISTORY_SCHEMA)


def _date_products(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sum of the squared products of all pairs of dates from two blocks."""
    first, second = pdf["bi"].iloc[0], pdf["bj"].iloc[0]
    left = np.stack(pdf.loc[pdf["block"] == first, "x"].to_numpy()) if (pdf["block"] == first).any() else np.zeros((0, 1))
    right = np.stack(pdf.loc[pdf["block"] == second, "x"].to_numpy()) if (pdf["block"] == second).any() else np.zeros((0, 1))
    both = 1 if first == second else 2
    total = both * float(((left @ right.T) ** 2).sum()) if len(left) and len(right) else 0.0
    return pd.DataFrame({"portfolio_id": [int(pdf["portfolio_id"].iloc[0])], "total": [total]})


def spread_contributions(rows: DataFrame, trading_days: int, cells: int = TASK_CELLS) -> DataFrame:
    """The result of ``grouped_contributions`` for portfolios too wide for one task.

    Sums over tickers or dates are aggregates; the products of dates are computed
    for one pair of date blocks a task, each holding about ``cells`` returns.
    """
    rows = unpacked(materialize(rows))
    sizes = rows.groupBy("portfolio_id", "ticker").count().groupBy("portfolio_id").agg(F.count("*").alias("p"))
    per_date = rows.groupBy("portfolio_id", "date").agg(F.count("*").alias("held")).join(sizes, "portfolio_id")
    complete = rows.join(per_date.where("held = p").select("portfolio_id", "date"), ["portfolio_id", "date"], "left_semi")
    means = complete.groupBy("portfolio_id", "ticker").agg(F.avg("r").alias("mean"))
    x = materialize(complete.join(means, ["portfolio_id", "ticker"]).withColumn("x", F.col("r") - F.col("mean")))

    pair = F.struct("ticker", "x")
    dates = materialize(x.groupBy("portfolio_id", "date").agg(
        F.sum(F.col("x") * F.col("weight")).alias("port"), F.sum(F.col("x") * F.col("x")).alias("squares"),
        F.transform(F.array_sort(F.collect_list(pair)), lambda v: v["x"]).alias("x"),
    ))
    totals = dates.groupBy("portfolio_id").agg(F.count("*").alias("n"), F.sum("squares").alias("total"), F.sum(F.col("squares") ** 2).alias("fourth")).join(sizes, "portfolio_id")
    blocks = F.ceil(F.col("n") * F.col("p") / cells).cast("int")
    blocked = dates.join(totals.select("portfolio_id", blocks.alias("blocks")), "portfolio_id").withColumn("block", F.pmod(F.xxhash64("date"), F.col("blocks")).cast("int"))
    fanned = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "portfolio_id", "x", "block", F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"))
    products = fanned.groupBy("portfolio_id", "bi", "bj").applyInPandas(_date_products, "portfolio_id long, total double")
    squared = products.groupBy("portfolio_id").agg(F.sum("total").alias("squared"))

    n, p = F.col("n"), F.col("p")
    mu, f = F.col("total") / (n * p), F.col("squared") / (n * n)
    d2 = f / p - mu * mu
    shrink = F.least((F.col("fourth") / n - f) / (p * n), d2)
    level = totals.join(squared, "portfolio_id").select("portfolio_id", "n", "p", mu.alias("mu"), F.when(shrink > 0, shrink / d2).otherwise(0.0).alias("shrinkage"))
    products_of_w = x.join(dates.select("portfolio_id", "date", "port"), ["portfolio_id", "date"]).groupBy("portfolio_id", "ticker", "weight").agg(
        F.sum(F.col("x") * F.col("port")).alias("xw"))
    delta = F.col("shrinkage")
    sigma_w = trading_days * ((1 - delta) * F.col("xw") / n + delta * F.col("mu") * F.col("weight"))
    split = materialize(products_of_w.join(level.where("n > 1 AND p > 1"), "portfolio_id").withColumn("sigma_w", sigma_w))
    variance = split.groupBy("portfolio_id").agg(F.sum(F.col("weight") * F.col("sigma_w")).alias("portfolio_var"))
    ok = split.join(variance, "portfolio_id").select(
        "portfolio_id", "ticker", "weight", "sigma_w", "portfolio_var", "shrinkage", F.col("n").alias("n_dates"), F.lit("ok").alias("status"))
    few = sizes.join(totals.select("portfolio_id", "n"), "portfolio_id", "left").where((F.coalesce("n", F.lit(0)) < 2) | (p < 2)).select(
        "portfolio_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_dates"), F.when(p < 2, "too_few_tickers").otherwise("too_few_dates").alias("status"))
    return ok.unionByName(few, allowMissingColumns=True)


def asset_risk(contrib: DataFrame) -> DataFrame:
    """Euler split: ``w_i (Sigma w)_i / sigma_p`` and its share of ``sigma_p`` (0 when ``sigma_p`` is 0)."""
    ok = contrib.where(F.col("status") == "ok")
    vol = F.sqrt(F.greatest(F.col("portfolio_var"), F.lit(0.0)))
    mc = F.when(vol > 0, F.col("weight") * F.col("sigma_w") / vol).otherwise(F.lit(0.0))
    out = ok.select("portfolio_id", "ticker", "weight", mc.alias("marginal_contribution"), vol.alias("portfolio_vol"), "shrinkage")
    pct = F.when(F.col("portfolio_vol") > 0, F.col("marginal_contribution") / F.col("portfolio_vol")).otherwise(F.lit(0.0))
    return out.select(
        "portfolio_id", "ticker", "weight", "marginal_contribution", pct.alias("pct_contribution"), "portfolio_vol", "shrinkage"
    )


def too_few_dates(contrib: DataFrame) -> DataFrame:
    """Portfolios left out of attribution, with the reason and complete-date count."""
    return contrib.where(F.col("status") != "ok").select("portfolio_id", "status", "n_dates")


def sector_risk(assets: DataFrame, stocks: DataFrame) -> DataFrame:
    """Weight and risk share per portfolio and sector, in percent; unmapped or NULL sector is Unknown."""
    s = assets.join(stocks.select("ticker", "sector"), "ticker", "left").withColumn(
        "sector", F.coalesce("sector", F.lit("Unknown"))
    )
    return s.groupBy("portfolio_id", "sector").agg(
        (F.sum("weight") * 100).alias("weight"), (F.sum("pct_contribution") * 100).alias("risk_contribution_pct")
    )


def top_n(df: DataFrame, key: str, order, top: int, name: str = "rank") -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= top)


def var_attribution(assets: DataFrame, risk: DataFrame) -> DataFrame:
    """Each holding's share of the portfolio's 95% historical VaR and CVaR."""
    j = assets.join(risk.select("portfolio_id", "var_95", "cvar_95"), "portfolio_id")
    return j.select(
        "portfolio_id",
        "ticker",
        "pct_contribution",
        (F.col("pct_contribution") * F.col("var_95")).alias("var_contribution"),
        (F.col("pct_contribution") * F.col("cvar_95")).alias("cvar_contribution"),
    )


def _sample_variance(trading_days: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pid = int(pdf["portfolio_id"].iloc[0])
        weights = pdf.drop_duplicates("ticker").set_index("ticker")["weight"].sort_index()
        wide = dates_by_tickers(pdf)
        names = [t for t in weights.index if t in wide.columns]
        m = pairwise_moments(wide[names], names, names)
        m = m[m["covariance"].notna()]
        if m.empty:
            return pd.DataFrame({"portfolio_id": [pid], "variance": [None]})
        var = float((weights[m["a"]].to_numpy() * weights[m["b"]].to_numpy() * m["covariance"].to_numpy()).sum())
        return pd.DataFrame({"portfolio_id": [pid], "variance": [var * trading_days]})

    return run


def sample_volatility(holdings: DataFrame, returns: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Portfolio variance from pairwise (unshrunk) annualised covariances of its holdings."""
    rows = holding_returns(holdings, returns)
    var = rows.groupBy("portfolio_id").applyInPandas(_sample_variance(trading_days), SAMPLE_VARIANCE_SCHEMA)
    vol = F.when(F.col("variance") >= 0, F.sqrt("variance")).when(F.col("variance").isNotNull(), F.lit(0.0))
    return var.select("portfolio_id", "variance", vol.alias("volatility"))
