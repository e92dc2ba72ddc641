"""How portfolio returns move with the share market, the exchange rate and the iron ore price, taken together."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.macro import asof_table

FACTORS = ("market", "aud_usd", "iron_ore")


def factor_returns(returns: DataFrame, macro: DataFrame) -> DataFrame:
    """One row per date of the return panel on which all ``FACTORS`` are known."""
    market = returns.groupBy("date").agg(F.avg("daily_return").alias("market"))
    so_far = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    levels = macro.select("date", *[F.last(c, ignorenulls=True).over(so_far).alias(c) if c in ("aud_usd", "iron_ore_price") else F.col(c) for c in macro.columns if c != "date"])
    matched = asof_table(levels, market).join(market, "date")
    before = lambda c: F.lag(c).over(Window.orderBy("date"))
    change = lambda c: F.when(before(c) > 0, F.col(c) / before(c) - 1)
    return matched.select("date", "market", change("aud_usd").alias("aud_usd"), change("iron_ore_price").alias("iron_ore")).dropna()


def factor_exposure(series: DataFrame, factors: DataFrame) -> DataFrame:
    """Least-squares coefficients of each portfolio's returns on all factors at once, with an intercept.

    Every portfolio has a return on every date, so all regressions share one small
    table of factors, a row a date. Solving it once gives each date's share in
    each coefficient, and a portfolio's coefficients are then plain sums over its returns.
    Without a unique solution they are NULL; ``r_squared`` also for constant returns.
    """
    table = factors.orderBy("date").toPandas()
    x = table[list(FACTORS)].to_numpy(dtype=float)
    x = x - x.mean(axis=0) if len(x) else x
    scale = np.sqrt((x * x).sum(axis=0))
    unique = len(x) > len(FACTORS) and (scale > 0).all() and np.linalg.matrix_rank(x / scale, tol=1e-9) == len(FACTORS)
    shares = np.linalg.pinv(x / scale).T / scale if unique else np.full_like(x, np.nan)
    rows = [(d, *map(float, s), *map(float, c)) for d, s, c in zip(table["date"], shares, x)]
    schema = "date date, " + ", ".join(f"{kind}_{f} double" for kind in ("share", "centred") for f in FACTORS)
    days = series.sparkSession.createDataFrame(rows, schema)

    r = F.when(F.col("share_market").isNotNull(), F.col("portfolio_return"))
    sums = [F.sum(F.col(f"{kind}_{f}") * r).alias(f"{kind}_{f}") for kind in ("share", "centred") for f in FACTORS]
    total = F.when(F.min(r) < F.max(r), F.var_pop(r) * F.count(r)).alias("total")
    fitted = series.join(days, "date", "left").groupBy("portfolio_id").agg(F.count(r).alias("n_days"), *sums, total)
    explained = functools.reduce(Column.__add__, [F.col(f"share_{f}") * F.col(f"centred_{f}") for f in FACTORS])
    known = lambda c: F.when(F.lit(bool(unique)), c)
    betas = [known(F.col(f"share_{f}")).alias(f"beta_{f}") for f in FACTORS]
    return fitted.select("portfolio_id", "n_days", *betas, known(explained / F.col("total")).alias("r_squared"))
