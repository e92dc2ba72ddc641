"""Pairwise return statistics without forming pairs of rows.

A self-join on date would emit ``dates x tickers^2`` rows. Instead tickers are
hashed into blocks and each *pair of blocks* becomes one group: its task fills
a dense date-by-ticker matrix and obtains the statistics of some hundred tickers
with some hundred others at a time with matrix products. With ``M`` the presence
mask and ``X`` the zero-filled returns, ``M'M`` counts shared dates and ``X'M``,
``(X*X)'M``, ``X'X`` give the sums each pair needs over exactly its shared dates
(pairwise deletion). Each ticker's returns travel, packed, to as many groups as
there are blocks; a block holds thousands of tickers, so that these are few, and
memory per task is bounded by the block size, not by the universe.
"""

from __future__ import annotations

import datetime as dt
import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from riskloom.operators.returns import packed_returns
from riskloom.session import materialize

BLOCK_TICKERS = 8192
# A few hundred tickers already occupy several tasks.
SMALL_BLOCK, SMALL_BLOCKS = 64, 4
# Tickers on either side of one matrix product.
SLICE = 512
# A pair's deviation sum below this fraction of its second moment counts as a constant side.
CONSTANT_TOLERANCE = 1e-12

PAIR_SCHEMA = "ticker_a string, ticker_b string, n_obs long, covariance double, correlation double"
PEER_SCHEMA = "ticker string, peer string, correlation double"


def return_matrix(rows: pd.DataFrame) -> tuple[np.ndarray, pd.Index, np.ndarray]:
    """Packed returns as days since 1970, tickers, both sorted, and their matrix with NaN where a ticker has none."""
    day = np.concatenate(rows["days"].to_list())
    first = int(day.min())
    seen = np.bincount(day - first) > 0
    ticker, tickers = pd.factorize(rows["ticker"], sort=True)
    wide = np.full((np.count_nonzero(seen), len(tickers)), np.nan)
    wide[(np.cumsum(seen) - 1)[day - first], np.repeat(ticker, [len(d) for d in rows["days"]])] = np.concatenate(rows["r"].to_list())
    return np.flatnonzero(seen) + first, tickers, wide


def dates_by_tickers(rows: pd.DataFrame) -> pd.DataFrame:
    """Packed returns as a matrix with sorted dates and tickers, NaN where a ticker has none; each occurs once a date."""
    days, tickers, wide = return_matrix(rows)
    dates = [dt.date(1970, 1, 1) + dt.timedelta(int(d)) for d in days]
    return pd.DataFrame(wide, index=pd.Index(dates, dtype=object), columns=tickers)


def from_first(x: np.ndarray) -> np.ndarray:
    """Each column less its first observation.

    Covariance does not change, and a side that is constant on the shared dates has an exactly zero deviation sum.
    """
    return x - np.nan_to_num(x[(~np.isnan(x)).argmax(axis=0), np.arange(x.shape[1])])


def moments(xa: np.ndarray, xb: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared dates, sample covariance and correlation of every column of ``xa`` with every one of ``xb``."""
    ma, mb = ~np.isnan(xa), ~np.isnan(xb)
    xa, xb = np.where(ma, xa, 0.0), np.where(mb, xb, 0.0)
    fa, fb = ma.astype(float), mb.astype(float)
    n = fa.T @ fb
    sa, sb = xa.T @ fb, fa.T @ xb
    saa, sbb = (xa * xa).T @ fb, fa.T @ (xb * xb)
    sab = xa.T @ xb
    with np.errstate(divide="ignore", invalid="ignore"):
        dev_ab = sab - sa * sb / n
        dev_aa = saa - sa * sa / n
        dev_bb = sbb - sb * sb / n
        cov = np.where(n >= 2, dev_ab / (n - 1), np.nan)
        const_a = dev_aa <= CONSTANT_TOLERANCE * saa
        const_b = dev_bb <= CONSTANT_TOLERANCE * sbb
        corr = np.where((n >= 2) & ~const_a & ~const_b, dev_ab / np.sqrt(dev_aa * dev_bb), np.nan)
    return n, cov, np.clip(corr, -1.0, 1.0)


def pairwise_moments(wide: pd.DataFrame, left: list[str], right: list[str]) -> pd.DataFrame:
    """Sample covariance and correlation for every ``(a, b)``, ``a`` in ``left``, ``b`` in ``right``, that shares dates.

    ``wide`` is date-by-ticker with NaN for missing returns.
    """
    n, cov, corr = moments(from_first(wide[left].to_numpy(dtype=float)), from_first(wide[right].to_numpy(dtype=float)))
    a, b = np.nonzero(n)
    return pd.DataFrame({
        "a": np.asarray(left, dtype=object)[a], "b": np.asarray(right, dtype=object)[b],
        "n_obs": n[a, b].astype(np.int64), "covariance": cov[a, b], "correlation": corr[a, b],
    })


def block_slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    """Statistics of a block pair, slice by slice: names in order, positions of either side's tickers, and ``moments``.

    Every two tickers meet in one slice; if both sides are the same tickers, each pair is in it twice.
    """
    pdf = pd.concat(list(batches), ignore_index=True)
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    wide = dates_by_tickers(pdf)
    block = pdf.drop_duplicates("ticker").set_index("ticker")["block"][wide.columns].to_numpy()
    del pdf
    names, x = wide.columns.to_numpy(dtype=object), from_first(wide.to_numpy())
    left, right = np.flatnonzero(block == bi), np.flatnonzero(block == bj)
    for i in range(0, len(left), SLICE):
        for j in range(i if bi == bj else 0, len(right), SLICE):
            a, b = left[i:i + SLICE], right[j:j + SLICE]
            yield names, a, b, *moments(x[:, a], x[:, b])


def _block_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for names, left, right, n, cov, corr in block_slices(batches):
        once = n > 0
        if left[0] == right[0]:
            once &= left[:, None] <= right
        i, j = np.nonzero(once)
        a, b = left[i], right[j]
        yield pd.DataFrame({
            "ticker_a": names[np.minimum(a, b)], "ticker_b": names[np.maximum(a, b)],
            "n_obs": n[i, j].astype(np.int64), "covariance": cov[i, j], "correlation": corr[i, j],
        })


def best_peers(corr: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the ``top`` greatest values of each row, NaN left out and the earlier column first among equals."""
    value = np.where(np.isnan(corr), -np.inf, corr)
    k = min(top, value.shape[1])
    least = -np.partition(-value, k - 1, axis=1)[:, k - 1:k]
    row, column = np.nonzero((value >= least) & (value > -np.inf))
    order = np.lexsort((column, -value[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < top
    return row[kept], column[kept]


def _block_peers(top: int, min_obs: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [pd.DataFrame({"ticker": [], "peer": [], "correlation": []})]
        for names, left, right, n, _, corr in block_slices(batches):
            corr = np.where((n >= min_obs) & (left[:, None] != right), corr, np.nan)
            sides = [(left, right, corr)] if left[0] == right[0] else [(left, right, corr), (right, left, corr.T)]
            for own, others, c in sides:
                i, j = best_peers(c, top)
                found.append(pd.DataFrame({"ticker": names[own[i]], "peer": names[others[j]], "correlation": c[i, j]}))
        ranked = pd.concat(found[1:] or found).sort_values(["correlation", "peer"], ascending=[False, True])
        yield ranked.groupby("ticker").head(top)

    return run


def block_pairs(returns: DataFrame, value: str, block_tickers: int) -> GroupedData:
    """Packed returns grouped by pair of ticker blocks; each row goes to every pair that its block is part of."""
    r = materialize(packed_returns(returns.where(F.col(value).isNotNull() & F.col("ticker").isNotNull()), value))
    tickers = r.select("ticker").distinct().count()
    blocks = max(1, math.ceil(tickers / block_tickers), min(SMALL_BLOCKS, math.ceil(tickers / SMALL_BLOCK)))
    r = r.withColumn("block", F.pmod(F.xxhash64("ticker"), F.lit(blocks)).cast("int"))
    fanned = r.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "ticker", "days", "r", "block",
        F.least("block", "other").alias("bi"), F.greatest("block", "other").alias("bj"),
    )
    return fanned.groupBy("bi", "bj")


def pair_statistics(returns: DataFrame, value: str = "daily_return", block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Every unordered ticker pair ``a <= b`` (diagonal included) with shared-date count,
    sample covariance and Pearson correlation over the shared dates."""
    return block_pairs(returns, value, block_tickers).applyInPandas(_block_pairs, PAIR_SCHEMA)


def correlation_pairs(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("ticker_a") < F.col("ticker_b")).select("ticker_a", "ticker_b", "n_obs", "correlation")


def covariance_pairs(stats: DataFrame, trading_days: int = 252) -> DataFrame:
    return stats.select("ticker_a", "ticker_b", (F.col("covariance") * F.lit(float(trading_days))).alias("covariance"))


def most_correlated(returns: DataFrame, top: int = 5, min_obs: int = 60, value: str = "daily_return", block_tickers: int = BLOCK_TICKERS) -> DataFrame:
    """Per ticker, the ``top`` other tickers of highest correlation (ties by peer), over pairs with enough dates.

    A block task keeps each ticker's best peers among its own, so only ``top`` candidates
    a ticker and block leave it, not all pairs.
    """
    candidates = block_pairs(returns, value, block_tickers).applyInPandas(_block_peers(top, min_obs), PEER_SCHEMA)
    w = Window.partitionBy("ticker").orderBy(F.desc("correlation"), F.asc("peer"))
    ranked = candidates.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("ticker", F.col("rank").cast("int").alias("rank"), "peer", "correlation")
