"""Per-ticker Gaussian hidden Markov model of daily returns.

Spark groups the return panel by ticker and hands each ticker's series (one
row per trading day, so bounded by the calendar) to ``mapInPandas``; the fit
itself is a small NumPy routine: scaled Baum-Welch and Viterbi as in Rabiner
(1989), "A tutorial on hidden Markov models and selected applications in
speech recognition". The start is deterministic (states seeded from quantiles
of the absolute deviation), variances have a floor, and states are renumbered
by ascending variance, parameters included, so reruns give identical output.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

N_STATES = 3
MIN_ROWS = 50
MAX_ITER = 200
# Stop when the log-likelihood gain falls below this (the customary Baum-Welch default).
TOLERANCE = 1e-2
TICKERS_PER_GROUP = 256
# So many series fill numpy's operations by themselves, without several blocks of time beside each other.
WIDE_SERIES = 64

HMM_SCHEMA = (
    "ticker string, date date, state int, state_mean double, state_variance double, "
    "kind string, transition array<double>, start_prob double"
)


def _emissions(x: np.ndarray, means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    d = x[:, None] - means[None, :]
    return np.exp(-0.5 * d * d / variances[None, :]) / np.sqrt(2 * np.pi * variances[None, :])


def _initial(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    dev = np.abs(x - np.median(x))
    edges = np.quantile(dev, np.linspace(0, 1, k + 1))
    groups = np.clip(np.searchsorted(edges, dev, side="right") - 1, 0, k - 1)
    floor = max(np.var(x) * 1e-3, 1e-12)
    means = np.array([x[groups == s].mean() if np.any(groups == s) else x.mean() for s in range(k)])
    variances = np.array([max(x[groups == s].var(), floor) if np.sum(groups == s) > 1 else max(np.var(x), floor) for s in range(k)])
    trans = np.full((k, k), 0.1 / (k - 1))
    np.fill_diagonal(trans, 0.9)
    start = np.full(k, 1.0 / k)
    return start, trans, means, variances


def fit(x: np.ndarray, k: int = N_STATES, max_iter: int = MAX_ITER, tol: float = TOLERANCE):
    """Baum-Welch fit of one series; returns ``(start, trans, means, variances, loglik)``."""
    out = fit_many([x], k, max_iter, tol)
    return tuple(v[0] for v in out)


def _steps(x: np.ndarray, matrices: np.ndarray) -> np.ndarray:
    """``x @ matrices`` with the states on the first axes: ``x`` is ``(k, ...)``, ``matrices`` ``(k, k, ...)``."""
    out = x[0] * matrices[0]
    for s in range(1, len(x)):
        out += x[s] * matrices[s]
    return out


def _scan(first: np.ndarray, trans: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Normalised ``a[t] = (a[t-1] @ trans) * b[t]`` with ``a[0] = first``, for many series at once.

    ``b`` is ``(T, m, k)``. Blocks of time take four times the arithmetic, so they are for few series.
    """
    return _scan_by_step(first, trans, b) if b.shape[1] >= WIDE_SERIES else _scan_in_blocks(first, trans, b)


def _scan_by_step(first: np.ndarray, trans: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_scan``, one point in time after the other."""
    out = np.ascontiguousarray(b.swapaxes(1, 2))
    moves = np.ascontiguousarray(trans.transpose(1, 2, 0))
    out[0] = (first / first.sum(axis=1, keepdims=True)).T
    now, products, total = out[0], np.empty_like(moves), np.empty(len(first))
    for following in out[1:]:
        np.multiply(now[:, None], moves, out=products)
        following *= np.add.reduce(products, axis=0)
        np.add.reduce(following, axis=0, out=total)
        following /= total
        now = following
    return out.swapaxes(1, 2)


def _scan_in_blocks(first: np.ndarray, trans: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``_scan`` with several points in time at once.

    Time is cut into about ``sqrt(T)`` blocks that advance
    together: once from every possible state, which tells how each block maps its
    start to its end, and again from the true starts, chained from those maps.
    In memory the few states come first and the series last, so that every operation runs over long rows.
    """
    t_len, m, k = b.shape
    size = max(1, math.isqrt(t_len - 1))
    blocks = -(-(t_len - 1) // size)
    padded = np.ones((k, blocks * size, m))
    padded[:, : t_len - 1] = np.moveaxis(b[1:], 2, 0)
    steps = np.ascontiguousarray(padded.reshape(k, blocks, size, m).transpose(2, 0, 1, 3))
    moves = np.ascontiguousarray(trans.transpose(1, 2, 0))[:, :, None]
    # The state now, the state at the block's start, blocks, series.
    ends = np.broadcast_to(np.eye(k)[:, :, None, None], (k, k, blocks, m))
    logs = np.zeros((k, blocks, m))
    for e in steps:
        ends = _steps(ends[:, None], moves[:, :, None]) * e[:, None]
        total = ends.sum(axis=0)
        ends /= total
        logs += np.log(total)
    starts = np.empty((k, blocks, m))
    now = (first / first.sum(axis=1, keepdims=True)).T
    for j in range(blocks):
        starts[:, j] = now
        share = np.log(np.maximum(now, 1e-300)) + logs[:, j]
        share = np.exp(share - share.max(axis=0))
        now = _steps(share, ends[:, :, j].swapaxes(0, 1))
        now /= now.sum(axis=0)
    out = np.empty((k, t_len, m))
    out[:, 0] = starts[:, 0]
    rest = np.empty((k, blocks, size, m))
    now = starts
    for j, e in enumerate(steps):
        now = _steps(now, moves) * e
        now /= now.sum(axis=0)
        rest[:, :, j] = now
    out[:, 1:] = rest.reshape(k, blocks * size, m)[:, : t_len - 1]
    return np.moveaxis(out, 0, 2)


def _reestimate(xs: np.ndarray, mask: np.ndarray, floor: np.ndarray, start: np.ndarray, trans: np.ndarray, means: np.ndarray,
                variances: np.ndarray) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """One Baum-Welch step for ``(T, m)`` stacked series: new parameters, and the likelihood of the old ones."""
    d = xs - means.T[:, None]
    spread = variances.T[:, None]
    b = np.exp(-0.5 * d * d / spread) / np.sqrt(2 * np.pi * spread)
    b = np.where(mask, np.maximum(b, 1e-300), 1.0)
    moves = np.ascontiguousarray(trans.transpose(1, 2, 0))[:, :, None]
    by_time = np.moveaxis(b, 0, 2)
    alpha = np.moveaxis(_scan(start * by_time[0], trans, by_time), 2, 0)
    scale = np.concatenate([(start.T * b[:, 0]).sum(axis=0)[None], (_steps(alpha[:, :-1], moves) * b[:, 1:]).sum(axis=0)])
    # The backward variables times emissions follow the same recursion, from the last step and with transposed transitions.
    ahead = np.moveaxis(_scan(by_time[-1], trans.swapaxes(1, 2), by_time[::-1])[::-1], 2, 0)
    gamma = alpha.copy()
    gamma[:, :-1] *= _steps(ahead[:, 1:], moves.swapaxes(0, 1))
    total = gamma.sum(axis=0)
    gamma *= mask / total
    before, after = alpha[:, :-1] / total[:-1], ahead[:, 1:] * mask[1:]
    xi = np.stack([[np.einsum("tm,tm->m", i, j) for j in after] for i in before]).transpose(2, 0, 1) * trans
    new_trans = xi / np.maximum(xi.sum(axis=2, keepdims=True), 1e-300)
    weight = np.maximum(gamma.sum(axis=1), 1e-300)
    new_means = (gamma * xs).sum(axis=1) / weight
    new_variances = (gamma * (xs - new_means[:, None]) ** 2).sum(axis=1) / weight
    loglik = np.where(mask, np.log(scale), 0.0).sum(axis=0)
    return (gamma[:, 0].T, new_trans, new_means.T, np.maximum(new_variances.T, floor[:, None])), loglik


def fit_many(series: list[np.ndarray], k: int = N_STATES, max_iter: int = MAX_ITER, tol: float = TOLERANCE):
    """Baum-Welch fits of several series at once, each with its own parameters.

    The series are stacked into a padded ``(T, m)`` array so every recursion
    step advances all of them with one vectorised operation. Padding follows a
    series' end and has emission probability 1 in every state, which leaves its
    forward scaling, backward variables and likelihood unchanged; padded steps
    are masked out of the re-estimation. A series leaves once its log-likelihood
    moves by less than ``tol``, exactly as if fitted alone.
    """
    m, t_len = len(series), max(len(x) for x in series)
    xs = np.zeros((t_len, m))
    mask = np.zeros((t_len, m), dtype=bool)
    for i, x in enumerate(series):
        xs[: len(x), i] = x
        mask[: len(x), i] = True
    params = [np.stack(v) for v in zip(*[_initial(x, k) for x in series])]
    floor = np.array([max(np.var(x) * 1e-3, 1e-12) for x in series])
    loglik = np.full(m, -np.inf)
    active = np.arange(m)
    for _ in range(max_iter):
        new, ll = _reestimate(xs, mask, floor[active], *[p[active] for p in params])
        for p, v in zip(params, new):
            p[active] = v
        going = ~(np.abs(ll - loglik[active]) < tol)
        loglik[active] = ll
        if not going.any():
            break
        if not going.all():
            active, xs, mask = active[going], xs[:, going], mask[:, going]
    return *params, loglik


def viterbi(x: np.ndarray, start: np.ndarray, trans: np.ndarray, means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Most likely state path of one series (log domain)."""
    return viterbi_many([x], start[None], trans[None], means[None], variances[None])[0]


def viterbi_many(series: list[np.ndarray], start: np.ndarray, trans: np.ndarray, means: np.ndarray,
                 variances: np.ndarray) -> list[np.ndarray]:
    """Most likely state paths of several series, each with its own parameters (stacked on axis 0).

    Every step advances all series at once; a series' scores stop changing
    after its last step, and its path is traced back from there, so each
    path equals the one-series result.
    """
    m, k = len(series), start.shape[1]
    lens = np.array([len(x) for x in series])
    t_len = int(lens.max())
    xs = np.zeros((t_len, m))
    for i, x in enumerate(series):
        xs[: len(x), i] = x
    d = xs[:, :, None] - means[None]
    dens = np.exp(-0.5 * d * d / variances[None]) / np.sqrt(2 * np.pi * variances[None])
    logb = np.log(np.maximum(dens, 1e-300))
    logt = np.log(np.maximum(trans, 1e-300))
    delta = np.log(np.maximum(start, 1e-300)) + logb[0]
    back = np.zeros((t_len, m, k), dtype=np.int64)
    for t in range(1, t_len):
        cand = delta[:, :, None] + logt
        back[t] = cand.argmax(axis=1)
        delta = np.where((t < lens)[:, None], cand.max(axis=1) + logb[t], delta)
    rows = np.arange(m)
    paths = np.zeros((t_len, m), dtype=np.int64)
    cur = delta.argmax(axis=1)
    for t in range(t_len - 1, -1, -1):
        live = t < lens
        paths[t] = np.where(live, cur, 0)
        if t > 0:
            cur = np.where(live, back[t, rows, cur], cur)
    return [paths[: lens[i], i].copy() for i in range(m)]


def fit_tickers(pdf: pd.DataFrame, decode: bool = True) -> Iterator[pd.DataFrame]:
    """Fit every ticker in a group of tickers: one parameter row per state, and a state row per date if they are decoded."""
    k = N_STATES
    pdf = pdf.sort_values(["ticker", "date"])
    names, dates, series = [], [], []
    for ticker, g in pdf.groupby("ticker", sort=True):
        x = g["daily_return"].to_numpy(dtype=float)
        if len(x) >= MIN_ROWS and np.all(np.isfinite(x)):
            names.append(ticker)
            dates.append(g["date"].to_numpy())
            series.append(x)
    if not series:
        return
    starts, transes, meanses, varses, _ = fit_many(series, k)
    # Renumber each ticker's states by ascending variance, then decode all paths in one pass.
    orders = np.argsort(varses, axis=1, kind="stable")
    rows = np.arange(len(series))[:, None]
    starts, meanses, varses = starts[rows, orders], meanses[rows, orders], varses[rows, orders]
    transes = transes[rows[:, :, None], orders[:, :, None], orders[:, None, :]]
    tickers = np.array(names, dtype=object)
    yield pd.DataFrame({
        "ticker": np.repeat(tickers, k),
        "date": None,
        "state": np.tile(np.arange(k, dtype=np.int32), len(series)),
        "state_mean": meanses.ravel(),
        "state_variance": varses.ravel(),
        "kind": "param",
        "transition": list(transes.reshape(-1, k)),
        "start_prob": starts.ravel(),
    })
    if decode:
        path = np.concatenate(viterbi_many(series, starts, transes, meanses, varses))
        each = np.repeat(np.arange(len(series)), [len(x) for x in series])
        yield pd.DataFrame({
            "ticker": tickers[each],
            "date": np.concatenate(dates),
            "state": path.astype(np.int32),
            "state_mean": meanses[each, path],
            "state_variance": varses[each, path],
            "kind": "state",
            "transition": None,
            "start_prob": np.nan,
        })


def hmm_fit(returns: DataFrame, vol: DataFrame | None = None, tickers_per_group: int = TICKERS_PER_GROUP,
            decode: bool = True) -> DataFrame:
    """Fit every ticker on its returns, at the dates that have a row in ``vol`` if it is given.

    Without ``decode`` there are only the parameters, for uses that need no state per day.

    The series are hash-partitioned by ticker, so a partition holds whole
    tickers, each bounded by the calendar, and one task fits all of them in
    a single vectorised pass. A task's cost is set by its slowest series'
    iteration count more than by its size, so the partitions fill
    whole waves of task slots (one on a small universe) and have at most
    about ``tickers_per_group`` tickers each (bounded tasks on a
    large one). The count is given explicitly, so adaptive execution, which
    merges partitions by bytes, does not pack this compute-bound work into
    fewer tasks.
    """
    series = returns.select("ticker", "date", "daily_return")
    if vol is not None:
        series = series.join(vol.select("ticker", "date"), ["ticker", "date"])
    # Sized on the return panel alone (a superset of the fitted tickers), so the
    # count does not evaluate the volatility window a second time.
    tickers = returns.select(F.approx_count_distinct("ticker")).first()[0] or 0
    slots = returns.sparkSession.sparkContext.defaultParallelism
    groups = max(1, min(tickers, slots * math.ceil(tickers / (slots * tickers_per_group))))

    def fit_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Fit the whole tickers of one partition (its Arrow batches joined)."""
        frames = [b for b in batches if len(b)]
        if frames:
            yield from fit_tickers(pd.concat(frames, ignore_index=True), decode)

    return series.repartition(groups, "ticker").mapInPandas(fit_partition, HMM_SCHEMA)


def hmm_states(fitted: DataFrame) -> DataFrame:
    return fitted.where(F.col("kind") == "state").select("ticker", "date", "state", "state_mean", "state_variance")


def hmm_params(fitted: DataFrame) -> DataFrame:
    return fitted.where(F.col("kind") == "param").select(
        "ticker", "state", F.col("state_mean").alias("mean"), F.col("state_variance").alias("variance"), "transition", "start_prob"
    )
