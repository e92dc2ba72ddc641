"""Hidden-state model: planted-state recovery, parameter laws and exact decoding."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pandas as pd

from riskloom.operators import hmm as H
from riskloom.operators import returns as RT


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(3)
    x = rng.normal(0, 0.02, 7)
    start = np.array([0.5, 0.3, 0.2])
    trans = np.array([[0.8, 0.15, 0.05], [0.1, 0.8, 0.1], [0.05, 0.15, 0.8]])
    means = np.array([0.0, 0.001, -0.002])
    variances = np.array([0.0001, 0.0004, 0.002])
    b = H._emissions(x, means, variances)

    def score(path):
        p = np.log(start[path[0]]) + np.log(b[0, path[0]])
        for t in range(1, len(x)):
            p += np.log(trans[path[t - 1], path[t]]) + np.log(b[t, path[t]])
        return p

    best = max(itertools.product(range(3), repeat=len(x)), key=score)
    assert list(H.viterbi(x, start, trans, means, variances)) == list(best)


def test_batched_viterbi_of_unequal_series_matches_brute_force():
    rng = np.random.default_rng(11)
    series = [rng.normal(0, 0.02, n) for n in (7, 4, 6)]
    starts = np.array([[0.5, 0.3, 0.2], [0.2, 0.2, 0.6], [1 / 3, 1 / 3, 1 / 3]])
    transes = np.array([
        [[0.8, 0.15, 0.05], [0.1, 0.8, 0.1], [0.05, 0.15, 0.8]],
        [[0.6, 0.3, 0.1], [0.3, 0.4, 0.3], [0.2, 0.2, 0.6]],
        [[0.9, 0.05, 0.05], [0.05, 0.9, 0.05], [0.05, 0.05, 0.9]],
    ])
    means = np.array([[0.0, 0.001, -0.002], [0.002, 0.0, -0.001], [0.0, 0.0, 0.0]])
    variances = np.array([[0.0001, 0.0004, 0.002], [0.0002, 0.0003, 0.001], [0.0001, 0.0005, 0.003]])
    paths = H.viterbi_many(series, starts, transes, means, variances)
    for i, x in enumerate(series):
        b = H._emissions(x, means[i], variances[i])

        def score(path, i=i, b=b, x=x):
            p = np.log(starts[i][path[0]]) + np.log(b[0, path[0]])
            for t in range(1, len(x)):
                p += np.log(transes[i][path[t - 1], path[t]]) + np.log(b[t, path[t]])
            return p

        best = max(itertools.product(range(3), repeat=len(x)), key=score)
        assert list(paths[i]) == list(best), i


def test_batched_fit_equals_single_fits():
    rng = np.random.default_rng(5)
    xs = [rng.normal(0, 0.01, 120), rng.standard_t(4, 90) * 0.02]
    batch = H.fit_many(xs)
    for i, x in enumerate(xs):
        single = H.fit(x)
        for a, b in zip(single, batch):
            assert np.allclose(a, b[i], rtol=1e-9, atol=1e-14)


def test_alternating_stretches_are_told_apart(spark):
    # Quiet, middling and rough stretches of 40 to 70 days take turns, four times over.
    rng = np.random.default_rng(2024)
    truth = np.concatenate([np.full(n, k) for n, k in zip((70, 40, 55, 60, 45, 50) * 2, (0, 2, 1, 0, 1, 2) * 2)])
    moves = rng.normal(0, 1, len(truth)) * np.array([0.002, 0.012, 0.06])[truth]
    day = lambda i: dt.date(2021, 3, 1) + dt.timedelta(days=i)
    rows = [("TURN", day(i), float(v)) for i, v in enumerate(moves)]
    rows += [("FEW", day(i), float(v)) for i, v in enumerate(moves[:49])]
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    fitted = H.hmm_fit(returns, returns.select("ticker", "date"))
    states = H.hmm_states(fitted).toPandas().sort_values("date")
    params = H.hmm_params(fitted).toPandas()
    assert set(states["ticker"]) == {"TURN"}
    assert np.mean(states["state"].to_numpy() == truth) > 0.9
    p = params.sort_values("state")
    assert list(p["state"]) == [0, 1, 2]
    assert (p["variance"] > 0).all() and p["variance"].is_monotonic_increasing
    for row in p["transition"]:
        assert abs(sum(row) - 1) < 1e-6 and all(0 <= v <= 1 for v in row)
    assert abs(p["start_prob"].sum() - 1) < 1e-6
    var_by_state = states.groupby("state")["state_variance"].nunique()
    assert (var_by_state == 1).all()
    again = H.hmm_states(H.hmm_fit(returns, returns.select("ticker", "date"))).toPandas().sort_values("date")
    pd.testing.assert_frame_equal(states.reset_index(drop=True), again.reset_index(drop=True))


def test_blocked_recursion_equals_step_by_step():
    rng = np.random.default_rng(2)
    for t_len in (2, 3, 10, 50):
        first, b = rng.random((4, 3)), rng.random((t_len, 4, 3)) ** 40
        trans = rng.dirichlet(np.ones(3), (4, 3))
        trans[0] = np.eye(3)
        now = first / first.sum(axis=1, keepdims=True)
        got = H._scan(first, trans, b)
        assert len(got) == t_len and np.allclose(got[0], now)
        for t in range(1, t_len):
            now = np.einsum("mi,mij->mj", now, trans) * b[t]
            now /= now.sum(axis=1, keepdims=True)
            assert np.allclose(got[t], now, rtol=1e-8), t


def test_constant_series_has_finite_parameters():
    assert all(np.isfinite(v).all() for v in H.fit_many([np.full(60, 0.01), np.zeros(55)]))


def test_recursion_keeps_the_series_together_in_memory():
    # Steps over the two or three states of a series at a time would take several times as long.
    b = np.random.default_rng(4).random((30, 5, 3))
    assert np.moveaxis(H._scan(b[0], np.full((5, 3, 3), 1 / 3), b), 2, 0).flags.c_contiguous


def test_series_chosen_beforehand_need_no_join(spark):
    r = np.random.default_rng(3).normal(0, 0.01, 120)
    start = dt.date(2024, 1, 1)
    returns = spark.createDataFrame([("AA", start + dt.timedelta(i), float(v)) for i, v in enumerate(r)], "ticker string, date date, daily_return double")
    panel = RT.with_volatility(returns).where("rolling_vol IS NOT NULL")
    alone = H.hmm_states(H.hmm_fit(panel))
    assert sorted(alone.collect()) == sorted(H.hmm_states(H.hmm_fit(returns, RT.rolling_volatility(returns))).collect())
    assert alone.count() == 91 and "Join" not in alone._jdf.queryExecution().optimizedPlan().toString()


def test_many_series_advance_step_by_step_as_in_blocks():
    rng = np.random.default_rng(3)
    first, trans, b = rng.random((70, 3)), rng.random((70, 3, 3)), rng.random((41, 70, 3))
    np.testing.assert_allclose(H._scan_by_step(first, trans, b), H._scan_in_blocks(first, trans, b), rtol=1e-12)


def test_parameters_without_decoding_are_the_same(spark):
    rng = np.random.default_rng(4)
    rows = [("A", dt.date(2024, 1, 1) + dt.timedelta(i), float(r)) for i, r in enumerate(rng.normal(0, 0.01, 80))]
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    alone = H.hmm_fit(returns, decode=False)
    assert H.hmm_states(alone).count() == 0
    assert sorted(H.hmm_params(alone).collect()) == sorted(H.hmm_params(H.hmm_fit(returns)).collect())
