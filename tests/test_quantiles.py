"""Exact global quantiles: narrowing brackets agree with a brute-force sort."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from riskloom.functions import quantiles as Q

QS = [0.33, 0.66, 0.0, 1.0, 0.5]
NAMES = ["q33", "q66", "q0", "q100", "q50"]


def brute(values, q):
    v = sorted(x for x in values if x is not None)
    if not v:
        return None
    pos = (len(v) - 1) * Fraction(str(q))
    k = int(pos // 1)
    frac = pos - k
    if frac == 0:
        return v[k]
    return v[k] + (v[min(k + 1, len(v) - 1)] - v[k]) * float(frac)


def run(spark, values):
    df = spark.createDataFrame([(x,) for x in values], "x double")
    row = Q.global_quantiles(df, "x", QS, NAMES).first()
    return [row[n] for n in NAMES]


def sample_sets():
    # Made-up values for the test: a third of the rows share one value, with
    # NULLs, negatives and ties around it.
    rng = np.random.default_rng(7)
    spread = [float(x) for x in rng.normal(0, 1, 2000)]
    heavy = spread + [0.25] * 1000 + [None] * 50 + [-3.0] * 5
    ties = [float(i % 7) for i in range(3001)]
    return {"heavy": heavy, "spread": spread, "ties": ties, "one": [4.0], "none": [None, None]}


@pytest.mark.parametrize("limit", [10, 1_000_000])
@pytest.mark.parametrize("name", ["heavy", "spread", "ties", "one", "none"])
def test_global_quantiles_match_sorted_values(spark, monkeypatch, name, limit):
    monkeypatch.setattr(Q, "GATHER_LIMIT", limit)
    values = sample_sets()[name]
    got = run(spark, values)
    for q, g in zip(QS, got):
        want = brute(values, q)
        assert (g is None and want is None) or g == pytest.approx(want, rel=1e-12, abs=1e-15), (name, q)


def test_ranks_between_heavily_repeated_values(spark, monkeypatch):
    monkeypatch.setattr(Q, "GATHER_LIMIT", 50)
    values = [0.0] * 500 + [1.0] * 500
    assert run(spark, values) == [brute(values, q) for q in QS]
    assert run(spark, values)[4] == 0.5
    spread = [float(i) for i in range(20000)]
    assert run(spark, spread) == pytest.approx([brute(spread, q) for q in QS], rel=1e-12)
