"""Best peers found block by block against all pairs; the returns are made up for the test."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.pairs import most_correlated


@pytest.mark.parametrize("block", [4, 100])
def test_peers_equal_the_best_of_all_pairs(spark, block):
    rng = np.random.default_rng(1)
    common = rng.normal(0, 0.01, (80, 3))
    frame = pd.DataFrame({f"T{i:02d}": common[:, i % 3] + rng.normal(0, 0.005, 80) for i in range(23)})
    frame["T22"] = frame["T21"]  # ties go to the earlier name
    frame.loc[:40, "T05"] = np.nan  # too few shared dates
    frame["T06"] = 0.0  # constant
    rows = [(t, dt.date(2023, 1, 1) + dt.timedelta(int(d)), float(v)) for t in frame for d, v in frame[t].dropna().items()]
    got = most_correlated(spark.createDataFrame(rows, "ticker string, date date, daily_return double"), 3, block_tickers=block).collect()
    corr = frame.corr(min_periods=60).drop(index=["T05", "T06"], columns=["T05", "T06"])
    want = {(t, k + 1): p for t in corr for k, p in enumerate(sorted(corr.index.drop(t), key=lambda p: (-round(corr.loc[t, p], 12), p))[:3])}
    assert {(r.ticker, r.rank): r.peer for r in got} == want
    assert all(r.correlation == pytest.approx(corr.loc[r.ticker, r.peer]) for r in got)
