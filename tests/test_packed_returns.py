"""Packed returns, pair statistics in slices, and joins that must not broadcast large sides."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import pairs as PR
from riskloom.operators.returns import packed_returns, unpacked
from riskloom.operators.skew import salted_fanout_join
from riskloom.plans import portfolio

RETURNS = "ticker string, date date, daily_return double"


def test_packed_returns_are_one_row_a_year_and_unpack_to_the_same_rows(spark):
    rows = [("AA", dt.date(2023, 12, 29), 0.1), ("AA", dt.date(2024, 1, 2), None), ("AA", dt.date(2024, 1, 3), 0.3), ("BB", dt.date(2024, 1, 2), 0.2)]
    packed = packed_returns(spark.createDataFrame(rows, RETURNS))
    assert packed.count() == 3
    assert sorted(tuple(r) for r in unpacked(packed).select("ticker", "date", "r").collect()) == rows


@pytest.fixture
def block():
    """Random returns of 700 tickers, more than one slice, as the group of a block with itself."""
    x = np.random.default_rng(5).normal(0, 0.01, (40, 700))
    names = [f"T{i:03d}" for i in range(700)]
    days = np.arange(40) + 19_000
    return x, pd.DataFrame({"ticker": names, "days": [days] * 700, "r": list(x.T), "block": 0, "bi": 0, "bj": 0})


def test_covariance_of_a_block_larger_than_a_slice(block):
    x, group = block
    got = pd.concat(PR._block_pairs(iter([group.iloc[:300], group.iloc[300:]])))
    assert len(got) == 700 * 701 // 2 and not got.duplicated(["ticker_a", "ticker_b"]).any()
    a, b = (got[c].str[1:].astype(int) for c in ("ticker_a", "ticker_b"))
    assert (a <= b).all()
    np.testing.assert_allclose(got["covariance"], np.cov(x.T)[a, b], rtol=1e-9, atol=1e-15)


def test_best_peers_across_slices(block):
    x, group = block
    (got,) = PR._block_peers(3, 30)(iter([group]))
    corr = np.corrcoef(x.T)
    np.fill_diagonal(corr, -2)
    want = {(f"T{i:03d}", f"T{j:03d}") for i in range(700) for j in np.argsort(-corr[i])[:3]}
    assert set(zip(got["ticker"], got["peer"])) == want


def test_among_equal_peers_the_first_wins():
    row, column = PR.best_peers(np.array([[0.5, np.nan, 0.9, 0.5], [np.nan] * 4]), 2)
    assert list(zip(row, column)) == [(0, 2), (0, 0)]


def test_holder_counts_are_not_broadcast(spark):
    held = spark.createDataFrame([(1, "AA")], "portfolio_id long, ticker string")
    values = spark.createDataFrame([("AA", 1.0)], "ticker string, v double")
    joined = salted_fanout_join(held, values, "ticker", "portfolio_id")
    assert "ResolvedHint (strategy=merge)" in joined._jdf.queryExecution().analyzed().toString()
    assert [tuple(r) for r in joined.collect()] == [("AA", 1, 1.0)]


def test_holdings_are_not_broadcast_to_find_their_last_dates(spark):
    held = spark.createDataFrame([(1, "AA"), (1, "BB")], "portfolio_id long, ticker string")
    returns = spark.createDataFrame([("AA", dt.date(2024, 1, 2), 0.1), ("BB", dt.date(2024, 1, 3), 0.1)], RETURNS)
    last = portfolio.last_return_dates(spark, "", returns, held)
    assert "ResolvedHint (strategy=merge)" in last._jdf.queryExecution().analyzed().toString()
    assert [tuple(r) for r in last.collect()] == [(1, dt.date(2024, 1, 3))]
