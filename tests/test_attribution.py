"""Shrinkage and Euler attribution on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import attribution as AT
from riskloom.operators import portfolio as PF
from riskloom.plans import portfolio


def test_ledoit_wolf_known_values():
    x = np.array(
        [[1, 2, -1], [-2, -3, 0], [3, 5, 1], [0, -1, 2], [-1, -2, -2], [2, 4, 0]], dtype=float
    ) / 100
    sigma, delta, _ = AT.ledoit_wolf(x)
    assert delta == pytest.approx(0.1844882040, abs=1e-9)
    assert sigma[0, 0] == pytest.approx(3.2224387826e-4, rel=1e-9)
    assert sigma[0, 1] == pytest.approx(4.1455182961e-4, rel=1e-9)
    assert np.allclose(sigma, sigma.T)


def test_shrinkage_through_spark_and_euler_laws(spark):
    a = [1, -2, 3, 0, -1, 2]
    b = [2, -3, 5, -1, -2, 4]
    c = [-1, 0, 1, 2, -2, 0]
    d0 = dt.date(2024, 1, 1)
    rows = []
    for t, name in ((a, "A"), (b, "B"), (c, "C")):
        rows += [(name, d0 + dt.timedelta(days=i), v / 100) for i, v in enumerate(t)]
    # an extra date on which only A trades: not a complete date, so it is dropped
    rows.append(("A", d0 + dt.timedelta(days=10), 0.5))
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    holdings = spark.createDataFrame(
        [(7, "A", 0.5), (7, "B", 0.3), (7, "C", 0.2), (8, "A", 1.0), (8, "ZZZ", 0.0)],
        "portfolio_id long, ticker string, weight double",
    )
    contrib = AT.risk_contributions(holdings, returns, trading_days=1)
    assets = {(r.portfolio_id, r.ticker): r for r in AT.asset_risk(contrib).collect()}
    assert {k[0] for k in assets} == {7}
    x = np.array([a, b, c], dtype=float).T / 100
    sigma, delta, _ = AT.ledoit_wolf(x)
    w = np.array([0.5, 0.3, 0.2])
    vol = float(np.sqrt(w @ sigma @ w))
    mc = sum(assets[(7, t)].marginal_contribution for t in "ABC")
    share = sum(assets[(7, t)].pct_contribution for t in "ABC")
    assert assets[(7, "A")].shrinkage == pytest.approx(delta, abs=1e-12)
    assert assets[(7, "A")].portfolio_vol == pytest.approx(vol, rel=1e-12)
    assert mc == pytest.approx(vol, rel=1e-12)
    assert share == pytest.approx(1.0, rel=1e-12)
    excluded = {r.portfolio_id: r.status for r in AT.too_few_dates(contrib).collect()}
    assert excluded == {8: "too_few_tickers"}


def test_euler_split_of_two_uncorrelated_assets(spark):
    # Variances 4 and 1, weights 0.6 and 0.8: the portfolio variance is 0.36 * 4 + 0.64 * 1 = 2.08.
    rows = [(1, "GOLD", 0.6, 2.4, 2.08, 0.0, 10, "ok"), (1, "WOOL", 0.8, 0.8, 2.08, 0.0, 10, "ok")]
    assets = AT.asset_risk(spark.createDataFrame(rows, AT.CONTRIBUTION_SCHEMA))
    got = {r.ticker: r for r in assets.collect()}
    assert got["GOLD"].portfolio_vol == pytest.approx(2.08**0.5)
    assert got["GOLD"].pct_contribution == pytest.approx(1.44 / 2.08)
    assert got["WOOL"].pct_contribution == pytest.approx(0.64 / 2.08)
    stocks = spark.createDataFrame([("WOOL", "Farming")], "ticker string, sector string")
    sectors = {r.sector: r for r in AT.sector_risk(assets, stocks).collect()}
    assert sectors["Farming"].risk_contribution_pct == pytest.approx(64 / 2.08)
    assert sectors["Unknown"].weight == pytest.approx(60.0)
    risk = spark.createDataFrame([(1, 0.26, 0.52)], "portfolio_id long, var_95 double, cvar_95 double")
    shares = {r.ticker: r.var_contribution for r in AT.var_attribution(assets, risk).collect()}
    assert shares == pytest.approx({"GOLD": 0.18, "WOOL": 0.08})


def test_last_return_dates_equal_the_latest_weighted_return_date(spark, odd):
    r = portfolio.shared_returns(spark, odd)
    h = portfolio.holdings(spark, odd)
    brute = PF.weighted_returns(h, r).groupBy("portfolio_id").agg(F.max("date").alias("date"))
    got = portfolio.last_return_dates(spark, odd, r, h)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, brute.collect()))


def panel(spark, tickers, days, seed):
    """Made-up returns in which some tickers miss a date."""
    rng = np.random.default_rng(seed)
    market = rng.normal(0, 0.01, days)
    rows = [(f"T{i:03d}", dt.date(2023, 1, 1) + dt.timedelta(d), float(market[d] * i / tickers + rng.normal(0, 0.01)))
            for i in range(tickers) for d in range(days) if (i + d) % 97]
    return spark.createDataFrame(rows, "ticker string, date date, daily_return double")


def test_wide_portfolio_spread_over_tasks_equals_one_task(spark):
    returns = panel(spark, 60, 40, 5)
    rows = [(1, f"T{i:03d}", 1 / 60) for i in range(60)] + [(2, f"T{i:03d}", 0.1 * i) for i in range(5)] + [(3, "T001", 1.0), (4, "T001", 0.5), (4, "NONE", 0.5)]
    holdings = AT.holding_returns(spark.createDataFrame(rows, "portfolio_id long, ticker string, weight double"), returns)
    one = {(r.portfolio_id, r.ticker): r for r in AT.grouped_contributions(holdings, 252).collect()}
    spread = {(r.portfolio_id, r.ticker): r for r in AT.spread_contributions(holdings, 252, cells=300).collect()}
    assert one.keys() == spread.keys() and len(one) == 67
    for key, r in one.items():
        got = spread[key]
        assert (got.status, got.n_dates) == (r.status, r.n_dates)
        if r.status == "ok":
            assert tuple(got)[2:6] == pytest.approx(tuple(r)[2:6], rel=1e-9), key


@pytest.mark.parametrize("block", [3, 1000])
def test_sums_of_years_equal_all_returns_in_one_task(spark, block):
    returns = panel(spark, 8, 800, 6).where("ticker <> 'T007' OR date < '2024-01-01'")
    rows = [(1, f"T{i:03d}", 0.2) for i in range(5)] + [(2, f"T{i:03d}", 0.25) for i in (6, 3, 5, 7)] + [(3, "T001", 1.0), (4, "T001", 0.5), (4, "NONE", 0.5)]
    holdings = spark.createDataFrame(rows, "portfolio_id long, ticker string, weight double")
    one = {(r.portfolio_id, r.ticker): r for r in AT.grouped_contributions(AT.holding_returns(holdings, returns), 252).collect()}
    summed = {(r.portfolio_id, r.ticker): r for r in AT.summed_contributions(holdings, returns, 252, block).collect()}
    assert one.keys() == summed.keys() and len(one) == 11
    for key, r in one.items():
        assert (summed[key].status, summed[key].n_dates) == (r.status, r.n_dates)
        if r.status == "ok":
            assert tuple(summed[key])[2:6] == pytest.approx(tuple(r)[2:6], rel=1e-9), key


def test_returns_travel_once_a_block_not_once_a_holding(spark):
    returns = panel(spark, 3, 5, 7)
    holdings = spark.createDataFrame([(i, f"T{t:03d}", 0.5) for i in range(50) for t in (1, 2)], "portfolio_id long, ticker string, weight double")
    plan = AT.risk_contributions(holdings, returns)._jdf.queryExecution().analyzed().toString()
    assert "_salt" not in plan and "FlatMapCoGroupsInArrow" in plan


@pytest.mark.parametrize("shape", [(30, 8), (8, 30)])
def test_product_without_the_matrix_equals_the_matrix(shape):
    rng = np.random.default_rng(3)
    x, w = rng.normal(size=shape), rng.random(shape[1])
    sigma, delta, _ = AT.ledoit_wolf(x)
    product, same = AT.shrunk_product(x, w)
    assert same == pytest.approx(delta, rel=1e-9) and np.allclose(product, sigma @ w, rtol=1e-10)


def test_runs_of_the_past_see_only_earlier_returns(spark):
    returns = panel(spark, 4, 60, 9)
    holdings = spark.createDataFrame([(1, f"T{i:03d}", 0.25) for i in range(4)], "portfolio_id long, ticker string, weight double")
    cutoffs = [dt.date(2023, 1, 31), dt.date(2023, 2, 28)]
    history = AT.contribution_history(holdings, returns, cutoffs).collect()
    for cutoff in cutoffs:
        run = {r.ticker: r.sigma_w for r in history if r.cutoff == cutoff}
        full = AT.risk_contributions(holdings, returns.where(F.col("date") <= cutoff)).collect()
        assert run == pytest.approx({r.ticker: r.sigma_w for r in full}) and len(run) == 4


def test_running_product_equals_that_of_each_stretch():
    rng = np.random.default_rng(8)
    x, w = rng.normal(0.001, 0.01, (90, 7)), rng.random(7)
    growing = AT.GrowingProduct(x, w)
    for n in (2, 21, 60, 90):
        product, delta = AT.shrunk_product(x[:n], w)
        got, same = growing.upto(n)
        np.testing.assert_allclose(got, product, rtol=1e-9)
        assert same == pytest.approx(delta, rel=1e-9)
