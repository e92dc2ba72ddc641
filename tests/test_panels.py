"""Returns and portfolio series are worked out from what they need alone, with the results of the whole rows."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from riskloom.operators import portfolio as PF
from riskloom.operators import prices as P
from riskloom.operators import regimes as R
from riskloom.operators import returns as RT
from riskloom.plans import market

BARS = "ingest_seq long, ticker string, date date, open double, high double, low double, close double, adj_close double, volume long"


def test_judged_closes_give_the_returns_of_whole_bars(spark):
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    bars = spark.createDataFrame([
        (1, "AA", day[0], 10.0, 11.0, 9.0, 10.0, 10.0, 5), (2, "AA", day[1], 10.0, 11.0, 9.0, 10.0, None, 5),
        (3, "AA", day[2], 10.0, 11.0, 12.0, 10.0, 20.0, 5), (4, "AA", day[3], None, 13.0, 9.0, 12.0, float("nan"), None),
        (5, "AA", day[4], 10.0, 13.0, 9.0, 12.0, 12.0, 5), (6, "AA", day[4], 10.0, None, 9.0, 12.0, 15.0, 5),
        (7, "AA", day[5], 10.0, 13.0, 9.0, 12.0, 0.0, 5), (8, "AA", day[6], 10.0, 13.0, 9.0, 12.0, 13.0, 5),
        (9, "AA", day[6], 10.0, 13.0, 9.0, None, 99.0, 5), (10, "BB", day[0], 1.0, 1.0, 1.0, 1.0, 1.0, 5),
    ], BARS)
    closes = P.latest_closes(bars)
    whole, slim = P.latest_bars(bars), RT.daily_returns(P.clean_closes(closes))
    assert sorted(closes.select("date", "ticker").collect()) == sorted(whole.select("date", "ticker").collect())
    expected = sorted(RT.returns_table(whole).collect())
    assert len(expected) == 3 and sorted(slim.collect()) == expected


def test_only_one_number_a_bar_is_moved(spark, tmp_path):
    spark.createDataFrame([(1, "AA", dt.date(2024, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 5)], BARS).write.parquet(f"{tmp_path}/price_bars.parquet")
    plan = market.returns(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("max_by(") == 1


def test_series_covers_the_calendar_without_joining_it(spark):
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    returns = spark.createDataFrame([("AA", jan, 0.1), ("BB", feb, 0.2), ("CC", feb, None)], "ticker string, date date, daily_return double")
    held = spark.createDataFrame([(1, "AA", 0.5), (1, "BB", 0.5), (2, "AA", 1.0), (3, "CC", 1.0), (4, "NONE", 1.0)], "portfolio_id long, ticker string, weight double")
    series = PF.return_series(held, returns, block_holdings=2)
    got = {(r.portfolio_id, r.date): (r.portfolio_return, r.traded) for r in series.collect()}
    assert got == {
        (1, jan): (pytest.approx(0.05), True), (1, feb): (pytest.approx(0.1), True), (2, jan): (0.1, True), (2, feb): (0.0, False),
        (3, jan): (0.0, False), (3, feb): (0.0, True),
    }
    assert "Explode" not in series._jdf.queryExecution().analyzed().toString()


def test_latest_regime_labels_rows_once(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [(first, "AA", 0.9, "Stress"), (last, "AA", 0.1, "Normal"), (last, "BB", 0.3, "Normal"), (last, "CC", 0.5, None), (last, "DD", 0.5, None)]
    latest = R.latest_regime(spark.createDataFrame(rows, "date date, ticker string, rolling_vol double, regime string"))
    assert [tuple(r) for r in latest.collect()] == [(last, "Normal", pytest.approx(0.2), 2)]
    assert latest._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_one_panel_has_returns_volatility_and_regimes(spark):
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(40)]
    returns = spark.createDataFrame([("AA", d, (-1) ** i * i / 1000) for i, d in enumerate(days)], "ticker string, date date, daily_return double")
    panel = R.with_regimes(RT.with_volatility(returns)).collect()
    assert len(panel) == 40 and sum(r.regime is None for r in panel) == 29
    alone = R.percentile_regimes(RT.rolling_volatility(returns)).collect()
    assert sorted((r.date, r.regime) for r in panel if r.regime) == sorted((r.date, r.regime) for r in alone)
