"""Portfolio returns, summed month by month for blocks of portfolios."""

import datetime as dt

import pytest

from riskloom.operators import portfolio as PF

HOLDINGS = "portfolio_id long, ticker string, weight double"
RETURNS = "ticker string, date date, daily_return double"


@pytest.mark.parametrize("block", [2, 1000])
def test_weighted_returns_over_months_and_blocks(spark, block):
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    returns = spark.createDataFrame([("AA", jan, 0.1), ("BB", jan, 0.2), ("AA", feb, -0.1), ("CC", feb, 0.5), (None, feb, 9.0), ("DD", feb, None)], RETURNS)
    held = [(1, "AA", 0.5), (1, "BB", 0.5), (2, "BB", 1.0), (3, "AA", 0.25), (3, "CC", 0.75), (4, "NONE", 1.0), (5, None, 1.0), (6, "DD", 1.0)]
    got = {(r.portfolio_id, r.date): r.portfolio_return for r in PF.weighted_returns(spark.createDataFrame(held, HOLDINGS), returns, block).collect()}
    assert got.pop((6, feb)) is None
    assert got == pytest.approx({(1, jan): 0.15, (1, feb): -0.05, (2, jan): 0.2, (3, jan): 0.025, (3, feb): 0.35})


def test_returns_do_not_travel_to_every_holding(spark):
    returns = spark.createDataFrame([("AA", dt.date(2024, 1, 31), 0.1)], RETURNS)
    plan = PF.weighted_returns(spark.createDataFrame([(1, "AA", 1.0)], HOLDINGS), returns)._jdf.queryExecution().analyzed().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "Join Inner" not in plan.replace("Join Cross", "")


def test_holdings_travel_as_one_row_a_portfolio(spark):
    rows = [(1, "AA", 0.5), (1, "BB", None), (2, "BB", 1.0)]
    packed = PF.packed_holdings(spark.createDataFrame(rows, HOLDINGS))
    assert packed.count() == 2
    assert sorted(tuple(r.values()) for r in PF.unpacked_holdings(packed.toArrow()).to_pylist()) == rows
