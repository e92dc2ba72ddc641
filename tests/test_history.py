"""Histories and backtests on small rows with answers worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import backtest as BT
from riskloom.operators import portfolio as PF
from riskloom.operators.factors import factor_exposure, factor_returns
from riskloom.operators.prices import price_gaps
from riskloom.plans import portfolio, risk
from riskloom.sinks import archive

D = [dt.date(2023, 5, d) for d in range(1, 11)]
SERIES = "portfolio_id long, date date, portfolio_return double"


def test_gaps_lie_between_first_and_last_bar(spark):
    bars = [("ALL", d) for d in D[:7]] + [("ODD", D[i]) for i in (1, 4, 6)] + [("NEW", D[5]), ("NEW", D[6])]
    got = sorted(tuple(r) for r in price_gaps(spark.createDataFrame(bars, "ticker string, date date")).collect())
    assert got == [("ODD", D[2], D[3], 2), ("ODD", D[5], D[5], 1)]


def test_a_rejected_submission_leaves_the_stored_holdings(spark):
    t = [dt.datetime(2023, 5, d) for d in (1, 2, 3)]
    rows = [(1, " aa", 0.4, t[0]), (1, "BB", 0.6, t[0]), (1, "AA", 0.7, t[1]), (1, "CC", 1.0, t[2]), (9, "AA", 1.0, t[0])]
    held = spark.createDataFrame(rows, "portfolio_id long, ticker string, weight double, submitted_at timestamp")
    known = spark.createDataFrame([(1,)], "portfolio_id long")
    got = sorted(tuple(r) for r in PF.holdings_history(held, known).collect())
    assert got == [(1, "AA", 0.4, t[0], t[2]), (1, "BB", 0.6, t[0], t[2]), (1, "CC", 1.0, t[2], None)]


def test_losses_beyond_the_forecast_count(spark):
    # Forecasts from the two rows before: 95 % between losses 0 and 0.1 is 0.095, 99 % is 0.099.
    losses = [0.0, 0.1, 0.097, 0.05]
    s = spark.createDataFrame([(1, d, -x) for d, x in zip(D, losses)] + [(2, D[0], 0.0)], SERIES)
    (r,) = BT.var_exceptions(s, days=2).collect()
    assert (r.portfolio_id, r.n_days, r.exceptions_95, r.exceptions_99, r.worst_excess_99) == (1, 2, 1, 0, None)
    assert r.worst_excess_95 == pytest.approx(0.002)


def test_event_window_starts_on_the_event_day(spark):
    s = spark.createDataFrame([(1, D[0], 0.5), (1, D[2], 0.1), (1, D[3], -0.2), (1, D[9], 0.3)], SERIES)
    events = spark.createDataFrame([(D[1],), (D[1],), (dt.date(2024, 1, 1),)], "event_date date")
    (r,) = BT.event_returns(s, events, rows=2).collect()
    assert (r.event_date, r.n_days, r.worst_day_return) == (D[1], 2, -0.2)
    assert r.event_return == pytest.approx(1.1 * 0.8 - 1)


def test_newest_stored_metrics_equal_a_full_run(spark, sf0001):
    history = portfolio.portfolio_metrics_history(spark, sf0001).collect()
    assert len({(r.portfolio_id, r.date) for r in history}) == len(history)
    newest = {r.portfolio_id: r for r in history if r.latest}
    full = portfolio.portfolio_risk_refresh(spark, sf0001).collect()
    assert len(full) == len(newest) < len(history)
    for r in full:
        for c, v in r.asDict().items():
            assert newest[r.portfolio_id][c] == (pytest.approx(v) if isinstance(v, float) else v), c


def test_archive_keeps_files_of_one_day_apart_and_replaces_its_own(spark, tmp_path):
    def write(*rows):
        p = spark.createDataFrame([(i, "fx_close", f"{f}/daily.csv", dt.datetime(2023, 5, 1, 12), b) for i, f, b in rows],
                                  "payload_id long, source string, file_name string, fetched_at timestamp, body string")
        assert archive.write_archive(archive.archive_listing(p), str(tmp_path / "a"))

    write((1, "X", "one"), (2, "Y", "two"))
    write((2, "Y", "new"))
    got = {(r.payload_id, r.value) for r in spark.read.text(str(tmp_path / "a")).collect()}
    assert got == {(1, "one"), (2, "new")}


def test_month_end_figures_equal_runs_on_the_returns_up_to_then(spark):
    # Made-up returns: a portfolio with all kinds of days, one that starts late, one that loses everything at once.
    dates = [dt.date(2023, 1, 25) + dt.timedelta(d) for d in range(50)]
    rows = [(1, d, ((i * 37) % 11 - 5) / 100) for i, d in enumerate(dates)]
    rows += [(2, d, 0.0 if i < 20 else 0.01 * (-1) ** i) for i, d in enumerate(dates)] + [(3, d, -1.0 if i == 0 else 0.0) for i, d in enumerate(dates)]
    series = spark.createDataFrame(rows, SERIES)
    daily = series.where((F.col("portfolio_id") != 2) | (F.col("date") >= dates[20])).where(F.col("date") < dates[48])
    history = {(r.portfolio_id, r.cutoff): r for r in BT.month_end_risk(series, daily).collect()}
    ends = [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dates[-1]]
    assert history.keys() == {(p, e) for p in (1, 2, 3) for e in ends} - {(2, ends[0])}
    for end in ends:
        last = daily.where(F.col("date") <= end).groupBy("portfolio_id").agg(F.max("date").alias("date"))
        for r in PF.risk_summary(series.where(F.col("date") <= end), last).collect():
            got = history[r.portfolio_id, end].asDict()
            for c, v in r.asDict().items():
                assert got[c] == (pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v), (r.portfolio_id, end, c)


def test_newest_stored_sector_risk_equals_a_full_run(spark, sf0001):
    history = risk.sector_risk_history(spark, sf0001).collect()
    assert len({(r.portfolio_id, r.date, r.sector) for r in history}) == len(history)
    newest = {(r.portfolio_id, r.date, r.sector): r for r in history if r.latest}
    full = {(r.portfolio_id, r.date, r.sector): r for r in risk.portfolio_attribution_refresh(spark, sf0001).collect()}
    assert full.keys() == newest.keys() and len(full) < len(history)
    for key, r in full.items():
        assert tuple(newest[key])[3:5] == pytest.approx(tuple(r)[3:5]), key


def test_track_record_follows_the_holdings_of_the_time(spark):
    at = lambda day, hour: dt.datetime(2023, 5, day, hour)
    history = [(1, "AA", 1.0, at(2, 8)), (1, "BB", 1.0, at(4, 8)), (1, "AA", 0.5, at(4, 9)), (1, "BB", 0.5, at(4, 9)), (1, "AA", 1.0, at(9, 1)), (2, "ZZ", 1.0, at(1, 0))]
    held = spark.createDataFrame(history, "portfolio_id long, ticker string, weight double, valid_from timestamp")
    paid = [("AA", D[i], 0.1) for i in (0, 2, 3, 6)] + [("BB", D[4], -0.2), ("CC", D[7], 9.0)]
    got = BT.track_record(held, spark.createDataFrame(paid, "ticker string, date date, daily_return double")).orderBy("date").collect()
    assert [(r.date.day, r.held_since.hour) for r in got] == [(3, 8), (4, 8), (5, 9), (7, 9), (8, 9)]
    assert [r.portfolio_return for r in got] == pytest.approx([0.1, 0.1, -0.1, 0.05, 0.0])
    assert got[-1].growth == pytest.approx(1.1 * 1.1 * 0.9 * 1.05) and got[-1].drawdown == pytest.approx(0.9 * 1.05 - 1)


def test_factor_exposure_equals_least_squares(spark):
    rng = np.random.default_rng(2)
    dates = [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(40)]
    macro = [(d, None, None, None, 0.7 + 0.01 * rng.random() if i % 3 else None, 100 + rng.random() if i % 2 else None) for i, d in enumerate(dates)]
    macro = spark.createDataFrame(macro, "date date, cash_rate double, cpi double, unemployment double, aud_usd double, iron_ore_price double")
    returns = spark.createDataFrame([(t, d, float(rng.normal())) for t in "ABC" for d in dates], "ticker string, date date, daily_return double")
    factors = factor_returns(returns, macro)
    x = factors.orderBy("date").toPandas()
    assert list(x["date"]) == dates[2:]
    series = [(1, d, float(rng.normal())) for d in dates] + [(2, d, 0.5) for d in dates]
    got = {r.portfolio_id: r for r in factor_exposure(spark.createDataFrame(series, SERIES), factors).collect()}
    y = np.array([r for p, _, r in series if p == 1][2:])
    a = np.column_stack([np.ones(len(y)), x[["market", "aud_usd", "iron_ore"]]])
    b, left, *_ = np.linalg.lstsq(a, y, rcond=None)
    assert tuple(got[1])[1:] == pytest.approx((38, *b[1:], 1 - left[0] / ((y - y.mean()) ** 2).sum()), rel=1e-6)
    assert got[2].r_squared is None and tuple(got[2])[2:5] == pytest.approx((0, 0, 0), abs=1e-9)
    few = factor_exposure(spark.createDataFrame(series, SERIES), factors.limit(3)).first()
    assert few.n_days == 3 and few.beta_market is None and few.r_squared is None
