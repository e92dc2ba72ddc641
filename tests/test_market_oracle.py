"""Panel jobs against their plain-SQL statements, on regular and odd tables."""

from __future__ import annotations

import pytest

from riskloom.plans import market as M
from riskloom.plans import result_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    (M.price_ingest, Q.PRICE_INGEST, ["ticker", "date"]),
    (M.returns_refresh, Q.RETURNS_REFRESH, ["ticker", "date"]),
    (M.volatility_refresh, Q.VOLATILITY_REFRESH, ["ticker", "date"]),
    (M.market_volatility, Q.MARKET_VOLATILITY, ["date"]),
    (M.market_overview, Q.MARKET_OVERVIEW, ["date"]),
    (M.current_overview, Q.CURRENT_OVERVIEW, ["date"]),
    (M.regime_counts, Q.REGIME_COUNTS, ["date", "regime"]),
    (M.latest_volatility, Q.LATEST_VOLATILITY, ["ticker"]),
    (M.latest_regime, Q.LATEST_REGIME, None),
    (M.regime_thresholds, Q.REGIME_THRESHOLDS, None),
    (M.global_percentile_regimes, Q.GLOBAL_PERCENTILE_REGIMES, ["ticker", "date"]),
    (M.ticker_sharpe, Q.TICKER_SHARPE, ["ticker"]),
    (M.cumulative_returns, Q.CUMULATIVE_RETURNS, ["ticker", "date"]),
    (M.ticker_drawdown, Q.TICKER_DRAWDOWN, ["ticker", "date"]),
    (M.bar_quality_report, Q.BAR_QUALITY_REPORT, ["ticker"]),
]


# On the odd tables one ticker has volatility values that are equal in exact
# arithmetic and sit on its threshold; the two engines' deviation algorithms
# leave them one unit in the last place apart, so the label flips in one engine.
FLOAT_TIES = {("regime_counts", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql, keys):
    if (job.__name__, folder) in FLOAT_TIES:
        pytest.skip("labels of values tied with a threshold differ by rounding between engines")
    base = f"{data_dir}/{folder}"
    assert_same(job(spark, base), duck(base), sql, keys=keys, rel=1e-8, abs_=1e-11)
