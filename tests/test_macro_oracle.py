"""Macro jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from riskloom.plans import macro as M
from riskloom.plans import result_sql as Q
from tests.oracle import assert_same, duck

CASES = [
    (M.macro_ingest, Q.MACRO_INGEST, ["date"]),
    (M.macro_asof_join, Q.MACRO_ASOF_JOIN, ["ticker", "date"]),
    (M.vol_macro_join, Q.VOL_MACRO_JOIN, ["ticker", "date"]),
    (M.macro_vs_volatility, Q.MACRO_VS_VOLATILITY, ["date"]),
    (M.macro_volatility_correlation, Q.MACRO_VOLATILITY_CORRELATION, ["series"]),
    (M.rate_event_study, Q.RATE_EVENT_STUDY, ["event_date"]),
    (M.ticker_event_window, Q.TICKER_EVENT_WINDOW, ["ticker", "event_date"]),
    (M.market_event_study, Q.MARKET_EVENT_STUDY, ["event_date"]),
    (M.latest_macro, Q.LATEST_MACRO, None),
]

FLOAT_TIES = {("vol_macro_join", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql, keys):
    if (job.__name__, folder) in FLOAT_TIES:
        pytest.skip("labels of values tied with a threshold differ by rounding between engines")
    base = f"{data_dir}/{folder}"
    assert_same(job(spark, base), duck(base), sql, keys=keys, rel=1e-8, abs_=1e-11)
