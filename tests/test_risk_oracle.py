"""Pairwise statistics jobs against their plain-SQL statements."""

from __future__ import annotations

import pytest

from riskloom.plans import result_sql as Q
from riskloom.plans import risk as R
from tests.oracle import assert_same, duck

CASES = [
    (R.correlation_pairs, Q.CORRELATION_PAIRS, ["ticker_a", "ticker_b"]),
    (R.covariance_pairs, Q.COVARIANCE_PAIRS, ["ticker_a", "ticker_b"]),
    (R.most_correlated_peers, Q.MOST_CORRELATED_PEERS, ["ticker", "rank"]),
    (R.sample_portfolio_volatility, Q.SAMPLE_PORTFOLIO_VOLATILITY, ["portfolio_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, folder, job, sql, keys):
    base = f"{data_dir}/{folder}"
    assert_same(job(spark, base), duck(base), sql, keys=keys, rel=1e-7, abs_=1e-10)
