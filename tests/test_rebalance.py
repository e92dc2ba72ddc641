"""Weights of the lowest volatility: optimality conditions, special cases and the job."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from riskloom.operators.attribution import ledoit_wolf
from riskloom.plans import risk


def test_proposals_agree_with_attribution_and_never_raise_volatility(spark, sf0001):
    assets = {(r.portfolio_id, r.ticker): r for r in risk.asset_risk_contribution(spark, sf0001).collect()}
    got = risk.min_volatility_weights(spark, sf0001).collect()
    assert {(r.portfolio_id, r.ticker) for r in got} == assets.keys()
    for r in got:
        known = assets[r.portfolio_id, r.ticker]
        assert (r.current_weight, r.current_volatility) == pytest.approx((known.weight, known.portfolio_vol), rel=1e-9)
        assert r.proposed_volatility <= r.current_volatility * (1 + 1e-9)
