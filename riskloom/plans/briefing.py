"""Briefing jobs: the figures per portfolio, the advice and the Markdown text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import briefing as BR
from riskloom.plans import macro, market, portfolio, risk
from riskloom.session import materialize
from riskloom.sources.tables import read_table


def briefing_inputs(spark: SparkSession, base: str) -> DataFrame:
    r = portfolio.shared_returns(spark, base)
    h = portfolio.shared_holdings(spark, base)
    return BR.briefing_inputs(
        read_table(spark, base, "portfolios"),
        materialize(market.latest_regime(spark, base, r)),
        risk.top_sector_contributors(spark, base, r, h),
        portfolio.risk_summary(spark, base, r, h),
        materialize(macro.latest_macro(spark, base)),
    )


def action_items(spark: SparkSession, base: str) -> DataFrame:
    return BR.action_items(briefing_inputs(spark, base))


def executive_briefing(spark: SparkSession, base: str) -> DataFrame:
    """Markdown daily briefing per portfolio."""
    return BR.briefing_text(briefing_inputs(spark, base))
