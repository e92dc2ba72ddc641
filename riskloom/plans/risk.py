"""Cross-asset and attribution jobs: pairwise statistics and per-portfolio risk splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import attribution as AT
from riskloom.operators import pairs as PR
from riskloom.operators.rebalance import minimum_volatility
from riskloom.plans import market, portfolio
from riskloom.session import materialize, run_folder
from riskloom.sinks.catalog import open_table
from riskloom.sinks.upsert import upsert


def pair_stats(spark: SparkSession, base: str) -> DataFrame:
    return PR.pair_statistics(market.returns(spark, base))


def correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of daily returns for every ticker pair over shared dates."""
    return PR.correlation_pairs(pair_stats(spark, base))


def covariance_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Annualised sample covariance for every ticker pair, diagonal included."""
    return PR.covariance_pairs(pair_stats(spark, base))


def most_correlated_peers(spark: SparkSession, base: str) -> DataFrame:
    """The five other tickers whose returns move most with each ticker's."""
    return PR.most_correlated(market.returns(spark, base))


def contributions(spark: SparkSession, base: str, returns: DataFrame | None = None,
                  held: DataFrame | None = None) -> DataFrame:
    r = returns if returns is not None else portfolio.shared_returns(spark, base)
    h = held if held is not None else portfolio.holdings(spark, base)
    return AT.risk_contributions(h, r)


def asset_risk_contribution(spark: SparkSession, base: str, returns: DataFrame | None = None,
                            held: DataFrame | None = None) -> DataFrame:
    return AT.asset_risk(contributions(spark, base, returns, held))


def attribution_exclusions(spark: SparkSession, base: str) -> DataFrame:
    """Portfolios without enough tickers or complete dates for a shrunk covariance."""
    return AT.too_few_dates(contributions(spark, base))


def portfolio_attribution_refresh(spark: SparkSession, base: str, returns: DataFrame | None = None,
                                  held: DataFrame | None = None) -> DataFrame:
    """Per portfolio and sector: weight and share of risk in percent, dated like the risk summary."""
    r = returns if returns is not None else portfolio.shared_returns(spark, base)
    h = held if held is not None else portfolio.shared_holdings(spark, base)
    sectors = AT.sector_risk(asset_risk_contribution(spark, base, r, h), portfolio.stocks(spark, base))
    dates = portfolio.last_return_dates(spark, base, r, h)
    return sectors.join(dates, "portfolio_id", "left").select(
        "portfolio_id", "date", "sector", "weight", "risk_contribution_pct"
    )


def sector_risk_history(spark: SparkSession, base: str) -> DataFrame:
    """Stored sector risk after a run at each month's end; ``latest`` marks each portfolio's newest rows.

    Every run sees the returns up to its month's end and today's holdings and
    sectors. A later run that gives a portfolio the same date replaces the earlier one's rows.
    """
    r, h = portfolio.shared_returns(spark, base), portfolio.shared_holdings(spark, base)
    ends = r.groupBy(F.trunc("date", "month")).agg(F.max("date").alias("cutoff"))
    cutoffs = sorted(row["cutoff"] for row in ends.select("cutoff").collect())  # one date a month
    runs = AT.contribution_history(h, r, cutoffs).withColumn("portfolio_id", F.struct("portfolio_id", "date", "cutoff"))
    sectors = AT.sector_risk(AT.asset_risk(runs), portfolio.stocks(spark, base))
    newest = F.max("portfolio_id.cutoff").over(Window.partitionBy("portfolio_id.portfolio_id", "portfolio_id.date"))
    kept = sectors.withColumn("newest", newest).where("portfolio_id.cutoff = newest")
    rows = materialize(kept.select("portfolio_id.portfolio_id", "portfolio_id.date", "sector", "weight", "risk_contribution_pct"))
    stored = open_table(spark, run_folder(spark, "sector_risk_history"), "sector_risk_contributions", rows.schema)
    stored.update(rows, lambda old, new: upsert(old, new, ["portfolio_id", "date", "sector"]))
    last = F.max("date").over(Window.partitionBy("portfolio_id"))
    return stored.rows().select("*", (F.col("date") == last).alias("latest"))


def top_risk_assets(spark: SparkSession, base: str) -> DataFrame:
    a = asset_risk_contribution(spark, base)
    top = AT.top_n(a, "portfolio_id", [F.desc("pct_contribution"), F.asc("ticker")], 5)
    return top.select("portfolio_id", "rank", "ticker", "pct_contribution")


def top_sector_contributors(spark: SparkSession, base: str, returns: DataFrame | None = None,
                            held: DataFrame | None = None) -> DataFrame:
    s = portfolio_attribution_refresh(spark, base, returns, held)
    top = AT.top_n(s, "portfolio_id", [F.desc("risk_contribution_pct"), F.asc("sector")], 3)
    return top.select("portfolio_id", "rank", "sector", (F.col("risk_contribution_pct") / 100).alias("pct"))


def var_attribution(spark: SparkSession, base: str) -> DataFrame:
    r = portfolio.shared_returns(spark, base)
    h = portfolio.shared_holdings(spark, base)
    return AT.var_attribution(asset_risk_contribution(spark, base, r, h), portfolio.risk_summary(spark, base, r, h))


def sample_portfolio_volatility(spark: SparkSession, base: str) -> DataFrame:
    h = portfolio.holdings(spark, base)
    vol = AT.sample_volatility(h, market.returns(spark, base))
    return h.select("portfolio_id").distinct().join(vol, "portfolio_id", "left")


def min_volatility_weights(spark: SparkSession, base: str) -> DataFrame:
    """Rebalancing proposal: long-only weights of each portfolio's own tickers with the lowest volatility, beside the current ones."""
    return minimum_volatility(portfolio.holdings(spark, base), portfolio.shared_returns(spark, base))
