"""Portfolio jobs: validated holdings, return series, risk summaries and exposures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.operators import backtest as BT
from riskloom.operators import portfolio as PF
from riskloom.operators.factors import factor_exposure, factor_returns
from riskloom.operators.macro import macro_table
from riskloom.plans import market
from riskloom.session import materialize, run_folder
from riskloom.sinks.catalog import open_table
from riskloom.sinks.upsert import upsert
from riskloom.sources.tables import read_table
from riskloom.sources.universe import choose_files, membership, stock_dimension, stock_history
from riskloom.sources.universe import universe_violations as line_violations


def stocks(spark: SparkSession, base: str) -> DataFrame:
    return stock_dimension(read_table(spark, base, "universe_rows"))


def holdings(spark: SparkSession, base: str) -> DataFrame:
    return PF.current_holdings(read_table(spark, base, "portfolio_holdings"), read_table(spark, base, "portfolios"))


def shared_holdings(spark: SparkSession, base: str) -> DataFrame:
    """Current holdings written once for jobs that read them in several branches.

    Validation ranks and groups every submission; writing the accepted rows
    once keeps each branch (return series, salted joins, attribution) from
    repeating that work.
    """
    return materialize(holdings(spark, base))


def shared_returns(spark: SparkSession, base: str) -> DataFrame:
    """The return panel written once for jobs that read it in several branches."""
    return materialize(market.returns(spark, base).select("ticker", "date", "daily_return"))


def series(spark: SparkSession, base: str, returns: DataFrame | None = None) -> DataFrame:
    """Portfolio returns on every calendar date."""
    r = returns if returns is not None else shared_returns(spark, base)
    return PF.return_series(holdings(spark, base), r).drop("traded")


def universe_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Validated stock dimension: one row per accepted normalised ticker."""
    return stocks(spark, base)


def universe_violations(spark: SparkSession, base: str) -> DataFrame:
    """Universe lines rejected by validation, with the reason."""
    return line_violations(read_table(spark, base, "universe_rows"))


def holdings_current(spark: SparkSession, base: str) -> DataFrame:
    return holdings(spark, base)


def holdings_violations(spark: SparkSession, base: str) -> DataFrame:
    return PF.holdings_violations(read_table(spark, base, "portfolio_holdings"), read_table(spark, base, "portfolios"))


def equal_weight_portfolios(spark: SparkSession, base: str) -> DataFrame:
    return PF.equal_weights(read_table(spark, base, "portfolio_holdings"), read_table(spark, base, "portfolios"))


def portfolio_daily_return(spark: SparkSession, base: str) -> DataFrame:
    return PF.weighted_returns(holdings(spark, base), shared_returns(spark, base))


def portfolio_return_series(spark: SparkSession, base: str) -> DataFrame:
    return series(spark, base)


def portfolio_drawdown_series(spark: SparkSession, base: str) -> DataFrame:
    return PF.drawdown_series(series(spark, base))


def risk_summary(spark: SparkSession, base: str, returns: DataFrame | None = None,
                 held: DataFrame | None = None) -> DataFrame:
    h = held if held is not None else shared_holdings(spark, base)
    r = returns if returns is not None else shared_returns(spark, base)
    days = PF.return_series(h, r)
    last = days.where("traded").groupBy("portfolio_id").agg(F.max("date").alias("date"))
    return PF.risk_summary(days, last)


def last_return_dates(spark: SparkSession, base: str, returns: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Per portfolio, the last date on which some holding has a return.

    That is the latest of its tickers' own last return dates, so one row per
    ticker meets the holdings; no holdings-by-dates rows are formed.
    """
    h = held if held is not None else holdings(spark, base)
    last = returns.groupBy("ticker").agg(F.max("date").alias("date"))
    # A small file may list millions of holdings: never broadcast them.
    return h.select("portfolio_id", "ticker").hint("merge").join(last, "ticker").groupBy("portfolio_id").agg(F.max("date").alias("date"))


def portfolio_risk_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Risk summary for every portfolio, dated by the last day a holding has a return."""
    return risk_summary(spark, base)


def parametric_var_cvar(spark: SparkSession, base: str) -> DataFrame:
    return PF.parametric_var(series(spark, base))


def var_by_market_regime(spark: SparkSession, base: str) -> DataFrame:
    r = shared_returns(spark, base)
    return PF.var_by_regime(series(spark, base, r), materialize(market.market_overview(spark, base, r)))


def sector_exposure(spark: SparkSession, base: str) -> DataFrame:
    return PF.sector_exposure(holdings(spark, base), stocks(spark, base))


def sector_regime_exposure(spark: SparkSession, base: str) -> DataFrame:
    from riskloom.operators.regimes import sector_regime_exposure as exposure

    return exposure(market.regimes(spark, base), stocks(spark, base))


def universe_source_choice(spark: SparkSession, base: str) -> DataFrame:
    """The file that every universe load uses, and why a load fails."""
    return choose_files(read_table(spark, base, "universe_files"))


def stock_dimension_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The stored stock table after all universe loads, each overwriting the tickers it lists."""
    loaded = materialize(stock_history(read_table(spark, base, "universe_files")))
    stored = open_table(spark, run_folder(spark, "stock_loads"), "stocks", loaded.schema)
    stored.update(loaded, lambda old, new: upsert(old, new, ["ticker"]))
    return stored.rows()


def universe_membership(spark: SparkSession, base: str) -> DataFrame:
    """Periods in which each ticker belonged to each universe."""
    return membership(read_table(spark, base, "universe_files"))


def portfolio_track_record(spark: SparkSession, base: str) -> DataFrame:
    """Daily return, growth and drawdown of each portfolio with the holdings stored at the time."""
    return BT.track_record(materialize(holdings_history(spark, base)), shared_returns(spark, base))


def portfolio_factor_exposure(spark: SparkSession, base: str) -> DataFrame:
    """How strongly each portfolio moves with the share market, the exchange rate and the iron ore price."""
    r = shared_returns(spark, base)
    return factor_exposure(series(spark, base, r), factor_returns(r, macro_table(read_table(spark, base, "macro_points"))))


def holdings_history(spark: SparkSession, base: str) -> DataFrame:
    """Every accepted holdings submission with the period in which it was the stored one."""
    return PF.holdings_history(read_table(spark, base, "portfolio_holdings"), read_table(spark, base, "portfolios"))


def var_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Days on which each portfolio lost more than the VaR of its preceding year."""
    return BT.var_exceptions(series(spark, base))


def event_stress_test(spark: SparkSession, base: str) -> DataFrame:
    """What each portfolio's current holdings returned in the days after every listed market event."""
    return BT.event_returns(series(spark, base), read_table(spark, base, "market_events"))


def portfolio_metrics_history(spark: SparkSession, base: str) -> DataFrame:
    """Stored risk summaries after a run at each month's end; ``latest`` marks each portfolio's newest row.

    Runs that give a portfolio the same date share a key, and the later run's row is the one stored.
    """
    r, h = shared_returns(spark, base), shared_holdings(spark, base)
    runs = BT.month_end_risk(PF.return_series(h, r))
    newest = Window.partitionBy("portfolio_id", "date").orderBy(F.desc("cutoff"))
    rows = materialize(runs.withColumn("_run", F.row_number().over(newest)).where("_run = 1").drop("_run", "cutoff"))
    stored = open_table(spark, run_folder(spark, "metrics_history"), "portfolio_metrics", rows.schema)
    stored.update(rows, lambda old, new: upsert(old, new, ["portfolio_id", "date"]))
    last = F.max("date").over(Window.partitionBy("portfolio_id"))
    return stored.rows().select("*", (F.col("date") == last).alias("latest"))
