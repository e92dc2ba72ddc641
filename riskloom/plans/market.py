"""Jobs over the price panel: stored prices, returns, volatility and regimes.

Each job takes a session and the folder of landed tables and returns a lazy
DataFrame; nothing is collected. The shared chain is

    price_bars -> latest_bars -> clean -> returns -> rolling volatility -> regimes

and every job below reads the whole table through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.expr import state_label
from riskloom.operators import hmm as H
from riskloom.operators import prices as P
from riskloom.operators import regimes as R
from riskloom.operators import returns as RT
from riskloom.session import materialize, run_folder
from riskloom.sinks.catalog import open_table
from riskloom.sources.tables import read_table


def stored_prices(spark: SparkSession, base: str) -> DataFrame:
    return P.latest_bars(read_table(spark, base, "price_bars"))


def returns(spark: SparkSession, base: str) -> DataFrame:
    return RT.daily_returns(P.clean_closes(P.latest_closes(read_table(spark, base, "price_bars"))))


def volatility(spark: SparkSession, base: str) -> DataFrame:
    return RT.rolling_volatility(returns(spark, base))


def regimes(spark: SparkSession, base: str, returns_panel: DataFrame | None = None) -> DataFrame:
    """Volatility rows with their regime.

    ``returns_panel`` is an already written return panel to start from; by
    default the chain starts from the landed bars.
    """
    return R.percentile_regimes(volatility(spark, base) if returns_panel is None else RT.rolling_volatility(returns_panel))


def price_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stored daily prices: newest arrival per ticker and day, rows without close dropped."""
    return stored_prices(spark, base)


def returns_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned bars turned into daily simple and log returns per ticker."""
    return returns(spark, base)


def volatility_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Annualised 30-row rolling volatility per ticker."""
    return volatility(spark, base)


def bar_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker, landed rows and stored bars removed by each cleaning rule."""
    return P.bar_quality(read_table(spark, base, "price_bars"))


def bar_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars removed by cleaning, with the rule that removed each."""
    return P.quarantine(stored_prices(spark, base))


def market_volatility(spark: SparkSession, base: str) -> DataFrame:
    return R.market_volatility(volatility(spark, base))


def market_overview(spark: SparkSession, base: str, returns_panel: DataFrame | None = None) -> DataFrame:
    return R.market_overview(regimes(spark, base, returns_panel))


def current_overview(spark: SparkSession, base: str) -> DataFrame:
    """The market overview row of the greatest date."""
    ov = materialize(market_overview(spark, base))
    return ov.where(F.col("date") == ov.select(F.max("date")).scalar())


def regime_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.regime_counts(regimes(spark, base))


def latest_volatility(spark: SparkSession, base: str) -> DataFrame:
    return R.latest_per_ticker(regimes(spark, base))


def latest_regime(spark: SparkSession, base: str, returns_panel: DataFrame | None = None) -> DataFrame:
    """Most common regime on the latest date and its tickers' mean volatility."""
    return R.latest_regime(regimes(spark, base, returns_panel))


def regime_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return R.global_thresholds(materialize(volatility(spark, base)))


def global_percentile_regimes(spark: SparkSession, base: str) -> DataFrame:
    return R.global_regimes(materialize(volatility(spark, base)))


def approx_regime_thresholds(spark: SparkSession, base: str) -> DataFrame:
    return R.approx_thresholds(volatility(spark, base))


def ticker_sharpe(spark: SparkSession, base: str) -> DataFrame:
    return RT.sharpe(returns(spark, base), "ticker", "daily_return")


def cumulative_returns(spark: SparkSession, base: str) -> DataFrame:
    return RT.cumulative_growth(returns(spark, base)).select("ticker", "date", "growth")


def ticker_drawdown(spark: SparkSession, base: str) -> DataFrame:
    """Drawdown of each ticker's cleaned adjusted close, and its minimum."""
    clean = P.clean_prices(stored_prices(spark, base))
    return RT.drawdown_series(clean, "adj_close").select("ticker", "date", "drawdown", "max_drawdown")


def pivot_returns(spark: SparkSession, base: str) -> DataFrame:
    """Date-by-ticker matrix of daily returns for export (one column per ticker)."""
    # Written once: the names of the columns and their values come from the same copy.
    return RT.date_by_ticker(materialize(returns(spark, base).select("date", "ticker", "daily_return")))


def hmm_fit(spark: SparkSession, base: str, decode: bool = True) -> DataFrame:
    # The returns with a volatility are written once: the ticker count and the
    # fit read the written copy instead of re-cleaning the bars.
    panel = RT.with_volatility(returns(spark, base)).where("rolling_vol IS NOT NULL")
    return H.hmm_fit(materialize(panel.select("ticker", "date", "daily_return")), decode=decode)


def hmm_regimes(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker three-state hidden model of returns, decoded into a state per day."""
    return H.hmm_states(hmm_fit(spark, base))


def hmm_regime_params(spark: SparkSession, base: str) -> DataFrame:
    """Fitted state means, variances, transition rows and start probabilities per ticker."""
    return H.hmm_params(hmm_fit(spark, base, decode=False))


def hmm_state_labels(spark: SparkSession, base: str) -> DataFrame:
    s = hmm_regimes(spark, base)
    return s.select("ticker", "date", "state", state_label("state").alias("label"))


def regime_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Percentile regime per volatility row, with the hidden-state index beside it."""
    vol = materialize(RT.with_volatility(returns(spark, base)).where("rolling_vol IS NOT NULL").drop("log_return"))
    states = H.hmm_states(H.hmm_fit(vol)).select("ticker", "date", F.col("state").alias("regime_hmm"))
    return R.percentile_regimes(vol).join(states, ["ticker", "date"], "left").select(
        "date", "ticker", "rolling_vol", "regime", "regime_hmm"
    )


def date_range_refresh(
    spark: SparkSession, base: str, start: str = "2022-01-01", end: str = "2023-12-31", root: str | None = None
) -> DataFrame:
    """Returns, volatility and regimes from the bars of a date range alone, both ends included.

    Nothing before ``start`` counts: each ticker's first bar gives no return, and
    its volatility window starts anew. The stored returns and volatility tables
    under ``root`` (by default those of a new store) then hold these rows within the range; their other rows stay.
    """
    within = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    rets = materialize(RT.returns_table(stored_prices(spark, base).where(within)))
    labelled = materialize(R.percentile_regimes(RT.rolling_volatility(rets)).select("date", "ticker", "rolling_vol", "regime"))
    root = root or run_folder(spark, "date_range")
    for name, rows in (("returns", rets), ("volatility", labelled)):
        table = open_table(spark, root, name, rows.schema)
        old = table.rows().where(within).select("ticker")
        table.update(rows, lambda stored, new: stored.where(~within).unionByName(new), recomputed=old)
    return rets.join(labelled, ["date", "ticker"], "left").select(
        "date", "ticker", "daily_return", "log_return", "rolling_vol", "regime"
    )


def price_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of trading days for which a ticker has no stored bar: what to load again."""
    return P.price_gaps(materialize(stored_prices(spark, base).select("ticker", "date")))
