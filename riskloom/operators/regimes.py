"""Percentile regimes and the market-level summaries built on them.

Per-ticker thresholds are the exact 0.33 and 0.66 quantiles of the ticker's
whole volatility history, so they move with every new day and label the past
too. They are computed as a window over the same ``ticker`` partitioning the
volatility window already produced, so no extra exchange is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import REGIME_CUTOFFS, regime_label
from riskloom.functions.quantiles import global_quantiles, grouped_quantiles, quantile_columns

LOWER, UPPER = REGIME_CUTOFFS


def ticker_thresholds(vol: DataFrame) -> DataFrame:
    """Per ticker, exact interpolated lower and upper volatility quantiles."""
    return grouped_quantiles(vol, ["ticker"], "rolling_vol", [LOWER, UPPER], ["lower", "upper"])


def with_regimes(vol: DataFrame) -> DataFrame:
    """Every row and beside it its ``regime`` by its own ticker's thresholds (a value on a threshold goes up), NULL without volatility."""
    labelled = quantile_columns(vol, ["ticker"], "rolling_vol", [LOWER, UPPER], ["_lower", "_upper"])
    return labelled.withColumn("regime", regime_label("rolling_vol", "_lower", "_upper")).drop("_lower", "_upper")


def percentile_regimes(vol: DataFrame) -> DataFrame:
    """``with_regimes`` with the columns of the volatility table alone."""
    return with_regimes(vol).select("date", "ticker", "rolling_vol", "regime")


def global_thresholds(vol: DataFrame) -> DataFrame:
    """One row: quantiles pooled over every ticker and date."""
    return global_quantiles(vol, "rolling_vol", [LOWER, UPPER], ["lower", "upper"])


def global_regimes(vol: DataFrame) -> DataFrame:
    """Label rows against the pooled thresholds (a one-row scalar, no join)."""
    t = global_thresholds(vol).select(F.struct("lower", "upper")).scalar()
    return vol.select("date", "ticker", "rolling_vol", regime_label("rolling_vol", t["lower"], t["upper"]).alias("regime"))


def approx_thresholds(vol: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Per ticker, sketch quantiles whose rank lies within ``rank_error * n`` of the target.

    Each value is an actual observation. For universes where an exact per-ticker
    buffer is too costly.
    """
    accuracy = int(round(4.0 / rank_error))
    q = F.percentile_approx("rolling_vol", [LOWER, UPPER], accuracy)
    return vol.groupBy("ticker").agg(q.alias("q")).select(
        "ticker", F.get("q", 0).alias("lower"), F.get("q", 1).alias("upper")
    )


def market_volatility(vol: DataFrame) -> DataFrame:
    """Unweighted mean volatility across tickers per date."""
    return vol.groupBy("date").agg(F.avg("rolling_vol").alias("market_vol"))


def market_overview(regimes: DataFrame) -> DataFrame:
    """Per date, mean volatility and the most common label (ties: first in byte order)."""
    return regimes.groupBy("date").agg(
        F.avg("rolling_vol").alias("avg_rolling_vol"),
        F.mode("regime", deterministic=True).alias("market_regime"),
    )


def regime_counts(regimes: DataFrame) -> DataFrame:
    """Tickers per date and non-NULL label."""
    return regimes.where(F.col("regime").isNotNull()).groupBy("date", "regime").agg(
        F.count("*").alias("ticker_count")
    )


def latest_per_ticker(regimes: DataFrame) -> DataFrame:
    """Each ticker's own most recent row."""
    w = Window.partitionBy("ticker").orderBy(F.desc("date"))
    return regimes.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select(
        "ticker", "date", "rolling_vol", "regime"
    )


def latest_regime(regimes: DataFrame) -> DataFrame:
    """On the greatest date: the largest label group (NULL is a group) and its mean volatility.

    Ties go to the non-NULL label first in byte order, NULL last. All dates are
    grouped, a few rows each, so that the labelled rows are worked out only once.
    """
    groups = regimes.where(F.col("date").isNotNull()).groupBy("date", "regime").agg(
        F.count("*").alias("ticker_count"), F.avg("rolling_vol").alias("market_vol")
    )
    first = groups.orderBy(F.desc("date"), F.desc("ticker_count"), F.asc_nulls_last("regime")).limit(1)
    return first.select("date", "regime", "market_vol", "ticker_count")


def sector_regime_exposure(regimes: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per date, sector and label: ticker count and mean volatility; unmapped sector is Unknown."""
    sectors = stocks.select("ticker", "sector")
    joined = regimes.join(sectors, "ticker", "left").withColumn("sector", F.coalesce("sector", F.lit("Unknown")))
    return joined.groupBy("date", "sector", "regime").agg(
        F.count("*").alias("ticker_count"), F.avg("rolling_vol").alias("avg_rolling_vol")
    )
