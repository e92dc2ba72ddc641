"""Stored daily prices and the cleaning rules applied before returns.

Landed bars repeat: overlapping reloads, late corrections and intraday
provisional snapshots all share a ``(ticker, date)``. ``latest_bars`` keeps
the newest arrival per key with one hash-partitioned aggregate, so a ticker
with a large share of the rows (a fund polled many times a day) is collapsed
by map-side partial aggregation before anything is partitioned by ticker.
After that every ticker has at most one row per trading day, which bounds all
later per-ticker windows by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import nan_to_null

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
BAR_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "adj_close", "volume"]
FILL_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]


def normalize_bars(bars: DataFrame) -> DataFrame:
    """NaN in any price column becomes NULL; volume stays an integer."""
    return bars.select(
        "ingest_seq",
        "ticker",
        "date",
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("volume").cast("long").alias("volume"),
    )


def latest_bars(bars: DataFrame) -> DataFrame:
    """Stored price table: per ``(ticker, date)`` the bar with the largest ``ingest_seq``.

    Rows without a close are discarded first. The winning row is taken whole,
    NULLs included, so replaying rows or reading them in any order gives the
    same table.
    """
    b = normalize_bars(bars).where(F.col("close").isNotNull())
    return newest(b, PRICE_COLUMNS + ["volume"])


def newest(bars: DataFrame, columns: list[str]) -> DataFrame:
    """Per ``(ticker, date)`` the ``columns`` of the row with the largest ``ingest_seq``.

    ``ingest_seq`` is unique, so all columns come from one row. One aggregate per
    column, unlike one over a struct, lets Spark hash the rows instead of sorting them.
    """
    won = bars.groupBy("ticker", "date").agg(*[F.max_by(c, "ingest_seq").alias(c) for c in columns])
    return won.select("date", "ticker", *columns)


def range_ok():
    """High and low present, low <= high, open and close each NULL or inside the range."""
    lo, hi = F.col("low"), F.col("high")
    return (
        lo.isNotNull()
        & hi.isNotNull()
        & (lo <= hi)
        & (F.col("open").isNull() | F.col("open").between(lo, hi))
        & (F.col("close").isNull() | F.col("close").between(lo, hi))
    )


def validate_ohlc(prices: DataFrame) -> DataFrame:
    return prices.where(range_ok())


def forward_fill(prices: DataFrame, key: str = "ticker", columns=FILL_COLUMNS) -> DataFrame:
    """Carry each column's latest earlier non-NULL value forward per key; leading gaps stay."""
    w = Window.partitionBy(key).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return prices.select(
        *[F.last(c, ignorenulls=True).over(w).alias(c) if c in columns else F.col(c) for c in prices.columns]
    )


def positive_prices(prices: DataFrame, column: str = "adj_close") -> DataFrame:
    return prices.where(F.col(column) > 0)


def clean_prices(prices: DataFrame) -> DataFrame:
    """Range check, then forward fill, then positivity: the order matters.

    A row missing high or low is dropped, not filled; a zero price carried
    into later gaps removes those rows too.
    """
    return positive_prices(forward_fill(validate_ohlc(prices)))


def latest_closes(bars: DataFrame) -> DataFrame:
    """The rows of ``latest_bars`` with the adjusted close alone, and whether the bar passes the range check.

    Bars are judged before the newest is chosen, so that one number a bar is moved instead of all its
    prices. In it NULL marks a bar out of range, and NaN, which no price is, one without adjusted close.
    """
    b = normalize_bars(bars).where(F.col("close").isNotNull())
    judged = b.withColumn("judged", F.when(range_ok(), F.coalesce("adj_close", F.lit(float("nan")))))
    return newest(judged, ["judged"]).select("date", "ticker", nan_to_null("judged").alias("adj_close"), F.col("judged").isNotNull().alias("valid"))


def clean_closes(closes: DataFrame) -> DataFrame:
    """Date, ticker and adjusted close of ``clean_prices``, from ``latest_closes``."""
    return positive_prices(forward_fill(closes.where("valid").drop("valid"), columns=["adj_close"]))


def classify_bars(prices: DataFrame) -> DataFrame:
    """Every stored bar with the cleaning rule that removes it, or ``kept``.

    ``rule`` is ``invalid_range``, ``non_positive`` or ``kept``; the filled
    values are those the kept rows carry into returns.
    """
    marked = prices.withColumn("_valid", range_ok())
    w = Window.partitionBy("ticker", "_valid").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = marked.select(
        "date",
        "ticker",
        "_valid",
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in FILL_COLUMNS],
    )
    rule = (
        F.when(~F.col("_valid"), F.lit("invalid_range"))
        .when(~(F.col("adj_close") > 0) | F.col("adj_close").isNull(), F.lit("non_positive"))
        .otherwise(F.lit("kept"))
    )
    return filled.select("date", "ticker", *FILL_COLUMNS, rule.alias("rule"))


def quarantine(prices: DataFrame) -> DataFrame:
    """Bars removed by cleaning, with the rule that removed them."""
    return classify_bars(prices).where(F.col("rule") != "kept")


def bar_quality(bars: DataFrame) -> DataFrame:
    """Per ticker: landed rows, rows without a close, stored bars and what cleaning removed."""
    landed = normalize_bars(bars).groupBy("ticker").agg(
        F.count("*").alias("landed"),
        F.count_if(F.col("close").isNull()).alias("no_close"),
    )
    rules = classify_bars(latest_bars(bars)).groupBy("ticker").agg(
        F.count("*").alias("stored"),
        F.count_if(F.col("rule") == "invalid_range").alias("invalid_range"),
        F.count_if(F.col("rule") == "non_positive").alias("non_positive"),
        F.count_if(F.col("rule") == "kept").alias("kept"),
    )
    out = landed.join(rules, "ticker", "left")
    return out.select(
        "ticker",
        "landed",
        "no_close",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ["stored", "invalid_range", "non_positive", "kept"]],
    )


def price_gaps(bars: DataFrame) -> DataFrame:
    """Unbroken runs of trading days without a bar, between each ticker's first and last bar.

    ``bars`` has one row per ``(ticker, date)``. A trading day is a date on
    which any ticker has a bar, so the calendar has one row per date; each bar
    learns its day number and the trading days around it from there.
    """
    in_order = Window.orderBy("date")
    calendar = bars.select("date").distinct().select(
        "date",
        F.row_number().over(in_order).alias("_day"),
        F.lag("date").over(in_order).alias("_before"),
        F.lead("date").over(in_order).alias("_after"),
    )
    own = Window.partitionBy("ticker").orderBy("date")
    steps = bars.select("ticker", "date").join(calendar, "date").select(
        "ticker",
        F.lag("_after").over(own).alias("gap_start"),
        F.col("_before").alias("gap_end"),
        (F.col("_day") - F.lag("_day").over(own) - 1).cast("bigint").alias("missing_days"),
    )
    return steps.where("missing_days > 0")
