"""Streaming jobs over landed files: prices, the incremental refresh, and macro observations.

Each run keeps its checkpoint and stored tables in a new folder under the
session's shared checkpoint folder and returns the final stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import run_folder
from riskloom.sources.tables import read_table
from riskloom.streaming import macro as SM
from riskloom.streaming import prices as SP


def price_source(spark: SparkSession, base: str) -> DataFrame:
    """Landed bars as a stream that takes all files waiting at its start as one batch.

    Each batch rewrites the stored months it touches and refreshes its tickers from their
    whole history, so a backlog taken file by file would cost that once a file.
    """
    schema = read_table(spark, base, "price_bars").schema
    return SP.landed_stream(spark, base, "price_bars.parquet", schema, files_per_batch=None)


def price_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stored daily prices after applying every landed bar file as a stream of batches."""
    root = run_folder(spark, "price_stream")
    store = SP.PriceStore(spark, root)
    SP.run_price_stream(spark, price_source(spark, base), store, f"{root}/_checkpoint")
    return store.table("daily_prices").select(
        "date", "ticker", "open", "high", "low", "close", "adj_close", "volume"
    )


def daily_refresh_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Stored volatility and regimes after refreshing the tickers of every landed batch."""
    root = run_folder(spark, "daily_refresh")
    store = SP.PriceStore(spark, root)
    SP.run_price_stream(spark, price_source(spark, base), store, f"{root}/_checkpoint", refresh=True)
    return store.table("volatility").select("date", "ticker", "rolling_vol", "regime")


def stored_returns(spark: SparkSession, base: str) -> DataFrame:
    """Stored returns after refreshing the tickers of every landed batch."""
    root = run_folder(spark, "stored_returns")
    store = SP.PriceStore(spark, root, hidden_states=False)
    SP.run_price_stream(spark, price_source(spark, base), store, f"{root}/_checkpoint", refresh=True)
    return store.table("returns")


def macro_ingest_stream(spark: SparkSession, base: str) -> DataFrame:
    """Wide macro table after applying landed macro observations as a stream."""
    root = run_folder(spark, "macro_stream")
    schema = read_table(spark, base, "macro_points").schema
    source = SP.landed_stream(spark, base, "macro_points.parquet", schema)
    store = SM.MacroStore(spark, root)
    SM.run_macro_stream(spark, source, store, f"{root}/_checkpoint")
    return store.table()
