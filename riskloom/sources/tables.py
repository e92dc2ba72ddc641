"""Reading the landed tables of a workload folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``.
Only the columns a job touches are read: Catalyst prunes the projection and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "price_bars",
    "universe_rows",
    "portfolios",
    "portfolio_holdings",
    "fetch_attempts",
    "macro_points",
    "market_events",
    "source_payloads",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the landed tables under ``base``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_TABLES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
