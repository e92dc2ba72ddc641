"""Jobs over fetched files: provider bars, rate tables, CPI messages, archive and audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_root
from riskloom.sinks import archive as AR
from riskloom.sources import payloads as PL
from riskloom.sources.tables import read_table


def payloads(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "source_payloads")


def provider_bar_parse(spark: SparkSession, base: str) -> DataFrame:
    return PL.provider_bars(payloads(spark, base))


def close_series(spark: SparkSession, base: str) -> DataFrame:
    return PL.close_series(payloads(spark, base)).select("series", "date", "value")


def rate_table_parse(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = PL.rate_table(payloads(spark, base))
    return rows.select("payload_id", "date", "cash_rate")


def rate_table_errors(spark: SparkSession, base: str) -> DataFrame:
    """Rate tables without the target column."""
    return PL.rate_table(payloads(spark, base))[1]


def cpi_sdmx_flatten(spark: SparkSession, base: str) -> DataFrame:
    rows, _ = PL.cpi_sdmx(payloads(spark, base))
    return rows.select("payload_id", "series_key", "date", "cpi")


def cpi_sdmx_errors(spark: SparkSession, base: str) -> DataFrame:
    """CPI payloads that are not an SDMX data message."""
    return PL.cpi_sdmx(payloads(spark, base))[1]


def cpi_source_fallback(spark: SparkSession, base: str) -> DataFrame:
    return PL.cpi_fallback(payloads(spark, base))


def macro_payload_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Long macro observations parsed from every fetched file, in the landed-points shape."""
    return PL.macro_observations(payloads(spark, base))


def macro_run_audit(spark: SparkSession, base: str) -> DataFrame:
    return PL.macro_fetch_audit(payloads(spark, base))


def raw_archive(spark: SparkSession, base: str) -> DataFrame:
    """Archive every non-empty payload in the one archive under the session's shared folder; list what was written."""
    listing = AR.archive_listing(payloads(spark, base))
    AR.write_archive(listing, f"{checkpoint_root(spark).rstrip('/')}/riskloom/raw_archive")
    return listing.drop("body")
