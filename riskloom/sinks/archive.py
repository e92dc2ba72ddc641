"""Archive fetched payloads as files partitioned by source, fetch date and identifier."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.payloads import fetch_day

log = logging.getLogger(__name__)


def archive_listing(payloads: DataFrame) -> DataFrame:
    """What an archive run writes: one row per non-empty payload with its logical path and size."""
    p = payloads.where(F.length("body") > 0)
    identifier = F.regexp_replace(F.regexp_extract("file_name", r"([^/]*)$", 1), r"\.[^.]*$", "")
    run_date = fetch_day()
    out = p.select("payload_id", "source", run_date.alias("run_date"), identifier.alias("identifier"), "body")
    path = F.concat_ws("/", "source", F.date_format("run_date", "yyyy-MM-dd"), F.concat("identifier", F.lit(".csv")))
    return out.select(
        "payload_id", "source", "run_date", "identifier", path.alias("path"),
        F.octet_length("body").cast("bigint").alias("bytes"), "body",
    )


def write_archive(listing: DataFrame, target: str) -> bool:
    """Write bodies under ``source=/run_date=/identifier=/payload_id=`` folders of ``target``.

    Files of one day may share an identifier, so each payload has a folder of its own.

    Dynamic partition overwrite replaces only the partitions this run writes.
    A failed write is logged and reported as ``False``; it does not stop the caller.
    """
    spark = listing.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        listing.select("body", "source", "run_date", "identifier", "payload_id").write.mode("overwrite").partitionBy(
            "source", "run_date", "identifier", "payload_id"
        ).text(target)
        return True
    except Exception as exc:  # archive is best effort: the pipeline continues without it
        log.warning("payload archive write to %s failed: %s", target, exc)
        return False
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
