"""Universe files: read, validate and normalise into the stock dimension.

A universe is a set of CSV files with the header ``ticker,name,sector,industry``.
Lines arrive in long form (one row per line, with its file and line number),
either from a landed table or from the files themselves via
``read_universe_files``, which keeps line numbers by splitting whole files.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.expr import norm_ticker
from riskloom.session import materialize

UNIVERSE_COLUMNS = ("ticker", "name", "sector", "industry")


class UniverseSchemaError(ValueError):
    """A universe file lacks one of the four named columns."""


def read_universe_files(spark: SparkSession, paths: list[str], universe_name: str) -> DataFrame:
    """Lines of universe CSV files as ``(universe_name, file_name, line_no, ticker, name, sector, industry)``.

    Columns are found by header name in each file (extra columns are dropped,
    quoted commas are kept). A file whose header lacks a required column raises
    ``UniverseSchemaError``.
    """
    files = spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )
    parsed = parse_lines(files)
    missing = parsed.where("NOT complete").select("file_name").limit(1).collect()
    if missing:
        raise UniverseSchemaError(f"universe file without the columns {UNIVERSE_COLUMNS}: {missing[0][0]}")
    return parsed.select(F.lit(universe_name).alias("universe_name"), "file_name", "line_no", *UNIVERSE_COLUMNS).where("line_no > 1")


def parse_lines(files: DataFrame) -> DataFrame:
    """Lines of whole CSV files with the four named columns, found by each file's own header.

    ``files`` has ``body`` and identifying columns, which stay. Files may have
    any number and order of columns. ``complete`` says whether the header names
    all four; the header is line 1, and blank lines below it are left out.
    """
    keys = [c for c in files.columns if c != "body"]
    clean = F.split(F.regexp_replace("body", "\r\n", "\n"), "\n")
    whole = files.where("body IS NOT NULL").select(*keys, clean.alias("lines"))
    widest = whole.agg(F.max(F.size(F.split(F.get("lines", 0), ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} STRING" for i in range(widest))

    def fields(line: Column) -> Column:
        parsed = F.from_csv(line, schema, {"escape": '"'})
        return F.array(*[parsed[f"c{i}"] for i in range(widest)])

    headed = whole.withColumn("header", fields(F.get("lines", 0)))
    lines = headed.select(*keys, "header", F.posexplode("lines").alias("pos", "line"))
    lines = lines.where("pos = 0 OR trim(line) != ''").withColumn("fields", fields(F.col("line")))
    at = {c: F.array_position("header", c).cast("int") for c in UNIVERSE_COLUMNS}
    complete = functools.reduce(operator.and_, [F.coalesce(i > 0, F.lit(False)) for i in at.values()])
    values = [F.when(i > 0, F.get("fields", i - 1)).alias(c) for c, i in at.items()]
    return lines.select(*keys, (F.col("pos") + 1).alias("line_no"), complete.alias("complete"), *values)


def file_faults(files: DataFrame) -> DataFrame:
    """``files`` with each file's ``fault`` (NULL if sound) and ``tickers``, its number of distinct tickers."""
    keys = [c for c in files.columns if c != "body"]
    lines = parse_lines(files.select("file_id", "body")).withColumn("norm", norm_ticker("ticker"))
    per_ticker = lines.groupBy("file_id", F.when(F.col("line_no") > 1, F.col("norm")).alias("norm")).agg(
        F.count("*").alias("n"), F.every("complete").alias("complete")
    )
    listed = F.col("norm").isNotNull()
    per_file = per_ticker.groupBy("file_id").agg(
        F.every("complete").alias("complete"), F.count_if(listed).alias("tickers"), F.max(F.when(listed, F.col("n"))).alias("most")
    )
    fault = (
        F.when(F.col("body").isNull(), "unreadable")
        .when(~F.col("complete"), "missing_column")
        .when(F.col("tickers") == 0, "no_tickers")
        .when(F.col("most") > 1, "duplicate_ticker")
    )
    return files.join(per_file, "file_id", "left").select(*keys, fault.alias("fault"), F.coalesce("tickers", F.lit(0)).alias("tickers"))


def choose_files(files: DataFrame) -> DataFrame:
    """The file that each universe load uses, and whether it loads.

    An operator's explicit file wins, whatever its state; then the object
    store's if it can be read, the local one if it is sound, the built-in list.
    A chosen file with a fault fails the load.
    """
    newest = files.groupBy("load_id", "origin").agg(F.max("file_id").alias("file_id"))
    judged = file_faults(files.join(newest, ["load_id", "origin", "file_id"], "left_semi"))
    fault = F.col("fault")
    rank = (
        F.when(F.col("origin") == "explicit", 0)
        .when((F.col("origin") == "object_store") & ~fault.eqNullSafe("unreadable"), 1)
        .when((F.col("origin") == "local") & fault.isNull(), 2)
        .when(F.col("origin") == "built_in", 3)
    )
    chosen = judged.withColumn("rank", rank).groupBy("load_id").agg(
        F.max("universe_name").alias("universe_name"), F.min_by(F.struct("origin", "file_id", "fault", "tickers"), "rank").alias("c")
    )
    loaded = F.col("c").isNotNull() & F.col("c.fault").isNull()
    return chosen.select(
        "load_id",
        "universe_name",
        "c.origin",
        "c.file_id",
        F.when(loaded, "loaded").otherwise("failed").alias("status"),
        F.col("c.fault").alias("reason"),
        F.when(loaded, F.col("c.tickers")).otherwise(0).cast("bigint").alias("ticker_count"),
    )


def loaded_lines(files: DataFrame, loads: DataFrame) -> DataFrame:
    """``(load_id, ticker, name, sector, industry)`` of the files that loads use; empty fields are NULL, blank tickers left out."""
    lines = parse_lines(files.join(loads, ["load_id", "file_id"], "left_semi").select("load_id", "body")).where("line_no > 1")
    tidy = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    named = lines.select("load_id", norm_ticker("ticker").alias("ticker"), *[tidy(c) for c in UNIVERSE_COLUMNS[1:]])
    return named.where("ticker IS NOT NULL")


def stock_history(files: DataFrame) -> DataFrame:
    """The stock table after all loads: each ticker as the last load that lists it gives it.

    A load overwrites all attributes of its tickers, also with NULL, and removes
    none. So the newest load of a ticker decides, in whatever order loads are read.
    """
    named = loaded_lines(files, choose_files(files).where("status = 'loaded'"))
    attributes = F.struct(*UNIVERSE_COLUMNS[1:], "load_id")
    last = named.groupBy("ticker").agg(F.max_by(attributes, "load_id").alias("s"))
    return last.select("ticker", *[f"s.{c}" for c in UNIVERSE_COLUMNS[1:]], F.col("s.load_id").alias("last_load_id"))


def membership(files: DataFrame) -> DataFrame:
    """Periods in which a ticker belonged to a universe: its longest unbroken runs of successful loads.

    A period ends when the universe's next successful load lacks the ticker; failed
    loads don't count. Name and sector are those of the period's last load.
    """
    loads = choose_files(files).where("status = 'loaded'").join(files.select("file_id", "loaded_at"), "file_id")
    in_order = Window.partitionBy("universe_name").orderBy("load_id")
    loads = materialize(loads.select(
        "universe_name", "load_id", "file_id", "loaded_at", F.row_number().over(in_order).alias("number"), F.lead("loaded_at").over(in_order).alias("next_at")
    ))
    listed = loaded_lines(files, loads).join(loads, "load_id")
    of_ticker = Window.partitionBy("universe_name", "ticker").orderBy("load_id")
    periods = listed.withColumn("period", F.col("number") - F.row_number().over(of_ticker))
    last = F.max_by(F.struct("next_at", "name", "sector"), "load_id").alias("last")
    return periods.groupBy("universe_name", "ticker", "period").agg(
        F.min("load_id").alias("first_load_id"), F.min_by("loaded_at", "load_id").alias("joined_at"), last, F.count("*").alias("load_count")
    ).select("universe_name", "ticker", "first_load_id", "joined_at", F.col("last.next_at").alias("left_at"), "load_count", "last.name", "last.sector")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its normalised ticker and ``reason`` (NULL when accepted).

    A line with no ticker is ``missing_ticker``; a ticker on more than one line
    of the same file (repeated lines and case variants included) rejects all
    those lines as ``duplicate_ticker``.
    """
    t = lines.withColumn("norm", norm_ticker("ticker"))
    per_file = Window.partitionBy("file_name", "norm")
    n = F.count("*").over(per_file)
    reason = F.when(F.col("norm").isNull(), F.lit("missing_ticker")).when(n > 1, F.lit("duplicate_ticker"))
    return t.withColumn("reason", reason)


def universe_violations(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", F.col("norm").alias("ticker"), "reason"
    )


def stock_dimension(lines: DataFrame) -> DataFrame:
    """One row per accepted ticker; the first line by universe, file and line number supplies the attributes."""
    ok = classify_lines(lines).where(F.col("reason").isNull())
    pick = F.min_by(F.struct("name", "sector", "industry"), F.struct("universe_name", "file_name", "line_no"))
    return ok.groupBy(F.col("norm").alias("ticker")).agg(pick.alias("s")).select(
        "ticker", "s.name", "s.sector", "s.industry"
    )
