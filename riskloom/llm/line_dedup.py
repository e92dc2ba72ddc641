"""Removal of boilerplate lines that spread over many sites.

A line is boilerplate when it occurs on at least ``min_sites`` distinct sites.
Long lines don't repeat by chance, so for them a second site is enough.
Each line hash keeps a HyperLogLog sketch of its sites, merged while rows are
aggregated, so a line on millions of pages costs no more than any other. Lines
whose estimate lies near the threshold get an exact distinct count. One copy of
each such line stays, in the document with the smallest id, so no text is lost
from the corpus as a whole. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.session import materialize

MIN_SITES = 8
# Shorter lines ("Yes.", "Thank you.") repeat by chance in clean text.
MIN_CHARS = 20
# Ten words or so: any passage of over 50 words that stands on one line, and most lines of wrapped text.
LONG_CHARS = 60
# log2 of the number of registers: a standard error of about 3 percent.
SKETCH_SIZE = 10
# Estimates within this share of the threshold are checked by exact counts.
NEAR = 0.2


def line_key(line: Column) -> Column:
    """A hash of the line whose lowest bit says whether the line is long."""
    line = F.trim(line)
    return F.xxhash64(line).bitwiseAND(F.lit(-2)).bitwiseOR((F.length(line) >= LONG_CHARS).cast("bigint"))


def long_lines(docs: DataFrame, site: str) -> DataFrame:
    """One row for each line that is long enough: its hash, site and document."""
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(F.trim(x)) >= MIN_CHARS)
    rows = docs.select("_doc", F.col(f"`{site}`").alias("site"), F.explode(F.array_distinct(F.transform(lines, line_key))).alias("line"))
    return rows.where(F.col("site").isNotNull())


def placed_lines(docs: DataFrame) -> DataFrame:
    """``(_doc, line, place)`` of every line that is long enough."""
    placed = F.transform(F.split("text", "\n"), lambda x, k: F.when(F.length(F.trim(x)) >= MIN_CHARS, F.struct(line_key(x).alias("line"), k.alias("place"))))
    return docs.select("_doc", F.explode(F.filter(placed, lambda p: p.isNotNull())).alias("p")).select("_doc", "p.*")


def without_places(lines: Column, places: str) -> Column:
    """An array without the elements at the given places, which are sorted and counted from 0, in one pass over both."""
    def stretch(place, k):
        before = F.when(k == 0, F.lit(-1)).otherwise(F.get(F.col(places), k - 1))
        return F.concat(F.array_repeat(F.lit(True), place - before - 1), F.array(F.lit(False)))

    keep = F.flatten(F.transform(places, stretch))
    marked = F.arrays_zip(lines.alias("line"), keep.alias("keep"))
    return F.filter(marked, lambda x: F.coalesce(x["keep"], F.lit(True)))["line"]


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, first_doc)`` of the lines on at least ``min_sites`` distinct sites, or on two if they are long."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_SIZE))).alias("sites"),
        (F.col("line").bitwiseAND(F.lit(1)).cast("boolean") & (F.min("site") < F.max("site"))).alias("long_shared"),
        F.min("_doc").alias("first_doc"),
    )
    low, high = min_sites * (1 - NEAR), min_sites * (1 + NEAR)
    spread = materialize(spread.where(F.col("long_shared") | (F.col("sites") >= int(low))))
    near = spread.where(~F.col("long_shared") & (F.col("sites") <= high))
    exact = lines.join(near.select("line"), "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("exact"))
    counted = spread.join(exact, "line", "left")
    widespread = counted.where(F.col("long_shared") | (F.coalesce("exact", "sites") >= min_sites))
    # As a table of its own it can be broadcast, or Spark can split the rows of a very common line among tasks.
    return materialize(widespread.select("line", "first_doc"))


def remove_boilerplate(docs: DataFrame, site: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """Replace ``text`` by the text without cross-site boilerplate and add ``n_removed``, the number of lines removed.

    ``docs`` has ``doc_id``, ``text`` and the site column; other columns stay as
    they are. Rows without a site don't count towards a line's spread but lose
    boilerplate too. NULL and empty texts stay. Repeated rows of one document
    count as one document. A line kept in a document stays wherever it occurs in it.
    """
    columns = [f"`{c}`" for c in docs.columns if c.lower() != "n_removed"]
    identity = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text"))
    keyed = docs.select(*columns, identity.alias("_doc"))
    widespread = widespread_lines(long_lines(keyed, site), min_sites)
    copies = placed_lines(keyed).join(widespread, "line").where(F.col("_doc") != F.col("first_doc"))
    # Repeated rows of a document give the same places.
    drops = copies.groupBy("_doc").agg(F.array_sort(F.collect_set("place")).alias("_drop"))
    joined = keyed.join(drops, "_doc", "left")
    lines = F.split("text", "\n")
    kept = without_places(lines, "_drop")
    cleaned = F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop"))
    return joined.select(*[cleaned.alias("text") if c == "`text`" else F.col(c) for c in columns], removed.alias("n_removed"))
