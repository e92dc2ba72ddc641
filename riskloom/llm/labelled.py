"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 6_000
# Equal parts that stand for a text too long for the sample.
EXCERPT_PARTS = 20


def excerpt(text: Column, chars: int) -> Column:
    """The text, or if it is longer than ``chars`` so many characters of it, in parts spread evenly from start to end."""
    size = chars // EXCERPT_PARTS
    gap = (F.length(text) - size) / (EXCERPT_PARTS - 1)
    parts = [F.substring(text, F.floor(gap * k).cast("int") + 1, F.lit(size)) for k in range(EXCERPT_PARTS)]
    return F.when(F.length(text) <= chars, text).otherwise(F.concat_ws(" ", *parts))


def labelled_sample(docs: DataFrame, labels: DataFrame, targets: list[str], rows: int = SAMPLE_ROWS, where: Column | None = None, chars: int | None = None) -> DataFrame:
    """``doc_id``, ``text`` and the ``targets`` of at most ``rows`` labelled documents.

    The sample is the same for the same labels: documents are taken by the hash
    of their id. Rows without an id, a text or a label are left out; of repeated
    labels the largest counts, and of a repeated id's texts the greatest. Models
    that gather the texts themselves set ``chars``: longer texts then take part
    with an excerpt, so rows times ``chars`` bounds what is gathered.
    """
    known = labels.dropna(subset=["doc_id", *targets])
    known = known if where is None else known.where(where)
    one = known.groupBy("doc_id").agg(*[F.max(t).cast("int").alias(t) for t in targets])
    chosen = one.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    # The chosen rows are a few numbers each, SAMPLE_ROWS at most by default.
    found = texts.join(F.broadcast(chosen), "doc_id")
    text = F.col("text") if chars is None else excerpt(F.col("text"), chars)
    return found.groupBy("doc_id", *targets).agg(F.max(text).alias("text"))
