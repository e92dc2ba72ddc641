"""Training-corpus pipeline: from landed documents to clean, deduplicated token ids.

Every stage takes ``(spark, docs, folder)`` and returns a table that is written
as Parquet and read again for the next stage, so a lost executor or a stopped
job costs one stage at most. ``folder`` holds the landed ``labels`` and
``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, contamination, jaccard_join, line_dedup, quality_rules
from riskloom.llm.jobs import tokenizer_path
from riskloom.session import materialize
from riskloom.sources.tables import read_table

# What a copied document keeps after its shared lines are cut: less than this share of it, and fewer words.
FRAGMENT_SHARE = 0.2
FRAGMENT_WORDS = 50


def reject_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the fixed and the learned quality rules."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    judged = quality_rules.judge(docs.select("doc_id", "text", row), read_table(spark, folder, "labels"))
    return judged.where("kept").select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut boilerplate lines out of the texts; documents of which only a fragment is left go.

    A text that was nearly all shared lines was a copy. Its lines stay in their first
    document, and the few short ones left over here would be worthless by themselves.
    """
    size = F.struct(F.length("text").alias("before"), F.col("n_chars").alias("given"))
    cleaned = line_dedup.remove_boilerplate(docs.withColumn("n_chars", size))
    words = F.size(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    cut = F.col("n_removed") > 0
    fragment = (words < FRAGMENT_WORDS) & (F.length("text") < FRAGMENT_SHARE * F.col("n_chars.before"))
    cleaned = cleaned.where(~(cut & ((words == 0) | fragment)) | F.col("text").isNull())
    length = F.when(cut, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars.given"))
    return cleaned.withColumn("n_chars", length).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages contaminate."""
    return contamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and decode them again; ``exact`` says that nothing was lost."""
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.withColumn("exact", exact).drop("decoded")


STAGES = [
    ("quality_rules", reject_poor_texts),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard_join", keep_one_copy),
    ("benchmark_decontamination", remove_benchmark_texts),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
