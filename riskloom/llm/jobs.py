"""Named jobs ``(spark, folder) -> DataFrame`` over the landed ``documents``, ``labels``, ``benchmark`` and ``pages``,
and summaries ``DataFrame -> DataFrame`` for comparing runs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import bpe, contamination, conversation_repair, jaccard_join, line_dedup, periodic_runs, personal_data
from riskloom.llm import quality_model, quality_rules, secret_scan, spans, token_counts, toxicity, url_filter
from riskloom.session import materialize
from riskloom.sources.tables import read_table

# Sites and sections that the crawl keeps or skips, whatever their pages hold.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a 512-token context."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    counted = token_counts.token_counts(docs, tokenizer_path("byte_bpe_50k.json"))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def document_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests for comparing runs."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts of the known patterns and the place of every secret."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = secret_scan.scan_secrets(docs, keep=["doc_id"])
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("secrets"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(spans.listing(known), 256).alias("base_sha256"),
        spans.listing(F.col("secrets")).alias("spans"),
    )


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document, and nearby words that would still disclose it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = personal_data.scan_personal_data(docs, keep=["doc_id"])
    entities = F.filter("personal", lambda s: ~s["kind"].isin("remove", "generalise"))
    return found.select(
        "doc_id",
        *[spans.count_kind(F.col("personal"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        F.sha2(spans.listing(entities), 256).alias("base_sha256"),
        spans.listing(F.col("personal")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document: abusive at all, and abusive in text of poor quality.

    Without usable labels every probability is a half, which flags nothing.
    """
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    junk = F.col("toxic") * (1 - F.col("quality"))
    labels = read_table(spark, base, "labels").withColumn("toxic_junk", junk)
    categories = ["toxic", "toxic_junk"]
    chain = toxicity.fit_toxicity_chain(docs, labels, categories)
    scored = toxicity.score_toxicity(docs, chain, categories)
    flags = [(F.col(f"p_{c}") > 0.5).cast("int").alias(c) for c in categories]
    return scored.select("doc_id", *[f"p_{c}" for c in categories], *flags)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document by a model that has not seen the held-out quarter of the labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels")
    model = quality_model.fit_quality_model(docs, labels, where=~quality_model.held_out())
    scored = quality_model.score_quality(docs, model)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", quality_model.held_out().alias("held_out"), "score", predicted)


def document_quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and the verdict of fixed and learned quality rules."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, read_table(spark, base, "labels"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *columns)


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages inside every document, and whether they contaminate it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = contamination.find_passages(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contamination.contaminated().alias("contaminated"),
    )


def boilerplate_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that spread over many sources."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", "text")
    return line_dedup.remove_boilerplate(docs)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their four-word shingles."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = jaccard_join.near_duplicates(docs, width=4, percent=85, keep=["doc_id"])
    return found.select("doc_id", "n_shingles", "component_id")


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to fetch every page again: by the rules for its site, else unless its URL, in any spelling, gave next to no text."""
    pages = read_table(spark, base, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), url_filter.thin_pages(pages), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each conversation."""
    return conversation_repair.repaired_digests(turns, materialize(conversation_repair.find_repairs(turns)))


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs in each document, its most repetitive run, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_repeats(docs.select("doc_id", "text"))
    # Runs are ordered by start and period, so the first of equally repetitive ones stays.
    most = F.reduce("runs", F.get("runs", 0), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
