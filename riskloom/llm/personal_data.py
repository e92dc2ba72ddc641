"""Personal data in texts, and words that give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their form. Words near such an entity can identify it even after it is blanked
(a rare name, a project). How much a word discloses is measured on the corpus:
the pointwise mutual information of word and entity, as a share of the
entity's own information content. A share of 1 means that the word occurs only
where the entity does. Few texts are weaker evidence than many, so the estimate
is smoothed by one more text with the word, which holds the entity as often as
any text does. Words above the upper threshold are to be removed, words above
the lower one to be generalised.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.spans import SPAN, ordered, overlap_test
from riskloom.llm.text import text_column, with_results
from riskloom.session import materialize

KINDS = ("email", "ip", "card", "phone", "remove", "generalise")
EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]{3,}")
# The same, but not from the middle of a word when a search begins there.
WORD_START = re.compile(r"(?<![^\W\d_])[^\W\d_]{3,}")
LETTER = re.compile(r"[^\W\d_]")

CONTEXT_CHARS = 60
REMOVE_SHARE = 0.95
GENERALISE_SHARE = 0.8
# Distinct words that a task counts before it passes the counts on.
WORDS_HELD = 200_000


def emails(text: str):
    end, at = 0, text.find("@")
    while at >= 0:
        start = end + len(text[end:at].rstrip(EMAIL_NAME))
        host = EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        else:
            end = at + 1
        at = text.find("@", end)


def addresses(text: str):
    for m in NUMBERS.finditer(text):
        parts = m[0].split(".") if m[0].count(".") > 2 else []
        start = m.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in four):
                yield "ip", start, end
            start = end + 1


def luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def entities(text: str) -> list[tuple[str, int, int]]:
    """Spans of personal data by kind, left to right, matches of a kind not overlapping."""
    found = [*emails(text), *addresses(text)]
    for m in CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def neighbours(text: str, spans: list[tuple[str, int, int]]) -> list[dict]:
    """Whole words within reach of each entity and outside all of them, with the entity's value."""
    out, taken = [], overlap_test(spans)
    for kind, lo, hi in spans:
        reach = min(len(text), hi + CONTEXT_CHARS)
        for m in WORD_START.finditer(text, max(0, lo - CONTEXT_CHARS), reach):
            cut = m.end() == reach and LETTER.match(text, reach)
            if not cut and not taken(*m.span()):
                out.append({"entity": f"{kind}:{text[lo:hi]}", "word": m[0].lower(), "start": m.start(), "end": m.end()})
    return out


def word_frequencies(df: DataFrame, text: str) -> DataFrame:
    """``(word, n_word)``: the number of texts that hold each word, summed in each task before rows are dealt."""
    def count(batches):
        def rows(held):
            return pa.RecordBatch.from_pydict({"word": pa.array(list(held), pa.string()), "n": pa.array(list(held.values()), pa.int64())})

        held = Counter()
        for batch in batches:
            for t in batch.column(0):
                held.update(set(map(str.lower, WORD.findall(t.as_py() or ""))))
                if len(held) >= WORDS_HELD:
                    yield rows(held)
                    held = Counter()
        yield rows(held)

    return df.select(text).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n_word"))


def disclosing_words(df: DataFrame, text: str, contexts: DataFrame) -> DataFrame:
    """``(entity, word, share)`` for every word that occurs near an entity."""
    total = float(df.count())
    near = contexts.select("_row", "entity", "word").distinct().groupBy("entity", "word").agg(F.count("*").alias("n_both"))
    n_entity = contexts.select("_row", "entity").distinct().groupBy("entity").agg(F.count("*").alias("n_entity"))
    joined = near.join(n_entity, "entity").join(word_frequencies(df, text), "word")
    usual = F.col("n_entity") / F.lit(total)
    given_word = (F.col("n_both") + usual) / (F.col("n_word") + 1)
    return joined.select("entity", "word", F.when(usual < 1, 1 - F.log(given_word) / F.log(usual)).otherwise(0.0).alias("share"))


def scan_personal_data(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``personal``: spans of personal data and of words that disclose it, in each whole text.

    Spans are ordered by kind (``KINDS``), then by start. NULL and empty texts
    have none. ``keep`` names the input columns to carry along (default: all); one
    named ``personal`` is replaced. Repeated rows stay, and each counts as a text.
    """
    def prepare():
        def per_texts(texts):
            for t in texts:
                found = entities(t)
                yield [dict(zip(("kind", "start", "end"), e)) for e in found], neighbours(t, found)

        return per_texts

    schema = f"found array<{SPAN}>, near array<struct<entity:string,word:string,start:int,end:int>>"
    kept = [F.col(f"`{c}`") for c in keep or df.columns if c.lower() != "personal"]
    packed = df.select(F.struct(*kept).alias("input"), F.col(f"`{text}`").alias("text"))
    scanned = with_results(packed, text_column("text", schema, prepare), ["found", "near"])
    scanned = materialize(scanned.select("input", "found", "near", F.monotonically_increasing_id().alias("_row")))
    contexts = scanned.select("_row", F.explode("near").alias("n")).select("_row", "n.*")
    disclosed = disclosing_words(df, text, contexts).where(F.col("share") >= GENERALISE_SHARE)
    kind = F.when(F.col("share") >= REMOVE_SHARE, F.lit("remove")).otherwise(F.lit("generalise"))
    span: Column = F.struct(kind.alias("kind"), "start", "end")
    hints = contexts.join(disclosed, ["entity", "word"]).groupBy("_row").agg(F.collect_set(span).alias("hints"))
    joined = scanned.join(hints, "_row", "left")
    spans = F.concat("found", F.coalesce("hints", F.array().cast(f"array<{SPAN}>")))
    return joined.select("input.*", ordered(spans, KINDS, by_start=False).alias("personal"))
