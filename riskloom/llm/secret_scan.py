"""Secrets in texts: known patterns, and strings that pass as random.

Credentials without a telling prefix show by their randomness. Every long
unbroken string gets an inferred encoding (hexadecimal, base-32, lower-case
alphanumeric, base-64) and three tests of the hypothesis "its characters are
independent and uniform over that alphabet": chi-squared uniformity, runs about
the median, and lag-one serial correlation. Identifiers, paths and words are
dismissed when a test rejects the hypothesis. The Benjamini-Hochberg procedure
over the whole corpus, in separate bands of length because short strings carry
little evidence, bounds the share of real keys among the dismissed strings.
"""

from __future__ import annotations

import math
import re
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.spans import SPAN, ordered, overlap_test
from riskloom.llm.text import text_column, with_results
from riskloom.session import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ia:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_UNBROKEN = 20
UNBROKEN = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_UNBROKEN},}}")
# What stands between equals signs; at the end of an unbroken string they are padding.
PART = re.compile(r"[A-Za-z0-9+/_-]+(?:=+\Z)?")
# Alphabets from the narrowest; a string belongs to the first that holds all its characters.
ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "234567ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789abcdefghijklmnopqrstuvwxyz",
    "+/-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ_abcdefghijklmnopqrstuvwxyz",
)
MAX_DISMISSED_KEYS = 0.05
# p-values are counted in steps of a twentieth of a power of ten.
STEPS = 20


def known_patterns(text: str) -> list[tuple[str, int, int]]:
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def alphabet_of(s: str) -> str | None:
    """The inferred encoding; none for strings without a digit and a letter, which are words or numbers."""
    if not (any(c.isdigit() for c in s) and any(c.isalpha() for c in s)):
        return None
    used = set(s)
    return next((a for a in ALPHABETS if used <= set(a)), None)


def randomness(s: str, alphabet: str) -> float:
    """p-value of uniform, independent characters: the least of three tests, corrected for taking the least."""
    n, size = len(s), len(alphabet)
    codes = [alphabet.index(c) for c in s]
    counts = [codes.count(k) for k in set(codes)]
    chi2 = sum(c * c for c in counts) * size / n - n
    spread = math.sqrt(2 * (size - 1) * (n - 1) / n)
    upper = lambda z: 1 - NormalDist().cdf(z)
    p = [upper((chi2 - (size - 1)) / spread)]
    high = [c >= size / 2 for c in codes]
    a, b = sum(high), n - sum(high)
    if a and b:
        runs = 1 + sum(x != y for x, y in zip(high, high[1:]))
        mean = 1 + 2 * a * b / n
        deviation = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        p.append(2 * upper(abs(runs - mean) / deviation))
    else:
        p.append(2.0 ** (1 - n))
    centre = sum(codes) / n
    variance = sum((c - centre) ** 2 for c in codes)
    if variance:
        serial = sum((x - centre) * (y - centre) for x, y in zip(codes, codes[1:])) / variance
        p.append(2 * upper(abs(serial * n + 1) / math.sqrt(n)))
    return min(1.0, 3 * min(p))


def unbroken_parts(text: str):
    """Long unbroken strings; the name and the value of ``NAME=value`` each count by themselves."""
    for m in UNBROKEN.finditer(text):
        for part in PART.finditer(text, *m.span()):
            if len(part[0]) >= MIN_UNBROKEN:
                yield part


def candidates(text: str, known: list[tuple[str, int, int]]) -> list[dict]:
    out, taken = [], overlap_test(known)
    for m in unbroken_parts(text):
        s = m[0].rstrip("=")
        if (alphabet := alphabet_of(s)) and not taken(*m.span()):
            step = min(int(-math.log10(max(randomness(s, alphabet), 1e-300)) * STEPS), 300)
            out.append({"start": m.start(), "end": m.end(), "band": int(math.log2(len(s)) * 2), "step": step})
    return out


def dismissal_steps(found: DataFrame, share: float = MAX_DISMISSED_KEYS) -> dict[int, int]:
    """Per length band the least step at which a string is dismissed, by Benjamini-Hochberg over all candidates.

    Only counts reach the driver: one per band and step.
    """
    c = found.select(F.explode("unbroken").alias("c")).groupBy("c.band", "c.step").count().collect()
    cuts = {}
    for band in {r["band"] for r in c}:
        rows = sorted(((r["step"], r["count"]) for r in c if r["band"] == band), reverse=True)
        total, so_far = sum(n for _, n in rows), 0
        for step, n in rows:
            so_far += n
            if 10 ** (-step / STEPS) <= share * so_far / total:
                cuts[band] = step
    return cuts


def scan_secrets(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``: spans of every secret in each whole text, ordered by start.

    ``keep`` names the input columns to carry along (default: all); without the
    text the intermediate copy of the table is small.

    Kinds: ``assign`` (a value of 12 or more characters given to a name such as
    password or token), ``access`` (cloud access key), ``hex`` (16 or more
    hexadecimal digits), ``random`` (other strings that pass as random). NULL
    and empty texts have none. Repeated rows stay, and an input column named ``secrets`` is replaced.
    """
    def prepare():
        def per_texts(texts):
            for t in texts:
                known = known_patterns(t)
                yield [dict(zip(("kind", "start", "end"), k)) for k in known], candidates(t, known)

        return per_texts

    schema = f"known array<{SPAN}>, unbroken array<struct<start:int,end:int,band:int,step:int>>"
    kept = [F.col(f"`{c}`") for c in keep or df.columns if c.lower() != "secrets"]
    packed = df.select(F.struct(*kept).alias("input"), F.col(f"`{text}`").alias("text"))
    found = with_results(packed, text_column("text", schema, prepare), ["known", "unbroken"])
    found = materialize(found.select("input", "known", "unbroken"))
    cuts = dismissal_steps(found)

    def passes(c: Column) -> Column:
        keep = F.lit(True)
        for band, step in cuts.items():
            keep = keep & ~((c["band"] == band) & (c["step"] >= step))
        return keep

    span = lambda c: F.struct(F.lit("random").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    spans = F.concat("known", F.transform(F.filter("unbroken", passes), span))
    return found.select("input.*", ordered(spans, KINDS, by_start=True).alias("secrets"))
