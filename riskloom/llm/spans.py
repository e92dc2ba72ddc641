"""Marked stretches of a text: ordering, digests and redaction."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A span: kind, start and end in code points (end exclusive).
SPAN = "struct<kind:string,start:int,end:int>"


def overlap_test(spans: Iterable[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch of text overlaps any of the spans, which are sorted and merged once."""
    starts, ends = [], []
    for _, lo, hi in sorted(spans, key=lambda s: s[1]):
        if ends and lo <= ends[-1]:
            ends[-1] = max(ends[-1], hi)
        else:
            starts.append(lo)
            ends.append(hi)

    def overlaps(lo: int, hi: int) -> bool:
        k = bisect_right(ends, lo)
        return k < len(ends) and starts[k] < hi

    return overlaps


def ordered(spans: Column, kinds: Sequence[str], by_start: bool) -> Column:
    """Spans sorted by start and then by the order of ``kinds``, or the other way round."""
    rank = F.array(*[F.lit(k) for k in kinds])

    def key(s: Column) -> Column:
        order = F.array_position(rank, s["kind"]).cast("int")
        first = [s["start"], order] if by_start else [order, s["start"]]
        return F.struct(*[c.alias(f"k{i}") for i, c in enumerate(first)], s["end"].alias("end"), s.alias("span"))

    return F.transform(F.array_sort(F.transform(spans, key)), lambda s: s["span"])


def listing(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def redact(text: Column, spans: Column, label: str = "[{}]") -> Column:
    """The text with every marked stretch replaced by its kind; of overlapping spans the first is named."""
    before, after = label.split("{}")
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(acc: Column, s: Column) -> Column:
        kept = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        name = F.concat(F.lit(before), F.upper(s["kind"]), F.lit(after))
        return F.when(s["start"] < acc["at"], F.struct(acc["out"].alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))).otherwise(
            F.struct(F.concat(acc["out"], kept, name).alias("out"), s["end"].alias("at"))
        )

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.aggregate(in_order, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
