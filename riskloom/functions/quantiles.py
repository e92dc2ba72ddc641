"""Exact, linearly interpolated quantiles.

All quantiles interpolate linearly at position ``(n - 1) * q`` as
``v[k] + (v[k+1] - v[k]) * frac``. The position is computed exactly from the
decimal ``q`` (0.33 is 33/100), so ``k`` and ``frac`` carry no binary rounding:
a group whose position lands on a rank returns that value exactly, and "a
value on a threshold goes up" holds for every group size.

Per-group quantiles (one ticker, one portfolio) rank values with a sort-based
window inside the group's partition, which spills instead of holding the group
in an in-memory buffer.

A quantile over a whole fact table must not gather every value into one task.
``global_quantiles`` selects the exact order statistics by narrowing a value
bracket around each target rank: an approximate sketch of the values inside
the bracket proposes a narrower one, an exact count confirms it, and only a
bracket of bounded size is gathered and indexed. Each pass is an ordinary
partial-then-final aggregate; only a handful of numbers per quantile reach the
driver between passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative rank error of the sketch and the bracket half-width around a target.
SKETCH_ACCURACY = 100_000
BRACKET = 0.001 + 3.0 / SKETCH_ACCURACY
# Most values one task gathers for a global quantile; each round shrinks a bracket about 500-fold.
GATHER_LIMIT = 1_000_000


def exact_position(n: Column, q: float) -> tuple[Column, Column]:
    """Rank ``k = floor((n - 1) * q)`` and the fraction beyond it, in integer arithmetic."""
    f = Fraction(str(q))
    scaled = (n - 1).cast("long") * F.lit(f.numerator)
    k = (scaled - F.pmod(scaled, F.lit(f.denominator))) / F.lit(f.denominator)
    frac = F.pmod(scaled, F.lit(f.denominator)).cast("double") / F.lit(float(f.denominator))
    return k.cast("long"), frac


def interpolate(lo_value: Column, hi_value: Column, frac: Column) -> Column:
    """``lo + (hi - lo) * frac``; exactly ``lo`` when the position is a rank."""
    return F.when(frac == 0, lo_value).otherwise(lo_value + (hi_value - lo_value) * frac)


def quantile_columns(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """Add per-group exact quantiles of ``value`` as columns on every row.

    NULL values are ignored; a group without values gets NULL.
    """
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(F.col(value).asc_nulls_last())
    n = F.count(value).over(by_key)
    out = df.withColumn("_rank", F.row_number().over(ordered) - 1).withColumn("_n", n)
    for q, name in zip(qs, names):
        k, frac = exact_position(F.col("_n"), q)
        v_lo = F.max(F.when(F.col("_rank") == k, F.col(value))).over(by_key)
        v_hi = F.max(F.when(F.col("_rank") == k + 1, F.col(value))).over(by_key)
        out = out.withColumn(name, F.when(F.col("_n") > 0, interpolate(v_lo, F.coalesce(v_hi, v_lo), frac)))
    return out.drop("_rank", "_n")


def grouped_quantiles(df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group with its exact quantiles of ``value``."""
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy(F.col(value).asc_nulls_last())
    ranked = df.select(*keys, value, (F.row_number().over(ordered) - 1).alias("_rank"), F.count(value).over(by_key).alias("_n"))
    aggs = [F.max("_n").alias("_n")]
    for i, q in enumerate(qs):
        k, _ = exact_position(F.col("_n"), q)
        aggs.append(F.max(F.when(F.col("_rank") == k, F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when(F.col("_rank") == k + 1, F.col(value))).alias(f"_hi{i}"))
    g = ranked.groupBy(*keys).agg(*aggs)
    cols = []
    for i, (q, name) in enumerate(zip(qs, names)):
        _, frac = exact_position(F.col("_n"), q)
        lo = F.col(f"_lo{i}")
        cols.append(F.when(F.col("_n") > 0, interpolate(lo, F.coalesce(F.col(f"_hi{i}"), lo), frac)).alias(name))
    return g.select(*keys, *cols)


def global_quantiles(df: DataFrame, column: str, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row holding the exact interpolated quantiles ``qs`` of ``column``.

    NULLs are ignored; empty input gives NULLs.
    """
    spark = df.sparkSession
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    n = vals.count()
    if n == 0:
        return spark.range(1).select(*[F.lit(None).cast("double").alias(x) for x in names])
    positions = [(n - 1) * Fraction(str(q)) for q in qs]
    ranks = {min(int(p // 1) + step, n - 1) for p in positions for step in (0, 1)}
    found = order_statistics(vals, sorted(ranks), n)
    out = []
    for p, name in zip(positions, names):
        k = int(p // 1)
        frac = p - k
        lo, hi = F.lit(found[k]), F.lit(found[min(k + 1, n - 1)])
        out.append(interpolate(lo, hi, F.lit(frac.numerator / frac.denominator)).alias(name))
    return spark.range(1).select(*out)


@dataclass
class Bracket:
    """The values strictly between ``lo`` and ``hi`` (None: no bound), ``inside`` many, with ``below`` smaller ones."""

    below: int
    inside: int
    lo: float | None = None
    hi: float | None = None

    def holds(self) -> Column:
        above = F.lit(True) if self.lo is None else F.col("v") > self.lo
        return above if self.hi is None else above & (F.col("v") < self.hi)


def order_statistics(vals: DataFrame, ranks: Sequence[int], n: int) -> dict[int, float]:
    """The values of ``v`` at the given ranks (from 0).

    Each round sketches two values around a rank and counts what lies below and
    at them. A sketched value that covers the rank is the answer, however often
    it repeats; otherwise it becomes an excluded end of the next bracket. So a
    bracket loses values in every round, and only one of at most
    ``GATHER_LIMIT`` values is gathered.
    """
    found: dict[int, float] = {}
    brackets = {r: Bracket(0, n) for r in ranks}
    while wide := {r: b for r, b in brackets.items() if r not in found and b.inside > GATHER_LIMIT}:
        sketches = []
        for r, b in wide.items():
            p = (r - b.below) / b.inside
            near = [max(0.0, p - BRACKET), min(1.0, p + BRACKET)]
            sketches.append(F.percentile_approx(F.when(b.holds(), F.col("v")), near, SKETCH_ACCURACY))
        proposed = dict(zip(wide, vals.agg(*sketches).first()))
        ends = sorted({v for pair in proposed.values() for v in pair})
        counts = vals.agg(*[c for v in ends for c in (F.count_if(F.col("v") < v), F.count_if(F.col("v") <= v))]).first()
        covered = {v: (counts[2 * i], counts[2 * i + 1]) for i, v in enumerate(ends)}
        for r, pair in proposed.items():
            b = brackets[r]
            for v in pair:
                less, upto = covered[v]
                if less <= r < upto:
                    found[r] = v
                elif upto <= r and (b.lo is None or v > b.lo):
                    b = Bracket(upto, b.below + b.inside - upto, v, b.hi)
                elif less > r and (b.hi is None or v < b.hi):
                    b = Bracket(b.below, less - b.below, b.lo, v)
            brackets[r] = b
    rest = [r for r in ranks if r not in found]
    if rest:
        gathered = [F.get(F.sort_array(F.collect_list(F.when(brackets[r].holds(), F.col("v")))), r - brackets[r].below) for r in rest]
        found |= dict(zip(rest, vals.agg(*gathered).first()))
    return found
