"""Joins that stay balanced when one key is very popular.

Joining holdings to returns on ticker fans out: a broad-market fund held by
most portfolios turns one key into (holders x dates) output rows in a single
task. ``salted_fanout_join`` splits each key's holders into ``ceil(holders /
per_task)`` salt groups (by a hash of the holder id) and replicates only that
key's rows on the other side once per salt. Keys with few holders get one salt,
so the common case costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDERS_PER_TASK = 2_000


def salted_fanout_join(
    holders: DataFrame,
    values: DataFrame,
    key: str,
    holder_id: str,
    per_task: int = HOLDERS_PER_TASK,
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``holders`` and ``values`` on ``key`` with hot keys split across tasks.

    ``holders`` may repeat a key many times (one row per holder); ``values`` has
    the per-key rows to pair with each holder. ``how`` is ``inner`` or ``left``
    (keeping every holder row).
    """
    # There may be as many keys as rows, which the sizes of their files don't tell: never broadcast them.
    fan = holders.groupBy(key).agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(per_task))).cast("int").alias("_salts")
    ).hint("merge")
    h = holders.join(fan, key).withColumn("_salt", F.pmod(F.xxhash64(holder_id), F.col("_salts")).cast("int"))
    v = values.join(fan, key).withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)))
    return h.join(v.drop("_salts"), [key, "_salt"], how).drop("_salt", "_salts")
