"""Landed macro observations as a stream into the wide macro table.

Each batch is reduced to its newest value per ``(series, obs_date)`` and merged
into a long table of winning observations, where the later ``loaded_at`` wins
whatever batch carries it (equal times: the larger value), so NaN or NULL
never overwrites a value. The wide, forward-filled macro table is then rebuilt
from the long table; it is bounded by the calendar, not by the number of loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators import macro as MC
from riskloom.session import materialize
from riskloom.sinks.store import BucketedTable

OBS_SCHEMA = T.StructType([T.StructField("series", T.StringType()), T.StructField("obs_date", T.DateType()), T.StructField("loaded_at", T.TimestampType()), T.StructField("value", T.DoubleType())])
POINTS_SCHEMA = T.StructType([T.StructField("series", T.StringType()), T.StructField("obs_date", T.DateType()), T.StructField("value", T.DoubleType()), T.StructField("source", T.StringType()), T.StructField("loaded_at", T.TimestampType())])


def merge_latest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    both = stored.select(*OBS_SCHEMA.names).unionByName(updates.select(*OBS_SCHEMA.names))
    won = both.groupBy("series", "obs_date").agg(F.max(F.struct("loaded_at", "value")).alias("w"))
    return won.select("series", "obs_date", "w.loaded_at", "w.value")


class MacroStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.observations = BucketedTable(spark, f"{self.root}/macro_observations", OBS_SCHEMA, "series", 4)
        self.wide_path = f"{self.root}/macro"

    def apply(self, batch: DataFrame) -> None:
        self.observations.update(materialize(MC.latest_points(batch)), merge_latest)
        wide = MC.fill_slow_series(MC.widen(self.observations.rows()))
        wide.write.mode("overwrite").parquet(self.wide_path)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.wide_path)


def run_macro_stream(spark: SparkSession, source: DataFrame, store: MacroStore, checkpoint: str):
    q = (
        source.writeStream.foreachBatch(lambda batch, batch_id: store.apply(batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return q
