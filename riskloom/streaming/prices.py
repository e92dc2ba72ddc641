"""Price deliveries as a stream, and the incremental refresh of returns, volatility and regimes.

Landed bar files are read with a file-source stream (``availableNow`` trigger,
a checkpoint in the shared folder). Each micro-batch is merged into the stored
price table by ``ingest_seq``: the newest arrival per ticker and day wins no
matter which batch carries it, and a replayed batch changes nothing, so a
restart after a stop gives the same table. The refresh then rebuilds returns,
volatility and regimes for the tickers the batch touched, from their full
stored history; untouched tickers keep their rows, and months in which nothing
changes keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from riskloom.operators import hmm as H
from riskloom.operators import prices as P
from riskloom.operators import regimes as R
from riskloom.operators import returns as RT
from riskloom.session import materialize
from riskloom.sinks.store import BucketedTable
from riskloom.sinks.upsert import replace_groups

PRICE_STORE_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()), T.StructField("open", T.DoubleType()), T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()), T.StructField("close", T.DoubleType()), T.StructField("adj_close", T.DoubleType()), T.StructField("volume", T.LongType()), T.StructField("ingest_seq", T.LongType())])
RETURNS_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()), T.StructField("daily_return", T.DoubleType()), T.StructField("log_return", T.DoubleType())])
VOL_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("ticker", T.StringType()), T.StructField("rolling_vol", T.DoubleType()), T.StructField("regime", T.StringType()), T.StructField("regime_hmm", T.IntegerType())])


def landed_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType, files_per_batch: int | None = 1) -> DataFrame:
    """A file-source stream over the Parquet files of ``folder`` whose names match ``pattern``.

    If ``pattern`` names a table stored as a folder of part files, its parts are
    the stream. Without ``files_per_batch``, all files that wait are one batch. Finding nothing raises, since a stream without files would end
    quietly with an empty result.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    matches = fs.globStatus(path) or []
    if not len(matches):
        raise FileNotFoundError(f"no landed files match {pattern} in {folder}")
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if all(m.isDirectory() for m in matches):
        return reader.parquet(str(path))
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def newest_bars(bars: DataFrame) -> DataFrame:
    """Per ``(ticker, date)`` the bar with a close and the largest ``ingest_seq``, keeping that sequence."""
    b = P.normalize_bars(bars).where(F.col("close").isNotNull())
    return P.newest(b, P.PRICE_COLUMNS + ["volume", "ingest_seq"])


def merge_newest(stored: DataFrame, updates: DataFrame) -> DataFrame:
    both = stored.select(*PRICE_STORE_SCHEMA.names).unionByName(updates.select(*PRICE_STORE_SCHEMA.names))
    return P.newest(both, P.PRICE_COLUMNS + ["volume", "ingest_seq"]).select(*PRICE_STORE_SCHEMA.names)


class PriceStore:
    """The stored price, returns and volatility tables under one folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 4, hidden_states: bool = True):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prices = BucketedTable(spark, f"{self.root}/daily_prices", PRICE_STORE_SCHEMA, "ticker", buckets, "date")
        self.returns = BucketedTable(spark, f"{self.root}/returns", RETURNS_SCHEMA, "ticker", buckets, "date")
        self.volatility = BucketedTable(spark, f"{self.root}/volatility", VOL_SCHEMA, "ticker", buckets, "date")
        self.hidden_states = hidden_states

    def apply_prices(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch of landed bars; returns the distinct tickers it touched."""
        updates = materialize(newest_bars(batch))
        # A first load has nothing to compare its bars with.
        self.prices.update(updates, merge_newest if self.prices.exists() else lambda stored, new: new)
        return updates.select("ticker").distinct()

    def refresh(self, changed: DataFrame) -> None:
        """Recompute returns, volatility and regimes of ``changed`` tickers from their stored history."""
        tickers = materialize(changed.select("ticker").distinct())
        history = self.prices.rows().join(tickers, "ticker", "left_semi")
        # Labels need the same rows in the same place as volatility, so one written panel has all three.
        panel = materialize(R.with_regimes(RT.with_volatility(RT.returns_table(history.select(*P.BAR_COLUMNS)))))
        rets, labelled = panel.select(*RETURNS_SCHEMA.names), panel.where("rolling_vol IS NOT NULL")
        anew = lambda stored, new: replace_groups(stored, new, ["ticker"], tickers)
        self.returns.update(rets, anew, recomputed=tickers)
        if self.hidden_states:
            states = H.hmm_states(H.hmm_fit(labelled)).select("ticker", "date", F.col("state").alias("regime_hmm"))
            labelled = materialize(labelled.join(states, ["ticker", "date"], "left").select(*VOL_SCHEMA.names))
        else:
            labelled = labelled.withColumn("regime_hmm", F.lit(None).cast("int"))
        self.volatility.update(labelled.select(*VOL_SCHEMA.names), anew, recomputed=tickers)

    def table(self, name: str) -> DataFrame:
        t = {"daily_prices": self.prices, "returns": self.returns, "volatility": self.volatility}[name]
        return t.rows()


def run_price_stream(spark: SparkSession, source: DataFrame, store: PriceStore, checkpoint: str, refresh: bool = False):
    """Apply every available landed batch, then stop (restartable from ``checkpoint``)."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = store.apply_prices(batch)
        if refresh:
            store.refresh(changed)

    q = source.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
