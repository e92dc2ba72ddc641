"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (runtime
# coalescing and skew-join splitting) and Arrow transfer for grouped pandas work.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "riskloom") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables.

    Uses ``spark.checkpoint.dir`` from the session (a start-up setting), else
    the context's checkpoint folder. Only a local-mode session with neither
    gets a fresh private folder, registered as the context's checkpoint
    folder so later calls reuse it; a cluster session must name a shared
    folder, since executors cannot see a machine-local one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="riskloom-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/riskloom/{label}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and continue from the written copy.

    Used where several branches of one job read the same intermediate: the
    branches then scan the written copy instead of each recomputing the
    lineage, and a lost executor costs a re-read, not a recomputation.
    Parquet (rather than an RDD checkpoint) lets each branch read only its
    columns, push its filters into the scan, and gives the planner the copy's
    real size for choosing join strategies.
    """
    spark = df.sparkSession
    path = run_folder(spark, "intermediate")
    df.write.mode("errorifexists").parquet(f"{path}/data")
    return spark.read.parquet(f"{path}/data")


def materialize_observed(df: DataFrame, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
    """``materialize``, and the values of named aggregates taken from the rows as they are written.

    The writing tasks take them, whose results count once even if a task runs again.
    """
    seen = Observation()
    copy = materialize(df.observe(seen, *[c.alias(name) for name, c in metrics.items()]))
    return copy, seen.get
