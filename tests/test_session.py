"""Shared intermediates: written under the session's shared folder and read back whole."""

from __future__ import annotations

from riskloom.session import checkpoint_root, materialize


def test_materialize_writes_parquet_under_the_shared_folder(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (2, None, None), (2, None, None)], "k long, s string, v double")
    copy = materialize(df.where("k > 0"))
    assert sorted(copy.collect(), key=str) == sorted(df.collect(), key=str)
    root = checkpoint_root(spark).removeprefix("file:").rstrip("/")
    files = copy.inputFiles()
    assert files and all(root in f for f in files)
    plan = copy.select("k")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<k:bigint>" in plan
