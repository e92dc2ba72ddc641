"""Bounded recomputation, and streams over tables stored as folders."""

import pytest
from pyspark.sql import functions as F
from riskloom.plans import market, streams


def test_date_range_starts_returns_and_windows_anew(spark, odd):
    got = market.date_range_refresh(spark, odd, "2021-03-01", "2021-06-30")
    assert got.select(F.min("date") > "2021-03-01", F.max("date") <= "2021-06-30").first() == (True, True)
    per = got.groupBy("ticker").agg(F.count("*").alias("n"), F.count("rolling_vol").alias("v")).collect()
    assert per and all(r.v == max(0, r.n - 29) for r in per)


def test_a_range_over_all_dates_changes_nothing(spark, odd):
    whole = market.date_range_refresh(spark, odd, "1900-01-01", "2100-01-01").select("date", "ticker", "daily_return", "log_return")
    assert whole.exceptAll(market.returns(spark, odd).select(*whole.columns)).count() == 0
    assert whole.count() == market.returns(spark, odd).count()


def test_streams_read_a_table_stored_as_a_folder(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/price_bars.parquet").repartition(3).write.parquet(f"{tmp_path}/price_bars.parquet")
    got, want = streams.price_ingest_stream(spark, str(tmp_path)), market.price_ingest(spark, odd)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    with pytest.raises(FileNotFoundError):
        streams.SP.landed_stream(spark, str(tmp_path), "absent.parquet", want.schema)
