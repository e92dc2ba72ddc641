"""Streams over landed batches equal one full run, whatever the split, order or restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskloom.operators import macro as MC
from riskloom.operators import prices as P
from riskloom.operators import regimes as R
from riskloom.operators import returns as RT
from riskloom.plans import streams
from riskloom.sources.tables import read_table
from riskloom.streaming import macro as SM
from riskloom.streaming import prices as SP


def land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp_{name}")
    return f"{folder}/_tmp_{name}"


def sorted_rows(df, keys):
    return sorted(df.collect(), key=lambda r: tuple(str(r[k]) for k in keys))


def write_batches(spark, bars, landing):
    """Newest deliveries land first, then older ones, then a replay of the first batch."""
    hi = bars.agg(F.percentile_approx("ingest_seq", 0.6)).first()[0]
    newest = bars.where(F.col("ingest_seq") > hi)
    older = bars.where(F.col("ingest_seq") <= hi)
    batches = [newest, older.where(F.col("ingest_seq") % 2 == 0), older.where(F.col("ingest_seq") % 2 == 1), newest]
    names = []
    for i, b in enumerate(batches):
        src = land(b, str(landing), f"b{i}")
        files = [f for f in spark.sparkContext._jvm.java.io.File(src).list() if f.endswith(".parquet")]
        names.append((src, files[0]))
    return names


def move(names, landing, upto):
    import shutil

    for i, (src, f) in enumerate(names[:upto]):
        dst = f"{landing}/bars_{i:03d}.parquet"
        shutil.copy(f"{src}/{f}", dst)


def test_price_stream_and_refresh_equal_full_run(spark, odd, tmp_path):
    bars = read_table(spark, odd, "price_bars")
    landing = tmp_path / "landing"
    landing.mkdir()
    names = write_batches(spark, bars, landing)
    store = SP.PriceStore(spark, str(tmp_path / "store"), buckets=4, hidden_states=False)
    checkpoint = str(tmp_path / "checkpoint")
    source = lambda: SP.landed_stream(spark, str(landing), "bars_*.parquet", bars.schema)
    move(names, landing, 2)
    SP.run_price_stream(spark, source(), store, checkpoint, refresh=True)
    move(names, landing, 4)  # restart: the stream resumes with the files it has not seen
    SP.run_price_stream(spark, source(), store, checkpoint, refresh=True)

    expected_prices = P.latest_bars(bars)
    got_prices = store.table("daily_prices").select(*expected_prices.columns)
    keys = ["ticker", "date"]
    assert sorted_rows(got_prices, keys) == sorted_rows(expected_prices, keys)

    vol = RT.rolling_volatility(RT.returns_table(expected_prices))
    expected = R.percentile_regimes(vol)
    got = store.table("volatility").select(*expected.columns)
    exp_rows, got_rows = sorted_rows(expected, keys), sorted_rows(got, keys)
    assert len(exp_rows) == len(got_rows)
    for e, g in zip(exp_rows, got_rows):
        assert (e.ticker, e.date, e.regime) == (g.ticker, g.date, g.regime)
        assert abs(e.rolling_vol - g.rolling_vol) <= 1e-12 * max(1.0, abs(e.rolling_vol))


def test_macro_stream_equals_batch_table(spark, odd, tmp_path):
    points = read_table(spark, odd, "macro_points")
    landing = tmp_path / "landing"
    landing.mkdir()
    late = points.where(F.col("loaded_at") >= points.agg(F.percentile_approx("loaded_at", 0.5)).first()[0])
    early = points.join(late, points.columns, "left_anti")
    names = []
    for i, b in enumerate([late, early, late]):
        src = land(b, str(landing), f"m{i}")
        files = [f for f in spark.sparkContext._jvm.java.io.File(src).list() if f.endswith(".parquet")]
        names.append((src, files[0]))
    import shutil

    store = SM.MacroStore(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "checkpoint")
    for upto in (1, 3):
        for i, (src, f) in enumerate(names[:upto]):
            shutil.copy(f"{src}/{f}", f"{landing}/points_{i:03d}.parquet")
        source = SP.landed_stream(spark, str(landing), "points_*.parquet", points.schema)
        SM.run_macro_stream(spark, source, store, checkpoint)
    expected = MC.macro_table(points)
    assert sorted_rows(store.table().select(*expected.columns), ["date"]) == sorted_rows(expected, ["date"])


def test_waiting_price_files_are_one_batch(spark, sf0001, tmp_path):
    bars = read_table(spark, sf0001, "price_bars")
    bars.repartition(3).write.parquet(str(tmp_path / "price_bars.parquet"))
    store = SP.PriceStore(spark, str(tmp_path / "store"), hidden_states=False)
    query = SP.run_price_stream(spark, streams.price_source(spark, str(tmp_path)), store, str(tmp_path / "checkpoint"))
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [bars.count()]
