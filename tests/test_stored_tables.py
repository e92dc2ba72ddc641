"""Stored tables over several loads: corrections, daily deliveries, macro files, logs and deletions (made-up rows)."""

import datetime as dt

import pytest
from riskloom.operators import prices as P
from riskloom.operators import returns as RT
from riskloom.streaming.prices import PriceStore

BAR = "ingest_seq long, ticker string, date date, open double, high double, low double, close double, adj_close double, volume long"


def files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def bars(spark, ticker, days, first_seq, low=9.0):
    """Daily bars from 2023-01-02 on; with ``low`` above the high they are invalid."""
    start = dt.date(2023, 1, 2)
    rows = [(first_seq + i, ticker, start + dt.timedelta(i), 10.0, 11.0, low, 10.0, 10.0 + i % 3, 100) for i in days]
    return spark.createDataFrame(rows, BAR)


def test_correction_that_empties_a_ticker_removes_its_rows(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path), buckets=2, hidden_states=False)
    for ticker, seq in (("AAA", 0), ("BBB", 1000)):
        store.refresh(store.apply_prices(bars(spark, ticker, range(40), seq)))
    assert {r[0]: r[1] for r in store.table("volatility").groupBy("ticker").count().collect()} == {"AAA": 10, "BBB": 10}
    store.refresh(store.apply_prices(bars(spark, "AAA", range(15), 2000, low=12.0)))
    full = RT.returns_table(store.table("daily_prices").select(*P.BAR_COLUMNS))
    assert store.table("returns").exceptAll(full).count() == 0 and store.table("returns").count() == full.count()
    assert [tuple(r) for r in store.table("volatility").groupBy("ticker").count().collect()] == [("BBB", 10)]


def test_daily_delivery_leaves_older_months_untouched(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path), buckets=2, hidden_states=False)
    store.refresh(store.apply_prices(bars(spark, "AAA", range(45), 0)))
    before = files(tmp_path)
    store.refresh(store.apply_prices(bars(spark, "AAA", [45], 100)))
    after = files(tmp_path)
    for table in ("daily_prices", "returns"):
        new = {p for p in after.keys() - before.keys() if p.startswith(table)}
        assert len(new) == 1 and "month=202302" in new.pop()
        assert any(p.startswith(table) and "month=202301" in p and after.get(p) == t for p, t in before.items())
    store.refresh(store.apply_prices(bars(spark, "AAA", [45], 100)))
    assert files(tmp_path) == after


# Invented provider files: a rate table, a CPI message or file, and exchange rates.
RATES = "Title\nTitle,Cash Rate Target\n\n2/01/2023,{}\n4/01/2023,{}\n"
FX = "Date,Open,High,Low,Close,Volume\n2023-01-03,1,1,1,{},0\n2023-01-04,1,1,1,,0\n"
PAYLOAD = "payload_id long, source string, file_name string, fetched_at timestamp, body string"


@pytest.fixture(scope="module")
def payloads(spark):
    day = lambda d, h=6: dt.datetime(2023, 2, d, h)
    rows = [
        (1, "rate_table", "a.csv", day(1), RATES.format(3.1, 3.2)),
        (2, "cpi_csv", "b.csv", day(1), "date,cpi\n2023-01-03,100\n"),
        (3, "fx_close", "AUD/d.csv", day(1), FX.format(0.7)),
        (4, "fx_close", "AUD/e.csv", day(1, 7), FX.format(0.71)),
        (5, "rate_table", "a.csv", day(2), RATES.format("", 3.3)),
        (6, "cpi_sdmx", "c.json", day(2), "{}"),
        (7, "fx_close", "AUD/d.csv", day(3), "Date,Close\n2023-01-05,0.72\n"),
        (8, "commodity_close", "ORE/d.csv", day(4), "Date,Close\nnever,1\n"),
        (9, "equity_ohlcv", "XYZ/d.csv", day(5), FX.format(5)),
    ]
    return spark.createDataFrame(rows, PAYLOAD)
