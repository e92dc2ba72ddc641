"""The wide return matrix, sizes observed while writing, and sector shares, on small made-up rows."""

from __future__ import annotations

import datetime as dt
from riskloom.operators import returns as RT

MONDAY, TUESDAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_matrix_has_every_ticker_whatever_the_pivot_limit(spark):
    rows = [("B.X", TUESDAY, 0.2), ("A", MONDAY, 0.1), ("B.X", MONDAY, -0.1), (None, MONDAY, 9.0), ("C", TUESDAY, None)]
    returns = spark.createDataFrame(rows, "ticker string, date date, daily_return double")
    limit = "spark.sql.pivotMaxValues"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "2")
    try:
        wide = RT.date_by_ticker(returns)
        assert wide.columns == ["date", "A", "B.X", "C"]
        assert [tuple(r) for r in wide.collect()] == [(MONDAY, 0.1, -0.1, None), (TUESDAY, None, 0.2, None)]
        assert RT.date_by_ticker(returns.limit(0)).columns == ["date"]
    finally:
        spark.conf.set(limit, before)
