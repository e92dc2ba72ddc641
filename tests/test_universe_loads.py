"""Universe files of any shape, the choice between sources, and successive loads (made-up files)."""

import datetime as dt

from riskloom.sources import universe as U

SCHEMA = "file_id long, load_id long, universe_name string, file_name string, origin string, body string"


def files(spark, *rows):
    return spark.createDataFrame([(i, load, "u", f"f{i}", origin, body) for i, (load, origin, body) in enumerate(rows)], SCHEMA)


def test_wide_files_with_quotes_and_windows_line_ends(spark, tmp_path):
    extra = ",".join(f"x{i}" for i in range(20))
    (tmp_path / "wide.csv").write_text(f'{extra},industry,name,ticker,sector\r\n{"," * 20}Ore,"Dig, ""Deep"" Co",abc,Mining\r\n\r\n')
    got = U.read_universe_files(spark, [str(tmp_path / "wide.csv")], "wide").collect()
    assert [(r.line_no, r.ticker, r["name"], r.sector, r.industry) for r in got] == [(2, "abc", 'Dig, "Deep" Co', "Mining", "Ore")]


def test_choice_of_sources(spark):
    head = "ticker,name,sector,industry\n"
    f = files(
        spark,
        (1, "built_in", head + "a,,,"), (1, "local", head + "b,,,\nB ,,,"), (1, "object_store", None),
        (2, "explicit", "ticker,name\nx,y"), (2, "built_in", head + "a,,,"),
        (3, "object_store", head), (4, "local", head + "q,n,s,i\nr,,,"), (4, "built_in", head + "a,,,"),
        (5, "object_store", None),
    )
    got = {r.load_id: (r.origin, r.status, r.reason, r.ticker_count) for r in U.choose_files(f).collect()}
    assert got == {
        1: ("built_in", "loaded", None, 1),
        2: ("explicit", "failed", "missing_column", 0),
        3: ("object_store", "failed", "no_tickers", 0),
        4: ("local", "loaded", None, 2),
        5: (None, "failed", None, 0),
    }


def test_later_loads_overwrite_and_never_delete(spark):
    head = "ticker,name,sector,industry\n"
    f = files(spark, (1, "local", head + "a,Old,S,I\nb,Stays,S,I"), (2, "local", head + " A ,New,,"), (3, "local", "ticker\na"))
    got = sorted(tuple(r) for r in U.stock_history(f).collect())
    assert got == [("A", "New", None, None, 2), ("B", "Stays", "S", "I", 1)]


def test_membership_periods_skip_failed_loads(spark):
    head = "ticker,name,sector,industry\n"
    bodies = ["a,One,S,\nb,B,,", " A ,Two,S,\nb,B,,", None, "a,Three,T,", "a,Four,T,\nb,Back,U,"]
    rows = [(i, i, "u", f"f{i}", "built_in", body and head + body, dt.datetime(2023, 1, 1 + i)) for i, body in enumerate(bodies)]
    f = spark.createDataFrame(rows, SCHEMA + ", loaded_at timestamp")
    got = sorted((r.ticker, r.first_load_id, r.joined_at.day, r.left_at and r.left_at.day, r.load_count, r["name"], r.sector) for r in U.membership(f).collect())
    assert got == [("A", 0, 1, None, 4, "Four", "T"), ("B", 0, 1, 4, 2, "B", None), ("B", 4, 5, None, 1, "Back", "U")]
