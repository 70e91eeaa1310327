"""Column functions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions.csv import csv_values, plain_tokens
from larder.functions.parse import civil_date, decade_of, utc_date, utc_text_timestamp, year_of_ymd
from larder.functions.text import collapse_blanks, trim_blanks


def _one(spark, expr, ddl, rows):
    return [r[0] for r in spark.createDataFrame(rows, ddl).select(expr).collect()]


def test_civil_date(spark):
    rows = [(2020, 2, 29), (2019, 2, 29), (2021, 13, 1), (2021, 0, 1), (2021, 4, 31), (2021, 4, 0), (0, 1, 1),
            (None, 1, 1), (1994, 12, 31)]
    got = _one(spark, civil_date(F.col("y"), F.col("m"), F.col("d")), "y int, m int, d int", rows)
    assert got == [dt.date(2020, 2, 29), None, None, None, None, None, None, None, dt.date(1994, 12, 31)]


def test_utc_text_timestamp_and_date(spark):
    rows = [("2011-03-28 01:13:27 UTC",), ("2011-02-30 01:13:27 UTC",), ("2011-03-28 01:13:27",),
            ("2011-03-28T01:13:27 UTC",), (" 2011-03-28 01:13:27 UTC",), ("2011-03-28 23:59:59 UTC",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(utc_text_timestamp(F.col("s")).alias("t"))
    got = [r.t for r in df.collect()]
    assert got[0] == dt.datetime(2011, 3, 28, 1, 13, 27) and got[5] == dt.datetime(2011, 3, 28, 23, 59, 59)
    assert got[1:5] == [None] * 4 and got[6] is None
    assert [r[0] for r in df.select(utc_date(F.col("t"))).collect()][5] == dt.date(2011, 3, 28)


def test_years_and_decades(spark):
    rows = [("1906-02-12",), ("0190-01-01",), ("2928-13-45",), ("1906-2-12",), ("",), (None,)]
    years = _one(spark, year_of_ymd(F.col("s")), "s string", rows)
    assert years == [1906, 190, 2928, None, None, None]
    assert _one(spark, decade_of(year_of_ymd(F.col("s"))), "s string", rows)[:3] == [1900, 190, 2920]


def test_blank_normalisation_is_unicode(spark):
    # a no-break space and a tab stand for odd blanks in landed text
    rows = [("\u00a0 Chicken \t  Gumbo\u00a0",), (" ",), ("a b",)]
    assert _one(spark, trim_blanks(F.col("s")), "s string", rows) == ["Chicken \t  Gumbo", "", "a b"]
    assert _one(spark, collapse_blanks(F.col("s")), "s string", rows) == ["Chicken Gumbo", "", "a b"]


def test_plain_tokens_drop_trailing_empties(spark):
    rows = [("a,b,,",), (",,,",), ("",), (",a",), ('"x,y",z',)]
    got = _one(spark, plain_tokens(F.col("s")), "s string", rows)
    assert got == [["a", "b"], [], [], ["", "a"], ['"x', 'y"', "z"]]


def test_csv_values_quoting(spark):
    # lines made up for the test; the last five are deliberately malformed or degenerate
    rows = [('a,"b,c",d',), ('"",""',), ('"say ""hi"""',), ('"open,1',), ('a"b,c',), ('"a"b,c',), ("",), (",",)]
    got = _one(spark, csv_values(F.col("s")), "s string", rows)
    assert got == [["a", "b,c", "d"], ["", ""], ['say "hi"'], None, None, None, [""], ["", ""]]
