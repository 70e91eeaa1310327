"""Upserts of current tables, and rows that form no real date."""

import itertools

import pytest
from pyspark.sql import functions as F

from larder.functions.parse import civil_date
from larder.plans import integrity

# Lines made up for the test: (file, line, landed, text).
LINES = [
    ("a.csv", 1, "2020-01-01", "1,Soup,,1,1,1900,1900,,"),
    ("a.csv", 2, "2020-01-01", "1,Soup again,,1,1,1900,1900,,"),
    ("b.csv", 1, "2020-01-01", "1,Soup of b,,2,2,1900,1900,,"),
    ("b.csv", 2, "2020-01-01", "2,Roast,,2,2,1900,1900,,"),
    ("c.csv", 1, "2019-01-01", "2,Old roast,,2,2,1900,1900,,"),
    ("c.csv", 2, "2019-01-01", "3,Fish,,2,2,1900,1900,,"),
]


def _land(spark, path, lines):
    frame = spark.createDataFrame(lines, "file_name string, line_no long, landed_at string, line string")
    frame.withColumn("landed_at", F.to_timestamp("landed_at")).write.parquet(f"{path}/dish_csv.parquet")
    return str(path)


@pytest.mark.parametrize("job,n_rows", [(integrity.dish_current_merge, 3), (integrity.dish_history, 6)])
def test_merging_files_one_by_one_equals_merging_them_at_once(spark, tmp_path, job, n_rows):
    whole = job(spark, _land(spark, tmp_path / "all", LINES), str(tmp_path / "whole"))
    expected = sorted(map(str, whole.collect()))
    assert len(expected) == n_rows
    files = {f: _land(spark, tmp_path / f, [x for x in LINES if x[0] == f]) for f in ("a.csv", "b.csv", "c.csv")}
    for n, order in enumerate(itertools.permutations(files)):
        for name in order:
            merged = job(spark, files[name], str(tmp_path / f"out{n}"))
        merged = job(spark, files[name], str(tmp_path / f"out{n}"))  # the same file again changes nothing
        assert sorted(map(str, merged.collect())) == expected


def test_impossible_date_parts_give_no_date(spark):
    rows = spark.createDataFrame([("9999999999",), ("13",), ("Jul",), ("7",)], "month string")
    dates = [r[0] for r in rows.select(civil_date(F.lit(1950), F.col("month"), F.lit(31))).collect()]
    assert dates[:3] == [None] * 3 and str(dates[3]) == "1950-07-31"
