"""The monthly tornado count and its table replacement."""

import pytest
from pyspark.errors import PySparkException

from larder.plans.weather import monthly_tornado_counts, tornado_counts, tornado_counts_table_to_table


# Weather rows in these tests are made up, including malformed month text.
def _rows(spark, rows):
    return spark.createDataFrame(rows, "month string, tornado boolean")


def test_counts_by_integer_month(spark):
    df = _rows(spark, [("1", True), ("01", True), ("2", False), ("3", True), (None, True), ("4", None)])
    assert sorted(tornado_counts(df).collect(), key=str) == sorted([(1, 2), (3, 1), (None, 1)], key=str)


def test_bad_month_on_counted_row_fails(spark):
    with pytest.raises(PySparkException):
        tornado_counts(_rows(spark, [("7.0", True)])).collect()
    assert tornado_counts(_rows(spark, [("7.0", False), ("Jul", None)])).collect() == []


def test_table_is_replaced_and_kept_on_failure(spark, tmp_path):
    def write(rows):
        folder = tmp_path / f"in{len(list(tmp_path.iterdir()))}"
        _rows(spark, rows).toDF("month", "tornado").write.parquet(str(folder / "weather_obs.parquet"))
        return str(folder)

    first = write([("1", True), ("2", True)])
    assert sorted(monthly_tornado_counts(spark, first, "tc_test").collect()) == [(1, 1), (2, 1)]
    second = write([("5", True)])
    assert monthly_tornado_counts(spark, second, "tc_test").collect() == [(5, 1)]
    bad = write([("5", True), ("x", True)])
    with pytest.raises(PySparkException):
        monthly_tornado_counts(spark, bad, "tc_test")
    assert spark.table("tc_test").collect() == [(5, 1)]


def test_reports_of_a_catalog_table_are_counted(spark, tmp_path):
    _rows(spark, [("7", True), ("07", True), ("8", False)]).write.mode("overwrite").option(
        "path", str(tmp_path / "source")).saveAsTable("reports_of_a_test")
    got = tornado_counts_table_to_table(spark, "default.reports_of_a_test", "counts_of_a_test", str(tmp_path / "counts"))
    assert [(r.month, r.tornado_count) for r in got.collect()] == [(7, 2)]
    assert spark.table("reports_of_a_test").count() == 3
    for source, target in (("no_such_reports", "counts_of_a_test"), ("reports_of_a_test", "no_such_database.counts")):
        with pytest.raises(PySparkException):
            tornado_counts_table_to_table(spark, source, target)
    assert spark.table("counts_of_a_test").count() == 1
