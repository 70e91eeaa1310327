"""Sources and sinks: raw text files, Avro with all six types, tables, counts."""

import datetime as dt
import os


from larder.operators.aggregate import count_by
from larder.operators.ingest import type_lines
from larder.sources.contracts import contract_from_ddl
from larder.sources.sinks import avro_schema, read_avro, write_avro, write_lines
from larder.sources.tables import read_catalog, read_table, read_text_files

SIX = contract_from_ddl("six", "s STRING, b BOOLEAN, i INT, l BIGINT, f FLOAT, d DOUBLE")


def test_text_files_become_a_line_table(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("1,x\n2,y\n\n3,z\n")
    (landing / "b.csv").write_text("9,q")
    rows = read_text_files(spark, str(landing)).collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in rows)
    assert got == [("a.csv", 1, "1,x"), ("a.csv", 2, "2,y"), ("a.csv", 3, ""), ("a.csv", 4, "3,z"), ("b.csv", 1, "9,q")]
    assert all(isinstance(r.landed_at, dt.datetime) for r in rows)


def test_one_large_text_file_is_read_by_several_tasks(spark, tmp_path):
    expected = [f"{i},{'x' * (i % 90)}" for i in range(20_000)]
    (tmp_path / "big.csv").write_text("\r\n".join(expected))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        lines = read_text_files(spark, str(tmp_path / "big.csv"))
        assert spark.read.text(str(tmp_path / "big.csv")).rdd.getNumPartitions() > 4
        assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == list(enumerate(expected, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_six_types_round_trip_through_avro(spark, tmp_path):
    # lines made up for the test, the last with cells that do not parse
    lines = ["a,TRUE,1,9000000000,1.5,2.25", "b,no,-2,+3,.5,7", "c,true,x,1e3,abc,"]
    df = spark.createDataFrame([("f", i, dt.datetime(2020, 1, 1), x) for i, x in enumerate(lines)],
                               "file_name string, line_no bigint, landed_at timestamp, line string")
    typed = type_lines(df, SIX).select(*SIX.names)
    path = str(tmp_path / "six")
    write_avro(typed, path, avro_schema(SIX))
    write_avro(typed, path, avro_schema(SIX))  # a second write replaces the first
    back = sorted(tuple(r) for r in read_avro(spark, path).collect())
    assert back == [("a", True, 1, 9000000000, 1.5, 2.25), ("b", False, -2, 3, 0.5, 7.0),
                    ("c", True, None, None, None, None)]
    assert dict(read_avro(spark, path).dtypes) == {"s": "string", "b": "boolean", "i": "int", "l": "bigint",
                                                    "f": "float", "d": "double"}


def test_empty_input_writes_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "s string, b boolean, i int, l bigint, f float, d double")
    path = str(tmp_path / "empty")
    write_avro(empty, path, avro_schema(SIX))
    assert read_avro(spark, path).count() == 0


def test_lines_sink_writes_text_unquoted(spark, tmp_path):
    df = spark.createDataFrame([("1,a,\"b\"",), ("2",)], "line string")
    write_lines(df, str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == ['1,a,"b"', "2"]


def test_projected_scan_reads_only_named_columns(spark, small_dir):
    df = read_table(spark, small_dir, "weather_obs", columns=["month", "tornado"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<month:string,tornado:boolean>" in plan


def test_count_by(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    assert sorted(count_by(df, "k").collect(), key=str) == sorted([("a", 2), (None, 1)], key=str)


def test_catalog_scan_prunes_columns(spark, tmp_path):
    from larder.plans.weather import tornado_counts
    from larder.sources.sinks import replace_table
    df = spark.createDataFrame([("1", True, 3.0), ("01", True, 4.0), ("2", False, 5.0)], "month string, tornado boolean, t double")
    replace_table(df, "weather_catalog_test", str(tmp_path / "w"))
    scanned = read_catalog(spark, "weather_catalog_test", ["month", "tornado"])
    assert "ReadSchema: struct<month:string,tornado:boolean>" in scanned._jdf.queryExecution().executedPlan().toString()
    assert tornado_counts(scanned).collect() == [(1, 2)]
