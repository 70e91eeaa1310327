"""Typed ingestion in both dialects and both policies, on hand-made lines."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder.operators.ingest import BadLineError, assert_no_bad_lines, reject_lines, type_lines
from larder.sources.contracts import ContractError, contract_check, contract_fields, contract_from_ddl, load_contracts

CONTRACT = contract_from_ddl("t", "id INT, name STRING, note STRING, qty BIGINT")

# Lines made up for the test; several are deliberately malformed.
LINES = [
    "1,soup,,5",
    '2,"rice, fried",,6',
    "3,short",
    "4,tea,hot,7,extra",
    "5,pie,x,bad",
    "6,ham,x,",
    '7,"",x,9',
    "8,egg,x, 3",
    '9,"say ""hi""",x,1',
    "2147483648,big,x,1",
    "id,name,note,qty",
    "",
]

PLAIN = [
    (1, "soup", "", 5), (2, '"rice', ' fried"', None), (4, "tea", "hot", 7), (5, "pie", "x", None),
    (7, '""', "x", 9), (8, "egg", "x", None), (9, '"say ""hi"""', "x", 1), (None, "big", "x", 1),
    (None, "name", "note", None),
]
QUOTED = [
    (1, "soup", "", 5), (2, "rice, fried", "", 6), (5, "pie", "x", None), (6, "ham", "x", None),
    (7, "", "x", 9), (8, "egg", "x", None), (9, 'say "hi"', "x", 1), (None, "big", "x", 1),
    (None, "name", "note", None),
]


def _lines(spark, lines):
    rows = [("f.csv", i + 1, dt.datetime(2020, 1, 1), text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, landed_at timestamp, line string")


def _typed(spark, lines, **options):
    df = type_lines(_lines(spark, lines), CONTRACT, **options).select(*CONTRACT.names)
    return sorted([tuple(r) for r in df.collect()], key=str)


@pytest.mark.parametrize("dialect,expected", [("plain", PLAIN), ("quoted", QUOTED)])
def test_lenient_dialects(spark, dialect, expected):
    assert _typed(spark, LINES, dialect=dialect) == sorted(expected, key=str)


@pytest.mark.parametrize("dialect,dropped", [("plain", {1}), ("quoted", {1, 2})])
def test_required_field_drops_empty_values(spark, dialect, dropped):
    base = PLAIN if dialect == "plain" else QUOTED
    expected = [r for r in base if r[0] not in dropped]
    assert _typed(spark, LINES, dialect=dialect, required=("note",)) == sorted(expected, key=str)


def test_header_skipping(spark):
    got = _typed(spark, LINES, skip_header=True)
    assert (None, "name", "note", None) not in got and len(got) == len(QUOTED) - 1


def test_strict_fails_on_any_bad_line(spark):
    with pytest.raises(PySparkException):
        type_lines(_lines(spark, LINES), CONTRACT, policy="strict").collect()
    with pytest.raises(BadLineError):
        assert_no_bad_lines(_lines(spark, LINES), CONTRACT)


@pytest.mark.parametrize("dialect", ["plain", "quoted"])
def test_strict_accepts_clean_lines(spark, dialect):
    clean = ["1,soup,hot,5", "2,tea,,6"]
    assert_no_bad_lines(_lines(spark, clean), CONTRACT, dialect=dialect)
    assert _typed(spark, clean, dialect=dialect, policy="strict") == [(1, "soup", "hot", 5), (2, "tea", "", 6)]


def test_every_line_is_kept_or_rejected_with_a_reason(spark):
    lines = _lines(spark, LINES)
    typed = type_lines(lines, CONTRACT, required=("note",))
    rejects = reject_lines(lines, CONTRACT, "t", required=("note",))
    clean_typed = typed.join(rejects.select("line_no").distinct(), "line_no", "left_anti")
    kept = {r.line_no for r in typed.collect()}
    rejected = {r.line_no for r in rejects.collect()}
    assert kept | rejected == set(range(1, len(LINES) + 1))
    # a kept line is rejected only for values that became null
    assert {r.line_no for r in clean_typed.collect()} == kept - rejected
    reasons = {(r.line_no, r.reason, r.field) for r in rejects.collect()}
    assert (12, "empty", None) in reasons
    assert (3, "field_count", None) in reasons and (4, "field_count", None) in reasons
    assert (5, "bad_value", "qty") in reasons and (10, "bad_value", "id") in reasons
    assert (1, "missing_required", "note") in reasons


def test_long_quoted_field_parses(spark):
    note = "x" * 50_000
    assert _typed(spark, [f'1,a,"{note}",2'])[0][2] == note


def test_contract_check_and_fields(spark):
    # contracts made up for the test
    rows = [
        ("good", '{"type":"record","name":"R","fields":[{"name":"a","type":"int"},{"name":"b","type":["null","string"]}]}'),
        ("array", '{"type":"record","name":"R","fields":[{"name":"a","type":"int"},{"name":"b","type":{"type":"array","items":"string"}}]}'),
        ("bytes", '{"type":"record","name":"R","fields":[{"name":"a","type":"bytes"}]}'),
        ("broken", '{"type":"record","fields":[{"name":"a",'),
        ("not_record", '{"type":"enum","name":"E","symbols":["a"]}'),
    ]
    contracts = spark.createDataFrame(rows, "contract_name string, avsc string")
    check = {r.contract_name: (r.ok, r.field_count, r.first_bad_field) for r in contract_check(contracts).collect()}
    assert check == {
        "good": (True, 2, None), "array": (False, 2, "b"), "bytes": (False, 1, "a"),
        "broken": (False, None, None), "not_record": (False, None, None),
    }
    fields = [tuple(r) for r in contract_fields(contracts).orderBy("position").collect()]
    assert fields == [("good", 0, "a", "INT", False), ("good", 1, "b", "STRING", True)]
    assert load_contracts(contracts, ["good"])["good"].names == ["a", "b"]
    with pytest.raises(ContractError):
        load_contracts(contracts, ["good", "array"])
    with pytest.raises(ContractError):
        load_contracts(contracts, ["missing"])


def test_number_parsing_is_strict(spark):
    from larder.functions.parse import parse_double, parse_integer, plain_price
    vals = ["+5", "-7", "007", " 5", "5 ", "1e3", "NaN", "Infinity", "1.5", ".5", "5.", "$1", "1,250.00", "", "99999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "s string").select(
        "s", parse_integer(F.col("s"), "int").alias("i"), parse_double(F.col("s")).alias("d"),
        plain_price(F.col("s")).alias("p"))
    got = {r.s: (r.i, r.d, r.p) for r in df.collect()}
    assert got["+5"] == (5, 5.0, None) and got["-7"] == (-7, -7.0, None) and got["007"] == (7, 7.0, 7.0)
    assert got[" 5"] == (None, None, None) and got["1e3"] == (None, None, None)
    assert got["NaN"] == (None, None, None) and got["Infinity"] == (None, None, None)
    assert got["1.5"] == (None, 1.5, 1.5) and got[".5"] == (None, 0.5, None) and got["5."] == (None, 5.0, None)
    assert got["$1"] == (None, None, None) and got["1,250.00"] == (None, None, None)
    assert got["99999999999"] == (None, 99999999999.0, 99999999999.0)
