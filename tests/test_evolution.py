"""Avro files written under older contracts are read under newer ones, or refused before any row is read."""

import json

import pytest

from larder.sources.contracts import ContractError
from larder.sources.evolution import read_under_contract, stored_schemas
from larder.sources.sinks import write_avro


def _contract(name="Item", **fields):
    return json.dumps({"type": "record", "name": name, "fields": [{"name": n, **f} for n, f in fields.items()]})


OLD = _contract("Old", id={"type": ["null", "int"]}, cost={"type": ["null", "string"]}, gone={"type": "int"})
NEW = {"id": {"type": ["null", "long"]}, "price": {"type": ["null", "string"], "aliases": ["cost"]},
       "origin": {"type": ["string", "null"], "default": "unknown"}}


@pytest.fixture
def stored(spark, tmp_path):
    write_avro(spark.createDataFrame([(1, "a", 5), (None, None, 6), (1, "a", 5)], "id int, cost string, gone int"), f"{tmp_path}/s/old", OLD)
    write_avro(spark.createDataFrame([(2**40, "b", "f"), (7, None, None)], "id long, price string, origin string"), f"{tmp_path}/s/new", _contract(**NEW))
    return f"{tmp_path}/s"


def test_old_and_new_files_are_one_table(spark, stored):
    rows = read_under_contract(spark, stored, _contract(**NEW))
    assert dict(rows.dtypes) == {"id": "bigint", "price": "string", "origin": "string"}
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [(1, "a", "unknown"), (1, "a", "unknown"), (None, None, "unknown"), (2**40, "b", "f"), (7, None, None)], key=str)
    assert len(stored_schemas(spark, stored)) == 2


@pytest.mark.parametrize("change", [
    {"id": {"type": ["null", "int"]}},  # narrower than the newer files
    {"extra": {"type": "string"}},  # new, without a default
    {"price": {"type": ["null", "string"]}},  # no longer known by its former name
])
def test_unreadable_files_are_refused(spark, stored, change):
    with pytest.raises(ContractError, match="can't be read under contract Item"):
        read_under_contract(spark, stored, _contract(**{**NEW, **change}))


def test_a_folder_without_files_is_refused(spark, tmp_path):
    with pytest.raises(ContractError, match="no Avro files"):
        read_under_contract(spark, str(tmp_path), _contract(**NEW))
