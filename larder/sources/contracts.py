"""Avro record schemas ("contracts") that type landed text.

Contracts are stored as rows ``(contract_name, avsc)``. They are checked with
Spark's JSON reader, so validation is a query like any other, and only the
small list of typed fields of the contracts a job needs is brought to the
driver to build column expressions. A contract is identified by its name,
never by its record name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Avro primitive types a contract may use, and the Spark type each becomes.
AVRO_TO_SPARK = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "INT",
    "long": "BIGINT",
    "float": "FLOAT",
    "double": "DOUBLE",
}

_RECORD_SCHEMA = "struct<type:string,fields:array<struct<name:string,type:string>>>"


class ContractError(ValueError):
    """A contract is missing, does not parse, or uses an unsupported type."""


@dataclass(frozen=True)
class Field:
    name: str
    spark_type: str
    nullable: bool


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def __len__(self) -> int:
        return len(self.fields)


def _primitive(type_text: Column) -> Column:
    return type_text.isin(list(AVRO_TO_SPARK))


def _field_kind(type_text: Column) -> Column:
    """Struct (base, nullable) for an allowed field type, else null."""
    members = F.from_json(type_text, "array<string>")
    union_ok = (
        type_text.startswith("[")
        & (F.size(members) == 2)
        & F.array_contains(members, F.lit("null"))
        & F.exists(members, lambda m: m.isin(list(AVRO_TO_SPARK)))
    )
    union_base = F.get(F.filter(members, lambda m: m != F.lit("null")), 0)
    return (
        F.when(_primitive(type_text), F.struct(type_text.alias("base"), F.lit(False).alias("nullable")))
        .when(union_ok, F.struct(union_base.alias("base"), F.lit(True).alias("nullable")))
    )


def _described(contracts: DataFrame) -> DataFrame:
    """Per contract, in one projection: whether it is usable, its field count,
    first unsupported field, and its typed field list."""
    rec = F.from_json(F.col("avsc"), _RECORD_SCHEMA)
    rec = F.when((rec.getField("type") == F.lit("record")) & rec.getField("fields").isNotNull(), rec)
    mapping = F.create_map(*[x for k, v in AVRO_TO_SPARK.items() for x in (F.lit(k), F.lit(v))])
    kinds = F.transform(F.col("rec.fields"), lambda f: F.struct(
        f.getField("name").alias("name"), _field_kind(f.getField("type")).alias("kind")))
    staged = contracts.select("contract_name", rec.alias("rec")).select("contract_name", "rec", kinds.alias("kinds"))
    bad = F.filter(F.col("kinds"), lambda k: k.getField("kind").isNull())
    typed_fields = F.transform(F.col("kinds"), lambda k: F.struct(
        k.getField("name").alias("field_name"),
        mapping[k.getField("kind").getField("base")].alias("spark_type"),
        k.getField("kind").getField("nullable").alias("nullable"),
    ))
    ok = F.col("rec").isNotNull() & (F.size(bad) == 0)
    return staged.select(
        "contract_name",
        ok.alias("ok"),
        F.when(F.col("rec").isNotNull(), F.size("kinds")).cast("int").alias("field_count"),
        F.when(F.col("rec").isNotNull(), F.get(bad, 0).getField("name")).alias("first_bad_field"),
        F.when(ok, typed_fields).alias("fields"),
    )


def contract_check(contracts: DataFrame) -> DataFrame:
    """One row per contract: whether it is a usable flat record of supported
    types, its field count, and the first field with an unsupported type."""
    return _described(contracts).select("contract_name", "ok", "field_count", "first_bad_field")


def contract_fields(contracts: DataFrame) -> DataFrame:
    """One row per field of every valid contract, with its Spark type."""
    return (
        _described(contracts).filter("ok")
        .select("contract_name", F.posexplode("fields").alias("position", "f"))
        .select("contract_name", F.col("position").cast("int").alias("position"), "f.field_name",
                "f.spark_type", "f.nullable")
    )


def load_contracts(contracts: DataFrame, names: list[str]) -> dict[str, Contract]:
    """Check the named contracts and return their fields.

    Raises ContractError, before any data is read, when a named contract is
    absent or not usable. Only the contracts' descriptions (metadata, a few
    rows) reach the driver, in a single pass.
    """
    rows = {r.contract_name: r for r in
            _described(contracts.filter(F.col("contract_name").isin(names))).collect()}
    missing = [n for n in names if n not in rows]
    if missing:
        raise ContractError(f"contracts not found: {missing}")
    bad = {n: rows[n].first_bad_field for n in names if not rows[n].ok}
    if bad:
        raise ContractError(f"contracts not usable (first unsupported field): {bad}")
    return {n: Contract(n, tuple(Field(f.field_name, f.spark_type, f.nullable) for f in rows[n].fields))
            for n in names}


def contract_from_ddl(name: str, ddl: str) -> Contract:
    """Build a contract directly from ``"a INT, b STRING"`` (useful in tests and
    for jobs whose schema is fixed in code)."""
    fields = []
    for part in ddl.split(","):
        fname, ftype = part.strip().split()
        fields.append(Field(fname, ftype.upper(), True))
    return Contract(name, tuple(fields))
