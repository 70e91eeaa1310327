"""Ingestion jobs: contract checks, typed tables under each policy, rejects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.ingest import assert_no_bad_lines, line_verdicts, reject_lines, type_lines
from larder.plans.menu_tables import builtin_contract, stored_contracts, typed
from larder.session import fresh_output_dir
from larder.sources.contracts import contract_check as check_contracts
from larder.sources.contracts import contract_fields as list_contract_fields
from larder.sources.sinks import avro_schema, read_avro, write_avro, write_parquet
from larder.sources.tables import MENU_TABLES, read_contracts, read_lines

# The item table's required field: an item without a dish id is not ingested.
ITEM_REQUIRED = ("dish_id",)


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored contract: usable flat record, field count, first bad field."""
    return check_contracts(read_contracts(spark, data_dir))


def contract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed columns of every usable contract."""
    return list_contract_fields(read_contracts(spark, data_dir))


def _contract_columns(df: DataFrame, table: str) -> DataFrame:
    return df.select(*builtin_contract(MENU_TABLES[table]).names)


def dish_ingest_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish lines typed in the plain dialect (quotes are text, trailing empty tokens vanish)."""
    return _contract_columns(typed(spark, data_dir, "dish_csv", dialect="plain"), "dish_csv")


def dish_ingest_lenient(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dish lines typed by the stored dish contract, malformed lines dropped,
    unparseable cells null; published as Avro with nullable fields."""
    contract = stored_contracts(spark, data_dir, ["dish"])["dish"]
    rows = typed(spark, data_dir, "dish_csv", contract).select(*contract.names)
    return _publish_avro(spark, rows, contract, out_dir or fresh_output_dir(spark, "dish"))


def dish_ingest_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient dish lines without header lines repeating the field names."""
    contract = stored_contracts(spark, data_dir, ["dish"])["dish"]
    return typed(spark, data_dir, "dish_csv", contract, skip_header=True).select(*contract.names)


def dish_ingest_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient dish lines whose id and appearance count both parsed."""
    contract = stored_contracts(spark, data_dir, ["dish"])["dish"]
    rows = typed(spark, data_dir, "dish_csv", contract).select(*contract.names)
    return rows.dropna(subset=["id", "times_appeared"])


def menu_ingest_strict(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Menu lines typed strictly: every line is validated first and any bad
    line fails the job before a row is published."""
    contract = stored_contracts(spark, data_dir, ["menu"])["menu"]
    lines = read_lines(spark, data_dir, "menu_csv")
    assert_no_bad_lines(lines, contract)
    rows = type_lines(lines, contract, policy="strict").select(*contract.names)
    return _publish_avro(spark, rows, contract, out_dir or fresh_output_dir(spark, "menu"), nullable=False)


def menu_page_ingest_lenient(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Menu page lines typed leniently and published with nullable fields."""
    contract = stored_contracts(spark, data_dir, ["menu_page"])["menu_page"]
    rows = typed(spark, data_dir, "menu_page_csv", contract).select(*contract.names)
    return _publish_avro(spark, rows, contract, out_dir or fresh_output_dir(spark, "menu_page"))


def menu_item_ingest_required(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Menu item lines typed leniently, dropping lines with an empty dish id."""
    contract = stored_contracts(spark, data_dir, ["menu_item"])["menu_item"]
    rows = typed(spark, data_dir, "menu_item_csv", contract, required=ITEM_REQUIRED).select(*contract.names)
    return _publish_avro(spark, rows, contract, out_dir or fresh_output_dir(spark, "menu_item"))


def _publish_avro(spark: SparkSession, rows: DataFrame, contract, path: str, nullable: bool = True) -> DataFrame:
    schema = avro_schema(contract, nullable=nullable)
    write_avro(rows, path, schema)
    return read_avro(spark, path).select(*[F.col(f.name).cast(f.spark_type) for f in contract.fields])


def rejects_frame(spark: SparkSession, data_dir: str, contracts: dict) -> DataFrame:
    """Rejected lines of the four menu tables (reason and field per failure)."""
    parts = []
    for table, name in MENU_TABLES.items():
        required = ITEM_REQUIRED if name == "menu_item" else ()
        parts.append(reject_lines(read_lines(spark, data_dir, table), contracts[name], table, required=required))
    return reduce(DataFrame.unionByName, parts)


def ingest_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine every failing line of the four menu tables, written as its
    own table next to the typed tables."""
    contracts = stored_contracts(spark, data_dir, list(MENU_TABLES.values()))
    path = f"{out_dir or fresh_output_dir(spark, 'rejects')}/rejects"
    write_parquet(rejects_frame(spark, data_dir, contracts), path)
    return spark.read.parquet(path)


def typed_tables_parquet_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the four leniently typed menu tables as Parquet and report the
    number of rows written per table (counted from the written files)."""
    contracts = stored_contracts(spark, data_dir, list(MENU_TABLES.values()))
    base = out_dir or fresh_output_dir(spark, "typed")
    counts = []
    for table, name in MENU_TABLES.items():
        contract = contracts[name]
        path = f"{base}/{name}"
        write_parquet(typed(spark, data_dir, table, contract).select(*contract.names), path)
        counts.append(spark.read.parquet(path).groupBy().count()
                      .select(F.lit(table).alias("table_name"), F.col("count").alias("rows_written")))
    return reduce(DataFrame.unionByName, counts)


def ingest_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed menu table: lines, lines typed by the lenient rules (items
    also need a dish id), lines rejected, and rejects per reason — a
    data-quality view of each landing, computed in one pass per table."""
    contracts = stored_contracts(spark, data_dir, list(MENU_TABLES.values()))
    reasons = ("empty", "field_count", "bad_value", "missing_required")
    parts = []
    for table, name in MENU_TABLES.items():
        required = ITEM_REQUIRED if name == "menu_item" else ()
        verdicts = line_verdicts(read_lines(spark, data_dir, table), contracts[name], required=required)
        parts.append(verdicts.agg(
            F.lit(table).alias("table_name"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if("kept").alias("typed_rows"),
            F.count_if(F.size("reasons") > 0).alias("rejected_lines"),
            *[F.sum(F.size(F.array_remove(F.transform("reasons", lambda x: x == F.lit(r)), False)))
              .cast("bigint").alias(r) for r in reasons],
        ))
    return reduce(DataFrame.unionByName, parts)


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "contract_check",
    "contract_fields",
    "dish_ingest_plain",
    "dish_ingest_lenient",
    "dish_ingest_skip_header",
    "dish_ingest_complete",
    "menu_ingest_strict",
    "menu_page_ingest_lenient",
    "menu_item_ingest_required",
    "ingest_rejects",
    "typed_tables_parquet_publish",
    "ingest_quality_summary",
)
