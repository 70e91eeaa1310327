"""Publishing results: Avro files, Parquet tables, text lines and catalog tables.

Every sink replaces its target, so re-running a job replaces its earlier
output instead of appending to it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.sources.contracts import Contract
from larder.sources.versions import new_folder

# Spark's built-in Avro data source, addressed by its class name: the short name
# "avro" is only registered when the separate spark-avro package is installed.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_SPARK_TO_AVRO = {
    "STRING": "string", "BOOLEAN": "boolean", "INT": "int",
    "BIGINT": "long", "FLOAT": "float", "DOUBLE": "double",
}


def avro_schema(contract: Contract, record_name: str | None = None, nullable: bool = True) -> str:
    """Avro schema JSON for a typed table; lenient tables use ``["null", T]`` unions
    because unparseable cells become null."""
    fields = []
    for f in contract.fields:
        t = _SPARK_TO_AVRO[f.spark_type]
        fields.append({"name": f.name, "type": ["null", t] if (nullable or f.nullable) else t})
    name = record_name or "".join(p.capitalize() for p in contract.name.split("_"))
    return json.dumps({"type": "record", "name": name, "fields": fields})


def write_avro(df: DataFrame, path: str, schema_json: str | None = None) -> None:
    writer = df.write.mode("overwrite").format(AVRO_FORMAT)
    if schema_json:
        writer = writer.option("avroSchema", schema_json)
    writer.save(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_lines(df: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row; nothing is quoted or escaped."""
    df.select(column).write.mode("overwrite").text(path)


def replace_table(df: DataFrame, table: str, path: str | None = None, bucket_by: tuple[str, ...] = (), buckets: int = 64) -> None:
    """Create the catalog table if absent, else replace all its rows in one step.

    The rows are written to a new folder, under ``path`` or beside the database's tables, and the table is then
    pointed to it. If the write fails or the run stops, the table keeps its former rows. Former
    folders stay, as running readers may need them. A table of other columns is not replaced.

    With ``bucket_by``, rows are stored by these keys in ``buckets`` sorted parts, so that joins, groupings and
    windows over the keys read the table without a shuffle. Replace such a table with the same keys and number."""
    spark = df.sparkSession
    if not path:
        database, _, name = table.rpartition(".")
        home = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
        path = f"{home}/{name}.versions"
    exists = spark.catalog.tableExists(table)
    if exists and [(f.name, f.dataType) for f in spark.table(table).schema] != [(f.name, f.dataType) for f in df.schema]:
        raise ValueError(f"{table} has other columns than the rows to put there")
    folder = new_folder(path)
    if bucket_by:
        # Only a catalog table can be written in buckets, so the rows of an existing table go to a draft
        # of it first, which the catalog then forgets.
        written = f"draft_{uuid.uuid4().hex}" if exists else table
        df.repartition(buckets, *bucket_by).write.bucketBy(buckets, *bucket_by).sortBy(*bucket_by).option("path", folder).saveAsTable(written)
        if exists:
            spark.sql(f"DROP TABLE {written}")
    else:
        df.write.parquet(folder)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    elif not bucket_by:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
    spark.catalog.refreshTable(table)


def read_table_fresh(spark: SparkSession, table: str) -> DataFrame:
    """A catalog table read after dropping any cached file listing of it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
