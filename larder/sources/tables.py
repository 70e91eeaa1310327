"""Reading the landed line tables and warehouse tables.

A landed line table has one row per physical line of a landed text file:
``(file_name, line_no, landed_at, line)``. The same shape is produced from raw
text files by :func:`read_text_files`, so jobs run alike over a catalog copy
or the files themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["file_name", "line_no", "landed_at", "line"]

# The four landed line tables of the menu product and the contract that types each.
MENU_TABLES = {
    "menu_csv": "menu",
    "menu_page_csv": "menu_page",
    "menu_item_csv": "menu_item",
    "dish_csv": "dish",
}


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet",
               columns: list[str] | None = None) -> DataFrame:
    """A table stored as ``{data_dir}/{name}.{fmt}``; ``columns`` prunes the scan."""
    df = spark.read.format(fmt).load(f"{data_dir}/{name}.{fmt}")
    return df.select(*columns) if columns else df


def read_catalog(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """A catalog (warehouse) table by name; ``columns`` prunes the scan."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def spread(df: DataFrame, small_bytes: int = 1 << 30) -> DataFrame:
    """Deal out an input of at most ``small_bytes`` that arrives in fewer
    partitions than the cluster has cores (a few large row groups), so that its
    lines are parsed in parallel. Anything larger keeps its scan partitions and
    is never shuffled for this."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size > small_bytes or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed line table, spread for parallel parsing."""
    return spread(read_table(spark, data_dir, name, columns=LINE_COLUMNS))


def read_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "avro_contracts", columns=["contract_name", "avsc"])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files alone (``line``); large files are split over tasks."""
    return spark.read.option("lineSep", "\n").text(path).select(F.regexp_replace("value", r"\r$", "").alias("line"))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as a line table; ``landed_at`` is a file's modification time.

    Large files are split over tasks. Lines are numbered within their split, and
    the splits before it in the file, of which there is one summary row each, add their counts.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.regexp_replace("value", r"\r$", "").alias("line"),
        F.monotonically_increasing_id().alias("id"))
    earlier = Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "start").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "file_name", "start", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(splits, ["file_name", "start"]).select(
        "file_name", (F.col("id") + F.col("shift")).alias("line_no"), "landed_at", "line")
