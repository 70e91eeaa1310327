"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet").select(*columns)


def carried(rows: DataFrame, text: str = "text", within_row: bool = True) -> DataFrame:
    """``(row, text)``: every column of ``rows`` in one struct, next to the text to work on.
    Unless ``within_row`` is set, the struct leaves the text out."""
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if within_row or c != text]).alias("row"),
                       F.col(f"`{text}`").cast("string").alias("text"))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = 8 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` text bytes, so that
    many long texts never stand in memory together; a null text is empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column(batch.schema.get_field_index(column))
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            part = batch.slice(start, stop - start)
            binary = part.column(part.schema.get_field_index(column)).cast(pa.binary())
            yield part, [t or b"" for t in binary.to_pylist()]
            start = stop


def extended(batch: pa.RecordBatch, drop: str = "text", **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` without ``drop`` and with ``columns`` added."""
    kept = [n for n in batch.schema.names if n != drop]
    arrays = [batch.column(batch.schema.get_field_index(n)) for n in kept]
    return pa.RecordBatch.from_arrays(arrays + list(columns.values()), names=kept + list(columns))


def spell_schema(frame: DataFrame, columns: str) -> str:
    """A schema string: the carried ``row`` of ``frame`` followed by ``columns``."""
    return f"row {frame.schema['row'].dataType.simpleString()}, {columns}"


def id_remainder(doc_id: str, parts: int) -> Column:
    """A document's fold, from 0 to ``parts - 1``: the CRC-32 of its id as text, by remainder."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(text, label)`` of at most ``limit`` labelled rows, chosen by the hash of their id."""
    chosen = labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
