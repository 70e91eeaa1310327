"""Helpers that the embedding operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    good = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(good, F.lit(False))


def digest(vector: Column) -> Column:
    """The SHA-256 of a vector's entries: 32 bytes that stand for it in joins."""
    return F.unhex(F.sha2(F.array_join(vector.cast("array<string>"), ","), 256))


def others(rows: DataFrame, vector: str) -> Column:
    """Every column of ``rows`` but the vector in one struct named ``row``; a table of vectors alone gives an empty text."""
    kept = [F.col(f"`{c}`") for c in rows.columns if c != vector]
    return (F.struct(*kept) if kept else F.lit("")).alias("row")


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    lists = batch.column(batch.schema.get_field_index(column))
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def check_lengths(shortest: int | None, longest: int | None) -> None:
    if shortest != longest:
        raise ValueError(f"vectors differ in length: from {shortest} to {longest} entries")
