"""Whitening of embeddings, with a covariance weighted by multiplicity.

Vectors are put on a grid of whole numbers first, so many rows share one vector.
Equal vectors are grouped, and everything costly is done once for each distinct
one: sums, products and projections weigh it by its number of copies. A last join
hands each row its vector's result.

Sums are exact, because they are taken over integers. Each vector is centred
before it is multiplied: ``n * x - S`` is a whole number, so large coordinates
lose no digits. Tasks add up their part of the covariance, and only the finished
matrix, whose size depends on the length of a vector alone, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_table
from larder.llm.vectors import check_lengths, digest, is_finite, matrix, others
from larder.session import materialize


def on_grid(vector: Column, steps: int = 64, shift: int = 1_000_000) -> Column:
    """Every entry as a whole number: ``floor(steps * entry) + shift``."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps) + F.lit(shift).cast("long"))


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of matrices of which every task has given its part as ``(line, entries)``."""
    entries = parts.select("line", F.posexplode("entries").alias("place", "entry"))
    total = entries.groupBy("line", "place").agg(F.sum("entry").alias("entry")).orderBy("line", "place")
    lines = total.groupBy("line").agg(F.sort_array(F.collect_list(F.struct("place", "entry"))).alias("entries"))
    return np.array([[e.entry for e in r.entries] for r in lines.orderBy("line").collect()])


def _sums(distinct: DataFrame) -> np.ndarray:
    """Per dimension, the exact sum over all vectors, copies included."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + batch.column(0).to_numpy() @ matrix(batch, "x")
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([total])], names=["line", "entries"])

    return _added(distinct.select("weight", "x").mapInArrow(add, "line long, entries array<long>"))[0]


def _products(distinct: DataFrame, column: str, n: int, sums: np.ndarray | None = None) -> np.ndarray:
    """The covariance of ``column`` over all vectors, copies included. Without ``sums`` the
    column is centred already."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                centred = matrix(batch, column)
                if sums is not None:
                    centred = (n * centred - sums) / n
                total = total + (centred * batch.column(0).to_numpy()[:, None]).T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))], names=["line", "entries"])

    parts = distinct.select("weight", column).mapInArrow(multiply, "line long, entries array<double>")
    return _added(parts) / n


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 32, count_copies: bool = True) -> DataFrame:
    """``(row, n, deviation, whitened, explained, identity_error)`` for every row with a usable vector.

    ``row`` holds the other columns. ``whitened`` lists the vector's coordinates along the
    ``components`` directions of most variance, each scaled to variance one, and ``explained`` their
    shares of all variance. ``n`` is the number of vectors fitted, ``deviation`` the squared
    distance of ``n`` times the grid vector from the sum of all (null where no long can hold it) and
    ``identity_error`` the largest entry by which the covariance of the result differs from the
    identity. With ``count_copies`` off, each distinct vector weighs one in the fit.

    Rows whose vector is null or holds a null or non-finite entry are left out; repeated rows stay
    repeated. Directions without variance have no coordinate, so vectors that are all equal, or a
    single one, get empty lists. Vectors of different lengths are an error; no vectors give no rows.
    """
    usable = rows.filter(is_finite(F.col(f"`{vector}`"))).select(others(rows, vector), on_grid(F.col(f"`{vector}`")).alias("x"))
    weight = F.count(F.lit(1)) if count_copies else F.max(F.lit(1).cast("long"))
    distinct = materialize(usable.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    fit = distinct.agg(F.sum("weight").alias("n"), F.min(F.size("x")).alias("shortest"), F.max(F.size("x")).alias("longest")).first()
    check_lengths(fit.shortest, fit.longest)
    n = fit.n or 0
    scale, axes, shares = np.empty(0), np.empty((0, 0)), []
    sums = np.empty(0, np.int64)
    if n and fit.longest:
        sums = _sums(distinct)
        covariance = _products(distinct, "x", n, sums)
        values, axes = np.linalg.eigh(covariance)
        order = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * np.trace(covariance)]
        axes = axes[:, order]
        axes = axes * np.sign(axes[np.abs(axes).argmax(0), range(len(order))]) if order else axes
        scale, shares = np.sqrt(values[order]), (values[order] / np.trace(covariance)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            far = n * matrix(batch, "x") - sums
            fits = (far.astype(float) ** 2).sum(1) < 2.0 ** 63
            whitened = far / n @ axes / scale if len(scale) else np.empty((len(far), 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array((far ** 2).sum(1), mask=~fits), pa.array(list(whitened), pa.list_(pa.float64()))],
                names=["key", "weight", "deviation", "whitened"])

    results = materialize(distinct.select(digest(F.col("x")).alias("key"), "weight", "x").mapInArrow(
        project, "key binary, weight long, deviation long, whitened array<double>"), "whitened-vectors")
    error = float(np.abs(_products(results, "whitened", n) - np.eye(len(scale))).max()) if len(scale) else None
    return usable.select("row", digest(F.col("x")).alias("key")).join(results, "key").select(
        "row", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(s) for s in shares]).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings along the 32 directions of most variance, one row per vector and direction."""
    found = whiten(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"))
    return found.select("row.vec_id", "n", "deviation", "identity_error",
                        F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")
