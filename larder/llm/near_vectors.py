"""Near-duplicate embeddings: binary codes by iterative quantisation, multi-index tables, exact reranking.

Codes. The most varied directions of a sample of vectors are turned by a rotation, learnt in
turns: take the signs of the turned vectors as their codes, then take the rotation that brings
vectors closest to their codes. Each coordinate's sign is one bit. Vectors at a small angle differ in few bits.

Tables. A code is cut into eight blocks, and there is one table for every two blocks. Codes that
differ in at most six bits agree in two whole blocks, so they meet in a table under the same
key; of those that differ in more bits, most do. A pair that meets in several tables
counts in the first alone.

Reranking. Within a key, codes further apart than a set number of bits are passed over, and only
vectors with a partner left are fetched. Their cosines are computed in double precision, and
links are those that reach the threshold.

Equal vectors are one from the start. A key that many vectors share is dealt to several tasks as
pairs of chunks. A task returns for each vector the number of its links and one
member of its group, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import read_table
from larder.llm.vectors import check_lengths, digest, is_finite, matrix, others
from larder.operators.graph import components_of_pairs
from larder.session import materialize

BLOCKS = 8
TABLES = list(combinations(range(BLOCKS), 2))
# The blocks of which codes that meet in a table must differ, or they have met in an earlier one.
EARLIER = np.array([[block < second and block != first for block in range(BLOCKS)] for first, second in TABLES])


def without_near_copies(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors that have no earlier one at ``cosine`` or more. A large group of near copies
    would draw the centre to itself, and codes would tell its members apart."""
    kept = []
    for start in range(0, len(vectors), 1024):
        near = vectors[start:start + 1024] @ vectors[:start + 1024].T >= cosine
        kept.append(~np.tril(near, start - 1).any(1))
    return vectors[np.concatenate(kept)]


def learn_rotation(vectors: np.ndarray, bits: int = 64, rounds: int = 50, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """``(centre, axes)`` so that the signs of ``(vector - centre) @ axes`` are balanced binary codes
    close to the vectors: principal directions, rotated by iterative quantisation.

    The centre of few vectors is drawn to the origin, so that it never lies on a single one."""
    centre = vectors.sum(0) / (len(vectors) + bits)
    _, _, directions = np.linalg.svd(vectors - centre, full_matrices=False)
    directions = directions[:bits].T
    reduced = (vectors - centre) @ directions
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(directions.shape[1],) * 2))[0]
    for _ in range(rounds):
        codes = np.where(reduced @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(reduced.T @ codes)
        rotation = left @ right
    return centre, directions @ rotation


def _block_masks(bits: int) -> np.ndarray:
    """The bits of each block of a code, spread evenly over the blocks."""
    edges = [round(bits * i / BLOCKS) for i in range(BLOCKS + 1)]
    return np.array([(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], np.uint64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _tasks(batches: Iterator[pa.RecordBatch], rows: int = 128) -> Iterator[pa.RecordBatch]:
    """Batches of whole tasks from rows that are sorted by their first column, the task.

    Most tasks hold few rows, so those that follow each other share a batch of about ``rows`` rows. Only its
    last task may take a batch beyond that."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None  # of the rows held, and their last task
    for batch in batches:
        tasks = batch.column(0).to_numpy()
        if not len(tasks):
            continue
        edges = np.r_[0, np.flatnonzero(np.diff(tasks)) + 1, len(tasks)]
        at = 0
        if tasks[0] == last:  # goes on from the batch before
            at = 1
            held.append(batch.slice(0, int(edges[1])))
            size += int(edges[1])
        while at < len(edges) - 1:
            room = int(np.searchsorted(edges, edges[at] + rows - size, "right")) - 1
            if room <= at and held:
                yield pa.concat_batches(held)
                held, size = [], 0
                continue
            room = max(room, at + 1)
            held.append(batch.slice(int(edges[at]), int(edges[room] - edges[at])))
            size += int(edges[room] - edges[at])
            at = room
        last = tasks[-1]
    if held:
        yield pa.concat_batches(held)


def _meeting(task: pa.RecordBatch, masks: np.ndarray, radius: int) -> np.ndarray:
    """Which rows are pairs to look at: near codes of one task that meet in no earlier table, of
    different chunks where the task holds two."""
    number, codes = task.column(0).to_numpy(), task.column(2).to_numpy().view(np.uint64)
    chunk, place = task.column(3).to_numpy(), task.column(4).to_numpy()
    apart = codes[:, None] ^ codes[None, :]
    pairs = (np.bitwise_count(apart) <= radius) & (number[:, None] == number[None, :])
    np.fill_diagonal(pairs, False)
    a, b = np.nonzero(pairs)
    good = np.ones(len(a), bool)
    for block in range(BLOCKS):
        good &= ~EARLIER[place[a], block] | ((apart[a, b] & masks[block]) != 0)
    starts = np.flatnonzero(np.r_[True, number[1:] != number[:-1]])
    several = np.minimum.reduceat(chunk, starts) != np.maximum.reduceat(chunk, starts)
    good &= ~several[np.searchsorted(starts, a, "right") - 1] | (chunk[a] != chunk[b])
    pairs[a[~good], b[~good]] = False
    return pairs


def _groups(linked: np.ndarray) -> np.ndarray:
    """For every row, the least row that it reaches over links."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(1))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def deal(coded: DataFrame, masks: np.ndarray, chunk: int) -> DataFrame:
    """``(task, id, code, mine, place)``: codes that share a key of a table, by the tasks that compare them.

    Vectors whose key many share are dealt to tasks as pairs of chunks of about ``chunk`` rows."""
    keys = F.array(*[F.lit(int((masks[a] | masks[b]).view(np.int64))) for a, b in TABLES])
    keyed = coded.select("id", "group", "code", F.posexplode(keys).alias("place", "mask")).select(
        "id", "group", "code", "place", F.col("mask").bitwiseAND(F.col("code")).alias("key"))
    where = ["group", "place", "key"]
    crowded = keyed.groupBy(*where).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").withColumn("chunks", F.ceil(F.col("n") / chunk).cast("int"))
    mine, other = F.col("mine"), F.col("other")
    # There are many keys to a code. Spark sees the size of the codes only and would broadcast all keys.
    return (
        keyed.join(crowded.hint("merge"), where).withColumn("mine", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select(F.xxhash64(*where, F.least(mine, other), F.greatest(mine, other)).alias("task"), "id", "code", "mine", "place")
    )


def linked_vectors(distinct: DataFrame, cosine: float = 0.98, radius: int = 16, sample: int = 20_000,
                   chunk: int = 1024) -> tuple[DataFrame, DataFrame]:
    """``(id, links)`` and ``(a, b)``: for distinct vectors ``(id, group, copies, vector)``, how many vectors
    of their group each one is linked with, copies included, and pairs that connect just what the links connect.

    The rotation is learnt from ``sample`` vectors; all are searched."""
    lengths = distinct.agg(F.min(F.size("vector")).alias("shortest"), F.max(F.size("vector")).alias("longest")).first()
    check_lengths(lengths.shortest, lengths.longest)
    spark = distinct.sparkSession
    if not lengths.longest:
        return spark.createDataFrame([], "id long, links long"), spark.createDataFrame([], "a long, b long")
    learnt = distinct.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toArrow()
    units = _unit(np.array(learnt.column(0).to_pylist(), float))
    # Two near copies of one vector may be as far apart as this.
    centre, axes = learn_rotation(without_near_copies(units, 2 * cosine - 1))
    masks = _block_masks(axes.shape[1])
    weights = np.uint64(1) << np.arange(axes.shape[1], dtype=np.uint64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                bits = (_unit(matrix(batch, "vector")) - centre) @ axes >= 0
                codes = (bits * weights).sum(1, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(codes)], names=["id", "group", "code"])

    coded = materialize(distinct.select("id", "group", "vector").mapInArrow(encode, "id long, group long, code long"), "vector-codes")
    dealt = deal(coded, masks, chunk)

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _tasks(batches):
            near = np.flatnonzero(_meeting(task, masks, radius).any(1))
            if len(near):
                yield task.take(pa.array(near))

    columns = "task long, id long, code long, mine int, place int"
    sifted = materialize(dealt.repartition("task").sortWithinPartitions("task").mapInArrow(sift, columns), "vector-candidates")

    def rerank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in _tasks(batches):
            units = _unit(matrix(task, "vector"))
            linked = _meeting(task, masks, radius) & (units @ units.T >= cosine)
            near = np.flatnonzero(linked.any(1))
            if len(near):
                ids = task.column(1).take(pa.array(near))
                links = (linked @ task.column(5).to_numpy())[near]
                yield pa.RecordBatch.from_arrays([ids, pa.array(links), task.column(1).take(pa.array(_groups(linked)[near]))],
                                                 names=["id", "links", "root"])

    fetched = sifted.join(distinct.select("id", "copies", "vector"), "id").select("task", "id", "code", "mine", "place", "copies", "vector")
    found = materialize(fetched.repartition("task").sortWithinPartitions("task").mapInArrow(rerank, "id long, links long, root long"), "vector-links")
    return found.groupBy("id").agg(F.sum("links").alias("links")), found.filter("id != root").select(F.col("root").alias("a"), F.col("id").alias("b")).distinct()


def near_duplicate_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                           cosine: float = 0.98, **options) -> DataFrame:
    """``(row, n_links, component_id)`` for every row: how many other rows of its group have a vector at
    ``cosine`` or more, and the least key that it reaches over such links, its own included.

    ``row`` holds the columns but the vector. Rows without a group, and vectors that are null, zero or hold
    a null or non-finite entry, link with nothing. Rows of equal vectors are linked; a row that is repeated
    links with its copies. A null key names a component only if all its keys are null. Vectors of different
    lengths are an error; an empty table gives an empty result. ``options`` are those of :func:`linked_vectors`."""
    entries = F.col(f"`{vector}`")
    usable = is_finite(entries) & F.exists(entries, lambda c: c != 0) & F.col(f"`{group}`").isNotNull()
    place = F.when(usable, F.xxhash64(F.col(f"`{group}`").cast("string")))
    staged = rows.select(others(rows, vector), F.col(f"`{key}`").alias("key"), place.alias("group"), entries.alias("vector"))
    distinct = staged.filter("group IS NOT NULL").groupBy("group", "vector").agg(
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("least"))
    distinct = materialize(distinct.withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    links, pairs = linked_vectors(distinct, cosine, **options)
    joined = distinct.select("id", "group", digest(F.col("vector")).alias("digest"), "copies", "least").join(
        components_of_pairs(pairs, "a", "b").withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    results = joined.join(named, "component").join(links, "id", "left").select(
        "group", "digest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    mine = staged.select("row", "key", "group", F.when(F.col("group").isNotNull(), digest(F.col("vector"))).alias("digest"))
    return mine.join(results, ["group", "digest"], "left").select(
        "row", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "key").alias("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings with their links to others of the same label at a cosine of 0.98 or more; one of each group is kept."""
    found = near_duplicate_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    return found.select("row.vec_id", "n_links", "component_id", F.col("row.vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
