"""SimHash near-duplicate groups, with pivot distance tables.

A text's fingerprint has a bit set where over half of its word shingles'
hashes have it set, so texts that share most shingles differ in few bits.
Two fingerprints are linked when they differ in at most ``distance`` bits;
groups are the connected components of those links.

Pairs to look at: fingerprints are cut into ``distance + 2`` blocks. Two that
differ in at most ``distance`` bits agree in at least two whole blocks, so
they meet under one of the block-pair keys. Within a key, each fingerprint has
a row of precomputed Hamming distances to reference fingerprints (pivots). By
the triangle inequality a pair whose rows differ by more than ``distance`` in
any coordinate can't be linked; the survivors are verified bit by bit.

A key shared by many fingerprints is dealt to several tasks as pairs of
chunks, so its size is bounded by no task's memory, and each chunk pair returns
a spanning forest of its links instead of every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import carried, extended, read_table, spell_schema, text_slices
from larder.operators.graph import components_of_pairs
from larder.session import materialize

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text: words are split at ASCII white
    space, A-Z are lower-cased, and a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b - 1], SEED) for a, b in zip(starts, ends[size - 1:])),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(row, fingerprint)`` for every row, without its text; the 64 bits are stored in a signed long.

    A null or blank text has fingerprint 0."""
    rows = carried(docs, text, within_row=False)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
            yield extended(batch, fingerprint=pa.array(bits.view(np.int64)))

    return rows.mapInArrow(add, spell_schema(rows, "fingerprint long"))


def _block_masks(blocks: int) -> list[int]:
    """For every pair of blocks, the mask of their bits."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [x | y for x, y in combinations(bits, 2)]


def _forest(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links among ``values`` (distinct fingerprints)."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS[None, :]).astype(np.int16)
    left = np.arange(len(values))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            near = np.abs(table[left] - table[i]).max(1) <= distance
            near[near] = np.bitwise_count(values[left[near]] ^ values[i]) <= distance
            for j in left[near].tolist():
                reached.append(j)
                yield int(values[i].view(np.int64)), int(values[j].view(np.int64))
            left = left[~near]


def linked_pairs(fingerprints: DataFrame, distance: int = 3, chunk: int = 2048) -> DataFrame:
    """``(a, b)``: links that connect the distinct ``fingerprint`` values of the
    frame exactly as all pairs within ``distance`` bits would."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _block_masks(distance + 2)])
    keyed = fingerprints.select("fingerprint", F.posexplode(masks).alias("part", "mask")).select(
        "fingerprint", "part", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("key"))
    crowded = keyed.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    mine = F.pmod(F.xxhash64("fingerprint"), chunks).cast("int")
    dealt = (
        keyed.join(crowded, ["part", "key"]).withColumn("chunks", chunks).withColumn("mine", mine)
        .select("part", "key", "fingerprint", "mine", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .select(F.xxhash64("part", "key", F.least("mine", "other"), F.greatest("mine", "other")).alias("task"), "fingerprint")
    )
    dealt = dealt.repartition("task").sortWithinPartitions("task")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tasks, values = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in _with_end(batches):
            last = batch is None
            if not last:
                tasks = np.concatenate([tasks, batch.column(0).to_numpy()])
                values = np.concatenate([values, batch.column(1).to_numpy().view(np.uint64)])
            if not len(tasks):
                continue
            # The last task of a batch may go on in the next one.
            cut = len(tasks) if last else int(np.searchsorted(tasks, tasks[-1]))
            starts = np.flatnonzero(np.r_[True, tasks[1:cut] != tasks[:cut - 1]]) if cut else []
            found = [pair for a, b in zip(starts, [*starts[1:], cut]) if b - a > 1
                     for pair in _forest(values[a:b], distance)]
            tasks, values = tasks[cut:], values[cut:]
            if found:
                a, b = np.array(found, np.int64).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``(row, fingerprint, root, component_id)``: the least document id that each
    document reaches over links, itself included. ``row`` holds the columns of
    ``docs`` but the text, and ``root`` is one fingerprint of the group, which tells
    groups apart even where ids repeat.

    Null and blank texts share fingerprint 0 and so one group. A null id never
    names a group unless all ids in it are null; repeated rows stay repeated.
    An empty table gives an empty result."""
    prints = materialize(with_fingerprints(docs, text, shingle_words), "simhash")
    return prints.join(_named_groups(prints, doc_id, distance), "fingerprint").select("row", "fingerprint", "root", "component_id")


def _named_groups(prints: DataFrame, doc_id: str, distance: int) -> DataFrame:
    """``(fingerprint, root, component_id)`` for every distinct fingerprint."""
    least = prints.groupBy("fingerprint").agg(F.min(F.col("row").getField(doc_id)).alias("least_id"))
    groups = components_of_pairs(linked_pairs(least, distance), "a", "b").select(
        F.col("node").alias("fingerprint"), F.col("component").alias("root"))
    rooted = least.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return rooted.join(named, "root").select("fingerprint", "root", "component_id")


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The row of ``docs`` with the least id of each near-duplicate group.

    Rows of one id but different texts are different documents, rows equal in both are
    one; a null id comes last."""
    texts = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    prints = materialize(with_fingerprints(texts, "text", shingle_words), "simhash")
    # Copies are reduced to one row per fingerprint before any join.
    first = prints.groupBy("fingerprint").agg(F.min(F.struct(F.col("row.id").isNull(), "row.id", "row.digest")).alias("kept"))
    least = first.join(_named_groups(prints, "id", distance), "fingerprint").groupBy("root").agg(F.min("kept").alias("kept"))
    kept = least.select(F.col("kept.id").alias("kept_id"), F.col("kept.digest").alias("kept_digest"))
    chosen = docs.join(kept, docs[doc_id].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs[text]) == kept["kept_digest"]), "left_semi")
    return chosen.dropDuplicates([doc_id, text])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: fingerprints of three-word
    shingles, linked at three or fewer differing bits."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    found = near_duplicate_groups(docs.select("doc_id", "text"))
    return found.select("row.doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
