"""Best-fit packing of tokenised documents by a linear grouping scheme.

Texts become token pieces of at most ``capacity`` tokens. Only how many pieces
there are of each length matters for packing, so the plan is made over that
histogram, which has at most ``capacity`` entries however many pieces there are:

1. lengths above ``small`` are put into groups of equal cardinality and rounded
   up to the greatest of their group (with no more lengths than groups, each
   length is its own group and nothing is lost);
2. for the few sizes left, the fullest configuration that holds the largest
   remaining size is found by subset sums and used as often as the counts allow;
3. actual pieces take the places of their group, by their rank within it;
4. small pieces go, largest first, where they leave the least room.

Ranks are computed in salted parts, so a length that most pieces have is spread
over many tasks, and a sequence never holds more than ``capacity`` pieces.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from base64 import b64decode
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.texts import carried, read_table, spell_schema, text_slices
from larder.session import materialize

# How byte-level BPE splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile(r"\s{100000}")
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long, ids binary"


@lru_cache
def load_encoder(path: str):
    """A function from a text to its token ids: ``path`` is a tokenizer's JSON
    file, or a byte-level BPE's file of ranks, which encodes about three times as fast.
    The JSON file of the same name beside the ranks lists the added tokens, which have no rank."""
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        with open(f"{path.removesuffix('.tiktoken')}.json", encoding="utf-8") as described:
            added = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        described = load_encoder(f"{path.removesuffix('.tiktoken')}.json")
        # The ranks' splitter gives up on very long runs of blanks; the other one doesn't.
        return lambda text: described(text) if LONG_BLANKS.search(text) else coder.encode(text, allowed_special="all")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", end_id: int = 2, capacity: int = 1024,
                 keep_ids: bool = True) -> DataFrame:
    """``(row, piece, start, length, ids_crc32, ids)``: each text's tokens and one
    ``end_id``, cut from its end into pieces of ``capacity``, so that only the first
    one may be shorter. ``row`` holds the columns but the text.

    ``ids`` are little-endian unsigned 32-bit numbers (null without ``keep_ids``).
    A null text is empty, and so one piece that holds only ``end_id``."""
    rows = carried(docs, text, within_row=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        for batch, texts in text_slices(batches, limit=2 << 20):
            owner, pieces = [], []
            for i, value in enumerate(texts):
                ids = np.array([*encode(value.decode("utf-8", "replace")), end_id], "<u4")
                starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
                for n, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    data = ids[a:b].tobytes()
                    owner.append(i)
                    pieces.append((n, a, b - a, zlib.crc32(data), data if keep_ids else None))
            columns = list(zip(*pieces))
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner)), *[pa.array(c, t) for c, t in zip(columns, types)]],
                names=["row", "piece", "start", "length", "ids_crc32", "ids"])

    return rows.mapInArrow(cut, spell_schema(rows, PIECE_COLUMNS))


def size_groups(counts: dict[int, int], small: int, groups: int) -> dict[int, int]:
    """The size that each length above ``small`` is rounded up to, and each other length itself."""
    large = sorted(n for n in counts if n > small)
    rounded = {n: n for n in counts}
    if len(large) > groups:
        share, members, held = sum(counts[n] for n in large) / groups, [], 0
        for n in large:
            members.append(n)
            held += counts[n]
            if held >= share or n == large[-1]:
                rounded.update(dict.fromkeys(members, n))
                members, held = [], 0
    return rounded


def _fullest(sizes: list[int], left: dict[int, int], room: int) -> list[int]:
    """The sizes, largest first, that fill ``room`` best without using any size more often than it is left."""
    sums, trail, mask = 1, [], (1 << (room + 1)) - 1
    for size in sizes:
        for _ in range(min(left[size], room // size)):
            more = sums | (sums << size) & mask
            if more == sums:
                break
            trail.append((size, sums))
            sums = more
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for size, before in reversed(trail):
        if not before >> total & 1:
            chosen.append(size)
            total -= size
    return chosen


def packing_plan(counts: dict[int, int], capacity: int, small: int) -> list[tuple[int, int, int, int]]:
    """Rows ``(size, first_rank, times, first_sequence)``: the pieces of ``size``
    ranked ``first_rank`` and on go one each into ``times`` sequences from ``first_sequence``."""
    left, used, plan = dict(counts), dict.fromkeys(counts, 0), []
    rooms: dict[int, list[tuple[int, int]]] = {}
    fresh = 0

    def place(size: int, times: int, sequence: int) -> None:
        plan.append((size, used[size], times, sequence))
        used[size] += times
        left[size] -= times

    large = sorted((n for n in counts if n > small), reverse=True)
    while large:
        top = large[0]
        left[top] -= 1
        chosen = [top, *_fullest(large, left, capacity - top)]
        left[top] += 1
        times = min(left[n] // chosen.count(n) for n in set(chosen))
        for size in chosen:
            place(size, times, fresh)
        rooms.setdefault(capacity - sum(chosen), []).append((fresh, times))
        fresh += times
        large = [n for n in large if left[n]]
    for size in sorted((n for n in counts if n <= small), reverse=True):
        while left[size]:
            room = min((r for r in rooms if r >= size), default=None)
            if room is None:
                each = capacity // size
                rooms[capacity] = [(fresh, -(-left[size] // each))]
                fresh += rooms[capacity][0][1]
                continue
            first, times = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
            taken = min(times, left[size])
            place(size, taken, first)
            rooms.setdefault(room - size, []).append((first, taken))
            if taken < times:
                rooms.setdefault(room, []).append((first + taken, times - taken))
    return plan


def pack(pieces: DataFrame, length: str = "length", capacity: int = 1024, small: int = 64, groups: int = 1024,
         salts: int = 256) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most ``capacity`` tokens.

    ``pieces`` must be stored or repeatable, lengths from 1 to ``capacity``. Columns named like the
    new ones are replaced. Equally long pieces are ranked by their hash, so a task that runs again ranks them alike."""
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    lengths = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    rounded = size_groups(lengths, small, groups)
    counts: dict[int, int] = {}
    for n, times in lengths.items():
        counts[rounded[n]] = counts.get(rounded[n], 0) + times
    plan = np.array(sorted(packing_plan(counts, capacity, small)), np.int64).reshape(-1, 4)
    sizes = np.zeros(capacity + 1, np.int64)
    sizes[list(rounded)] = list(rounded.values())

    body = F.struct(*[F.col(f"`{c}`") for c in kept])
    dealt = pieces.select(body.alias("body"), F.col(length).alias("length")).withColumn(
        "size", F.element_at(F.array(*[F.lit(int(n)) for n in sizes]), (F.col("length") + 1).cast("int")))
    dealt = dealt.withColumn("salt", F.pmod(F.xxhash64("body"), F.lit(salts)).cast("int"))
    before = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("size", "salt").count().select(
        "size", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("size", "salt").orderBy("length", F.xxhash64("body"))) - 1
    ranked = dealt.withColumn("within", within).join(bases, ["size", "salt"]).select(
        "body", "length", "size", (F.col("within") + F.col("base")).alias("rank"))
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, _, sequence = shared.value.T
        span = int(first.max(initial=0)) + 1
        for batch in batches:
            rank = batch.column(3).to_numpy(zero_copy_only=False)
            wanted = batch.column(2).to_numpy(zero_copy_only=False).astype(np.int64) * span + np.minimum(rank, span - 1)
            at = np.searchsorted(size * span + first, wanted, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sequence[at] + rank - first[at])],
                names=["body", "length", "sequence_id"])

    body_type = ranked.schema["body"].dataType.simpleString()
    placed = ranked.mapInArrow(assign, f"body {body_type}, length long, sequence_id long")
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("body.*", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32, sequence_id, offset)`` for every token piece of ``docs``."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer, keep_ids=False)
    stored = materialize(pieces.select("row.doc_id", "piece", "start", "length", "ids_crc32"), "token-pieces")
    return pack(stored)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens of a byte-level BPE with
    50,257 ids, which defaults to the one in the folder ``TOKENIZER_DIR``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer)
