"""Deletion of repeated runs of text, by exact comparison of word ranges.

A run is repeated where an earlier place holds the same ``min_words`` consecutive
words; white space and line breaks don't count. Comparing the range that starts at
each word would shuffle more than the texts themselves, so ranges are sifted first,
by winnowing:

1. Of the lines (``line_words`` consecutive words) within a range, the one with the
   least hash stands for it. Equal ranges have equal lines, so a range whose line
   stands nowhere else is no repeat. Neighbouring ranges mostly share their line,
   so there are few lines to count.
2. Lines found more than once are marked in a bitmap of fixed size, which every task
   gets. Two lines may share a bit: that lets some more ranges through, and loses none.
3. The ranges that remain meet by the hash of all their words. All but the first one
   are deleted, whatever texts they stand in and whatever surrounds them.

Ranges that repeat within a task are settled there and leave one row for the shuffle,
so a passage that a third of all texts share meets in no more rows than there are tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import carried, read_table, text_slices

BASE, BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) | np.uint64(1)
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BITMAP_BITS = 27
SLICE = 1 << 20
RANGE_COLUMNS = ["hash", "doc", "digest", "start", "stop"]
RANGE_SCHEMA = "hash long, doc long, digest long, start int, stop int"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


@lru_cache(1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers for texts of an ordinary slice, which a task needs again and again."""
    return _powers(SLICE + SLICE // 4)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    bases = (np.r_[np.uint64(1), np.full(n, base, np.uint64)] for base in (BASE, BASE_INVERSE))
    return tuple(np.cumprod(b, out=b) for b in bases)


def _range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:stop]`` for every range, from one running sum."""
    powers, inverse = _slice_powers()
    if len(values) >= len(powers):
        powers, inverse = _powers(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return _mixed((sums[stops] - sums[starts]) * inverse[starts])


def window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The place of the least value in every ``window`` neighbouring ones, in time that doesn't depend on the window.

    The least value up to each place is taken within blocks of one window, forwards and backwards;
    every window is the end of one block and the beginning of the next."""
    bits = np.uint64(window.bit_length())
    place = np.arange(len(values), dtype=np.uint64)
    span = np.uint64((1 << int(bits)) - 1)
    # The lowest bits of each value make way for its place, which is unique within a window.
    keyed = np.full(-(-len(values) // window) * window, ~np.uint64(0))
    keyed[:len(values)] = (values & ~span) | (place & span)
    blocks = keyed.reshape(-1, window)
    forwards = np.minimum.accumulate(blocks, 1).ravel()
    backwards = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    first = place[:max(0, len(values) - window + 1)]
    least = np.minimum(backwards[:len(first)], forwards[window - 1:window - 1 + len(first)])
    return (first + ((least - first) & span)).astype(np.int64)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, and the number of words of each text."""
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    blank = BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    stops = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, ends, "right"), prepend=0)
    return _range_hashes(BYTE_VALUES[data], starts, stops), counts


def ranges_and_lines(words: np.ndarray, counts: np.ndarray, min_words: int, line_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every range of ``min_words`` words within one text, the first
    word of the line that stands for it, and that line's hash."""
    doc = np.repeat(np.arange(len(counts)), counts)
    if len(words) < min_words:
        none = np.zeros(0, np.int64)
        return none, none, none
    begin = np.arange(len(words) - line_words + 1)
    lines = _range_hashes(words, begin, begin + line_words)
    ranges = np.flatnonzero(doc[:len(words) - min_words + 1] == doc[min_words - 1:])
    at = window_minima(lines, min_words - line_words + 1)[ranges]
    return ranges, at, lines[at].view(np.int64)


def repeated_lines(docs: DataFrame, min_words: int, line_words: int) -> np.ndarray:
    """A bitmap, in bytes, of the lines that stand for ranges in more than one place."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, limit=SLICE):
            _, at, line = ranges_and_lines(*word_hashes(texts), min_words, line_words)
            # Ranges that share a line follow each other.
            own = line[np.r_[True, at[1:] != at[:-1]]] if len(at) else line
            found, times = np.unique(own, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times > 1)], names=["line", "more"])

    lines = docs.select("text").mapInArrow(count, "line long, more boolean")
    repeated = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("more").alias("more")).filter("n > 1 OR more")
    bit = F.col("line").bitwiseAND((1 << BITMAP_BITS) - 1)
    marks = repeated.groupBy(F.shiftright(bit, 6).cast("int").alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(line & 63 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[marks["at"].to_numpy()] = marks["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _later(rows: dict[str, np.ndarray], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """For ranges sorted by hash and place: which ones repeat an earlier range, and which are the first of their hash.

    In one text, a range repeats only what stands wholly before it."""
    new = np.r_[True, rows["hash"][1:] != rows["hash"][:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    same_text = (rows["doc"] == rows["doc"][first]) & (rows["digest"] == rows["digest"][first])
    return ~new & (~same_text | (rows["start"] - rows["start"][first] >= min_words)), new


def _table(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(rows[c]).cast(t) for c, t in zip(RANGE_COLUMNS, types)], names=RANGE_COLUMNS)


def _joined(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Found runs, joined where they overlap in one text. Each gets a hash of its own, to spread them."""
    order = np.lexsort((rows["start"], rows["digest"], rows["doc"]))
    doc, digest, start, stop = (rows[c][order] for c in RANGE_COLUMNS[1:])
    # Runs of one call are equally long, so each one's end is the latest so far.
    begins = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (digest[1:] != digest[:-1]) | (start[1:] > stop[:-1])][:len(doc)])
    ends = np.r_[begins[1:], len(doc)][:len(begins)] - 1
    doc, digest, start, stop = doc[begins], digest[begins], start[begins], stop[ends]
    spread = _mixed(doc.astype(np.uint64) * np.uint64(BASE) + start.astype(np.uint64)).view(np.int64)
    return dict(zip(RANGE_COLUMNS, (spread, doc, digest, start, stop)))


def repeated_runs(docs: DataFrame, min_words: int = 50, line_words: int = 20, settle_bytes: int = 32 << 20) -> DataFrame:
    """``(doc, digest, start, stop)``: word ranges of ``min_words`` or more that an earlier place holds too.

    ``docs`` has ``doc`` (a long that orders texts), ``digest`` (tells texts of one id apart) and
    ``text``. It is read twice, the first time at once."""
    bitmap = docs.sparkSession.sparkContext.broadcast(repeated_lines(docs, min_words, line_words))

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, held, size = bitmap.value, [], 0

        def settle() -> Iterator[pa.RecordBatch]:
            rows = {c: np.concatenate([h[c] for h in held]) for c in RANGE_COLUMNS}
            if not len(rows["hash"]):
                return
            order = np.lexsort((rows["start"], rows["digest"], rows["doc"], rows["hash"]))
            rows = {c: v[order] for c, v in rows.items()}
            later, _ = _later(rows, min_words)
            yield _table(_joined({c: v[later] for c, v in rows.items()}))
            # A range that is left has no end yet.
            left = {c: v[~later] for c, v in rows.items()} | {"stop": np.zeros(np.count_nonzero(~later), np.int64)}
            for i in range(0, len(left["hash"]), 100_000):
                yield _table({c: v[i:i + 100_000] for c, v in left.items()})

        for batch, texts in text_slices(batches, limit=SLICE):
            words, counts = word_hashes(texts)
            start, _, line = ranges_and_lines(words, counts, min_words, line_words)
            bit = line & ((1 << BITMAP_BITS) - 1)
            start = start[marked[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1]
            own = np.repeat(np.arange(len(texts)), counts)[start]
            place = start - (np.cumsum(counts) - counts)[own]
            doc, digest = (batch.column(i).to_numpy()[own] for i in (0, 1))
            held.append(dict(zip(RANGE_COLUMNS, (_range_hashes(words, start, start + min_words).view(np.int64), doc, digest,
                                                 place, place + min_words))))
            size += sum(map(len, texts))
            if size > settle_bytes:
                yield from settle()
                held, size = [], 0
        if held:
            yield from settle()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            rows = {c: batch.column(i).to_numpy().astype(np.int64) for i, c in enumerate(RANGE_COLUMNS)}
            found = rows["stop"] > 0
            settled = {c: v[found] for c, v in rows.items()}
            rows = {c: v[~found] for c, v in rows.items()}
            if len(rows["hash"]):
                if first is not None:  # the hash's first range may stand in the batch before
                    rows = {c: np.concatenate([first[c], v]) for c, v in rows.items()}
                later, new = _later(rows, min_words)
                last = np.flatnonzero(new)[-1]
                first = {c: v[last:last + 1].copy() for c, v in rows.items()}
                rows["stop"] = rows["start"] + min_words
                settled = {c: np.concatenate([v, rows[c][later]]) for c, v in settled.items()}
            yield _table(settled).select(RANGE_COLUMNS[1:])

    ranges = docs.select("doc", "digest", "text").mapInArrow(select, RANGE_SCHEMA)
    return ranges.repartition("hash").sortWithinPartitions("hash", "doc", "digest", "start").mapInArrow(
        compare, "doc long, digest long, start int, stop int")


def without_runs(text: bytes, runs: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the words in ``runs``, and how many these are."""
    joined: list[list[int]] = []
    for start, stop in sorted(runs):
        if joined and start <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], stop)
        else:
            joined.append([start, stop])
    if not joined:
        return text, 0
    blank = BLANK[np.frombuffer(b" " + text, np.uint8)]
    starts = [*np.flatnonzero(blank[:-1] & ~blank[1:]).tolist(), len(text)]
    kept, at = [], 0
    for start, stop in joined:
        kept.append(text[at:starts[start]])
        at = starts[stop]
    return b"".join([*kept, text[at:]]), sum(b - a for a, b in joined)


def _order(column: str, kind: str) -> Column:
    whole = kind in ("byte", "short", "integer", "long")
    return F.coalesce(F.col(column).cast("long") if whole else F.xxhash64(column), F.lit(2**63 - 1))


def remove_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_words: int = 50,
                         line_words: int = 20) -> DataFrame:
    """``(row, new_text, n_removed)`` for every row of ``docs``.

    Of a run of ``min_words`` or more words that several places hold, the one in the text with
    the least id stays (ids that aren't whole numbers are ordered by their hash, null ids come last). Rows
    with equal id and text are one document and stay equal. White space is free to differ; a null text stays
    null, and a text that is one long copy becomes empty. ``docs`` must be stored or repeatable."""
    rows = carried(docs, text).select("row", "text", _order(f"row.{doc_id}", docs.schema[doc_id].dataType.typeName()).alias("doc"),
                                      F.xxhash64("text").alias("digest"))
    runs = repeated_runs(rows.select("doc", "digest", "text"), min_words, line_words)
    listed = runs.groupBy("doc", "digest").agg(F.collect_set(F.struct("start", "stop")).alias("runs"))
    # The text is shuffled once, within its row.
    joined = rows.drop("text").join(listed, ["doc", "digest"], "left").select(
        "row", F.col("row").getField(text).cast("string").alias("text"), "runs")

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            results = []
            for value, found, known in zip(texts, batch.column(2).to_pylist(), batch.column(1).is_valid().to_pylist()):
                new, removed = without_runs(value, [(r["start"], r["stop"]) for r in found or ()])
                results.append((new if known else None, removed))
            new, removed = zip(*results)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(new, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())],
                                             names=["row", "new_text", "n_removed"])

    return joined.mapInArrow(delete, f"row {rows.schema['row'].dataType.simpleString()}, new_text string, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of 50 or more words that an earlier document, or an
    earlier place in the same one, holds."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", "text")
    return remove_repeated_runs(docs).select("row.doc_id", F.col("new_text").alias("text"), "n_removed")
