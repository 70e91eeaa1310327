"""Benchmark decontamination over a distributed positional inverted index.

The index is split by document: every slice of training texts stores, for each
word that the test items use, the list of positions where it stands. A test
phrase is answered from its rarest word in that slice: that word's positions,
less its offset in the phrase, are the possible starts, which are then
intersected with the other words' positions less theirs. What is left are exact
matches. A phrase whose words all stand near one of its rarest word's positions,
in any order, is a proximity match.

Documents are never shuffled and each yields one row. Test items are sent to
the tasks in blocks of bounded size, one pass each, so a test set of any size
is matched whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import carried, read_table, text_slices

# Keeps 0-9, a-z and every non-ASCII byte, lower-cases A-Z, and turns the rest into blanks.
WORD_BYTES = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256))
MATCHES = "array<struct<start:int,stop:int,item:string>>"
ABSENT, PAD = -2, -1


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The windows of ``size`` words of the test items, as rows of word numbers.

    An item of fewer words is one window; an item without words has none."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.numbers: dict[bytes, int] = {}
        self.items, owners, rows = [i for i, _ in items], [], []
        for owner, (_, text) in enumerate(items):
            ids = [self.numbers.setdefault(w, len(self.numbers)) for w in words(text)]
            for start in range(max(1, len(ids) - size + 1) if ids else 0):
                window = ids[start:start + size]
                rows.append(window + [PAD] * (size - len(window)))
                owners.append(owner)
        self.windows = np.array(rows, np.int32).reshape(-1, size)
        self.owners = np.array(owners, np.int64)
        self.lengths = (self.windows != PAD).sum(1)


class Postings:
    """Positions of the phrases' words in some texts, which stand one after
    another with a gap that no match can bridge."""

    def __init__(self, texts: list[bytes], numbers: dict[bytes, int], gap: int):
        parts, self.counts = [], []
        for text in texts:
            found = words(text)
            self.counts.append(len(found))
            parts.append(np.fromiter(map(numbers.get, found, repeat(ABSENT)), np.int32, len(found)))
            parts.append(np.full(gap, ABSENT, np.int32))
        self.stream = np.concatenate(parts)
        self.first = np.cumsum([0, *[n + gap for n in self.counts]])
        places = np.flatnonzero(self.stream >= 0)
        order = np.argsort(self.stream[places], kind="stable")
        self.places = places[order]
        self.lists = np.searchsorted(self.stream[self.places], np.arange(len(numbers) + 1))
        self.keys = self.stream[self.places].astype(np.int64) * len(self.stream) + self.places

    def search(self, phrases: Phrases, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(window, start)`` of exact matches, and ``(window, place)`` of proximity matches."""
        sizes = np.append(np.diff(self.lists), np.iinfo(np.int64).max)  # the last one stands for padding
        frequency = sizes[phrases.windows]
        offset = frequency.argmin(1)
        rarest = frequency.min(1)
        live = np.flatnonzero(rarest > 0)
        times = rarest[live]
        window = np.repeat(live, times)
        step = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        place = self.places[self.lists[phrases.windows[window, offset[window]]] + step]
        start, exact, near = place - offset[window], window, window
        inside = (start >= 0) & (start + phrases.lengths[window] <= len(self.stream))
        exact, start = exact[inside], start[inside]
        for k in range(phrases.windows.shape[1]):
            word = phrases.windows[exact, k]
            same = (word == PAD) | (self.stream[np.minimum(start + k, len(self.stream) - 1)] == word)
            exact, start = exact[same], start[same]
            word = phrases.windows[near, k].astype(np.int64) * len(self.stream)
            found = np.searchsorted(self.keys, word + np.maximum(place - reach, 0))
            found = self.keys[np.minimum(found, len(self.keys) - 1)]
            close = (word < 0) | (abs(found - word - place) <= reach)
            near, place = near[close], place[close]
        return exact, start, near, place


def _runs(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Overlapping or touching spans of the same owner, joined."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    new = np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] > stop[:-1])]
    return zip(owner[new].tolist(), start[new].tolist(), np.maximum.reduceat(stop, np.flatnonzero(new)).tolist())


def item_blocks(items: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The distinct items in blocks of about ``block_bytes`` of text."""
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(text).alias("text")).dropna().distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        yield [(r.id, r.text.encode()) for r in rows]


def find_test_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", size: int = 10, slack: int = 10,
                       block_bytes: int = 16 << 20) -> DataFrame:
    """``(row, n_words, matches, near)`` for every document row.

    ``matches`` holds the word spans that windows of ``size`` consecutive item
    words cover, with the item's id; ``near`` the ids of items of which all
    words of some window stand within ``size + slack`` words of its rarest one.
    A null text has no words; items with a null id or text are ignored. Repeated
    rows each keep their row, and an empty table of items matches nothing."""
    reach = size + slack
    rows = carried(docs, text).select(
        "row", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"),
        F.array().cast("array<string>").alias("near"))
    spark = docs.sparkSession
    for block in item_blocks(items, item_id, item_text, block_bytes):
        shared = spark.sparkContext.broadcast(Phrases(block, size))

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            phrases = shared.value
            for batch, texts in text_slices(batches):
                index = Postings(texts, phrases.numbers, reach + 1)
                matches, near = batch.column(3).to_pylist(), batch.column(4).to_pylist()
                if len(phrases.windows) and len(index.places):
                    window, start, near_window, place = index.search(phrases, reach)
                    doc = np.searchsorted(index.first, start, "right") - 1
                    owner = doc * len(phrases.items) + phrases.owners[window]
                    if len(owner):
                        for key, a, b in _runs(owner, start, start + phrases.lengths[window]):
                            d, item = divmod(key, len(phrases.items))
                            base = int(index.first[d])
                            matches[d].append({"start": a - base, "stop": b - base, "item": phrases.items[item]})
                    doc = np.searchsorted(index.first, place, "right") - 1
                    for key in np.unique(doc * len(phrases.items) + phrases.owners[near_window]).tolist():
                        d, item = divmod(key, len(phrases.items))
                        near[d].append(phrases.items[item])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(index.counts, pa.int64()),
                     pa.array(matches, batch.schema.field(3).type), pa.array(near, batch.schema.field(4).type)],
                    names=batch.schema.names)

        rows = rows.mapInArrow(match, rows.schema)
    return rows.drop("text")


def covered_words(matches: str):
    """How many words the spans of ``matches`` cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))

    def add(seen, span):
        more = F.greatest(span.stop - F.greatest(span.start, seen.upto), F.lit(0))
        return F.struct((seen.n + more).alias("n"), F.greatest(seen.upto, span.stop).alias("upto"))

    return F.aggregate(F.array_sort(matches), start, add).n


def clean_documents(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no exact passage of ``items``."""
    return find_test_passages(docs, items, text).filter(F.size("matches") == 0).select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside ten-word windows of benchmark
    items, and which items those are."""
    found = find_test_passages(read_table(spark, data_dir, "documents", "doc_id", "text").select("doc_id", "text"),
                               read_table(spark, data_dir, "benchmark", "item_id", "text"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item)))
    return found.withColumn("items", items).withColumn("n_hit", covered_words("matches")).select(
        "row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near").cast("long").alias("n_near_items"))
