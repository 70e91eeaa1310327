"""Language-model scoring by prediction by partial matching.

A text's code length is the sum of its tokens' (white-space separated words and
one end). Each token is predicted in two steps:

1. by the two words before it, as this text used them earlier (adaptive);
2. failing that, byte by byte, by the ``ORDER`` bytes before each one, also over word
   boundaries, as the training texts continue them (pretrained). A context that never
   saw the byte escapes to the next shorter one, where the bytes it did see are ruled out.

Each step's escape has a probability of its own, so scores of all tokens sum to 1 at most.

All training texts count, and all that they hold. Byte runs and words are counted and
scored as tables. The most frequent ones are sent to every task, the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.texts import carried, id_remainder, read_table, text_slices
from larder.session import materialize

END = b""
FREQUENT = 400_000
ORDER = 5
SHARED_RUNS = 4_000_000
# Bytes of text that a task works on at a time: arrays of numbers take many times as much.
SLICE = 1 << 20


def count_words(docs: DataFrame, text: str = "text", training: str = "training") -> DataFrame:
    """``(word, count)``: every word of the rows of ``docs`` marked as ``training``, and how often they hold it."""
    rows = docs.filter(F.col(training)).select(F.col(text).cast("string").alias("text"))

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                          names=["word", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for _, texts in text_slices(batches):
            for value in texts:
                counts.update(value.lower().split())
                counts[END] += 1
            if len(counts) > 1_000_000:
                yield table(counts)
                counts = Counter()
        yield table(counts)

    return rows.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def byte_runs(texts: list[list[bytes]], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of some texts, given as words: the number made of the ``order`` bytes
    before it and itself, and which token it belongs to.

    A blank ends each word and a line feed each text; line feeds also stand before it."""
    start = b"\n" * order
    parts = [start + b" ".join([*words, b"\n"]) for words in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    runs = np.zeros(max(0, len(data) - order), np.int64)
    for i in range(order + 1):
        runs = runs << 8 | data[i:len(data) - order + i]
    firsts = np.cumsum([0, *map(len, parts)])[1:-1]
    own = np.ones(len(runs), bool)
    own[(firsts[:, None] - order + np.arange(order)).ravel()] = False
    runs = runs[own]
    ends = np.isin(runs & 255, (10, 32))
    return runs, np.cumsum(ends) - ends


def count_runs(docs: DataFrame, text: str = "text", training: str = "training") -> DataFrame:
    """``(run, count)``: every byte run of ``docs``, and how often the rows marked as ``training`` hold it."""
    rows = docs.select(F.col(text).cast("string").alias("text"), F.col(training).alias("training"))

    def merged(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        runs, place = np.unique(np.concatenate([r for r, _ in held]), return_inverse=True)
        return runs, np.bincount(place, np.concatenate([n for _, n in held]), len(runs)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch, texts in text_slices(batches, limit=SLICE):
            learn = batch.column(1).to_pylist()
            for wanted in (True, False):
                chosen = [t.lower().split() for t, flag in zip(texts, learn) if bool(flag) == wanted]
                if chosen:
                    runs, times = np.unique(byte_runs(chosen)[0], return_counts=True)
                    held.append((runs, times * wanted))
            if sum(len(r) for r, _ in held) > 2_000_000:
                held = [merged(held)]
                if len(held[0][0]) > 1_000_000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, held.pop())], names=["run", "count"])
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, merged(held))], names=["run", "count"])

    return rows.mapInArrow(count, "run long, count long").groupBy("run").agg(F.sum("count").alias("count"))


def run_log10(runs: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The log10 probability of each run's last byte after the others.

    ``runs`` are distinct. Where they hold a context of two bytes, they hold all runs with
    it; ``pairs[a, b]`` is how often byte ``b`` followed ``a``."""
    before, byte = runs >> 8 & 255, runs & 255
    single = pairs.sum(0)
    score, unseen = np.zeros(len(runs)), np.ones(len(runs), bool)
    kinds_above, above = np.zeros(len(runs), np.int64), None
    for size in range(order, -1, -1):
        # How often the byte, and any byte, followed this context, and how many different ones did.
        if size > 1:
            grams, one, place = np.unique(runs & ((1 << 8 * (size + 1)) - 1), return_index=True, return_inverse=True)
            times = np.bincount(place, counts, len(grams))
            _, context = np.unique(grams >> 8, return_inverse=True)
            seen, whole = times[place], np.bincount(context, times)[context][place]
            kinds = np.bincount(context, times > 0)[context][place].astype(np.int64)
        elif size:
            seen, whole, kinds = pairs[before, byte], pairs.sum(1)[before], (pairs > 0).sum(1)[before]
        else:
            seen, whole, kinds = single[byte], np.full(len(runs), single.sum()), np.full(len(runs), np.count_nonzero(single))
        # What the longer context saw is ruled out here.
        if above is None:
            left = whole
        elif size:
            first, group, back, known = above
            left = whole - np.bincount(group, seen[first] * known)[group][back]
        else:
            left = whole - ((pairs > 0) @ single)[before]
        fresh = kinds - kinds_above
        tried = unseen & (fresh > 0)
        found = tried & (seen > 0)
        # As many escapes as different bytes followed this context.
        score[tried] += np.log10(np.where(found, seen, fresh)[tried] / (left + fresh)[tried])
        unseen &= ~found
        kinds_above = kinds
        above = (one, context, place, times > 0) if size > 1 else ()
    return score - np.where(unseen, np.log10(np.maximum(1, 256 - kinds_above)), 0)


def run_scores(runs: DataFrame) -> DataFrame:
    """``(run, count, model)`` with log10 probabilities, from stored ``(run, count)``."""
    pairs = np.zeros((256, 256), np.int64)
    for pair, times in runs.groupBy(F.col("run").bitwiseAND(0xFFFF)).agg(F.sum("count")).collect():
        pairs[pair >> 8, pair & 255] = times

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if held:
            run, count = map(np.concatenate, zip(*held))
            yield pa.RecordBatch.from_arrays([*map(pa.array, (run, count, run_log10(run, count, pairs)))], names=["run", "count", "model"])

    # All contexts of two bytes or more that a run needs end with the same two.
    ending = F.shiftright("run", 8).bitwiseAND(0xFFFF)
    return runs.repartition(ending).mapInArrow(score, "run long, count long, model double")


def least_shared_count(runs: DataFrame, limit: int) -> int:
    """The least count from which on at most ``limit`` runs are left."""
    held, least = 0, None
    for count, kinds in runs.groupBy("count").agg(F.count(F.lit(1))).orderBy(F.desc("count")).collect():
        held += kinds
        if held > limit:
            return count + 1 if least is None else least
        least = count
    return 0


def repeats(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per token: whether the two words before it were last followed by the same word
    in this text, and the log10 cost of that step, hit or escape.

    The chance of a hit is estimated from the text's own hits so far."""
    n = len(words)
    first = np.r_[True, doc[1:] != doc[:-1]]
    second = np.r_[False, first[:-1]] & ~first
    context = (words + 1).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    key[2:] = ((context[:-2] * odd + context[1:-1]) * odd) ^ (doc[2:].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    tried = np.flatnonzero(~first & ~second)
    order = tried[np.argsort(key[tried], kind="stable")]
    again = np.flatnonzero(key[order[1:]] == key[order[:-1]]) + 1
    guess, hit = np.zeros(n, bool), np.zeros(n, bool)
    guess[order[again]] = True
    hit[order[again]] = words[order[again]] == words[order[again - 1]]

    def so_far(flags: np.ndarray) -> np.ndarray:
        before = np.cumsum(flags) - flags
        return before - np.maximum.accumulate(np.where(first, before, 0))

    chance = (so_far(hit) + 0.05) / (so_far(guess) + 0.5)
    return hit, np.where(guess, np.log10(np.where(hit, chance, 1 - chance)), 0.0)


def score_texts(docs: DataFrame, text: str = "text", training: str = "training") -> DataFrame:
    """``(row, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``row`` holds the columns but the text. Scores are log10 probabilities; the base model knows
    single words only. Rows marked as ``training`` are learnt from and scored like the others.
    A null or empty text is one end; an empty table gives an empty result. ``docs`` must be stored or repeatable."""
    words = materialize(count_words(docs, text, training), "lm-words")
    train_tokens, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    unit = train_tokens + 0.1 * (kinds + 1)
    words = words.withColumn("base", F.log10((F.col("count") + 0.1) / F.lit(unit)))
    frequent = F.col("count") > train_tokens / FREQUENT
    runs = materialize(run_scores(materialize(count_runs(docs, text, training), "lm-runs")), "lm-run-scores")
    least = least_shared_count(runs, SHARED_RUNS)
    common = runs.filter(F.col("count") >= least).select("run", "model").orderBy("run").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((
        {bytes(r.word): r.base for r in words.filter(frequent).collect()}, common["run"].to_numpy(), common["model"].to_numpy()))
    rows = carried(docs, text, within_row=False).withColumn("id", F.monotonically_increasing_id())
    schema = (f"row {rows.schema['row'].dataType.simpleString()}, id long, word binary, times long, "
              "n_tokens long, n_known long, base_score double, score double")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, run_table, run_model = shared.value
        names = [c.split()[0] for c in ("row", "id", "word", "times", "n_tokens", "n_known", "base_score", "score")]
        for batch, texts in text_slices(batches, limit=SLICE):
            index: dict[bytes, int] = {}
            number, split = index.setdefault, [value.lower().split() for value in texts]
            counts = [len(found) + 1 for found in split]
            parts = [np.array([number(w, len(index)) for w in (*found, END)], np.int64) for found in split]
            token, doc = np.concatenate(parts), np.repeat(np.arange(len(texts)), counts)
            hit, cost = repeats(token, doc)
            run, owner = byte_runs(split)
            run, owner = run[~hit[owner]], doc[owner[~hit[owner]]]
            distinct, place = np.unique(run, return_inverse=True)
            at = np.minimum(np.searchsorted(run_table, distinct), max(0, len(run_table) - 1))
            there = run_table[at] == distinct if len(run_table) else np.zeros(len(distinct), bool)
            model = np.where(there, run_model[at], 0.0) if len(run_table) else np.zeros(len(distinct))
            table = np.array([known.get(w, np.nan) for w in index])
            rare = np.isnan(table)[token]
            sums = [np.bincount(doc, w, len(texts)) for w in (~rare, np.nan_to_num(table)[token], cost)]
            sums[2] += np.bincount(owner, model[place], len(texts))
            ids = batch.column(2).to_numpy()
            zero = np.zeros(len(texts), np.int64)
            # No word holds a blank, so these keys meet nothing in the join and stay spread out.
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids), pa.array([b" %d" % i for i in ids], pa.binary()), pa.array(zero),
                 pa.array(counts, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], names=names)
            far = ~there[place]
            keys = pa.array(list(index), pa.binary()), pa.array([b" r%d" % r for r in distinct[~there].tolist()], pa.binary())
            for key, text_number, number_of in ((keys[0], doc[rare], token[rare]), (keys[1], owner[far], (np.cumsum(~there) - 1)[place[far]])):
                pair, times = np.unique(text_number * max(1, len(key)) + number_of, return_counts=True)
                holder, which = np.divmod(pair, max(1, len(key)))
                none = np.zeros(len(pair), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.nulls(len(pair), batch.column(0).type), pa.array(ids[holder]), key.take(pa.array(which)), pa.array(times),
                     pa.array(none), pa.array(none), pa.array(none * 0.0), pa.array(none * 0.0)], names=names)

    joined = words.filter(~frequent).select("word", F.lit(1).alias("known"), "base", F.lit(0.0).alias("model"))
    if least:
        # A blank before a run's digits tells it from a word.
        joined = joined.unionByName(runs.filter(F.col("count") < least).select(
            F.concat(F.lit(" r"), F.col("run").cast("string")).cast("binary").alias("word"), F.lit(0).alias("known"),
            F.lit(0.0).alias("base"), "model"))
    parts = rows.mapInArrow(score, schema).join(joined, "word", "left")
    times, unknown = F.col("times"), F.lit(math.log10(0.1 / unit))
    return parts.groupBy("id").agg(
        F.first("row", ignorenulls=True).alias("row"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + times * F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + times * F.coalesce("base", unknown)).alias("base_score"),
        F.sum(F.col("score") + times * F.coalesce("model", F.lit(0.0))).alias("score")).drop("id")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probabilities of all documents, learnt from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").withColumn("training", id_remainder("doc_id", 10) != 0)
    return score_texts(docs).select("row.doc_id", (~F.col("row.training")).alias("held_out"), "n_tokens", "n_known",
                                    "train_tokens", "base_score", "score")
