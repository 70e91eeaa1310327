"""Periodic runs of words, found with a dictionary of basic factors.

A text that repeats itself back to back, such as a stuck generator's output, has
stretches in which words a fixed distance apart are equal. To find all of them,
every stretch of 1, 2, 4, 8, ... words gets a name, made from the names of its
two halves, so that equal stretches have equal names. Where a stretch of length
L comes again within the 2L words from its start on, it does so in an arithmetic
progression, whose step is a period. Progressions of one step that start at
neighbouring words make up one run, which ends where they end.

A period is read off at the shortest length that covers it. A shorter stretch may
come more than once in a period; longer ones would find the run again.

A stretch that occurs once in a text is in no run, and neither is a longer one
that holds it, so it is dropped, and most texts are done after a few lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import carried, extended, spell_schema, text_slices


def periodic_stretches(names: np.ndarray, longest: int, repeats: int = 4, least: int = 6) -> np.ndarray:
    """``(start, length, period)`` of all runs in a row of word names: maximal stretches of at least
    ``least`` words and ``repeats`` smallest periods, by start and period. No text is longer than ``longest``."""
    if repeats < 3:
        raise ValueError("runs of under three periods are not found")
    found = [np.empty((0, 3), np.int64)]
    at, length = np.arange(len(names)), 1
    named = np.empty(len(names) + longest + 1, np.int64)
    while len(at) and length * repeats < 2 * max(longest, repeats):
        order = np.argsort(names, kind="stable")
        again = names[order][1:] == names[order][:-1]
        here, there = order[:-1][again], order[1:][again]
        step = np.zeros(len(at), np.int64)
        step[here] = at[there] - at[here]
        covered = np.flatnonzero((step <= length) & (2 * step > length))
        if len(covered):
            first, period = at[covered], step[covered]
            cut = np.flatnonzero((np.diff(first) != 1) | (np.diff(period) != 0))
            starts, ends = np.r_[0, cut + 1], np.r_[cut, len(first) - 1]
            size = first[ends] - first[starts] + length + period[starts]
            long = size >= np.maximum(least, repeats * period[starts])
            found.append(np.stack([first[starts], size, period[starts]], 1)[long])
        # The next names: those of two neighbouring stretches that both occur again.
        groups = np.empty(len(at), np.int64)
        groups[order] = np.cumsum(np.r_[0, ~again])
        repeated = np.zeros(len(at), bool)
        repeated[here] = repeated[there] = True
        named[:] = -1
        at, groups = at[repeated], groups[repeated]
        named[at] = groups
        whole = named[at + length] >= 0
        at, names = at[whole], (groups * len(named) + named[np.minimum(at + length, len(named) - 1)])[whole]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_names(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers, equal for equal words of one text only. One number more ends each text."""
    names, base = [], 0
    for words in texts:
        known: dict[bytes, int] = {}
        names.append(np.fromiter((known.setdefault(w, base + len(known)) for w in words), np.int64, len(words)))
        base += len(known) + 1
        names.append(np.array([base - 1]))
    return np.concatenate(names)


def find_periodic_runs(docs: DataFrame, text: str = "text", repeats: int = 4, least: int = 6) -> DataFrame:
    """``(row, n_words, runs, collapsed)`` for every row of ``docs``.

    ``row`` holds the columns but the text, ``runs`` all stretches of at least ``repeats`` smallest
    periods and ``least`` words that can't be extended, as ``(start, length, period)`` in words, by start
    and period. ``collapsed`` is the text with only the first period of each run, its words joined by blanks.

    Words are split at ASCII white space. A null or blank text has no words, no runs and an empty
    collapsed text; repeated rows stay repeated, and an empty table gives an empty result.
    """
    rows = carried(docs, text, within_row=False)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, slices in text_slices(batches, limit=1 << 20):
            texts = [t.split() for t in slices]
            sizes = np.array([len(w) for w in texts])
            offsets = np.r_[0, np.cumsum(sizes + 1)]
            runs = periodic_stretches(_word_names(texts), int(sizes.max()), repeats, least)
            edges = np.searchsorted(runs[:, 0], offsets)
            collapsed = []
            for words, start, a, b in zip(texts, offsets.tolist(), edges.tolist(), edges[1:].tolist()):
                if a < b:
                    runs[a:b, 0] -= start
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, runs[a:b, 0] + runs[a:b, 2], 1)
                    np.add.at(change, runs[a:b, 0] + runs[a:b, 1], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                collapsed.append(b" ".join(words))
            spans = pa.StructArray.from_arrays([pa.array(c) for c in runs.T], names=["start", "length", "period"])
            yield extended(batch, n_words=pa.array(sizes, pa.int64()), runs=pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans),
                           collapsed=pa.array(collapsed, pa.binary()).cast(pa.string()))

    return rows.mapInArrow(search, spell_schema(
        rows, "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"))


def longest_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``, its other columns, the number of runs, the longest one (the first of
    equally long ones; nulls without any) and digests of all runs and of the collapsed text."""
    found = find_periodic_runs(docs, text)
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    spelt = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best_run = found.select("row.*", F.size("runs").cast("long").alias("n_runs"), best.alias("_best"),
                            F.sha2(F.array_join(spelt, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("_best.col2"), F.col("_best.length"), -F.col("_best.col3")
    return best_run.select(*[F.col(f"`{c}`") for c in docs.columns if c != text], "n_runs", start.alias("start"), length.alias("length"),
                           period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
