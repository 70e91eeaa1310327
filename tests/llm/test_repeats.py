"""Deletion of repeated runs, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import line_dedup


def _words(rnd, n):
    return [f"{rnd.choice('abcdefgh')}{rnd.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_go_and_the_first_copy_stays(spark):
    rnd = random.Random(4)
    passages = [_words(rnd, n) for n in (50, 51, 80, 200, 49, 1000)]
    texts, cuts = [], []
    for i in range(120):
        own = _words(rnd, rnd.randrange(0, 300))
        number = i % 7
        at = rnd.randrange(len(own) + 1)
        held = passages[number] if number < 6 else []
        texts.append(rnd.choice([" ", "\n", " \t"]).join(own[:at] + held + own[at:]))
        cuts.append(own if i >= 7 and number != 4 else own[:at] + held + own[at:])
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, doc string").repartition(5)
    got = {r.doc_id: r for r in line_dedup.remove_repeated_runs(docs).select("row.doc_id", "new_text", "n_removed").collect()}
    for i, expected in enumerate(cuts):
        words = got[i].new_text.split()
        assert len(words) + got[i].n_removed == len(texts[i].split())
        assert words == expected


@pytest.mark.parametrize("partitions", [1, 4])
def test_a_first_text_with_a_part_of_a_passage_hides_no_copy(spark, partitions):
    rnd = random.Random(8)
    for trial in range(3):
        passage = _words(rnd, 60)
        texts = [_words(rnd, 40) + passage[:49] + _words(rnd, 40), _words(rnd, 30) + passage + _words(rnd, 30),
                 _words(rnd, 35) + passage + _words(rnd, 35), passage[5:58] + _words(rnd, 9)]
        docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(partitions, "doc_id")
        got = {r[0]: r[1].split() for r in line_dedup.remove_repeated_runs(docs).select("row.doc_id", "new_text").collect()}
        assert got == {0: texts[0], 1: texts[1], 2: texts[2][:35] + texts[2][95:], 3: texts[3][53:]}


def test_neighbouring_short_repeats_from_different_texts_stay(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(0, 24, 3):
        one, other = _words(rnd, 40), _words(rnd, 40)
        rows += [(i, _words(rnd, 30) + one + _words(rnd, 30)), (i + 1, _words(rnd, 30) + other + _words(rnd, 30)),
                 (i + 2, _words(rnd, 30) + one + other + _words(rnd, 30))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id int, text string")
    assert line_dedup.remove_repeated_runs(docs).filter("n_removed > 0").isEmpty()


@pytest.mark.parametrize("window", [1, 5, 31])
def test_window_minima(window):
    rnd = random.Random(window)
    for n in (0, 1, 30, 31, 32, 500):
        values = [rnd.randrange(2**64) for _ in range(n)]
        expected = [min(range(i, i + window), key=values.__getitem__) for i in range(n - window + 1)]
        assert line_dedup.window_minima(np.array(values, np.uint64), window).tolist() == expected


@pytest.mark.parametrize("partitions", [1, 5])
def test_what_goes_matches_a_scan_of_all_ranges(spark, partitions):
    """Texts stitched together from a few passages, against a set of all ranges seen so far."""
    rnd = random.Random(partitions)
    passages = [_words(rnd, rnd.randrange(20, 90)) for _ in range(12)]
    texts = []
    for _ in range(60):
        parts = [rnd.choice(passages) if rnd.random() < 0.6 else _words(rnd, rnd.randrange(40)) for _ in range(rnd.randrange(5))]
        texts.append([w for part in parts for w in part[rnd.randrange(9):len(part) - rnd.randrange(9)]])
    seen, expected = {}, {}
    for i, words in enumerate(texts):
        gone = set()
        for a in range(len(words) - 49):
            number, at = seen.setdefault(tuple(words[a:a + 50]), (i, a))
            if number < i or a - at >= 50:
                gone.update(range(a, a + 50))
        expected[i] = [w for n, w in enumerate(words) if n not in gone]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(partitions)
    got = {r[0]: r[1].split() for r in line_dedup.remove_repeated_runs(docs).select("row.doc_id", "new_text").collect()}
    assert got == expected and sum(map(len, expected.values())) < sum(map(len, texts)) - 1000


def test_odd_rows(spark):
    rnd = random.Random(9)
    run = " ".join(_words(rnd, 60))
    rows = [(1, None), (2, ""), (3, " \n"), (4, run), (4, run), (None, run), (5, f"{run} x {run}"), (6, "der " * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r[0], r[1]) for r in line_dedup.remove_repeated_runs(docs).select("row.doc_id", "new_text").collect()]
    assert got.count((4, run)) == 2 and (1, None) in got and (2, "") in got and (3, " \n") in got
    assert (None, "") in got and (5, "x ") in got
    assert 0 < len(dict(got)[6].split()) < 60
    assert line_dedup.remove_repeated_runs(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("partitions", [1, 6])
def test_clean_texts_stay_as_they_are(spark, partitions):
    rnd = random.Random(2)
    opening = " ".join(_words(rnd, 30))
    docs = spark.createDataFrame([(str(i), opening + "\n " + " ".join(_words(rnd, 100))) for i in range(50)],
                                 "doc_id string, text string").repartition(partitions)
    assert line_dedup.remove_repeated_runs(docs).filter(F.col("new_text") != F.col("row.text")).isEmpty()
