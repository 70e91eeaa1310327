"""Periodic runs against a plain search, on small texts made up for the tests."""

import random
import re

import pytest

from larder.llm.periodic_runs import find_periodic_runs, longest_runs


def _plain_runs(words, repeats=4, least=6):
    """All runs by trying every period at every place."""
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, repeats * period):
                runs.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def _texts():
    rnd = random.Random(5)
    texts = [None, "", " \n\t\x0b ", "one", "a a a a a", "a a a a a a", "no " * 4000 + "yes", "A a " * 9, "é x y　 " * 5]
    for _ in range(400):
        words = []
        while len(words) < rnd.randrange(1, 120):
            unit = [rnd.choice("abc") for _ in range(rnd.randrange(1, 12))]
            words += (unit * rnd.randrange(1, 7))[:rnd.randrange(1, 60)]
        texts.append(rnd.choice([" ", "\n", "\t \r\n"]).join(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # "runs" and "n_words" are columns that a caller may well have
    rows = [(i, t, 7, None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows + rows[8:9], "doc_id long, text string, runs int, n_words string").repartition(5)


def test_runs_match_a_plain_search(docs):
    texts = _texts()
    got = find_periodic_runs(docs).select("row.doc_id", "row.runs", "n_words", "runs", "collapsed").collect()
    assert len(got) == len(texts) + 1
    n_runs = 0
    for doc_id, own, n_words, runs, collapsed in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id] or "")
        expected = _plain_runs(words)
        dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
        assert own == 7 and n_words == len(words)
        assert [tuple(r) for r in runs] == expected
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        n_runs += len(runs)
    assert n_runs > 300


def test_longest_run_and_digests(spark):
    rows = [(1, "x " * 8 + "a b " * 4), (2, "a b " * 4 + "c d " * 4), (3, None)]
    got = {r.doc_id: r for r in longest_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][1:6] == (2, 0, 8, 1, 8000)
    assert got[2][1:6] == (2, 0, 8, 2, 4000)
    empty = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[3][1:] == (0, None, None, None, None, empty, empty)
    assert longest_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
