"""Whitening and near-duplicate search against plain versions, on small vectors made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from larder.llm.near_vectors import _block_masks, _tasks, deal, embedding_groups, near_duplicate_vectors
from larder.llm.whitening import whiten, whitened_embeddings

ODD = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [1.0] * 5, [float("-inf")] + [1.0] * 5]


def _vectors():
    rnd = np.random.default_rng(3)
    base = rnd.normal(size=(60, 6)) * [9, 5, 3, 2, 1, 0.5]
    near = base[:20] + rnd.normal(size=(20, 6)) * 0.1
    return [*base.tolist(), *near.tolist(), *base[:5].tolist(), *base[:1].tolist(), *ODD, (2 * base[7]).tolist()]


@pytest.fixture(scope="module")
def rows(spark):
    # "row", "weight" and "group" are columns that a caller may well have
    data = [(i, v, None if i == 9 else i % 2 if i < 60 else (i - 60) % 2, "r", i) for i, v in enumerate(_vectors())]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, label int, row string, weight int").repartition(3)


def _finite(v):
    return v is not None and None not in v and np.isfinite(v).all()


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_matches_a_plain_version(rows, count_copies):
    vectors = _vectors()
    kept = [i for i, v in enumerate(vectors) if _finite(v)]
    x = np.floor(64 * np.array([vectors[i] for i in kept])).astype(int) + 1_000_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    got = {r.vec_id: r for r in whiten(rows, components=4, count_copies=count_copies).select("row.vec_id", "*").collect()}
    assert sorted(got) == kept
    for i, own in zip(kept, x):
        r = got[i]
        assert (r.n, r.deviation, r.row.row) == (n, int(((n * own - sums) ** 2).sum()), "r")
        plain = ((own - sums / n) @ axes / np.sqrt(values))[::-1][:4]
        assert np.allclose(np.abs(r.whitened), np.abs(plain), atol=1e-8)
        assert np.allclose(r.explained, (values / values.sum())[::-1][:4])
        assert r.identity_error < 1e-9


def test_whitening_of_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    equal = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None)], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in equal] == [(2, 0, [], [], None)] * 2
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    with pytest.raises(ValueError, match="differ in length"):
        whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], schema))


def _plain_links(vectors, labels, cosine):
    """Links and least reachable key of every vector, by comparing all pairs."""
    usable = [_finite(v) and any(v) and g is not None for v, g in zip(vectors, labels)]
    unit = np.array([np.array(v) / np.linalg.norm(v) if u else np.zeros(len(vectors[0])) for v, u in zip(vectors, usable)])
    linked = (unit @ unit.T >= cosine) & (np.array([[a == b for a in labels] for b in labels]))
    np.fill_diagonal(linked, False)
    least = np.arange(len(vectors))
    for _ in vectors:
        least = np.minimum(least, np.where(linked, least[None, :], len(vectors)).min(1))
    return linked.sum(1).tolist(), least.tolist()


def test_links_of_short_vectors_match_all_pairs(rows):
    vectors = _vectors()
    labels = [None if i == 9 else i % 2 if i < 60 else (i - 60) % 2 for i in range(len(vectors))]
    links, least = _plain_links(vectors, labels, 0.999)
    got = near_duplicate_vectors(rows, cosine=0.999, radius=6).select("row.vec_id", "row.row", "n_links", "component_id").collect()
    assert sorted(map(tuple, got)) == [(i, "r", n, c) for i, (n, c) in enumerate(zip(links, least))]
    assert sum(links) > 40


def test_crowded_groups_are_searched_whole(spark):
    """A large group of near copies, dealt to many tasks, loses hardly a link, and no pair counts twice."""
    rnd = np.random.default_rng(4)
    base = rnd.normal(size=(40, 64))
    vectors = np.concatenate([base, base[:1] + rnd.normal(size=(300, 64)) * 0.1, base[1:30] + rnd.normal(size=(29, 64)) * 0.12])
    links, least = _plain_links(vectors.tolist(), [0] * len(vectors), 0.98)
    data = [(i, v, 0) for i, v in enumerate(vectors.tolist())]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = sorted(near_duplicate_vectors(frame, chunk=32).select("row.vec_id", "n_links", "component_id").collect())
    assert all(r.n_links <= n for r, n in zip(got, links))
    assert sum(r.n_links for r in got) >= 0.98 * sum(links) > 1000
    assert sum(r.component_id == c for r, c in zip(got, least)) >= 0.98 * len(got)


def test_repeated_rows_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label string"
    frame = spark.createDataFrame([(5, [1.0, 0.0], "a"), (5, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (7, [1.0, 0.0], None)], schema)
    got = near_duplicate_vectors(frame).select("row.vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == [(5, 2, 5), (5, 2, 5), (7, 0, 7), (None, 2, 5)]
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).collect() == []


def test_given_tables(spark, small_dir):
    vectors = whitened_embeddings(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert vectors.filter("identity_error < 0.0001").count() == 32 * n
    assert embedding_groups(spark, small_dir).count() == n


def test_keys_of_codes_are_not_broadcast(spark):
    coded = spark.range(100).selectExpr("id", "id % 2 AS `group`", "id % 7 AS code")
    dealt = deal(coded, _block_masks(64), chunk=10)
    assert "Broadcast" not in dealt._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("cut", [1, 3, 50, 1000])
def test_small_tasks_share_batches(cut):
    sizes = [1, 2, 60, 70, 5, 300, 2, 2, 128, 1]
    number = np.repeat(np.arange(len(sizes)), sizes)
    rows = pa.RecordBatch.from_arrays([pa.array(number)], names=["task"])
    found = [b.column(0).to_pylist() for b in _tasks(rows.slice(at, cut) for at in range(0, len(number), cut))]
    assert sum(found, []) == number.tolist()
    assert not any(set(a) & set(b) for a, b in zip(found, found[1:]))
    assert len(found) < len(sizes) and all(len(f) - f.count(f[-1]) <= 128 for f in found)
