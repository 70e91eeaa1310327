"""Keying, co-grouping and the per-key reports on hand-made rows."""

import random

import pytest

from larder.operators.aggregate import sum_across
from larder.plans import cogroup_jobs

# Items and dishes made up for the test: orphans on both sides, a duplicate dish, numeric order.
ITEMS = [(10, 100, 1), (11, 101, 1), (12, 100, 2), (13, 100, 4), (14, 102, 5), (100, 1, 6), (20, 1, 6)]
DISHES = [(1, "soup", "hot"), (2, "tea", ""), (3, "pie", "sweet"), (5, "ham", "a"), (5, "jam", "b")]
EXPECTED = {
    "1": "1,10,100,1,soup,hot,11,101,1,soup,hot",
    "2": "2,12,100,2,tea,",
    "3": "3",
    "4": "4,13,100,4",
    "5": "5,14,102,5,ham,a,jam,b",
    "6": "6,20,1,6,100,1,6",
}


def test_sum_across_does_not_double_count(spark):
    left = spark.createDataFrame([("u1", 1000), ("u2", 200), ("u3", 100)], "key string, value int")
    right = spark.createDataFrame([("u1", 1100), ("u1", 1200), ("u2", 210), ("u2", 220), ("u3", 110), ("u3", 120)],
                                  "key string, value int")
    got = {r.key: r.total for r in sum_across([left, right], "key", "value").collect()}
    assert got == {"u1": 3300, "u2": 630, "u3": 330}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_item_dish_pages_join_up(spark, data_root, folder):
    whole = {r.dish_key: r for r in cogroup_jobs.item_dish_cogroup(spark, f"{data_root}/{folder}").collect()}
    joined = {}
    for r in sorted(cogroup_jobs.item_dish_pages(spark, f"{data_root}/{folder}").collect(), key=lambda r: (r.dish_key, r.page)):
        assert max(len(r["items"]), len(r["dishes"])) <= 1000
        own = joined.setdefault(r.dish_key, ([], []))
        own[0].extend(r["items"])
        own[1].extend(r["dishes"])
    assert joined == {k: (r["items"], r["dishes"]) for k, r in whole.items()}
