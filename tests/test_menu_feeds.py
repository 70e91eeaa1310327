"""The feed of item changes over several landings, and dish pairs on large menus, against plain versions."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.operators.pairs import pairs_together
from larder.plans import menu_feeds, menu_sql
from tests.compare import assert_same


@pytest.fixture(scope="module")
def landings(spark, tmp_path_factory):
    """Lines made up for the test: few ids, revised in many landings that overtake one another."""
    rnd, folder = random.Random(11), tmp_path_factory.mktemp("landings")
    lines = {"menu_csv": [], "menu_page_csv": [], "menu_item_csv": [], "dish_csv": []}
    for file in range(12):
        at = dt.datetime(2020, 1, 1) + dt.timedelta(days=rnd.randrange(8))
        for n in range(30):
            i, j, k = (rnd.randrange(6) for _ in range(3))
            for table, line in (("menu_csv", f"{i},,s{j % 2}," + "," * 8 + f"19{j}0-01-01,here,,$,,,,"), ("menu_page_csv", f"{i},{j},{k % 2},,,,"),
                                ("menu_item_csv", f"{i * 6 + j},{k},0.{i % 2},,{'' if n % 5 == 0 else j},,,,"), ("dish_csv", f"{i},d{j % 2},,,,,,,")):
                if rnd.random() < 0.15:
                    lines[table].append((f"f{file}.csv", n, at, line))
    for table, rows in lines.items():
        spark.createDataFrame(rows, "file_name string, line_no long, landed_at timestamp, line string").coalesce(1).write.parquet(f"{folder}/x/{table}")
        next((folder / "x" / table).glob("part*.parquet")).rename(folder / f"{table}.parquet")
    return str(folder)


def test_changes_match_the_table_as_of_every_landing(spark, landings):
    feed = menu_feeds.flat_item_changes(spark, landings)
    assert feed.filter("change = 'changed'").count() > 20
    assert_same(feed, landings, menu_sql.FLAT_ITEM_CHANGES_SQL)
    last = feed.groupBy("item_id").agg(F.max_by(F.struct(*feed.columns[2:]), "changed_at").alias("r")).select("r.*")
    assert_same(last, landings, menu_sql.FLAT_MENU_ITEMS_SQL)


def test_the_feed_is_read_from_a_time_on(spark, landings, tmp_path):
    whole = menu_feeds.flat_item_changes(spark, landings, str(tmp_path))
    since = dt.datetime(2020, 1, 4)
    later = menu_feeds.read_item_changes(spark, f"{tmp_path}/flat_item_changes", since)
    assert 0 < later.count() == whole.filter(F.col("changed_at") >= F.lit(since)).count() < whole.count()
    assert "PartitionFilters: [isnotnull(changed_on" in later._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("least", [1, 3, 5])
def test_pairs_match_counting_all_pairs(spark, least):
    rnd = random.Random(least)
    rows = [(menu, dish) for menu in range(40) for dish in rnd.sample(range(60), rnd.choice([1, 3, 12, 50]))]
    rows += rows[:50] + [(None, 1), (1, None)]
    menus = {}
    for menu, dish in rows:
        if menu is not None and dish is not None:
            menus.setdefault(menu, set()).add(dish)
    expected = Counter(p for dishes in menus.values() for p in itertools.combinations(sorted(dishes), 2))
    got = pairs_together(spark.createDataFrame(rows, "m int, d int"), "m", "d", least, block=7)
    assert {(r.a, r.b): r.shared for r in got.collect()} == {p: n for p, n in expected.items() if n >= least}


def test_the_feed_moves_each_landed_line_to_its_id_once(spark, landings):
    plan = menu_feeds.item_changes(spark, landings)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 4  # each table is read and typed once
    assert plan.count("RepartitionByExpression [id#") == 4
    # Nothing is dealt or sorted anew after the last join, where rows are widest.
    assert "Window" not in plan[:plan.index("Join LeftOuter")]
