"""Connected components against union-find, fuzzy name clusters on made-up
names, global ranks, and held-out quality of the two models."""

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from larder.operators.graph import bipartite_components, components_of_pairs
from larder.plans import learning


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(3)
    # dishes 0..199 on menus 1000..1059, plus a long chain that needs many rounds
    links = [(rnd.randrange(200), 1000 + rnd.randrange(60)) for _ in range(150)]
    links += [(300 + i, 2000 + i) for i in range(40)] + [(301 + i, 2000 + i) for i in range(40)]
    got = {r.d: r.component for r in bipartite_components(
        spark.createDataFrame(links, "d int, m int"), "d", "m").collect()}
    uf = _union_find([(d, 10**6 + m) for d, m in links])
    groups = {}
    for d, _ in links:
        groups.setdefault(uf[d], set()).add(d)
    expected = {d: min(groups[uf[d]]) for d, _ in links}
    assert got == expected


def test_components_of_pairs(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (5, 5)]
    got = {r.node: r.component for r in components_of_pairs(spark.createDataFrame(pairs, "a int, b int"), "a", "b").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 10: 10, 11: 10, 5: 5}


def test_a_long_chain_settles_in_few_rounds(spark, monkeypatch):
    from larder.operators import graph
    steps, write = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda frame, name: steps.append(name) or write(frame, name))
    chain = list(range(1000))
    random.Random(8).shuffle(chain)
    for order in (range(1000), chain):
        steps.clear()
        pairs = spark.createDataFrame(list(zip(order, order[1:])), "a int, b int")
        got = components_of_pairs(pairs, "a", "b")
        assert got.count() == 1000 and got.filter("component != 0").isEmpty()
        assert len(steps) <= 40


def test_fuzzy_clusters_join_spelling_variants(spark, tmp_path):
    from larder.plans.dish_graph import dish_name_fuzzy_clusters
    # dish names made up for the test: variants of two dishes, some unrelated ones, and two proper names
    names = ["Consommé Royale", "consomme royale", "Consome Royale", "Chicken Gumbo", "Chiken gumbo",
             "Roast beef", "Lobster Newburg", "Gumbo, chicken", "Minced cheese", "Minced cocoa",
             "Soup à la Varnel", "Soup à la Karnel", *[f"Chicken no {n}" for n in range(20)]]
    lines = [("d.csv", i + 1, "2020-01-01 00:00:00", f'{i + 1},"{n}",,1,1,1900,1900,,') for i, n in enumerate(names)]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, landed_at string, line string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))
    df.filter("line_no <= 4").write.parquet(str(tmp_path / "dish_csv.parquet"))
    df.filter("line_no > 4").write.parquet(str(tmp_path / "dish_spelling_csv.parquet"))
    got = {r.dish_id: r.cluster_id for r in dish_name_fuzzy_clusters(spark, str(tmp_path)).collect()}
    assert got[1] == got[2] == got[3] == 1
    assert got[4] == got[5] == got[8] == 4
    assert got[6] == 6 and got[7] == 7 and all(got[n] == n for n in range(9, 33))


def test_common_words_one_letter_apart_stay_apart(spark):
    from larder.plans.dish_graph import respelt_words
    counts = [("boiled", 40), ("broiled", 90), ("broled", 2), ("boild", 1), ("1895", 90), ("1896", 1), ("ham", 90), ("jam", 1)]
    got = {r.word: r.spelling for r in respelt_words(spark.createDataFrame(counts, "word string, n long")).collect()}
    assert got["broled"] == got["broiled"] != got["boiled"] == got["boild"]
    assert len(got) == 4


def test_short_misspellings_follow_longer_words(spark):
    from larder.plans.dish_graph import respelt_words
    counts = [("toast", 90, 5), ("toat", 2, 4), ("tast", 1, 4), ("cofe", 80, 6), ("cofie", 1, 6), ("cofi", 1, 5), ("ham", 90, 3), ("jam", 1, 3)]
    got = {r.word: r.spelling for r in respelt_words(spark.createDataFrame(counts, "word string, n long, letters int")).collect()}
    assert got["toast"] == got["toat"] == got["tast"] != got["cofe"] == got["cofie"] == got["cofi"]
    assert len(got) == 6


def test_tornado_days_are_predicted_once_and_better_than_by_chance(spark, data_root):
    days = learning.tornado_day_classifier(spark, f"{data_root}/sf0.01")
    assert days.count() == days.select(*learning.STATION_DAY).distinct().count()
    scored = days.select(F.col("tornado").cast("double").alias("label"), "probability")
    area = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert area > 0.7


def test_price_model_learns_dish_and_year(spark):
    # prices made up for the test: they grow with the year and differ by dish; some years are typing errors
    rnd = random.Random(4)
    rows = []
    for i in range(4000):
        dish, year = rnd.randrange(20), rnd.randrange(1880, 1990)
        price = math.exp(dish / 10 + (year - 1880) / 50 + rnd.gauss(0, 0.1))
        rows.append((i, dish, price, 2928 if i % 50 == 0 else year, "Dollars"))
    errors = learning.price_model_error(spark.createDataFrame(
        rows, "item_id long, dish_id int, usable_price double, year int, currency string"))
    assert errors["model"] < 0.5 * errors["mean"]


def test_imputation_fills_every_missing_price(spark, data_root):
    out = learning.missing_price_imputation(spark, f"{data_root}/sf0.001")
    assert out.filter(F.col("filled_price").isNull()).count() == 0
    kept = out.filter(~F.col("imputed")).filter(F.col("filled_price") != F.col("price").cast("double")).count()
    assert kept == 0
