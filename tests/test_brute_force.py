"""Jobs without a fixed SQL statement, checked against brute-force results
computed independently in DuckDB and Python."""

import math
import re
from collections import Counter

import pytest

from larder.plans import cogroup_jobs, menu_analytics, menu_sql, weather
from tests.compare import duck_rows

FOLDERS = ["sf0.001", "odd"]


def _rank_window_ok(values, value, q):
    n = len(values)
    slack = max(1, math.floor(0.01 * n))
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_price_quartiles_within_rank_slack(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck_rows(d, f"SELECT dish_id, list(price) FROM ({menu_sql.USABLE_PRICES_SQL}) p GROUP BY dish_id")
    exact = {k: v for k, v in rows}
    got = menu_analytics.price_quantiles_approx(spark, d).collect()
    assert {r.dish_id for r in got} == set(exact)
    for r in got:
        vals = exact[r.dish_id]
        assert r.priced_items == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_window_ok(vals, v, q), (r, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_temperature_deciles_within_rank_slack(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck_rows(d, "SELECT station_number, list(mean_temp) FROM weather_obs WHERE mean_temp IS NOT NULL GROUP BY 1")
    exact = dict(rows)
    got = weather.temperature_quantiles_approx(spark, d).collect()
    assert {r.station_number for r in got} == set(exact)
    for r in got:
        assert r.readings == len(exact[r.station_number])
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_window_ok(exact[r.station_number], v, q), (r, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_menus_estimate(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    flat = menu_sql.FLAT_MENU_ITEMS_SQL
    _, rows = duck_rows(d, f"SELECT dish_id, count(*), count(DISTINCT menu_id) FROM ({flat}) f "
                           "WHERE dish_id IS NOT NULL AND menu_id IS NOT NULL GROUP BY dish_id")
    exact = {k: (n, m) for k, n, m in rows}
    got = menu_analytics.distinct_menus_per_dish_approx(spark, d).collect()
    assert {r.dish_id for r in got} == set(exact)
    within5 = 0
    for r in got:
        n, m = exact[r.dish_id]
        assert r.exact_items == n and r.approx_menus >= 1
        assert abs(r.approx_menus - m) <= 0.15 * m
        within5 += abs(r.approx_menus - m) <= 0.05 * m
    assert within5 >= 0.95 * len(got)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_dishes_per_decade_estimate(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    _, rows = duck_rows(d, f"SELECT decade, count(*), count(DISTINCT dish_id) FROM ({menu_sql.DATED_FLAT_ITEMS_SQL}) g "
                           "WHERE dish_id IS NOT NULL AND year IS NOT NULL GROUP BY decade")
    exact = {k: (n, m) for k, n, m in rows}
    got = menu_analytics.distinct_dishes_per_decade_approx(spark, d).collect()
    assert {r.decade for r in got} == set(exact)
    for r in got:
        n, m = exact[r.decade]
        assert r.items == n and abs(r.approx_dishes - m) <= 0.05 * m


def _landing_brute_force(spark, d):
    import csv
    import datetime as dt
    lines = spark.read.parquet(f"{d}/menu_item_csv.parquet").collect()
    files = {}
    for r in lines:
        f = files.setdefault(r.file_name, {"landed": r.landed_at, "lines": 0, "valid": 0, "newest": None})
        f["lines"] += 1
        if r.line == "":
            continue
        try:
            vals = next(csv.reader([r.line], strict=True))
        except csv.Error:
            continue
        if len(vals) != 9 or not re.fullmatch(r"[+-]?[0-9]+", vals[0]):
            continue
        if not (-2**31 <= int(vals[0]) < 2**31):
            continue
        f["valid"] += 1
        try:
            ts = dt.datetime.strptime(vals[5], "%Y-%m-%d %H:%M:%S UTC") if len(vals[5]) == 23 else None
        except ValueError:
            ts = None
        if ts and (f["newest"] is None or ts > f["newest"]):
            f["newest"] = ts
    out = {}
    for name, f in files.items():
        late = any(o["newest"] is not None and f["newest"] is not None and o["newest"] < f["newest"]
                   and o["landed"] > f["landed"] for k, o in files.items() if k != name)
        lag = None if f["newest"] is None else (f["landed"] - f["newest"]).total_seconds() / 3600
        out[name] = (f["lines"], f["valid"], f["newest"], lag, late)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_lag_per_file(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    expected = _landing_brute_force(spark, d)
    got = {r.file_name: (r.lines, r.valid_items, r.newest_created, r.lag_hours, r.out_of_order)
           for r in menu_analytics.landing_lag_per_file(spark, d).collect()}
    assert set(got) == set(expected)
    for k, (lines, valid, newest, lag, late) in expected.items():
        g = got[k]
        assert g[:3] == (lines, valid, newest) and g[4] == late
        assert (lag is None and g[3] is None) or math.isclose(g[3], lag, abs_tol=1e-6)


@pytest.mark.parametrize("folder", FOLDERS)
def test_item_dish_cogroup_matches_grouped_lists(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    items_sql = menu_sql.MENU_ITEM_INGEST_REQUIRED_SQL
    dishes_sql = menu_sql.DISH_INGEST_LENIENT_SQL
    _, items = duck_rows(d, f"SELECT CAST(dish_id AS VARCHAR), list((id, menu_page_id, dish_id, price)) FROM ({items_sql}) WHERE dish_id IS NOT NULL GROUP BY 1")
    _, dishes = duck_rows(d, f"SELECT CAST(id AS VARCHAR), list((id, name, description)) FROM ({dishes_sql}) WHERE id IS NOT NULL GROUP BY 1")

    def order(records):
        return sorted((tuple(x.values()) if isinstance(x, dict) else tuple(x) for x in records),
                      key=lambda t: tuple((v is not None, v) for v in t))
    exp_items = {k: order(v) for k, v in items}
    exp_dishes = {k: order(v) for k, v in dishes}
    got = cogroup_jobs.item_dish_cogroup(spark, d).collect()
    assert {r.dish_key for r in got} == set(exp_items) | set(exp_dishes)
    for r in got:
        assert [tuple(x) for x in r["items"]] == exp_items.get(r.dish_key, [])
        assert [tuple(x) for x in r["dishes"]] == exp_dishes.get(r.dish_key, [])


@pytest.mark.parametrize("folder", FOLDERS)
def test_dish_menu_components_match_union_find(spark, data_root, folder):
    from larder.plans.dish_graph import dish_menu_components
    d = f"{data_root}/{folder}"
    _, links = duck_rows(d, f"SELECT DISTINCT dish_id, menu_id FROM ({menu_sql.FLAT_MENU_ITEMS_SQL}) f "
                            "WHERE dish_id IS NOT NULL AND menu_id IS NOT NULL")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for dish, menu in links:
        a, b = find(("d", dish)), find(("m", menu))
        if a != b:
            parent[a] = b
    members = {}
    for dish, _ in links:
        members.setdefault(find(("d", dish)), set()).add(dish)
    expected = {dish: (min(members[find(("d", dish))]), len(members[find(("d", dish))])) for dish, _ in links}
    got = {r.dish_id: (r.component, r.component_size) for r in dish_menu_components(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_fuzzy_clusters_match_names_with_words_respelt_one_by_one(spark, data_root, folder):
    from larder.plans.dish_graph import dish_name_fuzzy_clusters
    rows = dish_name_fuzzy_clusters(spark, f"{data_root}/{folder}").collect()
    words = {r.name_key: {re.sub(r"([^\W\d_])\1+", r"\1", w) for w in r.name_key.split(" ")} for r in rows}
    names_with = Counter(w for found in words.values() for w in found)
    written = {}
    for name in words:
        for w in set(name.split(" ")):
            written.setdefault(re.sub(r"([^\W\d_])\1+", r"\1", w), Counter())[len(w)] += 1
    near = {}
    for w in names_with:
        if max(written[w], key=lambda n: (written[w][n], -n)) >= 5 and w.isalpha():
            for key in {w, *(w[:i] + w[i + 1:] for i in range(len(w)))}:
                near.setdefault(key, set()).add((names_with[w], w))

    def spelling(word):
        if not word.isalpha():
            return word
        n, best = max((max(near[key]) for key in {word, *(word[:i] + word[i + 1:] for i in range(len(word)))} if key in near),
                      default=(0, word))
        return spelling(best) if n >= 20 * names_with[word] else word

    members = {}
    for r in rows:
        members.setdefault(frozenset(map(spelling, words[r.name_key])), set()).add(r.dish_id)
    for r in rows:
        group = members[frozenset(map(spelling, words[r.name_key]))]
        assert (r.cluster_id, r.cluster_size) == (min(group), len(group))
