"""DuckDB SQL stating the expected result of the menu jobs, over the landed tables registered
as views under their own names. Each constant states the result of the job of
the same name."""

from __future__ import annotations

from larder.plans.menu_tables import MENU_CONTRACT_DDL as DDL
from larder.plans.sql_common import (
    TS_RE, YMD_RE, cell, current, fields, flat, plain_price, tokens, typed, ymd_year,
)

_DISH = ", ".join(n for n, _ in fields(DDL["dish"]))
_ITEM = ", ".join(n for n, _ in fields(DDL["menu_item"]))
_PAGE = ", ".join(n for n, _ in fields(DDL["menu_page"]))
_MENU = ", ".join(n for n, _ in fields(DDL["menu"]))
_FLAT = flat(DDL)


def _plain(table: str, contract: str, condition: str = "true") -> str:
    fs = fields(DDL[contract])
    cols = ", ".join(f"{cell(f't[{i + 1}]', ty)} AS {n}" for i, (n, ty) in enumerate(fs))
    return f"""SELECT {cols} FROM (
      SELECT s[1:len(s) - coalesce(list_position(list_transform(list_reverse(s), lambda x: x <> ''), true) - 1, len(s))] AS t
      FROM (SELECT string_split(line, ',') AS s FROM {table} WHERE line <> '')
    ) WHERE len(t) >= {len(fs)} AND {condition}"""


DISH_INGEST_PLAIN_SQL = _plain("dish_csv", "dish")
DISH_INGEST_LENIENT_SQL = f"SELECT {_DISH} FROM {typed('dish_csv', DDL['dish'])} x"
_DISH_HEADER = "[" + ", ".join(f"'{n}'" for n, _ in fields(DDL["dish"])) + "]"
DISH_INGEST_SKIP_HEADER_SQL = (
    f"SELECT {_DISH} FROM {typed('dish_csv', DDL['dish'], extra_where=f' AND v <> {_DISH_HEADER}')} x"
)
DISH_INGEST_COMPLETE_SQL = (
    f"SELECT {_DISH} FROM {typed('dish_csv', DDL['dish'])} x WHERE id IS NOT NULL AND times_appeared IS NOT NULL"
)
MENU_INGEST_STRICT_SQL = f"SELECT {_MENU} FROM {typed('menu_csv', DDL['menu'])} x"
MENU_PAGE_INGEST_LENIENT_SQL = f"SELECT {_PAGE} FROM {typed('menu_page_csv', DDL['menu_page'])} x"
MENU_ITEM_INGEST_REQUIRED_SQL = f"SELECT {_ITEM} FROM {typed('menu_item_csv', DDL['menu_item'], ('dish_id',))} x"

TYPED_TABLES_PARQUET_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {typed(t, DDL[c])} x"
    for t, c in (("menu_csv", "menu"), ("menu_page_csv", "menu_page"), ("menu_item_csv", "menu_item"), ("dish_csv", "dish"))
)


def _rejects(table: str, contract: str) -> str:
    fs = fields(DDL[contract])
    checks = []
    for i, (n, t) in enumerate(fs):
        v = f"v[{i + 1}]"
        if contract == "menu_item" and n == "dish_id":
            checks.append(f"SELECT file_name, line_no, line, CASE WHEN {v} = '' THEN 'missing_required' ELSE 'bad_value' END AS reason, '{n}' AS field FROM ok WHERE {v} = '' OR ({cell(v, t)}) IS NULL")
        elif t != "STRING":
            checks.append(f"SELECT file_name, line_no, line, 'bad_value' AS reason, '{n}' AS field FROM ok WHERE ({cell(v, t)}) IS NULL")
    return f"""SELECT '{table}' AS table_name, * FROM (
      WITH t AS (SELECT * FROM {tokens(table)} z),
      ok AS (SELECT * FROM t WHERE line <> '' AND v IS NOT NULL AND len(v) = {len(fs)})
      SELECT file_name, line_no, line, 'empty' AS reason, NULL AS field FROM t WHERE line = ''
      UNION ALL SELECT file_name, line_no, line, 'field_count', NULL FROM t
        WHERE line <> '' AND (v IS NULL OR len(v) <> {len(fs)})
      UNION ALL {' UNION ALL '.join(checks)})"""


INGEST_REJECTS_SQL = " UNION ALL ".join(
    _rejects(t, c) for t, c in (("menu_csv", "menu"), ("menu_page_csv", "menu_page"), ("menu_item_csv", "menu_item"), ("dish_csv", "dish"))
)

ITEM_DISH_KEYS_SQL = f"SELECT CAST(dish_id AS VARCHAR) AS dish_key FROM {typed('menu_item_csv', DDL['menu_item'], ('dish_id',))} x"

PRICE_POINTS_SUM_SQL = f"""
WITH i AS (SELECT * FROM {typed('menu_item_csv', DDL['menu_item'])} x WHERE dish_id IS NOT NULL),
pts AS (SELECT dish_id, {plain_price('price')} AS v FROM i UNION ALL SELECT dish_id, {plain_price('high_price')} FROM i)
SELECT dish_id, count(v) AS price_points, sum(v) AS price_sum FROM pts WHERE v IS NOT NULL GROUP BY dish_id"""


def report_sql(item_src: str, dish_src: str) -> str:
    return f"""
WITH i AS (SELECT id, menu_page_id, dish_id, CAST(dish_id AS VARCHAR) AS k FROM {item_src} x WHERE dish_id IS NOT NULL),
d AS (SELECT CAST(id AS VARCHAR) AS k, name, description FROM {dish_src} y WHERE id IS NOT NULL),
ds AS (SELECT k, string_agg(',' || coalesce(name, '') || ',' || coalesce(description, ''), '' ORDER BY name, description) AS s
       FROM d GROUP BY k),
its AS (SELECT i.k, string_agg(',' || coalesce(CAST(id AS VARCHAR), '') || ',' || coalesce(CAST(menu_page_id AS VARCHAR), '')
                || ',' || coalesce(CAST(dish_id AS VARCHAR), '') || coalesce(ds.s, ''), ''
                ORDER BY id NULLS FIRST, menu_page_id NULLS FIRST, dish_id NULLS FIRST) AS s
        FROM i LEFT JOIN ds ON i.k = ds.k GROUP BY i.k),
keys AS (SELECT k FROM i UNION SELECT k FROM d)
SELECT keys.k AS dish_key, keys.k || coalesce(its.s, '') AS line FROM keys LEFT JOIN its ON keys.k = its.k"""


RESTAURANT_PRODUCT_BUILD_SQL = report_sql(
    typed("menu_item_csv", DDL["menu_item"], ("dish_id",)), typed("dish_csv", DDL["dish"]))

RESTAURANT_PRODUCT_PLAIN_SQL = report_sql(
    f"({_plain('menu_item_csv', 'menu_item', "t[5] <> ''")})", f"({_plain('dish_csv', 'dish')})")

DISH_PRICE_SIDE_BY_SIDE_SQL = f"""
WITH i AS (SELECT CAST(dish_id AS VARCHAR) AS k, price FROM {typed('menu_item_csv', DDL['menu_item'], ('dish_id',))} x WHERE dish_id IS NOT NULL),
d AS (SELECT CAST(id AS VARCHAR) AS k, name, description FROM {typed('dish_csv', DDL['dish'])} y WHERE id IS NOT NULL),
l AS (SELECT k, string_agg(',' || name || ',' || description, '' ORDER BY name, description) AS s FROM d GROUP BY k),
r AS (SELECT k, string_agg(',' || price, '' ORDER BY price) AS s FROM i GROUP BY k)
SELECT coalesce(l.k, r.k) AS dish_key, coalesce(l.k, r.k) || coalesce(l.s, '') || coalesce(r.s, '') AS line
FROM l FULL OUTER JOIN r ON l.k = r.k"""

FLAT_MENU_ITEMS_SQL = f"SELECT * FROM {_FLAT} f"

# Flat items with the year and decade of their menu date.
DATED_FLAT_ITEMS_SQL = f"SELECT *, {ymd_year('menu_date')} AS year, {ymd_year('menu_date')} - {ymd_year('menu_date')} % 10 AS decade FROM {_FLAT} f"
_DATED = f"({DATED_FLAT_ITEMS_SQL})"

DISH_POPULARITY_BY_DECADE_SQL = f"""
SELECT dish_id, decade, count(*) AS items, count(DISTINCT menu_id) AS menus FROM {_DATED} g
WHERE dish_id IS NOT NULL AND year IS NOT NULL GROUP BY dish_id, decade"""

TOP_DISHES_PER_DECADE_SQL = f"""
WITH p AS ({DISH_POPULARITY_BY_DECADE_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY menus DESC, items DESC, dish_id) AS rank FROM p)
SELECT decade, CAST(rank AS INTEGER) AS rank, dish_id, trim(d.name) AS dish_name, menus, items
FROM r LEFT JOIN {current('dish_csv', DDL['dish'])} d ON CAST(r.dish_id AS BIGINT) = d.id WHERE rank <= 10"""

# Current items with a usable (plain decimal) price.
USABLE_PRICES_SQL = f"""SELECT id AS item_id, dish_id, {plain_price('price')} AS price FROM {current('menu_item_csv', DDL['menu_item'])} c
  WHERE dish_id IS NOT NULL AND {plain_price('price')} IS NOT NULL"""
_PRICED = f"({USABLE_PRICES_SQL})"

PRICE_STATS_PER_DISH_SQL = f"""
SELECT dish_id, count(*) AS priced_items, min(price) AS min_price, max(price) AS max_price,
  avg(price) AS mean_price, median(price) AS median_price FROM {_PRICED} p GROUP BY dish_id"""

MEDIAN_PRICE_BY_YEAR_SQL = f"""
SELECT year, count(*) AS priced_items, median(p) AS median_price, max(p) AS max_price
FROM (SELECT year, {plain_price('price')} AS p FROM {_DATED} g) q
WHERE year IS NOT NULL AND p IS NOT NULL GROUP BY year"""

_CUR_MENU = current("menu_csv", DDL["menu"])

CURRENCY_BY_DECADE_SQL = f"""
SELECT {ymd_year('date')} - {ymd_year('date')} % 10 AS decade, trim(currency) AS currency, count(*) AS menus
FROM {_CUR_MENU} m WHERE {ymd_year('date')} IS NOT NULL GROUP BY ALL"""

MENUS_BY_EVENT_SQL = f"""
SELECT upper(trim(event)) AS event_key, count(*) AS menus,
  count(*) FILTER (WHERE regexp_full_match(date, '{YMD_RE}')) AS with_date
FROM {_CUR_MENU} m GROUP BY ALL"""

PRICE_OUTLIERS_SQL = f"""
WITH p AS {_PRICED},
m AS (SELECT dish_id, median(price) AS dish_median FROM p GROUP BY dish_id HAVING count(*) >= 5 AND median(price) > 0)
SELECT item_id, p.dish_id, price, dish_median, price / dish_median AS ratio
FROM p JOIN m ON p.dish_id = m.dish_id WHERE price > 10 * dish_median"""

DISH_METRICS_SQL = f"""
SELECT dish_id, count(*) AS item_count, count(DISTINCT menu_id) AS menu_count, min(year) AS first_year,
  max(year) AS last_year, min({plain_price('price')}) AS lowest_price, max({plain_price('price')}) AS highest_price
FROM {_DATED} g WHERE dish_id IS NOT NULL GROUP BY dish_id"""

MENU_PRICE_SUMMARY_SQL = f"""
SELECT menu_id, max(currency) AS currency, count(*) AS items, count(DISTINCT dish_id) AS dishes,
  count(p) AS priced_items, min(p) AS min_price, max(p) AS max_price, avg(p) AS mean_price
FROM (SELECT *, {plain_price('price')} AS p FROM {_FLAT} f) q WHERE menu_id IS NOT NULL GROUP BY menu_id"""

DISH_PRICE_TREND_SQL = f"""
SELECT dish_id, decade, count(*) AS priced_items, median(p) AS median_price
FROM (SELECT *, {plain_price('price')} AS p FROM {_DATED} g) q
WHERE dish_id IS NOT NULL AND p IS NOT NULL AND decade IS NOT NULL GROUP BY dish_id, decade"""

PAGE_ITEM_COUNTS_SQL = f"""
WITH p AS {current('menu_page_csv', DDL['menu_page'])},
c AS (SELECT menu_page_id, count(*) AS n FROM {current('menu_item_csv', DDL['menu_item'])} i GROUP BY menu_page_id)
SELECT p.id AS page_id, p.menu_id, coalesce(c.n, 0) AS items,
  CASE WHEN NOT regexp_full_match(full_width, '[0-9]+') OR NOT regexp_full_match(full_height, '[0-9]+') THEN 'unknown'
       WHEN CAST(full_width AS HUGEINT) > CAST(full_height AS HUGEINT) THEN 'landscape' ELSE 'portrait' END AS orientation
FROM p LEFT JOIN c ON p.id = c.menu_page_id"""

SPONSOR_MENU_SUMMARY_SQL = f"""
SELECT upper(trim(sponsor)) AS sponsor_key, count(*) AS menus,
  min(date) FILTER (WHERE regexp_full_match(date, '{YMD_RE}')) AS first_date,
  max(date) FILTER (WHERE regexp_full_match(date, '{YMD_RE}')) AS last_date,
  count(DISTINCT upper(trim(place))) FILTER (WHERE upper(trim(place)) <> '') AS places
FROM {_CUR_MENU} m WHERE upper(trim(sponsor)) <> '' GROUP BY ALL"""

_CUR_ITEM = current("menu_item_csv", DDL["menu_item"])


def _ts(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{TS_RE}') THEN try_strptime({v}, '%Y-%m-%d %H:%M:%S UTC') END"


TRANSCRIPTION_DAILY_ACTIVITY_SQL = f"""
WITH e AS (SELECT CAST({_ts('created_at')} AS DATE) AS c_day,
              CASE WHEN updated_at <> created_at THEN CAST({_ts('updated_at')} AS DATE) END AS e_day FROM {_CUR_ITEM} i),
u AS (SELECT c_day AS day, 1 AS c, 0 AS e FROM e UNION ALL SELECT e_day, 0, 1 FROM e)
SELECT day, sum(c) AS created, sum(e) AS edited FROM u WHERE day IS NOT NULL GROUP BY day"""

ITEM_TIMESTAMP_ANOMALIES_SQL = f"""
WITH i AS (SELECT id, created_at, updated_at, {_ts('created_at')} AS c, {_ts('updated_at')} AS u FROM {_CUR_ITEM} x)
SELECT id AS item_id, 'bad_created' AS problem, created_at, updated_at FROM i WHERE c IS NULL
UNION ALL SELECT id, 'bad_updated', created_at, updated_at FROM i WHERE u IS NULL
UNION ALL SELECT id, 'updated_before_created', created_at, updated_at FROM i WHERE u < c"""

DISH_CURRENT_MERGE_SQL = f"SELECT {_DISH}, landed_at AS revised_at FROM {current('dish_csv', DDL['dish'])} c"
MENU_ITEM_CURRENT_SQL = f"SELECT {_ITEM} FROM {_CUR_ITEM} c"

DISH_HISTORY_SQL = f"""
WITH r AS (SELECT *, ROW({_DISH}) IS DISTINCT FROM lag(ROW({_DISH})) OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) AS fresh
  FROM {typed('dish_csv', DDL['dish'])} x WHERE id IS NOT NULL)
SELECT {_DISH}, CAST(row_number() OVER w AS INTEGER) AS version_no, landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM r WHERE fresh WINDOW w AS (PARTITION BY id ORDER BY landed_at, file_name, line_no)"""

CONFLICTING_DISH_REVISIONS_SQL = f"""
WITH r AS (SELECT * FROM {typed('dish_csv', DDL['dish'])} x WHERE id IS NOT NULL)
SELECT id AS dish_id, count(DISTINCT ({_DISH.replace('id, ', '', 1)}, id)) AS versions, count(*) AS lines,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM r GROUP BY id HAVING count(DISTINCT ({_DISH.replace('id, ', '', 1)}, id)) >= 2"""

DUPLICATE_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, line, count(*) AS occurrences, count(DISTINCT file_name) AS files "
    f"FROM {t} WHERE line <> '' GROUP BY line HAVING count(*) >= 2"
    for t in ("menu_csv", "menu_page_csv", "menu_item_csv", "dish_csv")
)

_CUR_DISH = current("dish_csv", DDL["dish"])
_CUR_PAGE = current("menu_page_csv", DDL["menu_page"])

RESTAURANT_METRICS_SQL = f"""
WITH m AS (SELECT id AS menu_id, upper(trim(location)) AS restaurant, {ymd_year('date')} AS year, lower(trim(currency)) = 'dollars' AS in_dollars
  FROM {_CUR_MENU} c WHERE trim(location) <> ''),
i AS (SELECT restaurant, m.menu_id, i.dish_id, CASE WHEN in_dollars THEN {plain_price('i.price')} END AS price
  FROM {_CUR_ITEM} i JOIN {_CUR_PAGE} p ON i.menu_page_id = p.id JOIN m ON p.menu_id = m.menu_id),
t AS (SELECT restaurant, dish_id AS top_dish_id FROM i WHERE dish_id IS NOT NULL GROUP BY restaurant, dish_id
  QUALIFY row_number() OVER (PARTITION BY restaurant ORDER BY count(DISTINCT menu_id) DESC, dish_id) = 1),
a AS (SELECT restaurant, count(*) AS menus, min(year) AS first_year, max(year) AS last_year FROM m GROUP BY restaurant),
b AS (SELECT restaurant, count(*) AS items, count(DISTINCT dish_id) AS dishes, median(price) AS median_dollar_price FROM i GROUP BY restaurant)
SELECT a.*, coalesce(items, 0) AS items, coalesce(dishes, 0) AS dishes, top_dish_id, median_dollar_price
FROM a LEFT JOIN b USING (restaurant) LEFT JOIN t USING (restaurant)"""

ITEM_ORPHANS_SQL = f"""
SELECT i.id AS item_id, i.dish_id, i.menu_page_id, d.id IS NULL AS missing_dish, p.id IS NULL AS missing_page
FROM {_CUR_ITEM} i LEFT JOIN {_CUR_DISH} d ON CAST(i.dish_id AS BIGINT) = d.id
LEFT JOIN {_CUR_PAGE} p ON i.menu_page_id = p.id WHERE d.id IS NULL OR p.id IS NULL"""

PAGE_ORPHANS_SQL = f"""
SELECT p.id AS page_id, p.menu_id FROM {_CUR_PAGE} p
WHERE p.menu_id IS NULL OR p.menu_id NOT IN (SELECT id FROM {_CUR_MENU} m)"""

UNUSED_DISHES_SQL = f"""
SELECT d.id AS dish_id, d.name FROM {_CUR_DISH} d
WHERE d.id NOT IN (SELECT CAST(dish_id AS BIGINT) FROM {_CUR_ITEM} i WHERE dish_id IS NOT NULL)"""

DISH_COUNTS_RECONCILE_SQL = f"""
WITH a AS (SELECT dish_id, count(*) AS n, count(DISTINCT menu_id) AS m FROM {_FLAT} f WHERE dish_id IS NOT NULL GROUP BY dish_id)
SELECT d.id AS dish_id, d.times_appeared AS declared_times, coalesce(a.n, 0) AS actual_items,
  {cell('d.menus_appeared', 'BIGINT')} AS declared_menus, coalesce(a.m, 0) AS actual_menus,
  coalesce(d.times_appeared = coalesce(a.n, 0) AND {cell('d.menus_appeared', 'BIGINT')} = coalesce(a.m, 0), false) AS matches
FROM {_CUR_DISH} d LEFT JOIN a ON d.id = CAST(a.dish_id AS BIGINT)"""

MENU_COUNTS_RECONCILE_SQL = f"""
WITH p AS {_CUR_PAGE}, i AS {_CUR_ITEM},
pc AS (SELECT menu_id, count(*) AS n FROM p GROUP BY menu_id),
ic AS (SELECT p.menu_id, count(*) AS n FROM i JOIN p ON i.menu_page_id = p.id GROUP BY p.menu_id)
SELECT m.id AS menu_id, {cell('m.page_count', 'BIGINT')} AS declared_pages, coalesce(pc.n, 0) AS actual_pages,
  {cell('m.dish_count', 'BIGINT')} AS declared_dishes, coalesce(ic.n, 0) AS actual_items,
  coalesce({cell('m.page_count', 'BIGINT')} = coalesce(pc.n, 0) AND {cell('m.dish_count', 'BIGINT')} = coalesce(ic.n, 0), false) AS matches
FROM {_CUR_MENU} m LEFT JOIN pc ON m.id = pc.menu_id LEFT JOIN ic ON m.id = ic.menu_id"""

DISH_PRICE_RECONCILE_SQL = f"""
WITH s AS (SELECT dish_id, min(p) AS lo, max(p) AS hi FROM (SELECT dish_id, {plain_price('price')} AS p FROM {_CUR_ITEM} i) q
           WHERE dish_id IS NOT NULL AND p IS NOT NULL GROUP BY dish_id)
SELECT d.id AS dish_id, d.lowest_price AS declared_low, d.highest_price AS declared_high, s.lo AS seen_low, s.hi AS seen_high,
  coalesce(d.lowest_price = s.lo AND d.highest_price = s.hi, false) AS matches
FROM {_CUR_DISH} d LEFT JOIN s ON d.id = CAST(s.dish_id AS BIGINT)"""

DISH_YEAR_RECONCILE_SQL = f"""
WITH s AS (SELECT dish_id, min(year) AS lo, max(year) AS hi FROM {_DATED} g WHERE dish_id IS NOT NULL AND year IS NOT NULL GROUP BY dish_id)
SELECT d.id AS dish_id, d.first_appeared AS declared_first, d.last_appeared AS declared_last, s.lo AS seen_first, s.hi AS seen_last,
  coalesce(d.first_appeared = s.lo AND d.last_appeared = s.hi, false) AS matches
FROM {_CUR_DISH} d LEFT JOIN s ON d.id = CAST(s.dish_id AS BIGINT)"""

DISH_NAME_GROUPS_SQL = f"""
SELECT k AS name_key, count(*) AS dish_count, min(id) AS first_dish_id
FROM (SELECT id, lower(regexp_replace(trim(name), '\\s+', ' ', 'g')) AS k FROM {_CUR_DISH} d) q
WHERE k <> '' GROUP BY k"""


def _quality(table: str, contract: str) -> str:
    required = ("dish_id",) if contract == "menu_item" else ()
    return f"""SELECT '{table}' AS table_name,
      (SELECT count(*) FROM {table}) AS lines,
      (SELECT count(*) FROM {typed(table, DDL[contract], required)} x) AS typed_rows,
      (SELECT count(DISTINCT (file_name, line_no)) FROM ({_rejects(table, contract)}) r) AS rejected_lines,
      (SELECT count(*) FROM ({_rejects(table, contract)}) r WHERE reason = 'empty') AS empty,
      (SELECT count(*) FROM ({_rejects(table, contract)}) r WHERE reason = 'field_count') AS field_count,
      (SELECT count(*) FROM ({_rejects(table, contract)}) r WHERE reason = 'bad_value') AS bad_value,
      (SELECT count(*) FROM ({_rejects(table, contract)}) r WHERE reason = 'missing_required') AS missing_required"""


INGEST_QUALITY_SUMMARY_SQL = " UNION ALL ".join(
    _quality(t, c) for t, c in (("menu_csv", "menu"), ("menu_page_csv", "menu_page"), ("menu_item_csv", "menu_item"), ("dish_csv", "dish"))
)


_VALID_ITEM = f"line <> '' AND v IS NOT NULL AND len(v) = 9 AND ({cell('v[1]', 'INT')}) IS NOT NULL"

LANDING_LAG_PER_FILE_SQL = f"""
WITH f AS (
  SELECT file_name, max(landed_at) AS landed_at, count(*) AS lines,
    count(*) FILTER (WHERE {_VALID_ITEM}) AS valid_items,
    max(CASE WHEN {_VALID_ITEM} THEN CAST({_ts('v[6]')} AS TIMESTAMPTZ) END) AS newest_created
  FROM {tokens('menu_item_csv')} t GROUP BY file_name)
SELECT file_name, landed_at, lines, valid_items, newest_created,
  (epoch_us(landed_at) - epoch_us(newest_created)) / 3600000000.0 AS lag_hours,
  coalesce(EXISTS (SELECT 1 FROM f g WHERE g.newest_created < f.newest_created AND g.landed_at > f.landed_at), false)
    AS out_of_order
FROM f"""


_PRIMITIVES = "('string', 'boolean', 'int', 'long', 'float', 'double')"
_SPARK_TYPE = ("CASE b WHEN 'string' THEN 'STRING' WHEN 'boolean' THEN 'BOOLEAN' WHEN 'int' THEN 'INT' "
               "WHEN 'long' THEN 'BIGINT' WHEN 'float' THEN 'FLOAT' WHEN 'double' THEN 'DOUBLE' END")

# Per contract field: its position, name, allowed base type (null when not allowed) and nullability.
_CONTRACT_FIELDS = f"""
WITH r AS (
  SELECT contract_name,
    CASE WHEN json_valid(avsc) AND json_type(avsc) = 'OBJECT' AND json_extract_string(avsc, '$.type') = 'record'
              AND json_type(avsc, '$.fields') = 'ARRAY' THEN json_extract(avsc, '$.fields') END AS fields
  FROM avro_contracts),
f AS (
  SELECT contract_name, i AS pos, json_extract_string(fields, '$[' || i || '].name') AS name,
         json_extract(fields, '$[' || i || '].type') AS t
  FROM r, range(0, CAST(json_array_length(r.fields) AS BIGINT)) AS s(i) WHERE r.fields IS NOT NULL),
k AS (
  SELECT *,
    CASE WHEN json_type(t) = 'VARCHAR' AND json_extract_string(t, '$') IN {_PRIMITIVES} THEN json_extract_string(t, '$')
         WHEN json_type(t) = 'ARRAY' AND json_array_length(t) = 2
              AND list_contains(CAST(t AS VARCHAR[]), 'null')
              AND len(list_filter(CAST(t AS VARCHAR[]), lambda x: x IN {_PRIMITIVES})) = 1
         THEN list_filter(CAST(t AS VARCHAR[]), lambda x: x IN {_PRIMITIVES})[1] END AS b,
    json_type(t) = 'ARRAY' AS nullable
  FROM f)"""

CONTRACT_CHECK_SQL = f"""{_CONTRACT_FIELDS}
SELECT r.contract_name,
  r.fields IS NOT NULL AND coalesce((SELECT bool_and(b IS NOT NULL) FROM k WHERE k.contract_name = r.contract_name), true) AS ok,
  CASE WHEN r.fields IS NOT NULL THEN CAST(json_array_length(r.fields) AS INTEGER) END AS field_count,
  (SELECT name FROM k WHERE k.contract_name = r.contract_name AND b IS NULL ORDER BY pos LIMIT 1) AS first_bad_field
FROM r"""

CONTRACT_FIELDS_SQL = f"""{_CONTRACT_FIELDS}
SELECT contract_name, CAST(pos AS INTEGER) AS position, name AS field_name, {_SPARK_TYPE} AS spark_type, nullable
FROM k WHERE contract_name NOT IN (SELECT contract_name FROM k WHERE b IS NULL)"""

_PRICED_FLAT = _FLAT.replace("menu_item_csv", "menu_item_priced_csv")
MENU_PRICE_INDEX_SQL = f"""
WITH RECURSIVE r AS (SELECT dish_id, trim(currency) AS currency, {ymd_year('menu_date')} - {ymd_year('menu_date')} % 10 AS decade,
    {plain_price("replace(replace(price, '$', ''), ',', '')")} AS p FROM {_PRICED_FLAT} f),
l AS (SELECT currency, dish_id, decade, exp(avg(ln(p))) AS level FROM r
  WHERE dish_id IS NOT NULL AND decade IS NOT NULL AND p > 0 GROUP BY ALL),
s AS (SELECT l.currency, l.decade, count(e.level) AS matched_dishes, exp(avg(ln(l.level / e.level))) AS change
  FROM l LEFT JOIN l e ON e.currency = l.currency AND e.dish_id = l.dish_id AND e.decade = l.decade - 10 GROUP BY ALL),
c AS (SELECT *, CAST(100 AS DOUBLE) AS price_index FROM s WHERE change IS NULL
  UNION ALL SELECT s.*, c.price_index * s.change FROM c JOIN s ON s.currency = c.currency AND s.decade = c.decade + 10 WHERE s.change IS NOT NULL)
SELECT * FROM c"""

DISH_CO_OCCURRENCE_SQL = f"""
WITH m AS (SELECT DISTINCT menu_id, dish_id FROM {_FLAT} f WHERE menu_id IS NOT NULL AND dish_id IS NOT NULL)
SELECT a.dish_id AS dish_a, b.dish_id AS dish_b, count(*) AS shared_menus
FROM m a JOIN m b ON a.menu_id = b.menu_id AND a.dish_id < b.dish_id GROUP BY ALL HAVING count(*) >= 5"""


def _as_of(table: str, contract: str) -> str:
    """Current rows of ``table`` as of every landing time ``t``."""
    return f"""(SELECT t, x.* FROM times JOIN {typed(table, DDL[contract])} x ON x.landed_at <= t WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1)"""


FLAT_ITEM_CHANGES_SQL = f"""
WITH times AS (SELECT landed_at AS t FROM menu_csv UNION SELECT landed_at FROM menu_page_csv
  UNION SELECT landed_at FROM menu_item_csv UNION SELECT landed_at FROM dish_csv),
f AS (SELECT i.t AS changed_at, i.id AS item_id, i.menu_page_id, i.dish_id, i.price, i.created_at, p.page_number, p.menu_id,
    m.date AS menu_date, m.sponsor, m.currency, d.name AS dish_name, d.description AS dish_description
  FROM {_as_of('menu_item_csv', 'menu_item')} i
  LEFT JOIN {_as_of('menu_page_csv', 'menu_page')} p ON p.t = i.t AND p.id = i.menu_page_id
  LEFT JOIN {_as_of('menu_csv', 'menu')} m ON m.t = i.t AND m.id = p.menu_id
  LEFT JOIN {_as_of('dish_csv', 'dish')} d ON d.t = i.t AND d.id = i.dish_id),
g AS (SELECT *, row(menu_page_id, dish_id, price, created_at, page_number, menu_id, menu_date, sponsor, currency, dish_name,
    dish_description) AS r FROM f),
h AS (SELECT *, lag(r) OVER w AS before, row_number() OVER w AS n FROM g WINDOW w AS (PARTITION BY item_id ORDER BY changed_at))
SELECT changed_at, CASE WHEN n = 1 THEN 'added' ELSE 'changed' END AS change, item_id, menu_page_id, dish_id, price, created_at,
  page_number, menu_id, menu_date, sponsor, currency, dish_name, dish_description
FROM h WHERE n = 1 OR r IS DISTINCT FROM before"""

MENU_DOCUMENTS_SQL = f"""
WITH i AS (SELECT menu_page_id, string_agg(chr(10) || coalesce(name, '') || chr(9) || price, ''
    ORDER BY {plain_price('ypos')} NULLS LAST, {plain_price('xpos')} NULLS LAST, i.id) AS items
  FROM {current('menu_item_csv', DDL['menu_item'])} i LEFT JOIN {current('dish_csv', DDL['dish'])} d ON d.id = i.dish_id GROUP BY 1),
p AS (SELECT menu_id, string_agg(chr(10) || 'Page ' || page_number || coalesce(items, ''), ''
    ORDER BY CASE WHEN regexp_full_match(page_number, '[+-]?[0-9]+') THEN TRY_CAST(page_number AS HUGEINT) END NULLS LAST, p.id) AS body
  FROM {current('menu_page_csv', DDL['menu_page'])} p LEFT JOIN i ON i.menu_page_id = p.id GROUP BY 1)
SELECT m.id AS menu_id, location || ', ' || date || coalesce(body, '') AS document
FROM {current('menu_csv', DDL['menu'])} m LEFT JOIN p ON p.menu_id = m.id"""
