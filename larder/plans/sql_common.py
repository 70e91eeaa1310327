"""DuckDB SQL fragments that restate the typing rules independently of the
Spark implementation; the expected-result queries of the jobs are built from them
and serve as an executable statement of each job's expected result."""

from __future__ import annotations

# One CSV field: a quoted string (doubled quote inside) or unquoted text.
_FIELD = '"[^"]*(?:""[^"]*)*"|[^,"]*'
INT_RE = "[+-]?[0-9]+"
DEC_RE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
PLAIN_RE = r"[0-9]+(?:\.[0-9]+)?"
YMD_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TS_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC"

_SQL_TYPES = {"INT": "INTEGER", "BIGINT": "BIGINT", "DOUBLE": "DOUBLE", "STRING": "VARCHAR"}


def cell(v: str, spark_type: str) -> str:
    if spark_type in ("INT", "BIGINT"):
        return f"CASE WHEN regexp_full_match({v}, '{INT_RE}') THEN TRY_CAST({v} AS {_SQL_TYPES[spark_type]}) END"
    if spark_type == "DOUBLE":
        return f"CASE WHEN regexp_full_match({v}, '{DEC_RE}') THEN TRY_CAST({v} AS DOUBLE) END"
    return v


def plain_price(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{PLAIN_RE}') THEN TRY_CAST({v} AS DOUBLE) END"


def ymd_year(v: str) -> str:
    return f"CASE WHEN regexp_full_match({v}, '{YMD_RE}') THEN CAST(substr({v}, 1, 4) AS INTEGER) END"


def fields(ddl: str) -> list[tuple[str, str]]:
    return [tuple(p.strip().split()) for p in ddl.split(",")]


def tokens(table: str) -> str:
    """Lines of ``table`` with their unquoted values ``v`` (null when malformed)."""
    return f"""(SELECT file_name, line_no, landed_at, line,
        CASE WHEN regexp_full_match(',' || line, '(?:,(?:{_FIELD}))+')
             THEN list_transform(regexp_extract_all(',' || line, ',({_FIELD})', 1),
                  lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END)
        END AS v
      FROM {table})"""


def typed(table: str, ddl: str, required: tuple[str, ...] = (), extra_where: str = "") -> str:
    """Leniently typed lines of ``table`` with ``file_name, line_no, landed_at``."""
    fs = fields(ddl)
    cols = ", ".join(f"{cell(f'v[{i + 1}]', t)} AS {n}" for i, (n, t) in enumerate(fs))
    req = "".join(f" AND v[{[n for n, _ in fs].index(r) + 1}] <> ''" for r in required)
    return f"""(SELECT file_name, line_no, landed_at, {cols}
      FROM {tokens(table)} t
      WHERE line <> '' AND v IS NOT NULL AND len(v) = {len(fs)}{req}{extra_where})"""


def current(table: str, ddl: str) -> str:
    return f"""(SELECT * FROM {typed(table, ddl)} x WHERE id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1)"""


def flat(ddl: dict[str, str]) -> str:
    return f"""(SELECT i.id AS item_id, i.menu_page_id, i.dish_id, i.price, i.created_at, p.page_number,
          p.menu_id, m.date AS menu_date, m.sponsor, m.currency, d.name AS dish_name,
          d.description AS dish_description
      FROM {current('menu_item_csv', ddl['menu_item'])} i
      LEFT JOIN {current('menu_page_csv', ddl['menu_page'])} p ON i.menu_page_id = p.id
      LEFT JOIN {current('menu_csv', ddl['menu'])} m ON p.menu_id = m.id
      LEFT JOIN {current('dish_csv', ddl['dish'])} d ON CAST(i.dish_id AS BIGINT) = d.id)"""
