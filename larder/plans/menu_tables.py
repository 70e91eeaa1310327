"""Typed and current views of the four landed menu tables, and the flat item table.

The menu product lands four headerless CSV line tables: menus, menu pages,
menu items and dishes. Lines are typed by their contracts; because files are
re-landed with revisions, the *current* row of an id is the one from the
latest landing (then greatest file name, then line number).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.current import latest_per_key
from larder.operators.ingest import type_lines
from larder.sources.contracts import Contract, contract_from_ddl, load_contracts
from larder.sources.tables import MENU_TABLES, read_contracts, read_lines

# The four menu contracts: field names and types in file order.
MENU_CONTRACT_DDL = {
    "menu": (
        "id INT, name STRING, sponsor STRING, event STRING, venue STRING, place STRING, "
        "physical_description STRING, occasion STRING, notes STRING, call_number STRING, "
        "keywords STRING, language STRING, date STRING, location STRING, location_type STRING, "
        "currency STRING, currency_symbol STRING, status STRING, page_count STRING, dish_count STRING"
    ),
    "menu_page": (
        "id INT, menu_id INT, page_number STRING, image_id STRING, full_height STRING, "
        "full_width STRING, uuid STRING"
    ),
    "menu_item": (
        "id INT, menu_page_id INT, price STRING, high_price STRING, dish_id INT, "
        "created_at STRING, updated_at STRING, xpos STRING, ypos STRING"
    ),
    "dish": (
        "id BIGINT, name STRING, description STRING, menus_appeared STRING, times_appeared BIGINT, "
        "first_appeared BIGINT, last_appeared BIGINT, lowest_price DOUBLE, highest_price DOUBLE"
    ),
}


def builtin_contract(name: str) -> Contract:
    return contract_from_ddl(name, MENU_CONTRACT_DDL[name])


def stored_contracts(spark: SparkSession, data_dir: str, names: Sequence[str]) -> dict[str, Contract]:
    """Check and load contracts from the stored contract table."""
    return load_contracts(read_contracts(spark, data_dir), list(names))


def typed(spark: SparkSession, data_dir: str, table: str, contract: Contract | None = None,
          **options) -> DataFrame:
    """A line table typed by its contract (default: the built-in one), with
    ``file_name``, ``line_no`` and ``landed_at`` kept."""
    contract = contract or builtin_contract(MENU_TABLES[table])
    return type_lines(read_lines(spark, data_dir, table), contract, **options)


def current(spark: SparkSession, data_dir: str, table: str, contract: Contract | None = None) -> DataFrame:
    """Current row per non-null id of a leniently typed line table.

    Keeps the contract columns and ``landed_at`` (the revision time)."""
    contract = contract or builtin_contract(MENU_TABLES[table])
    rows = typed(spark, data_dir, table, contract)
    return latest_per_key(rows, ["id"]).select(*contract.names, "landed_at")


def flat_items(spark: SparkSession, data_dir: str, with_dishes: bool = False,
               item_table: str = "menu_item_csv") -> DataFrame:
    """One row per current menu item of ``item_table`` with its page and menu attributes,
    and those of its dish if asked for.

    Left joins starting from the items, so no item is lost; a missing
    page, menu or dish leaves that side's columns null. ``menu_id`` is the
    page's menu id, kept even when no current menu has it. The item side carries
    the skew (a popular dish, a large menu); adaptive execution splits skewed
    join partitions and turns joins against small current tables into
    broadcasts from their measured size.
    """
    items = current(spark, data_dir, item_table, builtin_contract("menu_item")).select(
        F.col("id").alias("item_id"), "menu_page_id", "dish_id", "price", "created_at")
    pages = current(spark, data_dir, "menu_page_csv").select(
        F.col("id").alias("page_id"), "page_number", "menu_id")
    menus = current(spark, data_dir, "menu_csv").select(
        F.col("id").alias("m_id"), F.col("date").alias("menu_date"), "sponsor", "currency")
    joined = (
        items.join(pages, items.menu_page_id == pages.page_id, "left")
        .join(menus, F.col("menu_id") == F.col("m_id"), "left")
    )
    columns = ["item_id", "menu_page_id", "dish_id", "price", "created_at", "page_number",
               "menu_id", "menu_date", "sponsor", "currency"]
    if not with_dishes:
        return joined.select(*columns)
    dishes = current(spark, data_dir, "dish_csv").select(
        F.col("id").alias("d_id"), F.col("name").alias("dish_name"),
        F.col("description").alias("dish_description"))
    return joined.join(dishes, items.dish_id.cast("bigint") == dishes.d_id, "left").select(
        *columns, "dish_name", "dish_description")
