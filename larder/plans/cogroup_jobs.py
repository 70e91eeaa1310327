"""Keyed joins of menu items and dishes: co-group, side-by-side report,
cross-dataset sums and item keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parse import plain_price
from larder.operators.aggregate import sum_across
from larder.operators.cogroup import cogroup, key_by, keys_only, paged_cogroup, side_by_side_report
from larder.plans.ingest_jobs import ITEM_REQUIRED
from larder.plans.menu_tables import typed


def _items(spark: SparkSession, data_dir: str, required=ITEM_REQUIRED) -> DataFrame:
    return typed(spark, data_dir, "menu_item_csv", required=required)


def _items_and_dishes(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    items = key_by(_items(spark, data_dir).select("id", "menu_page_id", "dish_id", "price"), "dish_id", "dish_key")
    dishes = key_by(typed(spark, data_dir, "dish_csv").select("id", "name", "description"), "id", "dish_key")
    return {"items": items, "dishes": dishes}


def item_dish_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and dishes co-grouped on the dish id (as text), both sides nested."""
    return cogroup(_items_and_dishes(spark, data_dir), key="dish_key", null_keys="drop")


def item_dish_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same co-group in pages of at most 1000 items and 1000 dishes, for dishes of any popularity."""
    sides = {name: side.filter("dish_key IS NOT NULL") for name, side in _items_and_dishes(spark, data_dir).items()}
    return paged_cogroup(sides, key="dish_key", chunk_by={"dishes": "name"})


def dish_price_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dish id: every dish record, then every item price, as one text line."""
    items = key_by(_items(spark, data_dir).select("dish_id", "price"), "dish_id", "dish_key")
    dishes = key_by(typed(spark, data_dir, "dish_csv").select("id", "name", "description"), "id", "dish_key")
    return side_by_side_report(
        dishes.filter(F.col("dish_key").isNotNull()).select("dish_key", "name", "description"),
        items.filter(F.col("dish_key").isNotNull()).select("dish_key", "price"),
        key="dish_key",
    )


def price_points_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices and high prices of items, taken as price points and totalled per dish.

    Items are read and typed once and give two points each, repeats kept; a plain
    aggregate follows, so a dish with many records is never multiplied out by a join.
    """
    items = _items(spark, data_dir, required=()).filter(F.col("dish_id").isNotNull())
    points = items.select("dish_id", F.explode(F.array(plain_price(F.col("price")), plain_price(F.col("high_price")))).alias("v"))
    return sum_across([points.filter("v IS NOT NULL")], "dish_id", "v",
                      count_name="price_points", sum_name="price_sum")


def item_dish_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dish key of every ingested item, one per item, repeats kept."""
    return keys_only(key_by(_items(spark, data_dir), "dish_id", "dish_key"), "dish_key")


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "item_dish_cogroup",
    "item_dish_pages",
    "dish_price_side_by_side",
    "price_points_sum",
    "item_dish_keys",
)
