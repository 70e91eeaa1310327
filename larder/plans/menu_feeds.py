"""What consumers take from the menu tables: a feed of changes to the flat item table, and whole menus as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.parse import is_integer_text, plain_price, utc_date
from larder.operators.cogroup import ordered_concat
from larder.operators.current import latest_per_key
from larder.plans.menu_tables import current, typed
from larder.session import fresh_output_dir
from larder.sources.releases import release_folder, replace_outputs


def _periods(spark: SparkSession, data_dir: str, table: str, fields: dict[str, str], optional: bool = True) -> DataFrame:
    """The rows of a landed table over time: ``fields`` of each id, renamed, and ``since`` and ``until`` when they
    held. An ``optional`` table also has the time before an id landed, with nulls for all but the id.

    Periods of an id that follow each other differ in a field."""
    in_order = Window.partitionBy("id").orderBy("since")
    # Dealt by id once, for all the steps below.
    lines = typed(spark, data_dir, table).select("id", "landed_at", "file_name", "line_no", *fields).filter("id IS NOT NULL").repartition("id")
    landed = latest_per_key(lines, ["id", "landed_at"], ("file_name", "line_no"))
    rows = landed.select("id", F.struct(*[F.col(f).alias(n) for f, n in fields.items()]).alias("fields"), F.unix_micros("landed_at").alias("since"))
    before = F.lag("fields").over(in_order)
    nothing = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema["fields"].dataType])
    same = F.coalesce("before", nothing).eqNullSafe(F.col("fields")) if optional else F.col("before").eqNullSafe(F.col("fields"))
    changed = rows.withColumn("before", before).filter(~same).select("id", "fields", "since", F.lead("since").over(in_order).alias("until"),
                                                                     F.lag("since").over(in_order).alias("former"))
    if optional:
        period = F.struct("fields", "since", "until")
        absent = F.struct(nothing.alias("fields"), F.lit(None).cast("bigint").alias("since"), F.col("since").alias("until"))
        changed = changed.select("id", F.inline(F.when(F.col("former").isNull(), F.array(absent, period)).otherwise(F.array(period))))
    return changed.select("id", "fields.*", "since", "until")


def _while(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join of rows that hold over times: each pair for the time that both hold."""
    right = right.withColumnsRenamed({"id": "_id", "since": "_since", "until": "_until"})
    meet = (F.col(key) == F.col("_id")) & (F.coalesce(F.col("since") < F.col("_until"), F.lit(True))) & (
        F.coalesce(F.col("_since") < F.col("until"), F.lit(True)))
    return left.join(right, meet, "left").withColumn("since", F.greatest("since", "_since")).withColumn(
        "until", F.least("until", "_until")).drop("_id", "_since", "_until")


def item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landing time at which an item's flat row is new or differs from before, with the row as of then.

    Items, pages, menus and dishes are joined for the times that their rows held, so the work grows
    with the changes and not with the number of landings."""
    items = _periods(spark, data_dir, "menu_item_csv", {
        "menu_page_id": "menu_page_id", "dish_id": "dish_id", "price": "price", "created_at": "created_at"}, optional=False)
    items = items.withColumn("added", F.min("since").over(Window.partitionBy("id")))
    pages = _periods(spark, data_dir, "menu_page_csv", {"page_number": "page_number", "menu_id": "menu_id"})
    menus = _periods(spark, data_dir, "menu_csv", {"date": "menu_date", "sponsor": "sponsor", "currency": "currency"})
    dishes = _periods(spark, data_dir, "dish_csv", {"name": "dish_name", "description": "dish_description"})
    # Pages take their menus first: they are fewer than the items.
    flat = _while(_while(items, _while(pages, menus, "menu_id"), "menu_page_id"), dishes, "dish_id")
    columns = ["menu_page_id", "dish_id", "price", "created_at", "page_number", "menu_id", "menu_date", "sponsor",
               "currency", "dish_name", "dish_description"]
    # Each period starts with a change of the item, its page, menu or dish, so none repeats the one before it.
    return flat.select(F.timestamp_micros("since").alias("changed_at"), F.when(F.col("since") == F.col("added"), "added").otherwise("changed").alias("change"),
                       F.col("id").alias("item_id"), *columns)


def read_item_changes(spark: SparkSession, base: str, since: dt.datetime | None = None) -> DataFrame:
    """The published feed under ``base``, from the time ``since`` on; only files of those days are read."""
    feed = spark.read.parquet(f"{release_folder(spark, base)}/changes")
    if since is not None:
        feed = feed.filter((F.col("changed_on") >= utc_date(F.lit(since))) & (F.col("changed_at") >= F.lit(since)))
    return feed.drop("changed_on")


def flat_item_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the feed of changes to the flat item table, by day, and return it.

    It depends on what has landed and not on the order in which files were taken."""
    base = f"{out_dir or fresh_output_dir(spark, 'item-changes')}/flat_item_changes"
    feed = item_changes(spark, data_dir).withColumn("changed_on", utc_date(F.col("changed_at")))
    replace_outputs(spark, base, lambda folder: feed.hint("rebalance", "changed_on").write.partitionBy("changed_on").parquet(f"{folder}/changes"))
    return read_item_changes(spark, base)


def menu_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(menu_id, document)``: every current menu as text, its pages and their items in reading order."""
    line = F.concat(F.lit("\n"), F.coalesce("name", F.lit("")), F.lit("\t"), F.col("price"))
    dishes = current(spark, data_dir, "dish_csv").select(F.col("id").alias("d_id"), "name")
    items = current(spark, data_dir, "menu_item_csv").filter("menu_page_id IS NOT NULL").select(
        "id", "menu_page_id", "price", plain_price(F.col("ypos")).alias("y"), plain_price(F.col("xpos")).alias("x"), F.col("dish_id").cast("bigint").alias("d_id"))
    order = [F.col("y").isNull(), F.col("y"), F.col("x").isNull(), F.col("x"), F.col("id")]
    # Places from the top of the page, in strips; items without one come last.
    strip = F.coalesce(F.floor(F.col("y") / 100).cast("double"), F.lit(float("inf")))
    texts = ordered_concat(items.join(dishes, "d_id", "left"), "menu_page_id", order, line, strip, "items")

    number = F.when(is_integer_text(F.col("page_number")), F.col("page_number").try_cast("decimal(38,0)"))
    pages = current(spark, data_dir, "menu_page_csv").filter("menu_id IS NOT NULL").select("id", "menu_id", "page_number", number.alias("n"))
    page = F.concat(F.lit("\nPage "), F.col("page_number"), F.coalesce("items", F.lit("")))
    bodies = ordered_concat(pages.join(texts, pages.id == texts.menu_page_id, "left"), "menu_id",
                            [F.col("n").isNull(), F.col("n"), F.col("id")], page, F.lit(0), "body")
    menus = current(spark, data_dir, "menu_csv").select("id", "location", "date")
    return menus.join(bodies, menus.id == bodies.menu_id, "left").select(
        F.col("id").alias("menu_id"), F.concat("location", F.lit(", "), "date", F.coalesce("body", F.lit(""))).alias("document"))


def menu_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish every current menu as a text document, one JSON object a line, and return the documents."""
    base = f"{out_dir or fresh_output_dir(spark, 'menu-documents')}/menu_documents"
    folder = replace_outputs(spark, base, lambda f: menu_texts(spark, data_dir).write.json(f"{f}/documents"))
    return spark.read.schema("menu_id INT, document STRING").option("lineSep", "\n").json(f"{folder}/documents")


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "flat_item_changes",
    "menu_documents",
)
