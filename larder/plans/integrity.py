"""Current tables and data-quality checks: upserted current tables, duplicate
and conflicting lines, referential integrity, and reconciliation of declared
counts, prices and years against what the items show."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.parse import parse_integer, plain_price
from larder.operators.current import LANDING_ORDER, latest_per_key
from larder.plans.menu_tables import builtin_contract, current, flat_items, typed
from larder.plans.menu_analytics import _dated
from larder.session import fresh_output_dir
from larder.sources.merged import merge, read_merged
from larder.sources.tables import MENU_TABLES, read_lines


def _dish_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    contract = builtin_contract("dish")
    return typed(spark, data_dir, "dish_csv", contract).filter(F.col("id").isNotNull())


def _upsert(spark: SparkSession, rows: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Merge typed lines into the table of current rows at ``path``, and return it.

    The table keeps where each row came from, so that merging files one by one, in any
    order, equals merging them at once. A stopped merge leaves the table as it was."""
    merge(rows.select(*columns, *LANDING_ORDER), path, "id", lambda r: latest_per_key(r, ["id"]))
    return read_merged(spark, path).select(*columns)


def dish_current_merge(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current dish table: latest landed revision per id, with its landing time."""
    names = builtin_contract("dish").names
    path = f"{out_dir or fresh_output_dir(spark, 'dish-current')}/dish_current"
    revisions = _dish_revisions(spark, data_dir).withColumn("revised_at", F.col("landed_at"))
    return _upsert(spark, revisions, path, [*names, "revised_at"])


def dish_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every landed version of each dish with the period in which it was current.

    All landed revisions are kept beside their history. A file that lands late thus corrects the
    periods before it, and taking the same files again changes nothing; only dishes in the same
    buckets as the file's are computed anew. A revision that repeats the one before it goes on with that version."""
    names = builtin_contract("dish").names
    path = f"{out_dir or fresh_output_dir(spark, 'dish-history')}/dish_history"
    in_order = Window.partitionBy("id").orderBy(*LANDING_ORDER)

    def history(revisions: DataFrame) -> DataFrame:
        fields = F.struct(*names)
        changes = revisions.withColumn("is_new", ~fields.eqNullSafe(F.lag(fields).over(in_order))).filter("is_new")
        return changes.select(
            F.col("id"), F.row_number().over(in_order).alias("version_no"), *names[1:],
            F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(in_order).alias("valid_to"))

    merge(_dish_revisions(spark, data_dir).select(*names, *LANDING_ORDER), path, "id",
          lambda revisions: revisions.dropDuplicates(["file_name", "line_no"]), {"history": history})
    return read_merged(spark, path, "history")


def menu_item_current(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current item table: latest landed line per item id."""
    names = builtin_contract("menu_item").names
    path = f"{out_dir or fresh_output_dir(spark, 'item-current')}/menu_item_current"
    return _upsert(spark, typed(spark, data_dir, "menu_item_csv"), path, names)


def conflicting_dish_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish ids whose landed lines carry more than one distinct typed version.

    Versions are counted by first grouping on (id, all fields), which also
    collapses exact repeats before the per-id aggregation."""
    names = builtin_contract("dish").names
    rows = _dish_revisions(spark, data_dir)
    versions = rows.groupBy(*names).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last"))
    return (
        versions.groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"), F.sum("_lines").cast("bigint").alias("lines"),
             F.min("_first").alias("first_landed"), F.max("_last").alias("last_landed"))
        .filter(F.col("versions") >= 2)
        .select(F.col("id").alias("dish_id"), "versions", "lines", "first_landed", "last_landed")
    )


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw non-empty lines occurring more than once in a landed table.

    Hashes that repeat are found first, so only lines that may have a copy are shuffled as text."""
    parts = []
    for table in MENU_TABLES:
        lines = read_lines(spark, data_dir, table).filter(F.col("line") != F.lit("")).select(
            "file_name", "line", F.xxhash64("line").alias("hash"))
        repeated = lines.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        parts.append(
            lines.join(repeated, "hash", "left_semi").groupBy("line")
            .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("file_name").alias("files"))
            .filter(F.col("occurrences") >= 2)
            .select(F.lit(table).alias("table_name"), "line", "occurrences", "files")
        )
    return reduce(DataFrame.unionByName, parts)


def item_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items whose dish or page does not exist."""
    items = current(spark, data_dir, "menu_item_csv")
    dish_ids = current(spark, data_dir, "dish_csv").select(F.col("id").alias("d_id"), F.lit(True).alias("d_ok"))
    page_ids = current(spark, data_dir, "menu_page_csv").select(F.col("id").alias("p_id"), F.lit(True).alias("p_ok"))
    joined = (
        items.join(dish_ids, items.dish_id.cast("bigint") == dish_ids.d_id, "left")
        .join(page_ids, items.menu_page_id == page_ids.p_id, "left")
        .select(F.col("id").alias("item_id"), "dish_id", "menu_page_id",
                F.col("d_ok").isNull().alias("missing_dish"), F.col("p_ok").isNull().alias("missing_page"))
    )
    return joined.filter(F.col("missing_dish") | F.col("missing_page"))


def page_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pages whose menu does not exist."""
    pages = current(spark, data_dir, "menu_page_csv")
    menu_ids = current(spark, data_dir, "menu_csv").select(F.col("id").alias("m_id"))
    return pages.join(menu_ids, pages.menu_id == menu_ids.m_id, "left_anti") \
        .select(F.col("id").alias("page_id"), "menu_id")


def unused_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dishes that no current item refers to."""
    dishes = current(spark, data_dir, "dish_csv")
    used = current(spark, data_dir, "menu_item_csv").filter(F.col("dish_id").isNotNull()) \
        .select(F.col("dish_id").cast("bigint").alias("u_id")).distinct()
    return dishes.join(used, dishes.id == used.u_id, "left_anti").select(F.col("id").alias("dish_id"), "name")


def _matches(*pairs) -> F.Column:
    cond = F.lit(True)
    for a, b in pairs:
        cond = cond & a.isNotNull() & b.isNotNull() & (a == b)
    return F.coalesce(cond, F.lit(False))


def dish_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared appearance counts of each current dish against the items and
    menus actually present."""
    dishes = current(spark, data_dir, "dish_csv")
    flat = flat_items(spark, data_dir).filter(F.col("dish_id").isNotNull())
    actual = flat.groupBy("dish_id").agg(F.count(F.lit(1)).alias("actual_items"),
                                         F.count_distinct("menu_id").alias("actual_menus"))
    j = dishes.join(actual, dishes.id == actual.dish_id.cast("bigint"), "left")
    declared_menus = parse_integer(F.col("menus_appeared"), "bigint")
    items_n = F.coalesce(F.col("actual_items"), F.lit(0)).cast("bigint")
    menus_n = F.coalesce(F.col("actual_menus"), F.lit(0)).cast("bigint")
    return j.select(
        F.col("id").alias("dish_id"), F.col("times_appeared").alias("declared_times"), items_n.alias("actual_items"),
        declared_menus.alias("declared_menus"), menus_n.alias("actual_menus"),
        _matches((F.col("times_appeared"), items_n), (declared_menus, menus_n)).alias("matches"),
    )


def menu_counts_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared page and dish counts of each current menu against the pages
    and items present."""
    menus = current(spark, data_dir, "menu_csv")
    pages = current(spark, data_dir, "menu_page_csv").filter(F.col("menu_id").isNotNull())
    items = current(spark, data_dir, "menu_item_csv").filter(F.col("menu_page_id").isNotNull())
    page_counts = pages.groupBy("menu_id").agg(F.count(F.lit(1)).alias("actual_pages"))
    items_per_page = items.groupBy("menu_page_id").agg(F.count(F.lit(1)).alias("_n"))
    item_counts = (
        pages.select(F.col("id").alias("menu_page_id"), "menu_id").join(items_per_page, "menu_page_id")
        .groupBy("menu_id").agg(F.sum("_n").alias("actual_items"))
    )
    j = menus.join(page_counts, menus.id == page_counts.menu_id, "left").drop("menu_id") \
        .join(item_counts, menus.id == item_counts.menu_id, "left")
    declared_pages = parse_integer(F.col("page_count"), "bigint")
    declared_dishes = parse_integer(F.col("dish_count"), "bigint")
    pages_n = F.coalesce(F.col("actual_pages"), F.lit(0)).cast("bigint")
    items_n = F.coalesce(F.col("actual_items"), F.lit(0)).cast("bigint")
    return j.select(
        F.col("id").alias("menu_id"), declared_pages.alias("declared_pages"), pages_n.alias("actual_pages"),
        declared_dishes.alias("declared_dishes"), items_n.alias("actual_items"),
        _matches((declared_pages, pages_n), (declared_dishes, items_n)).alias("matches"),
    )


def dish_price_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared price range of each current dish against current item prices."""
    dishes = current(spark, data_dir, "dish_csv")
    seen = (
        current(spark, data_dir, "menu_item_csv")
        .select("dish_id", plain_price(F.col("price")).alias("p"))
        .filter(F.col("dish_id").isNotNull() & F.col("p").isNotNull())
        .groupBy("dish_id").agg(F.min("p").alias("seen_low"), F.max("p").alias("seen_high"))
    )
    j = dishes.join(seen, dishes.id == seen.dish_id.cast("bigint"), "left")
    return j.select(
        F.col("id").alias("dish_id"), F.col("lowest_price").alias("declared_low"),
        F.col("highest_price").alias("declared_high"), "seen_low", "seen_high",
        _matches((F.col("lowest_price"), F.col("seen_low")), (F.col("highest_price"), F.col("seen_high"))).alias("matches"),
    )


def dish_year_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared first and last years of each current dish against its items' menu dates."""
    dishes = current(spark, data_dir, "dish_csv")
    seen = (
        _dated(flat_items(spark, data_dir)).filter(F.col("dish_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("dish_id").agg(F.min("year").alias("seen_first"), F.max("year").alias("seen_last"))
    )
    j = dishes.join(seen, dishes.id == seen.dish_id.cast("bigint"), "left")
    return j.select(
        F.col("id").alias("dish_id"), F.col("first_appeared").alias("declared_first"),
        F.col("last_appeared").alias("declared_last"), "seen_first", "seen_last",
        _matches((F.col("first_appeared"), F.col("seen_first").cast("bigint")),
                 (F.col("last_appeared"), F.col("seen_last").cast("bigint"))).alias("matches"),
    )


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "dish_current_merge",
    "dish_history",
    "menu_item_current",
    "conflicting_dish_revisions",
    "duplicate_lines",
    "item_orphans",
    "page_orphans",
    "unused_dishes",
    "dish_counts_reconcile",
    "menu_counts_reconcile",
    "dish_price_reconcile",
    "dish_year_reconcile",
)
