"""Analytics over the current menu tables and the flat item table: dish
popularity, prices over time, currencies, events, sponsors, layout and
transcription activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.csv import csv_values
from larder.functions.parse import (
    decade_of, is_ymd, parse_integer, plain_price, utc_text_timestamp, year_of_ymd,
)
from larder.functions.text import collapse_blanks, trim_blanks
from larder.operators.aggregate import approx_quantiles
from larder.operators.scan import max_before
from larder.plans.menu_tables import current, flat_items
from larder.session import fresh_output_dir
from larder.sources.sinks import read_table_fresh, replace_table, write_parquet
from larder.sources.tables import read_lines

# Relative standard deviation of the distinct-count sketches: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most count / 10,000.
QUANTILE_ACCURACY = 10_000


def flat_menu_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the flat item table (one row per current item with page, menu and dish)."""
    path = f"{out_dir or fresh_output_dir(spark, 'flat')}/flat_menu_items"
    write_parquet(flat_items(spark, data_dir, with_dishes=True), path)
    return spark.read.parquet(path)


def store_items_by_dish(spark: SparkSession, data_dir: str, table: str, path: str | None = None, buckets: int = 64) -> DataFrame:
    """The flat items as a catalog table stored by dish: joins and groupings by ``dish_id``, here of the type of a dish's own id,
    read it without a shuffle."""
    flat = flat_items(spark, data_dir, with_dishes=True).withColumn("dish_id", F.col("dish_id").cast("bigint"))
    replace_table(flat, table, path, ("dish_id",), buckets)
    return read_table_fresh(spark, table)


def _dated(flat: DataFrame) -> DataFrame:
    year = year_of_ymd(F.col("menu_date"))
    return flat.withColumn("year", year).withColumn("decade", decade_of(year))


def popularity(flat: DataFrame) -> DataFrame:
    rows = _dated(flat).filter(F.col("dish_id").isNotNull() & F.col("year").isNotNull())
    return rows.groupBy("dish_id", "decade").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("menu_id").alias("menus"))


def dish_popularity_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and distinct menus per dish and decade of the menu date."""
    return popularity(flat_items(spark, data_dir)).select("dish_id", "decade", "items", "menus")


def top_dishes_per_decade(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` dishes on the most distinct menus per decade.

    The rank filter is planned as a per-partition top-k before the shuffle,
    so no task ever holds a whole decade."""
    pop = popularity(flat_items(spark, data_dir))
    w = Window.partitionBy("decade").orderBy(F.col("menus").desc(), F.col("items").desc(), F.col("dish_id").asc())
    ranked = pop.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    names = current(spark, data_dir, "dish_csv").select(
        F.col("id").alias("d_id"), trim_blanks(F.col("name")).alias("dish_name"))
    return (
        ranked.join(names, ranked.dish_id.cast("bigint") == names.d_id, "left")
        .select("decade", F.col("rank").cast("int").alias("rank"), "dish_id", "dish_name", "menus", "items")
    )


def dish_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current dishes grouped by name up to case and white space."""
    dishes = current(spark, data_dir, "dish_csv")
    keyed = dishes.select("id", F.lower(collapse_blanks(F.col("name"))).alias("name_key"))
    return (
        keyed.filter(F.col("name_key") != F.lit(""))
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("dish_count"), F.min("id").alias("first_dish_id"))
    )


def _priced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    items = current(spark, data_dir, "menu_item_csv")
    return items.select(F.col("id").alias("item_id"), "dish_id", plain_price(F.col("price")).alias("price")) \
        .filter(F.col("dish_id").isNotNull() & F.col("price").isNotNull())


def price_stats_per_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count, range, mean and median of usable item prices per dish.

    The median aggregate keeps one count per distinct price and merges
    partially before the shuffle, so a very popular dish stays cheap."""
    return _priced_items(spark, data_dir).groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("priced_items"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("mean_price"),
        F.median("price").alias("median_price"),
    )


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per dish from mergeable sketches."""
    q = approx_quantiles(_priced_items(spark, data_dir), ["dish_id"], "price", [0.25, 0.5, 0.75],
                         ["p25", "p50", "p75"], QUANTILE_ACCURACY)
    return q.select("dish_id", F.col("_n").alias("priced_items"), "p25", "p50", "p75")


def distinct_menus_per_dish_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item count and estimated distinct menus per dish.

    The sketch lists single values while they are few, so it is near exact for
    the many dishes on few menus, and takes little room for them."""
    rows = flat_items(spark, data_dir).filter(F.col("dish_id").isNotNull() & F.col("menu_id").isNotNull())
    return rows.groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("exact_items"),
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("menu_id", F.lit(14))), F.lit(1)).cast("bigint").alias("approx_menus"),
    )


def median_price_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and greatest plain item price per menu year."""
    rows = _dated(flat_items(spark, data_dir)).select("year", plain_price(F.col("price")).alias("p"))
    return (
        rows.filter(F.col("year").isNotNull() & F.col("p").isNotNull())
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("priced_items"), F.median("p").alias("median_price"),
             F.max("p").alias("max_price"))
    )


def menu_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A chained index of menu prices per currency: each decade's prices against those of the decade
    before, over the dishes priced in both.

    A dish counts with the geometric mean of its prices, so a popular one is a single row. A chain starts
    at 100 and starts anew where two decades have no dish in common."""
    price = plain_price(F.regexp_replace("price", r"[$,]", ""))
    rows = _dated(flat_items(spark, data_dir, item_table="menu_item_priced_csv")).select(
        "dish_id", "decade", trim_blanks(F.coalesce("currency", F.lit(""))).alias("currency"), price.alias("p"))
    levels = rows.filter("dish_id IS NOT NULL AND decade IS NOT NULL AND p > 0").groupBy("currency", "dish_id", "decade").agg(
        F.avg(F.ln("p")).alias("level"))
    earlier = F.lag(F.struct("decade", "level")).over(Window.partitionBy("currency", "dish_id").orderBy("decade"))
    steps = levels.withColumn("earlier", earlier).groupBy("currency", "decade").agg(
        F.count(F.when(F.col("earlier.decade") == F.col("decade") - 10, 1)).alias("matched_dishes"),
        F.avg(F.when(F.col("earlier.decade") == F.col("decade") - 10, F.col("level") - F.col("earlier.level"))).alias("step"))
    in_order = Window.partitionBy("currency").orderBy("decade")
    chained = steps.withColumn("chain", F.count_if(F.col("step").isNull()).over(in_order))
    total = F.sum("step").over(Window.partitionBy("currency", "chain").orderBy("decade"))
    return chained.select("currency", "decade", "matched_dishes", F.exp("step").alias("change"),
                          (100 * F.exp(F.coalesce(total, F.lit(0.0)))).alias("price_index"))


def currency_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current menus per decade of their date and currency."""
    menus = current(spark, data_dir, "menu_csv")
    rows = menus.select(decade_of(year_of_ymd(F.col("date"))).alias("decade"),
                        trim_blanks(F.col("currency")).alias("currency"))
    return rows.filter(F.col("decade").isNotNull()).groupBy("decade", "currency").agg(
        F.count(F.lit(1)).alias("menus"))


def menus_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current menus per normalised event, and how many of them are dated."""
    menus = current(spark, data_dir, "menu_csv")
    return (
        menus.select(F.upper(trim_blanks(F.col("event"))).alias("event_key"), is_ymd(F.col("date")).alias("dated"))
        .groupBy("event_key")
        .agg(F.count(F.lit(1)).alias("menus"), F.count_if(F.col("dated")).alias("with_date"))
    )


def price_outliers(spark: SparkSession, data_dir: str, min_prices: int = 5, factor: float = 10.0) -> DataFrame:
    """Current items priced more than ``factor`` times their dish's median price."""
    priced = _priced_items(spark, data_dir)
    medians = (
        priced.groupBy("dish_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.median("price").alias("dish_median"))
        .filter((F.col("_n") >= min_prices) & (F.col("dish_median") > 0))
        .drop("_n")
    )
    return (
        priced.join(medians, "dish_id")
        .filter(F.col("price") > F.lit(factor) * F.col("dish_median"))
        .select("item_id", "dish_id", "price", "dish_median", (F.col("price") / F.col("dish_median")).alias("ratio"))
    )


def dish_metrics_frame(flat: DataFrame) -> DataFrame:
    dated = _dated(flat).withColumn("p", plain_price(F.col("price")))
    return dated.filter(F.col("dish_id").isNotNull()).groupBy("dish_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("menu_id").alias("menu_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min("p").alias("lowest_price"),
        F.max("p").alias("highest_price"),
    )


def dish_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-dish appearance counts, year range and price range recomputed from
    the flat item table, published (replacing the previous metrics)."""
    path = f"{out_dir or fresh_output_dir(spark, 'metrics')}/dish_metrics"
    write_parquet(dish_metrics_frame(flat_items(spark, data_dir)), path)
    return spark.read.parquet(path)


def menu_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items, dishes and price range per menu."""
    rows = flat_items(spark, data_dir).filter(F.col("menu_id").isNotNull()) \
        .withColumn("p", plain_price(F.col("price")))
    return rows.groupBy("menu_id").agg(
        F.max("currency").alias("currency"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("dish_id").alias("dishes"),
        F.count("p").alias("priced_items"),
        F.min("p").alias("min_price"),
        F.max("p").alias("max_price"),
        F.avg("p").alias("mean_price"),
    )


def dish_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median plain price per dish and decade."""
    rows = _dated(flat_items(spark, data_dir)).withColumn("p", plain_price(F.col("price")))
    return (
        rows.filter(F.col("dish_id").isNotNull() & F.col("p").isNotNull() & F.col("decade").isNotNull())
        .groupBy("dish_id", "decade")
        .agg(F.count(F.lit(1)).alias("priced_items"), F.median("p").alias("median_price"))
    )


def _digits_value(s):
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("decimal(38,0)"))


def page_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per current page, with the page's orientation."""
    pages = current(spark, data_dir, "menu_page_csv")
    counts = current(spark, data_dir, "menu_item_csv").filter(F.col("menu_page_id").isNotNull()) \
        .groupBy("menu_page_id").agg(F.count(F.lit(1)).alias("items"))
    w, h = _digits_value(F.col("full_width")), _digits_value(F.col("full_height"))
    orientation = (F.when(w.isNull() | h.isNull(), F.lit("unknown"))
                   .when(w > h, F.lit("landscape")).otherwise(F.lit("portrait")))
    return (
        pages.join(counts, pages.id == counts.menu_page_id, "left")
        .select(F.col("id").alias("page_id"), "menu_id", F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
                orientation.alias("orientation"))
    )


def distinct_dishes_per_decade_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and estimated distinct dishes per decade (HyperLogLog++)."""
    rows = _dated(flat_items(spark, data_dir)).filter(F.col("dish_id").isNotNull() & F.col("decade").isNotNull())
    return rows.groupBy("decade").agg(
        F.count(F.lit(1)).alias("items"),
        F.approx_count_distinct("dish_id", DISTINCT_RSD).cast("bigint").alias("approx_dishes"),
    )


def sponsor_menu_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Menus, date range and distinct places per normalised sponsor."""
    menus = current(spark, data_dir, "menu_csv")
    place = F.upper(trim_blanks(F.col("place")))
    rows = menus.select(
        F.upper(trim_blanks(F.col("sponsor"))).alias("sponsor_key"),
        F.when(is_ymd(F.col("date")), F.col("date")).alias("ymd"),
        F.when(place != F.lit(""), place).alias("place_key"),
    )
    return rows.filter(F.col("sponsor_key") != F.lit("")).groupBy("sponsor_key").agg(
        F.count(F.lit(1)).alias("menus"),
        F.min("ymd").alias("first_date"),
        F.max("ymd").alias("last_date"),
        F.count_distinct("place_key").alias("places"),
    )


def transcription_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items created and edited per UTC day, from the items' own timestamps."""
    items = current(spark, data_dir, "menu_item_csv")
    created_ok = utc_text_timestamp(F.col("created_at")).isNotNull()
    updated_ok = utc_text_timestamp(F.col("updated_at")).isNotNull()
    events = items.select(
        F.when(created_ok, F.to_date(F.substring("created_at", 1, 10))).alias("c_day"),
        F.when(updated_ok & (F.col("updated_at") != F.col("created_at")),
               F.to_date(F.substring("updated_at", 1, 10))).alias("e_day"),
    )
    days = events.select(F.col("c_day").alias("day"), F.lit(1).alias("c"), F.lit(0).alias("e")).unionByName(
        events.select(F.col("e_day").alias("day"), F.lit(0).alias("c"), F.lit(1).alias("e")))
    return days.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("c").cast("bigint").alias("created"), F.sum("e").cast("bigint").alias("edited"))


def item_timestamp_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items with unusable or out-of-order creation and edit timestamps."""
    items = current(spark, data_dir, "menu_item_csv")
    c, u = utc_text_timestamp(F.col("created_at")), utc_text_timestamp(F.col("updated_at"))
    problems = F.filter(F.array(
        F.when(c.isNull(), F.lit("bad_created")),
        F.when(u.isNull(), F.lit("bad_updated")),
        F.when(u < c, F.lit("updated_before_created")),
    ), lambda x: x.isNotNull())
    return items.select(F.col("id").alias("item_id"), F.explode(problems).alias("problem"), "created_at", "updated_at")


def landing_lag_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed item file: lines, valid items, newest creation time, landing
    lag in hours, and whether an older-content file landed after it."""
    lines = read_lines(spark, data_dir, "menu_item_csv")
    vals = csv_values(F.col("line"))
    valid = (F.col("line") != F.lit("")) & vals.isNotNull() & (F.size(vals) == 9) \
        & parse_integer(F.get(vals, 0), "int").isNotNull()
    created = F.when(valid, utc_text_timestamp(F.get(vals, 5)))
    per_file = lines.groupBy("file_name").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_items"),
        F.max(created).alias("newest_created"),
    )
    with_prev = max_before(
        per_file.withColumn("_order", F.unix_micros("newest_created"))
        .withColumn("_landed", F.unix_micros("landed_at")),
        "_order", "_landed", "_latest_before",
    )
    lag = (F.unix_micros("landed_at") - F.unix_micros("newest_created")) / F.lit(3_600_000_000.0)
    return with_prev.select(
        "file_name", "landed_at", "lines", "valid_items", "newest_created",
        lag.alias("lag_hours"),
        F.coalesce(F.col("_latest_before") > F.col("_landed"), F.lit(False)).alias("out_of_order"),
    )


def restaurant_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish one row of metrics per restaurant: its menus and their years, its items and
    dishes, its most frequent dish and its median price in dollars.

    Items are first counted per dish, so that a large restaurant is aggregated by many tasks."""
    restaurant = F.upper(trim_blanks(F.col("location")))
    menus = current(spark, data_dir, "menu_csv").select(
        F.col("id").alias("menu_id"), restaurant.alias("restaurant"), year_of_ymd(F.col("date")).alias("year"),
        (F.lower(trim_blanks(F.col("currency"))) == "dollars").alias("in_dollars")).filter("restaurant != ''")
    pages = current(spark, data_dir, "menu_page_csv").select(F.col("id").alias("menu_page_id"), "menu_id")
    items = current(spark, data_dir, "menu_item_csv").select("menu_page_id", "dish_id", plain_price(F.col("price")).alias("price"))
    sold = items.join(pages.join(menus, "menu_id"), "menu_page_id").select(
        "restaurant", "menu_id", "dish_id", F.when(F.col("in_dollars"), F.col("price")).alias("price"))
    per_dish = sold.groupBy("restaurant", "dish_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("menu_id").alias("menus"))
    dishes = per_dish.groupBy("restaurant").agg(
        F.sum("items").alias("items"), F.count("dish_id").alias("dishes"),
        F.max(F.when(F.col("dish_id").isNotNull(), F.struct("menus", (-F.col("dish_id").cast("bigint")).alias("least")))).alias("top"))
    prices = sold.filter(F.col("price").isNotNull()).groupBy("restaurant").agg(F.median("price").alias("median_dollar_price"))
    metrics = menus.groupBy("restaurant").agg(
        F.count(F.lit(1)).alias("menus"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    path = f"{out_dir or fresh_output_dir(spark, 'restaurant-metrics')}/restaurant_metrics"
    write_parquet(metrics.join(dishes, "restaurant", "left").join(prices, "restaurant", "left").select(
        "restaurant", "menus", "first_year", "last_year", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("dishes", F.lit(0)).cast("bigint").alias("dishes"),
        (-F.col("top.least")).cast("int").alias("top_dish_id"), "median_dollar_price"), path)
    return spark.read.parquet(path)


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "menu_price_index",
    "restaurant_metrics",
    "flat_menu_items",
    "dish_popularity_by_decade",
    "top_dishes_per_decade",
    "dish_name_groups",
    "price_stats_per_dish",
    "price_quantiles_approx",
    "distinct_menus_per_dish_approx",
    "median_price_by_year",
    "currency_by_decade",
    "menus_by_event",
    "price_outliers",
    "dish_metrics",
    "menu_price_summary",
    "dish_price_trend",
    "page_item_counts",
    "distinct_dishes_per_decade_approx",
    "sponsor_menu_summary",
    "transcription_daily_activity",
    "item_timestamp_anomalies",
    "landing_lag_per_file",
)
