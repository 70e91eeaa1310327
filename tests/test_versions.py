"""Published tables and releases survive failed and stopped writes, and merges touch only their buckets."""

import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators.current import latest_per_key
from larder.plans import menu_analytics, weather
from larder.sources.releases import  releases
from larder.sources.sinks import read_table_fresh, replace_table


def _failing(spark, good, schema="id long"):
    """Rows of which some tasks are written before one fails."""
    return spark.range(0, 1000, 1, 20).select(
        F.when(F.col("id") < good, F.col("id")).otherwise(F.raise_error(F.lit("stopped by the test")).cast("long")).alias("id"))


def test_a_write_that_fails_midway_leaves_the_former_rows(spark, tmp_path):
    for table, path in (("replaced_test", str(tmp_path / "t")), ("replaced_test_2", None)):
        replace_table(spark.range(5), table, path)
        running = spark.table(table)
        with pytest.raises(Exception, match="stopped by the test"):
            replace_table(_failing(spark, 900), table, path)
        assert read_table_fresh(spark, table).count() == 5
        replace_table(spark.range(7), table, path)
        assert read_table_fresh(spark, table).count() == 7
        assert running.count() == 5  # a reader that began before goes on with what it opened
        with pytest.raises(ValueError, match="other columns"):
            replace_table(spark.range(3).withColumn("x", F.lit(1)), table, path)
        assert read_table_fresh(spark, table).count() == 7


def _latest(rows):
    return latest_per_key(rows, ["id"], ("at",))


def _shuffled_scans(df):
    """The tables that stand below a shuffle in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    depths = [(len(line) - len(line.lstrip(" :+-*(0123456789)")), line) for line in plan]
    return [line for i, (depth, line) in enumerate(depths) if "FileScan" in line
            and any("Exchange" in above and d < depth and all(x > d for x, _ in depths[j + 1:i + 1]) for j, (d, above) in enumerate(depths[:i]))]


def test_stored_tables_are_joined_and_windowed_without_a_shuffle(spark, small_dir, tmp_path):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # made, then replaced
            items = menu_analytics.store_items_by_dish(spark, small_dir, "items_by_dish_test", str(tmp_path / "i"), buckets=4)
            reports = weather.store_weather_by_station(spark, small_dir, "weather_by_station_test", str(tmp_path / "w"), buckets=4)
            dishes = spark.range(100).repartition(3)
            joined = items.join(dishes, items.dish_id == dishes.id)
            assert joined.count() == items.filter("dish_id < 100").count() > 0
            ranked = reports.withColumn("n", F.row_number().over(Window.partitionBy("station_number").orderBy("obs_date")))
            assert [x for df in (joined, ranked) for x in _shuffled_scans(df)] == []
            assert _shuffled_scans(items.groupBy("menu_id").count()) != []
        assert items.count() == menu_analytics.flat_menu_items(spark, small_dir).count()
        assert reports.count() == weather.weather_clean_publish(spark, small_dir).count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
