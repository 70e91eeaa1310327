"""The weather data product: monthly tornado counts (replacing an output
table) and station-level analytics over the daily station summaries.

The warehouse table holds reloaded duplicate rows, late rows, month written
as free text and sentinel values for missing readings; each job states how it
treats them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.parse import civil_date, is_integer_text, utc_date
from larder.operators.aggregate import approx_quantiles, flagged_count
from larder.session import checkpoint_root, fresh_output_dir
from larder.sources.sinks import read_table_fresh, replace_table, write_parquet
from larder.sources.tables import read_catalog, read_table

# Sentinels the station summaries use for a missing reading.
MISSING_TEMPERATURE = 9999.9
MISSING_PRECIPITATION = 99.99
EVENT_FLAGS = ("fog", "rain", "snow", "hail", "thunder", "tornado")
QUANTILE_ACCURACY = 10_000


def weather(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The station summaries; ``columns`` prunes the scan to what a job reads."""
    return read_table(spark, data_dir, "weather_obs", columns=columns)


def month_number(month: Column) -> Column:
    """Month text of an optional sign and ASCII digits as a long, else null."""
    return F.when(is_integer_text(month), month.try_cast("bigint"))


def obs_date() -> Column:
    """The observation date from year, month text and day; null when the
    parts do not form a real calendar date."""
    return civil_date(F.col("year"), month_number(F.col("month")), F.col("day"))


def tornado_month_key(month: Column) -> Column:
    """The grouping key of the monthly count: null stays null, integer text is
    its value, and any other text fails the job."""
    return (
        F.when(month.isNull(), F.lit(None).cast("bigint"))
        .when(month_number(month).isNotNull(), month_number(month))
        .otherwise(F.raise_error(F.concat(F.lit("month is not an integer: '"), month, F.lit("'"))).cast("bigint"))
    )


def tornado_counts(df: DataFrame) -> DataFrame:
    """Rows with ``tornado`` true, counted per integer month (``month``,
    ``tornado_count``); any DataFrame with ``month`` and ``tornado`` works,
    for example a catalog table read with :func:`larder.sources.tables.read_catalog`."""
    return flagged_count(df, "tornado", tornado_month_key(F.col("month")), "month", "tornado_count")


def _publish_tornado_counts(reports: DataFrame, table: str, location: str | None) -> DataFrame:
    """The counts are computed and checkpointed first (any bad month fails the
    job here), so a failure leaves the table's previous content in place."""
    checkpoint_root(reports.sparkSession)
    counts = tornado_counts(reports).checkpoint(eager=True)
    replace_table(counts, table, location)
    return read_table_fresh(reports.sparkSession, table)


def monthly_tornado_counts(spark: SparkSession, data_dir: str, table: str = "monthly_tornado_counts",
                           location: str | None = None) -> DataFrame:
    """Count tornado reports per month and replace ``table`` with the counts."""
    return _publish_tornado_counts(weather(spark, data_dir, ["month", "tornado"]), table,
                                   location or fresh_output_dir(spark, "monthly-tornado"))


def tornado_counts_table_to_table(spark: SparkSession, source_table: str, table: str,
                                  location: str | None = None) -> DataFrame:
    """Count the tornado reports of one warehouse table per month and replace another with the counts.

    Both names may include a database. Without ``location``, a new table's files stand in the
    warehouse. A missing source table or database fails the job before anything is written."""
    return _publish_tornado_counts(read_catalog(spark, source_table, ["month", "tornado"]), table, location)


def monthly_weather_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and reports per event flag, per integer month."""
    df = weather(spark, data_dir, ["month", *EVENT_FLAGS]).withColumn("m", month_number(F.col("month")))
    return df.filter(F.col("m").isNotNull()).groupBy(F.col("m").alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        *[F.count_if(F.col(f) == F.lit(True)).alias(f) for f in EVENT_FLAGS],
    )


def station_month_tornado_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tornado reports and distinct tornado days per station, year and month."""
    df = weather(spark, data_dir, ["station_number", "year", "month", "day", "tornado"])
    rows = df.withColumn("m", month_number(F.col("month"))).filter((F.col("tornado") == F.lit(True)) & F.col("m").isNotNull())
    return rows.groupBy("station_number", "year", F.col("m").alias("month")).agg(
        F.count(F.lit(1)).alias("tornado_count"), F.count_distinct("day").alias("tornado_days"))


def _distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather(spark, data_dir).distinct()


def _clean(col: str, sentinel: float) -> Column:
    return F.when(F.col(col) != F.lit(sentinel), F.col(col))


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather table with reloads removed, dates built and sentinels nulled."""
    m = month_number(F.col("month"))
    month_num = F.when(m.between(1, 12), m).cast("int")
    return _distinct_rows(spark, data_dir).select(
        "station_number",
        obs_date().alias("obs_date"),
        month_num.alias("month_num"),
        "mean_temp",
        _clean("max_temperature", MISSING_TEMPERATURE).alias("max_temperature"),
        _clean("min_temperature", MISSING_TEMPERATURE).alias("min_temperature"),
        _clean("total_precipitation", MISSING_PRECIPITATION).alias("total_precipitation"),
        "tornado",
        "loaded_at",
    )


def weather_clean_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A cleaned, typed copy of the weather table, published (replacing the previous copy)."""
    path = f"{out_dir or fresh_output_dir(spark, 'weather-clean')}/weather_clean"
    write_parquet(clean_weather(spark, data_dir), path)
    return spark.read.parquet(path)


def store_weather_by_station(spark: SparkSession, data_dir: str, table: str, path: str | None = None, buckets: int = 64) -> DataFrame:
    """The clean weather as a catalog table stored by station: windows and groupings per station read it without a shuffle."""
    replace_table(clean_weather(spark, data_dir), table, path, ("station_number",), buckets)
    return read_table_fresh(spark, table)


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting period, reports and distinct days per station."""
    df = weather(spark, data_dir, ["station_number", "wban_number", "year", "month", "day"])
    rows = df.withColumn("d", obs_date())
    return rows.groupBy("station_number").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count("d").alias("dated_reports"),
        F.count_distinct("d").alias("days"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
        F.count_distinct("wban_number").alias("wban_numbers"),
    )


def station_yearly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly climate per station over distinct rows, sentinels excluded."""
    rows = _distinct_rows(spark, data_dir)
    return rows.groupBy("station_number", "year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("mean_temp").alias("mean_temp_avg"),
        F.max(_clean("max_temperature", MISSING_TEMPERATURE)).alias("max_temp"),
        F.min(_clean("min_temperature", MISSING_TEMPERATURE)).alias("min_temp"),
        F.coalesce(F.sum(_clean("total_precipitation", MISSING_PRECIPITATION)), F.lit(0.0)).alias("precipitation"),
        F.count_if(F.col("tornado") == F.lit(True)).alias("tornado_reports"),
    )


def weather_reload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and reloaded duplicates per station.

    Copies are counted by one aggregation on every column (which combines
    map-side), then rolled up per station."""
    df = weather(spark, data_dir)
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy("station_number").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows"))


def station_rolling_precipitation(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Daily precipitation and its trailing ``days``-day sum per station.

    The window runs over one row per station and date (at most one per
    calendar day), so its partitions stay small however many reports a
    station has."""
    rows = _distinct_rows(spark, data_dir)
    amount = F.coalesce(_clean("total_precipitation", MISSING_PRECIPITATION), F.lit(0.0))
    daily = (
        rows.select("station_number", obs_date().alias("obs_date"), amount.alias("a"))
        .filter(F.col("obs_date").isNotNull())
        .groupBy("station_number", "obs_date").agg(F.sum("a").alias("day_precip"))
    )
    w = Window.partitionBy("station_number").orderBy(F.unix_date("obs_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("precip_30d", F.sum("day_precip").over(w))


def _station_days(df: DataFrame, condition: Column | None = None) -> DataFrame:
    rows = df.withColumn("d", obs_date()).filter(F.col("d").isNotNull())
    if condition is not None:
        rows = rows.filter(condition)
    return rows.select("station_number", "d").distinct()


def station_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of more than one day between a station's consecutive report dates."""
    days = _station_days(weather(spark, data_dir, ["station_number", "year", "month", "day"]))
    w = Window.partitionBy("station_number").orderBy("d")
    return (
        days.withColumn("next", F.lead("d").over(w))
        .filter(F.datediff("next", "d") > 1)
        .select("station_number", F.col("d").alias("gap_after"), F.col("next").alias("gap_before"),
                (F.datediff("next", "d") - 1).cast("int").alias("missing_days"))
    )


def tornado_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive tornado days per station."""
    df = weather(spark, data_dir, ["station_number", "year", "month", "day", "tornado"])
    days = _station_days(df, F.col("tornado") == F.lit(True))
    w = Window.partitionBy("station_number").orderBy("d")
    island = F.date_sub(F.col("d"), F.row_number().over(w).cast("int"))
    return (
        days.withColumn("island", island)
        .groupBy("station_number", "island")
        .agg(F.min("d").alias("streak_start"), F.max("d").alias("streak_end"), F.count(F.lit(1)).cast("int").alias("days"))
        .drop("island")
    )


def monthly_temperature_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station-month's mean temperature against the station's mean for
    that calendar month over all years (each year weighted equally)."""
    rows = _distinct_rows(spark, data_dir)
    m = month_number(F.col("month"))
    monthly = (
        rows.filter(F.col("mean_temp").isNotNull() & m.between(1, 12))
        .groupBy("station_number", "year", m.cast("int").alias("month"))
        .agg(F.avg("mean_temp").alias("month_mean"))
    )
    normals = monthly.groupBy("station_number", "month").agg(F.avg("month_mean").alias("normal"))
    return monthly.join(normals, ["station_number", "month"]).select(
        "station_number", "year", "month", "month_mean", "normal",
        (F.col("month_mean") - F.col("normal")).alias("anomaly"))


def top_tornado_stations(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` stations by distinct tornado days (ties by station number)."""
    df = weather(spark, data_dir, ["station_number", "year", "month", "day", "tornado"])
    m = month_number(F.col("month"))
    rows = df.filter((F.col("tornado") == F.lit(True)) & m.isNotNull())
    per_station = rows.groupBy("station_number").agg(
        F.count_distinct("year", m, "day").alias("tornado_days"), F.count(F.lit(1)).alias("tornado_reports"))
    leaders = per_station.orderBy(F.col("tornado_days").desc(), F.col("station_number").asc()).limit(top)
    w = Window.orderBy(F.col("tornado_days").desc(), F.col("station_number").asc())
    return leaders.select(F.row_number().over(w).cast("int").alias("rank"), "station_number",
                          "tornado_days", "tornado_reports")


def late_weather_rows(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Rows, late rows and the greatest load lag per observation year and month."""
    df = weather(spark, data_dir, ["year", "month", "day", "loaded_at"])
    rows = df.withColumn("d", obs_date()).filter(F.col("d").isNotNull())
    lag = F.datediff(utc_date(F.col("loaded_at")), F.col("d"))
    return rows.withColumn("lag", lag).groupBy(F.year("d").alias("year"), F.month("d").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
        F.max("lag").cast("int").alias("max_lag_days"),
    )


def temperature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of daily mean temperature per station."""
    df = weather(spark, data_dir, ["station_number", "mean_temp"])
    q = approx_quantiles(df, ["station_number"], "mean_temp", [0.1, 0.5, 0.9], ["p10", "p50", "p90"],
                         QUANTILE_ACCURACY)
    return q.select("station_number", F.col("_n").alias("readings"), "p10", "p50", "p90")


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "monthly_tornado_counts",
    "monthly_weather_event_counts",
    "station_month_tornado_counts",
    "weather_clean_publish",
    "station_coverage",
    "station_yearly_climate",
    "weather_reload_summary",
    "station_rolling_precipitation",
    "station_gaps",
    "tornado_streaks",
    "monthly_temperature_anomaly",
    "top_tornado_stations",
    "late_weather_rows",
    "temperature_quantiles_approx",
)
