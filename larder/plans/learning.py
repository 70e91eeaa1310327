"""Models trained on the product tables with Spark ML: a tornado-day
classifier over weather readings, and a price model that fills missing menu
item prices. Training and scoring are distributed; splits are deterministic
hashes of the row key, so a rerun sees the same held-out rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.parse import plain_price, year_of_ymd
from larder.plans.menu_tables import flat_items
from larder.plans.weather import MISSING_PRECIPITATION, MISSING_TEMPERATURE, month_number, weather
from larder.session import fresh_output_dir, materialize

NUMERIC_READINGS = ("mean_temp", "mean_dew_point", "mean_visibility", "mean_wind_speed",
                    "max_sustained_wind_speed", "max_temperature", "min_temperature",
                    "total_precipitation", "snow_depth")
FLAG_READINGS = ("fog", "rain", "snow", "hail", "thunder")
STATION_DAY = ("station_number", "year", "month", "day")
EARLIEST_MENU_YEAR = 1700


def holdout(key: Column, test_share: float = 0.2) -> Column:
    """True for the deterministic held-out share of rows, by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1000)) < F.lit(int(test_share * 1000))


def station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station and day with a known tornado flag: the mean of its reports'
    readings without sentinels, flags as 0/1 if any report has them, and the month as a number."""
    missing = {"max_temperature": MISSING_TEMPERATURE, "min_temperature": MISSING_TEMPERATURE,
               "total_precipitation": MISSING_PRECIPITATION}
    readings = [F.avg(F.when(F.col(c) != F.lit(missing[c]), F.col(c)) if c in missing else F.col(c).cast("double")).alias(c)
                for c in NUMERIC_READINGS]
    flags = [F.coalesce(F.max(F.col(c).cast("double")), F.lit(0.0)).alias(c) for c in FLAG_READINGS]
    days = weather(spark, data_dir).filter(F.col("tornado").isNotNull()).groupBy(*STATION_DAY).agg(
        *readings, *flags, F.max(F.col("tornado").cast("double")).alias("label"))
    return days.withColumn("month_num", month_number(F.col("month")).cast("double"))


def tornado_pipeline() -> Pipeline:
    imputed = [f"{c}_f" for c in (*NUMERIC_READINGS, "month_num")]
    return Pipeline(stages=[
        Imputer(inputCols=[*NUMERIC_READINGS, "month_num"], outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=[*imputed, *FLAG_READINGS], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])


def _class_weights(df: DataFrame) -> DataFrame:
    """Weight positives by the class ratio so the rare tornado days count."""
    rate = df.agg(F.avg("label")).first()[0]
    if rate is None:
        raise ValueError("no station-days with a known tornado flag to learn from")
    if rate in (0.0, 1.0):
        raise ValueError("the training days hold a single class; nothing to learn")
    return df.withColumn("weight", F.when(F.col("label") == 1.0, F.lit((1 - rate) / rate)).otherwise(F.lit(1.0)))


def train_tornado_classifier(days: DataFrame) -> tuple[PipelineModel, DataFrame]:
    key = F.concat_ws("|", *STATION_DAY)
    train = _class_weights(days.filter(~holdout(key)))
    test = days.filter(holdout(key))
    return tornado_pipeline().fit(train), test


def tornado_day_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn the tornado flag of a station-day from its other readings on 80% of the
    station-days, save the model, and predict the held-out 20%: per station-day, the flag
    itself, its predicted probability (with both classes weighted alike) and the prediction."""
    # The days feed several passes (weights, medians, fit): keep them meanwhile.
    days = station_days(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, test = train_tornado_classifier(days)
        model.write().overwrite().save(f"{out_dir or fresh_output_dir(spark, 'tornado-model')}/model")
        return materialize(model.transform(test).select(
            *STATION_DAY, (F.col("label") == 1).alias("tornado"), vector_to_array("probability")[1].alias("probability"),
            (F.col("prediction") == 1).alias("predicted")), "tornado-days")
    finally:
        days.unpersist()


def priced_items(spark: SparkSession, data_dir: str, item_table: str = "menu_item_priced_csv") -> DataFrame:
    """Flat items with their usable price, menu year and currency."""
    year = year_of_ymd(F.col("menu_date"))
    return flat_items(spark, data_dir, item_table=item_table).select(
        "item_id", "dish_id", "price", plain_price(F.col("price")).alias("usable_price"),
        year.alias("year"),
        F.when(F.trim(F.col("currency")) != F.lit(""), F.trim(F.col("currency")))
        .otherwise(F.lit("(none)")).alias("currency"))


def _dish_sums(train: DataFrame) -> tuple[DataFrame, float]:
    """Per-dish count and sum of log prices of the training rows, and the global mean."""
    glob = train.agg(F.avg("log_price")).first()[0]
    sums = train.groupBy("dish_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("log_price").alias("_s"))
    return sums, glob


def _price_features(df: DataFrame, sums: DataFrame, glob: float, smoothing: float = 20.0,
                    leave_one_out: bool = False) -> DataFrame:
    """Add the dish's smoothed mean log price (target encoding; dishes with few
    prices lean to the global mean). Training rows leave their own price out,
    so the model cannot learn from the answer it is asked to predict. An impossible
    menu year (before printed menus, or in the future) counts as none."""
    n, s = F.coalesce(F.col("_n"), F.lit(0)), F.coalesce(F.col("_s"), F.lit(0.0))
    if leave_one_out:
        n, s = n - 1, s - F.col("log_price")
    level = (s + F.lit(smoothing * glob)) / (n + F.lit(smoothing))
    return (
        df.join(sums, "dish_id", "left")
        .withColumn("dish_level", level)
        .withColumn("dated", F.coalesce(F.col("year").between(EARLIEST_MENU_YEAR, F.year(F.current_date())), F.lit(False)).cast("double"))
        .withColumn("century", F.when(F.col("dated") == 1, (F.col("year") - 1900) / 100).otherwise(F.lit(0.0)))
        .drop("_n", "_s")
    )


def price_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="currency", outputCol="currency_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["currency_idx"], outputCols=["currency_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["dish_level", "century", "dated", "currency_vec"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", regParam=0.01),
    ])


def fit_price_model(train: DataFrame):
    train = train.withColumn("log_price", F.log1p("usable_price"))
    sums, glob = _dish_sums(train)
    if glob is None:
        raise ValueError("no item with a usable price to learn from")
    model = price_pipeline().fit(_price_features(train, sums, glob, leave_one_out=True))
    return model, sums, glob


def predict_price(model, sums: DataFrame, glob: float, rows: DataFrame) -> DataFrame:
    scored = model.transform(_price_features(rows, sums, glob))
    return scored.withColumn("predicted_price", F.greatest(F.expm1("prediction"), F.lit(0.0)))


def price_model_error(items: DataFrame) -> dict[str, float]:
    """Held-out error of the price model and of predicting the mean, in log space, over :func:`priced_items`."""
    priced = items.filter(F.col("usable_price").isNotNull())
    train = priced.filter(~holdout(F.col("item_id")))
    test = priced.filter(holdout(F.col("item_id"))).withColumn("log_price", F.log1p("usable_price"))
    model, sums, glob = fit_price_model(train)
    scored = model.transform(_price_features(test, sums, glob))
    rmse = RegressionEvaluator(labelCol="log_price", metricName="rmse").evaluate(scored)
    base = test.withColumn("prediction", F.lit(glob))
    base_rmse = RegressionEvaluator(labelCol="log_price", metricName="rmse").evaluate(base)
    return {"model": rmse, "mean": base_rmse}


def missing_price_imputation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current item with its price filled: a usable price stays, a
    missing or unusable one is predicted from the dish's price level, the
    menu year and the currency by a model trained on the priced items.
    The filled table is published (replacing the previous one)."""
    items = priced_items(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if items.isEmpty():
            return items.select("item_id", "dish_id", "price", "year", "currency",
                                F.col("usable_price").alias("filled_price"), F.lit(False).alias("imputed"))
        model, sums, glob = fit_price_model(items.filter(F.col("usable_price").isNotNull()))
        filled = predict_price(model, sums, glob, items).select(
            "item_id", "dish_id", "price", "year", "currency",
            F.coalesce("usable_price", "predicted_price").alias("filled_price"),
            F.col("usable_price").isNull().alias("imputed"),
        )
        path = f"{out_dir or fresh_output_dir(spark, 'filled-prices')}/filled_prices"
        filled.write.mode("overwrite").parquet(path)
    finally:
        items.unpersist()
    return spark.read.parquet(path)

# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "station_days",
    "tornado_day_classifier",
    "priced_items",
    "missing_price_imputation",
)
