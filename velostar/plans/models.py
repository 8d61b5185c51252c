"""Learned and statistical models over the readings, trained and applied with Spark ML.

* ``predict_station_empty_next_day``: logistic regression on per-station
  features of a day (bikes, occupancy, recent emptiness, next day of week)
  predicting an empty station the next day.
* ``forecast_city_bikes``: per city, the next seven days' total bikes from a
  same-weekday seasonal average scaled to the city's recent level.
* ``station_usage_clusters``: k-means on each station's weekday occupancy
  profile.

Features come from per-station windows (a partition holds one row per day)
and per-city aggregates; training is distributed by Spark ML.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.plans import analytics, core

FEATURES = [
    "empty_today", "full_today", "occupancy", "bikes_missing", "empty_share_7d", "occupancy_7d", "empty_share_all",
    "capacity_log",
    *[f"next_dow_{i}" for i in range(1, 8)],
]


def station_day_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per station reading: model features and, where the next day was read, the label."""
    r = core.station_days(
        spark, root, columns=["id", "created_date", "bicycle_available", "bicycle_docks_available", "capacitty"]
    ).select(
        F.col("id").alias("station_id"),
        "created_date",
        F.col("bicycle_available").alias("bikes"),
        F.col("bicycle_docks_available").alias("docks"),
        F.col("capacitty").alias("capacity"),
    ).checkpoint()  # read for training and again for the forecast
    day_no = F.datediff("created_date", F.lit("1970-01-01").cast("date"))
    by_station = Window.partitionBy("station_id").orderBy(day_no)
    week = by_station.rangeBetween(-6, 0)
    empty = (F.col("bikes") == 0).cast("double")
    occupancy = F.when(F.col("capacity") > 0, F.least(F.col("bikes") / F.col("capacity"), F.lit(2.0)))
    next_day = F.lead("created_date").over(by_station)
    next_bikes = F.lead("bikes").over(by_station)
    next_dow = F.weekday(F.date_add("created_date", 1)) + 1
    out = r.select(
        "station_id",
        "created_date",
        F.coalesce(empty, F.lit(0.0)).alias("empty_today"),
        F.coalesce((F.col("docks") == 0).cast("double"), F.lit(0.0)).alias("full_today"),
        F.coalesce(occupancy, F.lit(0.5)).alias("occupancy"),
        F.col("bikes").isNull().cast("double").alias("bikes_missing"),
        F.coalesce(F.avg(empty).over(week), F.lit(0.0)).alias("empty_share_7d"),
        F.coalesce(F.avg(occupancy).over(week), F.lit(0.5)).alias("occupancy_7d"),
        F.coalesce(F.avg(empty).over(by_station.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0.0)).alias(
            "empty_share_all"
        ),
        F.log1p(F.coalesce(F.col("capacity"), F.lit(0)).cast("double")).alias("capacity_log"),
        *[(next_dow == i).cast("double").alias(f"next_dow_{i}") for i in range(1, 8)],
        F.when((next_day == F.date_add("created_date", 1)) & next_bikes.isNotNull(), (next_bikes == 0).cast("double")).alias(
            "label"
        ),
    )
    return out


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def train_empty_model(features: DataFrame, until: dt.date | None = None) -> LogisticRegressionModel:
    """Fit the next-day-empty classifier on labelled rows (dated up to ``until``)."""
    rows = features.where(F.col("label").isNotNull())
    if until is not None:
        rows = rows.where(F.col("created_date") <= F.lit(until))
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(_assemble(rows))


def empty_probability(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``prob_empty``: the model's probability that the station is empty the next day."""
    scored = model.transform(_assemble(rows))
    return scored.withColumn("prob_empty", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def predict_station_empty_next_day(spark: SparkSession, root: str) -> DataFrame:
    """Each station's probability of reporting no bike on the day after the last loaded day.

    The model is trained on every station-day whose next day was read; each
    station is scored from its latest reading, with the next day of week set
    to that of the day after the last loaded day.
    """
    features = station_day_features(spark, root)
    model = train_empty_model(features)
    last = features.agg(F.max("created_date")).scalar()
    latest = (
        features.groupBy("station_id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in FEATURES if not c.startswith("next_dow_")]), "created_date").alias("_f"))
        .select("station_id", "_f.*")
    )
    target = F.date_add(last, 1)
    latest = latest.select(
        "*", target.alias("target_date"), *[((F.weekday(target) + 1) == i).cast("double").alias(f"next_dow_{i}") for i in range(1, 8)]
    )
    return empty_probability(model, latest).select("station_id", "target_date", "prob_empty")


def forecast_city_bikes(
    spark: SparkSession,
    root: str,
    horizon_days: int = 7,
    season_half_life: float = 14,
    level_half_life: float = 4,
    until: dt.date | None = None,
) -> DataFrame:
    """Each city's total bikes for each of the next ``horizon_days`` days after the last loaded day.

    All days of a city count, with a weight that halves every
    ``season_half_life`` days before the city's own last day, so a city that
    fell silent has a forecast too.  forecast(t) = weighted mean of the city's
    totals on t's weekday, times the ratio of its level (a mean whose weights
    halve every ``level_half_life`` days) to its weighted mean; a city without a
    same-weekday total gets its level.  ``until`` forecasts from the history
    up to that day instead of all of it.
    """
    daily = analytics.city_daily_availability(spark, root).where(F.col("bikes").isNotNull()).select(
        "city_id", "created_date", F.col("bikes").cast("double").alias("bikes")
    )
    if until is not None:
        daily = daily.where(F.col("created_date") <= F.lit(until))
    daily = daily.checkpoint()
    last = daily.agg(F.max("created_date")).first()[0]
    age = F.date_diff("_last", "created_date")

    def mean(half_life: float) -> Column:
        weight = F.pow(F.lit(0.5), age / half_life)
        return F.sum(weight * F.col("bikes")) / F.sum(weight)

    aged = daily.join(daily.groupBy("city_id").agg(F.max("created_date").alias("_last")), "city_id")
    level = aged.groupBy("city_id").agg(mean(season_half_life).alias("_season"), mean(level_half_life).alias("_level"))
    by_weekday = aged.groupBy("city_id", F.weekday("created_date").alias("_dow")).agg(mean(season_half_life).alias("_same_day"))
    # Each city's forecast days, generated in place from the horizon.
    first_day = F.lit(last).cast("date")
    days = F.sequence(F.date_add(first_day, 1), F.date_add(first_day, horizon_days))
    grid = level.select("*", F.explode(days).alias("forecast_date")).withColumn("_dow", F.weekday("forecast_date"))
    ratio = F.when(F.col("_season") > 0, F.col("_level") / F.col("_season")).otherwise(F.lit(1.0))
    forecast = F.coalesce(F.col("_same_day") * ratio, F.col("_level"))
    return grid.join(by_weekday, ["city_id", "_dow"], "left").select(
        "city_id", "forecast_date", F.round(forecast, 3).alias("bikes_forecast")
    )


def station_usage_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Stations grouped by their weekday occupancy profile into ``k`` k-means clusters.

    Profile: the station's average occupancy for each ISO weekday, a missing
    weekday taking the station's overall average.  Output: station_id,
    cluster and the seven profile values.
    """
    profile = analytics.weekday_occupancy_profile(spark, root)
    wide = profile.groupBy("station_id").pivot("weekday", list(range(1, 8))).agg(F.first("avg_occupancy"))
    cols = [str(i) for i in range(1, 8)]
    overall = sum(F.coalesce(F.col(c), F.lit(0.0)) for c in cols) / sum(F.col(c).isNotNull().cast("int") for c in cols)
    filled = wide.select("station_id", *[F.coalesce(F.col(c), overall).alias(f"dow_{c}") for c in cols])
    features = VectorAssembler(inputCols=[f"dow_{c}" for c in cols], outputCol="features").transform(filled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    return model.transform(features).select("station_id", F.col("cluster").cast("int"), *[f"dow_{c}" for c in cols])
