"""Models judged on held-out days and by their defining properties."""

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from conftest import data_dir
from velostar.plans import analytics, core, models

CUT = dt.date(2025, 4, 24)


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_empty_model_beats_chance_on_held_out_days(spark, root):
    features = models.station_day_features(spark, root)
    model = models.train_empty_model(features, CUT)
    held_out = features.where((F.col("created_date") > F.lit(CUT)) & F.col("label").isNotNull())
    scored = models.empty_probability(model, held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob_empty", labelCol="label").evaluate(scored)
    assert auc > 0.52


def test_empty_prediction_covers_every_station(spark, root):
    out = models.predict_station_empty_next_day(spark, root)
    stations = core.dim_station(spark, root).count()
    rows = out.collect()
    assert len(rows) == stations
    assert all(0.0 <= r.prob_empty <= 1.0 for r in rows)
    assert {str(r.target_date) for r in rows} == {"2025-05-02"}


def test_forecast_beats_recent_mean_on_held_out_week(spark, root):
    forecast = models.forecast_city_bikes(spark, root, until=CUT)
    daily = analytics.city_daily_availability(spark, root)
    actual = daily.where(F.col("created_date") > F.lit(CUT)).select(
        "city_id", F.col("created_date").alias("forecast_date"), "bikes"
    )
    naive = (
        daily.where((F.col("created_date") <= F.lit(CUT)) & (F.col("created_date") > F.lit(CUT - dt.timedelta(days=7))))
        .groupBy("city_id")
        .agg(F.avg("bikes").alias("naive"))
    )
    errors = forecast.join(actual, ["city_id", "forecast_date"]).join(naive, "city_id").agg(
        F.avg(F.abs(F.col("bikes_forecast") - F.col("bikes"))).alias("model"),
        F.avg(F.abs(F.col("naive") - F.col("bikes"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert errors.n > 0 and errors.model <= errors.naive


def test_usage_clusters_assign_nearest_centre(spark, root):
    out = models.station_usage_clusters(spark, root, k=4)
    cols = [f"dow_{i}" for i in range(1, 8)]
    rows = out.collect()
    assert len({r.station_id for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}
    centres = {}
    for r in rows:
        centres.setdefault(r.cluster, []).append([r[c] for c in cols])
    means = {k: [sum(v[i] for v in vs) / len(vs) for i in range(7)] for k, vs in centres.items()}

    def dist(p, q):
        return sum((a - b) ** 2 for a, b in zip(p, q))

    nearest = sum(
        dist([r[c] for c in cols], means[r.cluster]) <= min(dist([r[c] for c in cols], m) for m in means.values()) + 1e-9
        for r in rows
    )
    assert nearest >= 0.99 * len(rows)


def test_features_are_derived_from_stored_station_days(spark):
    assert models.station_day_features(spark, data_dir("sf0.001")).inputFiles() == []
