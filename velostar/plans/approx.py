"""Approximate statistics with stated error bounds, built on mergeable sketches.

Sketch aggregates (HyperLogLog, quantile summaries) combine partially on the
map side and merge after the shuffle, so a hot commune or city costs one
sketch per task, never one task per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.networks import PARIS_FEED
from velostar.plans import core
from velostar.sources.feeds import read_feed

# Rank accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_stations_per_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reporting stations per commune and day.

    Consolidated rows are unique per station and day, so a plain count is
    exact, and cheaper than a sketch.
    """
    days = core.station_days(spark, root, columns=["id", "city_code", "created_date"])
    return (
        days.where(F.col("city_code").isNotNull())
        .groupBy("city_code", "created_date")
        .agg(F.count("*").cast("double").alias("stations_approx"))
    )


def approx_bike_quantiles_by_city(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of bikes per reading for every city, over all days."""
    fact = core.fact_station_statement(spark, root).where(F.col("bicycle_available").isNotNull())
    q = F.percentile_approx("bicycle_available", [0.5, 0.9], accuracy)
    return (
        fact.groupBy("city_id")
        .agg(q.alias("_q"))
        .select("city_id", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))
    )


def approx_top_communes_by_readings(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Communes carrying at least ``threshold`` of all paris readings, with their share.

    The commune key space is bounded by the national register, so exact
    per-commune counts (combined map-side, one row per commune after the
    shuffle) are cheaper than a sketch and meet any error bound.
    """
    rows = read_feed(spark, root, PARIS_FEED).select("code_insee_commune").where(F.col("code_insee_commune").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(F.col("code_insee_commune").alias("city_code")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.select("city_code", (F.col("_n") / total).alias("share_approx")).where(
        F.col("share_approx") >= threshold
    )


APPROX_TOP_COMMUNES_BY_READINGS_SQL = """
SELECT code_insee_commune AS city_code, count(*) * 1.0 / (SELECT count(code_insee_commune) FROM paris_feed)
       AS share_approx
FROM paris_feed WHERE code_insee_commune IS NOT NULL GROUP BY 1
HAVING count(*) * 1.0 / (SELECT count(code_insee_commune) FROM paris_feed) >= 0.01
"""
