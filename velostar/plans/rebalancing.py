"""Truck trips of the night: surplus bikes go to nearby stations that lack them.

Stations are matched zone by zone, in small zones first and in larger ones for
what is left.  In a zone the spare bikes of all givers are laid end to end, and
so are the missing bikes of all takers; wherever two stretches overlap, that
many bikes go from the one station to the other.  Sorting the ends finds all
overlaps in one pass, without pairing every giver with every taker.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.functions.geo import haversine_m
from velostar.operators.spatial import cube_key, with_xyz
from velostar.plans import core
from velostar.plans.readings import bike_readings

ZONES_M = (500.0, 2_000.0, 8_000.0)
TRUCK_BIKES = 20
# A station under the first share of its docks takes bikes, one over the second gives them, up to half its docks.
LOW, HIGH = 0.2, 0.8


def unbalanced_stations(spark: SparkSession, root: str) -> DataFrame:
    """``(station_id, lat, lon, gives, amount)``: stations too full or too empty at their last reading."""
    last = bike_readings(spark, root).groupBy("station_id").agg(F.max_by("bikes", "at").alias("bikes"))
    stations = core.dim_station(spark, root).select(
        F.col("id").alias("station_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"), "capacitty"
    )
    share = F.col("bikes") / F.col("capacitty")
    return (
        last.join(stations, "station_id")
        .where("capacitty > 0 AND lat IS NOT NULL AND lon IS NOT NULL")
        .where((share < LOW) | (share > HIGH))
        .select("station_id", "lat", "lon", (share > HIGH).alias("gives"), F.abs(F.col("bikes") - F.floor(F.col("capacitty") / 2)).alias("amount"))
        .where("amount > 0")
    )


def _trips_in_zones(stations: DataFrame, zone_m: float) -> DataFrame:
    """Moves ``(giver, taker, bikes)`` within cubes of side ``zone_m``."""
    zone = ["_cx", "_cy", "_cz"]
    placed = with_xyz(stations, "lat", "lon").select("*", *cube_key(zone_m))
    laid = Window.partitionBy(*zone, "gives").orderBy("_y", "station_id").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("end", F.sum("amount").over(laid))
    # From the last end to the first, so that what follows an end is a running value.
    backwards = Window.partitionBy(*zone).orderBy(F.desc("end"), F.desc("gives"))
    so_far = backwards.rowsBetween(Window.unboundedPreceding, 0)
    station = F.struct("station_id", "lat", "lon")
    return ends.select(
        F.last(F.when(F.col("gives"), station), ignorenulls=True).over(so_far).alias("giver"),
        F.last(F.when(~F.col("gives"), station), ignorenulls=True).over(so_far).alias("taker"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("bikes"),
    ).where("giver IS NOT NULL AND taker IS NOT NULL AND bikes > 0")


def match_stations(stations: DataFrame, zones_m: tuple[float, ...] = ZONES_M) -> DataFrame:
    """``(from_station, to_station, bikes, distance_m)`` for ``stations (station_id, lat, lon, gives, amount)``.

    No station gives or takes more than its amount.  After the last zone size,
    no zone has both a giver and a taker left.
    """
    left, found = stations.checkpoint(), []
    for zone_m in zones_m:
        moves = _trips_in_zones(left, zone_m).checkpoint()
        found.append(moves)
        moved = moves.select(F.explode(F.array("giver.station_id", "taker.station_id")).alias("station_id"), "bikes")
        moved = moved.groupBy("station_id").agg(F.sum("bikes").alias("moved"))
        rest = F.col("amount") - F.coalesce("moved", F.lit(0))
        left = left.join(moved, "station_id", "left").withColumn("amount", rest).drop("moved").where("amount > 0").checkpoint()
    distance = haversine_m(F.col("giver.lat"), F.col("giver.lon"), F.col("taker.lat"), F.col("taker.lon"))
    return reduce(DataFrame.unionByName, found).select(
        F.col("giver.station_id").alias("from_station"), F.col("taker.station_id").alias("to_station"), "bikes", distance.alias("distance_m")
    )


def plan_rebalancing_trips(spark: SparkSession, root: str, truck_bikes: int = TRUCK_BIKES) -> DataFrame:
    """Which stations send how many bikes where tonight, and how many loads of ``truck_bikes`` that takes."""
    return match_stations(unbalanced_stations(spark, root)).withColumn("loads", F.ceil(F.col("bikes") / truck_bikes).cast("int"))
