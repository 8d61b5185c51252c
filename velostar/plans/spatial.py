"""Spatial jobs: walking-distance clusters of stations and the nearest station with bikes.

Both find neighbours with a cube-grid join (``operators.spatial``) instead
of comparing all pairs, and both merge stations at identical coordinates
first, so a placeholder position shared by many stations cannot create a
hot cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.geo import EARTH_RADIUS_M, haversine_m
from velostar.operators.graph import connected_components
from velostar.operators.spatial import chord_of, cube_key, cubes_within, with_xyz
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES

DEFAULT_RADIUS_M = 100.0
CELL = ["_cx", "_cy", "_cz"]
# Search radii for the nearest station, in metres; the last one reaches every place on Earth.
NEAREST_RADII_M = (*(2.0 * 4**i for i in range(12)), 4 * EARTH_RADIUS_M)
# The search starts with cubes that hold about so many candidates.
CANDIDATES_PER_CUBE = 4
# So few places still to settle go to the candidates, which then stay where they are.
FEW_PLACES = 50_000


def station_proximity_clusters(spark: SparkSession, root: str, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Stations linked when within ``radius_m`` (haversine), grouped into connected components.

    ``cluster_id`` is the smallest station id of the component and
    ``cluster_size`` its number of stations; stations without coordinates
    are left out.
    """
    stations = (
        core.dim_station(spark, root)
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(F.col("id").alias("station_id"), F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))
    )
    # Identical coordinates: one point per position, represented by its smallest station id.
    points = stations.groupBy("lat", "lon").agg(F.min("station_id").alias("rep"))
    same_place = stations.join(points, ["lat", "lon"]).where(F.col("station_id") != F.col("rep")).select(
        F.col("station_id").alias("src"), F.col("rep").alias("dst")
    )
    # Cells so small that all their points are linked: each point needs one link, to its cell's smallest id.
    side = chord_of(radius_m) / 1.7321
    placed = with_xyz(points, "lat", "lon").select("rep", "lat", "lon", *cube_key(side)).checkpoint()
    cells = placed.groupBy(*CELL).agg(F.min("rep").alias("cell"))
    members = placed.join(cells, CELL).select("cell", "rep", "lat", "lon").checkpoint()
    in_cell = members.where("rep != cell").select(F.col("rep").alias("src"), F.col("cell").alias("dst"))
    # Linked points of two cells lie at most two cells apart; one such pair links both cells.
    around = cells
    for axis in CELL:
        around = around.withColumn("step", F.explode(F.sequence(F.lit(-2), F.lit(2)))).withColumn(axis, F.col(axis) + F.col("step"))
    neighbours = around.select(*CELL, F.col("cell").alias("src")).join(cells.withColumnRenamed("cell", "dst"), CELL).where("src < dst")
    here = members.select(F.col("cell").alias("src"), F.col("lat").alias("a_lat"), F.col("lon").alias("a_lon"))
    there = members.select(F.col("cell").alias("b"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"))
    close = haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")) <= F.lit(radius_m)
    between = neighbours.join(here, "src").join(there, (F.col("dst") == F.col("b")) & close, "left_semi").select("src", "dst").distinct()
    components = connected_components(in_cell.unionByName(between).unionByName(same_place))
    labelled = stations.join(components, stations.station_id == components.node, "left").select(
        "station_id", F.coalesce("component", "station_id").alias("cluster_id")
    )
    sizes = labelled.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "cluster_id").select("station_id", "cluster_id", "cluster_size")


def _first_radius(candidates: DataFrame) -> int:
    """Place in the radii of the largest whose cubes hold ``CANDIDATES_PER_CUBE`` candidates of a day or fewer on average."""
    cubes = [F.approx_count_distinct(F.xxhash64("created_date", *cube_key(2 * radius))) for radius in NEAREST_RADII_M]
    rows, *used = candidates.agg(F.count(F.lit(1)), *cubes).first()
    return max((i for i, n in enumerate(used) if rows <= CANDIDATES_PER_CUBE * n), default=0)


def nearest_alternative_station(spark: SparkSession, root: str) -> DataFrame:
    """For each empty reading (no bike), the nearest other reading of that day with bikes.

    Candidates are searched within growing radii; a reading is settled by the
    first radius that holds one.  The first radius follows from how densely the
    candidates lie, so that a reading meets few of them however many stations
    there are.  The last holds the whole sphere, so every reading with any
    candidate that day is settled exactly, with ties going to the smaller
    station id.
    """
    readings = (
        core.station_days(spark, root, columns=["id", "created_date", "bicycle_available", "exact_latitude", "exact_longitude"])
        .where("exact_latitude IS NOT NULL AND exact_longitude IS NOT NULL")
        .select(
            F.col("id").alias("station_id"),
            "created_date",
            F.col("bicycle_available").alias("bikes"),
            F.col("exact_latitude").alias("lat"),
            F.col("exact_longitude").alias("lon"),
        )
        .checkpoint()  # read for the searches, the candidates and the result
    )
    empty = readings.where(F.col("bikes") == 0)
    # The answer depends only on the day and the position: each distinct
    # (day, position) is solved once, so many empty readings at one spot
    # cost one search.
    pending = with_xyz(empty.select("created_date", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon")).distinct(), "q_lat", "q_lon")
    # Candidates at one position: only the smallest id can win a tie there.
    candidates = with_xyz(
        readings.where(F.col("bikes") > 0).groupBy("created_date", "lat", "lon").agg(F.min("station_id").alias("cand")),
        "lat",
        "lon",
    ).checkpoint()  # read again at every search level
    pending = pending.checkpoint()
    left, settled = pending.count(), []
    for radius in NEAREST_RADII_M[_first_radius(candidates) :]:
        # Cubes twice as wide as the radius: all places within it lie in 2 x 2 x 2 of them.
        q = pending.select("created_date", "q_lat", "q_lon", F.explode(cubes_within(radius)).alias("cube"))
        q = F.broadcast(q) if left <= FEW_PLACES else q
        c = candidates.select("created_date", "cand", "lat", "lon", F.xxhash64(*cube_key(2 * radius)).alias("cube"))
        distance = haversine_m(F.col("q_lat"), F.col("q_lon"), F.col("lat"), F.col("lon"))
        near = q.join(c, ["created_date", "cube"]).withColumn("distance_m", distance).where(F.col("distance_m") < radius * (1 - 1e-6))
        done = (
            near.groupBy("created_date", "q_lat", "q_lon")
            .agg(F.min(F.struct("distance_m", F.col("cand").alias("nearest_id"))).alias("_b"))
            .select("created_date", "q_lat", "q_lon", "_b.nearest_id", "_b.distance_m")
            .checkpoint()
        )
        settled.append(done)
        pending = pending.join(done, ["created_date", "q_lat", "q_lon"], "left_anti").checkpoint()
        left = pending.count()
        if not left:
            break
    solved = reduce(DataFrame.unionByName, settled)
    positions = empty.select("station_id", "created_date", F.col("lat").alias("q_lat"), F.col("lon").alias("q_lon"))
    return positions.join(solved, ["created_date", "q_lat", "q_lon"], "inner").select(
        "station_id", "created_date", "nearest_id", "distance_m"
    )


NEAREST_ALTERNATIVE_STATION_SQL = f"""
WITH {CORE_CTES},
r AS (SELECT * FROM (
        SELECT 'paris-' || stationcode AS station_id, snapshot_date AS created_date, numbikesavailable AS bikes,
               coordonnees_geo.lat AS lat, coordonnees_geo.lon AS lon FROM paris_first
        UNION ALL
        SELECT 'nantes-' || number, snapshot_date, available_bikes, position.lat, position.lon FROM nantes_first)
      WHERE lat IS NOT NULL AND lon IS NOT NULL),
p AS (SELECT q.station_id, q.created_date, c.station_id AS nearest_id,
             2 * 6371008.8 * asin(least(1.0, sqrt(
               pow(sin((radians(c.lat) - radians(q.lat)) / 2), 2)
               + cos(radians(q.lat)) * cos(radians(c.lat)) * pow(sin((radians(c.lon) - radians(q.lon)) / 2), 2))))
               AS distance_m
      FROM r q JOIN r c ON q.created_date = c.created_date AND c.bikes > 0
      WHERE q.bikes = 0)
SELECT station_id, created_date, arg_min(nearest_id, (distance_m, nearest_id)) AS nearest_id, min(distance_m) AS distance_m
FROM p GROUP BY station_id, created_date
"""
