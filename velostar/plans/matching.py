"""Stations and addresses that belong together although their keys differ.

Both jobs find candidate pairs by a join on equal keys, so they never compare
all pairs: parts of an address for misspelled addresses, cubes of space for
stations that came back under a new code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.geo import haversine_m
from velostar.operators.spatial import chord_of, cube_key, neighbour_keys, with_xyz
from velostar.plans import core
from velostar.plans.audits import plain_address, unlocated_nantes_stations
from velostar.plans.sql_views import CORE_CTES

MOST_EDITS = 2
SAME_PLACE_M = 100.0


def _parts(text: Column, most_edits: int) -> Column:
    """A text cut into ``most_edits`` + 1 parts: ``(length of the text, number of the part, part)``."""
    length = F.length(text)

    def part(i: Column) -> Column:
        start, end = _cut(length, i, most_edits), _cut(length, i + 1, most_edits)
        return F.struct(length.alias("length"), i.alias("i"), F.substr(text, start + 1, end - start).alias("part"))

    return F.transform(F.sequence(F.lit(0), F.lit(most_edits)), part)


def _cut(length: Column, i: Column, most_edits: int) -> Column:
    return F.floor(i * length / (most_edits + 1)).cast("int")


def _possible_parts(text: Column, most_edits: int) -> Column:
    """Every ``_parts`` entry that a text within ``most_edits`` edits of this one may have in common with it.

    An edit spoils one part at most, so one of them stands unchanged in both
    texts, at places that differ by ``most_edits`` at most.
    """
    numbers, moves = F.sequence(F.lit(0), F.lit(most_edits)), F.sequence(F.lit(-most_edits), F.lit(most_edits))

    def of_length(move: Column) -> Column:
        length = F.length(text) + move

        def of_part(i: Column) -> Column:
            start, end = _cut(length, i, most_edits), _cut(length, i + 1, most_edits)

            def at(shift: Column) -> Column:
                part = F.when(start + shift >= 0, F.substr(text, start + shift + 1, end - start))
                return F.struct(length.alias("length"), i.alias("i"), part.alias("part"))

            return F.transform(moves, at)

        return F.flatten(F.transform(numbers, of_part))

    return F.array_distinct(F.flatten(F.transform(moves, of_length)))


def similar_addresses(addresses: DataFrame, known: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``(day, text, pos, distance)``: the most similar of ``known (day, text, pos)`` for each of ``addresses (day, text)``.

    ``distance`` counts the letters to insert, delete or replace, at most
    ``most_edits``.  Among equals the smallest ``pos`` is taken.
    """
    keys = ["day", "length", "i", "part"]
    left = addresses.distinct().select("day", "text", F.explode(_possible_parts(F.col("text"), most_edits)).alias("k"))
    right = known.groupBy("day", F.col("text").alias("other")).agg(F.min("pos").alias("pos"))
    right = right.select("day", "other", "pos", F.explode(_parts(F.col("other"), most_edits)).alias("k"))
    # Lists repeat from day to day, so their files are far smaller than their rows: too many to send to every task.
    pairs = left.select("day", "text", "k.*").join(right.select("day", "other", "pos", "k.*").hint("merge"), keys)
    near = pairs.withColumn("distance", F.levenshtein("text", "other", most_edits)).where("distance >= 0")
    return near.groupBy("day", "text").agg(F.min(F.struct("distance", "pos")).alias("best")).select("day", "text", "best.*")


def suggest_station_communes(spark: SparkSession, root: str, most_edits: int = MOST_EDITS) -> DataFrame:
    """Propose a commune for each nantes station-day without one, from the most similar address of that day's list.

    Letter case and white space at the ends do not count.  Without an address,
    or a similar one within ``most_edits`` edits, nothing is proposed.
    """
    stations = unlocated_nantes_stations(spark, root).select(
        "station_id", "created_date", "address", F.col("created_date").alias("day"), plain_address(F.col("address")).alias("text")
    )
    listed = core.first_locations(spark, root).where("localisation IS NOT NULL").withColumnRenamed("snapshot_date", "day")
    known = listed.select("day", plain_address(F.col("localisation")).alias("text"), "pos")
    best = similar_addresses(stations.where("text IS NOT NULL").select("day", "text"), known, most_edits)
    found = best.join(listed.hint("merge"), ["day", "pos"])
    return stations.join(found.hint("merge"), ["day", "text"], "left").select(
        "station_id", "created_date", "address", "localisation", "distance", "commune", "insee"
    )


def _closest_first(pairs: DataFrame) -> DataFrame:
    """Match ``pairs (old_id, new_id, distance_m)`` one to one, the closest possible pair first.

    A pair that is the closest for both of its sides is matched whatever the
    others do, so every round settles all such pairs at once.
    """
    rank, rounds = F.struct("distance_m", "old_id", "new_id"), []
    left = pairs.checkpoint()
    while not left.isEmpty():
        sides = [left.groupBy(side).agg(F.min(rank).alias("best")).select("best") for side in ("old_id", "new_id")]
        matched = sides[0].intersect(sides[1]).select("best.*").checkpoint()
        rounds.append(matched)
        left = reduce(lambda rest, side: rest.join(matched.select(side), side, "left_anti"), ("old_id", "new_id"), left).checkpoint()
    return reduce(DataFrame.unionByName, rounds, left.select("distance_m", "old_id", "new_id"))


def match_renumbered_stations(spark: SparkSession, root: str, limit_m: float = SAME_PLACE_M) -> DataFrame:
    """Stations that came back under a new code: ``old_id``, ``new_id``, last and first day, and their distance.

    The new station appears after the old one's last day, in the same network
    and at most ``limit_m`` away.  Each station is matched once at most.
    """
    days = core.station_days(spark, root, columns=["network", "id", "created_date", "exact_latitude", "exact_longitude"])
    placed = F.when(F.col("exact_latitude").isNotNull() & F.col("exact_longitude").isNotNull(), F.col("created_date"))
    place = F.struct(F.col("exact_latitude").alias("lat"), F.col("exact_longitude").alias("lon"))
    stations = days.groupBy("network", "id").agg(
        F.min("created_date").alias("first_seen"), F.max("created_date").alias("last_seen"),
        F.min_by(place, placed).alias("first_place"), F.max_by(place, placed).alias("last_place"),
    )
    side, cube = chord_of(limit_m) * 1.001, ["network", "_nx", "_ny", "_nz"]
    old = with_xyz(stations.where("last_place IS NOT NULL").select("network", F.col("id").alias("old_id"), "last_seen", "last_place.*"), "lat", "lon")
    new = with_xyz(stations.where("first_place IS NOT NULL").select("network", F.col("id").alias("new_id"), "first_seen", "first_place.*"), "lat", "lon")
    near_old = old.select("network", "old_id", "last_seen", F.col("lat").alias("old_lat"), F.col("lon").alias("old_lon"), F.explode(neighbour_keys(side)).alias("n"))
    pairs = (
        near_old.select("*", "n.*").drop("n")
        .join(new.select("network", "new_id", "first_seen", "lat", "lon", *cube_key(side, "_n")), cube)
        .where("first_seen > last_seen")
        .withColumn("distance_m", haversine_m(F.col("old_lat"), F.col("old_lon"), F.col("lat"), F.col("lon")))
        .where(F.col("distance_m") <= limit_m)
    )
    matched = _closest_first(pairs.select("old_id", "new_id", "distance_m"))
    return (
        matched.join(stations.select(F.col("id").alias("old_id"), "last_seen"), "old_id")
        .join(stations.select(F.col("id").alias("new_id"), "first_seen"), "new_id")
        .select("old_id", "new_id", "last_seen", "first_seen", "distance_m")
    )


# Reference SQL (DuckDB dialect): all pairs are compared.
SUGGEST_STATION_COMMUNES_SQL = rf"""
WITH {CORE_CTES},
unlocated AS (
  SELECT 'nantes-' || n.number AS station_id, n.snapshot_date AS created_date, n.address,
         lower(regexp_replace(n.address, '^\s+|\s+$', '', 'g')) AS text
  FROM nantes_first n
  WHERE NOT EXISTS (SELECT 1 FROM loc_first l WHERE l.snapshot_date = n.snapshot_date AND l.localisation IS NOT DISTINCT FROM n.address)),
listed AS (
  SELECT *, lower(regexp_replace(localisation, '^\s+|\s+$', '', 'g')) AS text FROM loc_first WHERE localisation IS NOT NULL),
best AS (
  SELECT station_id, created_date, localisation, commune, insee, levenshtein(u.text, l.text) AS distance
  FROM unlocated u JOIN listed l ON l.snapshot_date = u.created_date AND levenshtein(u.text, l.text) <= {MOST_EDITS}
  QUALIFY row_number() OVER (PARTITION BY station_id, created_date ORDER BY levenshtein(u.text, l.text), pos) = 1)
SELECT station_id, created_date, address, localisation, distance, commune, insee
FROM unlocated LEFT JOIN best USING (station_id, created_date)
"""
