"""Snapshot mode: one day's load exactly as the original daily job computes it.

In this mode the consolidated tables hold a single day, and station ids are
not stable:

* a paris id is the document position of the first record of each distinct
  station row (ids have gaps and change with document order);
* nantes ids continue consecutively after the largest paris id, in the order
  of the (station record, address-list record) pairs of the exact address
  match;
* readings find their station by code alone, so a code used by both networks
  matches both ids, and paris readings, loaded last, win key clashes;
* dimensions are upserted day after day and never cleared.

Every function works on any set of days at once (the per-day logic is keyed
by ``snapshot_date``), so replaying all daily runs is one set-based job.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.dates import statement_date
from velostar.networks import COMMUNES_FEED, LOCATIONS_FEED, NANTES_FEED, PARIS_FEED
from velostar.operators.dedup import first_per_key
from velostar.operators.ids import consecutive_ids, positional_ids
from velostar.operators.relational import union_networks
from velostar.operators.validity import keep_valid_days
from velostar.plans.reports import DEFAULT_CITY_NAMES
from velostar.sources.feeds import read_feed

SNAPSHOT_STATION_COLUMNS = [
    "id", "code", "name", "city_name", "city_code", "address",
    "longitude", "latitude", "status", "created_date", "capacitty",
]


def _day(spark: SparkSession, root: str, table: str, run_date) -> Column:
    if run_date is not None:
        return F.lit(str(run_date)).cast("date")
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet").agg(F.max("snapshot_date")).scalar()


def paris_snapshot_stations(spark: SparkSession, root: str, dates: Iterable[dt.date] | Column | None = None) -> DataFrame:
    """Paris station rows with positional ids, per valid day."""
    records = _restrict(read_feed(spark, root, PARIS_FEED), dates)
    records = keep_valid_days(records, PARIS_FEED).select(
        "snapshot_date",
        "pos",
        F.col("stationcode").alias("code"),
        "name",
        F.col("nom_arrondissement_communes").alias("city_name"),
        F.col("code_insee_commune").alias("city_code"),
        F.col("coordonnees_geo.lon").alias("lon"),
        F.col("coordonnees_geo.lat").alias("lat"),
        F.col("is_installed").alias("status"),
        F.col("capacity").alias("capacitty"),
    )
    ids = positional_ids(
        records, ["snapshot_date", "code", "name", "city_name", "city_code", "lon", "lat", "status", "capacitty"]
    )
    return ids.select(
        "id", "code", "name", "city_name", "city_code",
        F.lit(None).cast("string").alias("address"),
        F.col("lon").cast("float").alias("longitude"),
        F.col("lat").cast("float").alias("latitude"),
        "status",
        F.col("snapshot_date").alias("created_date"),
        "capacitty",
    )


def _restrict(df: DataFrame, dates) -> DataFrame:
    if dates is None:
        return df
    if isinstance(dates, Column):
        return df.where(F.col("snapshot_date") == dates)
    return df.where(F.col("snapshot_date").isin(list(dates)))


def nantes_snapshot_stations(
    spark: SparkSession, root: str, dates: Iterable[dt.date] | Column | None = None, paris: DataFrame | None = None
) -> DataFrame:
    """Nantes station rows with ids continuing after each day's largest paris id."""
    nantes = keep_valid_days(_restrict(read_feed(spark, root, NANTES_FEED), dates), NANTES_FEED).select(
        "snapshot_date",
        F.col("pos").alias("npos"),
        "number",
        "name",
        "address",
        F.col("position.lon").alias("lon"),
        F.col("position.lat").alias("lat"),
        "bike_stands",
    )
    loc = _restrict(read_feed(spark, root, LOCATIONS_FEED), dates).select(
        F.col("snapshot_date").alias("_ld"), F.col("pos").alias("lpos"), "localisation", "commune", "insee"
    )
    pairs = nantes.join(
        loc,
        (F.col("snapshot_date") == F.col("_ld")) & F.col("address").eqNullSafe(F.col("localisation")),
        "left",
    )
    projection = ["snapshot_date", "number", "name", "commune", "insee", "address", "lon", "lat", "bike_stands"]
    kept = (
        pairs.groupBy(*projection)
        .agg(F.min(F.struct("npos", "lpos")).alias("_first"))
        .select(*projection, F.col("_first.npos").alias("npos"), F.col("_first.lpos").alias("lpos"))
    )
    if paris is None:
        paris = paris_snapshot_stations(spark, root, dates)
    # One row per day: the largest paris id, where the nantes numbering starts.
    max_paris = paris.groupBy(F.col("created_date").alias("_pd")).agg(F.max(F.col("id").cast("long")).alias("_m"))
    kept = kept.join(F.broadcast(max_paris), F.col("snapshot_date") == F.col("_pd"), "left")
    numbered = consecutive_ids(
        kept,
        order=["npos", "lpos"],
        start=F.coalesce(F.col("_m"), F.lit(0)),
        partition=["snapshot_date"],
    )
    return numbered.select(
        F.col("id").cast("string").alias("id"),
        F.col("number").alias("code"),
        "name",
        F.col("commune").alias("city_name"),
        F.col("insee").alias("city_code"),
        "address",
        F.col("lon").cast("float").alias("longitude"),
        F.col("lat").cast("float").alias("latitude"),
        F.lit(None).cast("string").alias("status"),
        F.col("snapshot_date").alias("created_date"),
        F.col("bike_stands").alias("capacitty"),
    )


def snapshot_stations(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """``consolidate_station`` rows of snapshot mode for the given days, both networks."""
    paris = paris_snapshot_stations(spark, root, dates)
    return paris.unionByName(nantes_snapshot_stations(spark, root, dates, paris))


def paris_positional_station_ids(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """One day's paris stations with positional ids (default: the newest paris document)."""
    day = _day(spark, root, PARIS_FEED.table, run_date)
    return paris_snapshot_stations(spark, root, day).select(
        "id", "code", "name", "city_name", "city_code", "longitude", "latitude", "status", "created_date", "capacitty"
    )


PARIS_POSITIONAL_STATION_IDS_SQL = """
WITH d AS (SELECT max(snapshot_date) AS d FROM paris_feed),
p AS (SELECT * FROM paris_feed WHERE snapshot_date = (SELECT d FROM d)
      AND NOT EXISTS (SELECT 1 FROM paris_feed x WHERE x.snapshot_date = (SELECT d FROM d) AND x.stationcode IS NULL))
SELECT CAST(min(pos) AS VARCHAR) AS id, stationcode AS code, name, nom_arrondissement_communes AS city_name,
       code_insee_commune AS city_code, CAST(coordonnees_geo.lon AS FLOAT) AS longitude,
       CAST(coordonnees_geo.lat AS FLOAT) AS latitude, is_installed AS status, (SELECT d FROM d) AS created_date,
       capacity AS capacitty
FROM p
GROUP BY stationcode, name, nom_arrondissement_communes, code_insee_commune, coordonnees_geo.lon,
         coordonnees_geo.lat, is_installed, capacity
"""


def nantes_continued_station_ids(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """One day's nantes stations numbered after that day's largest paris id (default: newest nantes day)."""
    day = _day(spark, root, NANTES_FEED.table, run_date)
    return nantes_snapshot_stations(spark, root, day).select(
        "id", "code", "name", "city_name", "city_code", "address", "longitude", "latitude", "capacitty"
    )


NANTES_CONTINUED_STATION_IDS_SQL = """
WITH d AS (SELECT max(snapshot_date) AS d FROM nantes_feed),
p AS (SELECT * FROM paris_feed WHERE snapshot_date = (SELECT d FROM d)
      AND NOT EXISTS (SELECT 1 FROM paris_feed x WHERE x.snapshot_date = (SELECT d FROM d) AND x.stationcode IS NULL)),
m AS (SELECT coalesce(max(pos), 0) AS m FROM (
        SELECT min(pos) AS pos FROM p GROUP BY stationcode, name, nom_arrondissement_communes, code_insee_commune,
               coordonnees_geo.lon, coordonnees_geo.lat, is_installed, capacity)),
n AS (SELECT * FROM nantes_feed WHERE snapshot_date = (SELECT d FROM d)
      AND NOT EXISTS (SELECT 1 FROM nantes_feed x WHERE x.snapshot_date = (SELECT d FROM d) AND x.number IS NULL)),
l AS (SELECT * FROM station_locations WHERE snapshot_date = (SELECT d FROM d)),
pairs AS (SELECT n.number, n.name, l.commune, l.insee, n.address, n.position.lon AS lon, n.position.lat AS lat,
                 n.bike_stands, n.pos AS npos, l.pos AS lpos
          FROM n LEFT JOIN l ON n.address IS NOT DISTINCT FROM l.localisation),
kept AS (SELECT number, name, commune, insee, address, lon, lat, bike_stands,
                min((npos, coalesce(lpos, -1))) AS o
         FROM pairs GROUP BY ALL)
SELECT CAST((SELECT m FROM m) + row_number() OVER (ORDER BY o) AS VARCHAR) AS id, number AS code, name,
       commune AS city_name, insee AS city_code, address, CAST(lon AS FLOAT) AS longitude,
       CAST(lat AS FLOAT) AS latitude, bike_stands AS capacitty
FROM kept
"""


def _readings(records: DataFrame, code: str, docks: str, bikes: str, update: str, stations: DataFrame, how: str):
    st = stations.select(F.col("id").alias("station_id"), F.col("code").alias("_code"), F.col("created_date").alias("_sd"))
    joined = records.join(st, (F.col(code) == F.col("_code")) & (F.col("snapshot_date") == F.col("_sd")), how)
    return joined.select(
        "station_id",
        F.col(docks).alias("bicycle_docks_available"),
        F.col(bikes).alias("bicycle_available"),
        statement_date(update).alias("last_statement_date"),
        F.col("snapshot_date").alias("created_date"),
        "pos",
    )


def snapshot_statements(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """One day's readings of both networks attached to snapshot-mode ids by code alone.

    Paris readings left-join the station table and nantes readings inner-join
    it, on the code only; duplicates collapse to the first record.  The
    paris batch is loaded after the nantes batch, so it wins a clashing key.
    Paris readings that find no station are left out (the audit counts them).
    """
    day = _day(spark, root, PARIS_FEED.table, run_date)
    return _snapshot_statements(spark, root, day, snapshot_stations(spark, root, day))


def _snapshot_statements(spark: SparkSession, root: str, dates, stations: DataFrame) -> DataFrame:
    paris = keep_valid_days(_restrict(read_feed(spark, root, PARIS_FEED), dates), PARIS_FEED)
    nantes = keep_valid_days(_restrict(read_feed(spark, root, NANTES_FEED), dates), NANTES_FEED)
    p = _readings(paris, "stationcode", "numdocksavailable", "numbikesavailable", "duedate", stations, "left")
    n = _readings(nantes, "number", "available_bike_stands", "available_bikes", "last_update", stations, "inner")
    # Nantes is loaded first and paris second: the later batch wins a key,
    # the first record wins within a batch.  Unmatched paris readings have no id.
    merged = union_networks(
        [n.where(F.col("station_id").isNotNull()), p.where(F.col("station_id").isNotNull())],
        ["station_id", "created_date"],
        order="pos",
    )
    return merged.select(
        "station_id", "bicycle_docks_available", "bicycle_available", "last_statement_date", "created_date"
    )


def snapshot_cities(spark: SparkSession, root: str, dates=None) -> DataFrame:
    """``consolidate_city`` rows of snapshot mode: the day's first record per code."""
    communes = keep_valid_days(_restrict(read_feed(spark, root, COMMUNES_FEED), dates), COMMUNES_FEED)
    first = first_per_key(communes.select("snapshot_date", "pos", "code", "nom", "population"), ["snapshot_date", "code"])
    return first.select(
        F.col("code").alias("id"),
        F.col("nom").alias("name"),
        F.col("population").alias("nb_inhabitants"),
        F.col("snapshot_date").alias("created_date"),
    )


def snapshot_docks_by_city(
    spark: SparkSession, root: str, run_date: dt.date | str | None = None, names: Iterable[str] = DEFAULT_CITY_NAMES
) -> DataFrame:
    """Free docks per named city for one day with snapshot-mode ids and code-only lookups.

    The fact joins readings to the day's station table by id and to the
    day's cities by the station's commune code, without a date condition.
    """
    day = _day(spark, root, PARIS_FEED.table, run_date)
    stations = snapshot_stations(spark, root, day)
    statements = _snapshot_statements(spark, root, day, stations)
    cities = snapshot_cities(spark, root, day)
    fact = _snapshot_fact(statements, stations, cities)
    newest = stations.agg(F.max("created_date")).scalar()
    sums = (
        fact.where(F.col("created_date") == newest)
        .groupBy("city_id")
        .agg(F.sum("bicycle_docks_available").alias("sum_bicycle_docks_available"))
    )
    dim = cities.where(F.lower("name").isin([n.lower() for n in names]))
    return dim.join(sums, dim.id == sums.city_id, "inner").select("name", "sum_bicycle_docks_available")


def _snapshot_fact(statements: DataFrame, stations: DataFrame, cities: DataFrame) -> DataFrame:
    st = stations.select(F.col("id").alias("_sid"), F.col("city_code").alias("_city"))
    ct = cities.select(F.col("id").alias("city_id")).distinct()
    return (
        statements.join(st, F.col("station_id") == F.col("_sid"), "inner")
        .join(ct, F.col("_city") == F.col("city_id"), "inner")
        .select(
            "station_id", "city_id", "bicycle_docks_available", "bicycle_available",
            "last_statement_date", "created_date",
        )
    )


def snapshot_dims_after_daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """Both dimension tables left by running the snapshot-mode daily job once per day, in date order.

    Each run upserts that day's rows by key, so a key ends with the
    attributes of the last day it was loaded on; nothing is deleted.  Run
    one by one or replayed together, the result is the newest row per key,
    which one set-based job computes over all days.  Output: ``table_name``
    ('dim_city' or 'dim_station'), the key ``id`` and the attributes.
    """
    stations = snapshot_stations(spark, root)
    dim_station = stations.groupBy("id").agg(
        F.max_by(F.struct("code", "name", "address", "longitude", "latitude", "status", "capacitty"), "created_date").alias("a")
    )
    cities = snapshot_cities(spark, root)
    dim_city = cities.groupBy("id").agg(F.max_by(F.struct("name", "nb_inhabitants"), "created_date").alias("a"))
    return dim_station.select(
        F.lit("dim_station").alias("table_name"),
        "id",
        "a.code",
        "a.name",
        "a.address",
        "a.longitude",
        "a.latitude",
        "a.status",
        "a.capacitty",
        F.lit(None).cast("int").alias("nb_inhabitants"),
    ).unionByName(
        dim_city.select(
            F.lit("dim_city").alias("table_name"),
            "id",
            F.lit(None).cast("string").alias("code"),
            "a.name",
            F.lit(None).cast("string").alias("address"),
            F.lit(None).cast("float").alias("longitude"),
            F.lit(None).cast("float").alias("latitude"),
            F.lit(None).cast("string").alias("status"),
            F.lit(None).cast("int").alias("capacitty"),
            "a.nb_inhabitants",
        )
    )
