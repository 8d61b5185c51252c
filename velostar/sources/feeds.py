"""Scans of the landed feed tables.

Each feed table holds one row per record of a daily JSON document, with the
document's date (``snapshot_date``) and the record's position in it
(``pos``).  ``(snapshot_date, pos)`` orders a day's records as the document
did, so "first record" always means "smallest pos".

A date filter is a plain ``IN`` predicate on ``snapshot_date``: Parquet
pushes it down, and a table partitioned by ``snapshot_date`` prunes to the
chosen folders.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.columns import flatten_records
from velostar.networks import COMMUNES_FEED, LOCATIONS_FEED, NANTES_FEED, PARIS_FEED, Feed

DateLike = dt.date | str


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _as_date(d: DateLike) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def read_feed(
    spark: SparkSession, root: str, feed: Feed | str, dates: Iterable[DateLike] | None = None
) -> DataFrame:
    """Read a feed table, optionally restricted to some snapshot dates.

    ``root`` holds either feed tables (``<table>.parquet``) or a landing
    folder written by :func:`velostar.sources.landing.land_feed_snapshots`
    (``<feed>/snapshot_date=.../*.json``).
    """
    from velostar.networks import FEEDS
    from velostar.sources.landing import landed_path, read_landed
    from velostar.warehouse import path_exists

    from velostar.schemas import FEED_SCHEMAS

    f = feed if isinstance(feed, Feed) else next(x for x in FEEDS if x.table == feed)
    path = table_path(root, f.table)
    if not path_exists(spark, path) and path_exists(spark, landed_path(root, f)):
        df = read_landed(spark, root, f)
    else:
        # The declared schema skips schema inference and pins every field's type.
        df = spark.read.schema(FEED_SCHEMAS[f.table]).parquet(path)
    if dates is not None:
        df = df.where(F.col("snapshot_date").isin([_as_date(d) for d in dates]))
    return df


def scan_paris_feed(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """Paris records as flat, typed rows: ``coordonnees_geo`` becomes ``coordonnees_geo_lon/_lat``.

    Every record is kept, repeats and error payloads included; text is untouched.
    """
    return flatten_records(read_feed(spark, root, PARIS_FEED, dates))


def scan_nantes_feed(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """Nantes records as flat, typed rows: ``position`` becomes ``position_lon/_lat``."""
    return flatten_records(read_feed(spark, root, NANTES_FEED, dates))


def scan_locations_feed(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """The nantes address-to-commune list, every record, null addresses included."""
    return read_feed(spark, root, LOCATIONS_FEED, dates).select(
        "snapshot_date", "pos", "localisation", "commune", "insee"
    )


def scan_communes_feed(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """The commune register, every record; codes stay text with their leading zeros."""
    return read_feed(spark, root, COMMUNES_FEED, dates).select("snapshot_date", "pos", "code", "nom", "population")


# Reference SQL of the scans over all dates (DuckDB dialect).
SCAN_PARIS_FEED_SQL = """
SELECT snapshot_date, pos, stationcode, name, is_installed, capacity, numdocksavailable, numbikesavailable,
       mechanical, ebike, is_renting, is_returning, duedate,
       coordonnees_geo.lon AS coordonnees_geo_lon, coordonnees_geo.lat AS coordonnees_geo_lat,
       nom_arrondissement_communes, code_insee_commune
FROM paris_feed
"""
SCAN_NANTES_FEED_SQL = """
SELECT snapshot_date, pos, number, name, address, position.lon AS position_lon, position.lat AS position_lat,
       bike_stands, available_bike_stands, available_bikes, status, last_update
FROM nantes_feed
"""
SCAN_LOCATIONS_FEED_SQL = "SELECT snapshot_date, pos, localisation, commune, insee FROM station_locations"
SCAN_COMMUNES_FEED_SQL = "SELECT snapshot_date, pos, code, nom, population FROM communes"
