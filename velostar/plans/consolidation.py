"""Consolidation jobs: daily feed documents to dated city, station and reading tables.

Each job keeps, per key and day, the first record of the day's document, and
skips days whose document is rejected.  The ``consolidate_*`` jobs write
their table partitioned by ``created_date`` (into ``warehouse``, or a fresh
folder under the shared checkpoint folder) and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.networks import NANTES, PARIS, PARIS_FEED
from velostar.operators.dedup import first_per_key
from velostar.operators.validity import keep_valid_days
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.schemas import CONSOLIDATE_CITY, CONSOLIDATE_STATION, CONSOLIDATE_STATION_STATEMENT
from velostar.sources.feeds import read_feed
from velostar.warehouse import merged_dates, stored


def consolidate_cities(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One dated city row per commune code and valid register day (first record wins)."""
    return stored(spark, core.consolidated_cities(spark, root), CONSOLIDATE_CITY, warehouse)


CONSOLIDATE_CITIES_SQL = f"""
WITH {CORE_CTES}
SELECT id, name, nb_inhabitants, created_date FROM cities
"""


def cities_from_station_feed(spark: SparkSession, root: str) -> DataFrame:
    """Dated city rows named by the paris station feed, with unknown population.

    Per commune code and valid day, the name of the day's first record with
    that code; records without a commune code give nothing.
    """
    records = read_feed(spark, root, PARIS_FEED).select(
        "snapshot_date", "pos", "stationcode", "code_insee_commune", "nom_arrondissement_communes"
    )
    valid = keep_valid_days(records, PARIS_FEED).where(F.col("code_insee_commune").isNotNull()).drop("stationcode")
    first = first_per_key(valid, ["snapshot_date", "code_insee_commune"])
    return first.select(
        F.col("code_insee_commune").alias("id"),
        F.col("nom_arrondissement_communes").alias("name"),
        F.lit(None).cast("int").alias("nb_inhabitants"),
        F.col("snapshot_date").alias("created_date"),
    )


CITIES_FROM_STATION_FEED_SQL = f"""
WITH {CORE_CTES}
SELECT code_insee_commune AS id, nom_arrondissement_communes AS name,
       CAST(NULL AS INTEGER) AS nb_inhabitants, snapshot_date AS created_date
FROM (SELECT p.*, row_number() OVER (PARTITION BY snapshot_date, code_insee_commune ORDER BY pos) AS rn
      FROM paris_feed p
      WHERE snapshot_date IN (SELECT snapshot_date FROM paris_valid) AND code_insee_commune IS NOT NULL)
WHERE rn = 1
"""


def consolidate_paris_stations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Paris station rows: id ``paris-<code>``, null address, status from ``is_installed``."""
    return merged_dates(spark, core.consolidated_stations(spark, root, networks=[PARIS]), CONSOLIDATE_STATION, ["id", "created_date"], warehouse)


_STATION_SELECT = """
SELECT id, code, name, city_name, city_code, address, longitude, latitude, status, created_date, capacitty
FROM station_days
"""

CONSOLIDATE_PARIS_STATIONS_SQL = f"WITH {CORE_CTES} {_STATION_SELECT} WHERE network = 'paris'"


def consolidate_nantes_stations(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Nantes station rows with their commune found by exact address (null matches null)."""
    return merged_dates(spark, core.consolidated_stations(spark, root, networks=[NANTES]), CONSOLIDATE_STATION, ["id", "created_date"], warehouse)


CONSOLIDATE_NANTES_STATIONS_SQL = f"WITH {CORE_CTES} {_STATION_SELECT} WHERE network = 'nantes'"


def _statements(spark: SparkSession, root: str, network, warehouse: str | None) -> DataFrame:
    days = core.station_days(spark, root, networks=[network], columns=["id", *core.STATEMENT_COLUMNS[1:]])
    readings = days.select(F.col("id").alias("station_id"), *core.STATEMENT_COLUMNS[1:])
    return merged_dates(spark, readings, CONSOLIDATE_STATION_STATEMENT, ["station_id", "created_date"], warehouse)


def consolidate_paris_statements(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One dated paris reading per station: docks, bikes and the UTC date of ``duedate``."""
    return _statements(spark, root, PARIS, warehouse)


def consolidate_nantes_statements(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """One dated nantes reading per station: docks, bikes and the UTC date of ``last_update``."""
    return _statements(spark, root, NANTES, warehouse)


_STATEMENT_SELECT = """
SELECT id AS station_id, bicycle_docks_available, bicycle_available, last_statement_date, created_date
FROM station_days
"""
CONSOLIDATE_PARIS_STATEMENTS_SQL = f"WITH {CORE_CTES} {_STATEMENT_SELECT} WHERE network = 'paris'"
CONSOLIDATE_NANTES_STATEMENTS_SQL = f"WITH {CORE_CTES} {_STATEMENT_SELECT} WHERE network = 'nantes'"


def latest_station_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Consolidated stations of the newest loaded day only, as the dimension load reads them.

    Not the newest row per station: a station absent on that day is absent here.
    """
    day = core.newest_station_date(spark, root)
    return core.on_day(core.consolidated_stations(spark, root, [day] if day else []), day)


LATEST_STATION_SNAPSHOT_SQL = f"""
WITH {CORE_CTES} {_STATION_SELECT} WHERE created_date = (SELECT d FROM newest_station_day)
"""
