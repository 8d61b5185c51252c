"""Reports over the star schema: free docks per city and average bikes per station.

Both work from the feeds, or from a stored warehouse alone once one is loaded.
They aggregate *before* joining a dimension, so the join sees one row per city
or station instead of one per reading, and the aggregates combine partially on
the map side, which keeps a hot city harmless.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.relational import (
    avg_bikes_by_station,
    filter_names,
    join_dimension_to_aggregate,
    latest_snapshot_of,
    sum_docks_by_city,
)
from velostar.plans import core
from velostar.plans.loads import loaded_dates, history_load, read_published
from velostar.schemas import CONSOLIDATE_STATION, DIM_CITY, DIM_STATION, FACT_STATION_STATEMENT
from velostar.warehouse import new_work_dir

# City names the docks report keeps by default (compared lower-cased).
DEFAULT_CITY_NAMES = ("paris", "nantes", "vincennes", "toulouse")


def _city_docks(spark: SparkSession, root: str | None, names: Iterable[str], warehouse: str | None) -> DataFrame:
    """The named cities' dimension rows with ``sum_bicycle_docks_available`` of the newest day."""
    if warehouse:
        fact = read_published(spark, warehouse, FACT_STATION_STATEMENT)
        newest = latest_snapshot_of(fact, read_published(spark, warehouse, CONSOLIDATE_STATION))
        cities = read_published(spark, warehouse, DIM_CITY)
    else:
        day = core.newest_station_date(spark, root)
        # The day is a literal, so the scans read that day only.
        newest = core.on_day(core.fact_station_statement(spark, root, [day] if day else []), day)
        cities = core.dim_city(spark, root)
    return join_dimension_to_aggregate(filter_names(cities, "name", names), sum_docks_by_city(newest), "id", "city_id")


def _station_bikes(spark: SparkSession, root: str | None, warehouse: str | None) -> DataFrame:
    """Dimension rows of the stations in the fact with ``avg_dock_available`` over all days."""
    if warehouse:
        fact = read_published(spark, warehouse, FACT_STATION_STATEMENT)
        stations = read_published(spark, warehouse, DIM_STATION)
    else:
        fact, stations = core.fact_station_statement(spark, root), core.dim_station(spark, root)
    return join_dimension_to_aggregate(stations, avg_bikes_by_station(fact), "id", "station_id")


def docks_by_city(
    spark: SparkSession, root: str | None, names: Iterable[str] = DEFAULT_CITY_NAMES, warehouse: str | None = None
) -> DataFrame:
    """Free docks per named city on the newest loaded day.

    The newest day is that of any consolidated station row; cities are kept
    when their dimension name, lower-cased, is in ``names``.  Cities sharing
    a name stay separate rows.  With a loaded ``warehouse`` no feed is read.
    """
    return _city_docks(spark, root, names, warehouse).select("name", "sum_bicycle_docks_available")


def average_bikes_per_station(spark: SparkSession, root: str | None, warehouse: str | None = None) -> DataFrame:
    """Average bikes per station over all loaded days (column named ``avg_dock_available``).

    Despite its name the column averages bikes; stations without fact rows
    are absent.  With a loaded ``warehouse`` no feed is read.
    """
    return _station_bikes(spark, root, warehouse).select("name", "code", "address", "avg_dock_available")


def warehouse_reports(
    spark: SparkSession, root: str | None, warehouse: str | None = None, names: Iterable[str] = DEFAULT_CITY_NAMES
) -> DataFrame:
    """Both reports in one frame, from the stored tables of ``warehouse`` alone.

    A warehouse that holds no day yet is first loaded from the feeds in
    ``root`` and stays there for later reports, which need no feeds any more.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    if not loaded_dates(spark, warehouse):
        history_load(spark, root, warehouse)
    none = F.lit(None).cast("string")
    docks = _city_docks(spark, None, names, warehouse).select(
        F.lit("docks_by_city").alias("report"), "id", "name", none.alias("code"), none.alias("address"),
        F.col("sum_bicycle_docks_available").cast("double").alias("value"),
    )
    bikes = _station_bikes(spark, None, warehouse).select(
        F.lit("average_bikes_per_station").alias("report"), "id", "name", "code", "address",
        F.col("avg_dock_available").alias("value"),
    )
    return docks.unionByName(bikes)
