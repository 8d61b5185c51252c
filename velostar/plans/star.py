"""Star schema jobs: the city and station dimensions and the dated fact.

Dimensions are type 1: one row per key ever loaded, carrying the attributes
of its newest day; keys are never deleted.  The fact holds one row per
reading whose station lies in a commune already present in a valid register.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.operators.quality import assert_keys_hold, assert_no_rows, check_foreign_key
from velostar.operators.upsert import upsert_by_key
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.schemas import DIM_CITY, DIM_STATION, FACT_STATION_STATEMENT
from velostar.warehouse import new_work_dir, read_table, replace_table, stored


def build_dim_city(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every commune code's newest name and population into ``dim_city``."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    merged = upsert_by_key(read_table(spark, warehouse, DIM_CITY), core.dim_city(spark, root), ["id"])
    return replace_table(spark, merged, warehouse, DIM_CITY)


BUILD_DIM_CITY_SQL = f"WITH {CORE_CTES} SELECT id, name, nb_inhabitants FROM dim_city"


def build_dim_station(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Upsert every station id's newest attributes into ``dim_station``."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    merged = upsert_by_key(read_table(spark, warehouse, DIM_STATION), core.dim_station(spark, root), ["id"])
    return replace_table(spark, merged, warehouse, DIM_STATION)


BUILD_DIM_STATION_SQL = f"""
WITH {CORE_CTES}
SELECT id, code, name, address, longitude, latitude, status, capacitty FROM dim_station
"""


def build_fact_station_statement(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the dated fact partitioned by ``created_date`` after checking its keys.

    Both dimensions are upserted first, so earlier rows stay.  The staged fact
    must have no null or repeated key, and every ``station_id`` and ``city_id``
    must exist in its dimension, else the job fails and the stored fact stays.
    """
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    cities, stations = build_dim_city(spark, root, warehouse), build_dim_station(spark, root, warehouse)
    staged = stored(spark, core.fact_station_statement(spark, root), FACT_STATION_STATEMENT)
    assert_keys_hold(staged, ["station_id", "created_date"], FACT_STATION_STATEMENT.required, "fact_station_statement")
    dangling = check_foreign_key(staged, stations, "station_id", "id").select("station_id").unionByName(
        check_foreign_key(staged, cities, "city_id", "id").select(F.col("city_id").alias("station_id"))
    )
    assert_no_rows(dangling, "fact rows without their station or city")
    return stored(spark, staged, FACT_STATION_STATEMENT, warehouse)


BUILD_FACT_STATION_STATEMENT_SQL = f"WITH {CORE_CTES} SELECT * FROM fact"
