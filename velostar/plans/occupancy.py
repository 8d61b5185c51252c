"""Small daily summaries of how full stations were, kept after the readings are deleted.

Each city and day has one row with the number of readings, how many of them came
from stations that no feed lists, and a quantile sketch of the shares of occupied
docks.  Sketches can be merged, so any span of days is
answered from these rows alone.  With ``SKETCH_SIZE`` values on a level, the rank
of an estimated quantile is off by about 0.3 % of the readings.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.plans import readings
from velostar.schemas import TableDef
from velostar.warehouse import new_work_dir, read_table, write_table

SKETCH_SIZE = 1_000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
OCCUPANCY_BY_DAY = TableDef(
    "occupancy_by_day",
    T.StructType(
        [
            T.StructField("city_id", T.StringType()),
            T.StructField("readings", T.LongType()),
            T.StructField("unlisted", T.LongType()),
            T.StructField("sketch", T.BinaryType()),
            T.StructField("day", T.DateType()),
        ]
    ),
    keys=("city_id", "day"),
    partition_by="day",
)


def summarise_days(
    spark: SparkSession, root: str, warehouse: str, days: Iterable[dt.date] | None = None, zone: str = readings.LOCAL_ZONE
) -> int:
    """Write the summaries of ``days`` (default: all days with readings) and replace older ones of the same days.

    Returns how many readings came from stations that no feed lists.  They are
    counted with the summaries, so no reading is read again, and a warning tells
    of them; they belong to no city but are kept.
    """
    full = F.col("bikes") / (F.col("bikes") + F.col("docks"))
    rows = readings.dock_readings(spark, root).where("bikes + docks > 0").select(
        "station_id", readings.local_day(F.col("at"), zone).alias("day"), full.alias("occupancy")
    )
    chosen = None if days is None else sorted(set(days))
    if chosen is not None:
        rows = rows.where(F.col("day").isin(chosen))
    stations = readings.station_cities(spark, root).withColumn("listed", F.lit(True))
    summaries = rows.join(stations, "station_id", "left").groupBy("city_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("listed").isNull()).alias("unlisted"),
        F.kll_sketch_agg_double("occupancy", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    if chosen:  # a row without readings clears a day that has none any more
        empty = spark.createDataFrame([(None, 0, 0, None, day) for day in chosen], OCCUPANCY_BY_DAY.schema)
        summaries = summaries.unionByName(empty)
    write_table(summaries, warehouse, OCCUPANCY_BY_DAY)
    written = read_table(spark, warehouse, OCCUPANCY_BY_DAY)
    if chosen is not None:
        written = written.where(F.col("day").isin(chosen))
    count = written.agg(F.coalesce(F.sum("unlisted"), F.lit(0))).first()[0]
    if count:
        warnings.warn(f"{count} readings come from stations that no feed lists", stacklevel=2)
    return count


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    merged = summaries.groupBy(*keys).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*keys, "readings", *found)


def _stored(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, OCCUPANCY_BY_DAY).where("readings > 0")


def occupancy_between(spark: SparkSession, warehouse: str, first: dt.date, last: dt.date) -> DataFrame:
    """Readings and quantiles of each city from ``first`` to ``last``, from the summaries alone."""
    return _merged(_stored(spark, warehouse).where(F.col("day").between(F.lit(first), F.lit(last))), "city_id")


def keep_occupancy_summaries(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Summarise all readings, then tell each city's occupancy by day, by week from Monday on, and overall."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    summarise_days(spark, root, warehouse)
    periods = {"day": F.col("day"), "week": F.trunc("day", "week"), "all": F.lit(None).cast("date")}
    period = F.explode(F.array(*(F.struct(F.lit(name).alias("period"), first.alias("first_day")) for name, first in periods.items())))
    return _merged(_stored(spark, warehouse).withColumn("_period", period).select("*", "_period.*"), "city_id", "period", "first_day")
