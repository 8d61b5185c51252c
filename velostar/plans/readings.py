"""Jobs over readings sent through the day: hourly profiles, rentals, service levels, forecasts and unknown stations.

A reading counts once: of rows with the same station and instant, the one of
the earliest document (then the smallest ``pos``) is kept, so a repeated record
or one delivered again with the next day's document changes nothing.  Hours and
days are computed from the instant, whatever offset the text carries and
whatever the session's time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.functions.dates import iso_instant, utc_date
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.schemas import STATION_READINGS_SCHEMA
from velostar.sources.feeds import table_path

LOCAL_ZONE = "Europe/Paris"
MICROS_PER_HOUR = 3_600_000_000
# Readings that the wider mean weighs as much as, when a forecast blends two means.
PRIOR_READINGS = 1.0


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    """The ``station_readings`` table as delivered, repeats included."""
    return spark.read.schema(STATION_READINGS_SCHEMA).parquet(table_path(root, "station_readings"))


def bike_readings(spark: SparkSession, root: str) -> DataFrame:
    """``(station_id, at, bikes)``: one row per station and instant with a known number of bikes."""
    rows = read_readings(spark, root).where("network IS NOT NULL AND code IS NOT NULL AND reported_at IS NOT NULL")
    return (
        rows.groupBy("network", "code", iso_instant("reported_at").alias("at"))
        .agg(F.min_by("bikes", F.struct("snapshot_date", "pos")).alias("bikes"))
        .where("bikes IS NOT NULL")
        .select(_station_id().alias("station_id"), "at", "bikes")
    )


def dock_readings(spark: SparkSession, root: str) -> DataFrame:
    """``(station_id, at, bikes, docks)``: as ``bike_readings``, where the number of free docks is known too."""
    rows = read_readings(spark, root).where("network IS NOT NULL AND code IS NOT NULL AND reported_at IS NOT NULL")
    return (
        rows.groupBy("network", "code", iso_instant("reported_at").alias("at"))
        .agg(F.min_by(F.struct("bikes", "docks"), F.struct("snapshot_date", "pos")).alias("held"))
        .where("held.bikes IS NOT NULL AND held.docks IS NOT NULL")
        .select(_station_id().alias("station_id"), "at", "held.bikes", "held.docks")
    )


def station_cities(spark: SparkSession, root: str) -> DataFrame:
    """``(station_id, city_id)``: the commune of each station's newest day in the feeds."""
    days = core.station_days(spark, root, columns=["id", "city_code", "created_date"])
    return days.groupBy(F.col("id").alias("station_id")).agg(F.max_by("city_code", "created_date").alias("city_id"))


def local_day(instant: Column, zone: str) -> Column:
    """The calendar day of an instant in ``zone``."""
    return utc_date(F.from_utc_timestamp(instant, zone))


def _midnight(day: Column, zone: str) -> Column:
    """Microseconds since 1970 at which ``day`` starts in ``zone``."""
    return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day) * F.lit(24 * MICROS_PER_HOUR)), zone))


def _station_id() -> Column:
    return F.concat("network", F.lit("-"), "code")


def _hours(instant: Column) -> Column:
    """Whole hours since 1970 on the clock that ``instant`` is given in."""
    return F.floor(F.unix_micros(instant) / F.lit(MICROS_PER_HOUR))


def station_hourly_profile(spark: SparkSession, root: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Each station's usual number of bikes for every hour of the day in ``zone``, over all days together."""
    hour = F.pmod(_hours(F.from_utc_timestamp("at", zone)), F.lit(24)).cast("int")
    return (
        bike_readings(spark, root)
        .groupBy("station_id", hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("bikes").alias("avg_bikes"))
    )


def city_rentals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Bikes taken from and brought back to each city's stations per UTC hour.

    From one reading of a station to its next, a fall in bikes counts as rentals
    and a rise as returns, in the hour of the later reading.  The city is that
    of the station's newest day in the feeds, null for stations without one.
    """
    in_order = Window.partitionBy("station_id").orderBy("at")
    change = F.col("bikes") - F.lag("bikes").over(in_order)
    per_station = (
        bike_readings(spark, root)
        .select("station_id", F.timestamp_micros(_hours(F.col("at")) * MICROS_PER_HOUR).alias("hour_start"), change.alias("change"))
        .where("change IS NOT NULL")
        .groupBy("station_id", "hour_start")
        .agg(
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rentals"),
            F.sum(F.greatest("change", F.lit(0))).alias("returns"),
        )
    )
    return (
        per_station.join(station_cities(spark, root), "station_id", "left")
        .groupBy("city_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("stations"), F.sum("rentals").alias("rentals"), F.sum("returns").alias("returns"))
    )


def city_service_level(spark: SparkSession, root: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Share of time in which a city's stations had no bike to rent, or no dock to return one, per day in ``zone``.

    A reading holds until the station's next one.  Time across midnight is
    split, so a day of 23 or 25 hours counts as long as it is.  Time is summed
    per station and day before cities are joined, so a large city costs no more.
    """
    in_order = Window.partitionBy("station_id").orderBy("at")
    held = dock_readings(spark, root).withColumn("until", F.lead("at").over(in_order)).where("until IS NOT NULL")
    day = F.col("day")
    start = F.greatest(F.unix_micros("at"), _midnight(day, zone))
    end = F.least(F.unix_micros("until"), _midnight(F.date_add(day, 1), zone))
    per_station = (
        held.withColumn("day", F.explode(F.sequence(local_day(F.col("at"), zone), local_day(F.col("until"), zone))))
        .withColumn("time", end - start)
        .where("time > 0")
        .groupBy("station_id", "day")
        .agg(
            F.sum("time").alias("time"),
            F.sum(F.when(F.col("bikes") == 0, F.col("time")).otherwise(0)).alias("no_bikes"),
            F.sum(F.when(F.col("docks") == 0, F.col("time")).otherwise(0)).alias("no_docks"),
        )
    )
    return (
        per_station.join(station_cities(spark, root), "station_id", "left")
        .groupBy("city_id", "day")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            (F.sum("time") / F.lit(MICROS_PER_HOUR)).alias("hours"),
            (F.sum("no_bikes") / F.sum("time")).alias("no_bikes_share"),
            (F.sum("no_docks") / F.sum("time")).alias("no_docks_share"),
        )
    )


def reading_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Share of occupied docks for every reading, by the capacity that the station had at that moment.

    A station's daily record tells its capacity from its update time on.  The
    records and the readings of a station are put in one row of time, so that
    each reading takes the last capacity before it, without a range join.
    """
    rows = read_readings(spark, root).where("network IS NOT NULL AND code IS NOT NULL AND reported_at IS NOT NULL")
    readings = rows.groupBy("network", "code", iso_instant("reported_at").alias("at")).agg(
        F.min_by("bikes", F.struct("snapshot_date", "pos")).alias("bikes")
    )
    none = F.lit(None)
    records = core.station_days(spark, root, columns=["id", "update_text", "capacitty", "created_date"]).where(
        "update_text IS NOT NULL AND capacitty IS NOT NULL"
    )
    events = readings.select(
        _station_id().alias("station_id"), "at", "bikes", none.cast("int").alias("known"), none.cast("date").alias("day")
    ).unionByName(
        records.select(
            F.col("id").alias("station_id"), iso_instant("update_text").alias("at"), none.cast("int").alias("bikes"),
            F.col("capacitty").alias("known"), F.col("created_date").alias("day"),
        )
    )
    # At one instant the records come first, the newest day last.
    in_order = Window.partitionBy("station_id").orderBy("at", F.col("day").asc_nulls_last())
    capacity = F.last("known", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("capacity", capacity).where("day IS NULL").select(
        "station_id", F.col("at").alias("reported_at"), "bikes", "capacity",
        (F.col("bikes") / F.nullif("capacity", F.lit(0))).alias("occupancy"),
    )


def readings_without_station(spark: SparkSession, root: str) -> DataFrame:
    """Stations that sent readings on a day but are missing from that day's station feed.

    ``known`` tells whether the feeds list the station on any other day.  A
    reading without network or code has no station.
    """
    sent = (
        read_readings(spark, root)
        .groupBy("network", "code", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("id", _station_id())
    )
    listed = core.station_days(spark, root, columns=["id", "created_date"])
    missing = sent.join(listed.withColumnRenamed("created_date", "snapshot_date"), ["id", "snapshot_date"], "left_anti")
    ever = listed.select("id").distinct().withColumn("known", F.lit(True))
    return missing.join(ever, "id", "left").select(
        "network", "code", "snapshot_date", "readings", F.coalesce("known", F.lit(False)).alias("known")
    )


def forecast_station_bikes_by_hour(spark: SparkSession, root: str, zone: str = LOCAL_ZONE) -> DataFrame:
    """Forecast each station's bikes for every hour of the newest day, beside what happened.

    The forecast is the station's mean in that hour on earlier days of the same
    kind (working day or weekend).  The fewer readings that mean has, the more
    it leans on the hour's mean over all earlier days, and that one on the
    station's overall mean, so every hour has a value.
    """
    local = F.from_utc_timestamp("at", zone)
    readings = bike_readings(spark, root).select(
        "station_id", "at", "bikes", utc_date(local).alias("day"), F.pmod(_hours(local), F.lit(24)).cast("int").alias("hour")
    )
    readings = readings.checkpoint()  # read for each of the means below
    newest = readings.agg(F.max("day")).first()[0]
    weekend = F.weekday("day") >= 5
    same_kind = weekend == F.lit(newest is not None and newest.weekday() >= 5)
    past = readings.where(F.col("day") < F.lit(newest).cast("date"))
    stations = past.groupBy("station_id").agg(F.avg("bikes").alias("mean"), F.max_by("bikes", "at").alias("last_bikes"))
    hours = past.groupBy("station_id", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bikes").alias("total"),
        F.count_if(same_kind).alias("n_kind"),
        F.sum(F.when(same_kind, F.col("bikes")).otherwise(0)).alias("total_kind"),
    )
    actual = (
        readings.where(F.col("day") == F.lit(newest).cast("date"))
        .groupBy("station_id", "hour")
        .agg(F.avg("bikes").alias("actual_bikes"))
    )

    def blended(total: str, n: str, wider: Column) -> Column:
        known, count = F.coalesce(total, F.lit(0)), F.coalesce(n, F.lit(0))
        return (known + PRIOR_READINGS * wider) / (count + PRIOR_READINGS)

    every_hour = stations.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return (
        every_hour.join(hours, ["station_id", "hour"], "left")
        .join(actual, ["station_id", "hour"], "left")
        .select(
            "station_id",
            "hour",
            blended("total_kind", "n_kind", blended("total", "n", F.col("mean"))).alias("predicted_bikes"),
            "actual_bikes",
            "last_bikes",
        )
    )


# Reference SQL (DuckDB dialect).
_BIKE_READINGS = """
bike_readings AS (
  SELECT network || '-' || code AS station_id, instant, bikes FROM (
    SELECT *, row_number() OVER (PARTITION BY network, code, instant ORDER BY snapshot_date, pos) AS rn
    FROM (SELECT *, CAST(reported_at AS TIMESTAMPTZ) AS instant FROM station_readings)
    WHERE network IS NOT NULL AND code IS NOT NULL AND instant IS NOT NULL)
  WHERE rn = 1 AND bikes IS NOT NULL)
"""
STATION_HOURLY_PROFILE_SQL = f"""
WITH {_BIKE_READINGS}
SELECT station_id, CAST(hour(timezone('{LOCAL_ZONE}', instant)) AS INTEGER) AS hour, count(*) AS readings, avg(bikes) AS avg_bikes
FROM bike_readings GROUP BY ALL
"""
CITY_RENTALS_BY_HOUR_SQL = f"""
WITH {CORE_CTES}, {_BIKE_READINGS},
changes AS (
  SELECT station_id, date_trunc('hour', timezone('UTC', instant)) AS hour_start,
         bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY instant) AS change FROM bike_readings),
station_city AS (
  SELECT id, city_code FROM station_days QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_date DESC) = 1)
SELECT city_code AS city_id, hour_start, count(DISTINCT station_id) AS stations,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS rentals, CAST(sum(greatest(change, 0)) AS BIGINT) AS returns
FROM changes LEFT JOIN station_city ON station_id = id WHERE change IS NOT NULL GROUP BY ALL
"""
CITY_SERVICE_LEVEL_SQL = f"""
WITH {CORE_CTES},
held AS (
  SELECT network || '-' || code AS station_id, instant, bikes, docks,
         lead(instant) OVER (PARTITION BY network, code ORDER BY instant) AS until
  FROM (
    SELECT *, row_number() OVER (PARTITION BY network, code, instant ORDER BY snapshot_date, pos) AS rn
    FROM (SELECT *, CAST(reported_at AS TIMESTAMPTZ) AS instant FROM station_readings)
    WHERE network IS NOT NULL AND code IS NOT NULL AND instant IS NOT NULL)
  WHERE rn = 1 AND bikes IS NOT NULL AND docks IS NOT NULL),
days AS (
  SELECT *, unnest(generate_series(date_trunc('day', timezone('{LOCAL_ZONE}', instant)), timezone('{LOCAL_ZONE}', until), INTERVAL 1 DAY)) AS day
  FROM held WHERE until IS NOT NULL),
parts AS (
  SELECT station_id, CAST(day AS DATE) AS day, bikes, docks,
         epoch_us(least(until, timezone('{LOCAL_ZONE}', day + INTERVAL 1 DAY))) - epoch_us(greatest(instant, timezone('{LOCAL_ZONE}', day))) AS us
  FROM days),
station_city AS (
  SELECT id, city_code FROM station_days QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_date DESC) = 1)
SELECT city_code AS city_id, day, count(DISTINCT station_id) AS stations, sum(us) / 3.6e9 AS hours,
       coalesce(sum(us) FILTER (WHERE bikes = 0), 0) / sum(us) AS no_bikes_share,
       coalesce(sum(us) FILTER (WHERE docks = 0), 0) / sum(us) AS no_docks_share
FROM parts LEFT JOIN station_city ON station_id = id WHERE us > 0 GROUP BY ALL
"""
READINGS_WITHOUT_STATION_SQL = f"""
WITH {CORE_CTES}
SELECT network, code, snapshot_date, count(*) AS readings,
       coalesce(network || '-' || code IN (SELECT id FROM station_days), false) AS known
FROM station_readings r
WHERE NOT EXISTS (SELECT 1 FROM station_days s WHERE s.id = r.network || '-' || r.code AND s.created_date = r.snapshot_date)
GROUP BY network, code, snapshot_date
"""
READING_OCCUPANCY_SQL = f"""
WITH {CORE_CTES},
readings AS (
  SELECT network || '-' || code AS station_id, instant, bikes FROM (
    SELECT *, row_number() OVER (PARTITION BY network, code, instant ORDER BY snapshot_date, pos) AS rn
    FROM (SELECT *, CAST(reported_at AS TIMESTAMPTZ) AS instant FROM station_readings)
    WHERE network IS NOT NULL AND code IS NOT NULL AND instant IS NOT NULL)
  WHERE rn = 1),
capacities AS (
  SELECT id, CAST(update_text AS TIMESTAMPTZ) AS since, arg_max(capacitty, created_date) AS capacity
  FROM station_days WHERE update_text IS NOT NULL AND capacitty IS NOT NULL GROUP BY ALL)
SELECT station_id, timezone('UTC', instant) AS reported_at, bikes, capacity, bikes / nullif(capacity, 0) AS occupancy
FROM readings ASOF LEFT JOIN capacities ON station_id = id AND instant >= since
"""
