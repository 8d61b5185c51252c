"""Availability analytics over the consolidated readings and the fact.

Per-station windows are partitioned by station id: a station reports at most
once a day, so a partition is bounded by the calendar span, never by data
volume.  Per-city figures aggregate partially before any shuffle, so a hot
city costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.networks import NETWORKS, PARIS
from velostar.operators.dedup import first_per_key
from velostar.operators.topk import top_k, top_k_per_group
from velostar.operators.validity import day_checks, keep_valid_days, valid_days
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.sources.feeds import read_feed

def _by_station() -> Window:
    return Window.partitionBy("station_id").orderBy("created_date")


def _readings(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Station-days with ``id`` as ``station_id``, reading only ``columns`` (plus id and day)."""
    wanted = list(dict.fromkeys(["id", "created_date", *columns]))
    return core.station_days(spark, root, columns=wanted).withColumnRenamed("id", "station_id")


def _occupancy(bikes: str = "bikes", capacity: str = "capacity"):
    cap = F.col(capacity)
    return F.when(cap != 0, F.col(bikes).cast("double") / cap)


def city_daily_availability(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: reporting stations, free docks and bikes, named from ``dim_city``."""
    per_day = (
        core.fact_station_statement(spark, root)
        .groupBy("city_id", "created_date")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.sum("bicycle_docks_available").alias("docks"),
            F.sum("bicycle_available").alias("bikes"),
        )
    )
    dim = core.dim_city(spark, root).select(F.col("id").alias("city_id"), "name")
    return per_day.join(dim, "city_id", "left").select("city_id", "created_date", "name", "stations", "docks", "bikes")


CITY_DAILY_AVAILABILITY_SQL = f"""
WITH {CORE_CTES}
SELECT f.city_id, f.created_date, d.name, count(*) AS stations,
       CAST(sum(bicycle_docks_available) AS BIGINT) AS docks, CAST(sum(bicycle_available) AS BIGINT) AS bikes
FROM fact f LEFT JOIN dim_city d ON d.id = f.city_id GROUP BY f.city_id, f.created_date, d.name
"""


def station_daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's share of occupied docks: bikes over the same day's capacity."""
    return _readings(spark, root, "bicycle_available", "capacitty").select(
        "station_id",
        "created_date",
        F.col("bicycle_available").alias("bikes"),
        F.col("capacitty").alias("capacity"),
        _occupancy("bicycle_available", "capacitty").alias("occupancy"),
    )


STATION_DAILY_OCCUPANCY_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date, bicycle_available AS bikes, capacitty AS capacity,
       CASE WHEN capacitty <> 0 THEN CAST(bicycle_available AS DOUBLE) / capacitty END AS occupancy
FROM station_days
"""


def network_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per network and day: records, distinct stations, rejection, and bike/dock totals.

    Totals sum each station's first record; they are null on a rejected day.
    """
    frames = []
    for n in NETWORKS:
        records = read_feed(spark, root, n.feed).select("snapshot_date", "pos", n.code, n.bikes, n.docks)
        checks = day_checks(records, n.feed)
        firsts = (
            records.where(F.col(n.code).isNotNull())
            .groupBy("snapshot_date", n.code)
            .agg(F.min_by(F.struct(n.bikes, n.docks), "pos").alias("r"))
            .groupBy("snapshot_date")
            .agg(
                F.count(F.lit(1)).alias("stations"),
                F.sum(f"r.{n.bikes}").alias("bikes"),
                F.sum(f"r.{n.docks}").alias("docks"),
            )
        )
        rejected = F.col("rejected")
        frames.append(
            checks.join(firsts, "snapshot_date", "left").select(
                F.lit(n.name).alias("network"),
                "snapshot_date",
                "records",
                F.coalesce("stations", F.lit(0)).alias("stations"),
                "rejected",
                F.when(~rejected, F.col("bikes")).alias("bikes"),
                F.when(~rejected, F.col("docks")).alias("docks"),
            )
        )
    return frames[0].unionByName(frames[1])


def _summary_sql(network: str, table: str, code: str, bikes: str, docks: str) -> str:
    return f"""
SELECT '{network}' AS network, d.snapshot_date, d.records, coalesce(s.stations, 0) AS stations, d.rejected,
       CASE WHEN NOT d.rejected THEN s.bikes END AS bikes, CASE WHEN NOT d.rejected THEN s.docks END AS docks
FROM (SELECT snapshot_date, count(*) AS records, count(*) FILTER (WHERE {code} IS NULL) > 0 AS rejected
      FROM {table} GROUP BY 1) d
LEFT JOIN (SELECT snapshot_date, count(*) AS stations, CAST(sum(b) AS BIGINT) AS bikes, CAST(sum(k) AS BIGINT) AS docks
           FROM (SELECT snapshot_date, {code}, arg_min_null({bikes}, pos) AS b, arg_min_null({docks}, pos) AS k
                 FROM {table} WHERE {code} IS NOT NULL GROUP BY 1, 2) GROUP BY 1) s
  ON d.snapshot_date = s.snapshot_date"""


NETWORK_DAILY_SUMMARY_SQL = (
    _summary_sql("paris", "paris_feed", "stationcode", "numbikesavailable", "numdocksavailable")
    + "\nUNION ALL"
    + _summary_sql("nantes", "nantes_feed", "number", "available_bikes", "available_bike_stands")
)


def empty_full_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Station-days with no bike to rent ('empty') or no dock to return one ('full')."""
    bikes, docks = F.col("bicycle_available"), F.col("bicycle_docks_available")
    return (
        _readings(spark, root, "bicycle_available", "bicycle_docks_available")
        .where((bikes == 0) | (docks == 0))
        .select("station_id", "created_date", F.when(bikes == 0, "empty").otherwise("full").alias("state"))
    )


EMPTY_FULL_STATION_DAYS_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date, CASE WHEN bicycle_available = 0 THEN 'empty' ELSE 'full' END AS state
FROM station_days WHERE bicycle_available = 0 OR bicycle_docks_available = 0
"""


def station_empty_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each station's longest run of consecutive calendar days reporting no bikes.

    Gaps and islands: consecutive empty days share ``date - row_number``.
    The earliest streak wins among equally long ones.
    """
    empty = _readings(spark, root, "bicycle_available").where(F.col("bicycle_available") == 0).select("station_id", "created_date")
    islands = empty.withColumn("_grp", F.date_sub("created_date", F.row_number().over(_by_station())))
    runs = islands.groupBy("station_id", "_grp").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.min("created_date").alias("start")
    )
    best = runs.groupBy("station_id").agg(F.min(F.struct((-F.col("days")).alias("neg"), F.col("start"))).alias("b"))
    return best.select("station_id", (-F.col("b.neg")).alias("longest_days"), F.col("b.start").alias("streak_start"))


STATION_EMPTY_STREAKS_SQL = f"""
WITH {CORE_CTES},
e AS (SELECT id AS station_id, created_date,
             created_date - CAST(row_number() OVER (PARTITION BY id ORDER BY created_date) AS INTEGER) AS grp
      FROM station_days WHERE bicycle_available = 0),
r AS (SELECT station_id, grp, CAST(count(*) AS INTEGER) AS days, min(created_date) AS start FROM e GROUP BY 1, 2)
SELECT station_id, days AS longest_days, start AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY days DESC, start) AS rn FROM r) WHERE rn = 1
"""


def station_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Each station's first and last day in the feeds and how many days it reported."""
    return (
        _readings(spark, root, "network")
        .groupBy("station_id", "network")
        .agg(
            F.min("created_date").alias("first_seen"),
            F.max("created_date").alias("last_seen"),
            F.count(F.lit(1)).alias("days_seen"),
        )
    )


STATION_LIFECYCLE_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, network, min(created_date) AS first_seen, max(created_date) AS last_seen,
       count(*) AS days_seen
FROM station_days GROUP BY id, network
"""


def _network_valid_days(spark: SparkSession, root: str) -> DataFrame:
    frames = [
        valid_days(read_feed(spark, root, n.feed).select("snapshot_date", n.code), n.feed).select(
            F.lit(n.name).alias("network"), "snapshot_date"
        )
        for n in NETWORKS
    ]
    return frames[0].unionByName(frames[1])


def station_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Valid days on which a station vanished between its first and last appearance.

    Consecutive appearances of a station bound each gap; the calendar days
    inside a gap are generated in place and kept when they are valid days of
    the station's network (a per-day table, broadcast), so the work follows
    the number of missing days.
    """
    gaps = (
        _readings(spark, root, "network")
        .select("network", "station_id", "created_date")
        .withColumn("_next", F.lead("created_date").over(_by_station()))
        .where(F.col("_next").isNotNull() & (F.datediff("_next", "created_date") > 1))
    )
    inside = gaps.select(
        "network",
        "station_id",
        F.explode(F.sequence(F.date_add("created_date", 1), F.date_sub("_next", 1))).alias("missing_date"),
    )
    days = F.broadcast(_network_valid_days(spark, root).withColumnRenamed("snapshot_date", "missing_date"))
    return inside.join(days, ["network", "missing_date"], "left_semi").select("station_id", "missing_date")


STATION_MISSING_DAYS_SQL = f"""
WITH {CORE_CTES},
vd AS (SELECT 'paris' AS network, snapshot_date FROM paris_valid
       UNION ALL SELECT 'nantes', snapshot_date FROM nantes_valid),
span AS (SELECT network, id, min(created_date) AS f, max(created_date) AS l FROM station_days GROUP BY 1, 2)
SELECT s.id AS station_id, v.snapshot_date AS missing_date
FROM span s JOIN vd v ON v.network = s.network AND v.snapshot_date > s.f AND v.snapshot_date < s.l
WHERE NOT EXISTS (SELECT 1 FROM station_days d WHERE d.id = s.id AND d.created_date = v.snapshot_date)
"""


def daily_new_and_gone_stations(spark: SparkSession, root: str) -> DataFrame:
    """Per network and valid day: stations seen for the first time, and stations gone since the previous day.

    A station is gone on the network's next valid day after an appearance
    when it does not appear on that day.
    """
    days = _network_valid_days(spark, root)
    by_net = Window.partitionBy("network").orderBy("snapshot_date")
    days = days.withColumn("_next_valid", F.lead("snapshot_date").over(by_net))
    readings = _readings(spark, root, "network").select("network", "station_id", "created_date")
    readings = readings.withColumn("_first", F.min("created_date").over(Window.partitionBy("station_id")))
    readings = readings.withColumn("_next_seen", F.lead("created_date").over(_by_station()))
    with_next = readings.join(
        F.broadcast(days.select(F.col("network").alias("_net"), F.col("snapshot_date").alias("_day"), "_next_valid")),
        (F.col("network") == F.col("_net")) & (F.col("created_date") == F.col("_day")),
        "inner",
    )
    new = (
        readings.where(F.col("created_date") == F.col("_first"))
        .groupBy("network", F.col("created_date").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("new_stations"))
    )
    gone = (
        with_next.where(
            F.col("_next_valid").isNotNull()
            & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_valid")))
        )
        .groupBy("network", F.col("_next_valid").alias("snapshot_date"))
        .agg(F.count(F.lit(1)).alias("gone_stations"))
    )
    return (
        days.select("network", "snapshot_date")
        .join(new, ["network", "snapshot_date"], "left")
        .join(gone, ["network", "snapshot_date"], "left")
        .select(
            "network",
            "snapshot_date",
            F.coalesce("new_stations", F.lit(0)).alias("new_stations"),
            F.coalesce("gone_stations", F.lit(0)).alias("gone_stations"),
        )
    )


DAILY_NEW_AND_GONE_STATIONS_SQL = f"""
WITH {CORE_CTES},
vd AS (SELECT 'paris' AS network, snapshot_date FROM paris_valid
       UNION ALL SELECT 'nantes', snapshot_date FROM nantes_valid),
vdp AS (SELECT network, snapshot_date,
               lag(snapshot_date) OVER (PARTITION BY network ORDER BY snapshot_date) AS prev FROM vd)
SELECT v.network, v.snapshot_date,
  (SELECT count(*) FROM station_days s WHERE s.network = v.network AND s.created_date = v.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM station_days e WHERE e.id = s.id AND e.created_date < v.snapshot_date))
     AS new_stations,
  (SELECT count(*) FROM station_days s WHERE s.network = v.network AND s.created_date = v.prev
     AND NOT EXISTS (SELECT 1 FROM station_days e WHERE e.id = s.id AND e.created_date = v.snapshot_date))
     AS gone_stations
FROM vdp v
"""


def rolling_7day_bikes(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's trailing seven-calendar-day count and mean of the station's bikes."""
    day_no = F.datediff(F.col("created_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("station_id").orderBy(day_no).rangeBetween(-6, 0)
    return _readings(spark, root, "bicycle_available").select(
        "station_id",
        "created_date",
        F.count("bicycle_available").over(w).alias("readings_7d"),
        F.avg("bicycle_available").over(w).alias("avg_7d"),
    )


ROLLING_7DAY_BIKES_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date,
       count(bicycle_available) OVER w AS readings_7d, avg(bicycle_available) OVER w AS avg_7d
FROM station_days
WINDOW w AS (PARTITION BY id ORDER BY created_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""


def day_over_day_bike_change(spark: SparkSession, root: str) -> DataFrame:
    """Each reading's change in bikes since the station's previous reading (gaps not filled)."""
    r = _readings(spark, root, "bicycle_available")
    return r.select(
        "station_id",
        "created_date",
        F.lag("created_date").over(_by_station()).alias("prev_date"),
        (F.col("bicycle_available") - F.lag("bicycle_available").over(_by_station())).alias("change"),
    )


DAY_OVER_DAY_BIKE_CHANGE_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date,
       lag(created_date) OVER (PARTITION BY id ORDER BY created_date) AS prev_date,
       bicycle_available - lag(bicycle_available) OVER (PARTITION BY id ORDER BY created_date) AS change
FROM station_days
"""


def weekday_occupancy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each station's average occupancy per ISO day of week (1 = Monday)."""
    occ = station_daily_occupancy(spark, root).where(F.col("occupancy").isNotNull())
    return occ.groupBy("station_id", (F.weekday("created_date") + 1).alias("weekday")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("occupancy").alias("avg_occupancy")
    )


WEEKDAY_OCCUPANCY_PROFILE_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, CAST(isodow(created_date) AS INTEGER) AS weekday, count(*) AS readings,
       avg(CAST(bicycle_available AS DOUBLE) / capacitty) AS avg_occupancy
FROM station_days WHERE bicycle_available IS NOT NULL AND capacitty IS NOT NULL AND capacitty <> 0
GROUP BY 1, 2
"""


def bike_count_outliers(spark: SparkSession, root: str, min_readings: int = 7, z: float = 3.0) -> DataFrame:
    """Readings more than ``z`` population standard deviations from the station's own mean."""
    whole = Window.partitionBy("station_id")
    r = _readings(spark, root, "bicycle_available").where(F.col("bicycle_available").isNotNull())
    r = r.select(
        "station_id",
        "created_date",
        F.col("bicycle_available").alias("bikes"),
        F.avg("bicycle_available").over(whole).alias("mean"),
        F.stddev_pop("bicycle_available").over(whole).alias("stddev"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    keep = (F.col("_n") >= min_readings) & (F.col("stddev") > 0) & (F.abs(F.col("bikes") - F.col("mean")) > z * F.col("stddev"))
    return r.where(keep).drop("_n")


BIKE_COUNT_OUTLIERS_SQL = f"""
WITH {CORE_CTES},
r AS (SELECT id AS station_id, created_date, bicycle_available AS bikes,
             avg(bicycle_available) OVER (PARTITION BY id) AS mean,
             stddev_pop(bicycle_available) OVER (PARTITION BY id) AS stddev,
             count(*) OVER (PARTITION BY id) AS n
      FROM station_days WHERE bicycle_available IS NOT NULL)
SELECT station_id, created_date, bikes, mean, stddev FROM r
WHERE n >= 7 AND stddev > 0 AND abs(bikes - mean) > 3 * stddev
"""


def ebike_share_by_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Share of electric bikes among available bikes per commune and day (paris network)."""
    first = core.first_records(spark, root, PARIS, ["code_insee_commune", "ebike", "mechanical"]).where(F.col("code_insee_commune").isNotNull())
    both = F.col("ebike").isNotNull() & F.col("mechanical").isNotNull()
    agg = first.groupBy(F.col("code_insee_commune").alias("city_code"), F.col("snapshot_date").alias("created_date")).agg(
        F.coalesce(F.sum(F.when(both, F.col("ebike"))), F.lit(0)).cast("bigint").alias("ebikes"),
        F.coalesce(F.sum(F.when(both, F.col("ebike") + F.col("mechanical"))), F.lit(0)).cast("bigint").alias("bikes"),
    )
    return agg.withColumn("ebike_share", F.when(F.col("bikes") != 0, F.col("ebikes") / F.col("bikes")))


EBIKE_SHARE_BY_CITY_DAY_SQL = f"""
WITH {CORE_CTES}
SELECT code_insee_commune AS city_code, snapshot_date AS created_date,
       CAST(coalesce(sum(ebike) FILTER (WHERE ebike IS NOT NULL AND mechanical IS NOT NULL), 0) AS BIGINT) AS ebikes,
       CAST(coalesce(sum(ebike + mechanical) FILTER (WHERE ebike IS NOT NULL AND mechanical IS NOT NULL), 0) AS BIGINT)
         AS bikes,
       CASE WHEN coalesce(sum(ebike + mechanical) FILTER (WHERE ebike IS NOT NULL AND mechanical IS NOT NULL), 0) <> 0
            THEN sum(ebike) FILTER (WHERE ebike IS NOT NULL AND mechanical IS NOT NULL) * 1.0
                 / sum(ebike + mechanical) FILTER (WHERE ebike IS NOT NULL AND mechanical IS NOT NULL) END
         AS ebike_share
FROM paris_first WHERE code_insee_commune IS NOT NULL GROUP BY 1, 2
"""


def city_capacity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per commune on the newest loaded day: stations, total docks and stations not installed."""
    day = core.newest_station_date(spark, root)
    needed = ["id", "created_date", "city_code", "status", "capacitty"]
    latest = core.on_day(core.station_days(spark, root, [day] if day else [], columns=needed), day)
    return (
        latest.where(F.col("city_code").isNotNull())
        .groupBy("city_code")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.sum("capacitty").alias("capacity"),
            F.count_if(F.col("status") == "NON").alias("not_installed"),
        )
    )


CITY_CAPACITY_SUMMARY_SQL = f"""
WITH {CORE_CTES}
SELECT city_code, count(*) AS stations, CAST(sum(capacitty) AS BIGINT) AS capacity,
       count(*) FILTER (WHERE status = 'NON') AS not_installed
FROM station_days WHERE created_date = (SELECT d FROM newest_station_day) AND city_code IS NOT NULL
GROUP BY city_code
"""


def _fact_on_newest_day(spark: SparkSession, root: str) -> DataFrame:
    day = core.newest_fact_date(spark, root)
    return core.on_day(core.fact_station_statement(spark, root, [day] if day else []), day)


def bikes_per_thousand_inhabitants(spark: SparkSession, root: str) -> DataFrame:
    """Bikes available per thousand inhabitants per city on the newest fact day."""
    per_city = _fact_on_newest_day(spark, root).groupBy("city_id").agg(
        F.coalesce(F.sum("bicycle_available"), F.lit(0)).alias("bikes")
    )
    dim = core.dim_city(spark, root).where(F.col("nb_inhabitants") > 0)
    return per_city.join(dim, per_city.city_id == dim.id, "inner").select(
        "city_id",
        "name",
        "bikes",
        "nb_inhabitants",
        (F.lit(1000.0) * F.col("bikes") / F.col("nb_inhabitants")).alias("bikes_per_1000"),
    )


BIKES_PER_THOUSAND_INHABITANTS_SQL = f"""
WITH {CORE_CTES},
t AS (SELECT city_id, CAST(coalesce(sum(bicycle_available), 0) AS BIGINT) AS bikes FROM fact
      WHERE created_date = (SELECT max(created_date) FROM fact) GROUP BY city_id)
SELECT t.city_id, d.name, t.bikes, d.nb_inhabitants, 1000.0 * t.bikes / d.nb_inhabitants AS bikes_per_1000
FROM t JOIN dim_city d ON d.id = t.city_id WHERE d.nb_inhabitants > 0
"""


def top_cities_by_free_docks(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k cities with the most free docks on the newest fact day."""
    per_city = (
        _fact_on_newest_day(spark, root)
        .groupBy("city_id")
        .agg(F.sum("bicycle_docks_available").alias("docks"))
        .where(F.col("docks").isNotNull())
    )
    ranked = top_k(per_city, [F.col("docks").desc(), F.col("city_id").asc()], k)
    dim = core.dim_city(spark, root).select(F.col("id").alias("city_id"), "name")
    return ranked.join(dim, "city_id", "left").select(F.col("rank").cast("int").alias("rank"), "city_id", "name", "docks")


TOP_CITIES_BY_FREE_DOCKS_SQL = f"""
WITH {CORE_CTES},
t AS (SELECT city_id, CAST(sum(bicycle_docks_available) AS BIGINT) AS docks FROM fact
      WHERE created_date = (SELECT max(created_date) FROM fact) GROUP BY city_id
      HAVING sum(bicycle_docks_available) IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY docks DESC, city_id) AS INTEGER) AS rank, city_id, docks FROM t)
SELECT r.rank, r.city_id, d.name, r.docks FROM r LEFT JOIN dim_city d ON d.id = r.city_id WHERE r.rank <= 10
"""


def top_stations_per_city(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per city, the k stations with the most bikes on average over all loaded days."""
    avg = (
        core.fact_station_statement(spark, root)
        .groupBy("city_id", "station_id")
        .agg(F.avg("bicycle_available").alias("avg_bikes"))
        .where(F.col("avg_bikes").isNotNull())
    )
    ranked = top_k_per_group(
        avg, ["city_id"], [F.col("avg_bikes").desc(), F.col("station_id").asc()], k, salt_of="station_id"
    )
    dim = core.dim_station(spark, root).select(F.col("id").alias("station_id"), "name")
    return ranked.join(dim, "station_id", "left").select(
        "city_id", F.col("rank").cast("int").alias("rank"), "station_id", "name", "avg_bikes"
    )


TOP_STATIONS_PER_CITY_SQL = f"""
WITH {CORE_CTES},
a AS (SELECT city_id, station_id, avg(bicycle_available) AS avg_bikes FROM fact GROUP BY 1, 2
      HAVING avg(bicycle_available) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY city_id ORDER BY avg_bikes DESC, station_id) AS INTEGER) AS rank
      FROM a)
SELECT r.city_id, r.rank, r.station_id, d.name, r.avg_bikes FROM r LEFT JOIN dim_station d ON d.id = r.station_id
WHERE r.rank <= 3
"""


def station_status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per network and valid day: reporting stations and how many were installed, renting, returning.

    Paris reports ``is_installed``, ``is_renting`` and ``is_returning``
    ("OUI"/"NON"); nantes reports one ``status`` ("OPEN"/"CLOSED"), counted
    as installed, renting and returning alike.
    """
    frames = []
    for n in NETWORKS:
        flags = ["is_installed", "is_renting", "is_returning"] if n is PARIS else ["status"]
        records = read_feed(spark, root, n.feed).select("snapshot_date", "pos", n.code, *flags)
        first = first_per_key(keep_valid_days(records, n.feed), ["snapshot_date", n.code])
        if n is PARIS:
            installed, renting, returning = (F.col(c) == "OUI" for c in flags)
        else:
            installed = renting = returning = F.col("status") == "OPEN"
        frames.append(
            first.groupBy("snapshot_date").agg(
                F.lit(n.name).alias("network"),
                F.count(F.lit(1)).alias("stations"),
                F.count_if(installed).alias("installed"),
                F.count_if(renting).alias("renting"),
                F.count_if(returning).alias("returning"),
            )
        )
    out = frames[0].unionByName(frames[1])
    return out.select(
        "network", "snapshot_date", "stations", "installed", "renting", "returning",
        (F.col("installed") / F.col("stations")).alias("installed_share"),
    )


STATION_STATUS_BY_DAY_SQL = f"""
WITH {CORE_CTES}
SELECT 'paris' AS network, snapshot_date, count(*) AS stations,
       count(*) FILTER (WHERE is_installed = 'OUI') AS installed,
       count(*) FILTER (WHERE is_renting = 'OUI') AS renting,
       count(*) FILTER (WHERE is_returning = 'OUI') AS returning,
       count(*) FILTER (WHERE is_installed = 'OUI') * 1.0 / count(*) AS installed_share
FROM paris_first GROUP BY snapshot_date
UNION ALL
SELECT 'nantes', snapshot_date, count(*), count(*) FILTER (WHERE status = 'OPEN'),
       count(*) FILTER (WHERE status = 'OPEN'), count(*) FILTER (WHERE status = 'OPEN'),
       count(*) FILTER (WHERE status = 'OPEN') * 1.0 / count(*)
FROM nantes_first GROUP BY snapshot_date
"""


def commune_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per valid register day: communes and inhabitants of the register, and those with a station that day.

    A commune is served on a day when a station row of that day carries its
    code; days without any station document count nothing as served.
    """
    cities = core.consolidated_cities(spark, root)
    served = (
        core.station_days(spark, root, columns=["created_date", "city_code"])
        .where(F.col("city_code").isNotNull())
        .select(F.col("created_date").alias("_d"), F.col("city_code").alias("_c"))
        .distinct()
    )
    marked = cities.join(
        served, (F.col("created_date") == F.col("_d")) & (F.col("id") == F.col("_c")), "left"
    ).withColumn("_served", F.col("_c").isNotNull())
    return marked.groupBy(F.col("created_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("communes"),
        F.count_if("_served").alias("served_communes"),
        F.sum("nb_inhabitants").alias("population"),
        F.coalesce(F.sum(F.when(F.col("_served"), F.col("nb_inhabitants"))), F.lit(0)).alias("served_population"),
    )


COMMUNE_COVERAGE_SQL = f"""
WITH {CORE_CTES},
served AS (SELECT DISTINCT created_date, city_code FROM station_days WHERE city_code IS NOT NULL)
SELECT c.created_date AS snapshot_date, count(*) AS communes, count(s.city_code) AS served_communes,
       CAST(sum(c.nb_inhabitants) AS BIGINT) AS population,
       CAST(coalesce(sum(c.nb_inhabitants) FILTER (WHERE s.city_code IS NOT NULL), 0) AS BIGINT) AS served_population
FROM cities c LEFT JOIN served s ON s.created_date = c.created_date AND s.city_code = c.id
GROUP BY c.created_date
"""


def station_turnover_by_city_day(spark: SparkSession, root: str) -> DataFrame:
    """Per city and day: the sum of absolute bike changes since the previous calendar day, a usage proxy.

    Only fact readings whose station also reported the day before count;
    ``stations`` is how many did.
    """
    fact = core.fact_station_statement(spark, root).select("station_id", "city_id", "created_date", "bicycle_available")
    w = Window.partitionBy("station_id").orderBy("created_date")
    with_prev = fact.select(
        "city_id",
        "created_date",
        F.lag("created_date").over(w).alias("_prev_date"),
        (F.col("bicycle_available") - F.lag("bicycle_available").over(w)).alias("_change"),
    )
    compared = with_prev.where(
        (F.col("_prev_date") == F.date_sub("created_date", 1)) & F.col("_change").isNotNull()
    )
    return compared.groupBy("city_id", "created_date").agg(
        F.count(F.lit(1)).alias("stations"), F.sum(F.abs("_change")).alias("turnover")
    )


STATION_TURNOVER_BY_CITY_DAY_SQL = f"""
WITH {CORE_CTES},
c AS (SELECT city_id, created_date,
             lag(created_date) OVER (PARTITION BY station_id ORDER BY created_date) AS prev_date,
             bicycle_available - lag(bicycle_available) OVER (PARTITION BY station_id ORDER BY created_date) AS change
      FROM fact)
SELECT city_id, created_date, count(*) AS stations, CAST(sum(abs(change)) AS BIGINT) AS turnover
FROM c WHERE prev_date = created_date - 1 AND change IS NOT NULL GROUP BY city_id, created_date
"""


def network_data_freshness(spark: SparkSession, root: str, stale_days: int = 2) -> DataFrame:
    """Per network and valid day: how old the stations' last updates are, in days.

    Over each station's first record with an update time: ``readings``,
    the median and largest lag (document day minus the update's UTC date)
    and the share of readings at least ``stale_days`` old.
    """
    days = core.station_days(spark, root, columns=["network", "created_date", "last_statement_date"]).where(
        F.col("last_statement_date").isNotNull()
    )
    lag = F.datediff("created_date", "last_statement_date")
    return (
        days.select("network", F.col("created_date").alias("snapshot_date"), lag.alias("_lag"))
        .groupBy("network", "snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.percentile("_lag", 0.5).alias("median_lag_days"),
            F.max("_lag").alias("max_lag_days"),
            F.avg((F.col("_lag") >= stale_days).cast("double")).alias("stale_share"),
        )
    )


NETWORK_DATA_FRESHNESS_SQL = f"""
WITH {CORE_CTES}
SELECT network, created_date AS snapshot_date, count(*) AS readings,
       quantile_cont(created_date - last_statement_date, 0.5) AS median_lag_days,
       max(created_date - last_statement_date) AS max_lag_days,
       avg(CASE WHEN created_date - last_statement_date >= 2 THEN 1.0 ELSE 0.0 END) AS stale_share
FROM station_days WHERE last_statement_date IS NOT NULL GROUP BY network, created_date
"""


def station_rebalancing_needs(spark: SparkSession, root: str, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Per city and day: nearly empty and nearly full stations, and the bikes to move to half-fill them.

    Over fact readings with bikes and a positive capacity: ``low_stations``
    below ``low`` occupancy and ``bikes_to_add`` to reach half the capacity
    (rounded down), ``high_stations`` above ``high`` and ``bikes_to_remove``
    to come down to it.
    """
    rows = core.attach_known_city(
        core.station_days(spark, root, columns=["id", "city_code", "created_date", "bicycle_available", "capacitty"]),
        core.commune_first_seen(spark, root),
    ).where(F.col("bicycle_available").isNotNull() & (F.col("capacitty") > 0))
    occupancy = F.col("bicycle_available") / F.col("capacitty")
    half = F.floor(F.col("capacitty") / 2)
    is_low, is_high = occupancy < low, occupancy > high
    return (
        rows.groupBy(F.col("city_code").alias("city_id"), "created_date")
        .agg(
            F.count_if(is_low).alias("low_stations"),
            F.coalesce(F.sum(F.when(is_low, half - F.col("bicycle_available"))), F.lit(0)).cast("bigint").alias("bikes_to_add"),
            F.count_if(is_high).alias("high_stations"),
            F.coalesce(F.sum(F.when(is_high, F.col("bicycle_available") - half)), F.lit(0)).cast("bigint").alias("bikes_to_remove"),
        )
        .where((F.col("low_stations") > 0) | (F.col("high_stations") > 0))
    )


STATION_REBALANCING_NEEDS_SQL = f"""
WITH {CORE_CTES},
r AS (SELECT city_id, created_date, bicycle_available AS b, capacitty AS c, floor(capacitty / 2) AS half,
             bicycle_available * 1.0 / capacitty AS occ
      FROM fact_rows WHERE bicycle_available IS NOT NULL AND capacitty > 0)
SELECT city_id, created_date,
       count(*) FILTER (WHERE occ < 0.1) AS low_stations,
       CAST(coalesce(sum(half - b) FILTER (WHERE occ < 0.1), 0) AS BIGINT) AS bikes_to_add,
       count(*) FILTER (WHERE occ > 0.9) AS high_stations,
       CAST(coalesce(sum(b - half) FILTER (WHERE occ > 0.9), 0) AS BIGINT) AS bikes_to_remove
FROM r GROUP BY city_id, created_date
HAVING count(*) FILTER (WHERE occ < 0.1) > 0 OR count(*) FILTER (WHERE occ > 0.9) > 0
"""


def commune_station_density(spark: SparkSession, root: str) -> DataFrame:
    """Per commune on the newest loaded day: stations and docks per 10,000 inhabitants.

    Stations are the day's consolidated station rows of both networks;
    the population is the city dimension's, and communes without a
    positive population are left out.
    """
    day = core.newest_station_date(spark, root)
    stations = core.on_day(core.station_days(spark, root, [day] if day else [], columns=["city_code", "created_date", "capacitty"]), day)
    per_commune = (
        stations.where(F.col("city_code").isNotNull())
        .groupBy(F.col("city_code").alias("city_id"))
        .agg(F.count(F.lit(1)).alias("stations"), F.coalesce(F.sum("capacitty"), F.lit(0)).alias("docks"))
    )
    dim = core.dim_city(spark, root).where(F.col("nb_inhabitants") > 0).select(F.col("id").alias("city_id"), "name", "nb_inhabitants")
    return per_commune.join(dim, "city_id").select(
        "city_id",
        "name",
        "nb_inhabitants",
        "stations",
        "docks",
        (F.lit(10_000.0) * F.col("stations") / F.col("nb_inhabitants")).alias("stations_per_10k"),
        (F.lit(10_000.0) * F.col("docks") / F.col("nb_inhabitants")).alias("docks_per_10k"),
    )


COMMUNE_STATION_DENSITY_SQL = f"""
WITH {CORE_CTES},
s AS (SELECT city_code AS city_id, count(*) AS stations, CAST(coalesce(sum(capacitty), 0) AS BIGINT) AS docks
      FROM station_days WHERE created_date = (SELECT d FROM newest_station_day) AND city_code IS NOT NULL
      GROUP BY city_code)
SELECT s.city_id, d.name, d.nb_inhabitants, s.stations, s.docks,
       10000.0 * s.stations / d.nb_inhabitants AS stations_per_10k, 10000.0 * s.docks / d.nb_inhabitants AS docks_per_10k
FROM s JOIN dim_city d ON d.id = s.city_id WHERE d.nb_inhabitants > 0
"""
