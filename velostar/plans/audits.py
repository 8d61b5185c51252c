"""Data-quality and audit jobs over the landed feeds.

They find what the loads silently drop or confuse: rejected days, records
without their key, repeated and conflicting records, readings whose commune
is unknown, codes shared by both networks, ambiguous or unmatched addresses,
implausible and stale readings.  All are grouped or joined on (day, key)
pairs, which carry no hot key; per-day and per-commune tables are the only
broadcast sides.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.dates import iso_instant, utc_date, written_date
from velostar.networks import COMMUNES_FEED, FEEDS, LOCATIONS_FEED, NANTES, NANTES_FEED, PARIS, PARIS_FEED, Feed
from velostar.operators.dedup import first_per_key, record_hash
from velostar.operators.validity import day_checks, valid_days
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.sources.feeds import read_feed


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def validate_feed_days(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landed day: record count, records without their key, and the verdict.

    A paris, nantes or communes day is rejected when any record lacks its
    key; an address-list day only when every record lacks its address.
    """
    return _union(
        [
            day_checks(read_feed(spark, root, f).select("snapshot_date", f.key), f).select(
                F.lit(f.feed).alias("feed"), "snapshot_date", "records", "null_keys", "rejected"
            )
            for f in FEEDS
        ]
    )


VALIDATE_FEED_DAYS_SQL = """
SELECT 'paris' AS feed, snapshot_date, count(*) AS records,
       count(*) FILTER (WHERE stationcode IS NULL) AS null_keys,
       count(*) FILTER (WHERE stationcode IS NULL) > 0 AS rejected
FROM paris_feed GROUP BY snapshot_date
UNION ALL
SELECT 'nantes', snapshot_date, count(*), count(*) FILTER (WHERE number IS NULL),
       count(*) FILTER (WHERE number IS NULL) > 0
FROM nantes_feed GROUP BY snapshot_date
UNION ALL
SELECT 'locations', snapshot_date, count(*), count(*) FILTER (WHERE localisation IS NULL),
       count(localisation) = 0
FROM station_locations GROUP BY snapshot_date
UNION ALL
SELECT 'communes', snapshot_date, count(*), count(*) FILTER (WHERE code IS NULL),
       count(*) FILTER (WHERE code IS NULL) > 0
FROM communes GROUP BY snapshot_date
"""


def check_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every record lacking a field the warehouse requires, one row per record and field.

    Station and commune records need their code; an address-list record
    needs its address only on a day where every record lacks it.
    """
    frames = []
    for f in FEEDS:
        records = read_feed(spark, root, f).select("snapshot_date", "pos", f.key)
        missing = records.where(F.col(f.key).isNull())
        if f.reject_rule == "all":
            bad_days = day_checks(records, f).where("rejected").select("snapshot_date")
            missing = missing.join(F.broadcast(bad_days), "snapshot_date", "left_semi")
        frames.append(
            missing.select(F.lit(f.feed).alias("feed"), "snapshot_date", "pos", F.lit(f.key).alias("field"))
        )
    return _union(frames)


CHECK_REQUIRED_FIELDS_SQL = """
SELECT 'paris' AS feed, snapshot_date, pos, 'stationcode' AS field FROM paris_feed WHERE stationcode IS NULL
UNION ALL
SELECT 'nantes', snapshot_date, pos, 'number' FROM nantes_feed WHERE number IS NULL
UNION ALL
SELECT 'locations', snapshot_date, pos, 'localisation' FROM station_locations
WHERE snapshot_date IN (SELECT snapshot_date FROM station_locations GROUP BY 1 HAVING count(localisation) = 0)
UNION ALL
SELECT 'communes', snapshot_date, pos, 'code' FROM communes WHERE code IS NULL
"""


def _conflicts(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    records = read_feed(spark, root, feed).where(F.col(feed.key).isNotNull())
    key = ["snapshot_date", feed.key]
    others = [c for c in records.columns if c not in ("pos", *key)]
    # Two-level aggregation: versions first (one row per distinct record, told
    # apart by a hash), then keys; both combine partially before their shuffle.
    versions = records.groupBy(*key, *record_hash(records, others)).agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("p"))
    return (
        versions.groupBy("snapshot_date", feed.key)
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("versions"),
            F.min("p").alias("first_pos"),
        )
        .where(F.col("records") >= 2)
        .select(
            F.lit(feed.feed).alias("feed"),
            "snapshot_date",
            F.col(feed.key).alias("key"),
            "records",
            "versions",
            "first_pos",
        )
    )


def conflicting_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Keys occurring more than once in a day's document: pure repeats (one version) or conflicts."""
    return _union([_conflicts(spark, root, f) for f in (PARIS_FEED, NANTES_FEED, COMMUNES_FEED)])


def _conflicts_sql(feed: str, table: str, key: str) -> str:
    return f"""
SELECT '{feed}' AS feed, snapshot_date, {key} AS key, CAST(sum(n) AS BIGINT) AS records,
       count(*) AS versions, min(p) AS first_pos
FROM (SELECT * EXCLUDE (pos), count(*) AS n, min(pos) AS p FROM {table}
      WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY snapshot_date, {key} HAVING sum(n) >= 2"""


CONFLICTING_FEED_RECORDS_SQL = (
    _conflicts_sql("paris", "paris_feed", "stationcode")
    + "\nUNION ALL"
    + _conflicts_sql("nantes", "nantes_feed", "number")
    + "\nUNION ALL"
    + _conflicts_sql("communes", "communes", "code")
)


def orphan_city_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings the fact leaves out: their station's commune is null or not yet registered."""
    days = core.station_days(spark, root, columns=["id", "created_date", "city_code"])
    first_seen = core.commune_first_seen(spark, root)
    known = (F.col("city_code") == F.col("_city")) & (F.col("_first") <= F.col("created_date"))
    fs = first_seen.select(F.col("id").alias("_city"), F.col("first_date").alias("_first"))
    return days.join(fs, known, "left_anti").select(F.col("id").alias("station_id"), "created_date", "city_code")


ORPHAN_CITY_READINGS_SQL = f"""
WITH {CORE_CTES}
SELECT s.id AS station_id, s.created_date, s.city_code FROM station_days s
WHERE NOT EXISTS (SELECT 1 FROM city_first c WHERE c.id = s.city_code AND c.first_date <= s.created_date)
"""


def _first_names(spark: SparkSession, root: str, feed: Feed, key: str) -> DataFrame:
    records = read_feed(spark, root, feed).select("snapshot_date", "pos", key, "name").where(F.col(key).isNotNull())
    return first_per_key(records, ["snapshot_date", key]).select(
        "snapshot_date", F.col(key).alias("code"), "name"
    )


def cross_network_code_clashes(spark: SparkSession, root: str) -> DataFrame:
    """Station codes used by both networks on the same day, with each network's name."""
    paris = _first_names(spark, root, PARIS_FEED, PARIS.code).withColumnRenamed("name", "paris_name")
    nantes = _first_names(spark, root, NANTES_FEED, NANTES.code).withColumnRenamed("name", "nantes_name")
    return paris.join(nantes, ["snapshot_date", "code"], "inner").select(
        "snapshot_date", "code", "paris_name", "nantes_name"
    )


CROSS_NETWORK_CODE_CLASHES_SQL = """
WITH p AS (SELECT snapshot_date, stationcode AS code, arg_min_null(name, pos) AS paris_name
           FROM paris_feed WHERE stationcode IS NOT NULL GROUP BY 1, 2),
     n AS (SELECT snapshot_date, number AS code, arg_min_null(name, pos) AS nantes_name
           FROM nantes_feed WHERE number IS NOT NULL GROUP BY 1, 2)
SELECT p.snapshot_date, p.code, p.paris_name, n.nantes_name
FROM p JOIN n ON p.snapshot_date = n.snapshot_date AND p.code = n.code
"""


def ambiguous_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses the address list assigns to two or more communes on one day (null counts)."""
    loc = read_feed(spark, root, LOCATIONS_FEED).where(F.col("localisation").isNotNull())
    return (
        loc.groupBy("snapshot_date", "localisation")
        .agg(
            (F.count_distinct("insee") + F.max(F.col("insee").isNull().cast("int"))).alias("communes"),
            F.min_by("insee", "pos").alias("first_insee"),
        )
        .where(F.col("communes") >= 2)
        .select("snapshot_date", "localisation", F.col("communes").cast("bigint").alias("communes"), "first_insee")
    )


AMBIGUOUS_ADDRESSES_SQL = """
SELECT snapshot_date, localisation,
       count(DISTINCT insee) + max(CASE WHEN insee IS NULL THEN 1 ELSE 0 END) AS communes,
       arg_min_null(insee, pos) AS first_insee
FROM station_locations WHERE localisation IS NOT NULL
GROUP BY snapshot_date, localisation
HAVING count(DISTINCT insee) + max(CASE WHEN insee IS NULL THEN 1 ELSE 0 END) >= 2
"""


def city_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased commune names held by several codes in the newest valid register."""
    register = read_feed(spark, root, COMMUNES_FEED).select("snapshot_date", "code")
    days = [r[0] for r in valid_days(register, COMMUNES_FEED).collect()]
    newest = max(days) if days else None
    cities = core.on_day(core.consolidated_cities(spark, root, [newest] if newest else []), newest)
    return (
        cities.where(F.col("name").isNotNull())
        .groupBy(F.lower("name").alias("name_key"))
        .agg(F.array_sort(F.collect_set("id")).alias("codes"))
        .where(F.size("codes") >= 2)
    )


CITY_NAME_COLLISIONS_SQL = f"""
WITH {CORE_CTES}
SELECT lower(name) AS name_key, list_sort(list(DISTINCT id)) AS codes FROM cities
WHERE created_date = (SELECT max(created_date) FROM cities) AND name IS NOT NULL
GROUP BY lower(name) HAVING count(DISTINCT id) >= 2
"""


def capacity_mismatch_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose bikes plus free docks exceed the station's capacity."""
    days = core.station_days(
        spark, root, columns=["id", "created_date", "capacitty", "bicycle_available", "bicycle_docks_available"]
    )
    excess = F.col("bicycle_available") + F.col("bicycle_docks_available") - F.col("capacitty")
    return days.where(excess > 0).select(
        F.col("id").alias("station_id"),
        "created_date",
        F.col("capacitty").alias("capacity"),
        F.col("bicycle_available").alias("bikes"),
        F.col("bicycle_docks_available").alias("docks"),
        excess.alias("excess"),
    )


CAPACITY_MISMATCH_READINGS_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date, capacitty AS capacity, bicycle_available AS bikes,
       bicycle_docks_available AS docks, bicycle_available + bicycle_docks_available - capacitty AS excess
FROM station_days WHERE bicycle_available + bicycle_docks_available > capacitty
"""


def stale_readings(spark: SparkSession, root: str, min_lag_days: int = 2) -> DataFrame:
    """Readings whose station last reported ``min_lag_days`` or more before the document's day."""
    days = core.station_days(spark, root, columns=["id", "created_date", "update_text"]).withColumn(
        "update_utc", iso_instant("update_text")
    )
    lag = F.datediff(F.col("created_date"), utc_date("update_utc"))
    return days.where(F.col("update_utc").isNotNull() & (lag >= min_lag_days)).select(
        F.col("id").alias("station_id"), "created_date", "update_utc", lag.alias("lag_days")
    )


STALE_READINGS_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date, timezone('UTC', CAST(update_text AS TIMESTAMPTZ)) AS update_utc,
       CAST(created_date - last_statement_date AS INTEGER) AS lag_days
FROM station_days WHERE update_text IS NOT NULL AND created_date - last_statement_date >= 2
"""


def statement_date_shift(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose UTC update date differs from the date written in the feed."""
    days = core.station_days(
        spark, root, columns=["id", "created_date", "update_text", "last_statement_date"]
    ).where(F.col("update_text").isNotNull())
    written = written_date("update_text")
    return days.where(written != F.col("last_statement_date")).select(
        F.col("id").alias("station_id"),
        "created_date",
        "update_text",
        written.alias("written_date"),
        F.col("last_statement_date").alias("utc_date"),
    )


STATEMENT_DATE_SHIFT_SQL = f"""
WITH {CORE_CTES}
SELECT id AS station_id, created_date, update_text,
       CAST(split_part(update_text, 'T', 1) AS DATE) AS written_date, last_statement_date AS utc_date
FROM station_days
WHERE update_text IS NOT NULL AND CAST(split_part(update_text, 'T', 1) AS DATE) <> last_statement_date
"""


def plain_address(address: Column) -> Column:
    """Lower case, without white space of any kind at either end."""
    return F.lower(F.regexp_replace(address, r"(?U)^\s+|\s+$", ""))


def unlocated_nantes_stations(spark: SparkSession, root: str) -> DataFrame:
    """Nantes station-days whose address matches no address-list entry that day.

    ``near_match`` tells whether a trimmed, case-insensitive comparison would
    have found one: the usual cause is stray spaces or letter case.  A day
    whose address list holds no address has no list.
    """
    days = core.first_records(spark, root, NANTES, ["address"]).drop("pos")
    loc = core.first_locations(spark, root).select("snapshot_date", "localisation")
    exact = loc.distinct().select(F.col("snapshot_date").alias("_d"), F.col("localisation").alias("_l"))
    # The lists' files are far smaller than their rows, so neither side goes to every task.
    unmatched = days.join(
        exact.hint("merge"),
        (F.col("snapshot_date") == F.col("_d")) & F.col("address").eqNullSafe(F.col("_l")),
        "left_anti",
    )
    norm = (
        loc.where(F.col("localisation").isNotNull())
        .select(F.col("snapshot_date").alias("_d"), plain_address(F.col("localisation")).alias("_n"))
        .distinct()
    )
    near = unmatched.join(
        norm.hint("merge"),
        (F.col("snapshot_date") == F.col("_d")) & (plain_address(F.col("address")) == F.col("_n")),
        "left",
    )
    return near.select(
        F.concat(F.lit(NANTES.id_prefix), "number").alias("station_id"),
        F.col("snapshot_date").alias("created_date"),
        "address",
        F.col("_n").isNotNull().alias("near_match"),
    )


UNLOCATED_NANTES_STATIONS_SQL = rf"""
WITH {CORE_CTES}
SELECT 'nantes-' || n.number AS station_id, n.snapshot_date AS created_date, n.address,
       (n.address IS NOT NULL AND EXISTS (
          SELECT 1 FROM station_locations l WHERE l.snapshot_date = n.snapshot_date
            AND lower(regexp_replace(l.localisation, '^\s+|\s+$', '', 'g'))
                = lower(regexp_replace(n.address, '^\s+|\s+$', '', 'g')))) AS near_match
FROM nantes_first n
WHERE NOT EXISTS (SELECT 1 FROM loc_first l WHERE l.snapshot_date = n.snapshot_date
                  AND l.localisation IS NOT DISTINCT FROM n.address)
"""


def address_commune_matches(spark: SparkSession, root: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Every pair of a day's nantes record and address-list record with the same exact address.

    Unmatched nantes records appear once with null location columns.  This is
    the raw many-to-many match behind the nantes consolidation, for one day.
    """
    nantes = read_feed(spark, root, NANTES_FEED).select("snapshot_date", "pos", "number", "address")
    day = F.lit(run_date).cast("date") if run_date else nantes.agg(F.max("snapshot_date")).scalar()
    nantes = nantes.where(F.col("snapshot_date") == day)
    loc = (
        read_feed(spark, root, LOCATIONS_FEED)
        .where(F.col("snapshot_date") == day)
        .select(F.col("pos").alias("location_pos"), "localisation", "commune", "insee")
    )
    return nantes.join(loc, F.col("address").eqNullSafe(F.col("localisation")), "left").select(
        F.col("pos").alias("nantes_pos"), "number", "address", "location_pos", "commune", "insee"
    )


ADDRESS_COMMUNE_MATCHES_SQL = """
WITH d AS (SELECT max(snapshot_date) AS d FROM nantes_feed)
SELECT n.pos AS nantes_pos, n.number, n.address, l.pos AS location_pos, l.commune, l.insee
FROM (SELECT * FROM nantes_feed WHERE snapshot_date = (SELECT d FROM d)) n
LEFT JOIN (SELECT * FROM station_locations WHERE snapshot_date = (SELECT d FROM d)) l
  ON n.address IS NOT DISTINCT FROM l.localisation
"""
