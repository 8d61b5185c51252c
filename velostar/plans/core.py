"""The consolidation core every job builds on.

* **station-days**: one row per network, station code and day, taken from the
  first record (smallest ``pos``) of that code in the day's document, on days
  whose document is valid.  It carries both the station's attributes (the
  ``consolidate_station`` row) and its availability reading (the
  ``consolidate_station_statement`` row): both come from the same record, so
  the fact needs no join between them.
* **cities**: one row per commune code and valid register day.
* **dimensions**: the newest row per key, and **the fact**: readings whose
  station lies in a commune already present in a valid register.

Station ids are stable: ``<network>-<code>``.  Plans are lazy, except the
newest-day helpers, which first look up the list of valid days (one row per
day) so the chosen day becomes a literal the scans can push down.  Shuffles
are keyed by (day, code), which has no hot key; the only broadcast sides are
per-day flags and per-commune tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.functions.dates import iso_instant, utc_date
from velostar.networks import COMMUNES_FEED, LOCATIONS_FEED, NANTES, NETWORKS, PARIS, Network
from velostar.operators.dedup import first_per_key
from velostar.operators.validity import keep_valid_days, valid_days
from velostar.sources.feeds import DateLike, read_feed

STATION_COLUMNS = [
    "id", "code", "name", "city_name", "city_code", "address",
    "longitude", "latitude", "status", "created_date", "capacitty",
]
STATEMENT_COLUMNS = [
    "station_id", "bicycle_docks_available", "bicycle_available", "last_statement_date", "created_date",
]
CITY_COLUMNS = ["id", "name", "nb_inhabitants", "created_date"]
FACT_COLUMNS = [
    "station_id", "city_id", "bicycle_docks_available", "bicycle_available",
    "last_statement_date", "created_date",
]
# Station-day columns behind the fact.
FACT_SOURCE_COLUMNS = [
    "id", "city_code", "bicycle_docks_available", "bicycle_available", "last_statement_date", "created_date",
]
DIM_STATION_COLUMNS = ["id", "code", "name", "address", "longitude", "latitude", "status", "capacitty"]
DIM_CITY_COLUMNS = ["id", "name", "nb_inhabitants"]


def _field(name: str | None, dtype: str = "string") -> Column:
    return F.col(name) if name else F.lit(None).cast(dtype)


def first_records(spark: SparkSession, root: str, network: Network, fields: Iterable[str]) -> DataFrame:
    """The first record of each station code per valid day: day, position, code and the chosen feed fields."""
    records = read_feed(spark, root, network.feed).select("snapshot_date", "pos", network.code, *fields)
    return first_per_key(keep_valid_days(records, network.feed), ["snapshot_date", network.code])


def first_locations(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """First address-list record per day and address (null address included).

    Days whose addresses are all null count as absent.
    """
    locations = read_feed(spark, root, LOCATIONS_FEED, dates).select(
        "snapshot_date", "pos", "localisation", "commune", "insee"
    )
    return first_per_key(keep_valid_days(locations, LOCATIONS_FEED), ["snapshot_date", "localisation"])


STATION_DAY_COLUMNS = [
    "network", "id", "code", "name", "city_name", "city_code", "address", "longitude", "latitude", "status",
    "created_date", "capacitty", "bicycle_docks_available", "bicycle_available", "update_text",
    "last_statement_date", "pos",
]


def _station_day_fields(network: Network) -> dict[str, tuple[Column, list[str]]]:
    """Each station-day column: its expression over the first record, and the feed fields it reads."""
    located = network.located_by_address
    coords = F.col(network.coords)
    return {
        "network": (F.lit(network.name), []),
        "id": (F.concat(F.lit(network.id_prefix), F.col(network.code)), []),
        "code": (F.col(network.code), []),
        "name": (F.col(network.station_name), [network.station_name]),
        "city_name": (F.col("_loc_commune") if located else _field(network.city_name), [] if located else [network.city_name]),
        "city_code": (F.col("_loc_insee") if located else _field(network.city_code), [] if located else [network.city_code]),
        "address": (_field(network.address), [network.address] if network.address else []),
        "longitude": (coords.getField("lon").cast("float"), [network.coords]),
        "latitude": (coords.getField("lat").cast("float"), [network.coords]),
        # As the feed gives them, for distances; the tables store 32 bits.
        "exact_longitude": (coords.getField("lon"), [network.coords]),
        "exact_latitude": (coords.getField("lat"), [network.coords]),
        "status": (_field(network.status), [network.status] if network.status else []),
        "created_date": (F.col("snapshot_date"), []),
        "capacitty": (F.col(network.capacity), [network.capacity]),
        "bicycle_docks_available": (F.col(network.docks), [network.docks]),
        "bicycle_available": (F.col(network.bikes), [network.bikes]),
        "update_text": (F.col(network.update_time), [network.update_time]),
        "last_statement_date": (utc_date(iso_instant(network.update_time)), [network.update_time]),
        "pos": (F.col("pos"), []),
    }


def network_station_days(
    spark: SparkSession,
    root: str,
    network: Network,
    dates: Iterable[DateLike] | None = None,
    columns: Iterable[str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Station-days of one network: the chosen consolidated columns of each code's first record.

    Only the feed fields behind ``columns`` are read (the first-record
    aggregate would otherwise carry whole rows), and the address match runs
    only when a commune column is asked for.  With ``parts``, every day's rows
    come in that many pieces at most, so they can be written by day as they are.
    """
    columns = list(columns) if columns is not None else STATION_DAY_COLUMNS
    fields = _station_day_fields(network)
    needs_location = network.located_by_address and bool({"city_name", "city_code"} & set(columns))
    raw = ["snapshot_date", "pos", network.code]
    for c in columns:
        raw += fields[c][1]
    if needs_location:
        raw.append(network.address)
    raw = list(dict.fromkeys(raw))
    records = keep_valid_days(read_feed(spark, root, network.feed, dates).select(*raw), network.feed)
    keys = ["snapshot_date", network.code]
    piece = F.pmod(F.hash(network.code), F.lit(parts or 1)).alias("_piece")
    if parts and not needs_location:  # the aggregate then needs no shuffle of its own
        records, keys = records.select("*", piece).repartition("snapshot_date", "_piece"), [*keys, "_piece"]
    first = first_per_key(records, keys)
    if needs_location:
        loc = first_locations(spark, root, dates).select(
            F.col("snapshot_date").alias("_loc_date"),
            F.col("localisation").alias("_loc_address"),
            F.col("commune").alias("_loc_commune"),
            F.col("insee").alias("_loc_insee"),
        )
        # Exact address match, null matching null; many station-days to one
        # location row.  A hot address is split by adaptive skew-join handling.
        cond = (F.col("snapshot_date") == F.col("_loc_date")) & F.col(network.address).eqNullSafe(
            F.col("_loc_address")
        )
        first = first.join(loc, cond, "left")
        if parts:
            first = first.repartition("snapshot_date", piece)
    elif network.located_by_address:
        first = first.select("*", F.lit(None).cast("string").alias("_loc_commune"), F.lit(None).cast("string").alias("_loc_insee"))
    return first.select(*[fields[c][0].alias(c) for c in columns])


def station_days(
    spark: SparkSession,
    root: str,
    dates: Iterable[DateLike] | None = None,
    networks: Iterable[Network] = NETWORKS,
    columns: Iterable[str] | None = None,
    parts: int | None = None,
) -> DataFrame:
    """Station-days of all networks; ``id`` is also the reading's ``station_id``.

    ``columns`` (default all of :data:`STATION_DAY_COLUMNS`) limits what is read;
    ``parts`` is the most pieces that a network's day comes in (default: any).
    """
    columns = list(columns) if columns is not None else None
    frames = [network_station_days(spark, root, n, dates, columns, parts) for n in networks]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def consolidated_stations(spark: SparkSession, root: str, dates=None, networks=NETWORKS) -> DataFrame:
    """Rows of ``consolidate_station``: one per station id and day."""
    return station_days(spark, root, dates, networks, STATION_COLUMNS)


def consolidated_statements(spark: SparkSession, root: str, dates=None, networks=NETWORKS) -> DataFrame:
    """Rows of ``consolidate_station_statement``: one reading per station id and day."""
    return station_days(spark, root, dates, networks, ["id", *STATEMENT_COLUMNS[1:]]).withColumnRenamed(
        "id", "station_id"
    )


def consolidated_cities(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """Rows of ``consolidate_city``: the first record per commune code and valid register day."""
    communes = read_feed(spark, root, COMMUNES_FEED, dates).select("snapshot_date", "pos", "code", "nom", "population")
    first = first_per_key(keep_valid_days(communes, COMMUNES_FEED), ["snapshot_date", "code"])
    return first.select(
        F.col("code").alias("id"),
        F.col("nom").alias("name"),
        F.col("population").alias("nb_inhabitants"),
        F.col("snapshot_date").alias("created_date"),
    )


def _valid_communes(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    communes = read_feed(spark, root, COMMUNES_FEED, dates).select("snapshot_date", "pos", "code", "nom", "population")
    return keep_valid_days(communes, COMMUNES_FEED)


def commune_first_seen(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """First valid register date of every commune code: one row per code, one aggregate."""
    return (
        _valid_communes(spark, root, dates)
        .groupBy(F.col("code").alias("id"))
        .agg(F.min("snapshot_date").alias("first_date"))
    )


def newest_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """The row with the largest ``order`` value per key (type-1 dimension)."""
    attrs = [c for c in columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in attrs]), F.col(order)).alias("_n"))
        .select(F.col(key), *[F.col(f"_n.{c}").alias(c) for c in attrs])
    )


def _newest_first() -> Column:
    """Ordering for ``max_by``: the newest day first, then the smallest position within it."""
    return F.struct(F.col("snapshot_date"), (-F.col("pos")).alias("_neg_pos"))


def dim_city(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """City dimension: every commune code ever loaded, with its newest name and population.

    One aggregate over the valid register records: per code, the first
    record (smallest pos) of the newest day.
    """
    return (
        _valid_communes(spark, root, dates)
        .groupBy(F.col("code").alias("id"))
        .agg(F.max_by(F.struct(F.col("nom").alias("name"), F.col("population").alias("nb_inhabitants")), _newest_first()).alias("_n"))
        .select("id", "_n.name", "_n.nb_inhabitants")
    )


def dim_station(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """Station dimension: every station id ever loaded, with its newest attributes.

    Per network one aggregate over the valid records: per code, the first
    record of the newest day.  Dimension attributes carry no commune, so the
    address match is not needed here.
    """
    frames = []
    for n in NETWORKS:
        records = keep_valid_days(read_feed(spark, root, n.feed, dates), n.feed)
        attrs = F.struct(
            F.col(n.station_name).alias("name"),
            _field(n.address).alias("address"),
            F.col(n.coords).getField("lon").cast("float").alias("longitude"),
            F.col(n.coords).getField("lat").cast("float").alias("latitude"),
            _field(n.status).alias("status"),
            F.col(n.capacity).alias("capacitty"),
        )
        frames.append(
            records.groupBy(F.col(n.code).alias("code"))
            .agg(F.max_by(attrs, _newest_first()).alias("_n"))
            .select(
                F.concat(F.lit(n.id_prefix), F.col("code")).alias("id"),
                "code",
                "_n.name",
                "_n.address",
                "_n.longitude",
                "_n.latitude",
                "_n.status",
                "_n.capacitty",
            )
        )
    return frames[0].unionByName(frames[1])


def attach_known_city(days: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Keep station-days whose city_code is a commune code registered on or before that day.

    ``first_seen`` has one short row per commune code, so it is broadcast;
    the station-day side is never shuffled for this join.
    """
    fs = first_seen.select(F.col("id").alias("_city"), F.col("first_date").alias("_first"))
    cond = (F.col("city_code") == F.col("_city")) & (F.col("_first") <= F.col("created_date"))
    return days.join(F.broadcast(fs), cond, "inner").drop("_city", "_first")


def fact_rows(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """Station-days (of ``dates``, default all) that enter the fact, with ``city_id``.

    A reading counts when its commune is in any valid register dated on or
    before its day, so the registers are never restricted to ``dates``.
    """
    days = station_days(spark, root, dates, columns=FACT_SOURCE_COLUMNS)
    return attach_known_city(days, commune_first_seen(spark, root)).withColumn("city_id", F.col("city_code"))


def fact_station_statement(spark: SparkSession, root: str, dates: Iterable[DateLike] | None = None) -> DataFrame:
    """The dated fact: one row per reading whose station's commune is known."""
    return fact_rows(spark, root, dates).select(F.col("id").alias("station_id"), *FACT_COLUMNS[1:])


def valid_station_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Valid days of either station network, newest first.

    Computed from the per-day checks (one row per network and day, a
    calendar-bounded list), reading only the date and code columns.
    """
    per_network = [valid_days(read_feed(spark, root, n.feed).select("snapshot_date", n.code), n.feed) for n in NETWORKS]
    union = per_network[0]
    for d in per_network[1:]:
        union = union.unionByName(d)
    return sorted({r[0] for r in union.distinct().collect()}, reverse=True)


def newest_station_date(spark: SparkSession, root: str) -> dt.date | None:
    """The newest valid day of either station network (None without any)."""
    days = valid_station_days(spark, root)
    return days[0] if days else None


def newest_fact_date(spark: SparkSession, root: str) -> dt.date | None:
    """The newest day holding fact rows.

    Valid days are searched newest first in batches of 1, 2, 4, ... days;
    each batch is one plan whose date filter reaches the scans.  The usual
    answer costs one day of work, and any answer at most log2(days) plans.
    """
    days = valid_station_days(spark, root)
    start, size = 0, 1
    while start < len(days):
        batch = days[start : start + size]
        newest = fact_rows(spark, root, batch).agg(F.max("created_date")).first()[0]
        if newest is not None:
            return newest
        start, size = start + size, size * 2
    return None


def on_day(df: DataFrame, day: dt.date | None, column: str = "created_date") -> DataFrame:
    """Rows of ``df`` on ``day``; no rows when there is no such day."""
    if day is None:
        return df.where(F.lit(False))
    return df.where(F.col(column) == F.lit(day))


__all__ = [
    "PARIS",
    "NANTES",
    "first_records",
    "first_locations",
    "station_days",
    "consolidated_stations",
    "consolidated_statements",
    "consolidated_cities",
    "commune_first_seen",
    "dim_city",
    "dim_station",
    "fact_rows",
    "fact_station_statement",
    "newest_station_date",
]
