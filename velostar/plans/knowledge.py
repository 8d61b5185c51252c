"""What was known about each station's bikes, and when.

A reading tells a station's bikes from its own update date on, and is known from
the day of its document on.  Late documents correct dates that earlier ones had
already described.  Every row therefore has two spans of time: the dates that it
speaks of (``valid_from``, ``valid_to``) and the days on which it was the latest
knowledge (``known_from``, ``known_to``).  A report made on an earlier day can be
repeated from the rows known on that day.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect, insort
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES

STATIONS_AT_ONCE = 100
SPANS = ("valid_from", "valid_to", "known_from", "known_to")
ROWS = pa.schema([("station_id", pa.string()), ("bikes", pa.int32()), *((name, pa.int32()) for name in SPANS)])


def known_spans(readings: Iterable[tuple[int, int, int | None]]) -> list[tuple]:
    """``(bikes, valid_from, valid_to, known_from, known_to)`` of one station; dates are day numbers.

    ``readings`` are ``(day known, day valid from, bikes)``, one for each day
    known, in order.  A new reading changes its own span and the end of the span
    before it, nothing else.
    """
    starts: list[int] = []
    current: dict[int, tuple] = {}
    rows = []

    def replace(start: int, known: int, bikes: int | None, end: int | None) -> None:
        if start in current:
            rows.append((*current[start], known - 1))
        current[start] = (bikes, start, end, known)

    for known, start, bikes in readings:
        if start in current:
            if current[start][0] != bikes:
                replace(start, known, bikes, current[start][2])
            continue
        place = bisect(starts, start)
        replace(start, known, bikes, starts[place] - 1 if place < len(starts) else None)
        if place:
            before = starts[place - 1]
            replace(before, known, current[before][0], start - 1)
        insort(starts, start)
    return rows + [(*row, None) for row in current.values()]


def _spans_of_stations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # A batch holds thousands of stations with all their readings; few are Python objects at a time.
    for batch in (batch.slice(i, STATIONS_AT_ONCE) for batch in batches for i in range(0, len(batch), STATIONS_AT_ONCE)):
        rows = [
            {"station_id": station, "bikes": bikes} | dict(zip(SPANS, spans, strict=True))
            for station, readings in zip(batch["id"].to_pylist(), batch["readings"].to_pylist(), strict=True)
            for bikes, *spans in known_spans((r["known"], r["start"], r["bikes"]) for r in readings)
        ]
        yield pa.RecordBatch.from_pylist(rows, ROWS)


def station_history_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Each station's bikes by date, with the days on which this was the latest knowledge.

    ``valid_to`` is null for a station's last span and ``known_to`` for what is
    still known.  A station has one reading a day, so its readings fit in one row.
    """
    readings = core.station_days(spark, root, columns=["id", "bicycle_available", "last_statement_date", "created_date"])
    reading = F.struct(
        F.unix_date("created_date").alias("known"),
        F.unix_date("last_statement_date").alias("start"),
        F.col("bicycle_available").alias("bikes"),
    )
    stations = readings.where("last_statement_date IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list(reading)).alias("readings"))
    spans = stations.mapInArrow(_spans_of_stations, "station_id string, bikes int, " + ", ".join(f"{name} int" for name in SPANS))
    date = {name: F.date_from_unix_date(name) for name in SPANS}
    return spans.withColumns(date).select("station_id", "valid_from", "valid_to", "bikes", "known_from", "known_to")


def known_on(history: DataFrame, day: dt.date) -> DataFrame:
    """The stations' bikes by date as a report on ``day`` would have told them."""
    at = F.lit(day)
    known = (F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") >= at))
    return history.where(known).select("station_id", "valid_from", "valid_to", "bikes")


# Reference SQL (DuckDB dialect): the whole timeline of every day, then runs of days with equal rows.
STATION_HISTORY_AS_KNOWN_SQL = f"""
WITH {CORE_CTES},
r AS (
  SELECT id, created_date AS c, last_statement_date AS s, bicycle_available AS b,
         row_number() OVER (PARTITION BY id ORDER BY created_date) AS n,
         lead(created_date) OVER (PARTITION BY id ORDER BY created_date) AS next_c
  FROM station_days WHERE last_statement_date IS NOT NULL),
latest AS (
  SELECT k.id, k.n, k.c AS k, k.next_c, r.s, r.b FROM r k JOIN r ON k.id = r.id AND r.c <= k.c
  QUALIFY row_number() OVER (PARTITION BY k.id, k.n, r.s ORDER BY r.c DESC) = 1),
timeline AS (SELECT *, lead(s) OVER (PARTITION BY id, n ORDER BY s) - 1 AS valid_to FROM latest),
runs AS (SELECT *, n - row_number() OVER (PARTITION BY id, s, valid_to, b ORDER BY n) AS run FROM timeline)
SELECT id AS station_id, s AS valid_from, valid_to, b AS bikes, min(k) AS known_from,
       arg_max(CASE WHEN next_c IS NULL THEN DATE '9999-01-01' ELSE next_c - 1 END, n) AS last_known
FROM runs GROUP BY id, s, valid_to, b, run
"""
STATION_HISTORY_AS_KNOWN_SQL = f"""
SELECT * EXCLUDE (last_known), nullif(last_known, DATE '9999-01-01') AS known_to FROM ({STATION_HISTORY_AS_KNOWN_SQL})
"""
