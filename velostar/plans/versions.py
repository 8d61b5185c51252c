"""Attribute histories: station and commune versions as validity intervals, register changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostar.networks import COMMUNES_FEED
from velostar.operators.intervals import validity_intervals
from velostar.operators.validity import valid_days
from velostar.plans import core
from velostar.plans.sql_views import CORE_CTES
from velostar.sources.feeds import read_feed

STATION_ATTRIBUTES = ["name", "address", "city_code", "longitude", "latitude", "status", "capacitty"]


def station_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Every station's attribute versions with the first and last day each held."""
    rows = core.station_days(spark, root, columns=["id", "created_date", *STATION_ATTRIBUTES]).select(F.col("id").alias("station_id"), "created_date", *STATION_ATTRIBUTES)
    return validity_intervals(rows, "station_id", "created_date", STATION_ATTRIBUTES)


def _versions_sql(source: str, key: str, date: str, attrs: list[str]) -> str:
    same = " AND ".join(f"{a} IS NOT DISTINCT FROM lag({a}) OVER w" for a in attrs)
    cols = ", ".join(attrs)
    return f"""
f AS (SELECT {key}, {date}, {cols},
             CASE WHEN lag({date}) OVER w IS NULL OR NOT ({same}) THEN 1 ELSE 0 END AS chg
      FROM {source} WINDOW w AS (PARTITION BY {key} ORDER BY {date})),
v AS (SELECT *, sum(chg) OVER (PARTITION BY {key} ORDER BY {date} ROWS UNBOUNDED PRECEDING) AS ver FROM f)
SELECT {key}, min({date}) AS valid_from, max({date}) AS valid_to,
       {", ".join(f"arg_min_null({a}, {date}) AS {a}" for a in attrs)}
FROM v GROUP BY {key}, ver"""


STATION_ATTRIBUTE_HISTORY_SQL = (
    f"WITH {CORE_CTES}, s AS (SELECT id AS station_id, * FROM station_days), "
    + _versions_sql("s", "station_id", "created_date", STATION_ATTRIBUTES)
)


def commune_population_history(spark: SparkSession, root: str) -> DataFrame:
    """Every commune's name and population versions across the valid registers."""
    rows = core.consolidated_cities(spark, root).select(
        F.col("id").alias("code"), "created_date", F.col("name").alias("nom"), F.col("nb_inhabitants").alias("population")
    )
    return validity_intervals(rows, "code", "created_date", ["nom", "population"])


COMMUNE_POPULATION_HISTORY_SQL = (
    f"WITH {CORE_CTES}, c AS (SELECT id AS code, created_date, name AS nom, nb_inhabitants AS population FROM cities), "
    + _versions_sql("c", "code", "created_date", ["nom", "population"])
)


def commune_register_changes(spark: SparkSession, root: str) -> DataFrame:
    """Communes added to or removed from the register between consecutive valid snapshots."""
    days = valid_days(read_feed(spark, root, COMMUNES_FEED).select("snapshot_date", "code"), COMMUNES_FEED)
    order = Window.orderBy("snapshot_date")
    # One row per valid register day: a calendar-bounded table, ranked in one task and broadcast.
    days = F.broadcast(
        days.select(
            F.col("snapshot_date").alias("_day"),
            F.lag("snapshot_date").over(order).alias("_prev_valid"),
            F.lead("snapshot_date").over(order).alias("_next_valid"),
        )
    )
    present = core.consolidated_cities(spark, root).select(F.col("id").alias("code"), "created_date")
    per_code = Window.partitionBy("code").orderBy("created_date")
    present = present.select(
        "code",
        "created_date",
        F.lag("created_date").over(per_code).alias("_prev_seen"),
        F.lead("created_date").over(per_code).alias("_next_seen"),
    )
    joined = present.join(days, F.col("created_date") == F.col("_day"), "inner")
    added = joined.where(
        F.col("_prev_valid").isNotNull() & (F.col("_prev_seen").isNull() | (F.col("_prev_seen") != F.col("_prev_valid")))
    ).select(F.col("created_date").alias("snapshot_date"), "code", F.lit("added").alias("change"))
    removed = joined.where(
        F.col("_next_valid").isNotNull() & (F.col("_next_seen").isNull() | (F.col("_next_seen") != F.col("_next_valid")))
    ).select(F.col("_next_valid").alias("snapshot_date"), "code", F.lit("removed").alias("change"))
    return added.unionByName(removed)


COMMUNE_REGISTER_CHANGES_SQL = f"""
WITH {CORE_CTES},
vd AS (SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM communes_valid)
SELECT vd.d AS snapshot_date, c.id AS code, 'added' AS change FROM vd JOIN cities c ON c.created_date = vd.d
WHERE vd.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM cities p WHERE p.id = c.id AND p.created_date = vd.prev)
UNION ALL
SELECT vd.d, p.id, 'removed' FROM vd JOIN cities p ON p.created_date = vd.prev
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.id = p.id AND c.created_date = vd.d)
"""
