"""Warehouse table definitions: column order, Spark types and keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableDef:
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, I, F32, D = T.StringType(), T.IntegerType(), T.FloatType(), T.DateType()

CONSOLIDATE_STATION = TableDef(
    "consolidate_station",
    _schema(
        ("id", S), ("code", S), ("name", S), ("city_name", S), ("city_code", S),
        ("address", S), ("longitude", F32), ("latitude", F32), ("status", S),
        ("created_date", D), ("capacitty", I),
    ),
    keys=("id", "created_date"),
    required=("id", "code"),
    partition_by="created_date",
)

CONSOLIDATE_CITY = TableDef(
    "consolidate_city",
    _schema(("id", S), ("name", S), ("nb_inhabitants", I), ("created_date", D)),
    keys=("id", "created_date"),
    partition_by="created_date",
)

CONSOLIDATE_STATION_STATEMENT = TableDef(
    "consolidate_station_statement",
    _schema(
        ("station_id", S), ("bicycle_docks_available", I), ("bicycle_available", I),
        ("last_statement_date", D), ("created_date", D),
    ),
    keys=("station_id", "created_date"),
    required=("station_id",),
    partition_by="created_date",
)

DIM_STATION = TableDef(
    "dim_station",
    _schema(
        ("id", S), ("code", S), ("name", S), ("address", S), ("longitude", F32),
        ("latitude", F32), ("status", S), ("capacitty", I),
    ),
    keys=("id",),
)

DIM_CITY = TableDef(
    "dim_city",
    _schema(("id", S), ("name", S), ("nb_inhabitants", I)),
    keys=("id",),
)

FACT_STATION_STATEMENT = TableDef(
    "fact_station_statement",
    _schema(
        ("station_id", S), ("city_id", S), ("bicycle_docks_available", I),
        ("bicycle_available", I), ("last_statement_date", D), ("created_date", D),
    ),
    keys=("station_id", "city_id", "created_date"),
    required=("station_id", "city_id"),
    partition_by="created_date",
)

WAREHOUSE_TABLES: tuple[TableDef, ...] = (
    CONSOLIDATE_CITY,
    CONSOLIDATE_STATION,
    CONSOLIDATE_STATION_STATEMENT,
    DIM_CITY,
    DIM_STATION,
    FACT_STATION_STATEMENT,
)
TABLES = {t.name: t for t in WAREHOUSE_TABLES}


# Landed feed layouts: one row per record, with the document date and position.
_GEO = T.StructType([T.StructField("lon", T.DoubleType(), True), T.StructField("lat", T.DoubleType(), True)])
L = T.LongType()

PARIS_FEED_SCHEMA = _schema(
    ("snapshot_date", D), ("pos", L), ("stationcode", S), ("name", S), ("is_installed", S), ("capacity", I),
    ("numdocksavailable", I), ("numbikesavailable", I), ("mechanical", I), ("ebike", I), ("is_renting", S),
    ("is_returning", S), ("duedate", S), ("coordonnees_geo", _GEO), ("nom_arrondissement_communes", S),
    ("code_insee_commune", S),
)
NANTES_FEED_SCHEMA = _schema(
    ("snapshot_date", D), ("pos", L), ("number", S), ("name", S), ("address", S), ("position", _GEO),
    ("bike_stands", I), ("available_bike_stands", I), ("available_bikes", I), ("status", S), ("last_update", S),
)
LOCATIONS_FEED_SCHEMA = _schema(
    ("snapshot_date", D), ("pos", L), ("localisation", S), ("commune", S), ("insee", S),
)
COMMUNES_FEED_SCHEMA = _schema(
    ("snapshot_date", D), ("pos", L), ("code", S), ("nom", S), ("population", I),
)
STATION_READINGS_SCHEMA = _schema(
    ("snapshot_date", D), ("pos", L), ("network", S), ("code", S), ("reported_at", S), ("bikes", I), ("docks", I),
)
FEED_SCHEMAS = {
    "paris_feed": PARIS_FEED_SCHEMA,
    "nantes_feed": NANTES_FEED_SCHEMA,
    "station_locations": LOCATIONS_FEED_SCHEMA,
    "communes": COMMUNES_FEED_SCHEMA,
}
