"""A two-day golden feed, small enough to check by hand.

All stations, names, addresses and counts are made up for the tests.  Day 1
holds a repeated record, a null bike count, an unknown commune, an address
that differs only by letter case, a null address, and an update time whose
offset puts it on the previous UTC day.
"""

import datetime as dt

from pyspark.sql import types as T

D1, D2 = dt.date(2024, 11, 20), dt.date(2024, 11, 21)

GEO = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
PARIS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("stationcode", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("is_installed", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("numdocksavailable", T.IntegerType()),
        T.StructField("numbikesavailable", T.IntegerType()),
        T.StructField("mechanical", T.IntegerType()),
        T.StructField("ebike", T.IntegerType()),
        T.StructField("is_renting", T.StringType()),
        T.StructField("is_returning", T.StringType()),
        T.StructField("duedate", T.StringType()),
        T.StructField("coordonnees_geo", GEO),
        T.StructField("nom_arrondissement_communes", T.StringType()),
        T.StructField("code_insee_commune", T.StringType()),
    ]
)
NANTES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("number", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("position", GEO),
        T.StructField("bike_stands", T.IntegerType()),
        T.StructField("available_bike_stands", T.IntegerType()),
        T.StructField("available_bikes", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("last_update", T.StringType()),
    ]
)
LOCATIONS_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("localisation", T.StringType()),
        T.StructField("commune", T.StringType()),
        T.StructField("insee", T.StringType()),
    ]
)
COMMUNES_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("pos", T.LongType()),
        T.StructField("code", T.StringType()),
        T.StructField("nom", T.StringType()),
        T.StructField("population", T.IntegerType()),
    ]
)

COMMUNES = [
    ("75056", "Paris", 2100000),
    ("94080", "Vincennes", 48000),
    ("44109", "Nantes", 320000),
    ("44143", "Rezé", 43000),
    ("31555", "Toulouse", 500000),
    ("01001", "Hameau", None),
    ("75056", "Paris", 2100000),
]
LOCATIONS = [
    ("1 rue A", "Nantes", "44109"),
    ("1 rue A", "Nantes", "44109"),
    ("2 rue B", "Rezé", "44143"),
    ("3 rue C", "Nantes", "44109"),
    (None, "Nantes", "44109"),
]


def _paris(code, name, commune, insee, lon, lat, installed, cap, docks, bikes, due):
    geo = None if lon is None else (lon, lat)
    return (code, name, installed, cap, docks, bikes, None, None, "OUI", "OUI", due, geo, commune, insee)


PARIS_D1 = [
    _paris("16107", "Alpha", "Paris", "75056", 2.25, 48.865983, "OUI", 35, 30, 5, "2024-11-20T09:00:00+00:00"),
    _paris("16107", "Alpha", "Paris", "75056", 2.25, 48.865983, "OUI", 35, 30, 5, "2024-11-20T09:00:00+00:00"),
    _paris("9020", "Bravo", "Paris", "75056", 2.375, 48.875, "OUI", 21, 10, 11, "2024-11-20T09:01:00+00:00"),
    _paris("43001", "Charlie", "Vincennes", "94080", 2.5, 48.75, "OUI", 20, 8, None, "2024-11-20T09:02:00+00:00"),
    _paris("99999", "Delta", "Ailleurs", "00000", None, None, "NON", 0, 0, 0, None),
]
PARIS_D2 = [
    _paris("9020", "Bravo", "Paris", "75056", 2.375, 48.875, "OUI", 21, 20, 1, "2024-11-21T09:00:00+00:00"),
    _paris("16107", "Alpha", "Paris", "75056", 2.25, 48.865983, "OUI", 35, 26, 9, "2024-11-21T09:00:00+00:00"),
]
NANTES_D1 = [
    ("1", "Echo", "1 rue A", (-1.5, 47.25), 15, 9, 6, "OPEN", "2024-11-20T10:00:00+01:00"),
    ("2", "Foxtrot", "2 rue B", (-1.5, 47.125), 10, 4, 6, "OPEN", "2024-11-20T00:30:00+01:00"),
    ("3", "Golf", "3 Rue C", (-1.625, 47.25), 12, 7, 5, "OPEN", "2024-11-20T10:02:00+01:00"),
    ("4", "Hotel", None, (-1.75, 47.25), 8, 3, 5, "OPEN", "2024-11-20T10:03:00+01:00"),
]
NANTES_D2 = [("1", "Echo", "1 rue A", (-1.5, 47.25), 15, 5, 10, "OPEN", "2024-11-21T10:00:00+01:00")]


def _dated(day, rows):
    return [(day, i) + tuple(r) for i, r in enumerate(rows)]


def write_golden(spark, root, days=(D1, D2)):
    """Write the golden feed tables for ``days`` under ``root`` in the landed-table layout."""
    paris, nantes, locations, communes = [], [], [], []
    for day in days:
        paris += _dated(day, PARIS_D1 if day == D1 else PARIS_D2)
        nantes += _dated(day, NANTES_D1 if day == D1 else NANTES_D2)
        locations += _dated(day, LOCATIONS)
        communes += _dated(day, COMMUNES)
    for name, rows, schema in (
        ("paris_feed", paris, PARIS_SCHEMA),
        ("nantes_feed", nantes, NANTES_SCHEMA),
        ("station_locations", locations, LOCATIONS_SCHEMA),
        ("communes", communes, COMMUNES_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
