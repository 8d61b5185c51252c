"""Operators on small hand-built frames, odd rows included (nulls, repeats, ties)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostar.functions.columns import flatten_records, pad_missing_columns, select_rename
from velostar.functions.dates import statement_date, written_date
from velostar.operators.dedup import distinct_rows, first_per_key
from velostar.operators.ids import consecutive_ids, positional_ids
from velostar.operators.intervals import validity_intervals
from velostar.operators.topk import top_k, top_k_per_group
from velostar.operators.upsert import upsert_by_key
from velostar.schemas import CONSOLIDATE_CITY
from velostar.warehouse import create_tables, read_table

D1, D2 = dt.date(2024, 11, 20), dt.date(2024, 11, 21)


def test_first_per_key_keeps_smallest_pos_and_null_group(spark):
    df = spark.createDataFrame(
        [("a", 3, "late"), ("a", 1, "first"), ("a", 1, "first"), (None, 2, "n1"), (None, 0, "n0")],
        "k string, pos long, v string",
    )
    got = {(r.k, r.v) for r in first_per_key(df, ["k"]).collect()}
    assert got == {("a", "first"), (None, "n0")}


def test_distinct_rows_nulls_equal(spark):
    df = spark.createDataFrame([(None, 5), (None, 2), ("x", 1)], "v string, pos long")
    assert sorted((r.v or "", r.pos) for r in distinct_rows(df, "pos").collect()) == [("", 2), ("x", 1)]


def test_upsert_replaces_adds_keeps(spark):
    target = spark.createDataFrame([("1", "old"), ("2", "keep")], "id string, v string")
    batch = spark.createDataFrame([("1", "new", 5), ("1", "newer-but-later", 9), ("3", "add", 1)], "id string, v string, pos long")
    got = {r.id: r.v for r in upsert_by_key(target, batch, ["id"], order="pos").collect()}
    assert got == {"1": "new", "2": "keep", "3": "add"}
    again = {r.id: r.v for r in upsert_by_key(upsert_by_key(target, batch, ["id"], order="pos"), batch, ["id"], order="pos").collect()}
    assert again == got


def test_flatten_select_pad(spark):
    schema = "a string, geo struct<lon:double, lat:double>"
    df = spark.createDataFrame([("x", (1.0, 2.0)), ("y", None)], schema)
    flat = flatten_records(df)
    assert flat.columns == ["a", "geo_lon", "geo_lat"]
    assert [tuple(r) for r in flat.orderBy("a").collect()] == [("x", 1.0, 2.0), ("y", None, None)]
    renamed = select_rename(flat, {"geo_lat": "latitude", "a": "code"})
    assert renamed.columns == ["latitude", "code"]
    padded = pad_missing_columns(renamed, T.StructType([T.StructField("code", T.StringType()), T.StructField("address", T.StringType())]))
    assert padded.columns == ["code", "address"] and padded.where("address IS NULL").count() == 2


def test_dates_utc_and_written(spark):
    # Made-up update times: offsets that move the instant across midnight.
    df = spark.createDataFrame([("2024-11-20T00:30:00+01:00",), ("2024-11-20T23:30:00-02:00",), (None,)], "t string")
    got = [(r.u, r.w) for r in df.select(statement_date("t").alias("u"), written_date("t").alias("w")).collect()]
    assert got == [(dt.date(2024, 11, 19), D1), (dt.date(2024, 11, 21), D1), (None, None)]


def test_ids_positional_and_consecutive(spark):
    df = spark.createDataFrame([("a", 0), ("a", 1), ("b", 2), ("c", 5)], "v string, pos long")
    assert {r.v: r.id for r in positional_ids(df, ["v"]).collect()} == {"a": "0", "b": "2", "c": "5"}
    rows = spark.range(0, 1000).select(F.col("id").alias("pos"), F.lit("d").alias("day"))
    numbered = consecutive_ids(rows, ["pos"], F.lit(41), partition=["day"], bucket_width=64)
    got = sorted((r.pos, r.id) for r in numbered.collect())
    assert got == [(i, 42 + i) for i in range(1000)]


def test_validity_intervals_nulls_equal_and_gaps(spark):
    df = spark.createDataFrame(
        [("s", D1, None), ("s", D1 + dt.timedelta(days=2), None), ("s", D1 + dt.timedelta(days=3), 5), ("s", D1 + dt.timedelta(days=4), None)],
        "k string, d date, v int",
    )
    got = sorted((str(r.valid_from), str(r.valid_to), r.v) for r in validity_intervals(df, "k", "d", ["v"]).collect())
    assert got == [("2024-11-20", "2024-11-22", None), ("2024-11-23", "2024-11-23", 5), ("2024-11-24", "2024-11-24", None)]


def test_top_k_salted_equals_plain(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).cast("string").alias("g"), F.col("id").alias("s"), (F.col("id") % 7).alias("v"))
    order = [F.col("v").desc(), F.col("s").asc()]
    plain = {tuple(r) for r in top_k_per_group(df, ["g"], order, 4).collect()}
    salted = {tuple(r) for r in top_k_per_group(df, ["g"], order, 4, salt_of="s", salt_buckets=8).collect()}
    assert plain == salted and len(plain) == 12
    assert [r.s for r in top_k(df, order, 3).orderBy("rank").collect()] == [6, 13, 20]


def test_create_tables(spark, tmp_path):
    warehouse = str(tmp_path)
    create_tables(spark, warehouse, [CONSOLIDATE_CITY], reset=True)
    assert read_table(spark, warehouse, CONSOLIDATE_CITY).count() == 0
    create_tables(spark, warehouse, [CONSOLIDATE_CITY], reset=False)
    assert read_table(spark, warehouse, CONSOLIDATE_CITY).columns == CONSOLIDATE_CITY.columns


def test_record_hashes_tell_nulls_and_nested_fields_apart(spark):
    from velostar.operators.dedup import record_hash

    places = [None, (None, None), (1.0, None), (None, 1.0), (0.0, 1.0), (-0.0, 1.0)]
    rows = [(a, b, p) for a, b in ((1, None), (None, 1), (None, None)) for p in places]
    records = spark.createDataFrame(rows, "a int, b int, place struct<lon: double, lat: double>")
    assert records.select(*record_hash(records, records.columns)).distinct().count() == records.distinct().count() == 15
