"""History loads, reloads, resumable loads, landing and the daily snapshot run."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from velostar.networks import FEEDS
from velostar.schemas import  FACT_STATION_STATEMENT
from velostar.sources.feeds import read_feed
from velostar.sources.landing import land_feed, land_feed_snapshots, read_landed

FIRST, LAST = dt.date(2025, 3, 18), dt.date(2025, 3, 22)


def fresh(tmp_path_factory, name):
    return str(tmp_path_factory.mktemp(name))


def without_commune(spark, root, out, code, day):
    """The feeds of ``root`` with one commune missing from one day's register."""
    for f in FEEDS:
        rows = read_feed(spark, root, f)
        if f.feed == "communes":
            rows = rows.where(~((F.col("code") == code) & (F.col("snapshot_date") == day)))
        rows.write.parquet(f"{out}/{f.table}.parquet")
    return out


def test_landing_round_trip_and_replacing_one_date(spark, tmp_path_factory):
    root = data_dir("odd")
    landing = fresh(tmp_path_factory, "landing")
    counts = land_feed_snapshots(spark, root, landing)
    total = {r.feed: 0 for r in counts.collect()}
    for r in counts.collect():
        total[r.feed] += r.records
    for f in FEEDS:
        original = read_feed(spark, root, f)
        landed = read_landed(spark, landing, f)
        assert total[f.feed] == original.count()
        assert original.exceptAll(landed).isEmpty() and landed.exceptAll(original).isEmpty()
    # Landing an empty document for one date replaces that date only.
    paris = FEEDS[0]
    day = dt.date(2025, 3, 5)
    before = read_landed(spark, landing, paris).where(F.col("snapshot_date") != day).count()
    land_feed(spark, read_feed(spark, root, paris).limit(0), landing, paris, [day])
    after = read_landed(spark, landing, paris)
    assert after.where(F.col("snapshot_date") == day).count() == 0
    assert after.count() == before
