"""Stored summaries of occupancy: quantiles within their error, replaced days, unlisted stations."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from velostar.plans import occupancy, readings
from velostar.schemas import STATION_READINGS_SCHEMA


def check_quantiles(row, values):
    assert row.readings == len(values)
    for name, q in occupancy.QUANTILES.items():
        v = row[name]
        assert v in values
        assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
        assert sum(x >= v for x in values) >= (1 - q - 0.01) * len(values)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_quantiles_of_every_period(spark, tmp_path, folder):
    root, warehouse = data_dir(folder), str(tmp_path)
    found = occupancy.keep_occupancy_summaries(spark, root, warehouse).collect()
    rows = readings.dock_readings(spark, root).join(readings.station_cities(spark, root), "station_id", "left")
    day = readings.local_day(F.col("at"), readings.LOCAL_ZONE).alias("day")
    values, span = defaultdict(list), defaultdict(list)
    for r in rows.select("city_id", day, "bikes", "docks").where("bikes + docks > 0").collect():
        share, monday = r.bikes / (r.bikes + r.docks), r.day - dt.timedelta(r.day.weekday())
        for key in (("day", r.day), ("week", monday), ("all", None)):
            values[r.city_id, *key].append(share)
        if dt.date(2025, 3, 28) <= r.day <= dt.date(2025, 3, 30):
            span[r.city_id].append(share)
    assert len(found) == len(values) > 0
    for r in found:
        check_quantiles(r, values[r.city_id, r.period, r.first_day])
    between = occupancy.occupancy_between(spark, warehouse, dt.date(2025, 3, 28), dt.date(2025, 3, 30)).collect()
    assert len(between) == len(span) > 0
    for r in between:
        check_quantiles(r, span[r.city_id])


def test_a_day_is_replaced_and_unlisted_stations_are_told(spark, tmp_path):
    """Readings made up for the test: two stations that no feed lists."""
    first, second = dt.date(2025, 3, 27), dt.date(2025, 3, 28)

    def feeds(name, rows):
        folder = tmp_path / name
        spark.createDataFrame(rows, STATION_READINGS_SCHEMA).write.parquet(f"{folder}/station_readings.parquet")
        for table in ("paris_feed", "nantes_feed", "station_locations"):
            (folder / f"{table}.parquet").symlink_to(f"{data_dir('sf0.001')}/{table}.parquet")
        return str(folder)

    def reading(day, code, bikes):
        return (day, 0 if code == "x" else 1, "paris", code, f"{day}T10:00:00+01:00", bikes, 10 - bikes)

    warehouse = str(tmp_path / "warehouse")
    before = feeds("before", [reading(first, "x", 1), reading(first, "y", 1), reading(second, "x", 2)])
    with pytest.warns(UserWarning, match="3 readings"):
        assert occupancy.summarise_days(spark, before, warehouse) == 3
    after = feeds("after", [reading(first, "x", 5)])
    with pytest.warns(UserWarning, match="1 readings"):
        occupancy.summarise_days(spark, after, warehouse, [first])

    def medians(a, b):
        return [(r.readings, r.p50) for r in occupancy.occupancy_between(spark, warehouse, a, b).collect()]

    assert medians(first, first) == [(1, 0.5)] and medians(second, second) == [(1, 0.2)]
    assert occupancy.summarise_days(spark, after, warehouse, [second]) == 0
    assert medians(second, second) == [] and medians(first, second) == [(1, 0.5)]
