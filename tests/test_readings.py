"""Forecasts from readings of the day, and readings counted once."""

import datetime as dt

from conftest import data_dir
from velostar.plans import readings
from velostar.schemas import STATION_READINGS_SCHEMA


def write_readings(spark, folder, rows):
    """Readings of network "paris", made up for the test: (day, pos, code, time, bikes)."""
    rows = [(dt.date(2025, 3, day), pos, "paris", code, time, bikes, 5) for day, pos, code, time, bikes in rows]
    spark.createDataFrame(rows, STATION_READINGS_SCHEMA).write.parquet(f"{folder}/station_readings.parquet")
    return str(folder)


def test_forecast_beats_the_last_reading(spark):
    rows = readings.forecast_station_bikes_by_hour(spark, data_dir("sf0.001")).collect()
    assert len({(r.station_id, r.hour) for r in rows}) == len(rows)
    assert all(r.predicted_bikes is not None and r.predicted_bikes >= 0 for r in rows)
    known = [r for r in rows if r.actual_bikes is not None]
    model = sum(abs(r.predicted_bikes - r.actual_bikes) for r in known)
    last = sum(abs(r.last_bikes - r.actual_bikes) for r in known)
    assert known and model < 0.8 * last


def test_one_instant_counts_once_and_hours_are_local(spark, tmp_path):
    root = write_readings(
        spark,
        tmp_path,
        [
            (27, 0, "1", "2025-03-27T10:00:00+01:00", 4),
            (27, 1, "1", "2025-03-27T09:00:00+00:00", 9),  # the same instant, later in the document
            (28, 0, "1", "2025-03-27T10:00:00+01:00", 4),  # delivered again
            (28, 1, "1", "2025-03-28T10:30:00+01:00", 6),
            (28, 2, "1", "2025-03-28T12:00:00+01:00", None),
            (28, 3, None, "2025-03-28T12:00:00+01:00", 1),
        ],
    )
    assert [tuple(r) for r in readings.station_hourly_profile(spark, root).collect()] == [("paris-1", 10, 2, 5.0)]


def test_the_newest_day_does_not_reach_its_own_forecast(spark, tmp_path):
    rows = [(26, 0, "1", "2025-03-26T08:00:00+01:00", 10), (27, 0, "1", "2025-03-27T08:00:00+01:00", 2), (27, 1, "2", "2025-03-27T08:00:00+01:00", 3)]
    out = {r.hour: r for r in readings.forecast_station_bikes_by_hour(spark, write_readings(spark, tmp_path, rows)).collect()}
    assert len(out) == 24 and {r.station_id for r in out.values()} == {"paris-1"}
    assert {r.predicted_bikes for r in out.values()} == {10.0}
    assert out[8].actual_bikes == 2.0 and out[9].actual_bikes is None and out[8].last_bikes == 10


def test_forecast_reads_the_readings_once(spark):
    assert readings.forecast_station_bikes_by_hour(spark, data_dir("sf0.001")).inputFiles() == []
