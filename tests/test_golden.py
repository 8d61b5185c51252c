"""Hand-derived results of the two-day golden feed, in snapshot and history mode."""

import pytest

from golden import D1, D2, write_golden
from velostar.plans import analytics, core, reports, snapshot


@pytest.fixture(scope="module")
def day1(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden1")), days=(D1,))


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden2")))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_snapshot_ids_day1(spark, day1):
    paris = as_dict(snapshot.paris_positional_station_ids(spark, day1), "name", "id")
    assert paris == {"Alpha": "0", "Bravo": "2", "Charlie": "3", "Delta": "4"}
    nantes = as_dict(snapshot.nantes_continued_station_ids(spark, day1), "name", "id")
    assert nantes == {"Echo": "5", "Foxtrot": "6", "Golf": "7", "Hotel": "8"}
    cities = as_dict(snapshot.nantes_continued_station_ids(spark, day1), "name", "city_code")
    assert cities == {"Echo": "44109", "Foxtrot": "44143", "Golf": None, "Hotel": "44109"}


def test_snapshot_statements_day1(spark, day1):
    rows = {r.station_id: r for r in snapshot.snapshot_statements(spark, day1).collect()}
    assert sorted(rows) == ["0", "2", "3", "4", "5", "6", "7", "8"]
    assert rows["3"].bicycle_available is None
    assert str(rows["6"].last_statement_date) == "2024-11-19"
    assert rows["4"].last_statement_date is None


@pytest.mark.parametrize("mode", ["snapshot", "history"])
def test_docks_by_city_day1(spark, day1, mode):
    query = snapshot.snapshot_docks_by_city if mode == "snapshot" else reports.docks_by_city
    got = sorted((r.name, r.sum_bicycle_docks_available) for r in query(spark, day1).collect())
    assert got == [("Nantes", 12), ("Paris", 40), ("Vincennes", 8)]


def test_average_bikes_day1(spark, day1):
    got = as_dict(reports.average_bikes_per_station(spark, day1), "name", "avg_dock_available")
    assert got == {"Alpha": 5.0, "Bravo": 11.0, "Charlie": None, "Echo": 6.0, "Foxtrot": 6.0, "Hotel": 5.0}


def test_history_two_days(spark, two_days):
    got = sorted((r.name, r.sum_bicycle_docks_available) for r in reports.docks_by_city(spark, two_days).collect())
    assert got == [("Nantes", 5), ("Paris", 46)]
    avg = as_dict(reports.average_bikes_per_station(spark, two_days), "name", "avg_dock_available")
    assert avg == {"Alpha": 7.0, "Bravo": 6.0, "Charlie": None, "Echo": 8.0, "Foxtrot": 6.0, "Hotel": 5.0}
    assert core.dim_station(spark, two_days).count() == 8
    assert core.fact_station_statement(spark, two_days).count() == 9


def test_snapshot_two_days(spark, two_days):
    ids = as_dict(snapshot.paris_positional_station_ids(spark, two_days, D2), "name", "id")
    assert ids == {"Bravo": "0", "Alpha": "1"}
    assert as_dict(snapshot.nantes_continued_station_ids(spark, two_days, D2), "name", "id") == {"Echo": "2"}
    got = sorted((r.name, r.sum_bicycle_docks_available) for r in snapshot.snapshot_docks_by_city(spark, two_days).collect())
    assert got == [("Nantes", 5), ("Paris", 46)]
    dims = snapshot.snapshot_dims_after_daily_runs(spark, two_days)
    stations = {r.id: r.name for r in dims.where("table_name = 'dim_station'").collect()}
    assert len(stations) == 9
    assert stations["0"] == "Bravo" and stations["1"] == "Alpha" and stations["2"] == "Echo" and stations["5"] == "Echo"
    assert dims.where("table_name = 'dim_city'").count() == 6


def test_occupancy_and_lifecycle_two_days(spark, two_days):
    life = {r.station_id: (r.days_seen, str(r.first_seen), str(r.last_seen)) for r in analytics.station_lifecycle(spark, two_days).collect()}
    assert life["paris-16107"] == (2, "2024-11-20", "2024-11-21")
    assert life["nantes-4"] == (1, "2024-11-20", "2024-11-20")
