"""Trips between stations: amounts are kept, nothing possible is left undone, near stations come first."""

import random
from collections import Counter

from conftest import data_dir
from velostar.plans.rebalancing import match_stations, plan_rebalancing_trips

SCHEMA = "station_id string, lat double, lon double, gives boolean, amount long"


def test_bikes_go_to_the_station_next_door(spark):
    # Made up: two pairs of neighbours some kilometres apart, and a giver far from everything.
    rows = [
        ("a", 48.8501, 2.3501, True, 5), ("b", 48.8502, 2.3502, False, 5),
        ("c", 48.8801, 2.3801, True, 7), ("d", 48.8802, 2.3802, False, 4),
        ("far", 10.0, 10.0, True, 9),
    ]
    trips = match_stations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(t)[:3] for t in trips) == [("a", "b", 5), ("c", "d", 4)]
    assert all(t.distance_m < 50 for t in trips)


def test_amounts_hold_and_one_zone_is_used_up(spark):
    rng = random.Random(3)
    rows = [(f"s{i:03}", 48.85 + rng.random() / 1e4, 2.35 + rng.random() / 1e4, rng.random() < 0.4, rng.randint(1, 9)) for i in range(200)]
    trips = match_stations(spark.createDataFrame(rows, SCHEMA), (1e7,)).collect()
    given, taken = Counter(), Counter()
    for t in trips:
        given[t.from_station] += t.bikes
        taken[t.to_station] += t.bikes
    amounts = {r[0]: r[4] for r in rows}
    spare, short = (sum(r[4] for r in rows if r[3] is gives) for gives in (True, False))
    # The whole neighbourhood may lie in more than one cube only if it touches a border, which this one does not.
    assert sum(given.values()) == sum(taken.values()) == min(spare, short)
    assert all(n <= amounts[s] for c in (given, taken) for s, n in c.items())
    assert {r[0] for r in rows if r[3]} >= set(given) and {r[0] for r in rows if not r[3]} >= set(taken)


def test_trips_over_the_tables(spark):
    trips = plan_rebalancing_trips(spark, data_dir("sf0.001"), truck_bikes=3).collect()
    assert all(t.bikes > 0 and t.from_station != t.to_station and t.loads == -(-t.bikes // 3) for t in trips)
