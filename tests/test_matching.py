"""Misspelled addresses and renumbered stations equal plain searches over all pairs."""

import datetime as dt
import math
import random

from conftest import assert_same_rows, data_dir, duck_views
from golden import write_golden
from velostar.plans import core, matching, readings


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_similar_addresses_equal_all_pairs(spark):
    rng, day = random.Random(3), dt.date(2025, 3, 3)
    texts = ["".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(150)]
    known = [(day, t, i) for i, t in enumerate(texts[:75])] + [(day + dt.timedelta(1), "abc", 0)]
    got = matching.similar_addresses(
        spark.createDataFrame([(day, t) for t in texts[60:]], "day date, text string"), spark.createDataFrame(known, "day date, text string, pos long")
    ).collect()
    want = {}
    for text in texts[60:]:
        distance, pos = min((edits(text, t), i) for i, t in enumerate(texts[:75]))
        if distance <= 2:
            want[text] = (pos, distance)
    assert {r.text: (r.pos, r.distance) for r in got} == want and len(got) == len(want)


def test_against_reference_sql(spark):
    root = data_dir("odd")
    assert_same_rows(matching.suggest_station_communes(spark, root), duck_views(root), matching.SUGGEST_STATION_COMMUNES_SQL)
    assert_same_rows(readings.reading_occupancy(spark, root), duck_views(root), readings.READING_OCCUPANCY_SQL)


def metres(a, b):
    (p1, l1), (p2, l2) = (tuple(map(math.radians, x)) for x in (a, b))
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def test_renumbered_stations_equal_plain_matching(spark, monkeypatch):
    """Made up: stations on a few streets, many of which end while others begin."""
    rng = random.Random(4)
    stations = {}
    for i in range(120):
        first = rng.randint(1, 20)
        place = (48.85 + rng.randint(0, 12) * 0.0004, 2.35 + rng.randint(0, 3) * 0.0005) if i % 20 else None
        stations[f"paris-{i}"] = (first, rng.randint(first, 28), place)
    rows = [
        ("paris", i, dt.date(2025, 3, day), *(place or (None, 2.0)))
        for i, (first, last, place) in stations.items()
        for day in {first, last}
    ]
    days = spark.createDataFrame(rows, "network string, id string, created_date date, exact_latitude double, exact_longitude double")
    monkeypatch.setattr(core, "station_days", lambda *_, **__: days)
    pairs = sorted(
        (metres(p, q), old, new)
        for old, (_, last, p) in stations.items()
        for new, (first, _, q) in stations.items()
        if first > last and p and q and metres(p, q) <= 100
    )
    want, used_old, used_new = {}, set(), set()
    for distance, old, new in pairs:
        if old not in used_old and new not in used_new:
            want[old] = (new, stations[old][1], stations[new][0])
            used_old.add(old)
            used_new.add(new)
    got = matching.match_renumbered_stations(spark, "").collect()
    assert len(got) == len(want) > 10
    # Distances that differ in the last bit may swap equal pairs, so the matched distances are compared.
    assert sorted(round(r.distance_m, 6) for r in got) == sorted(round(metres(stations[o][2], stations[n][2]), 6) for o, (n, _, _) in want.items())
    assert len({r.old_id for r in got}) == len({r.new_id for r in got}) == len(got)
    assert all(r.first_seen > r.last_seen for r in got)


def test_no_match(spark, tmp_path):
    assert matching.match_renumbered_stations(spark, write_golden(spark, str(tmp_path)), limit_m=1).count() == 0


def test_address_lists_stay_off_the_driver(spark, tmp_path):
    """Files of lists that repeat every day are small whatever their number of rows, so their size must not decide."""
    addresses = spark.createDataFrame([(1, "1 rue a", 0)], "day int, text string, pos long")
    for name in ("addresses", "known"):
        addresses.write.parquet(f"{tmp_path}/{name}")
    near = matching.similar_addresses(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("addresses", "known")))
    assert "BroadcastHashJoin" not in near._jdf.queryExecution().executedPlan().toString()
