"""What was known on a day can be told later, whatever corrections came since."""

import random

import pyarrow as pa

from velostar.plans.knowledge import _spans_of_stations, known_spans


def timeline(readings, day):
    latest = {start: bikes for known, start, bikes in readings if known <= day}
    starts = sorted(latest)
    ends = [s - 1 for s in starts[1:]] + [None]
    return sorted(((latest[s], s, end) for s, end in zip(starts, ends)), key=repr)


def test_every_day_tells_its_own_timeline():
    rng = random.Random(1)
    for _ in range(200):
        days = sorted(rng.sample(range(30), rng.randint(0, 12)))
        readings = [(day, day - rng.choice([0, 0, 1, 4, 9]), rng.choice([None, 1, 2])) for day in days]
        rows = known_spans(readings)
        for day in range(32):
            known = [r[:3] for r in rows if r[3] <= day and (r[4] is None or r[4] >= day)]
            assert sorted(known, key=repr) == timeline(readings, day)
        assert all(r[4] is None or r[3] <= r[4] for r in rows)


def test_few_stations_are_python_objects_at_a_time():
    readings = [[{"known": 1, "start": 1, "bikes": 2}]] * 1_050
    batch = pa.RecordBatch.from_pydict({"id": [str(i) for i in range(1_050)], "readings": readings})
    found = list(_spans_of_stations([batch]))
    assert max(map(len, found)) <= 100
    assert [s for b in found for s in b["station_id"].to_pylist()] == batch["id"].to_pylist()
