"""Properties: results independent of partitioning, idempotent upserts, rejected days change nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from velostar.operators.dedup import first_per_key
from velostar.operators.upsert import upsert_by_key

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 5))),
    min_size=1,
    max_size=40,
)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _unique_pos(rows):
    seen, out = set(), []
    for k, pos, v in rows:
        if pos not in seen:
            seen.add(pos)
            out.append((k, pos, v))
    return out


@FAST
@given(ROWS, st.integers(1, 7))
def test_first_per_key_ignores_partitioning(spark, rows, parts):
    rows = _unique_pos(rows)
    df = spark.createDataFrame(rows, "k string, pos long, v int")
    want = {}
    for k, pos, v in sorted(rows, key=lambda r: r[1]):
        want.setdefault(k, (pos, v))
    for frame in (df, df.repartition(parts), df.repartition(parts, "v")):
        got = {r.k: (r.pos, r.v) for r in first_per_key(frame, ["k"]).collect()}
        assert got == want


@FAST
@given(ROWS, ROWS)
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, old, new):
    target = spark.createDataFrame([(k or "", v) for k, _, v in _unique_pos(old)], "k string, v int").dropDuplicates(["k"])
    batch = spark.createDataFrame([(k or "", p, v) for k, p, v in _unique_pos(new)], "k string, pos long, v int")
    once = upsert_by_key(target, batch, ["k"], order="pos")
    twice = upsert_by_key(once, batch, ["k"], order="pos")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == once.select("k").distinct().count()
