import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

FEED_TABLES = ("paris_feed", "nantes_feed", "station_locations", "communes", "station_readings")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("velostar-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_views(root: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        if not os.path.exists(f"{root}/{t}.parquet"):
            continue
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return repr(tuple(round(x, 3) if isinstance(x, float) else x for x in row))


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_sort_key)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def assert_same_rows(df, con, sql):
    got = rows_of(df.collect())
    want = rows_of(con.sql(sql).fetchall())
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
