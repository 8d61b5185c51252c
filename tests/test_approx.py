"""Approximate queries stay within their stated error bounds against exact brute force."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from velostar.plans import approx, core


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_stations_within_error(spark, folder):
    root = data_dir(folder)
    est = approx.approx_distinct_stations_per_city_day(spark, root)
    exact = (
        core.consolidated_stations(spark, root)
        .where(F.col("city_code").isNotNull())
        .groupBy("city_code", "created_date")
        .agg(F.count_distinct("id").alias("exact"))
    )
    joined = est.join(exact, ["city_code", "created_date"], "full").collect()
    assert joined, "no rows"
    errors = []
    for r in joined:
        assert r.stations_approx is not None and r.exact is not None, r
        if r.exact <= 100:
            assert r.stations_approx == r.exact, r
        errors.append(abs(r.stations_approx - r.exact) / r.exact)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_bike_quantiles_rank_error(spark, folder):
    root = data_dir(folder)
    q = approx.approx_bike_quantiles_by_city(spark, root)
    values = core.fact_station_statement(spark, root).where(F.col("bicycle_available").isNotNull())
    checks = (
        values.join(q, "city_id")
        .groupBy("city_id", "p50", "p90")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("bicycle_available") <= F.col("p50")).alias("le50"),
            F.count_if(F.col("bicycle_available") >= F.col("p50")).alias("ge50"),
            F.count_if(F.col("bicycle_available") <= F.col("p90")).alias("le90"),
            F.count_if(F.col("bicycle_available") >= F.col("p90")).alias("ge90"),
            F.count_if(F.col("bicycle_available") == F.col("p50")).alias("eq50"),
            F.count_if(F.col("bicycle_available") == F.col("p90")).alias("eq90"),
        )
        .collect()
    )
    cities = values.select("city_id").distinct().count()
    assert len(checks) == cities
    for r in checks:
        assert r.eq50 > 0 and r.eq90 > 0, r
        assert r.le50 >= (0.5 - 0.01) * r.n and r.ge50 >= (1 - 0.5 - 0.01) * r.n, r
        assert r.le90 >= (0.9 - 0.01) * r.n and r.ge90 >= (1 - 0.9 - 0.01) * r.n, r
