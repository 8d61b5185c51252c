"""Statement dates are UTC calendar dates whatever the session time zone."""

import pytest

from conftest import data_dir
from velostar.plans import audits, consolidation


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_results_do_not_depend_on_session_time_zone(spark, zone):
    root = data_dir("sf0.001")
    before_dates = sorted(map(tuple, consolidation.consolidate_nantes_statements(spark, root).collect()), key=repr)
    before_lags = sorted((r.station_id, r.created_date, r.lag_days) for r in audits.stale_readings(spark, root).collect())
    original = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after_dates = sorted(map(tuple, consolidation.consolidate_nantes_statements(spark, root).collect()), key=repr)
        after_lags = sorted((r.station_id, r.created_date, r.lag_days) for r in audits.stale_readings(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert after_dates == before_dates
    assert after_lags == before_lags
