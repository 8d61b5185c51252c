"""Plan shape: the newest-day report reads one day and only the fields it needs."""

import contextlib
import io

from conftest import data_dir
from velostar.plans import core, reports


def formatted_plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_docks_by_city_pushes_the_day_and_prunes_columns(spark):
    root = data_dir("sf0.01")
    day = core.newest_station_date(spark, root)
    plan = formatted_plan(reports.docks_by_city(spark, root))
    scans = plan.split("Scan parquet")[1:]
    feed_scans = [s for s in scans if "paris_feed" in s or "nantes_feed" in s or "station_locations" in s]
    assert feed_scans
    for scan in feed_scans:
        pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
        assert f"EqualTo(snapshot_date,{day.isoformat()})" in pushed
    paris_schema = next(
        line for s in feed_scans if "paris_feed" in s for line in s.splitlines() if line.startswith("ReadSchema")
    )
    for unused in ("mechanical", "ebike", "is_renting", "is_returning", "name:", "coordonnees_geo"):
        assert unused not in paris_schema
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
