"""Raw daily documents and date-restricted scans."""

import datetime as dt
import json
import os

from conftest import data_dir
from velostar.schemas import COMMUNES_FEED_SCHEMA, PARIS_FEED_SCHEMA
from velostar.sources.feeds import scan_communes_feed, scan_paris_feed
from velostar.sources.landing import land_feed_snapshots, read_json_documents

RECORD = type(PARIS_FEED_SCHEMA)([f for f in PARIS_FEED_SCHEMA.fields if f.name not in ("snapshot_date", "pos")])


def _write(root, day, name, text):
    folder = os.path.join(root, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_json_documents_keeps_order_and_marks_bad_payloads(spark, tmp_path):
    root = str(tmp_path)
    # Made-up documents: one good day, an error payload and an HTML error page.
    good = [
        {"stationcode": "16107", "name": "Alpha", "coordonnees_geo": {"lon": 2.25, "lat": 48.86}, "capacity": 35},
        {"stationcode": "9020", "name": "Bravo", "coordonnees_geo": None, "capacity": 21},
        {"stationcode": "16107", "name": "Alpha", "coordonnees_geo": {"lon": 2.25, "lat": 48.86}, "capacity": 35},
    ]
    _write(root, "2024-11-20", "paris.json", json.dumps(good))
    _write(root, "2024-11-21", "paris.json", json.dumps({"error": "quota"}))
    _write(root, "2024-11-22", "paris.json", "<html><body>502 Bad Gateway</body></html>")
    rows = read_json_documents(spark, root, "paris.json", RECORD).orderBy("snapshot_date", "pos").collect()
    assert [(str(r.snapshot_date), r.pos, r.stationcode) for r in rows] == [
        ("2024-11-20", 0, "16107"),
        ("2024-11-20", 1, "9020"),
        ("2024-11-20", 2, "16107"),
        ("2024-11-21", 0, None),
        ("2024-11-22", 0, None),
    ]
    # An error payload or page is one record without any field, as landed error documents are.
    assert all(v is None for r in rows[3:] for k, v in r.asDict().items() if k not in ("snapshot_date", "pos"))
    assert rows[0].coordonnees_geo.lon == 2.25 and rows[1].coordonnees_geo is None


def test_scans_restrict_dates_and_flatten(spark):
    root = data_dir("odd")
    day = dt.date(2025, 3, 20)
    paris = scan_paris_feed(spark, root, [day])
    assert "coordonnees_geo_lon" in paris.columns and "coordonnees_geo" not in paris.columns
    assert {r.snapshot_date for r in paris.select("snapshot_date").distinct().collect()} == {day}
    communes = scan_communes_feed(spark, root, ["2025-03-03"])
    assert communes.columns == ["snapshot_date", "pos", "code", "nom", "population"]
    assert communes.count() == spark.read.parquet(f"{root}/communes.parquet").where("snapshot_date = DATE'2025-03-03'").count()
    assert COMMUNES_FEED_SCHEMA.fieldNames() == communes.columns


def test_landed_files_are_compressed(spark, tmp_path):
    root = data_dir("sf0.001")
    land_feed_snapshots(spark, root, str(tmp_path), feeds=["nantes"])
    files = [p for p in tmp_path.rglob("part-*") if p.is_file()]
    assert files and all(p.name.endswith(".json.gz") for p in files)


def test_a_new_table_is_written_without_staging(spark):
    from pathlib import Path

    from velostar.plans.consolidation import consolidate_nantes_statements
    from velostar.warehouse import shared_dir

    folder = Path(shared_dir(spark).removeprefix("file:"))
    before = set(folder.glob("velostar-staging-*"))
    assert consolidate_nantes_statements(spark, data_dir("sf0.001")).count() > 0
    assert set(folder.glob("velostar-staging-*")) == before
