"""Day rules on a made-up feed: an address list with no address, an error payload, a broken register day."""

from pyspark.sql import functions as F

from golden import COMMUNES_SCHEMA, D1, D2, LOCATIONS_SCHEMA, PARIS_SCHEMA, write_golden
from velostar.plans import audits, consolidation, core


def _replace(spark, root, name, schema, rows):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_day_rules(spark, tmp_path):
    root = write_golden(spark, str(tmp_path))
    golden_paris = spark.read.parquet(f"{root}/paris_feed.parquet").collect()
    golden_communes = spark.read.parquet(f"{root}/communes.parquet").collect()
    # Made-up damage: day 2's address list has no address at all, day 2's paris document
    # is an error payload, and day 1's register holds a record without a code.
    _replace(spark, root, "station_locations", LOCATIONS_SCHEMA,
             [(D1, 0, "1 rue A", "Nantes", "44109"), (D1, 1, None, "Nantes", "44109"),
              (D2, 0, None, "Nantes", "44109"), (D2, 1, None, "Rezé", "44143")])
    _replace(spark, root, "paris_feed", PARIS_SCHEMA,
             [tuple(r) for r in golden_paris if r.snapshot_date == D1] + [(D2, 0) + (None,) * 14])
    _replace(spark, root, "communes", COMMUNES_SCHEMA,
             [tuple(r) for r in golden_communes] + [(D1, 99, None, "Nowhere", 1)])

    verdict = {(r.feed, str(r.snapshot_date)): (r.records, r.null_keys, r.rejected) for r in audits.validate_feed_days(spark, root).collect()}
    assert verdict[("locations", str(D1))] == (2, 1, False)
    assert verdict[("locations", str(D2))] == (2, 2, True)
    assert verdict[("paris", str(D2))] == (1, 1, True)
    assert verdict[("communes", str(D1))][2] is True

    missing = {(r.feed, str(r.snapshot_date), r.pos) for r in audits.check_required_fields(spark, root).collect()}
    assert ("locations", str(D2), 0) in missing and ("locations", str(D2), 1) in missing
    assert not any(f == "locations" and d == str(D1) for f, d, _ in missing)
    assert ("paris", str(D2), 0) in missing and ("communes", str(D1), 99) in missing

    nantes = consolidation.consolidate_nantes_stations(spark, root).where(F.col("created_date") == F.lit(D2)).collect()
    assert nantes and all(r.city_code is None for r in nantes)
    assert core.consolidated_stations(spark, root).where((F.col("created_date") == F.lit(D2)) & F.col("id").startswith("paris-")).count() == 0
    # Day 1's register is rejected, so only day 2's counts: day 1 readings find no known commune.
    assert core.fact_station_statement(spark, root).where(F.col("created_date") == F.lit(D1)).count() == 0
