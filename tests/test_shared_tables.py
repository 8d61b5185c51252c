"""Jobs that share a stored table keep each other's rows."""

from conftest import data_dir
from pyspark.sql import functions as F

from velostar.plans import consolidation, core, star
from velostar.schemas import CONSOLIDATE_STATION, CONSOLIDATE_STATION_STATEMENT, DIM_STATION
from velostar.warehouse import read_table


def test_networks_in_one_warehouse(spark, tmp_path):
    root, warehouse = data_dir("odd"), str(tmp_path / "w")
    jobs = [
        (consolidation.consolidate_paris_stations, consolidation.consolidate_nantes_stations, CONSOLIDATE_STATION),
        (consolidation.consolidate_nantes_statements, consolidation.consolidate_paris_statements, CONSOLIDATE_STATION_STATEMENT),
    ]
    for first, second, table in jobs:
        counts = [job(spark, root, warehouse).count() for job in (first, second, first)]
        assert counts[0] == counts[2] and read_table(spark, warehouse, table).count() == counts[0] + counts[1]


def test_building_the_fact_keeps_older_dimension_rows(spark, tmp_path):
    root, warehouse = data_dir("odd"), str(tmp_path / "w")
    old = core.dim_station(spark, root).limit(1).withColumn("id", F.lit("paris-gone"))
    old.select(*DIM_STATION.columns).write.parquet(f"{warehouse}/{DIM_STATION.name}")
    star.build_fact_station_statement(spark, root, warehouse)
    ids = {r.id for r in read_table(spark, warehouse, DIM_STATION).select("id").collect()}
    assert "paris-gone" in ids and len(ids) > 1
