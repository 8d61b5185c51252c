"""Spatial jobs against brute force: every pair compared, components by union-find."""

import datetime as dt
import math

import pytest

from conftest import assert_same_rows, data_dir, duck_views
from velostar.functions.geo import EARTH_RADIUS_M
from velostar.operators.graph import connected_components
from velostar.operators.spatial import with_xyz
from velostar.plans import core, spatial


def haversine(a, b):
    (la1, lo1), (la2, lo2) = a, b
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


def brute_clusters(points, radius):
    parent = {k: k for k in points}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    keys = sorted(points)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if haversine(points[a], points[b]) <= radius:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for k in keys:
        groups.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in groups.values() for k in g}


@pytest.mark.parametrize("folder,radius", [("sf0.001", 100.0), ("odd", 100.0), ("sf0.001", 400.0)])
def test_proximity_clusters_match_brute_force(spark, folder, radius):
    root = data_dir(folder)
    dims = core.dim_station(spark, root).where("latitude IS NOT NULL AND longitude IS NOT NULL").collect()
    points = {r.id: (float(r.latitude), float(r.longitude)) for r in dims}
    want = brute_clusters(points, radius)
    got = {r.station_id: (r.cluster_id, r.cluster_size) for r in spatial.station_proximity_clusters(spark, root, radius).collect()}
    assert got == want


def test_components_of_a_chain_and_a_crowded_point(spark):
    # Made-up graph: a 40-node chain, and 30 nodes all linked to one hub.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(40)]
    hub = [("h000", f"h{i:03d}") for i in range(1, 31)]
    edges = spark.createDataFrame(chain + hub, "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[f"c{i:03d}"] == "c000" for i in range(41))
    assert all(got[f"h{i:03d}"] == "h000" for i in range(31))


def test_a_crowded_block_needs_few_links(spark, monkeypatch):
    # Made up: thousands of positions within a few metres, one more 60 m east of them, one far away.
    rows = [(f"s{i:04}", 48.85 + i % 70 * 1e-6, 2.35 + i // 70 * 1e-6) for i in range(4900)]
    rows += [("t", 48.85, 2.35082), ("u", 48.95, 2.35)]
    stations = spark.createDataFrame(rows, "id string, latitude double, longitude double")
    monkeypatch.setattr(core, "dim_station", lambda *_: stations)
    links = []
    monkeypatch.setattr(spatial, "connected_components", lambda edges: links.append(edges.count()) or connected_components(edges))
    sizes = {r.station_id: r.cluster_size for r in spatial.station_proximity_clusters(spark, "").collect()}
    assert sizes["s0000"] == sizes["t"] == 4901
    assert sizes["u"] == 1
    assert links[0] < 2 * len(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_alternative_matches_brute_force(spark, folder):
    root = data_dir(folder)
    assert_same_rows(spatial.nearest_alternative_station(spark, root), duck_views(root), spatial.NEAREST_ALTERNATIVE_STATION_SQL)


def test_the_search_starts_smaller_where_stations_are_dense(spark):
    # Made up: as many stations on one square kilometre as on a hundred.
    def radius(step):
        rows = [(dt.date(2024, 1, 1), f"s{i}", 48.8 + i % 60 * step, 2.3 + i // 60 * step) for i in range(3600)]
        stations = spark.createDataFrame(rows, "created_date date, cand string, lat double, lon double")
        return spatial.NEAREST_RADII_M[spatial._first_radius(with_xyz(stations, "lat", "lon"))]

    assert radius(0.00015) * 4 <= radius(0.0015) < 1000
