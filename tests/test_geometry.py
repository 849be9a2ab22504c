"""Planar geometry: areas, validity, point placement, overlay and union, checked
against hand-worked shapes and against JTS on the sf0.01 layers."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from areaweave.functions import geometry as G
from areaweave.functions.projection import lonlat_to_utm, utm_to_lonlat
from areaweave.operators import validity as V
from areaweave.operators.overlay import overlay_areas
from areaweave.operators.spatial_join import (CELL_ROW_BYTES, MAX_CELLS_ACROSS, join_points_to_polygons, plan_grid,
                                              with_bbox)
from areaweave.operators.union import union_moments
from areaweave.plans import jobs
from areaweave.plans.features import establishment_zone_matches
from areaweave.plans.interpolation import zone_unit_fragments
from areaweave.plans.pipeline import FeaturePipeline
from tests.jts import Jts

GEOM = "array<array<array<struct<x:double,y:double>>>>"


def ring(*pts):
    return [(float(x), float(y)) for x, y in pts]


def square(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))


SHAPES = [
    (1, [[square(0, 0, 10, 10)]], None, 100.0),
    (2, [[square(0, 0, 10, 10), square(2, 2, 4, 4)[::-1]]], None, 96.0),
    (3, [[ring((0, 0), (10, 10), (10, 0), (0, 10), (0, 0))]], "invalid", None),
    (4, [], "empty", 0.0),
    (5, None, "null", None),
    (6, [[square(0, 0, 10, 10), square(20, 20, 30, 30)]], "invalid", None),
    (7, [[square(0, 0, 10, 10)], [square(10, 10, 20, 20)]], None, 200.0),
    (8, [[square(0, 0, 10, 10)], [square(5, 5, 15, 15)]], "invalid", None),
    (9, [[ring((0, 0), (10, 0), (10, 10), (0, 10))]], "invalid", None),
    (10, [[ring((0, 0), (10, 0), (0, 10), (0, 0))[::-1]]], None, 50.0),
    (11, [[square(0, 0, 10, 10), square(0, 0, 5, 5)[::-1]]], "invalid", None),
    (13, [[square(0, 0, 10, 10), ring((0, 4), (2, 5), (2, 3), (0, 4))]], None, 98.0),
    (12, [[square(0, 0, 10, 10), square(2, 2, 4, 4), square(3, 3, 5, 5)]], "invalid", None),
]


def test_area_and_validity_cases(spark):
    df = spark.createDataFrame([(i, g) for i, g, _, _ in SHAPES], f"id long, geometry {GEOM}")
    out = {r.id: (r.problem, r.area) for r in
           df.select("id", V.geometry_problem("geometry").alias("problem"),
                     G.polygon_area("geometry").alias("area")).collect()}
    for i, _, problem, area in SHAPES:
        assert out[i][0] == problem, (i, out[i])
        if area is not None:
            assert math.isclose(out[i][1], area, abs_tol=1e-9), (i, out[i])


def test_point_in_polygon_boundaries(spark):
    polys = spark.createDataFrame([(1, [[square(0, 0, 10, 10), square(4, 4, 6, 6)[::-1]]]),
                                   (2, [[square(10, 0, 20, 10)]])], f"pid long, geometry {GEOM}")
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 10.0, 5.0), (3, 5.0, 5.0), (4, 4.0, 5.0), (5, 30.0, 5.0),
                                 (6, None, None), (7, 0.0, 0.0)], "id long, x double, y double")
    got = sorted((r.id, r.pid) for r in join_points_to_polygons(pts, polys).collect())
    assert got == [(1, 1), (2, 1), (2, 2), (4, 1), (7, 1)]
    anti = sorted(r.id for r in join_points_to_polygons(pts, polys, how="left_anti").collect())
    assert anti == [3, 5, 6]


def test_same_matches_for_any_cell_size(spark, sf001):
    p = jobs.pipeline(spark, sf001, "geometry-test")
    pts = lonlat_to_utm(p.latest.select("archive_path", "line_number", "lat", "lon"), 32614, "lon", "lat")
    zones = p.zones.select(F.col("fid").alias("zone_fid"), "geometry")
    results = set()
    for cs in (50.0, 400.0, 5000.0):
        m = join_points_to_polygons(pts, zones, cell_size=cs, broadcast_limit=0 if cs == 400.0 else 1 << 30)
        results.add(frozenset((r.archive_path, r.line_number, r.zone_fid) for r in m.collect()))
    assert len(results) == 1


@pytest.fixture(scope="module")
def layers(spark, sf001):
    zones = spark.read.parquet(f"{sf001}/zone_polygons.parquet").collect()
    units = spark.read.parquet(f"{sf001}/unit_polygons.parquet").collect()
    return zones, units


def _jts_geoms(jts, rows):
    return {r.fid: jts.polygon(None if r.geometry is None else [[[(v.x, v.y) for v in rg] for rg in part]
                                                                for part in r.geometry]) for r in rows}


def test_validity_agrees_with_jts(spark, sf001, layers):
    jts = Jts(spark)
    zones, units = layers
    problems = {(r.layer, r.fid): r.reason for r in jobs.invalid_polygons(spark, sf001).collect()}
    for layer, rows in (("zone", zones), ("unit", units)):
        for fid, g in _jts_geoms(jts, rows).items():
            if g is None:
                expected = "null" if next(r for r in rows if r.fid == fid).geometry is None else "empty"
            elif g == "bad":
                expected = "invalid"
            else:
                expected = None if g.isValid() else "invalid"
            assert problems.get((layer, fid)) == expected, (layer, fid)


def test_overlay_areas_agree_with_jts(spark, sf001, layers):
    jts = Jts(spark)
    zones, units = layers
    zg, ug = _jts_geoms(jts, zones), _jts_geoms(jts, units)
    z = V.valid_only(spark.read.parquet(f"{sf001}/zone_polygons.parquet").select(
        F.col("fid").alias("zfid"), F.col("geometry").alias("zg")), "zg")
    u = V.valid_only(spark.read.parquet(f"{sf001}/unit_polygons.parquet").select(
        F.col("fid").alias("ufid"), F.col("geometry").alias("ug")), "ug")
    # Default plan, then a shuffle join on small cells (each pair seen in many cells).
    runs = [overlay_areas(u, z, "ug", "zg"), overlay_areas(u, z, "ug", "zg", cell_size=150.0, broadcast_limit=0)]
    results = [[(r.ufid, r.zfid, r.fragment_area) for r in run.collect()] for run in runs]

    def ok(g):
        return g is not None and g != "bad" and g.isValid()

    expected = {}
    for uf, a in ug.items():
        for zf, b in zg.items():
            if ok(a) and ok(b):
                area = a.intersection(b).getArea()
                if area > 1e-6:
                    expected[(uf, zf)] = area
    for rows in results:
        got = {(uf, zf): a for uf, zf, a in rows}
        assert len(got) == len(rows)
        assert set(got) == set(expected)
        for k, v in expected.items():
            assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-5), (k, got[k], v)


def test_union_centroid_agrees_with_jts(spark, sf001, layers):
    jts = Jts(spark)
    _, units = layers
    ug = _jts_geoms(jts, units)
    valid = [g for g in ug.values() if g is not None and g != "bad" and g.isValid()]
    u = jts.union(valid)
    c = u.getCentroid()
    df = V.valid_only(spark.read.parquet(f"{sf001}/unit_polygons.parquet").select("fid", "geometry"))
    row = union_moments(df).first()
    assert math.isclose(row.area, u.getArea(), rel_tol=1e-9)
    assert math.isclose(row.x, c.getX(), abs_tol=1e-6) and math.isclose(row.y, c.getY(), abs_tol=1e-6)


def test_projection_fixture_points_and_round_trip(spark):
    pts = [(-99.0, 0.0, 500000.0, 0.0), (-99.0, 19.0, 500000.0, 2100827.452),
           (-99.1332, 19.4326, 486017.331, 2148700.220), (-96.0, 20.0, 813926.320, 2214294.026)]
    df = spark.createDataFrame([p[:2] for p in pts], "lon double, lat double")
    out = lonlat_to_utm(df, 32614).collect()
    for r, (_, _, e, n) in zip(out, pts):
        assert abs(r.x - e) < 1e-3 and abs(r.y - n) < 1e-3
    back = utm_to_lonlat(lonlat_to_utm(df, 32614).select("x", "y"), 32614).collect()
    for r, (lon, lat, _, _) in zip(back, pts):
        assert abs(r.lon - lon) < 1e-9 and abs(r.lat - lat) < 1e-9


def test_one_huge_polygon_among_small_ones(spark):
    """The huge one gets a few coarse cells."""
    small = [(k, [[square(10 * k, 0, 10 * k + 10, 10)]]) for k in range(100)]
    polys = spark.createDataFrame(small + [(100, [[square(-1000, -1000, 4000, 4000)]])], f"pid long, geometry {GEOM}")
    assert plan_grid(with_bbox(polys)).cell_bytes <= 101 * (MAX_CELLS_ACROSS + 1) ** 2 * CELL_ROW_BYTES
    pts = spark.createDataFrame([(k, 10.0 * k + 5, 5.0) for k in range(100)], "id long, x double, y double")
    for limit in (0, 1 << 30):
        got = join_points_to_polygons(pts, polys, broadcast_limit=limit)
        assert sorted((r.id, r.pid) for r in got.collect()) == sorted([(k, k) for k in range(100)] + [(k, 100) for k in range(100)])


def squares_of_all_sizes(rng, n, first):
    """Squares with sides from 1 to 20,000, every third with a hole."""
    out = []
    for k in range(n):
        x, y, side = *rng.uniform(-5000, 5000, 2), 10 ** rng.uniform(0, 4.3)
        hole = [square(x + side / 4, y + side / 4, x + side / 2, y + side / 2)] if k % 3 == 0 else []
        out.append((first + k, [[square(x, y, x + side, y + side), *hole]]))
    return out


def test_overlay_of_polygons_of_all_sizes(spark):
    """Every pair is found once, whatever levels of the grid the two are on."""
    jts, rng = Jts(spark), np.random.default_rng(4)
    left, right = squares_of_all_sizes(rng, 40, 0), squares_of_all_sizes(rng, 60, 100)
    frames = [spark.createDataFrame(rows, f"{key} long, {shape} {GEOM}") for rows, key, shape in ((left, "l", "lg"), (right, "r", "rg"))]
    shapes = {k: jts.polygon(g) for k, g in left + right}
    expected = {(a, b): area for a, _ in left for b, _ in right if (area := shapes[a].intersection(shapes[b]).getArea()) > 1e-6}
    for cell_size in (None, 7.0):
        found = [tuple(r) for r in overlay_areas(*frames, "lg", "rg", cell_size=cell_size).collect()]
        assert len(found) == len(expected)
        assert all(math.isclose(area, expected[a, b], rel_tol=1e-9, abs_tol=1e-5) for a, b, area in found)


@pytest.mark.parametrize("distance", [None, 0.5, 300.0])
def test_points_in_and_near_polygons_of_all_sizes(spark, distance):
    """Holes included, and with broadcast as well as shuffled joins."""
    jts, rng = Jts(spark), np.random.default_rng(6)
    polygons = squares_of_all_sizes(rng, 60, 0)
    points = [(k, *map(float, rng.uniform(-6000, 12000, 2))) for k in range(300)] + [(1000, None, 1.0)]
    polygon_rows = spark.createDataFrame([*polygons, (900, []), (901, None)], f"pid long, geometry {GEOM}")
    shapes = {k: jts.polygon(g) for k, g in polygons}
    expected = sorted((i, k) for i, x, y in points if x is not None for k, g in shapes.items() if g.distance(jts.point(x, y)) <= (distance or 0))
    assert expected
    for limit in (0, 1 << 30):
        found = join_points_to_polygons(spark.createDataFrame(points, "id long, x double, y double"), polygon_rows,
                                        broadcast_limit=limit, distance=distance)
        assert sorted((r.id, r.pid) for r in found.collect()) == expected


def test_corners_settle_most_distances_without_the_edges(spark):
    """A point near a corner or far to one side needs no edge; here the edges are missing."""
    square = [[[(0.0, 0.0), (100.0, 0.0), (100.0, 100.0), (0.0, 100.0), (0.0, 0.0)]]]
    points = [(-30.0, -30.0, True), (130.0, 100.0, True), (-51.0, 50.0, False), (140.0, 140.0, False), (50.0, 149.0, None)]
    rows = (spark.createDataFrame([(square, *p) for p in points], f"geometry {GEOM}, x double, y double, expected boolean")
            .withColumn("corners", G.outermost_corners(G.edges("geometry"))))
    no_edges = F.lit(None).cast("array<struct<ax:double,ay:double,bx:double,by:double>>")
    found = rows.select("expected", G.point_near_polygon(F.col("x"), F.col("y"), no_edges, F.col("corners"), 50.0).alias("near")).collect()
    assert [r.near for r in found] == [r.expected for r in found]


def test_points_of_one_file_are_joined_on_all_cores(spark, sf0001):
    p = jobs.pipeline(spark, sf0001, "spread-test")
    matches = establishment_zone_matches(p.latest.coalesce(1), p.zones)
    assert matches.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_overlay_has_one_python_step(spark, sf0001, tmp_path, capsys):
    p = FeaturePipeline(spark, sf0001, str(tmp_path))
    zone_unit_fragments(p.valid_units, p.valid_zones).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_unit_surroundings_against_jts_distances(spark, sf0001):
    jts = Jts(spark)
    p = jobs.pipeline(spark, sf0001, "surroundings-test")
    units = {r.fid: (r.unit_id, jts.polygon(r.geometry)) for r in p.valid_units.collect()}

    def placed(rows, lon, lat):
        return [(r, jts.point(r.x, r.y)) for r in lonlat_to_utm(rows, 32614, lon, lat, "x", "y").collect()]

    businesses, incidents = placed(p.latest, "lon", "lat"), placed(p.incidents, "longitude", "latitude")
    expected = []
    for fid, (unit_id, shape) in units.items():
        area = shape.getEnvelopeInternal()
        area.expandBy(1001.0)
        near = [r for r, at in businesses if area.contains(at.getCoordinate()) and shape.distance(at) <= 1000]
        expected.append((fid, unit_id, sum(r.establishment_id is not None for r in near), len({r.activity_code for r in near} - {None}),
                         sum(area.contains(at.getCoordinate()) and shape.distance(at) <= 1000 for _, at in incidents)))
    assert sorted(map(tuple, jobs.unit_surroundings(spark, sf0001).collect())) == sorted(expected)
    assert any(row[2] for row in expected) and any(row[4] for row in expected)
