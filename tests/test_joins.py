"""Grid joins equal brute-force filtered cross joins, at any cell size, with duplicate
rows, boundary points, concave and holed zones; and never plan a nested loop."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from geolattice.functions import geometry as G
from geolattice.functions import predicates as P
from geolattice.operators import joins


def _zone_rows(n, seed):
    """Made-up zones: boxes, diamonds, concave and holed shapes on a 1/8 lattice."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cx, cy, r = rnd.randint(0, 80) / 8, rnd.randint(0, 80) / 8, rnd.randint(1, 16) / 8
        kind = i % 4
        if kind == 0:
            ring = [(cx - r, cy - r), (cx - r, cy + r), (cx + r, cy + r), (cx + r, cy - r), (cx - r, cy - r)]
            parts = [[ring]]
        elif kind == 1:
            parts = [[[(cx - r, cy), (cx, cy + r), (cx + r, cy), (cx, cy - r), (cx - r, cy)]]]
        elif kind == 2:
            parts = [[[(cx - r, cy - r), (cx + r, cy - r), (cx + r, cy + r), (cx, cy), (cx - r, cy + r), (cx - r, cy - r)]]]
        else:
            h = r / 2
            parts = [[[(cx - r, cy - r), (cx - r, cy + r), (cx + r, cy + r), (cx + r, cy - r), (cx - r, cy - r)],
                      [(cx - h, cy - h), (cx + h, cy - h), (cx + h, cy + h), (cx - h, cy + h), (cx - h, cy - h)]],
                     [[(cx + 3 * r, cy), (cx + 4 * r, cy), (cx + 4 * r, cy + r), (cx + 3 * r, cy)]]]
        rows.append((i, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]))
    return rows


@pytest.fixture(scope="module")
def zones(spark):
    df = spark.createDataFrame(_zone_rows(60, 1), "zid long, parts array<array<array<struct<x:double,y:double>>>>")
    kind = F.when(F.size("parts") > 1, "MultiPolygon").otherwise("Polygon")
    rows = df.select("zid", G.geometry(kind, F.col("parts")).alias("zgeom"))
    return rows.unionByName(rows.filter(F.col("zid") < 5))  # repeated zone rows


@pytest.fixture(scope="module")
def points(spark):
    rnd = random.Random(2)
    rows = [(i, rnd.randint(-8, 90) / 8, rnd.randint(-8, 90) / 8) for i in range(1500)]
    rows += [(10_000 + i, x, y) for i, (_, x, y) in enumerate(rows[:50])]  # repeated positions
    return spark.createDataFrame(rows, "pid long, px double, py double")


def _pairs(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _brute_cover(points, zones):
    cond = F.expr(P.polygon_covers_point_sql("zgeom", "px", "py"))
    return points.crossJoin(zones).filter(cond)


@pytest.mark.parametrize("cell", [0.1, 0.25, 1.0, 7.0])
def test_points_in_polygons_equals_cross_join(spark, points, zones, cell):
    got = joins.points_in_polygons(points, zones, x="px", y="py", geom="zgeom", cell_size=cell)
    expected = _brute_cover(points, zones)
    assert _pairs(got, "pid", "zid") == _pairs(expected, "pid", "zid")


def test_crowded_cells_are_joined_in_bundles(spark, zones):
    """A cell with more points than one bundle holds gives every pair once, and the join itself
    compares cells only: a test per pair there takes most of the time of a large join."""
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 640) / 64, rnd.randint(0, 640) / 64) for i in range(3 * joins.BUNDLE)]
    crowd = spark.createDataFrame([*rows, *rows[:20], (-1, None, 1.0), (-2, float("nan"), 1.0)], "pid long, px double, py double")
    got = joins.points_in_polygons(crowd, zones, x="px", y="py", geom="zgeom", cell_size=20.0)
    assert _pairs(got, "pid", "px", "py", "zid") == _pairs(_brute_cover(crowd.filter("pid >= 0"), zones), "pid", "px", "py", "zid")
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    conditions = [line for line in plan.splitlines() if "Join Inner" in line]
    assert conditions and not any(" OR " in line or "px" in line for line in conditions)


def test_anti_and_left_joins(spark, points, zones):
    inside = {r[0] for r in _brute_cover(points, zones).select("pid").collect()}
    outside = joins.points_in_polygons(points, zones, x="px", y="py", geom="zgeom", how="left_anti")
    assert sorted(r[0] for r in outside.collect()) == sorted(r[0] for r in points.collect() if r[0] not in inside)


def test_cells_inside_a_polygon_need_no_edges(spark):
    square = G.polygon_from_ring(F.expr("transform(array(array(0D,0D),array(0D,10D),array(10D,10D),array(10D,0D),array(0D,0D)), v -> named_struct('x', v[0], 'y', v[1]))"))
    cells = joins._polygon_cells(spark.range(1).select("id", square.alias("g")), "g", 1.0)
    whole = cells.filter("_whole").agg(F.count("*"), F.count("_edges"), F.min("_cx"), F.max("_cx"), F.min("_cy"), F.max("_cy"))
    assert tuple(whole.first()) == (64, 0, 1, 8, 1, 8)


def test_border_cells_keep_only_the_edges_in_them(spark):
    # A made-up comb: many edges lie right of any cell near its left end.
    teeth = [(0.5 + i / 2, 9.5 if i % 2 else 1.5) for i in range(19)]
    ring = [(0.5, 0.25), *teeth, (9.5, 0.25), (0.5, 0.25)]
    vertices = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ring))
    comb = spark.range(1).select("id", G.polygon_from_ring(vertices).alias("g"))
    cells = joins._polygon_cells(comb, "g", 0.25).filter("NOT _whole")
    assert cells.agg(F.max(F.size("_edges"))).first()[0] <= 4
    grid = spark.range(2500).select(F.col("id").alias("pid"), (F.col("id") % 50 / 5).alias("px"), (F.floor(F.col("id") / 50) / 5).alias("py"))
    got = joins.points_in_polygons(grid, comb, x="px", y="py", geom="g", cell_size=0.25)
    expected = grid.crossJoin(comb).filter(P.covers_point("g", "px", "py"))
    assert _pairs(got, "pid", "id") == _pairs(expected, "pid", "id")


def test_crowded_cells_and_open_rings(spark, points, zones, monkeypatch):
    monkeypatch.setattr(joins, "CROWD", 7)
    # Made-up rings that do not end where they start.
    rings = F.transform(F.col("zgeom.parts"), lambda p: F.transform(p, lambda r: F.slice(r, 1, F.size(r) - 1)))
    both = zones.unionByName(zones.select((F.col("zid") + 100).alias("zid"), G.geometry("zgeom.kind", rings).alias("zgeom")))
    got = joins.points_in_polygons(points, both, x="px", y="py", geom="zgeom", cell_size=1.0)
    assert _pairs(got, "pid", "zid") == _pairs(_brute_cover(points, both), "pid", "zid")


def test_no_nested_loop_in_plans(spark, points, zones):
    df = joins.points_in_polygons(points, zones, x="px", y="py", geom="zgeom")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("predicate", ["covered", "intersects"])
def test_distance_join_equals_cross_join(spark, points, zones, predicate):
    radius = 0.75
    got = joins.points_near_geometries(points, zones, radius, predicate=predicate, x="px", y="py", geom="zgeom", cell_size=0.5)
    rad = "0.75D"
    if predicate == "covered":
        cond = P.all_vertices_within_sql("zgeom", "px", "py", rad)
    else:
        cond = f"({P.polygon_covers_point_sql('zgeom', 'px', 'py')} OR {P.within_distance_of_edges_sql('zgeom', 'px', 'py', rad)})"
    expected = points.crossJoin(zones).filter(F.expr(cond))
    assert _pairs(got, "pid", "zid") == _pairs(expected, "pid", "zid")


@pytest.mark.parametrize("cell", [None, 0.25, 2.0])
def test_within_distance_of_open_rings(spark, points, zones, cell):
    points = points.filter("pid < 300")
    # Made-up rings that do not end where they start.
    rings = F.transform(F.col("zgeom.parts"), lambda p: F.transform(p, lambda r: F.slice(r, 1, F.size(r) - 1)))
    both = zones.unionByName(zones.select((F.col("zid") + 100).alias("zid"), G.geometry("zgeom.kind", rings).alias("zgeom")))
    got = joins.points_near_geometries(points, both, 0.5, predicate="intersects", x="px", y="py", geom="zgeom", cell_size=cell)
    # Up to the radius around its box, an open ring covers what an odd number of edges lies right of.
    box = "px BETWEEN zgeom.xmin - 0.5D AND zgeom.xmax + 0.5D AND py BETWEEN zgeom.ymin - 0.5D AND zgeom.ymax + 0.5D"
    covers = P.edges_cover_point_sql("_edges", "_nm", "px", "py")
    near = f"{box} AND ({covers} OR {P.edges_within_distance_sql('_edges', 'px', 'py', '0.5D')})"
    expected = points.crossJoin(joins.with_edges(both, "zgeom")).filter(F.expr(near))
    assert _pairs(got, "pid", "zid") == _pairs(expected, "pid", "zid")


def test_cells_well_within_the_distance_need_no_edges(spark):
    ring = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in [(0.0, 0.0), (0.0, 9.0), (9.0, 9.0), (9.0, 0.0), (0.0, 0.0)]))
    cells = joins._reach(spark.range(1).select("id", G.polygon_from_ring(ring).alias("g")), "g", 3.0, 1.0)
    # The square itself, one cell around it, and few edges in the cells beyond.
    assert cells.filter("_whole AND size(_edges) = 0 AND _cx BETWEEN -1 AND 9 AND _cy BETWEEN -1 AND 9").count() == 11 * 11
    assert cells.filter("NOT _whole").agg(F.min(F.size("_edges")), F.max(F.size("_edges"))).first()[1] <= 2


def test_shapes_lie_only_where_a_disc_can_cover_them(spark):
    # Boxes as wide as 0.5, exactly a disc, and more than one.
    sides = spark.createDataFrame([(1, 0.5), (2, 2.0), (3, 2.5)], "id long, side double")
    corners = F.expr("transform(array(array(0,0), array(0,1), array(1,1), array(1,0), array(0,0)), v -> named_struct('x', 0.1 + v[0] * side, 'y', 0.1 + v[1] * side))")
    boxes = sides.select("id", G.polygon_from_ring(F.transform(corners, lambda v: G.vertex(v["x"], v["y"]))).alias("g"))
    copies = joins._covered_reach(boxes, "g", 1.0, 1.0).groupBy("id").count()
    assert _pairs(copies, "id", "count") == [(1, 9), (2, 1)]


def test_covered_pairs_are_intersecting(spark, points, zones):
    cov = set(_pairs(joins.points_near_geometries(points, zones, 1.0, predicate="covered", x="px", y="py", geom="zgeom"), "pid", "zid"))
    inter = set(_pairs(joins.points_near_geometries(points, zones, 1.0, predicate="intersects", x="px", y="py", geom="zgeom"), "pid", "zid"))
    assert cov and cov <= inter


@pytest.mark.parametrize("cell", [0.25, 2.0])
def test_intersecting_pairs_once_each(spark, zones, cell):
    a = zones.select(F.col("zid").alias("a"), F.col("zgeom").alias("ga"))
    b = zones.select(F.col("zid").alias("b"), F.col("zgeom").alias("gb"))
    got = joins.intersecting_pairs(a, b, left_geom="ga", right_geom="gb", cell_size=cell)
    expected = a.crossJoin(b).filter(F.expr(P.geometries_intersect_sql("ga", "gb")))
    assert _pairs(got, "a", "b") == _pairs(expected, "a", "b")
