"""Hand-worked predicate cases: edges, vertices, holes, concave rings, crossings."""

from __future__ import annotations

import math

import pytest

from geolattice.functions import predicates as P
from geolattice.functions.measures import decimal_cell, from_web_mercator, haversine_km, to_web_mercator


def ring(*pts):
    return "array(" + ", ".join(f"named_struct('x', {float(x)}D, 'y', {float(y)}D)" for x, y in pts) + ")"


def poly(*rings):
    xs = [p[0] for r in rings for p in r]
    ys = [p[1] for r in rings for p in r]
    body = ", ".join(ring(*r) for r in rings)
    return (f"named_struct('kind', 'Polygon', 'parts', array(array({body})), 'xmin', {min(xs)}D, "
            f"'ymin', {min(ys)}D, 'xmax', {max(xs)}D, 'ymax', {max(ys)}D)")


SQUARE_WITH_HOLE = poly([(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)], [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)])
CONCAVE = poly([(0, 0), (10, 0), (10, 10), (5, 5), (0, 10), (0, 0)])


@pytest.mark.parametrize(
    "geom,x,y,expected",
    [
        (SQUARE_WITH_HOLE, 1, 1, True),
        (SQUARE_WITH_HOLE, 0, 5, True),  # on an outer edge
        (SQUARE_WITH_HOLE, 10, 10, True),  # on a vertex
        (SQUARE_WITH_HOLE, 5, 5, False),  # inside the hole
        (SQUARE_WITH_HOLE, 4, 5, True),  # on the hole's edge
        (SQUARE_WITH_HOLE, 11, 5, False),
        (SQUARE_WITH_HOLE, -1, 0, False),  # ray along the bottom edge
        (CONCAVE, 5, 7, False),  # in the notch
        (CONCAVE, 5, 5, True),  # the notch's vertex
        (CONCAVE, 2, 5, True),
        (CONCAVE, 8, 8, True),
        (CONCAVE, 5, 10, False),  # ray through the notch
    ],
)
def test_polygon_covers_point(spark, geom, x, y, expected):
    got = spark.sql(f"SELECT {P.polygon_covers_point_sql(f'({geom})', f'{float(x)}D', f'{float(y)}D')} AS c").first()[0]
    assert got is expected


def test_collapsed_ring_covers_only_its_point(spark):
    g = poly([(1, 1)] * 5)
    sql = f"SELECT {P.polygon_covers_point_sql(f'({g})', '1D', '1D')}, {P.polygon_covers_point_sql(f'({g})', '1D', '1.5D')}"
    assert tuple(spark.sql(sql).first()) == (True, False)


@pytest.mark.parametrize(
    "a,b,c,d,expected",
    [
        ((0, 0), (10, 10), (0, 10), (10, 0), True),  # proper crossing
        ((0, 0), (10, 0), (5, 0), (15, 0), True),  # collinear overlap
        ((0, 0), (10, 0), (10, 0), (10, 5), True),  # touching end points
        ((0, 0), (10, 0), (5, 1), (5, 5), False),
        ((0, 0), (10, 0), (11, 0), (12, 0), False),  # collinear, disjoint
    ],
)
def test_segments_intersect(spark, a, b, c, d, expected):
    def v(p):
        return f"named_struct('x', {float(p[0])}D, 'y', {float(p[1])}D)"

    assert spark.sql(f"SELECT {P.segments_intersect_sql(v(a), v(b), v(c), v(d))}").first()[0] is expected


def test_crossing_rectangles_intersect_without_vertices_inside(spark):
    a = poly([(0, 4), (10, 4), (10, 6), (0, 6), (0, 4)])
    b = poly([(4, 0), (6, 0), (6, 10), (4, 10), (4, 0)])
    c = poly([(20, 20), (21, 20), (21, 21), (20, 21), (20, 20)])
    got = spark.sql(f"SELECT {P.geometries_intersect_sql(f'({a})', f'({b})')}, {P.geometries_intersect_sql(f'({a})', f'({c})')}").first()
    assert tuple(got) == (True, False)


def test_segment_distance(spark):
    a, b = "named_struct('x', 0D, 'y', 0D)", "named_struct('x', 10D, 'y', 0D)"
    got = spark.sql(
        f"SELECT {P.segment_distance_sq_sql(a, b, '5D', '3D')}, {P.segment_distance_sq_sql(a, b, '13D', '4D')},"
        f" {P.segment_distance_sq_sql(a, a, '3D', '4D')}"
    ).first()
    assert tuple(got) == (9.0, 25.0, 25.0)


def test_decimal_cells_are_exact(spark):
    df = spark.createDataFrame([(-85.47,), (-85.4700001,), (0.01,), (-0.005,)], ["x"])
    got = [r[0] for r in df.select(decimal_cell("x", 100)).collect()]
    assert got == [-8547, -8548, 1, -1]


def test_mercator_round_trip_and_limits(spark):
    df = spark.createDataFrame([(-71.25, 12.5), (0.0, 0.0), (180.0, 89.9), (10.0, 90.0), (None, 1.0)], "x double, y double")
    mx, my = to_web_mercator("x", "y")
    out = df.select("x", "y", mx.alias("mx"), my.alias("my"))
    back_x, back_y = from_web_mercator("mx", "my")
    rows = out.select("x", "y", "mx", "my", back_x.alias("bx"), back_y.alias("by")).collect()
    lon, lat = math.radians(-71.25), math.radians(12.5)
    assert rows[0]["mx"] == pytest.approx(6378137.0 * lon, rel=1e-12)
    assert rows[0]["my"] == pytest.approx(6378137.0 * math.log(math.tan(math.pi / 4 + lat / 2)), rel=1e-12)
    assert rows[1]["mx"] == 0.0 and rows[1]["my"] == pytest.approx(0.0, abs=1e-6)
    for r in rows[:3]:
        assert r["bx"] == pytest.approx(r["x"], abs=1e-9) and r["by"] == pytest.approx(r["y"], abs=1e-9)
    assert rows[3]["mx"] is None and rows[4]["my"] is None


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km("a", "b", "c", "d")).first()[0]
    assert km == pytest.approx(111.195, abs=0.01)
    assert df.select(haversine_km("a", "b", "a", "b")).first()[0] == 0.0


def test_grid_cells_use_every_digit(spark):
    df = spark.createDataFrame([(33.75999999999999,), (33.76,), (-85.47,), (None,)], "x double")
    assert [r[0] for r in df.select(decimal_cell("x", 100)).collect()] == [3375, 3376, -8547, None]
