"""Laws the jobs must satisfy on the real tables (sf0.001), checked against
brute-force or exact recomputations."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from geolattice.functions import predicates as P
from geolattice.functions.measures import decimal_cell
from geolattice.plans import checkins, inputs, layout, search, zones

from .conftest import rows_of


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_spatial_join_flat_equals_filtered_cross_join(spark, d):
    pts = inputs.located_checkins(spark, d).select("checkin_id", "received_time", "x", "y")
    z = inputs.zones(spark, d)
    brute = pts.crossJoin(z).filter(F.expr(P.polygon_covers_point_sql("zone_geom", "x", "y")))
    got = zones.spatial_join_flat(spark, d)
    assert rows_of(got) == rows_of(brute.select(*got.columns))


def test_grouped_explodes_to_flat_and_outside_completes(spark, d):
    flat = zones.spatial_join_flat(spark, d)
    grouped = zones.spatial_join_grouped(spark, d)
    exploded = grouped.select("zone_file", "zone_line", F.explode("matches").alias("m")).select(
        "m.checkin_id", "m.received_time", "zone_file", "zone_line"
    )
    assert rows_of(exploded) == rows_of(flat)
    for r in grouped.collect():
        keys = [(m.checkin_id, m.received_time) for m in r.matches]
        assert keys == sorted(keys) and r.n_matches == len(keys)
    located = inputs.located_checkins(spark, d)
    outside = zones.checkins_outside_zones(spark, d).count()
    covered_rows = located.join(flat.select("checkin_id", "received_time").distinct(), ["checkin_id", "received_time"], "left_semi").count()
    assert outside + covered_rows == located.count()


def test_distance_joins_nest_and_match_brute_force(spark, d):
    cov = set(map(tuple, zones.distance_join_covered(spark, d).collect()))
    inter = set(map(tuple, zones.distance_join_intersects(spark, d).collect()))
    assert cov <= inter
    v = inputs.venues(spark, d).select("venue_id", "x", "y")
    z = inputs.zones(spark, d)
    brute = v.crossJoin(z).filter(F.expr(P.all_vertices_within_sql("zone_geom", "x", "y", "0.1D")))
    assert cov == {tuple(r) for r in brute.select("venue_id", "zone_file", "zone_line").collect()}


def test_zone_overlap_pairs_brute_force(spark, d):
    z = inputs.zones(spark, d)
    a = z.select(F.col("zone_file").alias("a_file"), F.col("zone_line").alias("a_line"), F.col("zone_geom").alias("ga"))
    b = z.select(F.col("zone_file").alias("b_file"), F.col("zone_line").alias("b_line"), F.col("zone_geom").alias("gb"))
    brute = a.crossJoin(b).filter(F.struct("a_file", "a_line") < F.struct("b_file", "b_line")).filter(
        F.expr(P.geometries_intersect_sql("ga", "gb"))
    )
    assert rows_of(zones.zone_overlap_pairs(spark, d)) == rows_of(brute.select("a_file", "a_line", "b_file", "b_line"))


def test_per_zone_counts_agree(spark, d):
    per = {(r.zone_file, r.zone_line): r.n_checkins for r in zones.checkins_per_zone(spark, d).collect()}
    daily = Counter()
    for r in zones.zone_daily_checkin_counts(spark, d).collect():
        daily[(r.zone_file, r.zone_line)] += r.n_checkins
    assert all(per[k] == v for k, v in daily.items()) and sum(per.values()) == sum(daily.values())
    est = {(r.zone_file, r.zone_line): r.n_users_est for r in zones.approx_distinct_users_per_zone(spark, d).collect()}
    exact = {(r.zone_file, r.zone_line): r.n_users for r in zones.checkins_per_zone(spark, d).collect() if r.n_checkins}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= max(1, 0.05 * exact[k]) for k in exact)


def test_range_query_indexed_equals_plain(spark, d):
    assert rows_of(layout.range_query_indexed(spark, d)) == rows_of(search.range_query_covered(spark, d))


def test_circles_round_trip_and_mercator(spark, d):
    centres = search.circle_centers(spark, d).select("checkin_id", "received_time", "geom.xmin", "geom.ymin")
    located = inputs.located_checkins(spark, d).select("checkin_id", "received_time", "x", "y")
    assert rows_of(centres) == rows_of(located)
    back = search.unproject_web_mercator(spark, d).join(
        inputs.raw_checkins(spark, d).select("checkin_id", "received_time", F.col("x").alias("x0"), F.col("y").alias("y0")),
        ["checkin_id", "received_time"],
    ).filter(F.abs("y0") < 90)
    worst = back.agg(F.max(F.greatest(F.abs(F.col("x") - F.col("x0")), F.abs(F.col("y") - F.col("y0"))))).first()[0]
    assert worst < 1e-8


def test_balanced_tiles_exact_medians(spark, d):
    tiles = layout.balanced_tiles(spark, d).collect()
    pts = [(r.x, r.y) for r in inputs.located_checkins(spark, d).select("x", "y").collect()]
    assert sum(t.n_rows for t in tiles) == len(pts) and len(tiles) == 16
    # The first split is the lower median of all x values.
    xs = sorted(p[0] for p in pts)
    m = next(v for v in xs if sum(1 for w in xs if w <= v) >= len(xs) / 2)
    low = [t for t in tiles if t.tile_id < 8]
    high = [t for t in tiles if t.tile_id >= 8]
    assert all(t.xmax is not None and t.xmax <= m for t in low) and any(t.xmax == m for t in low)
    assert all(t.xmin is not None and t.xmin >= m for t in high) and any(t.xmin == m for t in high)
    counts = [t.n_rows for t in tiles]
    assert max(counts) - min(counts) <= max(counts) * 0.5


def test_heavy_cells_and_quantile_bounds(spark, d):
    clean = inputs.clean(spark, d)
    n = clean.count()
    exact = {(r.cx, r.cy): r.n for r in clean.groupBy(decimal_cell("x", 100).alias("cx"), decimal_cell("y", 100).alias("cy")).agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {(r.cx, r.cy): r.n_est for r in checkins.approx_heavy_cells(spark, d).collect()}
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
        if c < 0.0005 * n:
            assert k not in got
    assert all(exact[k] <= e <= exact[k] + 0.0005 * n for k, e in got.items())
    located = inputs.located_checkins(spark, d).select("x", "y").collect()
    for r in checkins.approx_coordinate_quantiles(spark, d).collect():
        vals = np.sort(np.array([getattr(p, r.axis) for p in located]))
        lo = np.searchsorted(vals, r.value, side="left") + 1
        hi = np.searchsorted(vals, r.value, side="right")
        target = r.q * len(vals)
        assert min(abs(lo - target), abs(hi - target)) <= 0.005 * len(vals) or lo <= target <= hi


def test_build_polygons_rules(spark, d):
    shapes = search.build_polygons(spark, d).collect()
    for s in shapes:
        ring = s.geom.parts[0][0]
        assert (ring[0].x, ring[0].y) == (ring[-1].x, ring[-1].y) and len(ring) == s.n_positions >= 4
