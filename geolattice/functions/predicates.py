"""Exact spatial predicates as Spark SQL higher-order expressions.

All tests run inside the JVM through ``exists``, ``aggregate`` and ``filter`` over the
vertex arrays of the geometry struct, so no Python runs per row. Arithmetic is plain
double arithmetic with no tolerance: a point is on an edge when its cross product with
the edge is exactly zero and it lies within the edge's box.

The builders return SQL text so they can be nested (lambda variable names are made
unique per nesting level) and wrapped with ``F.expr``. Arguments are SQL expressions
naming a geometry struct, a ring array or coordinates.

Rules
-----
* covers(polygon, point): the point lies on an edge of any ring, or inside by the
  even-odd rule over all rings of one member polygon (so holes are outside).
* intersects(a, b): an edge of one meets an edge of the other (touching counts), or a
  vertex of one is covered by the other (a polygon side only).
* within distance r: squared distance to the nearest point of a segment <= r * r.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

_ids = itertools.count()


def _v(prefix: str) -> str:
    return f"{prefix}{next(_ids)}"


def _cross(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    """Cross product (b - a) x (p - a); > 0 when p lies left of a -> b."""
    return f"(({bx}) - ({ax})) * (({py}) - ({ay})) - (({by}) - ({ay})) * (({px}) - ({ax}))"


def on_segment_sql(ax: str, ay: str, bx: str, by: str, px: str, py: str) -> str:
    return (
        f"({_cross(ax, ay, bx, by, px, py)} = 0"
        f" AND ({px}) >= least({ax}, {bx}) AND ({px}) <= greatest({ax}, {bx})"
        f" AND ({py}) >= least({ay}, {by}) AND ({py}) <= greatest({ay}, {by}))"
    )


def _edge_indices(ring: str) -> str:
    # sequence(0, -1) counts down in Spark, so guard short rings explicitly.
    return f"IF(size({ring}) < 2, array(), sequence(0, size({ring}) - 2))"


def point_on_ring_sql(ring: str, px: str, py: str) -> str:
    """True when (px, py) lies on some edge of ``ring`` (a single vertex counts as a ring
    of length one: the point must equal it)."""
    i = _v("i")
    a, b = f"{ring}[{i}]", f"{ring}[{i} + 1]"
    edge = on_segment_sql(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", px, py)
    single = f"(size({ring}) = 1 AND {ring}[0].x = ({px}) AND {ring}[0].y = ({py}))"
    return f"({single} OR exists({_edge_indices(ring)}, {i} -> {edge}))"


def ring_crossings_sql(ring: str, px: str, py: str) -> str:
    """Number of ring edges crossed by the ray from (px, py) towards +x.

    An upward edge (a.y <= py < b.y) is crossed when the point lies left of it, a
    downward edge when it lies right of it; horizontal edges never count. No division
    is needed, so the parity is exact for exactly representable input.
    """
    i = _v("i")
    a, b = f"{ring}[{i}]", f"{ring}[{i} + 1]"
    cr = _cross(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", px, py)
    cond = (
        f"CASE WHEN {a}.y <= ({py}) AND {b}.y > ({py}) THEN {cr} > 0"
        f" WHEN {b}.y <= ({py}) AND {a}.y > ({py}) THEN {cr} < 0 ELSE false END"
    )
    return f"size(filter({_edge_indices(ring)}, {i} -> {cond}))"


def part_covers_point_sql(part: str, px: str, py: str) -> str:
    """A member polygon (array of rings) covers the point: on an edge of any ring, or an
    odd number of crossings over all its rings."""
    r1, r2, acc = _v("r"), _v("r"), _v("acc")
    on_edge = f"exists({part}, {r1} -> {point_on_ring_sql(r1, px, py)})"
    crossings = f"aggregate({part}, 0, ({acc}, {r2}) -> {acc} + {ring_crossings_sql(r2, px, py)})"
    return f"({on_edge} OR pmod({crossings}, 2) = 1)"


def polygon_covers_point_sql(geom: str, px: str, py: str) -> str:
    """``geom`` (Polygon or MultiPolygon) covers (px, py); box test first, as it is cheap."""
    p = _v("p")
    box = (
        f"({px}) >= {geom}.xmin AND ({px}) <= {geom}.xmax"
        f" AND ({py}) >= {geom}.ymin AND ({py}) <= {geom}.ymax"
    )
    return f"({box} AND exists({geom}.parts, {p} -> {part_covers_point_sql(p, px, py)}))"


def geometry_covers_point_sql(geom: str, px: str, py: str) -> str:
    """Any kind covers a point: polygons by :func:`polygon_covers_point_sql`, lines when
    the point is on a segment, points when equal."""
    p, r = _v("p"), _v("r")
    linear = f"exists({geom}.parts, {p} -> exists({p}, {r} -> {point_on_ring_sql(r, px, py)}))"
    return (
        f"CASE WHEN {geom}.kind IN ('Polygon', 'MultiPolygon') THEN {polygon_covers_point_sql(geom, px, py)}"
        f" ELSE ({px}) >= {geom}.xmin AND ({px}) <= {geom}.xmax AND ({py}) >= {geom}.ymin"
        f" AND ({py}) <= {geom}.ymax AND {linear} END"
    )


def _orient(ax: str, ay: str, bx: str, by: str, cx: str, cy: str) -> str:
    return f"signum({_cross(ax, ay, bx, by, cx, cy)})"


def segments_intersect_sql(a: str, b: str, c: str, d: str) -> str:
    """Closed segments a-b and c-d share a point (vertex structs as SQL)."""
    o1 = _orient(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", f"{c}.x", f"{c}.y")
    o2 = _orient(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", f"{d}.x", f"{d}.y")
    o3 = _orient(f"{c}.x", f"{c}.y", f"{d}.x", f"{d}.y", f"{a}.x", f"{a}.y")
    o4 = _orient(f"{c}.x", f"{c}.y", f"{d}.x", f"{d}.y", f"{b}.x", f"{b}.y")

    def on(p: str, q: str, r: str) -> str:
        return on_segment_sql(f"{p}.x", f"{p}.y", f"{q}.x", f"{q}.y", f"{r}.x", f"{r}.y")

    box = (
        f"greatest({a}.x, {b}.x) >= least({c}.x, {d}.x) AND greatest({c}.x, {d}.x) >= least({a}.x, {b}.x)"
        f" AND greatest({a}.y, {b}.y) >= least({c}.y, {d}.y) AND greatest({c}.y, {d}.y) >= least({a}.y, {b}.y)"
    )
    return (
        f"({box} AND (({o1} * {o2} < 0 AND {o3} * {o4} < 0)"
        f" OR {on(a, b, c)} OR {on(a, b, d)} OR {on(c, d, a)} OR {on(c, d, b)}))"
    )


def _edges_sql(geom: str) -> str:
    """Array of edges (struct<a, b>) over every ring of every part; single-vertex rings
    give a zero-length edge so that touching points are still found."""
    p, r, i = _v("p"), _v("r"), _v("i")
    edges_of_ring = (
        f"IF(size({r}) = 1, array(named_struct('a', {r}[0], 'b', {r}[0])),"
        f" transform({_edge_indices(r)}, {i} -> named_struct('a', {r}[{i}], 'b', {r}[{i} + 1])))"
    )
    return f"flatten(flatten(transform({geom}.parts, {p} -> transform({p}, {r} -> {edges_of_ring}))))"


def _edges_in_box_sql(edges: str, box_geom: str) -> str:
    e = _v("e")
    return (
        f"filter({edges}, {e} -> greatest({e}.a.x, {e}.b.x) >= {box_geom}.xmin"
        f" AND least({e}.a.x, {e}.b.x) <= {box_geom}.xmax"
        f" AND greatest({e}.a.y, {e}.b.y) >= {box_geom}.ymin"
        f" AND least({e}.a.y, {e}.b.y) <= {box_geom}.ymax)"
    )


def edges_meet_sql(g1: str, g2: str) -> str:
    """Some edge of g1 meets some edge of g2. Only edges inside the other geometry's
    box take part, which keeps the nested loop short."""
    e1, e2 = _v("e"), _v("e")
    left = _edges_in_box_sql(_edges_sql(g1), g2)
    right = _edges_in_box_sql(_edges_sql(g2), g1)
    inner = segments_intersect_sql(f"{e1}.a", f"{e1}.b", f"{e2}.a", f"{e2}.b")
    return f"exists({left}, {e1} -> exists({right}, {e2} -> {inner}))"


def part_vertices_sql(geom: str) -> str:
    """One vertex of every part of ``geom``. Once no edges of two geometries meet, a
    connected part lies wholly inside or wholly outside the other geometry, so testing
    one of its vertices decides for the whole part."""
    p, q = _v("p"), _v("p")
    return f"transform(filter({geom}.parts, {p} -> size({p}) > 0 AND size({p}[0]) > 0), {q} -> {q}[0][0])"


def is_areal_sql(geom: str) -> str:
    return f"({geom}.kind IN ('Polygon', 'MultiPolygon'))"


def any_vertex_covered_sql(points_of: str, polygon: str) -> str:
    """Some part of ``points_of`` has its first vertex covered by polygon geometry
    ``polygon`` (see :func:`part_vertices_sql` for why one vertex per part suffices
    once the edge test has failed)."""
    v = _v("v")
    return (
        f"exists({part_vertices_sql(points_of)}, {v} ->"
        f" {polygon_covers_point_sql(polygon, f'{v}.x', f'{v}.y')})"
    )


def geometries_intersect_sql(g1: str, g2: str) -> str:
    """g1 and g2 share at least one point.

    An edge of one meets an edge of the other, or a vertex of one is covered by the
    other where the other is areal. Points and multipoints have no edges: their
    single-vertex rings are treated as zero-length edges, so a point on a line or on
    another point is found by the edge test.
    """
    box = (
        f"{g1}.xmax >= {g2}.xmin AND {g2}.xmax >= {g1}.xmin"
        f" AND {g1}.ymax >= {g2}.ymin AND {g2}.ymax >= {g1}.ymin"
    )
    return (
        f"({box} AND ({edges_meet_sql(g1, g2)}"
        f" OR ({is_areal_sql(g2)} AND {any_vertex_covered_sql(g1, g2)})"
        f" OR ({is_areal_sql(g1)} AND {any_vertex_covered_sql(g2, g1)})))"
    )


def segment_distance_sq_sql(a: str, b: str, px: str, py: str) -> str:
    """Squared distance from (px, py) to the nearest point of segment a-b."""
    dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = (
        f"IF({len2} = 0, 0D, least(1D, greatest(0D,"
        f" ((({px}) - {a}.x) * {dx} + (({py}) - {a}.y) * {dy}) / {len2})))"
    )
    qx, qy = f"({a}.x + {t} * {dx})", f"({a}.y + {t} * {dy})"
    return f"((({px}) - {qx}) * (({px}) - {qx}) + (({py}) - {qy}) * (({py}) - {qy}))"


def within_distance_of_edges_sql(geom: str, px: str, py: str, radius: str) -> str:
    """Some edge of ``geom`` comes within ``radius`` of (px, py), inclusive."""
    e = _v("e")
    return (
        f"exists({_edges_sql(geom)}, {e} ->"
        f" {segment_distance_sq_sql(f'{e}.a', f'{e}.b', px, py)} <= ({radius}) * ({radius}))"
    )


def all_vertices_within_sql(geom: str, px: str, py: str, radius: str) -> str:
    """Every vertex of ``geom`` lies within ``radius`` of (px, py), inclusive; for a
    disc (convex) this is the same as the disc covering the geometry."""
    v = _v("v")
    return (
        f"forall(flatten(flatten({geom}.parts)), {v} ->"
        f" ({v}.x - ({px})) * ({v}.x - ({px})) + ({v}.y - ({py})) * ({v}.y - ({py}))"
        f" <= ({radius}) * ({radius}))"
    )


def all_edges_within_sql(edges: str, px: str, py: str, radius: str) -> str:
    """:func:`all_vertices_within_sql` on an edge array; the ends of all edges are all vertices."""
    e = _v("e")
    near = " AND ".join(
        f"({e}.{a}x - ({px})) * ({e}.{a}x - ({px})) + ({e}.{a}y - ({py})) * ({e}.{a}y - ({py})) <= ({radius}) * ({radius})"
        for a in ("a", "b")
    )
    return f"forall({edges}, {e} -> {near})"


def covers_point(geom: str, x: str, y: str) -> Column:
    """Column: polygon geometry column ``geom`` covers point columns (x, y)."""
    return F.expr(polygon_covers_point_sql(geom, x, y))


def intersects(g1: str, g2: str) -> Column:
    return F.expr(geometries_intersect_sql(g1, g2))


# ---------------------------------------------------------------------------------
# Edge-array forms. Joins compute a geometry's edges once per row, before the join,
# as array<struct<m: int, ax, ay, bx, by>> (m = member polygon index); the per-pair
# tests below then read flat struct fields instead of indexing nested arrays.


def edge_array_sql(geom: str) -> str:
    """Edges of every ring of every part of ``geom``; a one-vertex ring gives one
    zero-length edge so that touching points are still found."""
    m, p, r, i = _v("m"), _v("p"), _v("r"), _v("i")
    def edge(a: str, b: str) -> str:
        return f"named_struct('m', {m}, 'ax', {a}.x, 'ay', {a}.y, 'bx', {b}.x, 'by', {b}.y)"

    ring_edges = (
        f"IF(size({r}) = 1, array({edge(f'{r}[0]', f'{r}[0]')}),"
        f" transform({_edge_indices(r)}, {i} -> {edge(f'{r}[{i}]', f'{r}[{i} + 1]')}))"
    )
    return (
        f"flatten(flatten(transform(sequence(0, size({geom}.parts) - 1), {m} ->"
        f" transform({geom}.parts[{m}], {r} -> {ring_edges}))))"
    )


def _edge_on(e: str, px: str, py: str) -> str:
    return on_segment_sql(f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by", px, py)


def _edge_crossed(e: str, px: str, py: str) -> str:
    cr = _cross(f"{e}.ax", f"{e}.ay", f"{e}.bx", f"{e}.by", px, py)
    return (
        f"CASE WHEN {e}.ay <= ({py}) AND {e}.by > ({py}) THEN {cr} > 0"
        f" WHEN {e}.by <= ({py}) AND {e}.ay > ({py}) THEN {cr} < 0 ELSE false END"
    )


def edges_cover_point_sql(edges: str, n_members: str, px: str, py: str) -> str:
    """Polygon given by its edge array covers (px, py): on an edge, or an odd number of
    ray crossings among the edges of one member polygon.

    Only edges whose y-range holds py can touch the point or cross its ray, so the
    edge array is first cut to that band (one cheap pass) and bound once through a
    one-element ``exists``; the exact tests then see a handful of edges.
    """
    e0, band, e1, e2, e3, m = _v("e"), _v("b"), _v("e"), _v("e"), _v("e"), _v("m")
    in_band = (
        f"({e0}.ay <= ({py}) AND {e0}.by >= ({py})) OR ({e0}.by <= ({py}) AND {e0}.ay >= ({py}))"
    )
    on_edge = f"exists({band}, {e1} -> {_edge_on(e1, px, py)})"
    single = f"pmod(size(filter({band}, {e2} -> {_edge_crossed(e2, px, py)})), 2) = 1"
    multi = (
        f"exists(sequence(0, {n_members} - 1), {m} ->"
        f" pmod(size(filter({band}, {e3} -> {e3}.m = {m} AND {_edge_crossed(e3, px, py)})), 2) = 1)"
    )
    test = f"{on_edge} OR (CASE WHEN {n_members} = 1 THEN {single} ELSE {multi} END)"
    return f"exists(array(filter({edges}, {e0} -> {in_band})), {band} -> {test})"


# Both ends of an edge that touches nothing, for slots that hold no edge.
NOWHERE = 1e300


def written_edges_cover_point_sql(edges: list[list[str]], px: str, py: str) -> str:
    """:func:`edges_cover_point_sql` for one polygon with each edge in columns of its own
    (ax, ay, bx, by). Loops over arrays are interpreted; this is compiled."""
    on_edge = " OR ".join(on_segment_sql(*e, px, py) for e in edges)
    crossed = [
        f"((({ay}) <= ({py})) <> (({by}) <= ({py})) AND ({_cross(ax, ay, bx, by, px, py)} > 0) = (({by}) > ({ay})))"
        for ax, ay, bx, by in edges
    ]
    odd = crossed[0]
    for c in crossed[1:]:
        odd = f"({odd} <> {c})"
    return f"({odd} OR {on_edge})"


def edges_within_distance_sql(edges: str, px: str, py: str, radius: str) -> str:
    e = _v("e")
    a = f"named_struct('x', {e}.ax, 'y', {e}.ay)"
    b = f"named_struct('x', {e}.bx, 'y', {e}.by)"
    return f"exists({edges}, {e} -> {segment_distance_sq_sql(a, b, px, py)} <= ({radius}) * ({radius}))"


def edge_sets_meet_sql(edges1: str, box1: str, edges2: str, box2: str) -> str:
    """Some edge of set 1 meets some edge of set 2; each set is first cut to the edges
    that reach into the other geometry's box."""
    def in_box(edges: str, box: str) -> str:
        e = _v("e")
        return (
            f"filter({edges}, {e} -> greatest({e}.ax, {e}.bx) >= {box}.xmin AND least({e}.ax, {e}.bx) <= {box}.xmax"
            f" AND greatest({e}.ay, {e}.by) >= {box}.ymin AND least({e}.ay, {e}.by) <= {box}.ymax)"
        )

    e1, e2 = _v("e"), _v("e")
    a, b = f"named_struct('x', {e1}.ax, 'y', {e1}.ay)", f"named_struct('x', {e1}.bx, 'y', {e1}.by)"
    c, d = f"named_struct('x', {e2}.ax, 'y', {e2}.ay)", f"named_struct('x', {e2}.bx, 'y', {e2}.by)"
    return (
        f"exists({in_box(edges1, box2)}, {e1} -> exists({in_box(edges2, box1)}, {e2} ->"
        f" {segments_intersect_sql(a, b, c, d)}))"
    )


def edge_geometries_intersect_sql(
    g1: str, edges1: str, g2: str, edges2: str, bands1: str | None = None, bands2: str | None = None,
    band: float | None = None,
) -> str:
    """geometries_intersect_sql on precomputed edge arrays (and, when given, the edge
    bands of :func:`edge_bands_sql`, which make the edge-pair test much shorter)."""
    v1, v2 = _v("v"), _v("v")
    n1, n2 = f"size({g1}.parts)", f"size({g2}.parts)"
    covered_by_2 = f"exists({part_vertices_sql(g1)}, {v1} -> {edges_cover_point_sql(edges2, n2, f'{v1}.x', f'{v1}.y')})"
    covered_by_1 = f"exists({part_vertices_sql(g2)}, {v2} -> {edges_cover_point_sql(edges1, n1, f'{v2}.x', f'{v2}.y')})"
    meet = (
        banded_edge_sets_meet_sql(bands1, g1, bands2, g2, band)
        if bands1 is not None and bands2 is not None and band is not None
        else edge_sets_meet_sql(edges1, g1, edges2, g2)
    )
    return f"({meet} OR ({is_areal_sql(g2)} AND {covered_by_2}) OR ({is_areal_sql(g1)} AND {covered_by_1}))"


def edge_bands_sql(edges: str, geom: str, band: float) -> str:
    """map<long, array<edge>>: the edges of ``geom`` overlapping each horizontal band
    [k * band, (k + 1) * band] (widened by a hair), for k over the geometry's y-range.
    Built once per geometry so that pair tests compare only edges of shared bands."""
    k, e = _v("k"), _v("e")
    b = repr(float(band)) + "D"
    pad = repr(float(band) * 1e-6) + "D"
    lo, hi = f"CAST(floor({geom}.ymin / {b}) AS BIGINT)", f"CAST(floor({geom}.ymax / {b}) AS BIGINT)"
    in_band = (
        f"greatest({e}.ay, {e}.by) >= {k} * {b} - {pad} AND least({e}.ay, {e}.by) <= ({k} + 1) * {b} + {pad}"
    )
    return f"map_from_entries(transform(sequence({lo}, {hi}), {k} -> struct({k}, filter({edges}, {e} -> {in_band}))))"


def banded_edge_sets_meet_sql(bands1: str, g1: str, bands2: str, g2: str, band: float) -> str:
    """Some edge of geometry 1 meets some edge of geometry 2, comparing only edges that
    share a band inside the two boxes' common y-range. A shared point lies in one band
    that both of its edges overlap, so no meeting is missed."""
    k, e1, e2 = _v("k"), _v("e"), _v("e")
    b = repr(float(band)) + "D"
    lo = f"CAST(floor(greatest({g1}.ymin, {g2}.ymin) / {b}) AS BIGINT)"
    hi = f"CAST(floor(least({g1}.ymax, {g2}.ymax) / {b}) AS BIGINT)"
    a, bb = f"named_struct('x', {e1}.ax, 'y', {e1}.ay)", f"named_struct('x', {e1}.bx, 'y', {e1}.by)"
    c, d = f"named_struct('x', {e2}.ax, 'y', {e2}.ay)", f"named_struct('x', {e2}.bx, 'y', {e2}.by)"
    empty = "CAST(array() AS ARRAY<STRUCT<m: INT, ax: DOUBLE, ay: DOUBLE, bx: DOUBLE, by: DOUBLE>>)"
    return (
        f"({lo} <= {hi} AND exists(sequence({lo}, {hi}), {k} ->"
        f" exists(coalesce(try_element_at({bands1}, {k}), {empty}), {e1} ->"
        f" exists(coalesce(try_element_at({bands2}, {k}), {empty}), {e2} -> {segments_intersect_sql(a, bb, c, d)}))))"
    )
