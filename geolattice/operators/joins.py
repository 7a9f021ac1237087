"""Spatial joins as grid equi-joins.

Spark plans a join on a spatial condition as a nested loop. These functions instead
key both sides by grid cell and let Spark run an ordinary equi-join (broadcast hash or
sort-merge), then apply the exact predicate to the candidate pairs. This is the
partition-based spatial merge join of Patel and DeWitt, with the reference-point rule
of Dittrich and Seeger to report a pair once when both sides span several cells.

Scale choices
-------------
* A point side is never replicated: a point falls in one cell. When the other side is
  a set of boxes, the boxes are replicated to every cell they overlap (grown by the
  search radius for distance joins).
* No join method is forced on the inputs; only the short list of crowded cells is broadcast. Spark broadcasts a side whose measured size is below its
  threshold; otherwise both sides shuffle on the cell, and adaptive execution splits the
  partitions of hot cells.
* Points that polygons cover are matched in bundles of one cell, so that the join handles
  cells rather than pairs, and the exact test runs on arrays.
* The copies of a polygon carry its box and the edges that matter in their cell; its full
  geometry travels only if the caller selects it.
* Exact predicates (see :mod:`geolattice.functions.predicates`) run only on pairs whose
  boxes overlap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import predicates as P
from ..functions.cells import covered_points, near_cells, polygon_cells
from ..functions.cover import box_within, geometry_covers
from ..functions.geometry import pinned
from ..session import ship_package

DEFAULT_CELL_SIZE = 0.25
# Points-in-polygons joins need no test in cells that a polygon covers wholly, so finer
# cells pay off there.
POINT_CELL_SIZE = 0.02
# Points of one cell that a task should join at most.
CROWD = 50_000
# Points of one cell that are tested together.
BUNDLE = 500
# Edges of a cell that are tested by compiled code.
SLOTS = 4


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a table kept in fewer files than the cluster has cores to all of
    them; for plain scans, ahead of work that is heavy per row."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def with_edges(df: DataFrame, geom: str) -> DataFrame:
    """Add ``_edges`` (flat edge array) and ``_nm`` (member count) of ``geom``, computed
    once per row so that per-pair predicates do not rebuild them."""
    return df.withColumn("_edges", F.expr(P.edge_array_sql(geom))).withColumn("_nm", F.size(F.col(geom)["parts"]))


CELL = ["_cx", "_cy"]


def _with_box(df: DataFrame, geom: str) -> DataFrame:
    """Add ``_box``, what a join condition needs of ``geom``, so that the rest can be pruned."""
    return df.withColumn("_box", F.struct(*(F.col(geom)[f].alias(f) for f in ("kind", "xmin", "ymin", "xmax", "ymax"))))


def cell_of(c: Column, cell_size: float) -> Column:
    return F.floor(c / F.lit(cell_size)).cast("long")


def box_cells(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell_size: float) -> Column:
    """Array of struct<cx, cy> of every cell a closed box overlaps."""
    return F.flatten(
        F.transform(
            F.sequence(cell_of(xmin, cell_size), cell_of(xmax, cell_size)),
            lambda cx: F.transform(
                F.sequence(cell_of(ymin, cell_size), cell_of(ymax, cell_size)),
                lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")),
            ),
        )
    )


def _polygon_cells(polygons: DataFrame, geom: str, cell_size: float) -> DataFrame:
    """One row per polygon and cell that it may cover: ``_whole`` where it covers all of the
    cell, else ``_edges`` with the edges that decide for the points of the cell."""
    ship_package(polygons.sparkSession)
    rows = _with_box(with_edges(polygons, geom).withColumn("_edges", pinned(F.col("_edges"))), geom)
    cells = rows.select(*polygons.columns, "_nm", "_box", F.explode(polygon_cells("_edges", cell_size)).alias("_c"))
    return cells.select(
        *polygons.columns, "_nm", "_box", F.col("_c.cx").alias("_cx"), F.col("_c.cy").alias("_cy"), F.col("_c.whole").alias("_whole"),
        F.when(~F.col("_c.whole"), F.col("_c.edges")).alias("_edges"), F.col("_c.several").alias("_several"),
    )


def _with_slots(cells: DataFrame) -> DataFrame:
    """Put the first edges of each cell in columns, where compiled code reads them. ``_rest``
    holds all edges of the few cells whose edges do not fit there."""
    slots = {
        f"_{c}{i}": F.coalesce(F.get("_edges", F.lit(i))[c], F.lit(P.NOWHERE)) for i in range(SLOTS) for c in ("ax", "ay", "bx", "by")
    }
    rest = F.when(F.col("_several") | (F.size("_edges") > SLOTS), F.col("_edges"))
    return cells.withColumns({**slots, "_rest": rest}).drop("_edges", "_several")


def _sliced(keyed: DataFrame, cells: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Deal the points of crowded cells to several slices, and repeat those cells for each,
    so that no task joins more than about ``CROWD`` points of one cell. Batches of a stream
    are small and cannot be counted ahead, so they stay as they are."""
    if keyed.isStreaming:
        return keyed.withColumn("_slice", F.lit(0).cast("long")), cells.withColumn("_slice", F.lit(0).cast("long"))
    crowded = keyed.groupBy(*CELL).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > CROWD)
    crowded = F.broadcast(crowded.select(*CELL, F.ceil(F.col("_n") / CROWD).alias("_slices")))
    slices = F.coalesce("_slices", F.lit(1))
    points = keyed.join(crowded, CELL, "left").withColumn("_slice", F.pmod(F.xxhash64(*columns), slices)).drop("_slices")
    repeated = cells.join(crowded, CELL, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)))
    return points, repeated.drop("_slices")


def _bundled_pairs(points: DataFrame, cells: DataFrame, columns: list[str], x: str, y: str) -> DataFrame:
    """Points with the polygons that cover them. The points of a cell are joined in bundles, so
    that a polygon is matched with hundreds of them at a time."""
    keys = [*CELL, "_slice"]
    held = points.filter(F.col("_cx").isNotNull() & F.col("_cy").isNotNull())
    listed = held.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias("_all"))
    starts = F.sequence(F.lit(1), F.size("_all"), F.lit(BUNDLE))
    bundles = listed.select(*keys, F.explode(F.transform(starts, lambda i: F.slice("_all", i, BUNDLE))).alias("_points"))
    partly = lambda c: F.when(~F.col("_whole"), c)
    at = [partly(F.col("_points")[c].cast("array<double>")) for c in (x, y)]
    joined = bundles.join(cells, keys).withColumn("_places", covered_points(*at, partly(F.col("_edges")), F.col("_box")))
    hits = F.when(F.col("_whole"), F.col("_points")).otherwise(F.transform("_places", lambda i: F.get("_points", i)))
    return joined.withColumn("_point", F.explode(hits))


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    *,
    x: str = "x",
    y: str = "y",
    geom: str = "geom",
    how: str = "inner",
    cell_size: float = POINT_CELL_SIZE,
) -> DataFrame:
    """Pairs (point row, polygon row) where the polygon covers the point.

    Boundary points count. ``how`` may be ``inner``, ``left`` (points with no polygon
    kept once with null polygon columns) or ``left_anti`` (points covered by nothing).
    Column names of the two inputs must not overlap; ``polygons`` must have a
    ``geom`` column of kind Polygon or MultiPolygon. Repeated rows on either side give
    repeated pairs.
    """
    place = lambda c: cell_of(F.nanvl(F.col(c), F.lit(None)), cell_size)
    pts = points.withColumns({"_cx": place(x), "_cy": place(y)})
    cells = _polygon_cells(polygons, geom, cell_size)
    if how == "inner" and not points.isStreaming:
        pairs = _bundled_pairs(*_sliced(pts, cells, points.columns), points.columns, x, y)
        return pairs.select(*[F.col("_point")[c].alias(c) for c in points.columns], *polygons.columns)
    pts, cells = _sliced(pts, _with_slots(cells), points.columns)
    lk, rk = pts.alias("_l"), cells.alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in [*CELL, "_slice"]]
    px, py, gx = f"_l.{x}", f"_l.{y}", "_r._box"
    box = f"{px} >= {gx}.xmin AND {px} <= {gx}.xmax AND {py} >= {gx}.ymin AND {py} <= {gx}.ymax"
    few = P.written_edges_cover_point_sql([[f"_r._{c}{i}" for c in ("ax", "ay", "bx", "by")] for i in range(SLOTS)], px, py)
    rest = P.edges_cover_point_sql("_r._rest", "_r._nm", px, py)
    cond.append(F.expr(f"_r._whole OR ({box} AND CASE WHEN _r._rest IS NULL THEN {few} ELSE {rest} END)"))
    joined = lk.join(rk, on=cond, how=how)
    if how == "left_anti":
        return joined.select(*[F.col(f"_l.{c}") for c in points.columns])
    return joined.select(*[F.col(f"_l.{c}") for c in points.columns], *[F.col(f"_r.{c}") for c in polygons.columns])


def _in_cells(shapes: DataFrame, cells: Column) -> DataFrame:
    placed = shapes.withColumn("_cell", F.explode(cells))
    return placed.select("*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell")


def _reach(shapes: DataFrame, geom: str, radius: float, cell_size: float) -> DataFrame:
    """Shapes in each cell with points that may lie within ``radius`` of them: ``_whole`` where
    all points of the cell do, else with the edges to measure there."""
    ship_package(shapes.sparkSession)
    rows = with_edges(shapes, geom).withColumn("_edges", pinned(F.col("_edges")))
    areal = F.col(geom)["kind"].isin("Polygon", "MultiPolygon")
    cells = _with_box(rows, geom).select(
        *shapes.columns, "_nm", "_box", F.explode(near_cells("_edges", areal, float(radius), cell_size)).alias("_c")
    )
    parts = {"_cx": "cx", "_cy": "cy", "_whole": "whole", "_open": "open", "_edges": "edges"}
    return cells.select(*shapes.columns, "_nm", "_box", *(F.col("_c")[part].alias(name) for name, part in parts.items()))


def _covered_reach(shapes: DataFrame, geom: str, radius: float, cell_size: float) -> DataFrame:
    """Shapes with their edges, in each cell where a disc of ``radius`` around a point can cover
    them: no side of their box is further off than that. Shapes wider than a disc have none."""
    # A hair wider than the radius, for rounding.
    g, r = F.col(geom), F.lit(float(radius) * (1 + 1e-9) + 1e-12)
    small = shapes.filter((g["xmax"] - g["xmin"] <= r * 2) & (g["ymax"] - g["ymin"] <= r * 2))
    ends = [[g[f"{c}max"] - r, g[f"{c}min"] + r] for c in "xy"]  # rounding can swap them
    low, high = [F.least(*e) for e in ends], [F.greatest(*e) for e in ends]
    edged = with_edges(small, geom).withColumn("_edges", pinned(F.col("_edges")))
    return _in_cells(edged, box_cells(*low, *high, cell_size))


def points_near_geometries(
    points: DataFrame,
    shapes: DataFrame,
    radius: float,
    *,
    predicate: str = "covered",
    x: str = "x",
    y: str = "y",
    geom: str = "geom",
    cell_size: float | None = None,
) -> DataFrame:
    """Distance join: pairs (point, shape) by a disc of ``radius`` around the point.

    ``predicate='covered'``: the disc covers the whole shape (every vertex within the
    radius; a disc is convex). ``predicate='intersects'``: the shape comes within the
    radius anywhere (the shape covers the point, or some edge is within the radius).
    Distances are planar and inclusive. Shapes are replicated to the cells that can hold
    points near enough; the points are not replicated. Whether a disc covers a shape mostly
    follows from the shape's box, and whether it meets one from the cell; only the other
    pairs look at edges.
    """
    if predicate not in ("covered", "intersects"):
        raise ValueError("predicate must be 'covered' or 'intersects'")
    if cell_size is None:
        cell_size = DEFAULT_CELL_SIZE if predicate == "covered" else max(POINT_CELL_SIZE, radius / 5)
    place = lambda c: cell_of(F.nanvl(F.col(c), F.lit(None)), cell_size)
    pts = points.withColumns({"_cx": place(x), "_cy": place(y)})
    cells = _covered_reach(shapes, geom, radius, cell_size) if predicate == "covered" else _reach(shapes, geom, radius, cell_size)
    lk, rk = pts.alias("_l"), (_with_box(cells, geom) if predicate == "covered" else cells).alias("_r")
    gx, px, py, rad = "_r._box", f"_l.{x}", f"_l.{y}", repr(float(radius)) + "D"
    if predicate == "covered":
        far_x = f"greatest(abs({gx}.xmin - {px}), abs({gx}.xmax - {px}))"
        far_y = f"greatest(abs({gx}.ymin - {py}), abs({gx}.ymax - {py}))"
        box = f"{far_x} * {far_x} <= {rad} * {rad} AND {far_y} * {far_y} <= {rad} * {rad}"
        inside = f"{far_x} * {far_x} + {far_y} * {far_y} <= {rad} * {rad}"
        exact = f"({inside} OR {P.all_edges_within_sql('_r._edges', px, py, rad)})"
    else:
        box = (
            f"{px} >= {gx}.xmin - {rad} AND {px} <= {gx}.xmax + {rad}"
            f" AND {py} >= {gx}.ymin - {rad} AND {py} <= {gx}.ymax + {rad}"
        )
        covers = P.edges_cover_point_sql("_r._edges", "_r._nm", px, py)
        exact = f"(_r._whole OR (_r._open AND {covers}) OR {P.edges_within_distance_sql('_r._edges', px, py, rad)})"
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in CELL] + [F.expr(f"{box} AND {exact}")]
    return lk.join(rk, on=cond, how="inner").select(
        *[F.col(f"_l.{c}") for c in points.columns], *[F.col(f"_r.{c}") for c in shapes.columns]
    )


def intersecting_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    left_geom: str = "geom",
    right_geom: str = "geom",
    cell_size: float = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Pairs (left row, right row) of geometries sharing at least one point.

    Both sides are replicated to the cells their boxes overlap. A candidate pair is
    kept only in the cell holding the lower-left corner of the two boxes' overlap, so
    each pair is tested and reported once without a ``distinct`` (and repeated input
    rows still give repeated pairs). Geometries with a null or empty box never match.
    """

    band = cell_size / 16

    def cells(df: DataFrame, geom: str) -> DataFrame:
        g = F.col(geom)
        edged = with_edges(df.filter(g["xmin"].isNotNull()), geom)
        edged = edged.withColumn("_bands", pinned(F.expr(P.edge_bands_sql("_edges", geom, band))))
        return edged.withColumn(
            "_cell", F.explode(box_cells(g["xmin"], g["ymin"], g["xmax"], g["ymax"], cell_size))
        ).select("*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy")).drop("_cell")

    lk, rk = cells(left, left_geom).alias("_l"), cells(right, right_geom).alias("_r")
    a, b = f"_l.{left_geom}", f"_r.{right_geom}"
    ref_x = f"greatest({a}.xmin, {b}.xmin)"
    ref_y = f"greatest({a}.ymin, {b}.ymin)"
    s = repr(float(cell_size)) + "D"
    owner = (
        f"CAST(floor({ref_x} / {s}) AS BIGINT) = _l._cx AND CAST(floor({ref_y} / {s}) AS BIGINT) = _l._cy"
    )
    cond = [
        F.col("_l._cx") == F.col("_r._cx"),
        F.col("_l._cy") == F.col("_r._cy"),
        F.expr(
            f"{owner} AND {a}.xmax >= {b}.xmin AND {b}.xmax >= {a}.xmin AND {a}.ymax >= {b}.ymin AND {b}.ymax >= {a}.ymin"
            f" AND {P.edge_geometries_intersect_sql(a, '_l._edges', b, '_r._edges', '_l._bands', '_r._bands', band)}"
        ),
    ]
    return lk.join(rk, on=cond, how="inner").select(
        *[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in right.columns]
    )


def covered_pairs(
    features: DataFrame,
    polygons: DataFrame,
    *,
    feature_geom: str = "geom",
    polygon_geom: str = "polygon_geom",
    cell_size: float = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Pairs (feature row, polygon row) where the polygon covers the whole feature.

    Features may be of any kind. Touching the polygon's boundary is allowed; leaving it
    between two vertices, or lying around one of its holes, is not. A covered feature has
    the corner of its box in the polygon's box, so it is looked for in that one cell only.
    Column names of the two inputs must not overlap; empty geometries match nothing.
    """
    ship_package(features.sparkSession)
    f, g = F.col(feature_geom), F.col(polygon_geom)
    left = features.filter(f["xmin"].isNotNull()).withColumns(
        {"_cx": cell_of(f["xmin"], cell_size), "_cy": cell_of(f["ymin"], cell_size)}
    )
    cell = F.explode(box_cells(g["xmin"], g["ymin"], g["xmax"], g["ymax"], cell_size)).alias("_cell")
    right = polygons.filter(g["xmin"].isNotNull()).select("*", cell).select(*polygons.columns, "_cell.*").withColumnsRenamed(
        {"cx": "_px", "cy": "_py"}
    )
    same = (F.col("_cx") == F.col("_px")) & (F.col("_cy") == F.col("_py")) & box_within(feature_geom, polygon_geom)
    return left.join(right, same).filter(geometry_covers(polygon_geom, feature_geom)).select(*features.columns, *polygons.columns)
