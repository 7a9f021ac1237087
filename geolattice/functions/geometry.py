"""The geometry column: a plain Spark struct that every operator reads and writes.

A geometry is stored as

    struct<kind: string,
           parts: array<array<array<struct<x: double, y: double>>>>,   part > ring > vertex
           xmin: double, ymin: double, xmax: double, ymax: double>

A point is one part holding one ring of one vertex. A line string is one part with
one ring (its vertices). In a polygon, ring 0 of a part is the shell and later rings
are holes; a multi-polygon has one part per member polygon. The bounding box is kept
beside the vertices so that filters on ``geom.xmin`` and friends reach the Parquet
scan, and ``parts`` is pruned away by Catalyst when a query only needs the box.

Everything here builds Spark Column expressions: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERTEX_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING_TYPE = T.ArrayType(VERTEX_TYPE)
PARTS_TYPE = T.ArrayType(T.ArrayType(RING_TYPE))

GEOMETRY_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", PARTS_TYPE),
        T.StructField("xmin", T.DoubleType()),
        T.StructField("ymin", T.DoubleType()),
        T.StructField("xmax", T.DoubleType()),
        T.StructField("ymax", T.DoubleType()),
    ]
)

CIRCLE_TYPE = T.StructType(
    [
        T.StructField(n, T.DoubleType())
        for n in ("x", "y", "radius", "xmin", "ymin", "xmax", "ymax")
    ]
)

# Geometry kinds, as stored in ``geom.kind``.
KINDS = ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertex(x: Column | str, y: Column | str) -> Column:
    return F.struct(_col(x).cast("double").alias("x"), _col(y).cast("double").alias("y"))


def point(x: Column | str, y: Column | str) -> Column:
    """A Point geometry at (x, y), or null when either coordinate is null."""
    x, y = _col(x).cast("double"), _col(y).cast("double")
    geom = F.struct(
        F.lit("Point").alias("kind"),
        F.array(F.array(F.array(F.struct(x.alias("x"), y.alias("y"))))).alias("parts"),
        x.alias("xmin"),
        y.alias("ymin"),
        x.alias("xmax"),
        y.alias("ymax"),
    )
    return F.when(x.isNotNull() & y.isNotNull(), geom)


def geometry(kind: Column | str, parts: Column | str) -> Column:
    """A geometry of ``kind`` from its ``parts``, with the box computed over all vertices.

    An empty ``parts`` array gives a geometry with a null box (an EMPTY form); a null
    ``parts`` gives a null geometry.
    """
    kind, parts = _col(kind), _col(parts)
    verts = F.flatten(F.flatten(parts))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    geom = F.struct(
        kind.alias("kind"),
        parts.alias("parts"),
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )
    return F.when(parts.isNotNull(), geom)


def polygon_from_ring(ring: Column | str) -> Column:
    """A one-part, one-ring Polygon from an array of vertex structs."""
    return geometry(F.lit("Polygon"), F.array(F.array(_col(ring))))


def vertices(geom: Column | str) -> Column:
    """All vertices of a geometry, in part, ring, vertex order."""
    return F.flatten(F.flatten(_col(geom)["parts"]))


def n_positions(geom: Column | str) -> Column:
    """Number of stored positions, closing positions of rings included."""
    return F.size(vertices(geom))


def circle(x: Column | str, y: Column | str, radius: float | Column) -> Column:
    """A disc of ``radius`` around (x, y) with its bounding box."""
    x, y = _col(x).cast("double"), _col(y).cast("double")
    r = radius if isinstance(radius, Column) else F.lit(float(radius))
    r = r.cast("double")
    return F.struct(
        x.alias("x"),
        y.alias("y"),
        r.alias("radius"),
        (x - r).alias("xmin"),
        (y - r).alias("ymin"),
        (x + r).alias("xmax"),
        (y + r).alias("ymax"),
    )


def is_finite(c: Column | str) -> Column:
    """True when the double is neither null, NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_point(x: Column | str, y: Column | str) -> Column:
    return is_finite(x) & is_finite(y)


def pinned(c: Column) -> Column:
    """``c`` behind an always-true but nondeterministic guard.

    Catalyst inlines a projected struct into every field access of the projection
    above it, and pushes filters below projections by substituting their expressions.
    When the consumer is a loop of higher-order functions, either rewrite repeats an
    expensive parse for every loop step. A nondeterministic guard stops both, so the
    expression is evaluated once per row where it is projected.
    """
    return F.when(F.spark_partition_id() >= 0, c)
