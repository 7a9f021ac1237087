"""Single-table spatial queries over the check-in feed and derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import search, stats
from ..operators.transforms import build_polygons as assemble_polygons
from ..operators.transforms import circle_centers as centers_of
from ..operators.transforms import make_circles as circles_of
from ..operators.transforms import reproject_geometry, transform_crs
from ..session import read_table
from . import inputs

# The standard rectangle window of the range jobs: x from -90.01 to -80.01, y from 30.01 to 40.01.
WINDOW = {"xmin": -90.01, "xmax": -80.01, "ymin": 30.01, "ymax": 40.01}
# The query point and parameters of the radius and nearest-neighbour jobs.
QUERY_POINT = (-84.01, 34.01)
RADIUS = 0.1
KNN_K = 1000
# The polygon window of the polygon range job: the square with corners (0, 0) and (4, 4).
POLYGON_WINDOW = [(0.0, 0.0), (0.0, 4.0), (4.0, 4.0), (4.0, 0.0), (0.0, 0.0)]


def range_query_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins inside the closed rectangle window; the filter reaches the scan."""
    raw = inputs.raw_checkins(spark, data_dir)
    return search.range_query_points(raw, **WINDOW).select("checkin_id", "received_time", "x", "y")


def range_query_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones sharing at least one point with the rectangle window."""
    z = inputs.zones(spark, data_dir)
    return search.range_query(z, **WINDOW, predicate="intersects", geom="zone_geom").select(
        "zone_file", "zone_line", "geoid"
    )


def range_query_polygon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins covered by the polygon window (boundary included)."""
    raw = inputs.raw_checkins(spark, data_dir)
    return search.range_query_polygon(raw, POLYGON_WINDOW).select("checkin_id", "received_time", "x", "y")


def radius_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-ins within 0.1 degrees of the query point, with their distance."""
    raw = inputs.raw_checkins(spark, data_dir)
    return search.radius_query(raw, *QUERY_POINT, RADIUS).select("checkin_id", "received_time", "distance")


def knn_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 check-ins nearest to the query point, ranked."""
    raw = inputs.raw_checkins(spark, data_dir)
    return search.knn_query(raw, *QUERY_POINT, KNN_K, ["checkin_id", "received_time"]).select(
        "rank", "checkin_id", "x", "y", "distance"
    )


def top_geometries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest check-in point in natural point order."""
    raw = inputs.raw_checkins(spark, data_dir)
    return search.top_geometries(raw, 1, ["checkin_id", "received_time"]).select("rank", "checkin_id", "x", "y")


def analyze_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box and row count of the check-ins with a usable position."""
    return stats.analyze_extent(inputs.located_checkins(spark, data_dir))


def reproject_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """WKT features of every kind, reprojected from degrees to Web Mercator metres."""
    return reproject_geometry(inputs.wkt_features(spark, data_dir), "EPSG:4326", "EPSG:3857").select(
        "file_name", "line_no", "geom", "label"
    )


def reproject_to_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check-in reprojected from degrees (EPSG:4326) to Web Mercator metres."""
    raw = inputs.raw_checkins(spark, data_dir)
    return transform_crs(raw, "EPSG:4326", "EPSG:3857").select("checkin_id", "received_time", "mx", "my", "geom")


def unproject_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Web Mercator metres converted back to degrees."""
    merc = reproject_to_web_mercator(spark, data_dir)
    back = transform_crs(merc, "EPSG:3857", "EPSG:4326", x="mx", y="my", out_x="x", out_y="y")
    return back.select("checkin_id", "received_time", "x", "y")


def make_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """A disc of radius 0.1 degrees around every located check-in."""
    pts = inputs.located_checkins(spark, data_dir)
    return circles_of(pts, RADIUS).select("checkin_id", "received_time", "circle")


def circle_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The centres of the check-in circles as points."""
    return centers_of(make_circles(spark, data_dir)).select("checkin_id", "received_time", "geom")


def build_polygons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service-area polygons assembled from unordered boundary vertex rows."""
    v = read_table(spark, data_dir, "boundary_vertices")
    return assemble_polygons(v, extra={"drawn_at": F.min("drawn_at")}).select(
        "shape_id", "drawn_at", F.col("n_positions").cast("int").alias("n_positions"), "geom"
    )


# Reference SQL (DuckDB, tables as views under their own names) for the jobs above.
_FINITE = "x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)"
_DIST = "sqrt((x - (-84.01)::DOUBLE) * (x - (-84.01)::DOUBLE) + (y - 34.01::DOUBLE) * (y - 34.01::DOUBLE))"

RANGE_QUERY_COVERED_SQL = f"""
SELECT checkin_id, received_time, x, y FROM checkins
WHERE {_FINITE} AND x BETWEEN (-90.01)::DOUBLE AND (-80.01)::DOUBLE AND y BETWEEN 30.01::DOUBLE AND 40.01::DOUBLE
"""

RADIUS_QUERY_SQL = f"""
SELECT checkin_id, received_time, {_DIST} AS distance FROM checkins
WHERE {_FINITE} AND {_DIST} <= 0.1::DOUBLE
"""

KNN_QUERY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_DIST}, checkin_id, received_time) AS INTEGER) AS rank,
       checkin_id, x, y, {_DIST} AS distance
FROM checkins WHERE {_FINITE} QUALIFY rank <= 1000
"""

TOP_GEOMETRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY x DESC, y DESC, checkin_id DESC, received_time DESC) AS INTEGER) AS rank,
       checkin_id, x, y
FROM checkins WHERE {_FINITE} QUALIFY rank <= 1
"""

ANALYZE_EXTENT_SQL = f"""
SELECT min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax, count(*) AS n
FROM checkins WHERE {_FINITE}
"""
