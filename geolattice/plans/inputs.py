"""Standard inputs of the jobs, derived from the landing tables of a data folder.

Every job reads tables from a folder passed in by the caller (``data_dir``) and builds
its inputs here, so that all jobs agree on what a clean check-in, a zone or a
footprint is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import clean_checkins, valid_points
from ..operators.joins import spread
from ..operators.transforms import build_polygons
from ..session import read_table
from ..sources.csv_geometry import read_points_csv, read_polygons_csv
from ..sources.geojson import read_geojson
from ..sources.wkt import read_wkt


def raw_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "checkins")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean check-ins: valid positions, first arrival per checkin_id, with geom and day."""
    return clean_checkins(raw_checkins(spark, data_dir))


def located_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """All check-in rows with non-null finite x and y, repeats kept."""
    return valid_points(raw_checkins(spark, data_dir))


def venues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "venues")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones: parsed GeoJSON rows with a geometry, identified by (zone_file, zone_line)."""
    rows = read_geojson(spread(read_table(spark, data_dir, "geojson_lines")), skip_malformed=True).rows
    return rows.filter(F.col("geom").isNotNull()).select(
        F.col("file_name").alias("zone_file"),
        F.col("line_no").alias("zone_line"),
        "geoid",
        F.col("geom").alias("zone_geom"),
    )


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-drawn service areas: (shape_id, area_geom), one polygon each."""
    shapes = build_polygons(read_table(spark, data_dir, "boundary_vertices"))
    return shapes.select("shape_id", F.col("geom").alias("area_geom"))


def csv_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_points_csv(spread(read_table(spark, data_dir, "point_csv_lines")), skip_malformed=True).rows


def footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_polygons_csv(spread(read_table(spark, data_dir, "polygon_csv_lines")), skip_malformed=True).rows


def wkt_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_wkt(spread(read_table(spark, data_dir, "wkt_lines")), skip_malformed=True).rows
