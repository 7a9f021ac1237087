"""Layout jobs: a clustered check-in copy, range queries that skip data, and balanced
tiles for co-partitioning joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import layout
from ..operators.search import range_query_points
from ..session import work_path
from . import inputs
from .search import WINDOW

TILE_DEPTH = 4
_copies: dict[tuple, str] = {}


def write_clustered(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all check-in rows clustered in space and return the table as read back."""
    out = out_dir or work_path(spark, "checkins_clustered")
    return layout.write_clustered(inputs.raw_checkins(spark, data_dir), out)


def clustered_checkins(spark: SparkSession, data_dir: str) -> str:
    """Folder of the clustered copy of a data folder's check-ins: written on first use in an
    application, and again when the input's files have changed."""
    raw = inputs.raw_checkins(spark, data_dir)
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/checkins.parquet")
    status = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(folder)
    key = (spark.sparkContext.applicationId, data_dir, status.getModificationTime(), tuple(sorted(raw.inputFiles())))
    if key not in _copies:
        path = work_path(spark, "checkins_clustered")
        layout.write_clustered(raw, path)
        _copies[key] = path
    return _copies[key]


def range_query_indexed(spark: SparkSession, data_dir: str, clustered_dir: str | None = None) -> DataFrame:
    """The rectangle range query answered from the clustered copy. The x and y bounds
    are pushed to the Parquet scan, which skips files and row groups whose statistics
    miss the window; the result equals the plain range query."""
    path = clustered_dir or clustered_checkins(spark, data_dir)
    table = spark.read.parquet(path).filter(F.col("has_point").cast("boolean"))
    return range_query_points(table, **WINDOW).select("checkin_id", "received_time", "x", "y")


def balanced_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 tiles of similar check-in counts by exact median splits (x, y, x, y)."""
    pts = inputs.located_checkins(spark, data_dir).select("x", "y")
    assigned, leaves = layout.balanced_tiles(pts, TILE_DEPTH, exact=True)
    return layout.tiles_frame(assigned, leaves)


def balanced_tiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 tiles by approximate medians: one cheap quantile pass per level; the row
    counts reported are still exact."""
    pts = inputs.located_checkins(spark, data_dir).select("x", "y")
    assigned, leaves = layout.balanced_tiles(pts, TILE_DEPTH, exact=False)
    return layout.tiles_frame(assigned, leaves)


def assign_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones labelled with every check-in tile their bounding box overlaps."""
    pts = inputs.located_checkins(spark, data_dir).select("x", "y")
    _, leaves = layout.balanced_tiles(pts, TILE_DEPTH, exact=True)
    z = inputs.zones(spark, data_dir)
    return layout.tile_overlaps(z, leaves, geom="zone_geom").select("zone_file", "zone_line", "tile_id", "depth")
