"""Spatial data layout: clustered Parquet copies and balanced (KD-tree) tiles.

* :func:`write_clustered` orders rows by the place of their point on a Hilbert curve and
  range-partitions on it, so each file and row group covers a compact area and its
  Parquet min/max statistics on x and y let later range queries skip it. Rows without
  a usable point go to their own files (partition ``has_point=false``).
* :func:`balanced_tiles` splits the points into 2**depth rectangles of similar row
  counts by median splits, alternating x and y, the way a KD tree partitions space;
  :func:`tile_overlaps` labels boxes with the tiles they overlap so two tables can be
  partitioned alike.

Exact medians are found without sorting a tile in one task: an approximate quantile
summary brackets the median, then only the distinct values inside the bracket are
counted. Tile boundaries (at most 2**depth rows) are the only data brought to the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..session import cut_lineage


def hilbert_key(x: Column | str, y: Column | str, bits: int = 20) -> Column:
    """Place of a longitude/latitude point along a Hilbert curve through 2**bits steps per
    axis; null for an unusable point. Points beyond the world's bounds count as on them.

    Neighbours on the curve are neighbours in space, so a stretch of it is a compact area.
    """
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    steps = (1 << bits) - 1
    place = lambda share: F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * steps).cast("long")
    start = F.struct(
        place((x + 180.0) / 360.0).alias("x"), place((y + 90.0) / 180.0).alias("y"), F.lit(0).cast("long").alias("key")
    )

    def descend(at: Column, half: Column) -> Column:
        """Pick the quadrant of the square, and turn it as the curve runs through it."""
        right, top = at["x"] >= half, at["y"] >= half
        a, b = at["x"] % half, at["y"] % half
        quadrant = F.when(right, F.when(top, 2).otherwise(3)).otherwise(F.when(top, 1).otherwise(0))
        across = F.when(top, a).when(right, half - 1 - b).otherwise(b)
        along = F.when(top, b).when(right, half - 1 - a).otherwise(a)
        return F.struct(across.alias("x"), along.alias("y"), (at["key"] * 4 + quadrant).alias("key"))

    halves = F.array(*(F.lit(1 << i).cast("long") for i in reversed(range(bits))))
    return F.when(G.valid_point(x, y), F.aggregate(halves, start, descend, lambda at: at["key"]))


def write_clustered(
    df: DataFrame,
    path: str,
    *,
    x: str = "x",
    y: str = "y",
    rows_per_file: int = 250_000,
    min_files: int = 32,
    row_group_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Write ``df`` to new folder ``path`` as Parquet clustered in space and return the table
    as read back (input columns only, all rows kept).

    One range partitioning on the place along a Hilbert curve gives each file a compact area, so its x and
    y statistics are tight; sorting within files does the same for row groups. A hash of the
    row splits places that hold more rows than a file. Rows without a usable point go to
    their own files (``has_point=false``).
    """
    n_files = max(min_files, math.ceil(df.count() / rows_per_file))
    keyed = df.withColumn("_place", hilbert_key(x, y)).withColumn("has_point", F.col("_place").isNotNull()).withColumn("_row", F.xxhash64(*df.columns))
    (
        keyed.repartitionByRange(n_files, F.col("_place").asc_nulls_first(), "_row")
        .sortWithinPartitions("has_point", "_place")
        .drop("_place", "_row")
        .write.option("parquet.block.size", row_group_bytes)
        .partitionBy("has_point")
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path).select(*df.columns)


def point_tile(x: Column | str, y: Column | str, leaves: list[dict]) -> Column:
    """Tile id (depth-first order) of the half-open leaf tile holding (x, y); null for
    an unusable point. The leaves are a literal array: no join."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    order = sorted(leaves, key=lambda t: t["tile_id"] << (16 - t["depth"]))

    def bound(v):
        return F.lit(v).cast("double")

    arr = F.array(*[
        F.struct(F.lit(i).alias("k"), bound(t["xmin"]).alias("xmin"), bound(t["xmax"]).alias("xmax"),
                 bound(t["ymin"]).alias("ymin"), bound(t["ymax"]).alias("ymax"))
        for i, t in enumerate(order)
    ])

    def holds(t: Column) -> Column:
        return (
            (t["xmin"].isNull() | (x >= t["xmin"])) & (t["xmax"].isNull() | (x < t["xmax"]))
            & (t["ymin"].isNull() | (y >= t["ymin"])) & (t["ymax"].isNull() | (y < t["ymax"]))
        )

    return F.when(G.valid_point(x, y), F.filter(arr, holds)[0]["k"])


def lower_medians(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per ``group``: n (rows) and m, the lower median of ``value`` (the smallest v with
    at least half the rows <= v).

    A quantile summary gives a bracket [lo, hi] around rank ceil(n/2); rows below lo
    are counted, and inside the bracket only distinct values and their counts go
    through a per-group window. Groups whose bracket misses the rank (which the
    summary's error bound rules out) are retried with an unbounded bracket.
    """
    delta = 3.0 / accuracy
    summary = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("_b"),
    ).select(group, "n", F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi"))
    summary = cut_lineage(summary)
    result = _median_in_bracket(df, summary, group, value)
    missing = summary.join(result, group, "left_anti").select(
        group, "n", F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi")
    )
    if missing.limit(1).count():
        result = result.unionByName(_median_in_bracket(df, missing, group, value))
    return result


def _median_in_bracket(df: DataFrame, summary: DataFrame, group: str, value: str) -> DataFrame:
    j = df.select(group, value).join(F.broadcast(summary), group)
    v, lo, hi = F.col(value), F.col("lo"), F.col("hi")
    below = j.filter(lo.isNotNull() & (v < lo)).groupBy(group).agg(F.count(F.lit(1)).alias("below"))
    inside = j.filter((lo.isNull() | (v >= lo)) & (hi.isNull() | (v <= hi))).groupBy(group, value).agg(
        F.count(F.lit(1)).alias("c")
    )
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(F.broadcast(summary.select(group, "n")), group)
        .join(F.broadcast(below), group, "left")
        .withColumn("cum", F.coalesce("below", F.lit(0)) + F.sum("c").over(w))
    )
    target = F.ceil(F.col("n") / 2)
    hit = ranked.filter(F.col("cum") >= target).groupBy(group).agg(
        F.min(value).alias("m"), F.first("n").alias("n"), F.min(F.coalesce("below", F.lit(0))).alias("below")
    )
    # The median is in the bracket only if fewer than half the rows lie below it.
    return hit.filter(F.col("below") < target).select(group, "n", "m")


def approx_medians(df: DataFrame, group: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per ``group``: n and an approximate lower median (rank error <= n / accuracy)."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, 0.5, accuracy).alias("m")
    )


def balanced_tiles(
    points: DataFrame, depth: int = 4, *, x: str = "x", y: str = "y", exact: bool = True
) -> tuple[DataFrame, list[dict]]:
    """Split points into tiles by median splits (x first, then y, alternating).

    Returns (points with ``tile_id`` and ``depth``, list of leaf tiles). A leaf is a
    dict with tile_id, depth, xmin, xmax, ymin, ymax (half-open, None = unbounded).
    A tile with fewer than 2 rows is not split. tile_id is the split path as bits
    (low child 0), first split most significant.
    """
    spark = points.sparkSession
    pts = cut_lineage(points.select(F.col(x).alias("_x"), F.col(y).alias("_y"))
                      .withColumn("tile_id", F.lit(0)).withColumn("depth", F.lit(0)))
    open_tiles = [{"tile_id": 0, "depth": 0, "xmin": None, "xmax": None, "ymin": None, "ymax": None}]
    leaves: list[dict] = []
    for level in range(depth):
        axis = "_x" if level % 2 == 0 else "_y"
        active = pts.filter(F.col("depth") == level)
        meds = (lower_medians if exact else approx_medians)(active, "tile_id", axis)
        stats = {r["tile_id"]: (r["n"], r["m"]) for r in meds.collect()}
        splits = []
        next_tiles = []
        for t in open_tiles:
            n, m = stats.get(t["tile_id"], (0, None))
            if n < 2:
                leaves.append(t)
                continue
            splits.append((t["tile_id"], float(m)))
            lo_key, hi_key = ("xmax", "xmin") if axis == "_x" else ("ymax", "ymin")
            low = dict(t, tile_id=t["tile_id"] * 2, depth=level + 1, **{lo_key: float(m)})
            high = dict(t, tile_id=t["tile_id"] * 2 + 1, depth=level + 1, **{hi_key: float(m)})
            next_tiles += [low, high]
        if not splits:
            open_tiles = []
            break
        split_df = spark.createDataFrame(splits, "tile_id int, _m double")
        moved = pts.join(F.broadcast(split_df), "tile_id", "left")
        goes = F.col("_m").isNotNull() & (F.col("depth") == level)
        pts = cut_lineage(
            moved.select(
                "_x", "_y",
                F.when(goes, F.col("tile_id") * 2 + F.when(F.col(axis) >= F.col("_m"), 1).otherwise(0))
                .otherwise(F.col("tile_id")).cast("int").alias("tile_id"),
                F.when(goes, F.lit(level + 1)).otherwise(F.col("depth")).cast("int").alias("depth"),
            )
        )
        open_tiles = next_tiles
    leaves += open_tiles
    return pts.withColumnRenamed("_x", x).withColumnRenamed("_y", y), leaves


def tiles_frame(points_with_tiles: DataFrame, leaves: list[dict]) -> DataFrame:
    """Leaf tiles with their exact row counts (zero for empty leaves)."""
    spark = points_with_tiles.sparkSession
    schema = "tile_id int, depth int, xmin double, xmax double, ymin double, ymax double"
    tiles = spark.createDataFrame(
        [(t["tile_id"], t["depth"], t["xmin"], t["xmax"], t["ymin"], t["ymax"]) for t in leaves], schema
    )
    counts = points_with_tiles.groupBy("tile_id", "depth").agg(F.count(F.lit(1)).alias("n_rows"))
    return tiles.join(counts, ["tile_id", "depth"], "left").select(
        "tile_id", "depth", "xmin", "xmax", "ymin", "ymax", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def tile_overlaps(df: DataFrame, leaves: list[dict], geom: str = "geom") -> DataFrame:
    """One row per (row of ``df``, tile its closed box overlaps), adding tile_id and
    depth. The tiles (at most 2**depth) are a literal array in the expression, so
    this is a narrow projection with no join."""
    def lit(v):
        return F.lit(v).cast("double")

    arr = F.array(*[
        F.struct(F.lit(t["tile_id"]).alias("tile_id"), F.lit(t["depth"]).alias("depth"),
                 lit(t["xmin"]).alias("xmin"), lit(t["xmax"]).alias("xmax"),
                 lit(t["ymin"]).alias("ymin"), lit(t["ymax"]).alias("ymax"))
        for t in leaves
    ])
    g = F.col(geom)

    def overlaps(t: Column) -> Column:
        return (
            (t["xmin"].isNull() | (g["xmax"] >= t["xmin"])) & (t["xmax"].isNull() | (g["xmin"] < t["xmax"]))
            & (t["ymin"].isNull() | (g["ymax"] >= t["ymin"])) & (t["ymax"].isNull() | (g["ymin"] < t["ymax"]))
        )

    return df.withColumn("_t", F.explode(F.filter(arr, overlaps))).withColumn(
        "tile_id", F.col("_t.tile_id")
    ).withColumn("depth", F.col("_t.depth")).drop("_t")
