"""Shapefile reader on file contents: one row per set in, one row per record out.

A shapefile set is a main file (``.shp``: geometry records) and an attribute table
(``.dbf``: one fixed-width row per record); the index file is not needed. Sets come as
binary columns, either landed as a table or loaded from a folder of any file system that
Spark reads. One pass walks the record headers and cuts each set into runs of records with
their attribute rows; the runs are dealt over the cluster and decoded there, so a large set
is no single task's work.

Points, lines, polygons and multipoints are read, with their Z and M variants (only x and y
are kept). Each clockwise ring is the shell of a member polygon, and each other ring a hole
of the smallest shell around it. The format follows the ESRI Shapefile Technical
Description (1998) and the dBASE III table layout.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .landing import ReadResult

RUN_RECORDS = 1000
HEADER = 100
SHAPE_TYPES = (0, 1, 3, 5, 8, 11, 13, 15, 18, 21, 23, 25, 28)

VERTEX = pa.struct([("x", pa.float64()), ("y", pa.float64())])
GEOMETRY = pa.struct(
    [("kind", pa.string()), ("parts", pa.list_(pa.list_(pa.list_(VERTEX)))), *((c, pa.float64()) for c in ("xmin", "ymin", "xmax", "ymax"))]
)
GEOMETRY_DDL = (
    "struct<kind: string, parts: array<array<array<struct<x: double, y: double>>>>,"
    " xmin: double, ymin: double, xmax: double, ymax: double>"
)


def _little_endian(data: Column, at: int) -> Column:
    byte = lambda i: F.conv(F.hex(F.substring(data, at + i + 1, 1)), 16, 10).cast("long")
    return byte(0) + byte(1) * 256 + byte(2) * 65536 + byte(3) * 16777216


def defect(shp: str) -> Column:
    """What is wrong with a set as a whole, or null."""
    data, length = F.col(shp), F.octet_length(shp)
    stated = F.conv(F.hex(F.substring(data, 25, 4)), 16, 10).cast("long") * 2
    return (
        F.when(data.isNull(), F.lit("no geometry file"))
        .when(length < HEADER, F.lit("geometry file without a whole header"))
        .when(length < stated, F.lit("geometry file shorter than its header states"))
        .when(~_little_endian(data, 32).isin(*SHAPE_TYPES), F.lit("unknown shape type"))
    )


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sets into runs of records with their attribute rows."""
    names = ["set_name", "first", "shapes", "fields", "rows"]
    for batch in batches:
        for name, shp, dbf in zip(*(batch.column(c).to_pylist() for c in ("set_name", "shp", "dbf"))):
            end = struct.unpack_from(">i", shp, 24)[0] * 2
            cuts, at, n = [HEADER], HEADER, 0
            while at + 8 <= end:
                at += 8 + max(struct.unpack_from(">i", shp, at + 4)[0], 0) * 2
                n += 1
                if n % RUN_RECORDS == 0:
                    cuts.append(at)
            if n % RUN_RECORDS:
                cuts.append(at)
            head, width = struct.unpack_from("<HH", dbf, 8) if dbf and len(dbf) >= 32 else (0, 0)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                first = i * RUN_RECORDS
                rows = dbf[head + first * width : head + (first + RUN_RECORDS) * width] if width else None
                values = (name, first, shp[a:b], dbf[:head] if width else None, rows)
                types = (pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names)


def _around(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Most vertices of ``hole`` lie inside ``shell``; some may touch it."""
    x, y = hole[:, :1], hole[:, 1:]
    (ax, ay), (bx, by) = shell[:-1].T, shell[1:].T
    side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    crossed = ((ay <= y) & (by > y) & (side > 0)) | ((by <= y) & (ay > y) & (side < 0))
    return (crossed.sum(1) % 2).mean() > 0.5


def _area(ring: np.ndarray) -> float:
    """Signed area, below zero for clockwise rings."""
    x, y = (ring - ring[0]).T if len(ring) else ring.T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum() / 2)


def _members(rings: list[np.ndarray]) -> list[list[np.ndarray]]:
    areas = [_area(r) for r in rings]
    members = [[r] for r, a in zip(rings, areas) if a <= 0]
    sizes = [-a for a in areas if a <= 0]
    alone = []
    for ring, area in zip(rings, areas):
        if area > 0:
            holders = [i for i, m in enumerate(members) if _around(m[0], ring)]
            if holders:
                members[min(holders, key=sizes.__getitem__)].append(ring)
            else:
                alone.append([ring])
    return members + alone


def decode_shape(data: bytes) -> tuple[str, list[list[np.ndarray]]] | None:
    """(kind, parts) of one record, None for a null shape; rings are rows of (x, y)."""
    kind = struct.unpack_from("<i", data)[0] % 10 if len(data) >= 4 else 0
    if kind == 0:
        return None
    if kind == 1:
        return "Point", [[np.frombuffer(data, "<f8", 2, 4).reshape(1, 2)]]
    if kind == 8:
        n = struct.unpack_from("<i", data, 36)[0]
        return "MultiPoint", [[p.reshape(1, 2)] for p in np.frombuffer(data, "<f8", 2 * n, 40).reshape(-1, 2)]
    n_rings, n_points = struct.unpack_from("<ii", data, 36)
    starts = np.frombuffer(data, "<i4", n_rings, 44)
    points = np.frombuffer(data, "<f8", 2 * n_points, 44 + 4 * n_rings).reshape(-1, 2)
    rings = np.split(points, starts[1:]) if n_rings else []
    name, parts = ("LineString", [[r] for r in rings]) if kind == 3 else ("Polygon", _members(rings))
    return (name if len(parts) == 1 else f"Multi{name}"), parts


def _geometries(shapes: list) -> pa.Array:
    """Decoded shapes as one Arrow column, filled level by level."""
    parts = [p for s in shapes if s for p in s[1]]
    rings = [r for p in parts for r in p]
    points = np.concatenate(rings or [np.zeros((0, 2))])
    ends = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(np.array(sizes, int))]).astype(np.int32))
    vertices = pa.StructArray.from_arrays([pa.array(points[:, 0]), pa.array(points[:, 1])], fields=list(VERTEX))
    column = pa.ListArray.from_arrays(ends([len(r) for r in rings]), vertices)
    column = pa.ListArray.from_arrays(ends([len(p) for p in parts]), column)
    column = pa.ListArray.from_arrays(ends([len(s[1]) if s else 0 for s in shapes]), column)
    boxes = []
    for shape in shapes:
        corners = [c for p in (shape[1] if shape else ()) for r in p if len(r) for c in (r.min(0), r.max(0))]
        boxes.append([*np.min(corners, 0).tolist(), *np.max(corners, 0).tolist()] if corners else [None] * 4)
    kinds = pa.array([s[0] if s else None for s in shapes], pa.string())
    bounds = [pa.array(b, pa.float64()) for b in zip(*boxes)] if boxes else [pa.array([], pa.float64())] * 4
    return pa.StructArray.from_arrays([kinds, column, *bounds], fields=list(GEOMETRY), mask=pa.array([s is None for s in shapes], pa.bool_()))


def _attributes(fields: bytes | None, rows: bytes | None, n: int) -> list[dict[str, str | None]]:
    """Attribute texts by upper-case field name; rows missing or marked as deleted have none."""
    if not fields or rows is None:
        return [{}] * n
    places, at = {}, 1
    for i in range(32, len(fields) - 31, 32):
        if fields[i] == 0x0D:
            break
        name = fields[i : i + 11].split(b"\0")[0].decode("ascii", "replace").upper()
        places[name] = (at, at + fields[i + 16])
        at += fields[i + 16]
    width = struct.unpack_from("<H", fields, 10)[0]
    found = []
    for i in range(n):
        row = rows[i * width : (i + 1) * width]
        whole = len(row) == width and row[:1] != b"*"
        texts = {k: row[a:b].decode("utf-8", "replace").rstrip(" \0") for k, (a, b) in places.items()} if whole else {}
        found.append({k: t or None for k, t in texts.items()})
    return found


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, first, data, fields, rows in zip(*(c.to_pylist() for c in batch.columns)):
            shapes, at = [], 0
            while at + 8 <= len(data):
                size = max(struct.unpack_from(">i", data, at + 4)[0], 0) * 2
                shapes.append(decode_shape(data[at + 8 : at + 8 + size]))
                at += 8 + size
            n = len(shapes)
            attributes = pa.array([list(a.items()) for a in _attributes(fields, rows, n)], pa.map_(pa.string(), pa.string()))
            numbers = pa.array(range(first + 1, first + n + 1), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * n, pa.string()), numbers, _geometries(shapes), attributes],
                names=["set_name", "record_no", "geom", "attributes"],
            )


def read_shapefile_sets(sets: DataFrame) -> ReadResult:
    """Read sets given as ``set_name``, ``shp`` and ``dbf`` (binary, ``dbf`` may be null).

    Rows: ``set_name``, ``record_no`` from 1, ``geom`` (null for a null shape) and
    ``attributes``, a map from upper-case field name to text without trailing spaces, null
    where blank. A set whose geometry file is cut short gives no rows; it is listed under
    ``malformed`` with its contents and the reason.
    """
    ship_package(sets.sparkSession)
    checked = sets.withColumn("reason", defect("shp"))
    runs = checked.filter("reason IS NULL").select("set_name", "shp", "dbf").mapInArrow(
        _runs, "set_name string, first long, shapes binary, fields binary, rows binary"
    )
    rows = runs.repartition("set_name", "first").mapInArrow(
        _decode, f"set_name string, record_no long, geom {GEOMETRY_DDL}, attributes map<string, string>"
    )
    return ReadResult(rows, checked.filter("reason IS NOT NULL"))


def read_shapefile(spark: SparkSession, path: str) -> ReadResult:
    """Read every shapefile set in folder ``path``, on any file system that Spark reads;
    ``set_name`` is the path of the files without their extension."""
    files = spark.read.format("binaryFile").load(path)
    stem, ending = F.regexp_replace("path", r"\.[^./]*$", ""), F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    named = lambda kind: files.filter(ending == kind).select(stem.alias("set_name"), F.col("content").alias(kind))
    return read_shapefile_sets(named("shp").join(named("dbf"), "set_name", "left"))
