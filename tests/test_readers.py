"""Text and shapefile readers on small line tables built here, including bad lines."""

from __future__ import annotations

import os
import struct
import tempfile

import numpy as np
import pytest
from geolattice.sources.csv_table import csv_strings, register_st_point
from geolattice.sources.geojson import read_geojson
from geolattice.sources.landing import read_text_lines
from geolattice.sources.shapefile import decode_shape, read_shapefile


def lines(spark, *texts):
    return spark.createDataFrame([("f.txt", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")


def test_geojson(spark):
    good = ('{"type": "Feature", "properties": {"STATEFP": "01", "GEOID": "010010201001", "ALAND": 5, "AWATER": null},'
            ' "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 1], [0, 0]]]}},')
    multi = ('{"type": "Feature", "properties": {"GEOID": "02"}, "geometry": {"type": "MultiPolygon",'
             ' "coordinates": [[[[0, 0], [0, 1], [1, 1], [0, 0]]], [[[5, 5], [5, 6], [6, 6], [5, 5]]]]}}')
    null_geom = '{"type": "Feature", "properties": {"GEOID": "03"}, "geometry": null}'
    truncated = '{"type": "Feature", "properties": {"GEOID": "bad"}, "geometry": {"type": "Polygon", "coordinates": [[[1'
    open_ring = '{"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [0, 1], [1, 1], [1, 0]]]}}'
    short = '{"type": "Feature", "properties": {}, "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [0], [1, 1], [0, 0]]]}}'
    res = read_geojson(lines(spark, good, multi, null_geom, truncated, open_ring, "[1, 2]", short), skip_malformed=True)
    rows = {r.line_no: r for r in res.rows.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].statefp, rows[1].geoid, rows[1].aland, rows[1].awater) == ("01", "010010201001", 5, None)
    assert rows[2].geom.kind == "MultiPolygon" and rows[2].geom.xmax == 6.0
    assert rows[3].geom is None
    assert sorted(r.line_no for r in res.malformed.collect()) == [4, 5, 6, 7]


def test_csv_strings_and_st_point(spark):
    df = lines(spark, " -87.8 , 41.9 ,gas", '1,2,"a,b",extra\r', "1", "")
    csv_strings(df, 3).createOrReplaceTempView("csv_test_view")
    register_st_point(spark)
    rows = spark.sql("SELECT line_no, ST_Point(try_cast(trim(_c0) AS DOUBLE), try_cast(trim(_c1) AS DOUBLE)) AS p, _c2 FROM csv_test_view").collect()
    got = {r.line_no: r for r in rows}
    assert sorted(got) == [1, 2, 3]
    assert got[1].p.xmin == -87.8 and got[1]._c2 == "gas"
    assert got[2]._c2 == "a,b" and got[3].p is None


def test_read_text_lines(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "a.csv"), "w") as f:
        f.write("1,2,a\n3,4,b\n")
    got = sorted((r.line_no, r.line) for r in read_text_lines(spark, d).collect())
    assert got == [(1, "1,2,a"), (2, "3,4,b")]


def _write_shapefile(stem: str, records: list, attrs: list) -> None:
    """A minimal shapefile set assembled byte by byte from the format description:
    records are (shape_type, payload bytes)."""
    def header(words, shape_type):
        return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, shape_type, 0, 0, 10, 10, 0, 0, 0, 0)

    shp, shx, off = b"", b"", 50
    for i, body in enumerate(records):
        shp += struct.pack(">2i", i + 1, len(body) // 2) + body
        shx += struct.pack(">2i", off, len(body) // 2)
        off += 4 + len(body) // 2
    with open(stem + ".shp", "wb") as f:
        f.write(header(50 + len(shp) // 2, 5) + shp)
    with open(stem + ".shx", "wb") as f:
        f.write(header(50 + len(shx) // 2, 5) + shx)
    fields = [(b"NAME", b"C", 8, 0), (b"POP", b"N", 6, 0)]
    dbf = struct.pack("<B3BIHH20x", 3, 120, 1, 1, len(attrs), 32 + 32 * len(fields) + 1, 1 + 14)
    for name, kind, width, dec in fields:
        dbf += struct.pack("<11sc4xBB14x", name, kind, width, dec)
    dbf += b"\r"
    for deleted, name, pop in attrs:
        dbf += (b"*" if deleted else b" ") + name.ljust(8) + str(pop).encode().rjust(6)
    dbf += b"\x1a"
    with open(stem + ".dbf", "wb") as f:
        f.write(dbf)


def _polygon(rings):
    pts = [p for r in rings for p in r]
    starts, n = [], 0
    for r in rings:
        starts.append(n)
        n += len(r)
    body = struct.pack("<i4d2i", 5, 0, 0, 10, 10, len(rings), len(pts)) + struct.pack(f"<{len(starts)}i", *starts)
    return body + struct.pack(f"<{2 * len(pts)}d", *[c for p in pts for c in p])


def test_shapefile_sets_in_runs(spark, monkeypatch):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shell = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]  # clockwise
    hole = [(4, 4), (6, 4), (6, 6), (4, 6), (4, 4)]  # counter-clockwise
    far = [(20, 20), (20, 21), (21, 21), (21, 20), (20, 20)]
    point = struct.pack("<idd", 1, 3.0, 4.0)
    null = struct.pack("<i", 0)
    records = [_polygon([shell, hole]), _polygon([shell, far]), point, null, _polygon([far])]
    attrs = [(False, b"a", 10), (False, b"b", 20), (False, b"c", 30), (True, b"d", 40), (False, "é".encode(), 50)]
    _write_shapefile(os.path.join(d, "zones"), records, attrs)
    _write_shapefile(os.path.join(d, "more"), records[:2], attrs[:2])
    with open(os.path.join(d, "zones.shp"), "rb") as f:
        whole = f.read()
    with open(os.path.join(d, "cut.shp"), "wb") as f:
        f.write(whole[:-3])
    monkeypatch.setattr("geolattice.sources.shapefile.RUN_RECORDS", 2)
    found = read_shapefile(spark, d)
    assert [(os.path.basename(r.set_name), bytes(r.shp)) for r in found.malformed.collect()] == [("cut", whole[:-3])]
    rows = sorted(found.rows.collect(), key=lambda r: (r.set_name, r.record_no))
    more, zones = rows[:2], rows[2:]
    assert [r.record_no for r in more] == [1, 2] and [r.record_no for r in zones] == [1, 2, 3, 4, 5]
    assert zones[0].geom.kind == "Polygon" and [len(r) for r in zones[0].geom.parts[0]] == [5, 5]
    assert zones[1].geom.kind == "MultiPolygon"
    assert zones[2].geom.kind == "Point" and zones[2].geom.xmin == 3.0
    assert zones[3].geom is None and zones[3].attributes == {}
    assert zones[4].attributes == {"NAME": "é", "POP": "    50"}


def test_holes_go_to_the_smallest_shell_around_them():
    box = lambda a, b: np.array([(a, a), (a, b), (b, b), (b, a), (a, a)], float)
    outer, inner = box(0, 10), box(3, 7)  # an island within the first hole
    lake, pond, stray = box(2, 8)[::-1], box(4, 5)[::-1], box(20, 21)[::-1]
    touching = np.array([(0, 0), (2, 1), (1, 2), (0, 0)], float)  # meets the outer shell in its corner
    _, parts = decode_shape(_polygon([outer.tolist(), inner.tolist(), lake.tolist(), pond.tolist(), stray.tolist(), touching.tolist()]))
    assert [[r.tolist() for r in p] for p in parts] == [
        [outer.tolist(), lake.tolist(), touching.tolist()], [inner.tolist(), pond.tolist()], [stray.tolist()]
    ]


def test_read_csv_table_and_to_spatial_table(spark):
    from geolattice.sources.csv_table import read_csv_table, to_spatial_table

    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "points.csv"), "w") as f:
        f.write("-71.25,12.5,hotel\n-70.75,13.125,gas\n")
    df = read_csv_table(spark, d, "points_view")
    assert df.columns == ["_c0", "_c1", "_c2"] and dict(df.dtypes)["_c0"] == "string"
    register_st_point(spark)
    pts = spark.sql("SELECT ST_Point(CAST(_c0 AS DOUBLE), CAST(_c1 AS DOUBLE)) AS p, _c2 AS label FROM points_view")
    spatial = to_spatial_table(pts, "p", "label")
    assert spatial.columns == ["geom", "label"]
    assert sorted(r.label for r in spatial.collect()) == ["gas", "hotel"]
    with pytest.raises(TypeError):
        to_spatial_table(pts, "label")


def test_geojson_white_space_and_trailing_text(spark):
    feature = '{"type":"Feature","properties":{"GEOID":"007"},"geometry":null}'
    good = [feature, f"\t {feature} ,\t\r", feature + ","]
    bad = [feature + " more", feature + feature, f"{feature}, {feature}", feature + "]", feature + "}", feature + ",,", feature[:-1]]
    res = read_geojson(lines(spark, *good, *bad), skip_malformed=True)
    assert sorted((r.line_no, r.geoid) for r in res.rows.collect()) == [(1, "007"), (2, "007"), (3, "007")]
    assert sorted(r.line_no for r in res.malformed.collect()) == list(range(4, 11))
