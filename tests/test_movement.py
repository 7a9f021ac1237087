"""Movement jobs against plain Python, on made-up check-ins, zones and roads."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from geolattice.plans import  search, zones

START = datetime(2026, 3, 1, 20)
SQUARES = {1: (0, 0, 2, 2), 2: (1, 1, 3, 3), 3: (5, 5, 6, 6)}
ROADS = {1: [(0, 0), (3, 0.04), (3, 3)], 2: [(0.5, 1), (0.5, 1)], 3: [(0, 0), (3, 0.04), (3, 3)], 5: [(1, 2), (2, 2.05), (1, 2.1)]}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A data folder with a few users who move about, some at one place and time."""
    random.seed(8)
    path = tmp_path_factory.mktemp("moves")
    rows = []
    for i in range(260):
        x, y = (random.randint(0, 12) / 4 + random.choice([0, 0.0003, 0.01, 0.06]) for _ in "xy")
        when = START + timedelta(minutes=random.choice([0, 5, 10, 1500, 3000]) + random.randint(0, 3))
        rows.append((i, random.randint(1, 9), None, x, y, "Bar ", when, when, None))
    rows += [(900, 1, None, 180.0, 0.0, None, START, START, None), (901, 2, None, -180.0, 0.0003, None, START, START, None)]
    rows += [(910 + d, 10, None, 1.5, 1.5, "bar", *[START + timedelta(days=d)] * 2, None) for d in (0, 3)]
    schema = (
        "checkin_id long, user_id long, venue_id long, x double, y double, label string,"
        " checkin_time timestamp, received_time timestamp, note string"
    )
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/checkins.parquet")
    ring = lambda a, b, c, d: [[a, b], [a, d], [c, d], [c, b], [a, b]]
    features = [
        (n, '{"type":"Feature","properties":{"GEOID":"%d"},"geometry":{"type":"Polygon","coordinates":[%s]}}' % (n, ring(*box)))
        for n, box in SQUARES.items()
    ]
    roads = [(n, "LINESTRING (" + ", ".join(f"{x} {y}" for x, y in line) + ")\troad") for n, line in ROADS.items()]
    for name, found in (("geojson_lines", features), ("wkt_lines", [*roads, (4, "POINT (1 1)\tx")])):
        lines = spark.createDataFrame([("f", n, text) for n, text in found], "file_name string, line_no long, line string")
        lines.write.parquet(f"{path}/{name}.parquet")
    return str(path), [(r[0], r[1], r[3], r[4], r[6]) for r in rows]


def steps(rows):
    per_user = defaultdict(list)
    for i, user, x, y, when in rows:
        per_user[user].append((when, i, x, y))
    return [(user, a, b) for user, events in per_user.items() for a, b in zip(sorted(events), sorted(events)[1:])]


def covering(x, y):
    return {n for n, (a, b, c, d) in SQUARES.items() if a <= x <= c and b <= y <= d}


def test_window_queries(spark, tmp_path):
    square = lambda a, b: f'{{"type":"Polygon","coordinates":[[[{a},{b}],[{a},{b + 1}],[{a + 1},{b + 1}],[{a + 1},{b}],[{a},{b}]]]}}'
    around = '{"type":"Polygon","coordinates":[[[-99,20],[-99,50],[-70,50],[-70,20],[-99,20]]]}'
    shapes = [square(-91.01, 29.01), square(-92, 30), square(-85, 35), around]
    lines = [("f", i, f'{{"type":"Feature","properties":{{}},"geometry":{g}}}') for i, g in enumerate(shapes)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{tmp_path}/geojson_lines.parquet")
    assert sorted(r.zone_line for r in search.range_query_intersects(spark, str(tmp_path)).collect()) == [0, 2, 3]
    points = [(1, 0.0, 0.0), (2, 4.0, 2.0), (3, 2.0, 4.1), (4, 2.0, 2.0), (5, None, 1.0), (6, float("nan"), 1.0)]
    at = spark.createDataFrame([(*p, START) for p in points], "checkin_id long, x double, y double, received_time timestamp")
    at.write.parquet(f"{tmp_path}/checkins.parquet")
    assert sorted(r.checkin_id for r in search.range_query_polygon(spark, str(tmp_path)).collect()) == [1, 2, 4]


def test_category_mix_and_home_zone(spark, folder):
    path, rows = folder
    per = Counter((user, n) for _, user, x, y, _ in rows for n in covering(x, y))
    mix = {(r.zone_line, r.category): r.n_checkins for r in zones.zone_category_mix(spark, path).collect()}
    assert mix == {(n, "bar"): sum(c for (_, z), c in per.items() if z == n) for n in {z for _, z in per}}
    for r in zones.user_home_zone(spark, path).collect():
        mine = {z: c for (u, z), c in per.items() if u == r.user_id}
        assert (-r.n_checkins, r.zone_line) == min((-c, z) for z, c in mine.items())
        assert r.n_total == sum(row[1] == r.user_id for row in rows)
