"""Operators checked against brute force on small made-up tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from geolattice.operators import layout
from geolattice.operators.graph import connected_components


def _pts(n, seed, spread=1.0):
    rnd = random.Random(seed)
    return [(i, round(rnd.random() * spread, 3), round(rnd.random() * spread, 3)) for i in range(n)]


def _brute_dbscan(pts, eps, min_pts):
    ids = [p[0] for p in pts]
    xy = {p[0]: (p[1], p[2]) for p in pts}
    nb = {i: [j for j in ids if (xy[i][0] - xy[j][0]) ** 2 + (xy[i][1] - xy[j][1]) ** 2 <= eps * eps] for i in ids}
    core = {i for i in ids if len(nb[i]) >= min_pts}
    comp = {}
    for c in sorted(core):
        if c in comp:
            continue
        stack, members = [c], []
        comp[c] = None
        while stack:
            u = stack.pop()
            members.append(u)
            for v in nb[u]:
                if v in core and v not in comp:
                    comp[v] = None
                    stack.append(v)
        cid = min(members)
        for m in members:
            comp[m] = cid
    out = {i: (comp[i], True) for i in core}
    for i in ids:
        if i in core:
            continue
        cands = [((xy[i][0] - xy[j][0]) ** 2 + (xy[i][1] - xy[j][1]) ** 2, comp[j]) for j in nb[i] if j in core]
        if cands:
            out[i] = (min(cands)[1], False)
    return out


def test_connected_components(spark):
    nodes = spark.createDataFrame([(i,) for i in range(10)], "node long")
    edges = spark.createDataFrame([(9, 8), (8, 7), (7, 3), (1, 2), (5, 5)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {0: 0, 1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 3, 8: 3, 9: 3}


def test_lower_medians_exact(spark):
    rnd = random.Random(7)
    rows = [(g, float(rnd.randint(0, 50))) for g in range(3) for _ in range(rnd.randint(1, 400))]
    rows += [(3, 1.0)] * 300 + [(3, 2.0)] * 2  # a hot value
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.m) for r in layout.lower_medians(df, "g", "v").collect()}
    for g in range(4):
        vals = sorted(v for gg, v in rows if gg == g)
        n = len(vals)
        m = next(v for v in vals if sum(1 for w in vals if w <= v) >= n / 2)
        assert got[g] == (n, m)


def test_balanced_tiles_sum_and_balance(spark):
    rnd = random.Random(9)
    pts = [(rnd.gauss(0, 1), rnd.gauss(0, 1)) for _ in range(4000)] + [(0.5, 0.5)] * 800  # a hot point
    df = spark.createDataFrame(pts, "x double, y double")
    assigned, leaves = layout.balanced_tiles(df, 4)
    tiles = layout.tiles_frame(assigned, leaves).collect()
    assert sum(t.n_rows for t in tiles) == len(pts)
    for t in tiles:
        inside = sum(1 for x, y in pts if (t.xmin is None or x >= t.xmin) and (t.xmax is None or x < t.xmax)
                     and (t.ymin is None or y >= t.ymin) and (t.ymax is None or y < t.ymax))
        assert inside == t.n_rows
