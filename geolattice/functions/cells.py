"""Polygons cut into grid cells, so that a join needs no test, or a short one, per point.

Whether a polygon covers a point follows from how many edges lie to its right: an odd number
does. For the points of one cell, an edge that passes right of the cell counts the same for all
of them between the heights of its ends. So a cell keeps only the edges that pass through it,
and upright ones beside it that stand for all edges further right.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

EDGE = "struct<m: int, ax: double, ay: double, bx: double, by: double>"
# Pairs of a point and an edge that are tested together: few enough for a processor's cache.
PAIRS_AT_ONCE = 50_000
CELLS = f"array<struct<cx: bigint, cy: bigint, whole: boolean, %s: boolean, edges: array<{EDGE}>>>"


def _runs(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) for every whole number from ``first`` to ``last`` of each row."""
    n = np.maximum(last - first + 1, 0)
    row = np.repeat(np.arange(len(n)), n)
    return row, first[row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]


class _Grid:
    """Numbers the cells of many boxes, box after box and row after row."""

    def __init__(self, boxes: np.ndarray):
        self.x0, self.y0, self.x1, self.y1 = boxes
        self.width = self.x1 - self.x0 + 1
        self.ends = np.cumsum(self.width * (self.y1 - self.y0 + 1))
        self.begins = self.ends - self.width * (self.y1 - self.y0 + 1)

    def number(self, box: np.ndarray, cx: np.ndarray, cy: np.ndarray) -> np.ndarray:
        return self.begins[box] + (cy - self.y0[box]) * self.width[box] + cx - self.x0[box]

    def cells(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Box, column and row of every cell."""
        box, at = _runs(np.zeros_like(self.ends), self.ends - self.begins - 1)
        return box, self.x0[box] + at % self.width[box], self.y0[box] + at // self.width[box]


def _boxes(edges: np.ndarray, starts: np.ndarray, size: float) -> np.ndarray:
    """First and last column and row of each run of edges, as x0, y0, x1, y1."""
    ax, ay, bx, by = edges
    low = [np.minimum.reduceat(np.minimum(*v), starts) for v in ((ax, bx), (ay, by))]
    high = [np.maximum.reduceat(np.maximum(*v), starts) for v in ((ax, bx), (ay, by))]
    return np.floor(np.array(low + high) / size).astype(np.int64)


def cut(polygon: np.ndarray, member: np.ndarray, edges: np.ndarray, size: float):
    """Cells of side ``size`` that polygons may cover, from their edges (ax, ay, bx, by).

    ``polygon`` and ``member`` number the polygon and its member of each edge, in rising order.
    Returns polygon, column, row and ``whole`` (all of the cell is covered) for each cell, in
    order of the polygons, then cell, member and ends of each edge to look at, in order of the
    cells. Cells are widened by a hair, so that rounding never drops a needed edge.
    """
    pad = size * 1e-6
    begins = lambda *keys: np.flatnonzero(np.concatenate([[True], np.any([k[1:] != k[:-1] for k in keys], axis=0)]))
    starts = begins(polygon, member)
    shape = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(polygon))))
    owner = np.cumsum(np.concatenate([[0], polygon[starts][1:] != polygon[starts][:-1]]))
    ax, ay, bx, by = edges
    # An outline that does not end where it starts can count for points anywhere left of it.
    chains = np.union1d(starts, np.flatnonzero((bx[:-1] != ax[1:]) | (by[:-1] != ay[1:])) + 1)
    stops = np.append(chains[1:], len(polygon)) - 1
    open_ends = (ax[chains] != bx[stops]) | (ay[chains] != by[stops])
    open_shape = np.isin(np.arange(len(starts)), shape[chains[open_ends]])
    whole_boxes = _boxes(edges, begins(polygon), size)
    wholes, parts = _Grid(whole_boxes), _Grid(np.where(open_shape, whole_boxes[:, owner], _boxes(edges, starts, size)))

    # Each edge in each row of cells it reaches, and the columns it passes there.
    first, last = (np.floor(v / size).astype(np.int64) for v in (np.minimum(ay, by) - pad, np.maximum(ay, by) + pad))
    e, cy = _runs(np.maximum(first, parts.y0[shape]), np.minimum(last, parts.y1[shape]))
    s, bottom, top = shape[e], cy * size - pad, (cy + 1) * size + pad
    rise = np.where(by == ay, np.inf, by - ay)[e]
    flat = np.isinf(rise)
    at = [np.where(flat, end, np.clip((line - ay[e]) / rise, 0, 1)) for end, line in ((0, bottom), (1, top))]
    xs = [ax[e] + t * (bx - ax)[e] for t in at]
    left = np.clip(np.floor((np.minimum(*xs) - pad) / size).astype(np.int64), parts.x0[s], parts.x1[s])
    right = np.clip(np.floor((np.maximum(*xs) + pad) / size).astype(np.int64), parts.x0[s], parts.x1[s])
    i, cx = _runs(left, right)
    found = [(s[i], cx, cy[i], edges[:, e[i]])]

    # Edges further right, as seen from the bottom of each cell.
    low, high = np.minimum(ay, by)[e], np.maximum(ay, by)[e]
    beyond = (low <= bottom) & (bottom < high) & (left > parts.x0[s])
    steps = np.bincount(parts.number(s, left - 1, cy)[beyond], minlength=parts.ends[-1])
    sums = np.append(np.cumsum(steps[::-1])[::-1], 0)
    box, column, row = parts.cells()
    odd = (sums[:-1] - sums[parts.number(box, parts.x1[box], row) + 1]) % 2 == 1

    # Within a cell that changes where such an edge ends, unless another goes on from there.
    ends = [(np.flatnonzero((bottom < v) & (v <= top)), v) for v in (low, high)]
    k, v = np.concatenate([at for at, _ in ends]), np.concatenate([v[at] for at, v in ends])
    order = np.lexsort((-left[k], v, cy[k], s[k]))
    k, v = k[order], v[order]
    if len(k):
        group = begins(s[k], cy[k], v)
        rank = np.arange(len(k)) - np.repeat(group, np.diff(np.append(group, len(k))))
        paired = np.append(rank[1:] > 0, False)
        until = np.where(paired, np.append(left[k][1:], 0), parts.x0[s[k]])
        leads = rank % 2 == 0
        i, cx = _runs(until[leads], left[k][leads] - 1)
        k, v = k[leads][i], v[leads][i]
        beside = (cx + 2) * size
        found.append((s[k], cx, cy[k], np.array([beside, v, beside, (cy[k] + 2) * size])))

    passed = open_shape[box]  # the box of such an outline decides too, so each point needs a look
    for f in found:
        passed[parts.number(*f[:3])] = True
    whole = np.zeros(wholes.ends[-1], bool)
    full = odd & ~passed
    whole[wholes.number(owner[box[full]], column[full], row[full])] = True
    k = np.flatnonzero(odd & passed)
    beside = (column[k] + 2) * size
    found.append((box[k], column[k], row[k], np.array([beside, (row[k] - 1) * size, beside, (row[k] + 2) * size])))

    s, cx, cy = (np.concatenate([f[i] for f in found]) for i in range(3))
    ends = np.concatenate([f[3] for f in found], axis=1)
    cell = wholes.number(owner[s], cx, cy)
    order = np.argsort(cell, kind="stable")
    order = order[~whole[cell[order]]]
    listed = whole.copy()
    listed[cell[order]] = True
    box, column, row = (v[listed] for v in wholes.cells())
    place = np.cumsum(listed) - 1
    return polygon[begins(polygon)][box], column, row, whole[listed], place[cell[order]], member[starts][s[order]], ends[:, order]


def _packed(shapes: int, owner, cx, cy, whole, name: str, flag, cell, member, ends) -> pa.Array:
    """A list of cells for each shape, from columns of cells in order of the shapes and of edges
    in order of the cells."""
    kind = pa.list_(pa.struct([("m", pa.int32()), *((c, pa.float64()) for c in ("ax", "ay", "bx", "by"))]))
    stops = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=len(owner)))])
    rows = pa.StructArray.from_arrays([pa.array(member.astype(np.int32)), *(pa.array(v) for v in ends)], fields=list(kind.value_type))
    listed = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), rows, type=kind)
    names = ["cx", "cy", "whole", name, "edges"]
    found = pa.StructArray.from_arrays([pa.array(cx), pa.array(cy), pa.array(whole), pa.array(flag), listed], names)
    per_shape = np.bincount(owner, minlength=shapes)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_shape)]), pa.int32()), found)


def polygon_cells(edges: str, size: float) -> Column:
    """Column: the cells that a polygon may cover, from its edge array. ``whole`` cells are
    covered everywhere; ``edges`` decide for the points of the others that lie in the
    polygon's box, by the even-odd rule for each member polygon; ``several`` tells that they belong to more than one member."""

    @F.arrow_udf(CELLS % "several")
    def cells(lists: pa.Array) -> pa.Array:
        flat = lists.flatten()
        polygon = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
        member, *ends = (np.asarray(flat.field(i)) for i in range(5))
        ends = np.array(ends, float).reshape(4, -1)
        if len(polygon):
            owner, cx, cy, whole, cell, member, ends = cut(polygon, member, ends, size)
        else:
            owner = cx = cy = cell = np.zeros(0, np.int64)
            whole = np.zeros(0, bool)
        several = np.zeros(len(owner), bool)
        several[cell[1:][(cell[1:] == cell[:-1]) & (member[1:] != member[:-1])]] = True
        return _packed(len(lists), owner, cx, cy, whole, "several", several, cell, member, ends)

    return cells(F.col(edges))


def covered(points: np.ndarray, row: np.ndarray, member: np.ndarray, edges: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Which points (x, y) lie on an edge of their row, or within one of its member polygons by the
    even-odd rule. The edges of row i are those from ``starts[i]`` up to ``stops[i]``. Edges of
    ``member`` 0 are counted at once, so rows with a single member should call it that."""
    p, e = _runs(starts[row], stops[row] - 1)
    (x, y), (ax, ay, bx, by) = points[:, p], edges[:, e]
    side = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
    on = (side == 0) & (x >= np.minimum(ax, bx)) & (x <= np.maximum(ax, bx)) & (y >= np.minimum(ay, by)) & (y <= np.maximum(ay, by))
    crossed = np.flatnonzero(((ay <= y) & (by > y) & (side > 0)) | ((by <= y) & (ay > y) & (side < 0)))
    found = np.zeros(len(row), bool)
    found[p[on]] = True
    number = member[e[crossed]]
    others = np.flatnonzero(number)
    found |= np.bincount(p[crossed[number == 0]], minlength=len(row)) % 2 == 1
    width = int(number.max(initial=0)) + 1
    keys, times = np.unique(p[crossed[others]] * width + number[others], return_counts=True)
    found[keys[times % 2 == 1] // width] = True
    return found


def covered_points(xs: Column, ys: Column, edges: Column, box: Column) -> Column:
    """Column: places in the arrays ``xs`` and ``ys`` of the points that lie in ``box`` and are
    covered by the polygon of ``edges``, as :func:`polygon_cells` gives them for a cell."""

    @F.arrow_udf("array<int>")
    def places(xs: pa.Array, ys: pa.Array, lists: pa.Array, boxes: pa.Array) -> pa.Array:
        counts, sizes = (np.asarray(a.value_lengths().fill_null(0)).astype(np.int64) for a in (xs, lists))
        points = np.array([np.asarray(a.flatten()) for a in (xs, ys)], float).reshape(2, -1)
        flat = lists.flatten()
        member, *ends = (np.asarray(flat.field(i)) for i in range(5))
        ends = np.array(ends, float).reshape(4, -1)
        owner = np.repeat(np.arange(len(lists)), sizes)
        mixed = np.zeros(len(lists), bool)
        mixed[owner[1:][(owner[1:] == owner[:-1]) & (member[1:] != member[:-1])]] = True
        member = np.where(mixed[owner], member, 0).astype(np.int64)
        row = np.repeat(np.arange(len(xs)), counts)
        x0, y0, x1, y1 = (np.asarray(boxes.field(c))[row] for c in ("xmin", "ymin", "xmax", "ymax"))
        x, y = points
        inside = np.flatnonzero((x >= x0) & (x <= x1) & (y >= y0) & (y <= y1))
        stops = np.cumsum(sizes)
        # So many points at a time that the table of points and edges stays small.
        turns = np.cumsum(sizes[row[inside]]) // PAIRS_AT_ONCE
        parts = np.split(inside, np.flatnonzero(np.diff(turns)) + 1)
        hits = np.concatenate([k[covered(points[:, k], row[k], member, ends, stops - sizes, stops)] for k in parts])
        offsets = np.concatenate([[0], np.cumsum(np.bincount(row[hits], minlength=len(xs)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array((hits - (np.cumsum(counts) - counts)[row[hits]]).astype(np.int32)))

    return places(xs, ys, edges, box)


def cells_near(member: np.ndarray, edges: np.ndarray, areal: bool, radius: float, size: float):
    """Cells of side ``size`` with points that may lie within ``radius`` of one shape.

    Returns column, row, ``whole`` (every point of the cell is near enough) and ``open`` (whether
    the shape covers a point must be tested too) for each cell, then cell and edge number of the
    edges to measure. Distances are those of the cell's centre, give or take half its diagonal.
    A point further than ``radius`` from all edges lies on the same side of them as the centre.
    """
    ax, ay, bx, by = edges
    half, pad = size * np.sqrt(0.5), (size + radius) * 1e-6
    low = [np.floor((min(a.min(), b.min()) - radius - pad) / size) for a, b in ((ax, bx), (ay, by))]
    high = [np.floor((max(a.max(), b.max()) + radius + pad) / size) for a, b in ((ax, bx), (ay, by))]
    columns, lines = (np.arange(int(a), int(b) + 1) for a, b in zip(low, high, strict=True))
    cx, cy = np.repeat(columns, len(lines)), np.tile(lines, len(columns))
    begins = np.flatnonzero(np.append(True, member[1:] != member[:-1]))
    chains = np.flatnonzero(np.concatenate([[True], (bx[:-1] != ax[1:]) | (by[:-1] != ay[1:]) | (member[1:] != member[:-1])]))
    stops = np.append(chains[1:], len(ax)) - 1
    unsure = areal and (half + pad >= radius or bool(((ax[chains] != bx[stops]) | (ay[chains] != by[stops])).any()))
    dx, dy = bx - ax, by - ay
    length = np.where((dx == 0) & (dy == 0), 1, dx * dx + dy * dy)
    found = []
    step = max(1, 500_000 // len(ax))
    for i in range(0, len(cx), step):
        x, y = ((v[i : i + step, None] + 0.5) * size for v in (cx, cy))
        t = np.clip(((x - ax) * dx + (y - ay) * dy) / length, 0, 1)
        away = np.hypot(x - ax - t * dx, y - ay - t * dy)
        whole = away.min(1) <= radius - half - pad
        if areal and not unsure:
            crossed = ((ay <= y) != (by <= y)) & ((dx * (y - ay) - dy * (x - ax) > 0) == (by > ay))
            whole |= (np.add.reduceat(crossed, begins, axis=1, dtype=np.int64) % 2 == 1).any(1)
        near = (away <= radius + half + pad) | unsure
        near[whole] = False
        found.append((whole, near.any(1) | whole, *np.nonzero(near)))
    whole, kept = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    cell = np.concatenate([f[2] + k * step for k, f in enumerate(found)])
    return cx[kept], cy[kept], whole[kept], np.full(kept.sum(), unsure), (np.cumsum(kept) - 1)[cell], np.concatenate([f[3] for f in found])


def near_cells(edges: str, areal: Column, radius: float, size: float) -> Column:
    """Column: the cells with points that may lie within ``radius`` of a shape, from its edge
    array. In ``whole`` cells all points do; ``edges`` are those to measure in the others."""

    @F.arrow_udf(CELLS % "open")
    def cells(lists: pa.Array, areas: pa.Array) -> pa.Array:
        flat = lists.flatten()
        member, *ends = (np.asarray(flat.field(i)) for i in range(5))
        ends = np.array(ends, float).reshape(4, -1)
        stops = np.cumsum(np.asarray(lists.value_lengths().fill_null(0)))
        found, count = [], 0
        for i, (stop, area) in enumerate(zip(stops, areas.to_pylist(), strict=True)):
            part = slice(stops[i - 1] if i else 0, stop)
            if part.start == part.stop:
                continue
            cx, cy, whole, unsure, cell, edge = cells_near(member[part], ends[:, part], bool(area), radius, size)
            found.append((np.full(len(cx), i), cx, cy, whole, unsure, cell + count, edge + part.start))
            count += len(cx)
        whole_numbers, flags = np.zeros(0, np.int64), np.zeros(0, bool)
        found.append((*[whole_numbers] * 3, flags, flags, whole_numbers, whole_numbers))
        owner, cx, cy, whole, unsure, cell, edge = (np.concatenate(c) for c in zip(*found, strict=True))
        return _packed(len(lists), owner, cx, cy, whole, "open", unsure, cell, member[edge], ends[:, edge])

    return cells(F.col(edges), areal)
