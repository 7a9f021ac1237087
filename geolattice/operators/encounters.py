"""Pairs of events close to each other in space and time."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.measures import EARTH_RADIUS_KM, haversine_km

CELL = 4  # cells are this many times as wide as the greatest distance


def _place(lon: str, lat: str) -> list[Column]:
    """Metres from the centre of the Earth along three axes. Straight lines through it are
    never longer than the way over ground, and know no border at longitude 180 or the poles."""
    r = EARTH_RADIUS_KM * 1000
    a, b = F.radians(lon), F.radians(lat)
    return [r * F.cos(b) * F.cos(a), r * F.cos(b) * F.sin(a), r * F.sin(b)]


def close_events(
    df: DataFrame, metres: float, seconds: float, *, who: str = "user_id", when: str = "checkin_time", lon: str = "x", lat: str = "y"
) -> DataFrame:
    """Pairs of events of two different ``who``, at most ``metres`` and ``seconds`` apart, both
    included: ``a`` and ``b``, structs of ``who``, ``when``, ``lon`` and ``lat``, the smaller
    ``who`` as ``a``.

    Space and time are one grid of wide cells. Events stand in their own cell as ``a``, and
    as ``b`` also in neighbour cells that begin within reach, mostly none.
    """
    event = F.struct(*(F.col(c).alias(n) for c, n in ((who, "who"), (when, "when"), (lon, "lon"), (lat, "lat"))))
    axes = [*((c, metres * 1.001) for c in _place(lon, lat)), (F.unix_micros(when) / 1e6, seconds)]
    names = [f"_k{i}" for i in range(len(axes))]
    cell = lambda value, reach: F.floor(value / (CELL * reach)).cast("long")
    left = df.select(event.alias("a"), *(cell(v, r).alias(n) for (v, r), n in zip(axes, names)))
    right = df.select(event.alias("b"), *(F.array(cell(v - r, r), cell(v + r, r)).alias(n) for (v, r), n in zip(axes, names)))
    corners = F.array_distinct(
        F.array(*(F.struct(*(F.col(n)[i].alias(n) for n, i in zip(names, pick))) for pick in itertools.product((0, 1), repeat=len(axes))))
    )
    right = right.select("b", F.explode(corners).alias("_c")).select("b", "_c.*")
    apart = F.abs(F.unix_micros("a.when") - F.unix_micros("b.when"))
    near = haversine_km(F.col("a.lon"), F.col("a.lat"), F.col("b.lon"), F.col("b.lat")) * 1000 <= metres
    pairs = left.join(right, names).filter((F.col("a.who") < F.col("b.who")) & (apart <= round(seconds * 1e6)))
    return pairs.filter(near).select("a", "b")
