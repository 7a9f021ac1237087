"""Validation and de-duplication of the raw check-in feed.

A check-in row is *bad* when its position is unusable: x or y null or not finite, x
outside [-180, 180] or y outside [-90, 90]. (0, 0) and swapped pairs are plausible
positions and pass. Among the good rows of one ``checkin_id`` the first arrival (least
``received_time``) is kept; rows tied on it are copies of each other.

De-duplication is an aggregation on ``checkin_id`` whose partial (map-side) step keeps
one candidate per id and task, so an id delivered many times, or a hot id, never sends
all of its copies to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import geometry as G
from ..functions.measures import utc_day

CHECKIN_COLUMNS = (
    "checkin_id", "user_id", "venue_id", "x", "y", "label", "checkin_time", "received_time", "note",
)


def bad_position_reason(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Null for a usable position, else a short reason."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return (
        F.when(x.isNull() | y.isNull(), F.lit("missing coordinate"))
        .when(~G.is_finite(x) | ~G.is_finite(y), F.lit("non-finite coordinate"))
        .when((x < -180) | (x > 180), F.lit("longitude out of range"))
        .when((y < -90) | (y > 90), F.lit("latitude out of range"))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with a ``reason`` column)."""
    tagged = raw.withColumn("_reason", bad_position_reason())
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def first_arrivals(good: DataFrame, key: str = "checkin_id", order: str = "received_time") -> DataFrame:
    """One row per ``key``: the one with the least ``order`` value.

    ``min`` over a struct led by ``order`` is a plain aggregate, so Spark combines
    candidates map-side before the shuffle on ``key``.
    """
    others = [c for c in good.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_best")
    return good.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in [order, *others]]).select(
        *good.columns
    )


def with_point_columns(df: DataFrame) -> DataFrame:
    """Add ``geom`` (the check-in point) and ``day`` (UTC date of ``checkin_time``)."""
    return df.withColumn("geom", G.point("x", "y")).withColumn("day", utc_day("checkin_time"))


def clean_checkins(raw: DataFrame) -> DataFrame:
    """The clean check-in table: valid positions, first arrival per id, plus geom and day."""
    good, _ = split_valid(raw.select(*CHECKIN_COLUMNS))
    return with_point_columns(first_arrivals(good))


def valid_points(raw: DataFrame) -> DataFrame:
    """Rows with non-null, finite x and y (no range check, repeats kept)."""
    return raw.filter(G.valid_point("x", "y"))
