"""Clean table, batch merge and clustered layout: laws on made-up feeds and on the
odd data set (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from geolattice.operators import layout
from geolattice.operators.cleaning import clean_checkins
from geolattice.operators.feed import ingest, merge_batch, merge_batches
from geolattice.plans import inputs

from .conftest import rows_of

SCHEMA = ("checkin_id long, user_id long, venue_id long, x double, y double, label string,"
          " checkin_time timestamp, received_time timestamp, note string")


def _feed(spark):
    """A made-up feed: copies, a redelivery, late rows and bad positions."""
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    h = dt.timedelta(hours=1)
    rows = [
        (1, 10, None, -85.0, 33.0, "gym", t, t, None),
        (1, 10, None, -85.0, 33.0, "gym", t, t, None),  # exact copy
        (2, 11, 7, -86.0, 34.0, "Gas ", t, t + h, None),
        (2, 11, 7, -86.0, 34.0, "Gas ", t, t + 30 * h, None),  # redelivery a day later
        (3, 12, None, float("nan"), 34.0, None, t, t, None),  # bad: NaN
        (4, 12, None, None, 34.0, None, t, t, None),  # bad: missing x
        (5, 13, None, 0.0, 0.0, "bar", t, t + 50 * h, "late"),  # (0, 0) is not bad
        (6, 13, None, -181.0, 0.0, "bar", t, t, None),  # bad: longitude
        (5, 13, None, 0.0, 0.0, "bar", t, t + 80 * h, "late"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_ingest_rerun_and_quarantine(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _feed(spark)
    first = rows_of(ingest(raw, f"{out}/clean", f"{out}/q"))
    again = rows_of(ingest(raw, f"{out}/clean", f"{out}/q"))
    assert first == again
    ids = sorted(r[0] for r in first)
    assert ids == [1, 2, 5]
    by_id = {r[0]: r for r in first}
    assert by_id[2][7] == dt.datetime(2026, 3, 1, 13, 0, 0)  # earliest arrival kept
    q = spark.read.parquet(f"{out}/q").collect()
    assert sorted(r.checkin_id for r in q) == [3, 4, 6] and all(r.reason for r in q)


def test_merge_equals_ingest_and_remerge_is_noop(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = _feed(spark)
    merged = rows_of(merge_batches(spark, raw, f"{out}/clean", f"{out}/q"))
    assert merged == rows_of(clean_checkins(raw).select(*[c for c in merged and spark.read.parquet(f"{out}/clean").columns if c != "day"], "day"))
    day1 = raw.filter(F.to_date("received_time") == F.lit(dt.date(2026, 3, 1)))
    merge_batch(spark, day1, f"{out}/clean", f"{out}/q", "2026-03-01")
    assert rows_of(spark.read.parquet(f"{out}/clean")) == rows_of(spark.read.parquet(f"{out}/clean").dropDuplicates())
    assert spark.read.parquet(f"{out}/clean").count() == 3


def test_odd_clean_table_has_one_row_per_id(spark, data_root):
    clean = inputs.clean(spark, os.path.join(data_root, "odd"))
    assert clean.count() == clean.select("checkin_id").distinct().count()
    assert clean.filter(F.col("x").isNull() | F.isnan("x") | (F.abs("y") > 90)).count() == 0


def test_hilbert_key_steps_between_neighbours(spark):
    cells = [(i, j) for i in range(8) for j in range(8)]
    rows = [(i, j, (i + 0.3) / 7 * 360 - 180, (j + 0.3) / 7 * 180 - 90) for i, j in cells] + [(-1, -1, None, 1.0)]
    keys = spark.createDataFrame(rows, "i int, j int, x double, y double").select("i", "j", layout.hilbert_key("x", "y", 3).alias("k")).collect()
    path = [(r.i, r.j) for r in sorted((r for r in keys if r.k is not None), key=lambda r: r.k)]
    assert len(path) == 64 and all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(path, path[1:]))
