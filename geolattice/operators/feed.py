"""Writing the clean check-in table: full ingest and batch-by-batch merge.

Both produce the same table: one row per ``checkin_id`` (its first arrival among rows
with a usable position) with ``geom`` and ``day``, stored as Parquet partitioned by
``day``; bad rows go to a quarantine table with their reason.

* :func:`ingest` rewrites the table from the whole feed. Running it again on the same
  input writes the same rows.
* :func:`merge_batch` inserts the rows of one arrival batch whose ``checkin_id`` is not
  yet in the table (an anti-join on the key), so merging a batch twice changes
  nothing, and a batch that was cut short by a failure can simply be merged again.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.measures import utc_day
from .cleaning import CHECKIN_COLUMNS, first_arrivals, split_valid, with_point_columns


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("day", F.col("day").cast("date"))


def ingest(raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Validate, de-duplicate and write the clean table and the quarantine; return the
    clean table as read back."""
    good, bad = split_valid(raw.select(*CHECKIN_COLUMNS))
    # Rebalanced on day, each day is a few files rather than one for every task.
    clean = with_point_columns(first_arrivals(good)).hint("rebalance", "day")
    clean.write.mode("overwrite").partitionBy("day").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)
    return _read_table(raw.sparkSession, clean_path)


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    clean_path: str,
    quarantine_path: str | None,
    batch_id: str,
    id_range: tuple[int, int] | None = None,
) -> None:
    """Merge one arrival batch into the clean table at ``clean_path``.

    Bad rows of the batch replace the quarantine partition ``batch=<batch_id>`` (skipped
    when ``quarantine_path`` is None because the caller wrote it already), so a repeated
    merge does not repeat them. Good rows keep their first arrival per id within the
    batch, and only ids absent from the table are appended. ``id_range`` (the batch's
    least and greatest checkin_id) narrows the scan of the table's ids to files whose
    Parquet statistics can hold them.
    """
    good, bad = split_valid(batch.select(*CHECKIN_COLUMNS))
    if quarantine_path is not None:
        _write_quarantine(bad.withColumn("batch", F.lit(batch_id)), quarantine_path)
    fresh = with_point_columns(first_arrivals(good))
    if _exists(spark, clean_path):
        # Only the key is read, with its type given, so no footer has to be inferred.
        known = spark.read.schema("checkin_id long, day date").parquet(clean_path).select("checkin_id")
        if id_range is not None:
            known = known.filter(F.col("checkin_id").between(int(id_range[0]), int(id_range[1])))
        fresh = fresh.join(known, "checkin_id", "left_anti")
    # Rebalancing on day lets adaptive execution coalesce a small batch into few files
    # (later merges list and read them) while still splitting a large one.
    out = fresh.select(*CHECKIN_COLUMNS, "geom", "day").hint("rebalance", "day")
    out.write.mode("append").partitionBy("day").parquet(clean_path)


def _write_quarantine(bad: DataFrame, path: str) -> None:
    (
        bad.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def merge_batches(spark: SparkSession, raw: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Split the feed into batches by UTC date of ``received_time`` and merge them in
    date order; return the final table.

    Validation needs no state, so the quarantine of every batch is written in one job
    (one partition per batch). The batch dates and id ranges, one row per day, are the
    only data collected to the driver; then each batch is merged with its own job.
    """
    arrival = utc_day("received_time")
    keyed = raw.withColumn("_batch", arrival)
    _, bad = split_valid(keyed.select(*CHECKIN_COLUMNS, "_batch"))
    _write_quarantine(bad.withColumn("batch", F.col("_batch").cast("string")).drop("_batch"), quarantine_path)
    batches = keyed.groupBy("_batch").agg(F.min("checkin_id").alias("lo"), F.max("checkin_id").alias("hi"))
    for row in batches.orderBy("_batch").collect():
        d = row["_batch"]
        # As a range of times, the day is pushed down to the scan of the feed.
        start = datetime.combine(d, time.min, timezone.utc)
        day = raw.filter((F.col("received_time") >= start) & (F.col("received_time") < start + timedelta(days=1)))
        merge_batch(spark, day, clean_path, None, d.isoformat(), (row["lo"], row["hi"]))
    if not _exists(spark, clean_path):
        empty = with_point_columns(raw.select(*CHECKIN_COLUMNS).limit(0))
        empty.write.mode("append").partitionBy("day").parquet(clean_path)
    return _read_table(spark, clean_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
