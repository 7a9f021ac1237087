"""Table helpers: stored intermediate results, and row numbers within large groups."""

from __future__ import annotations

import gc

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table that later steps read more than once to the shared work folder, so
    that it is worked out once and outlives the executors that made it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.parquet(path)
    table._stored_at = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables made by ``stored``, once all that is worked out from them is written."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(table._stored_at)
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps. It does so once the driver's
    garbage collector finds that nothing refers to them, which may otherwise be long after."""
    gc.collect()
    spark._jvm.System.gc()


def rank_in_groups(df: DataFrame, group: str, order: Column, ties: list[Column], bits: int = 12) -> DataFrame:
    """Add ``rank``, counting from 0 in each group by ``order``, a 64-bit hash.

    The range of the hash is cut into buckets by its first ``bits`` bits. Rows are numbered within their bucket and
    moved on by the rows in the buckets before it, which a small table of counts gives, so
    a group that holds a third of all rows is spread over thousands of tasks. Rows equal
    in the hash are numbered by ``ties``. A null group is a group.
    """
    df = df.withColumn("_hash", order).withColumn("_bucket", F.shiftright("_hash", 64 - bits))
    counts = df.groupBy(F.col(group).alias("_group"), F.col("_bucket").alias("_b")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    inside = Window.partitionBy(group, "_bucket").orderBy("_hash", *ties)
    return (
        df.withColumn("_row", F.row_number().over(inside))
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("rank", F.col("_before") + F.col("_row") - 1)
        .drop("_hash", "_bucket", "_group", "_b", "_before", "_row")
    )
