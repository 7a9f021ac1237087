"""Shards of equal size by consistent hashing with bounded loads.

Shards stand on a ring at many virtual nodes. A row belongs to the next node clockwise
from its own place; when that shard is full it goes on clockwise to the next one with
room. Capacities add up to exactly the number of rows, so shard sizes differ by one row
at most, and only the rows over a shard's capacity leave their own shard.

The ring has a fixed number of places. Rows are counted per place, the walk round the
ring is done on these counts alone, and each row then finds its shard from its number
within its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PLACES = 1 << 14
NODES_PER_SHARD = 64


def ring_nodes(spark: SparkSession, shards: int) -> list[int]:
    """The shard that owns each place: that of the next virtual node clockwise."""
    nodes = (
        spark.range(shards * NODES_PER_SHARD)
        .select((F.col("id") % shards).alias("shard"), F.pmod(F.xxhash64("id", F.lit("node")), PLACES).alias("place"))
        .groupBy("place")
        .agg(F.min("shard").alias("shard"))
        .collect()
    )
    at = {r.place: r.shard for r in nodes}
    owner = [0] * PLACES
    near = at[min(at)]
    for place in range(PLACES - 1, -1, -1):
        near = owner[place] = at.get(place, near)
    return owner


def share_out(counts: dict[int, int], owner: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(place, first rank, end rank, shard, first slot) for the rows of every place."""
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled = [0] * shards
    flows, over = [], []

    def put(place: int, first: int, end: int, shard: int) -> int:
        taken = min(end - first, room[shard] - filled[shard])
        if taken:
            flows.append((place, first, first + taken, shard, filled[shard]))
            filled[shard] += taken
        return first + taken

    for place in sorted(counts):
        rest = put(place, 0, counts[place], owner[place])
        if rest < counts[place]:
            over.append((place, rest))
    for place, first in over:
        at = place
        while first < counts[place]:
            first = put(place, first, counts[place], owner[at])
            at = (at + 1) % len(owner)
    return flows


def assign_shards(df: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot``.

    ``size`` is the text's UTF-8 bytes plus one, ``text_crc32`` its unsigned checksum
    (a null text counts as empty), ``slot`` the row's number within its shard, without
    gaps from 0. Rows that repeat a key, or have none, are placed by their text as well,
    so they spread like other rows. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = df.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    rows = rows.withColumn("place", F.pmod(F.xxhash64(key, "text_crc32"), PLACES))
    spark = df.sparkSession
    counts = {r.place: r["count"] for r in rows.groupBy("place").count().collect()}
    flows = share_out(counts, ring_nodes(spark, shards), shards)
    # At most one row per place and shard boundary, whatever the number of rows.
    plan = F.broadcast(
        spark.createDataFrame(flows, "at_place long, first long, end long, shard int, first_slot long")
    )
    numbered = Window.partitionBy("place").orderBy(F.xxhash64(key, F.lit("rank")), key, "text_crc32", "size")
    return (
        rows.withColumn("rank", F.row_number().over(numbered) - 1)
        .join(plan, (F.col("place") == F.col("at_place")) & F.col("rank").between(F.col("first"), F.col("end") - 1))
        .select(key, "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot"))
    )
