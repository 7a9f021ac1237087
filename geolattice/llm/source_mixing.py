"""Mixing sources to target weights by Pfair scheduling.

Every source is a task that must get its weight's share of the output. Its blocks have
windows: block ``j`` of a source of weight ``w`` may not come before slot ``floor(j / w)``
and must come before slot ``ceil((j + 1) / w)``. Taking, slot by slot, the released block
with the earliest deadline meets every deadline, so at any point of the output each source
is less than one block away from its exact share.

With weights in whole parts of a period, the schedule repeats after each period. One
period is worked out once; every row then computes its own place from its number within
its source.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import rank_in_groups

PERIOD = 2000
BLOCK_ROWS = 16
TEMPER = 0.7


def tempered_weights(sizes: dict, power: float = TEMPER) -> dict:
    """Target weights that lift small sources: sizes to a power below one."""
    return {source: float(size) ** power for source, size in sizes.items()}


def whole_parts(weights: dict, period: int) -> dict:
    """Parts of a period, at least one each, as near to the weights as whole numbers go."""
    period = max(period, 2 * len(weights))
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    parts = {s: max(1, int(x)) for s, x in exact.items()}
    ranked = sorted(parts, key=lambda s: (parts[s] - exact[s], str(s)))
    while (short := period - sum(parts.values())) > 0:
        for source in ranked[:short]:
            parts[source] += 1
    while (over := sum(parts.values()) - period) > 0:
        for source in [s for s in reversed(ranked) if parts[s] > 1][:over]:
            parts[source] -= 1
    return parts


def schedule(parts: dict) -> list[tuple]:
    """(source, turn, slot, release, deadline) for each block of one period."""
    period = sum(parts.values())
    window = lambda s, turn: (turn * period // parts[s], -(-(turn + 1) * period // parts[s]))
    order = {s: i for i, s in enumerate(sorted(parts, key=str))}
    waiting = [(0, order[s], 0, s) for s in parts]
    heapq.heapify(waiting)
    ready, out = [], []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, rank, turn, source = heapq.heappop(waiting)
            heapq.heappush(ready, (window(source, turn)[1], rank, turn, source))
        deadline, rank, turn, source = heapq.heappop(ready)
        out.append((source, turn, slot, window(source, turn)[0], deadline))
        if turn + 1 < parts[source]:
            heapq.heappush(waiting, (window(source, turn + 1)[0], rank, turn + 1, source))
    return out


def mix_sources(
    df: DataFrame,
    weights: dict | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = BLOCK_ROWS,
    period: int = PERIOD,
) -> DataFrame:
    """All rows of ``df`` in mixed order, with their place in it.

    ``weights`` gives each source's target weight; without it, sources weigh by their row
    count to the power 0.7. A source that ``weights`` does not name weighs as much as the
    least one named. Null is a source. Rows of a source come in an order drawn by hash.
    No row is dropped or repeated: when a source runs out, its later slots stay empty and
    the others go on in proportion.

    Added columns (they replace columns of the same names): ``target_share``; ``slot``,
    ``release`` and ``deadline`` of the row's block; ``position``, which orders the rows
    and has gaps where a source has run out. The result is sorted by ``position``. The
    number of sources must fit on the driver; rows are never gathered.
    """
    added = ["target_share", "slot", "release", "deadline", "position"]
    df = df.drop(*(c for c in added if c in df.columns))
    sizes = {r[0]: r[1] for r in df.groupBy(source).count().collect()}
    if weights:
        least = min(weights.values())
        weights = {s: weights.get(s, least) for s in sizes}
    parts = whole_parts(weights or tempered_weights(sizes), period) if sizes else {}
    total = sum(parts.values())
    kind = df.schema[source].dataType.simpleString()
    # One row per slot of a period.
    plan = F.broadcast(
        df.sparkSession.createDataFrame(
            [(s, turn, parts[s], slot, release, end) for s, turn, slot, release, end in (schedule(parts) if parts else [])],
            f"_source {kind}, _turn long, _parts long, _slot long, _release long, _end long",
        )
    )
    ties = [F.col(key), F.xxhash64(*(c for c in df.columns if c != key))]
    ranked = rank_in_groups(df, source, F.xxhash64(F.col(key), F.lit("mix")), ties)
    ranked = ranked.withColumn("_block", F.floor(F.col("rank") / block_rows))
    # The join key holds the turn: which of the source's blocks in its period this is.
    shares = F.broadcast(
        df.sparkSession.createDataFrame(list(parts.items()), f"_named {kind}, _of long")
    )
    ranked = ranked.join(shares, F.col(source).eqNullSafe(F.col("_named")))
    placed = ranked.join(
        plan, F.col(source).eqNullSafe(F.col("_source")) & (F.col("_block") % F.col("_of") == F.col("_turn"))
    )
    past = F.floor(F.col("_block") / F.col("_parts")) * total
    return placed.select(
        *df.columns,
        (F.col("_parts") / F.lit(max(total, 1))).alias("target_share"),
        (past + F.col("_slot")).alias("slot"),
        (past + F.col("_release")).alias("release"),
        (past + F.col("_end")).alias("deadline"),
        ((past + F.col("_slot")) * block_rows + F.col("rank") % block_rows).alias("position"),
    ).orderBy("position")
