"""Near-duplicate embeddings by inverted lists and product quantisation.

Unit vectors are put into coarse lists by their nearest centre. What is left of a vector
after its centre is taken away is split into subspaces, each written as the number of a
codeword. A vector searches every list that may hold one of its near duplicates, by its
distance to the border of that list. Members are compared as their codewords say. The
quantisation error of each member is known, so by the triangle inequality this misses no
pair in a searched list; what it lets through is confirmed by the exact cosine in double
precision.

A vector may search most of the lists, so it is not sent to each of them. The vectors are cut
into large blocks in the order of their lists, and a task searches the lists of one block for
the vectors of another. Each vector is sent once per block, and memory stays bounded however
full a list is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import ship_package
from .tables import release, stored

SUBSPACES = 8
CODEWORDS = 64
FIT_ROWS = 16_384
LIST_ROWS = 512
MAX_LISTS = 4096
# Vectors of a block; smaller blocks where there would be fewer than WAYS of them.
BLOCK, LEAST_BLOCK, WAYS = 98_304, 2048, 6
# Vectors and members compared at a time.
SEARCHING, MEMBERS = 4096, 2048
# How far beyond the border between two centres a near duplicate may lie, in standard
# deviations of a displacement with a random direction.
SPREAD = 5.0


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centres of at most ``k`` groups of rows, by Lloyd's rounds from a fixed start."""
    k = min(k, len(rows))
    centres = rows[np.random.default_rng(3).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        near = nearest(rows, centres)
        count = np.bincount(near, minlength=k)
        total = np.stack([np.bincount(near, rows[:, d], k) for d in range(rows.shape[1])], 1)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half = (centres**2).sum(1) / 2
    return np.concatenate(
        [np.zeros(0, np.int64), *(np.argmax(rows[i : i + 4096] @ centres.T - half, 1) for i in range(0, len(rows), 4096))]
    )


class Quantiser:
    """Coarse centres and the codewords of each subspace of the residuals."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.width = -(-sample.shape[1] // SUBSPACES) * SUBSPACES  # padded with zeros
        sample = self.padded(sample)
        self.centres = k_means(sample, lists)
        left = sample - self.centres[nearest(sample, self.centres)]
        self.words = [k_means(part, CODEWORDS) for part in np.split(left, SUBSPACES, 1)]

    def padded(self, rows: np.ndarray) -> np.ndarray:
        return np.pad(rows, ((0, 0), (0, self.width - rows.shape[1])))

    def codes(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codeword numbers of residuals, and the distance each one is off by."""
        parts = np.split(left, SUBSPACES, 1)
        codes = [nearest(p, w) for p, w in zip(parts, self.words, strict=True)]
        off = sum(((p - w[c]) ** 2).sum(1) for p, w, c in zip(parts, self.words, codes, strict=True))
        return np.stack(codes, 1), np.sqrt(off)

    def decoded(self, home: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Vectors as their lists and codewords tell them."""
        return self.centres[home] + np.concatenate([words[codes[:, k]] for k, words in enumerate(self.words)], 1)

    def searched(self, rows: np.ndarray, home: np.ndarray, lists: np.ndarray, reach: float) -> np.ndarray:
        """Whether each row searches each of ``lists``, as a matrix: its own list, and those that
        may hold a vector within ``reach``. A list may hold one if its border with the own list
        is not further off than such a vector is likely to go."""
        size = (self.centres**2).sum(1)
        own, other = self.centres[home], self.centres[lists]
        away = size[lists] - 2 * rows @ other.T - (size[home] - 2 * (rows * own).sum(1))[:, None]
        apart = np.sqrt(np.maximum(size[lists] + size[home][:, None] - 2 * own @ other.T, 1e-18))
        near = away <= 2 * apart * reach * SPREAD / np.sqrt(self.width)
        return near | (home[:, None] == lists)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    return rows / np.sqrt((rows**2).sum(1))[:, None]


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    flat = pa.concat_arrays([c.flatten() for c in vectors.chunks]) if isinstance(vectors, pa.ChunkedArray) else vectors.flatten()
    return np.asarray(flat).reshape(len(vectors), -1)


def local_groups(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A group number for each row and column of a link matrix: equal where links lead
    from one to the other."""
    row = np.arange(len(links), dtype=np.int64)
    while True:
        column = np.where(links, row[:, None], len(links)).min(0)
        new = np.minimum(row, np.where(links, column[None], len(links)).min(1))
        if (new == row).all():
            return row, column
        row = new


def merged(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups that ``label`` names by their least member, joined where ``a`` is linked with ``b``."""
    while True:
        heads = label[a], label[b]
        if (heads[0] == heads[1]).all():
            return label
        for head in heads:
            np.minimum.at(label, head, np.minimum(*heads))
        while (label[label] != label).any():
            label = label[label]


def links_in_tile(q: Quantiser, table: pa.Table, least: float, reach: float) -> pa.Table:
    """Links between the vectors of two blocks, or within one. Each linked vector comes once,
    with its number of links here and ``other``, the head of its group: enough to join all
    that is linked."""
    tile, block = (np.asarray(table[c]) for c in ("tile", "block"))
    ids, copies, home = (np.asarray(table[c]) for c in ("id", "copies", "home"))
    vectors = matrix(table["v"])
    lower, upper = block.min(), block.max()
    within = tile[0] % 2 == 1  # of one block
    search, member = np.flatnonzero(block == lower), np.flatnonzero(block == upper)
    links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if not within and lower == upper:
        return pa.table({"id": ids[:0], "links": links[:0], "other": ids[:0]})
    member = member[np.argsort(home[member], kind="stable")]
    coded, bound = np.zeros((len(member), q.width), np.float32), np.zeros(len(member), np.float32)
    for i in range(0, len(member), SEARCHING):
        at = member[i : i + SEARCHING]
        rows = q.padded(unit_rows(vectors[at]))
        codes, off = q.codes(rows - q.centres[home[at]])
        told = q.decoded(home[at], codes)
        coded[i : i + SEARCHING] = told
        # The distance to a unit vector is at most reach + off where their product is at least this.
        bound[i : i + SEARCHING] = (1 + (told**2).sum(1) - (reach + off) ** 2 - 1e-4) / 2
    lists, starts = np.unique(home[member], return_index=True)
    stops = np.append(starts[1:], len(member))
    for i in range(0, len(search), SEARCHING):
        at = search[i : i + SEARCHING]
        unit = unit_rows(vectors[at])
        rows = q.padded(unit)
        asks = q.searched(rows, home[at], lists, reach)
        if within:  # of two lists only one searches the other
            asks &= home[at][:, None] <= lists
        rows, joined = rows.astype(np.float32), []
        for k in np.flatnonzero(asks.any(0)):
            asking = np.flatnonzero(asks[:, k])
            for j in range(starts[k], stops[k], MEMBERS):
                part = slice(j, min(j + MEMBERS, stops[k]))
                near = rows[asking] @ coded[part].T >= bound[part]
                some = np.flatnonzero(near.any(1))
                if not len(some):
                    continue
                a, b = asking[some], member[part][near[some].any(0)]
                linked = unit[a] @ unit_rows(vectors[b]).T >= least
                linked &= ids[at[a]][:, None] != ids[b]
                a, b = at[a[linked.any(1)]], b[linked.any(0)]
                if not len(a):
                    continue
                linked = linked[linked.any(1)][:, linked.any(0)]
                links[a] += linked @ copies[b]
                # Members of the own list search it too, if both are of one block.
                links[b] += (copies[a] * ~(within & (home[a] == lists[k]))) @ linked
                row, column = local_groups(linked)
                joined += [(a, a[row]), (b, a[column])]
        if joined:
            label = merged(label, *(np.concatenate(side) for side in zip(*joined, strict=True)))
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found], "other": ids[label[found]]})


def in_tiles(indexed: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows of an index, cut into blocks in the order of their lists, with one copy
    for each ``tile``: a pair of blocks, or one block alone."""
    blocks = max(-(-size // BLOCK), min(WAYS, -(-size // LEAST_BLOCK)))
    before = F.sum("n").over(Window.orderBy("home")) - F.col("n")
    places = indexed.groupBy("home").agg(F.count("*").alias("n")).select("home", "n", before.alias("before"))
    place = F.col("before") + F.pmod(F.xxhash64("id", "v"), "n")
    placed = indexed.join(F.broadcast(places), "home").withColumn("block", F.floor(place * blocks / size))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    number = F.least("block", "other") * blocks + F.greatest("block", "other")
    tile = number * 2 + (F.col("block") == F.col("other")).cast("long")
    return placed.withColumn("other", other).select(tile.alias("tile"), "block", "id", "v", "copies", "home")


def similar_vectors(df: DataFrame, least: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``df``: ``key``, ``n_links``, ``component_id``, ``kept``.

    Two vectors are linked when their cosine, in double precision, is at least ``least``.
    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest
    id that links lead to, the own one included; ``kept`` is true for that row alone.
    Vectors that are null, empty, zero, or hold null or non-finite numbers, those of
    another length than most, and rows without an id link with nothing and are kept.

    Lists and codewords are fitted on at most ``FIT_ROWS`` vectors, those whose id hashes
    lowest; every vector is indexed and searches. The number of lists follows the rows.
    """
    ship_package(df.sparkSession)
    sound = F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
        & F.col(key).isNotNull(),
        F.lit(False),
    )
    # Single precision stays as it is until vectors are compared.
    kind = "array<float>" if df.select(vector).dtypes[0][1] == "array<float>" else "array<double>"
    rows = df.select(F.col(key).alias("id"), F.col(vector).cast(kind).alias("v"), sound.alias("sound"))
    length = rows.filter("sound").groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    fits = F.col("sound") & (F.size("v") == (length["size"] if length else 0))
    # Equal vectors are one entry with a number of copies.
    entries = stored(rows.filter(fits).groupBy("v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    size = entries.count()
    if size == 0:
        alone = F.col("id").alias("component_id")
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    sample = entries.select("id", "v").orderBy(F.xxhash64("id"), "id").limit(FIT_ROWS).toPandas()
    quantiser = df.sparkSession.sparkContext.broadcast(
        Quantiser(unit_rows(np.array(sample["v"].tolist())), int(np.clip(size // LIST_ROWS, 1, MAX_LISTS)))
    )
    reach = float(np.sqrt(2 - 2 * least))  # of unit vectors with that cosine

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = quantiser.value
        for batch in batches:
            home = nearest(q.padded(unit_rows(matrix(batch["v"]))), q.centres)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home)], [*batch.schema.names, "home"])

    indexed = stored(entries.mapInArrow(listed, f"v {kind}, id long, copies long, home long"), "index")
    release(entries)
    found = stored(
        in_tiles(indexed, size).groupBy("tile").applyInArrow(
            lambda table: links_in_tile(quantiser.value, table, least, reach), "id long, links long, other long"
        ),
        "links",
    )
    edges = found.filter("id != other").select(F.col("id").alias("src"), F.col("other").alias("dst")).distinct()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    named = (
        indexed.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(nodes, edges).withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("v").alias("_v"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    return (
        rows.withColumn("w", F.when(fits, F.col("v")))
        .join(named, F.col("w") == F.col("_v"), "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(key), F.lit(True)))
    )
