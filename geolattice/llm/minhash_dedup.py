"""Near-duplicate documents from bottom-k sketches of one hash function.

A document is the set of its word shingles, each a 64-bit hash. Hashes fall into classes
by their remainder, and the sketch retains the least few of every class. Inverted lists
are kept for the values retained of one class taken together: two sets of similarity ``s``
share such a key with probability ``s`` to the power ``PER_CLASS``, independently for each
class, so the chance that a pair at the threshold shares none of the ``CLASSES`` keys is
below one in a hundred million, while texts that merely share a passage rarely meet.

Texts with equal sets are one entry. Each list first compares its entries with its most
central one, which settles groups of copies in one comparison each. Only where a list still holds
entries of several groups are those outside its largest group compared with the rest, and
large families of edited copies are compared by their edits alone.
Each comparison estimates similarity from the union of the two sketches and then confirms
it on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from ..session import ship_package
from .tables import stored
from .text import WordTable, ascii_folded, mixed, word_hash, word_hashes

CLASSES = 36
PER_CLASS = 4
UNION_SKETCH = 64
# Standard deviations by which an estimate may fall short before a pair is given up.
SLACK = 7
# Entries that one head may own before they are compared by their edits.
FEW = 16


def shingle_set(text: str | None, size: int, table: WordTable) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``size`` words, A-Z in lower case. A
    text with fewer words is one shingle; one without words has none."""
    words = ascii_folded(text).split()
    table.trim()
    if not words:
        return np.zeros(0, np.int64)
    hashes = word_hashes(words, table)
    size = min(size, len(words))
    last = len(words) - size + 1
    out = hashes[:last]
    for step in range(1, size):
        out = mixed(out, hashes[step : step + last])
    return np.unique(out.view(np.int64))


def list_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per class that has values: a hash of its least ``PER_CLASS`` ones."""
    kind = (shingles.view(np.uint64) % np.uint64(CLASSES)).astype(np.uint8)
    order = np.argsort(kind, kind="stable")
    starts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
    held = np.flatnonzero(np.diff(starts))
    key = mixed(held.astype(np.uint64), np.uint64(CLASSES) - held.astype(np.uint64))
    for step in range(PER_CLASS):
        at = starts[held] + step
        has = at < starts[held + 1]
        key[has] = mixed(key[has], shingles[order[at[has]]].view(np.uint64))
    return key.view(np.int64)


def _list_array(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int64), *rows]))


def _sketcher(size: int):
    @F.arrow_udf("struct<n:long,digest:binary,keys:array<long>>")
    def sketched(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(word_hash)
        for batch in batches:
            counts, digests, keys = [], [], []
            for text in batch:
                shingles = shingle_set(text.as_py(), size, table)
                counts.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                keys.append(list_keys(shingles))
            columns = [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), _list_array(keys)]
            yield pa.StructArray.from_arrays(columns, ["n", "digest", "keys"])

    return sketched


def _shingler(size: int):
    @F.arrow_udf("array<long>")
    def shingled(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = WordTable(word_hash)
        for batch in batches:
            yield _list_array([shingle_set(t.as_py(), size, table) for t in batch])

    return shingled


def _near_sizes(a: str, b: str, percent: int) -> Column:
    """Sets can only be similar enough if their sizes are."""
    return (100 * F.col(a) >= percent * F.col(b)) & (100 * F.col(b) >= percent * F.col(a))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets reach the threshold."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    low_a, low_b = F.slice("set_a", 1, UNION_SKETCH), F.slice("set_b", 1, UNION_SKETCH)
    union = F.slice(F.array_sort(F.array_union(low_a, low_b)), 1, UNION_SKETCH)
    seen = F.size(F.array_intersect(F.array_intersect(union, low_a), low_b))
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / UNION_SKETCH) ** 0.5
    shared = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b")
    return both.filter(seen >= least * F.size(union)).filter(100 * shared >= percent * (total - shared)).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return connected_components(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct(), edges)


def _owners(headed: DataFrame) -> DataFrame:
    """(id, owner): the most central head among an entry's lists, where it owns many."""
    most = (
        headed.groupBy("id").agg(F.max(F.struct("head_met", "head")).alias("m")).select("id", F.col("m.head").alias("owner"))
    )
    large = most.groupBy("owner").agg(F.count("*").alias("owned")).filter(F.col("owned") > FEW).select("owner")
    return most.join(large, "owner")


def _alike_edits(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs among the entries of one owner that may be linked though not both are linked
    to the owner.

    Copies edited in different places share most of their text, so their texts are no
    help in telling them apart; their edits are. An entry's edits are the shingles that
    only it or only the owner has, and two entries differ in exactly the edits that they
    do not share. Two linked entries that are not both linked to the owner must share
    edits, and with each entry's edits sorted from rare to common, one of them lies among
    the first few of both: up to half the difference allowed for the one with fewer edits,
    up to all of it for the other.
    """
    own = sets.select("id", "shingles")
    base = sets.select(F.col("id").alias("owner"), F.col("shingles").alias("base"))
    edits = F.concat(F.array_except("shingles", "base"), F.array_except("base", "shingles"))
    edited = members.join(own, "id").join(base, "owner").select("owner", "id", "n", "group", edits.alias("edits"))
    each = edited.select("owner", "id", "n", "group", F.size("edits").alias("m"), F.explode("edits").alias("edit"))
    each = stored(each, "edits")
    common = each.groupBy("owner", "edit").agg(F.count("*").alias("users"))
    order = Window.partitionBy("owner", "id").orderBy("users", "edit")
    allowed = F.floor(F.col("n") * (100 - percent) / percent)
    first = (
        each.join(common, ["owner", "edit"])
        .withColumn("place", F.row_number().over(order))
        .filter((F.col("place") <= allowed + 1) & (F.col("users") > 1))
        .withColumn("early", F.col("place") <= F.floor(allowed / 2) + 1)
    )
    fewer = first.filter("early").select("owner", "edit", "id", "n", "group", "m")
    more = first.select("owner", "edit", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "group", "m")))
    return (
        fewer.join(more, ["owner", "edit"])
        .filter((F.col("m") <= F.col("m2")) & (F.col("group") != F.col("group2")) & _near_sizes("n", "n2", percent))
        .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"))
    )


def near_duplicates(df: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``df``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when 100 times the shared shingles are at least ``percent``
    times the shingles of both together. ``component_id`` is the smallest ``doc_id`` that
    links lead to, the document's own included; ``kept`` is true for that document alone.
    Documents without words link with nothing. Rows that repeat an id count as one
    document that links by any of its texts. A row without an id is never linked: its
    ``component_id`` is null and it is kept.
    """
    ship_package(df.sparkSession)
    sketch = _sketcher(shingle_words)(F.col("text"))
    docs = stored(df.select("doc_id", sketch.alias("s")).select("doc_id", "s.*"), "sketches")
    # One entry per distinct set, named by the least id that has it.
    entries = (
        docs.filter(F.col("doc_id").isNotNull() & (F.col("n") > 0))
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n", "keys")).alias("e"))
        .select("digest", F.col("e.doc_id").alias("id"), "e.n", "e.keys")
    )
    listed = entries.select("id", "n", F.explode("keys").alias("key"))
    shared = listed.groupBy("key").agg(F.count("*").alias("size")).filter(F.col("size") > 1)
    lists = stored(listed.join(shared, "key"), "lists")
    # The entry that meets most others heads a list: in a group of edited copies, that is
    # the text they were made from, or the nearest to it.
    met = lists.groupBy("id").agg(F.sum("size").alias("met"))
    heads = (
        lists.join(met, "id")
        .groupBy("key")
        .agg(F.max(F.struct("met", "id", "n")).alias("head"))
        .select("key", F.col("head.id").alias("head"), F.col("head.n").alias("head_n"), F.col("head.met").alias("head_met"))
    )
    partners = lists.select("id").distinct()
    sets = stored(
        df.select(F.col("doc_id").alias("id"), "text").join(partners, "id").select(
            "id", _shingler(shingle_words)(F.col("text")).alias("shingles")
        ),
        "shingles",
    )
    with_head = (
        lists.join(heads, "key")
        .filter((F.col("id") != F.col("head")) & _near_sizes("n", "head_n", percent))
        .select(F.least("id", "head").alias("a"), F.greatest("id", "head").alias("b"))
        .distinct()
    )
    links = stored(_linked(with_head, sets, percent), "head-links")
    # What is already connected needs no further comparison.
    group = _components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    owner = _owners(lists.join(heads, "key"))
    grouped = stored(
        lists.select("key", "id", "n")
        .join(group, "id", "left")
        .join(owner, "id", "left")
        .withColumn("group", F.coalesce("group", "id"))
        .withColumn("tag", F.struct(F.col("owner").isNotNull().alias("owned"), F.coalesce("owner", "group").alias("by"))),
        "grouped",
    )
    members = grouped.filter(F.col("owner").isNotNull()).select("owner", "id", "n", "group").distinct()
    mixed_lists = (
        grouped.groupBy("key", "tag")
        .agg(F.count("*").alias("size"))
        .groupBy("key")
        .agg(F.max(F.struct("size", "tag")).alias("top"), F.count("*").alias("tags"))
        .filter(F.col("tags") > 1)
        .select("key", F.col("top.tag").alias("top"))
    )
    open_lists = grouped.join(mixed_lists, "key")
    left = open_lists.filter(F.col("tag") != F.col("top")).select("key", "id", "n", "group", "tag")
    right = open_lists.select("key", *(F.col(c).alias(f"{c}2") for c in ("id", "n", "group", "tag")))
    across = (
        left.join(right, "key")
        .filter((F.col("group") != F.col("group2")) & (F.col("tag") != F.col("tag2")) & _near_sizes("n", "n2", percent))
        .select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"))
        .union(_alike_edits(members, sets, percent))
        .distinct()
        .join(links, ["a", "b"], "left_anti")
        .join(with_head, ["a", "b"], "left_anti")
    )
    components = _components(stored(links.unionByName(_linked(across, sets, percent)), "links"))
    named = (
        entries.select("digest", "id")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("digest", F.coalesce("component", "id").alias("component"))
    )
    whole = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        docs.select("doc_id", "n", "digest")
        .join(named, "digest", "left")
        .select("doc_id", F.col("n").alias("n_shingles"), whole.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)))
    )
