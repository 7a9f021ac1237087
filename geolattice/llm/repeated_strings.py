"""Removal of byte strings that stand in more than one place, by merged suffix orders.

Any two equal strings of ``length`` bytes hold the same least hash of their short grams, at
the same offset. So texts are cut into fragments around such least grams (anchors), wide
enough for every string that may belong to the anchor, and only fragments whose anchors
agree can share a string. These come from all parts of the corpus, each in the order of the
part it comes from. Their suffix orders are merged as Burrows-Wheeler transforms are: the
interleaving of the fragments starts in the given order and is refined by one preceding
byte at a time, a stable pass in which the length that neighbours have in common follows
from the pass before. Neighbours with ``length`` bytes in common are a repeated interval.
No suffix is compared with another, and none is sorted anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import free_shuffle_files, release, stored

LENGTH = 200
GRAM = 32
TASK_FRAGMENTS = 20_000
BLOCK = 1 << 19
SALT = 32
KEY = ["text_key", "size"]

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _keys(text: str) -> list[Column]:
    """Hash and length in bytes, which stand for a whole text."""
    return [F.xxhash64(text).alias("text_key"), F.octet_length(text).alias("size")]


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each position, by joining hashes of 8, 16, ... bytes."""
    raw = np.ascontiguousarray(data)
    hashes = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,)) * _MIX
    width = 8
    while width < GRAM:
        left, right = hashes[:-width], hashes[width:]
        hashes = ((left ^ (left >> np.uint64(32))) * _MIX + right) * _MIX
        width *= 2
    return hashes ^ (hashes >> np.uint64(31))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each stretch of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: len(values) - (width - reach)], values[width - reach :]) if width > reach else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are least in some string of ``length`` bytes."""
    at, found = [], []
    for start in range(0, max(len(data) - length + 1, 0), BLOCK):
        hashes = _gram_hashes(data[start : start + BLOCK + length - 1])
        width = length - GRAM + 1
        least = _sliding(hashes, width, np.minimum)
        # A gram is least in one of the strings around it if the greatest of their minima is its own.
        padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        chosen = np.flatnonzero(_sliding(padded, width, np.maximum) == hashes)
        at.append(chosen + start)
        found.append(hashes[chosen])
    if not at:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    position, first = np.unique(np.concatenate(at), return_index=True)
    return position, np.concatenate(found)[first]


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column in one array, and where each row begins."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets.astype(np.int64)


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per anchor, with a hash of the fragment around it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, begins = _text_bytes(batch.column("text"))
        position, found = anchors(data[begins[0] : begins[-1]], length)
        position += begins[0]
        row = np.searchsorted(begins, position, "right") - 1
        inside = position + GRAM <= begins[row + 1]
        row, position, found = row[inside], position[inside], found[inside]
        first = np.maximum(position - (length - GRAM), begins[row])
        last = np.minimum(position + length, begins[row + 1])
        # Where an end of the text cuts a fragment short is part of what it is.
        seed = (position - first) * (length + 1) + last - position
        view = memoryview(data)
        pieces = zip(first.tolist(), last.tolist(), seed.tolist())
        fragments = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b], s) for a, b, s in pieces), np.uint64, len(row))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(row)) for c in KEY),
                pa.array((position - begins[row]).astype(np.int32)),
                pa.array(found.view(np.int64)),
                pa.array(fragments.view(np.int64)),
            ],
            names=[*KEY, "at", "anchor", "fragment"],
        )


FRAGMENTS = pa.schema(
    [
        ("shard", pa.int64()),
        ("anchor", pa.int64()),
        ("fragment", pa.int64()),
        ("common", pa.bool_()),
        ("low", pa.int32()),
        ("high", pa.int32()),
        ("bytes", pa.binary()),
    ]
)


def _cut_fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor; zeros stand beyond the ends of a text. Strings that
    start from ``low`` to ``high`` lie within it."""
    before = length - GRAM
    for batch in batches:
        rows = []
        for key, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "wanted"))):
            padded = b"\0" * before + text + b"\0" * length
            for w in wanted:
                low, high = max(before - w["at"], 0), min(before, before + len(text) - w["at"] - length)
                piece = padded[w["at"] : w["at"] + before + length]
                rows.append((key, w["anchor"], w["fragment"], w["common"], low, high, piece))
            if len(rows) > TASK_FRAGMENTS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FRAGMENTS)], schema=FRAGMENTS)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FRAGMENTS)], schema=FRAGMENTS)


def merge_orders(
    groups: np.ndarray, table: np.ndarray, low: np.ndarray, high: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """First and last column, from ``low`` to ``high``, at which each row of ``table`` has a
    string of ``length`` bytes that another row of its group has at the same column
    (first > last: none).

    Rows of a group stand together. The order is that of the suffixes from the present
    column on; ``common`` holds how many bytes each has in common with the one before it.
    """
    n, width = table.shape
    columns = np.ascontiguousarray(table.T)
    order = np.arange(n)
    new_group = np.ones(n, bool)
    new_group[1:] = groups[1:] != groups[:-1]
    rank = np.cumsum(new_group) * 256  # keeps groups apart in each pass
    common = np.where(new_group, -1, 0)
    first, last = np.full(n, width), np.full(n, -1)
    for column in range(width - 1, -1, -1):
        symbol = rank + columns[column][order]
        if np.all(symbol[1:] >= symbol[:-1]):
            same = symbol[1:] == symbol[:-1]
            common[1:] = np.where(same, common[1:] + 1, np.where(new_group[1:], -1, 0))
        else:
            moved = np.argsort(symbol, kind="stable")
            sorted_symbol = symbol[moved]
            same = np.flatnonzero(sorted_symbol[1:] == sorted_symbol[:-1]) + 1
            # What two rows have in common is the least of all that stood between them.
            ends = np.stack([moved[same - 1] + 1, moved[same] + 1], 1).ravel()
            least = np.minimum.reduceat(np.append(common, 0), ends)[::2] if len(ends) else ends
            common = np.where(new_group, -1, 0)
            common[same] = least + 1
            order = order[moved]
        if column + length <= width:
            alike = common >= length
            alike[:-1] |= alike[1:]
            rows = order[alike]
            rows = rows[(low[rows] <= column) & (column <= high[rows])]
            first[rows] = column
            last[rows] = np.maximum(last[rows], column)
    return first, last


def _compare(key, rows: pa.Table, length: int) -> pa.Table:
    rows = rows.sort_by([("anchor", "ascending"), ("shard", "ascending")])
    pieces = rows.column("bytes").to_pylist()
    table = np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)
    low, high = rows.column("low").to_numpy(), rows.column("high").to_numpy()
    first, last = merge_orders(rows.column("anchor").to_numpy(), table, low, high, length)
    found = first <= last
    alike = rows.select(["anchor", "fragment"]).filter(pa.array(found))
    return alike.append_column("first", pa.array(first[found].astype(np.int32))).append_column(
        "last", pa.array(last[found].astype(np.int32))
    )


def _by_count(large: DataFrame, length: int) -> DataFrame:
    """The same for fragments of anchors too common for one task: their strings are counted."""
    strings = large.select("anchor", "fragment", "bytes", F.explode(F.sequence("low", "high")).alias("start"))
    string = F.substring("bytes", F.col("start") + 1, F.lit(length))
    hashed = strings.select(
        "anchor", "fragment", "start", F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b")
    )
    # Two anchors may both hold a string, so it counts once for each of them.
    same = ["anchor", "start", "a", "b"]
    shared = hashed.groupBy(*same).agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    return (
        hashed.join(shared, same, "left_semi")
        .groupBy("anchor", "fragment")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, task_fragments: int = TASK_FRAGMENTS) -> DataFrame:
    """(text_key, size, spans), stored: bytes of each text that lie in a string of ``length`` bytes
    which also starts anywhere else. ``spans`` are struct<start, end>, end exclusive, in any
    order, and may overlap. Rows equal in text have one entry."""
    texts = docs.filter(F.octet_length("text") >= length).select("doc_id", F.col("text").cast("binary").alias("text"), *_keys("text"))
    copies = texts.groupBy(*KEY).agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
    marks = texts.select(*KEY, "text").mapInArrow(
        lambda batches: _find_anchors(batches, length), "text_key long, size int, at int, anchor long, fragment long"
    )
    # Anchors that stand once are done with; copies of one text count as one place here.
    place = F.xxhash64("text_key", "at")
    shared = (
        marks.groupBy("anchor")
        .agg(F.min(place).alias("a"), F.max(place).alias("b"), F.min("fragment").alias("c"), F.max("fragment").alias("d"))
        .filter("a != b")
        .select("anchor", (F.col("c") != F.col("d")).alias("mixed"))
    )
    places = stored(marks.join(shared, "anchor"), "places")
    free_shuffle_files(docs.sparkSession)
    # Fragments equal as a whole repeat all their strings, and one of them stands for all.
    distinct = stored(
        places.groupBy("anchor", "fragment", "mixed").agg(
            F.count("*").alias("places"), F.min(F.struct(*KEY, "at")).alias("place")
        ),
        "distinct-fragments",
    )
    mixed = distinct.filter("mixed")
    common = mixed.groupBy("anchor").agg((F.count("*") > task_fragments).alias("common"))
    wanted = (
        mixed.join(common, "anchor")
        .groupBy("place.text_key", "place.size")
        .agg(F.collect_list(F.struct("place.at", "anchor", "fragment", "common")).alias("wanted"))
        .join(copies, KEY)
        .select(F.col("text_key").alias("_key"), F.col("size").alias("_size"), F.col("doc_id").alias("_id"), "wanted")
    )
    # One row stands for all copies of a text; the id among the keys spreads the copies over tasks.
    same = (F.col("text_key") == F.col("_key")) & (F.col("size") == F.col("_size")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    fragments = (
        texts.join(wanted, same)
        .select("text_key", "text", "wanted")
        .mapInArrow(
            lambda batches: _cut_fragments(batches, length),
            "shard long, anchor long, fragment long, common boolean, low int, high int, bytes binary",
        )
    )
    buckets = mixed.count() // task_fragments + 1
    merged = (
        fragments.filter("NOT common")
        .groupBy(F.pmod("anchor", F.lit(buckets)).alias("bucket"))
        .applyInArrow(lambda key, rows: _compare(key, rows, length), "anchor long, fragment long, first int, last int")
    )
    found = merged.unionByName(_by_count(fragments.filter("common"), length)) if common.filter("common").head(1) else merged
    before = length - GRAM
    results = distinct.select("anchor", "fragment", "places").join(found, ["anchor", "fragment"], "left").filter(
        "places > 1 OR first IS NOT NULL"
    )
    low = F.greatest(before - F.col("at"), F.lit(0))
    high = F.least(F.lit(before), before + F.col("size") - F.col("at") - length)
    first = F.when(F.col("places") > 1, low).otherwise(F.col("first"))
    last = F.when(F.col("places") > 1, high).otherwise(F.col("last"))
    start = F.col("at") - before
    spans = places.join(results, ["anchor", "fragment"]).select(
        *KEY, F.struct((start + first).alias("start"), (start + last + length).alias("end")).alias("span")
    )
    whole = copies.filter("n > 1").select(*KEY, F.struct(F.lit(0).alias("start"), F.col("size").alias("end")).alias("span"))
    result = stored(spans.unionByName(whole).groupBy(*KEY).agg(F.collect_set("span").alias("spans")), "repeated-spans")
    release(places, distinct)
    return result


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, runs = [], [], []
        for text, spans in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist()):
            pieces, end, n = [], 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if span[0] > end or not n:
                    pieces.append(text[end : span[0]])
                    n += 1
                end = max(end, span[1])
            text = text or b""
            pieces.append(text[end:])
            kept.append(b"".join(pieces))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        rest = [c for c in batch.schema.names if c not in ("_text", "_spans")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in rest), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=[*rest, "kept", "n_removed", "n_spans"],
        )


def remove_repeats(df: DataFrame, length: int = LENGTH, task_fragments: int = TASK_FRAGMENTS) -> DataFrame:
    """(doc_id, n_bytes, kept, n_removed, n_spans) for each row of ``df``, which has ``doc_id``
    and ``text``; other columns are left out.

    Texts are their UTF-8 bytes. A byte goes if a string of ``length`` bytes around it also
    starts anywhere else, in another row or the same one, so no copy stays. Strings never
    cross rows and are judged before anything is removed. ``kept`` is binary, as a cut may
    part a character. A null text is empty; an id may be null or repeat; a text shorter than
    ``length`` stays whole. ``task_fragments`` bounds what one task compares, not the result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    ship_package(df.sparkSession)
    docs = df.select("doc_id", "text")
    spans = repeated_spans(docs, length, task_fragments)
    free_shuffle_files(df.sparkSession)
    salted = spans.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALT - 1))))
    ids = docs.select("doc_id", *_keys("text")).distinct().withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALT)).cast("int"))
    by_row = ids.join(salted, [*KEY, "salt"]).select(F.col("doc_id").alias("_id"), *(F.col(c).alias(f"_{c}") for c in KEY), "spans")
    keyed = docs.select("*", *_keys("text"))
    joined = keyed.join(
        by_row, [F.col("doc_id").eqNullSafe(F.col("_id")), *(F.col(c) == F.col(f"_{c}") for c in KEY)], "left"
    ).select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
             F.col("text").cast("binary").alias("_text"), F.col("spans").alias("_spans"))
    id_type = df.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(_cut, f"doc_id {id_type}, n_bytes long, kept binary, n_removed long, n_spans long")
