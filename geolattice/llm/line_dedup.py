"""Removal of repeated runs of lines, and of words within lines, by winnowing.

A window starts at a line and takes lines until it holds enough words; another ends at
the line in the same way. The least line hash in a window is its fingerprint. Two
documents that share a run of enough words share a whole window of it, and so are
guaranteed to share that window's fingerprint: only windows whose fingerprint stands in
more than one place can hold a repeat. Those are compared line by line, and since windows
reach from the fingerprint both ways, together they cover the run to both of its ends.
Every occurrence but the first goes.

``dedup_passages`` does the same with words in place of lines, and so finds whole lines as well
as passages that begin or end inside one: the fingerprint of a window of words is the least
hash of the shorter word runs in it. Only selected fingerprints and their places are
compared; matches are then extended word by word to both ends.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import free_shuffle_files, release, stored

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]"
WORD_ROOM = 1 << 31

# Rows equal in id and text count as one document, so they lose the same lines.
DOC = ["doc_id", "text_hash"]


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line, with its ``words``, and ``start`` and ``end``: words before and up to
    it, in units of ``WORD_ROOM``. Each line takes up one unit more, so that lines without
    a word have a place of their own."""
    split = docs.filter(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("pos", "line")
    )
    hashed = split.select(
        *DOC,
        "pos",
        F.unhex(F.md5(F.col("line").cast("binary"))).alias("hash"),
        F.regexp_count("line", F.lit(WORD + "+")).cast("long").alias("words"),
    )
    single = hashed.repartition(*DOC).dropDuplicates([*DOC, "pos"])
    room = F.col("words") * WORD_ROOM + 1
    return single.withColumn("end", F.sum(room).over(Window.partitionBy(*DOC).orderBy("pos"))).withColumn(
        "start", F.col("end") - room
    )


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The window that starts at each line and the one that ends there, if long enough."""
    onward = Window.partitionBy(*DOC).orderBy("start").rangeBetween(0, min_words * WORD_ROOM - 1)
    back = Window.partitionBy(*DOC).orderBy("end").rangeBetween(1 - min_words * WORD_ROOM, 0)
    measured = lines.select(
        *DOC,
        "pos",
        F.struct(
            F.collect_list("hash").over(onward).alias("hashes"),
            F.col("pos").alias("first"),
            F.max("pos").over(onward).alias("last"),
            F.sum("words").over(onward).alias("words"),
        ).alias("onward"),
        F.struct(
            F.collect_list("hash").over(back).alias("hashes"),
            F.min("pos").over(back).alias("first"),
            F.col("pos").alias("last"),
            F.sum("words").over(back).alias("words"),
        ).alias("back"),
    )
    return (
        measured.select(*DOC, F.explode(F.array("onward", "back")).alias("w"))
        .filter(F.col("w.words") >= min_words)
        .select(
            *DOC,
            F.col("w.first").alias("first"),
            F.col("w.last").alias("last"),
            F.array_min("w.hashes").alias("fingerprint"),
            (F.col("w.first") + F.array_position("w.hashes", F.array_min("w.hashes")) - 1).alias("at"),
            F.struct(F.xxhash64("w.hashes").alias("a"), F.hash("w.hashes").alias("b")).alias("content"),
        )
    )


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, runs): where each document repeats what stands earlier.

    ``runs`` are sorted and disjoint ranges of line numbers from 0, both ends included.
    Earlier means a smaller id, or the same document further up.
    """
    lines = stored(_lines(docs), "lines")
    windows = _windows(lines, min_words)
    place = F.struct(*DOC, "at")
    shared = (
        windows.groupBy("fingerprint")
        .agg(F.min(place).alias("least"), F.max(place).alias("most"))
        .filter(F.col("least") != F.col("most"))
        .select("fingerprint")
    )
    likely = windows.join(shared, "fingerprint", "left_semi").select(*DOC, "first", "last", "content")
    runs = stored(_merged(_later(likely).select(*DOC, "first", "last")), "line-runs")
    release(lines)
    return runs


def _later(windows: DataFrame) -> DataFrame:
    """The windows whose content stands earlier."""
    origin = F.struct(*DOC, "first")
    source = (
        windows.groupBy("content")
        .agg(F.min(origin).alias("origin"), F.max(origin).alias("latest"))
        .filter(F.col("origin") != F.col("latest"))
        .select("content", "origin")
    )
    return windows.join(source, "content").filter(origin != F.col("origin"))


def _merged(ranges: DataFrame) -> DataFrame:
    """(doc_id, text_hash, runs): overlapping ranges of a document joined into one."""
    before = Window.partitionBy(*DOC).orderBy("first", "last")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (
        ranges.withColumn("new", F.coalesce(F.col("first") > reach, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*DOC, "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*DOC)
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )


def dedup_lines(df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``df`` with later repeats of line runs deleted from ``text``.

    A line goes if it lies in a run of whole lines, of at least ``min_words`` words, that
    also stands earlier: in a document with a smaller ``doc_id``, or further up in the
    same one. Lines are equal when all their characters are. A null text stays null; a
    null id counts as the smallest. All rows and other columns stay. Added (replacing
    columns of the same names): ``removed_lines`` long; ``emptied`` boolean, true where
    nothing with a word is left of a text that lost lines.
    """
    # One flag per line up to the last run; lines beyond it have none and stay. Made before
    # the join, so that it is worked out once per document and not once per line.
    gone = F.flatten(
        F.transform(
            "runs",
            lambda run, i: F.concat(
                F.array_repeat(F.lit(False), run["first"] - F.coalesce(F.get("runs", i - 1)["last"] + 1, F.lit(0))),
                F.array_repeat(F.lit(True), run["last"] - run["first"] + 1),
            ),
        )
    )
    runs = repeated_runs(df.select("doc_id", "text"), min_words).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), gone.alias("_gone")
    )
    df = df.drop(*(c for c in ("removed_lines", "emptied") if c in df.columns))
    joined = df.join(runs, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    left = F.array_join(
        F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.get("_gone", i), F.lit(False))), "\n"
    )
    removed = F.size(F.filter("_gone", lambda line: line))
    cleaned = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
    return cleaned.select(
        *df.columns,
        F.greatest(removed, F.lit(0)).cast("long").alias("removed_lines"),
        F.coalesce(F.col("_gone").isNotNull() & ~F.col("text").rlike(WORD), F.lit(False)).alias("emptied"),
    )


def _rolled(table: DataFrame, source: str, into: str, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Add array ``into``: ``combine`` over each run of ``width`` items of array ``source``.

    Runs double in length with each step, and the last step overlaps two of them, so a run of
    50 items takes six steps. ``combine`` may therefore meet an item more than once.
    """
    table, size = table.withColumn(into, F.col(source)), 1
    while size < width:
        step = min(size, width - size)
        onward = F.slice(into, step + 1, F.greatest(F.size(into), F.lit(1)))
        paired = F.slice(into, 1, F.greatest(F.size(into) - step, F.lit(0)))
        table, size = table.withColumn(into, F.zip_with(paired, onward, combine)), size + step
    return table


def _word_hashes(text: str) -> Column:
    return F.transform(F.array_remove(F.split(text, SPACE + "+"), ""), lambda word: F.xxhash64(word))


def _hashed_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` with ``grams``: the hashes of all word runs a third as long as a window."""
    words = docs.withColumn("words", _word_hashes("text")).drop("text")
    return _rolled(words, "words", "grams", max(1, min_words // 3), lambda a, b: F.xxhash64(a, b)).drop("words")


def _window_hash(i: Column, min_words: int) -> Column:
    """Hash of the window at word ``i``, from shorter runs that together cover it."""
    short = max(1, min_words // 3)
    return F.xxhash64(*(F.get("grams", i + o) for o in (*range(0, min_words - short, short), min_words - short)))


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """The selected fingerprints with their places, one row each.

    The fingerprint of a window of ``min_words`` words is the least hash of the shorter runs
    in it, the first of equal ones. Windows that follow each other mostly share theirs:
    ``first`` and ``last`` are the first words of the first and last such window, and
    ``content`` hashes all words of these windows.
    """
    reach = min_words - max(1, min_words // 3) + 1
    prints = _rolled(_hashed_runs(docs, min_words), "grams", "prints", reach, lambda a, b: F.least(a, b))
    before = lambda i: F.get("prints", i - 1)
    # The fingerprint moves on where another hash is least, or where its own run is left behind.
    moved = lambda least, i: (i == 0) | (least != before(i)) | (F.get("grams", i - 1) == before(i))
    begins = F.transform("prints", lambda least, i: F.when(moved(least, i), F.struct(least.alias("print"), i.alias("first"))))
    placed = prints.withColumn("begins", F.filter(begins, lambda b: b.isNotNull()))
    last = lambda j: F.coalesce(F.get("begins", j + 1)["first"], F.size("prints")) - 1
    described = lambda b, j: F.struct(
        b["print"].alias("print"),
        b["first"].alias("first"),
        last(j).alias("last"),
        F.xxhash64(_window_hash(b["first"], min_words), _window_hash(last(j), min_words), last(j) - b["first"]).alias("content"),
    )
    return placed.select(*DOC, F.explode(F.transform("begins", described)).alias("r")).select(*DOC, "r.*")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, text_hash, runs) as ``repeated_runs`` gives them, with ranges of word numbers.

    Fingerprints that stand in several places are joined with their places. Where the words
    all around one are the same as at an earlier place, the whole stretch is a repeat. Where
    they differ, the match ends nearby: one stretch of each kind is compared window by window,
    which extends the match to its last word on both sides. Copies thus cost one row for
    each stretch, and only the borders of matches one for each word.
    """
    docs = docs.filter(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    selected = stored(_stretches(docs, min_words), "fingerprints")
    shared = selected.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1")
    places = stored(selected.join(shared.select("print"), "print", "left_semi"), "shared-fingerprints")
    release(selected)
    free_shuffle_files(docs.sparkSession)

    place = F.struct(*DOC, "first")
    kinds = places.groupBy("print", "content").agg(
        F.min(place).alias("origin"), F.min(F.col("last") - F.col("first")).alias("more")
    )
    copies = places.join(kinds.select("print", "content", "origin"), ["print", "content"]).filter(place != F.col("origin"))
    whole = copies.select(*DOC, "first", (F.col("last") + min_words - 1).alias("last"))

    unlike = kinds.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1")
    borders = (
        kinds.join(unlike.select("print"), "print", "left_semi")
        .groupBy(F.col("origin.doc_id").alias("_id"), F.col("origin.text_hash").alias("_hash"))
        .agg(F.collect_list(F.struct("print", F.col("origin.first").alias("first"), "more")).alias("stretches"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    window = lambda i: F.struct(i.alias("first"), _window_hash(i, min_words).alias("words"))
    opened = (
        _hashed_runs(docs.join(borders, same), min_words)
        .withColumn("s", F.explode("stretches"))
        .select(*DOC, "s.print", F.explode(F.transform(F.sequence("s.first", F.col("s.first") + F.col("s.more")), window)).alias("w"))
        .select(*DOC, F.col("w.first").alias("first"), F.struct("print", "w.words").alias("content"))
    )
    windows = stored(opened, "border-windows")
    free_shuffle_files(docs.sparkSession)
    edges = _later(windows).select(*DOC, "first", (F.col("first") + min_words - 1).alias("last"))
    runs = stored(_merged(whole.unionByName(edges)), "word-runs")
    release(places, windows)
    free_shuffle_files(docs.sparkSession)
    return runs


def dedup_passages(df: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``df`` with later repeats of word runs deleted from ``text``, wherever in a line they
    begin and end.

    A word goes if it lies in a run of at least ``min_words`` words that also stands earlier:
    in a document with a smaller ``doc_id``, or further up in the same one. Spacing between
    words may differ. Lines that lie wholly in a deleted run go with their line breaks; other
    line breaks after a run stay. A null text stays null; a null id counts as the smallest.
    All rows and other columns stay. Added (replacing columns of the same names):
    ``removed_words`` long; ``emptied`` boolean, true where nothing with a word is left of a
    text that lost words.
    """
    runs = repeated_passages(df.select("doc_id", "text"), min_words).select(
        F.struct(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "runs").alias("_found")
    )
    names = [c for c in df.columns if c not in ("removed_words", "emptied")]
    # Under names of their own, so that no column of the input can clash.
    rows = df.select(F.struct(*names).alias("_doc"))
    same = F.col("_doc.doc_id").eqNullSafe(F.col("_found.id")) & (F.xxhash64("_doc.text") == F.col("_found.hash"))
    joined = rows.join(runs, same, "left").withColumn("_runs", F.col("_found.runs"))
    indent = F.regexp_extract("_doc.text", f"^{SPACE}*", 0)
    # Each word with the spacing after it.
    pieces = F.split(F.regexp_replace("_doc.text", f"^{SPACE}+", ""), f"(?<={SPACE})(?={WORD})")
    split = joined.withColumn("_pieces", F.when(F.col("_runs").isNotNull(), pieces))
    kept = lambda start, end: F.array_join(F.slice("_pieces", start + 1, F.greatest(end - start, F.lit(0))), "")
    after = lambda i: F.coalesce(F.get("_runs", i - 1)["last"] + 1, F.lit(0))
    begins_line = lambda run: (run["first"] == 0) | F.get("_pieces", run["first"] - 1).contains("\n")
    breaks = lambda run: F.regexp_replace(F.get("_pieces", run["last"]), r"[^\n]", "")
    left = F.transform(
        "_runs", lambda run, i: F.concat(kept(after(i), run["first"]), F.when(begins_line(run), "").otherwise(breaks(run)))
    )
    rest = kept(F.element_at("_runs", -1)["last"] + 1, F.size("_pieces"))
    text = F.when(F.col("_runs").isNull(), F.col("_doc.text")).otherwise(F.concat(indent, F.array_join(left, ""), rest))
    removed = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"] + 1)
    return split.select("_doc", text.alias("_text"), F.coalesce(removed, F.lit(0).cast("long")).alias("_removed")).select(
        *(F.col("_text").alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in names),
        F.col("_removed").alias("removed_words"),
        F.coalesce((F.col("_removed") > 0) & ~F.col("_text").rlike(WORD), F.lit(False)).alias("emptied"),
    )
