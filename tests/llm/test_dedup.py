"""Line, document and embedding dedup against brute force on small made-up rows."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from geolattice.llm.embedding_dedup import in_tiles, similar_vectors
from geolattice.llm.line_dedup import dedup_lines, dedup_passages
from geolattice.llm.minhash_dedup import near_duplicates

DOCS = "doc_id long, text string, emptied string"


def groups(ids, links):
    """Smallest id of each id's connected group."""
    of = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(of[a], of[b])
            changed |= of[a] != low or of[b] != low
            of[a] = of[b] = low
    return of


def test_line_runs_against_brute_force(spark):
    random.seed(3)
    pool = [" ".join([f"w{i}"] * random.randint(1, 9)) if i % 5 else "    " * (i % 2) for i in range(12)]
    docs = [(i, "\n".join(random.choice(pool) for _ in range(random.randint(0, 12))), "x") for i in range(60)]
    docs += [(100, None, "x"), (101, "", "x"), docs[5], (102, docs[5][1], "x"), (103, "a b\n" * 40, None)]
    docs += [(104, "\n" * 60, "x"), (105, "        return x\n" * 7, "x"), (106, "a\tb\n" * 40, "x")]
    least, seen, gone = 20, set(), defaultdict(set)
    for doc, text in sorted({(d, t) for d, t, _ in docs if t is not None}):
        lines = text.split("\n")
        for first in range(len(lines)):
            for last in range(first, len(lines)):
                run = tuple(lines[first : last + 1])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        gone[doc, text] |= set(range(first, last + 1))
                    seen.add(run)
    df = spark.createDataFrame(docs, DOCS).withColumn("before", F.col("text"))
    rows = dedup_lines(df, least).collect()
    assert len(rows) == len(docs) and gone
    for r in rows:
        if r.before is None:
            assert r.text is None and r.removed_lines == 0
            continue
        lost = gone[r.doc_id, r.before]
        assert r.text == "\n".join(line for i, line in enumerate(r.before.split("\n")) if i not in lost)
        assert r.removed_lines == len(lost)
    assert dedup_lines(df.limit(0)).count() == 0


def test_passage_inside_a_line(spark):
    random.seed(9)
    prose = lambda n: " ".join(f"w{random.randint(0, 5000)}" for _ in range(n))
    passage = prose(60)
    docs = [
        (1, f"{prose(30)} {passage} {prose(20)}\nend", "x"),
        (2, f" start of a line {passage} rest of it\nlast", "x"),
        (3, "a\tb " + passage.replace(" ", "\t") + "\nnext", "x"),
        (4, " ".join(passage.split()[:49]), "x"),
        (5, passage, "x"),
        (None, None, "x"),
    ]
    found = {r.doc_id: r for r in dedup_passages(spark.createDataFrame(docs, DOCS)).collect()}
    want = {1: docs[0][1], 2: " start of a line rest of it\nlast", 3: "a\tb \nnext", 4: docs[3][1], 5: "", None: None}
    assert {i: r.text for i, r in found.items()} == want
    assert [i for i, r in found.items() if r.emptied] == [5]


def test_passages_against_brute_force(spark):
    random.seed(11)
    parts = [[random.choice("abcdefgh") for _ in range(random.randint(3, 14))] for _ in range(9)]
    docs = [(i, " ".join(sum(random.choices(parts, k=random.randint(0, 8)), [])), "x") for i in range(50)]
    docs += [(60, "a b " * 20, "x"), docs[4]]
    least, seen, want = 12, set(), {}
    for doc, text in sorted({(d, t) for d, t, _ in docs}):
        words, gone = text.split(), set()
        for i in range(len(words) - least + 1):
            if (run := tuple(words[i : i + least])) in seen:
                gone |= set(range(i, i + least))
            seen.add(run)
        want[doc] = ([w for i, w in enumerate(words) if i not in gone], len(gone))
    df = spark.createDataFrame(docs, DOCS)
    rows = dedup_passages(df, least).collect()
    assert len(rows) == len(docs) and any(n for _, n in want.values())
    assert dedup_passages(df.limit(0), least).count() == 0
    assert all((r.text.split(), r.removed_words) == want[r.doc_id] for r in rows)


def test_deleted_lines_leave_no_gap_and_columns_may_clash(spark):
    lines = "\n".join(" ".join(f"w{i}.{j}" for j in range(20)) for i in range(3))
    rows = [(1, f"{lines}\nend", 1), (2, f"top\n{lines}\nrest", 2), (3, "\n" * 60, 3), (4, "    return x\n" * 7, 4)]
    df = spark.createDataFrame([(*r, r[2], r[2]) for r in rows], "doc_id long, text string, _runs int, first int, _hash int")
    found = {r.doc_id: r for r in dedup_passages(df).collect()}
    assert [found[i].text for i in (1, 2, 3, 4)] == [rows[0][1], "top\nrest", rows[2][1], rows[3][1]]
    assert (found[2].removed_words, found[2]._runs, found[2].first, found[2]._hash) == (60, 2, 2, 2)


def shingles(text, size):
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_documents_against_brute_force(spark):
    random.seed(5)
    word = lambda: f"w{random.randint(0, 5000)}"
    docs, base = [], [word() for _ in range(120)]
    for i in range(150):  # one family of edited copies, more than are compared pairwise
        text = list(base)
        for _ in range(random.choice((0, 1, 2, 3, 5, 8))):
            text[random.randrange(len(text))] = word()
        docs.append((i, " ".join(text), "x"))
    docs += [(200 + i, " ".join(word() for _ in range(random.randint(1, 40))), None) for i in range(60)]
    docs += [(300, None, "x"), (301, " \n", "x"), (302, "one two", "x"), (303, "ONE  two", "x"), docs[7]]
    sets = {d: shingles(t.lower() if t else t, 3) for d, t, _ in docs}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * max(1, len(sets[a] | sets[b]))
    ]
    want = groups(sets, links)
    df = spark.createDataFrame([*docs, (None, docs[0][1], "x")], DOCS)
    rows = near_duplicates(df, 3, 85).collect()
    assert len(rows) == len(docs) + 1
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id])
            assert r.kept == (r.component_id == r.doc_id)
    assert near_duplicates(df.limit(0)).count() == 0


def test_embeddings_against_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(150, 12))
    rows = np.concatenate([rows, rows[:60] + rng.normal(0, 0.1, (60, 12)), rows[:20] * 3, rows[:5]])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = groups(range(len(rows)), np.argwhere(near).tolist())
    data = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(900, None), (901, []), (902, [0.0] * 12), (903, [float("nan")] * 12), (904, [None] * 12), (None, data[0][1])]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    found = similar_vectors(df).collect()
    assert len(found) == len(data) + len(odd)
    for r in found:
        if r.vec_id is None or r.vec_id >= 900:
            assert (r.n_links, r.component_id, r.kept) == (0, r.vec_id, True)
        else:
            assert (r.n_links, r.component_id) == (near[r.vec_id].sum(), want[r.vec_id])
    assert similar_vectors(df.limit(0)).count() == 0


def test_embeddings_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr("geolattice.llm.embedding_dedup.LIST_ROWS", 16)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(400, 16))
    rows = np.concatenate([rows, rows[:200] + rng.normal(0, 0.4, (200, 16))])
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in similar_vectors(df).collect()}
    assert all(links[i] <= n for i, n in enumerate(near.sum(1)))
    assert sum(links.values()) >= 0.9 * near.sum()
    # Nearly every link here is between two vectors only, so both must have counted it.
    assert sum(links.values()) % 2 == 0


def test_embeddings_just_above_the_threshold_in_many_lists(spark, monkeypatch):
    monkeypatch.setattr("geolattice.llm.embedding_dedup.LIST_ROWS", 8)
    monkeypatch.setattr("geolattice.llm.embedding_dedup.FIT_ROWS", 1000)  # most vectors are new to the lists
    rng = np.random.default_rng(7)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1)[:, None]
    rows = unit(rng.normal(size=(2000, 64)))
    away = rng.normal(size=rows.shape)
    away = unit(away - (away * rows).sum(1)[:, None] * rows)
    rows = np.concatenate([rows, 0.901 * rows + np.sqrt(1 - 0.901**2) * away])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(df).collect()}
    assert found == {i: (1, i % 2000) for i in range(4000)}


def test_embeddings_are_sent_once_per_block(spark, monkeypatch):
    monkeypatch.setattr("geolattice.llm.embedding_dedup.BLOCK", 250)
    index = spark.range(1000).selectExpr("array(float(id)) AS v", "id", "1L AS copies", "id % 100 AS home")
    tiles = in_tiles(index, 1000)
    # As many copies as blocks, though there are 100 lists; every two vectors meet in one tile.
    assert tiles.count() == 4 * 1000
    assert tiles.select("tile").distinct().count() == 10
    assert {r["count"] for r in tiles.groupBy("id").count().collect()} == {4}


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(3, a), (5, a), (5, b), (None, c), (None, c), (7, c), (8, ""), (9, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, df, "").collect()
    assert sorted(map(tuple, left)) == [(3, a), (5, b), (7, c), (8, ""), (9, "")]
