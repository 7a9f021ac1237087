"""Repeated byte strings against brute force, on made-up texts."""

import random
from collections import Counter

import pytest

from geolattice.llm.repeated_strings import remove_repeats


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), bytes(b for b, g in zip(d, gone) if not g), sum(gone), runs))
    return out


@pytest.mark.parametrize("task_fragments", [20_000, 3])
def test_against_brute_force(spark, task_fragments):
    random.seed(5)
    fresh = lambda n: "".join(random.choice("abcdefg hé\n") for _ in range(n))
    shared = [fresh(n) for n in (66, 70, 90, 150, 400)]
    texts = [None, "", "short", "x" * 500, "y" * 63, "y" * 64, "y" * 65, "ab" * 200]
    for _ in range(60):
        texts.append("".join(random.choice(shared) if random.random() < 0.5 else fresh(random.randint(0, 90)) for _ in range(5)))
    passage = fresh(300)
    texts += [fresh(20) + passage + fresh(20) for _ in range(30)]
    texts += [texts[12], texts[12], passage[:100], passage[150:], texts[20][:-1] + "!"]
    rows = [(i if i % 9 else None, t, "x") for i, t in enumerate(texts)]
    rows.append(rows[30])
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    got = remove_repeats(df, 64, task_fragments).collect()
    want = [(r[0], *b) for r, b in zip(rows, brute([r[1] for r in rows], 64))]
    key = lambda r: (r[0] or 0, r[1:])
    assert sorted(((r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in got), key=key) == sorted(want, key=key)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
