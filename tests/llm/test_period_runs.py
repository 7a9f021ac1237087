"""Periodic runs of words against brute force, on made-up word sequences."""

import random

import numpy as np

from geolattice.llm.period_runs import collapse_runs, find_runs, lyndon_lengths


def brute_lyndon(word):
    lengths = []
    for i in range(len(word)):
        parts = [word[i:j] for j in range(i + 1, len(word) + 1)]
        lengths.append(max(len(p) for p in parts if all(p < p[k:] for k in range(1, len(p)))))
    return lengths


def brute_runs(word, times, least):
    found = []
    for period in range(1, len(word) // times + 1):
        i = 0
        while i + period < len(word):
            start = i
            while i + period < len(word) and word[i] == word[i + period]:
                i += 1
            stretch = word[start : i + period]
            shorter = any(stretch[r:] == stretch[:-r] for r in range(1, period))
            if len(stretch) >= max(least, times * period) and not shorter:
                found.append((start, len(stretch), period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths():
    random.seed(1)
    for _ in range(300):
        word = [random.randrange(3) for _ in range(random.randint(1, 14))]
        ranks = np.unique(word, return_inverse=True)[1]
        assert lyndon_lengths(ranks).tolist() == brute_lyndon(word)


def test_runs():
    random.seed(2)
    for _ in range(400):
        word = []
        for _ in range(random.randint(1, 6)):
            word += [random.randrange(3) for _ in range(random.randint(1, 5))] * random.randint(1, 7)
        for times, least in ((4, 6), (2, 2)):
            assert find_runs(np.array(word), times, least) == brute_runs(word, times, least)


def test_collapse(spark):
    rows = [
        (1, "a b c " * 5 + "d", "x"),
        (2, None, "x"),
        (3, "", "x"),
        (4, "one two three", None),
        (None, "ha\tha\nha ha  ha ha", "x"),
        (1, "a b c " * 5 + "d", "x"),
        (5, "é ü " * 60_000 + "end", "x"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, RUNS string")
    found = collapse_runs(df)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()))
    assert got == [
        (0, 6, [(0, 6, 1)], "ha"),
        (1, 16, [(0, 15, 3)], "a b c d"),
        (1, 16, [(0, 15, 3)], "a b c d"),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (4, 3, [], "one two three"),
        (5, 120_001, [(0, 120_000, 2)], "é ü end"),
    ]
    assert collapse_runs(df.limit(0)).count() == 0
