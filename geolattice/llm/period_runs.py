"""Periodic runs of words: stretches that repeat one sequence several times over.

A run with period q holds a Lyndon word of q words, its root, which is the longest Lyndon
word at its place under one of two orders of the vocabulary, the second being the first
turned round. Both arrays of longest Lyndon words come from the grouping phase of a suffix
sorter: positions start in one group per word; the greatest group is taken out again and
again, and each position left of a chain of its members moves to a group of its own, its
Lyndon word grown by theirs. No suffix array is needed. Each root is then extended both
ways by longest common extensions, which tables of equal blocks of 1, 2, 4, ... words answer.

Only words that may lie in a run are looked at: every word of a run stands again within one
period, and a run that repeats ``times`` times is ``times`` periods long.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

TIMES = 4
MIN_LENGTH = 6

RUNS = "array<struct<start: long, length: long, period: long>>"


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position."""
    n = len(ranks)
    length = [1] * n
    left, right = list(range(-1, n - 1)), list(range(1, n + 1))  # positions not yet taken out
    members: list[list[int]] = [[] for _ in range(int(ranks.max()) + 1)]
    for i, rank in enumerate(ranks.tolist()):
        members[rank].append(i)
    group = ranks.tolist()
    below = list(range(-1, len(members) - 1))  # the next smaller group of each
    above = [*range(1, len(members)), -1]
    top = len(members) - 1
    while top >= 0:
        present = sorted(i for i in members[top] if group[i] == top)
        chains: dict[int, int] = {}
        for i in present:  # left to right, so a chain's first member leads to what stands before it
            before, after = left[i], right[i]
            if before >= 0:
                right[before] = after
            if after < n:
                left[after] = before
            if before >= 0:
                chains[before] = chains.get(before, 0) + 1
        if chains:
            grown = length[present[0]]
            moves: dict[tuple[int, int], list[int]] = defaultdict(list)
            for i, times in chains.items():
                if group[i] != top:
                    moves[-times, group[i]].append(i)
                    length[i] += times * grown
            for (_, old), found in sorted(moves.items()):  # longest chains first, so they end up highest
                new = len(members)
                members.append(found)
                for i in found:
                    group[i] = new
                higher = above[old]
                below.append(old)
                above.append(higher)
                above[old] = new
                if higher >= 0:
                    below[higher] = new
        for i in present:
            group[i] = -1
        top = below[top]
        if top >= 0:
            above[top] = -1
    return np.array(length)


class CommonExtensions:
    """How far two positions of a sequence agree, to the right and to the left."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.levels = [np.unique(words, return_inverse=True)[1]]
        while 2 << (len(self.levels) - 1) <= self.n and len(np.unique(self.levels[-1])) < len(self.levels[-1]):
            reach = 1 << (len(self.levels) - 1)
            block = self.levels[-1].astype(np.int64)
            pairs = block[:-reach] * self.n + block[reach:]
            self.levels.append(np.unique(pairs, return_inverse=True)[1])

    def _extend(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        for level in [*range(len(self.levels) - 1, -1, -1)]:
            reach, blocks = 1 << level, self.levels[level]
            more = np.ones(len(a), bool)
            while more.any():
                shift = -found - reach if back else found
                i, j = a + shift, b + shift
                more = (np.minimum(i, j) >= 0) & (np.maximum(i, j) < len(blocks))
                more[more] = blocks[i[more]] == blocks[j[more]]
                found[more] += reach
        return found

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of what starts at ``a`` and at ``b``."""
        return self._extend(a, b, False)

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of what ends before ``a`` and before ``b``."""
        return self._extend(a, b, True)


def _likely_stretches(words: np.ndarray, times: int, min_length: int) -> list[tuple[int, int]]:
    """Stretches outside which no run can lie."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n + 1, n)
    apart = np.where(words[order[1:]] == words[order[:-1]], np.diff(order), n)
    nearest = np.full(n, n)
    nearest[order[1:]] = apart
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], apart)
    gap = nearest
    size = np.full(n, n)
    while True:
        inside = (gap * times <= size) & (size >= min_length)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        fresh = np.zeros(n, np.int64)
        fresh[inside] = np.repeat(ends - starts, ends - starts)
        if np.array_equal(fresh, size):
            return list(zip(starts.tolist(), ends.tolist()))
        size = fresh


def find_runs(words: np.ndarray, times: int = TIMES, min_length: int = MIN_LENGTH) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and period."""
    found = set()
    if len(words) < min_length:
        return []
    for begin, end in _likely_stretches(words, times, min_length):
        part = np.unique(words[begin:end], return_inverse=True)[1]
        extensions = CommonExtensions(part)
        for ranks in (part, part.max() - part):
            period = lyndon_lengths(ranks)
            at = np.flatnonzero(period * times <= len(part))
            period = period[at]
            start = at - extensions.backward(at, at + period)
            length = at + period + extensions.forward(at, at + period) - start
            runs = length >= np.maximum(min_length, times * period)
            found.update(zip((start[runs] + begin).tolist(), length[runs].tolist(), period[runs].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _word_numbers(words: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))


def collapse_runs(df: DataFrame, times: int = TIMES, min_length: int = MIN_LENGTH) -> DataFrame:
    """``df`` with its periodic runs of words, and its text with each run cut to one period.

    Words are separated by ASCII white space. A run is a stretch of at least ``min_length``
    words and ``times`` periods that no neighbouring word extends; its period is its
    smallest. A word that any run holds after that run's first period goes. All rows and
    other columns stay. Added (replacing columns of the same names): ``n_words`` long;
    ``runs`` array of struct<start, length, period> counted in words, by start and period;
    ``collapsed`` string, the words that stay, joined by one space. A null text has no words.
    """

    ship_package(df.sparkSession)

    def look(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = (text or "").encode("utf-8", "replace").split()
                runs = find_runs(_word_numbers(words), times, min_length)
                if runs:
                    change = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        change[start + period] += 1
                        change[start + length] -= 1
                    gone = np.cumsum(change[:-1]) > 0
                    kept = [w for w, out in zip(words, gone.tolist()) if not out]
                else:
                    kept = words
                parts = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                rows.append((len(words), parts, b" ".join(kept).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    found = F.pandas_udf(look, f"n_words long, runs {RUNS}, collapsed string")
    kept = [c for c in df.columns if c.lower() not in ("n_words", "runs", "collapsed")]
    held = F.struct(found("text").alias("found"))["found"]
    return df.select(*kept, held.alias("_found")).select(*kept, "_found.*")
