"""Quality scores from a factorisation machine.

Features are the hashed words of a text (weighted by their share), statistics of its
structure, and its length. Besides a weight, each feature has a short vector; the dot
products of these vectors model every pair of features. The sum of all pairs comes from
``((sum v x)^2 - sum (v x)^2) / 2``, so a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log1p
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text import Adam, WordTable, held_in_worker, sigmoid

WORDS = 1 << 14  # hashed words; the structure statistics follow them
RANK = 6
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
MARKS = b"#*$%&|<>!=~^_{}[]@\\/+"
STATISTICS = 10
SIZE = WORDS + STATISTICS


def structure(data: bytes, words: list[bytes], distinct: int) -> list[float]:
    """Statistics of a text's structure, each between 0 and about 1."""
    n, size = max(1, len(words)), max(1, len(data))
    share = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    lines = data.split(b"\n")
    return [
        1.0,
        min(1.0, 5 * share(MARKS)),
        min(1.0, 2 * share(UPPER)),
        min(1.0, 5 * share(DIGITS)),
        distinct / n,
        min(1.0, sum(a == b for a, b in zip(words, words[1:], strict=False)) / n),
        1 - len(set(lines)) / len(lines),
        min(1.0, data.count(b"!!") / n),
        min(1.0, sum(map(len, words)) / n / 20),
        log1p(len(data)) / 20,
    ]


def features(text: str | None, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    ids, counts = np.unique(np.fromiter(map(table.__getitem__, words), np.int64, len(words)), return_counts=True)
    values = np.concatenate([counts / max(1, len(words)), structure(data, words, len(set(words)))])
    return np.concatenate([ids, np.arange(WORDS, SIZE)]), values


def hashed(word: bytes) -> int:
    return crc32(word) % WORDS


@dataclass(frozen=True)
class FactorisationMachine:
    bias: float
    weights: bytes  # float32, one per feature
    vectors: bytes  # float32, RANK per feature


def fit_quality(sample: list[tuple[str, int]], passes: int = 15, batch: int = 256) -> FactorisationMachine:
    """Fit on (text, label) rows by mini-batch Adam. With no rows, or one label only,
    every score is the share of label 1 (one half without rows)."""
    labels = np.array([y for _, y in sample], float)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    rng = np.random.default_rng(7)
    bias, weights, vectors = np.array([np.log(share / (1 - share))]), np.zeros(SIZE), rng.normal(0, 0.05, (SIZE, RANK))
    if len(set(labels.tolist())) < 2:
        vectors[:] = 0
    else:
        table = WordTable(hashed)
        rows = [features(t, table) for t, _ in sample]
        steps = [Adam(1, 0.02), Adam(SIZE, 0.02), Adam((SIZE, RANK), 0.02)]
        for _ in range(passes):
            order = rng.permutation(len(rows))
            for at in range(0, len(order), batch):
                part = order[at : at + batch]
                ids = np.concatenate([rows[i][0] for i in part])
                x = np.concatenate([rows[i][1] for i in part])
                start = np.cumsum([0, *(len(rows[i][0]) for i in part)])
                row = np.repeat(np.arange(len(part)), np.diff(start))
                vx = vectors[ids] * x[:, None]
                total = np.add.reduceat(vx, start[:-1])
                score = bias[0] + np.add.reduceat(weights[ids] * x, start[:-1])
                score += 0.5 * (total**2 - np.add.reduceat(vx**2, start[:-1])).sum(1)
                error = (sigmoid(score) - labels[part]) / len(part)
                slope = (error[row] * x)[:, None] * (total[row] - vx)
                bias -= steps[0].step(np.array([error.sum()]))
                weights -= steps[1].step(np.bincount(ids, error[row] * x, SIZE) + 1e-5 * weights)
                slopes = np.stack([np.bincount(ids, slope[:, k], SIZE) for k in range(RANK)], 1)
                vectors -= steps[2].step(slopes + 1e-5 * vectors)
    return FactorisationMachine(
        float(bias[0]), weights.astype(np.float32).tobytes(), vectors.astype(np.float32).tobytes()
    )


@held_in_worker
def _arrays(model: FactorisationMachine) -> tuple[np.ndarray, np.ndarray, WordTable]:
    vectors = np.frombuffer(model.vectors, np.float32).reshape(SIZE, RANK)
    return np.frombuffer(model.weights, np.float32), vectors, WordTable(hashed)


def score_text(text: str | None, model: FactorisationMachine) -> float:
    weights, vectors, table = _arrays(model)
    table.trim()
    ids, x = features(text, table)
    vx = vectors[ids] * x[:, None]
    pairs = 0.5 * float((vx.sum(0) ** 2 - (vx**2).sum(0)).sum())
    return float(sigmoid(model.bias + float(weights[ids] @ x) + pairs))


def score_quality(df: DataFrame, model: FactorisationMachine, text: str = "text", into: str = "quality") -> DataFrame:
    """Add ``into`` (double, 0 to 1): how likely label 1 is for the whole text.

    A null text is scored like an empty one. All rows and other columns stay; a column
    already named ``into`` is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            yield pa.array([score_text(t.as_py(), known) for t in batch], pa.float64())

    return df.withColumn(into, score(F.col(text)))
