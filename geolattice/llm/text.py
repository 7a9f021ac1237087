"""Small helpers shared by the text operators: words, word tables, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at exactly
# these characters: space, tab, line feed, vertical tab, form feed, carriage return.


_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying loses nothing


_held: dict[tuple, object] = {}


def held_in_worker(make: Callable) -> Callable:
    """Keep the last result of ``make`` for the next tasks of this Python worker.

    Workers outlive the steps they serve and such tables are large, so the table of one
    operator goes when another operator makes its own.
    """

    @wraps(make)
    def held(*args):
        key = (make.__module__, make.__name__, *args)
        if key not in _held:
            _held.clear()
            _held[key] = make(*args)
        return _held[key]

    return held


class WordTable(dict):
    """Values of words, each computed once per Python worker.

    ``trim`` empties the table when it holds more than ``limit`` words, so memory stays
    bounded however large the vocabulary is; callers trim between texts.
    """

    def __init__(self, make: Callable, limit: int = 600_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, word):
        value = self[word] = self.make(word)
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.clear()


def word_hash(word: bytes) -> int:
    """64-bit hash of a word as a signed integer."""
    return xxhash.xxh64_intdigest(word) - (1 << 63)


def word_hashes(words: list[bytes], table: WordTable) -> np.ndarray:
    """Hashes of words in order, through a table made with ``word_hash``."""
    return np.fromiter(map(table.__getitem__, words), np.int64, len(words)).view(np.uint64)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair, dependent on order."""
    h = (left ^ (left >> np.uint64(29))) * _MIX + right
    return (h ^ (h >> np.uint64(32))) * _MIX


def ascii_folded(text: str | None) -> bytes:
    """UTF-8 bytes of a text (null: none) with A-Z in lower case, all else unchanged."""
    return (text or "").encode("utf-8", "replace").lower()


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int, usable: Column | None = None
) -> list[tuple[str, int]]:
    """(text, label) of at most ``max_rows`` labelled documents, for fitting a model.

    The rows are those whose id hashes lowest, so the sample is the same on every run.
    Texts over ``max_chars`` are left out of the fit (never out of the scoring), which
    bounds what reaches the driver at ``max_rows * max_chars`` characters. Labels other
    than 0 and 1 and rows without an id are ignored.
    """
    chosen = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if usable is not None:
        chosen = chosen.filter(usable)
    chosen = (
        chosen.select("doc_id", F.col(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "y")
        .limit(max_rows)
    )
    rows = (
        docs.select("doc_id", "text")
        .filter(F.length("text") <= max_chars)
        .join(F.broadcast(chosen), "doc_id")
        .collect()
    )
    return [(r.text, r.y) for r in sorted(rows, key=lambda r: (r.doc_id, r.y, r.text))]


class SparseRows:
    """Feature vectors of the fitting sample, one after the other in flat arrays."""

    def __init__(self, rows: Iterable[tuple[np.ndarray, np.ndarray]]):
        pairs = list(rows)
        sizes = np.array([len(i) for i, _ in pairs], np.int64)
        self.n = len(pairs)
        self.row = np.repeat(np.arange(self.n), sizes)
        self.feature = np.concatenate([i for i, _ in pairs] or [np.zeros(0)]).astype(np.int64)
        self.value = np.concatenate([v for _, v in pairs] or [np.zeros(0)]).astype(np.float32)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature] * self.value, self.n)

    def back(self, errors: np.ndarray, size: int) -> np.ndarray:
        """Gradient of the weights from one error per row."""
        return np.bincount(self.feature, errors[self.row] * self.value, size)


class Adam:
    """Adam steps for one parameter array."""

    def __init__(self, shape, rate: float):
        self.m, self.v, self.t, self.rate = np.zeros(shape), np.zeros(shape), 0, rate

    def step(self, gradient: np.ndarray) -> np.ndarray:
        self.t += 1
        self.m += 0.1 * (gradient - self.m)
        self.v += 0.001 * (gradient**2 - self.v)
        return self.rate * (self.m / (1 - 0.9**self.t)) / (np.sqrt(self.v / (1 - 0.999**self.t)) + 1e-8)


def sigmoid(z):
    return 1.0 / (1.0 + np.exp(-np.clip(z, -40, 40)))
