"""Quality rules: countable faults of a text, and a learned rule on its n-grams.

The learned rule is logistic regression over hashed word unigrams, word bigrams and
character 3-grams, as shares of the text, fitted on labelled rows and calibrated on rows
kept out of the fit. Texts are scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text import Adam, SparseRows, WordTable, held_in_worker, mixed, sigmoid, word_hash, word_hashes

FEATURES = 1 << 17
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

SYMBOLS = b"#*$%&|<>"

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality double"


def repeated_words(hashes: np.ndarray) -> int:
    """Words inside a 3-word window that the text has at least twice."""
    if len(hashes) < 4:
        return 0
    windows = mixed(mixed(hashes[:-2], hashes[1:-1]), hashes[2:])
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    inside = np.zeros(len(hashes), bool)
    for at in (order[1:][same], order[:-1][same]):
        for step in range(3):
            inside[at + step] = True
    return int(inside.sum())


def char_features(word: bytes) -> list[int]:
    marked = b" " + word + b" "
    return [crc32(word, 7) % FEATURES, *(crc32(marked[i : i + 3]) % FEATURES for i in range(len(marked) - 2))]


def pair_features(hashes: np.ndarray) -> np.ndarray:
    """Hashed word bigrams; a word followed by itself is one feature whatever the word."""
    pairs = (mixed(hashes[:-1], hashes[1:]) % np.uint64(FEATURES - 1)).astype(np.int64) + 1
    pairs[hashes[:-1] == hashes[1:]] = 0
    return pairs


@dataclass(frozen=True)
class QualityRule:
    weights: bytes  # float32, one per feature
    bias: float
    slope: float  # calibration of the raw score
    shift: float


def _row(text: str, table: WordTable, chars: WordTable) -> tuple[np.ndarray, np.ndarray]:
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    own = np.frombuffer(b"".join(map(chars.__getitem__, words)), np.int32)
    ids, counts = np.unique(np.concatenate([own, pair_features(word_hashes(words, table))]), return_counts=True)
    return ids, counts / len(words)


def _calibration(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn raw scores into probabilities (logistic, Newton steps)."""
    x, theta = np.stack([raw, np.ones_like(raw)], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = sigmoid(x @ theta)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        theta -= np.linalg.solve(curve, x.T @ (p - labels) + 1e-2 * (theta - [1.0, 0.0]))
    return float(theta[0]), float(theta[1])


def fit_quality_rule(sample: list[tuple[str, int]], steps: int = 80, decay: float = 1e-5) -> QualityRule:
    """Fit on (text, label) rows; every fifth row calibrates. With fewer than ten rows, or
    one label only, every text gets the same probability: the share of label 1, one
    without rows."""
    labels = np.array([y for _, y in sample], float)
    held = np.arange(len(labels)) % 5 == 4
    if len(labels) < 10 or min(len(set(labels[held])), len(set(labels[~held]))) < 2:
        share = np.clip(labels.mean() if len(labels) else 1.0, 0.01, 0.99)
        return QualityRule(np.zeros(FEATURES, np.float32).tobytes(), float(np.log(share / (1 - share))), 1.0, 0.0)
    table, chars = WordTable(word_hash), WordTable(lambda w: np.array(char_features(w), np.int32).tobytes())
    rows = [_row(text, table, chars) for text, _ in sample]
    fit = SparseRows(r for r, h in zip(rows, held, strict=True) if not h)
    test = SparseRows(r for r, h in zip(rows, held, strict=True) if h)
    known, weights, bias = labels[~held], np.zeros(FEATURES), 0.0
    adam, adam_bias = Adam(FEATURES, 0.1), Adam(1, 0.1)
    for _ in range(steps):
        error = (sigmoid(fit.dot(weights) + bias) - known) / len(known)
        weights -= adam.step(fit.back(error, FEATURES) + decay * weights)
        bias -= adam_bias.step(np.array([error.sum()]))[0]
    slope, shift = _calibration(test.dot(weights) + bias, labels[held])
    return QualityRule(weights.astype(np.float32).tobytes(), float(bias), slope, shift)


@held_in_worker
def _tables(weights: bytes) -> tuple[WordTable, WordTable, np.ndarray]:
    array = np.frombuffer(weights, np.float32)
    of = array.tolist()
    return WordTable(word_hash), WordTable(lambda word: sum(of[f] for f in char_features(word))), array


def measure(text: str | None, rule: QualityRule) -> tuple:
    """The measures of one whole text, in the order of ``MEASURES``."""
    hash_of, weight_of, weights = _tables(rule.weights)
    hash_of.trim()
    weight_of.trim()
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    hashes = word_hashes(words, hash_of)
    lines = [line for line in data.split(b"\n") if line.strip()]
    raw = rule.bias
    if words:
        raw += (sum(map(weight_of.__getitem__, words)) + float(weights[pair_features(hashes)].sum())) / len(words)
    return (
        len(words),
        len(b"".join(words).decode("utf-8")),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(hashes),
        float(sigmoid(rule.slope * raw + rule.shift)),
    )


def apply_quality_rules(df: DataFrame, rule: QualityRule, text: str = "text") -> DataFrame:
    """Add the measures of every whole text and two verdicts.

    Added: ``n_words``; ``word_chars`` (characters in words); ``n_symbols`` (characters
    among ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal an earlier line);
    ``n_repeat_words`` (words in 3-word windows that occur at least twice); ``quality``
    (calibrated probability); ``base_failed`` (under 50 words, or over half of them
    repeated); ``kept`` (not ``base_failed`` and a probability of at least one half). A
    null text counts as empty, so it fails. Columns with these names are replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(rule)
    names = [part.split()[0] for part in MEASURES.split(", ")]

    @F.arrow_udf(f"struct<{', '.join(p.replace(' ', ':') for p in MEASURES.split(', '))}>")
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        kinds = [pa.int64()] * 5 + [pa.float64()]
        for batch in batches:
            columns = list(zip(*(measure(t.as_py(), known) for t in batch), strict=True)) or [[]] * 6
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    others = [c for c in df.columns if c not in names]
    return (
        df.select(*others, measured(F.col(text)).alias("_measured"))
        .select(*others, "_measured.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= MIN_PROBABILITY))
    )
