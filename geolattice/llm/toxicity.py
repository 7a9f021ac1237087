"""Toxicity scores from a counterfactually regularised linear classifier.

The model is logistic regression over the hashed words of a text and their character
5-grams, each distinct word counting once. Every fitting text also gets a counterfactual:
each group it mentions is swapped for another (a text that mentions none gains one), and
the squared change of score is penalised, so naming a group does not by itself raise a
score. Only features whose frequency differs clearly between the two labels get a weight,
so long neutral texts gather no noise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text import Adam, SparseRows, WordTable, held_in_worker, sigmoid

FEATURES = 1 << 18

# Words that name a group of people; extend them for other languages and groups.
IDENTITY_TERMS = (
    "women", "men", "gay", "lesbian", "transgender", "muslim", "jewish", "christian", "hindu", "black",
    "white", "asian", "african", "immigrant", "refugee", "disabled", "deaf", "blind", "old", "young",
)

_CUTS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def distinct_words(text: str | None) -> set[bytes]:
    """Lower-case words of letters and digits; any other ASCII character separates them."""
    return set((text or "").lower().encode("utf-8", "replace").translate(_CUTS).split())


def word_features(word: bytes) -> list[int]:
    marked = b"^" + word + b"$"
    grams = [crc32(marked[i : i + 5]) % FEATURES for i in range(max(1, len(marked) - 4))]
    return [crc32(word, 1) % FEATURES, *grams]


@dataclass(frozen=True)
class ToxicityModel:
    weights: bytes  # float32, one per feature
    bias: float

    def score(self, words: set[bytes], table: WordTable) -> float:
        return float(sigmoid(self.bias + sum(map(table.__getitem__, words))))


def _row(words: set[bytes], table: WordTable) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(b"".join(map(table.__getitem__, words)), np.int32)
    return np.unique(found, return_counts=True)


def telling_features(sample: list[tuple[str, int]], table: WordTable, least_z: float) -> np.ndarray:
    """Which features stand in texts of label 1 clearly more or less often than by chance."""
    seen, marked = np.zeros(FEATURES), np.zeros(FEATURES)
    for text, label in sample:
        found = _row(distinct_words(text), table)[0]
        seen[found] += 1
        marked[found] += label
    share = sum(label for _, label in sample) / len(sample)
    expected = seen * share
    return np.abs(marked - expected) > least_z * np.sqrt(expected * (1 - share) + 0.5)


def swapped_groups(words: set[bytes], terms: Sequence[bytes], turn: int) -> set[bytes]:
    """The same words with every group named replaced by another one, or one added."""
    named = [i for i, t in enumerate(terms) if t in words]
    if not named:
        return words | {terms[turn % len(terms)]}
    shift = 1 + turn % (len(terms) - 1)
    return (words - {terms[i] for i in named}) | {terms[(i + shift) % len(terms)] for i in named}


def fit_toxicity(
    sample: list[tuple[str, int]],
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    penalty: float = 1.0,
    least_z: float = 4.0,
    steps: int = 200,
) -> ToxicityModel:
    """Fit on (text, label) rows. With no rows, or one label only, every score is the
    share of label 1 (one half without rows)."""
    labels = np.array([y for _, y in sample], float)
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2) if len(labels) == 0 else np.clip(labels.mean(), 0.01, 0.99)
        return ToxicityModel(np.zeros(FEATURES, np.float32).tobytes(), float(np.log(share / (1 - share))))
    terms = [t.encode() for t in identity_terms]
    table = WordTable(lambda word: np.array(word_features(word), np.int32).tobytes())
    telling = telling_features(sample, table, least_z)
    # Texts are taken one at a time and only telling features kept, so that the fit needs
    # little memory. Only the swapped words change a score: the difference holds just those.
    kept = [], [], []
    for turn, (text, _) in enumerate(sample):
        words = distinct_words(text)
        swapped = swapped_groups(words, terms, turn)
        for rows, part in zip(kept, (words, swapped - words, words - swapped), strict=True):
            found, counts = _row(part, table)
            use = telling[found]
            rows.append((found[use], counts[use]))
    real, plus, minus = map(SparseRows, kept)
    n, weights, bias = len(labels), np.zeros(FEATURES), float(np.log(labels.mean() / (1 - labels.mean())))
    adam, adam_bias = Adam(FEATURES, 0.05), Adam(1, 0.05)
    for _ in range(steps):
        error = (sigmoid(real.dot(weights) + bias) - labels) / n
        change = 2 * penalty * (plus.dot(weights) - minus.dot(weights)) / n
        slope = real.back(error, FEATURES) + plus.back(change, FEATURES) - minus.back(change, FEATURES)
        weights -= adam.step(slope + 1e-5 * weights)
        bias -= adam_bias.step(np.array([error.sum()]))[0]
    return ToxicityModel(weights.astype(np.float32).tobytes(), float(bias))


@held_in_worker
def _weight_table(weights: bytes) -> WordTable:
    of = np.frombuffer(weights, np.float32).tolist()
    return WordTable(lambda word: sum(of[f] for f in word_features(word)))


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add ``into`` (double, 0 to 1): how likely label 1 is for the whole text.

    Null and empty texts are scored like a text without words. All rows and other columns
    stay; a column already named ``into`` is replaced.
    """
    ship_package(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        table = _weight_table(known.weights)
        for batch in batches:
            out = []
            for text in batch:
                table.trim()
                out.append(known.score(distinct_words(text.as_py()), table))
            yield pa.array(out, pa.float64())

    return df.withColumn(into, score(F.col(text)))
