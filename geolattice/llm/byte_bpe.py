"""Byte-level BPE: documents to token ids and back.

Each match of the split pattern is merged on its own. A segment tree over its byte
positions stores the rank of the pair that starts at each live position; its root is the
lowest rank, found leftmost by walking down. A merge changes three leaves (the merged
pair, its right-hand token and the pair before it), each a logarithmic update. Short
pieces, nearly all there are, are merged many at a time: one numpy array holds a tree
per piece, and every round merges one pair in each. Long pieces use the same tree alone.
"""

from __future__ import annotations

import base64
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text import held_in_worker

# The split pattern published with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.iinfo(np.int32).max
LONG = 128  # bytes; longer pieces get a tree of their own
CHUNK_CHARS = 500_000
KNOWN_PIECES = 300_000


class Codec:
    """Merge ranks of one vocabulary; a token's id is its rank."""

    def __init__(self, rank_file: bytes):
        import regex

        rows = (line.split() for line in rank_file.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.bytes_of = {rank: token for token, rank in self.rank.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.byte_id = np.array([self.rank[bytes([b])] for b in range(256)], np.int64)
        self.base = max(self.bytes_of) + 1
        pair = {}
        for token, rank in self.rank.items():
            for cut in range(1, len(token)):
                left, right = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if left is not None and right is not None:
                    pair[left * self.base + right] = rank
        self.pair = pair
        self.pair_key = np.array(sorted(pair), np.int64)
        self.pair_rank = np.array([pair[k] for k in self.pair_key.tolist()], np.int32)
        self.known: dict[str, bytes] = {}  # piece -> its ids as int32

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of neighbouring tokens; NONE where they do not merge."""
        key = left * self.base + right
        at = np.minimum(np.searchsorted(self.pair_key, key), len(self.pair_key) - 1)
        return np.where((self.pair_key[at] == key) & (left >= 0) & (right >= 0), self.pair_rank[at], NONE)

    def _merge_many(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge pieces of at most ``width`` bytes (a power of two), one tree each."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < size[:, None]
        ids = np.full((n, width), -1, np.int64)
        ids[inside] = self.byte_id[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.arange(1, width + 1), (n, 1))  # next live position
        before = np.tile(np.arange(-1, width - 1), (n, 1))
        tree = np.full((n, 2 * width), NONE, np.int32)
        tree[:, width : 2 * width - 1] = self._ranks(ids[:, :-1], ids[:, 1:])
        for node in range(width - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])

        def put(rows, at, rank):
            node = at + width
            tree[rows, node] = rank
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def token(rows, at):
            ok = (at >= 0) & (at < width)
            return np.where(ok, ids[rows, np.where(ok, at, 0)], -1)

        while len(live := np.flatnonzero(tree[:, 1] != NONE)):
            best = tree[live, 1]
            node = np.ones(len(live), np.int64)
            while node[0] < width:
                node = 2 * node + (tree[live, 2 * node] != best)
            here = node - width
            gone = after[live, here]
            follow, lead = after[live, gone], before[live, here]
            ids[live, here], ids[live, gone] = best, -1
            after[live, here] = follow
            linked = follow < width
            before[live[linked], follow[linked]] = here[linked]
            put(live, gone, NONE)
            put(live, here, self._ranks(best, token(live, follow)))
            if len(rows := np.flatnonzero(lead >= 0)):
                put(live[rows], lead[rows], self._ranks(token(live[rows], lead[rows]), best[rows]))
        kept = ids >= 0
        flat, ends = ids[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(1))).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _merge_long(self, piece: bytes) -> bytes:
        ids = self.byte_id[np.frombuffer(piece, np.uint8)].tolist()
        n, width = len(ids), 1 << (len(ids) - 1).bit_length()
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, base = self.pair.get, self.base
        tree = [NONE] * (2 * width)
        for i in range(n - 1):
            tree[width + i] = rank(ids[i] * base + ids[i + 1], NONE)
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at, value):
            node = at + width
            tree[node] = value
            while node > 1:
                node >>= 1
                low = min(tree[2 * node], tree[2 * node + 1])
                if tree[node] == low:
                    break
                tree[node] = low

        while (best := tree[1]) != NONE:
            node = 1
            while node < width:
                node = 2 * node + (tree[2 * node] != best)
            here = node - width
            gone = after[here]
            follow, lead = after[gone], before[here]
            ids[here], ids[gone] = best, -1
            after[here] = follow
            if follow < n:
                before[follow] = here
            put(gone, NONE)
            put(here, rank(best * base + ids[follow], NONE) if follow < n else NONE)
            if lead >= 0:
                put(lead, rank(ids[lead] * base + best, NONE))
        return np.array([i for i in ids if i >= 0], np.int32).tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before. A piece that is a token needs no merging."""
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            data = piece.encode("utf-8", "replace")
            if (whole := self.rank.get(data)) is not None:
                self.known[piece] = whole.to_bytes(4, sys.byteorder)
            elif len(data) > LONG:
                self.known[piece] = self._merge_long(data)
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for width, group in by_width.items():
            step = 65_536 // width  # trees that fit in a core's cache
            for at in range(0, len(group), step):
                part = group[at : at + step]
                merged = self._merge_many([data for _, data in part], width)
                self.known.update(zip((piece for piece, _ in part), merged, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(t) for t in texts]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        if new := set().union(*split) - self.known.keys():
            self.learn(new)
        of = self.known.__getitem__
        return [np.frombuffer(b"".join(map(of, pieces)), np.int32) for pieces in split]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


@held_in_worker
def codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars > CHUNK_CHARS:
            yield part
            part, chars = [], 0
    yield part


def _shared_ranks(df: DataFrame, rank_path: str):
    """The rank file, read once here and sent to the executors (under 1 MB)."""
    ship_package(df.sparkSession)
    with open(rank_path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode_texts(df: DataFrame, rank_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add ``into`` (array<int>): the token ids of every whole text.

    No special tokens are made: their spellings are ordinary text. A null or empty text
    has no ids. All rows and other columns stay; a column already named ``into`` is
    replaced.
    """
    ranks = _shared_ranks(df, rank_path)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(ranks.value)
        for batch in batches:
            ids = [x for part in _chunks([t or "" for t in batch.to_pylist()]) for x in coder.encode(part)]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate([np.zeros(0, np.int32), *ids]))

    return df.withColumn(into, encode(F.col(text)))


def decode_ids(df: DataFrame, rank_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add ``into`` (binary): the bytes that token ids stand for; null ids give none."""
    ranks = _shared_ranks(df, rank_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = codec(ranks.value)
        for batch in batches:
            yield pa.array([coder.decode(x.as_py() or []) for x in batch], pa.binary())

    return df.withColumn(into, decode(F.col(ids)))
