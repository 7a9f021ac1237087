"""Secret scanning: keyword prefilter, anchored patterns near hits, checksum validation.

One Aho-Corasick pass over a text finds every keyword a secret can start with; patterns
are tried only there. Runs of hexadecimal digits have no keyword, so they are found as
one: in a copy of the text with every such digit written alike, 24 in a row are a fixed
string. Access tokens that carry their own checksum count only if it is right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .text import held_in_worker

# Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, CHECKSUM = KINDS = ("assign", "access", "hex", "checksum")
PATTERNS = {
    ASSIGN: re.compile(
        rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
    ),
    ACCESS: re.compile(rb"AKIA[A-Z0-9]+"),
    CHECKSUM: re.compile(rb"(?:gh[opusr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}
KEYWORDS = {
    ASSIGN: ("password", "passwd", "secret", "token", "apikey", "api_key"),
    ACCESS: ("akia",),
    CHECKSUM: ("gho_", "ghp_", "ghu_", "ghs_", "ghr_", "npm_"),
}
MIN_VALUE, MIN_ACCESS, MIN_HEX = 6, 20, 24

_HEX_DIGITS = b"0123456789abcdef"
_AS_HEX = bytes(0x78 if b in _HEX_DIGITS else 0x20 for b in range(256))
_HEX_RUN = b"x" * MIN_HEX
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:int,end:int>>"


@held_in_worker
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: bytes) -> bytes:
    """The six characters that close such a token: the CRC-32 of its body in base 62."""
    value, out = crc32(body), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _BASE62[digit] + out
    return out.encode()


def _valid(kind: str, found: re.Match) -> bool:
    if kind == ASSIGN:
        return len(found[2]) >= MIN_VALUE
    if kind == ACCESS:
        return len(found[0]) >= MIN_ACCESS
    return found[2] == checksum(found[1])


def _hex_runs(data: bytes) -> Iterator[tuple[int, int]]:
    plain = data.translate(_AS_HEX)
    at = plain.find(_HEX_RUN)
    while at >= 0:
        end = at + len(_HEX_RUN)
        while plain.startswith(_HEX_RUN, end):
            end += len(_HEX_RUN)
        while plain.startswith(b"x", end):
            end += 1
        yield at, end
        at = plain.find(_HEX_RUN, end)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, in characters, end exclusive."""
    data = (text or "").encode("utf-8", "replace")
    spans = [(start, KINDS.index(HEX), end) for start, end in _hex_runs(data)]
    hits = sorted((last - size + 1, kind) for last, (kind, size) in _automaton().iter(data.lower().decode("latin-1")))
    ends = dict.fromkeys(PATTERNS, 0)  # matches of one kind do not overlap
    for start, kind in hits:
        if start >= ends[kind] and (found := PATTERNS[kind].match(data, start)):
            ends[kind] = found.end()
            if _valid(kind, found):
                spans.append((start, KINDS.index(kind), found.end()))
    spans.sort()
    if len(data) != len(text or ""):  # from bytes to characters, in one pass
        edges = sorted({x for start, _, end in spans for x in (start, end)})
        at, chars, of = 0, 0, {}
        for edge in edges:
            chars += len(data[at:edge].decode("utf-8"))
            at, of[edge] = edge, chars
        spans = [(of[start], kind, of[end]) for start, kind, end in spans]
    return [(KINDS[kind], start, end) for start, kind, end in spans]


def scan_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into``: the secrets of every whole text, by start and then kind.

    ``assign`` is a value of at least 6 characters given to a password, secret, token or
    API key; ``access`` an access key id of at least 20 characters; ``hex`` at least 24
    hexadecimal digits; ``checksum`` a token whose embedded checksum is right. Spans of
    different kinds may overlap. Null and empty texts have none. All rows and other
    columns stay; a column already named ``into`` is replaced.
    """
    ship_package(df.sparkSession)

    @F.arrow_udf(SPANS)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            found = ([{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())] for t in batch)
            yield pa.array(list(found), pa.list_(span))

    return df.withColumn(into, scan(F.col(text)))
