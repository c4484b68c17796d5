"""Words and shingles of whole texts, as Spark columns and as numpy arrays inside tasks.

A word is a run of characters other than the six ASCII blanks (space, tab,
line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolcast.sources.sinks import fresh_folder

BLANKS = " \t\n\x0b\x0c\r"

_IS_BLANK = np.isin(np.arange(256), np.frombuffer(BLANKS.encode(), np.uint8))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: An odd base has an inverse modulo 2**64, so a word's hash does not depend on where it stands.
_BASE = 0x9E3779B97F4A7C15
#: Bytes hashed together; longer texts get tables of their own length.
_CHUNK = 1 << 20


def words(text: Column) -> Column:
    """Array of the text's words; a NULL text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda word: word != "")


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(text: Column) -> Column:
    """Number of words of the text as a long; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pinned(df: DataFrame) -> DataFrame:
    """Write the rows once as Parquet under ``spark.checkpoint.dir`` and read them back.

    Unlike ``checkpoint()`` this computes the rows a single time and lets later
    reads take only the columns they need.  The folder is shared by all
    executors, so a lost executor costs no more than the tasks it ran.
    """
    path = fresh_folder(df.sparkSession, "pinned")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)


_TABLES = {}


def _tables(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    if n > _CHUNK:
        return _powers(base, n), _powers(pow(base, -1, 1 << 64), n)
    if base not in _TABLES:
        _TABLES[base] = _powers(base, _CHUNK), _powers(pow(base, -1, 1 << 64), _CHUNK)
    return _TABLES[base]


@dataclass
class Words:
    """Words of neighbouring texts: text ``first`` and those after it, whose bytes are ``raw``."""

    first: int
    raw: np.ndarray
    #: Byte offsets of each word, its hash, and the first word of each text (and the end).
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    edges: np.ndarray


def cut_words(texts: pa.Array, gaps: np.ndarray = _IS_BLANK, base: int = _BASE) -> Iterator[Words]:
    """Words of many texts, a few texts at a time, hashed in lower case (A-Z).

    ``gaps`` says of each byte whether it separates words, ``base`` is an odd
    number.  NULL texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + _CHUNK, "right")) - 1)
        edges = offsets[first : last + 1] - offsets[first]
        raw = data[offsets[first] : offsets[last]]
        solid = ~gaps[raw]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        inner = edges[(edges > 0) & (edges < len(raw))]
        opens[inner] = solid[inner]
        closes[inner - 1] = solid[inner - 1]
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        powers, inverse = _tables(len(raw) + 1, base)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], out=sums[1:])
        hashes = mix((sums[ends + 1] - sums[starts]) * inverse[starts])
        yield Words(first, raw, starts, ends + 1, hashes, np.searchsorted(starts, edges))
        first = last


def lowered(raw: np.ndarray) -> bytes:
    """The bytes with A-Z in lower case."""
    return _LOWER[raw].tobytes()


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words.

    A text with fewer words gives its whole word sequence as one shingle, a
    text without words gives none.
    """
    for part in cut_words(texts):
        hashes, edges = part.hashes, part.edges
        runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * np.uint64(_BASE) + hashes[k : k + len(runs)]
        runs = mix(runs)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) * _BASE + int(h)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
