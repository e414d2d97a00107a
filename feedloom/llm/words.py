"""Vectorised words, word hashes and word n-gram hashes of whole texts.

A word is a run of bytes other than space and the control characters tab to
carriage return. All functions work on blocks of documents laid end to end
in one byte array, so Python never loops over single words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts are worked on in blocks of about this many bytes; a longer text makes
# a block of its own.
BLOCK_BYTES = 2_000_000

SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_RANDOM = np.random.Generator(np.random.PCG64(20))
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash step and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, step in enumerate((_STEP, _STEP_BACK)):
            table = np.full(n, step, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` without those whose doc_id stands in the only column of
    ``ids``. Rows are carried as one struct, so no column name can clash."""
    rows = documents.select(F.struct(*documents.columns).alias("row"), F.col("doc_id").cast("bigint").alias("id"))
    return rows.join(ids.toDF("id"), "id", "left_anti").select("row.*")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Substrings:
    """Hashes of any substrings of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self.down = _power_tables(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * up[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Equal for equal substrings; the upper bits spread best."""
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


@dataclass
class Block:
    """Documents ``first`` to ``first + len(offsets) - 1`` of a batch.

    ``data[offsets[i]:offsets[i + 1]]`` is document i's text; word j is
    ``data[starts[j]:ends[j]]``; document i has the words
    ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` folds A-Z to a-z."""
        return self.prefix_hashes([None], lower)[0]

    def prefix_hashes(self, sizes: list[int | None], lower: bool = False) -> list[np.ndarray]:
        """For each size a hash of the first bytes of each word, of the whole
        word where it is shorter or the size is None."""
        between = Substrings(self.data, lower)
        ends = [self.ends if n is None else np.minimum(self.ends, self.starts + n) for n in sizes]
        return [mix(between.hashes(self.starts, end)) for end in ends]

    def words(self, doc: int) -> list[bytes]:
        """The words of one document of the block."""
        return self.data[self.offsets[doc] : self.offsets[doc + 1]].tobytes().split()


def text_buffers(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"") if texts.null_count else texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def byte_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets from 0) for runs of whole texts."""
    if not len(texts):
        return
    data, offsets = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def blocks(texts: pa.Array, separator: np.ndarray = SEPARATOR) -> Iterator[Block]:
    """The texts of a column, block by block, split into words: runs of
    bytes for which ``separator`` is false."""
    for first, data, offsets in byte_blocks(texts):
        inside = ~separator[data]
        filled = offsets[:-1] < offsets[1:]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        before[offsets[:-1][filled]] = False
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        after[offsets[1:][filled] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        yield Block(first, data, offsets, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive word hashes; ``max(0, len - n + 1)`` values.

    Runs over a document's end are the caller's to leave out.
    """
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:m] * _PLACE[0]
    for k in range(1, n):
        total += hashes[k : k + m] * _PLACE[k % 64] + np.uint64(k)
    return mix(total)
