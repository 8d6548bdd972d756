"""Vectorised splitting and hashing of text columns, for use inside tasks.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so words
are found and hashed on the bytes of many texts at once with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

_WINDOW = 1 << 18
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code per byte; A-Z share the codes of a-z when folding."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


@lru_cache(maxsize=1)
def _window_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(2 * _WINDOW)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0xD6E8FEB86659FD93
    inverse = pow(base, -1, 1 << 64)
    both = []
    for b in (base, inverse):
        p = np.full(n + 1, b, dtype=np.uint64)
        p[0] = 1
        both.append(np.multiply.accumulate(p))
    return both[0], both[1]


class Texts:
    """The bytes of some texts laid out one after another, each ended by a line feed."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "")
        self.count = len(column)
        self.data = np.frombuffer(("\n".join([*column.to_pylist(), ""])).encode(), dtype=np.uint8)
        sizes = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) + 1
        self.starts = np.cumsum(sizes) - sizes

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        if not self.count:
            return np.zeros(0, dtype=np.int64)
        return np.add.reduceat(flags, self.starts, dtype=np.int64)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each byte position."""
        return np.searchsorted(self.starts, positions, side="right") - 1

    def runs(self, breaks: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs without a break byte (the line feed must be one)."""
        table = np.ones(256, dtype=bool)
        table[list(breaks)] = False
        inside = np.concatenate(([False], table[self.data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[::2], edges[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each run, from prefix sums of a polynomial over its bytes."""
        out = np.empty(len(starts), dtype=np.uint64)
        codes, at = _byte_codes(fold_case), 0
        while at < len(starts):
            low = starts[at]
            to = max(at + 1, int(np.searchsorted(ends, low + _WINDOW, side="right")))
            size = int(ends[to - 1] - low)
            up, down = _window_powers() if size <= 2 * _WINDOW else _powers(size)
            sums = np.zeros(size + 1, dtype=np.uint64)
            np.cumsum(codes[self.data[low:low + size]] * up[:size], out=sums[1:])
            first, last = starts[at:to] - low, ends[at:to] - low
            out[at:to] = (sums[last] - sums[first]) * down[first]
            at = to
        return mix(out)


def in_pieces(column: pa.Array, limit: int = 1 << 19) -> Iterator[pa.Array]:
    """Slices of a text column of about ``limit`` bytes; a longer text comes alone."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    groups = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield column.slice(a, b - a)


def compressed(text: Column) -> Column:
    """Each text as a Zstandard frame; null stays null."""
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        pack = zstandard.ZstdCompressor().compress
        return pa.chunked_array([pa.array([None if t is None else pack(t.encode()) for t in p.to_pylist()], pa.binary())
                                 for p in in_pieces(texts)], pa.binary()).combine_chunks()

    return run(text.cast("string"))


def restored(frame: Column) -> Column:
    """The text of each frame that ``compressed`` made."""
    @F.arrow_udf("string")
    def run(frames: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        return pa.chunked_array([pa.array([None if f is None else unpack(f).decode() for f in p.to_pylist()], pa.string())
                                 for p in in_pieces(frames)], pa.string()).combine_chunks()

    return run(frame)


def window_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = words[:n].copy()
    for k in range(1, size):
        out *= _ODD
        out += words[k:n + k]
    return mix(out)


def shingle_sets(texts: Texts) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, with A-Z taken as a-z.

    A text of fewer words than a shingle has its whole word sequence as its only
    member; a text without words has an empty set.
    """
    starts, ends = texts.runs(WHITE_SPACE)
    words = texts.hashes(starts, ends, fold_case=True)
    windows = window_hashes(words)
    bounds = np.searchsorted(starts, np.append(texts.starts, len(texts.data)))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(windows[a:b - SHINGLE_WORDS + 1])
        elif b > a:
            yield mix(window_hashes(words[a:b], b - a) + np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
