"""Words, lines and hashes of a batch of texts, computed with whole-array operations.

A word is a run of bytes other than the ASCII white space characters (0x20 and
0x09-0x0D).  Texts are UTF-8, in which those bytes never occur inside another
character, so splitting bytes and splitting characters agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
SPACE = np.isin(_BYTES, [32, *range(9, 14)])
NEWLINE = _BYTES == 10
# Bytes that surely begin a character other than white space: white space beyond ASCII
# begins with C2, E1, E2 or E3.
VISIBLE = (_BYTES > 32) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
LETTER_CASE_FOLD = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)

# A span's hash is a polynomial in an odd base over random byte values, modulo 2**64.
# Prefix sums give any span's hash in constant time; powers of the inverse base make it
# independent of the span's place.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        # They are kept, so there are few more than needed.
        known = np.full((n // 65536 + 1) * 65536, base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = np.multiply.accumulate(known, out=known)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit hashes so that every bit depends on every other."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def owners(first: np.ndarray) -> np.ndarray:
    """The segment of each element, for segments that begin at ``first[:-1]``."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def segment_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of each segment; 0 for an empty one."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return total[first[1:]] - total[first[:-1]]


def ragged_take(begin: np.ndarray, size: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Element positions of the segments ``rows``, one after another, and their new bounds."""
    sizes = size[rows]
    bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return np.repeat(begin[rows] - bounds[:-1], sizes) + np.arange(bounds[-1]), bounds


class Texts:
    """A batch of texts as one byte array; a null text counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        n = len(column)
        _, bounds, data = column.buffers()
        offsets = np.frombuffer(bounds, np.int64)[column.offset:column.offset + n + 1] if n else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.bytes = raw[offsets[0]:offsets[-1]]
        self.offsets = offsets - offsets[0]
        self._prefix: dict[bool, np.ndarray] = {}

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of bytes outside ``separator``: starts, ends, and each text's first run."""
        inside = ~separator[self.bytes]
        filled = np.flatnonzero(np.diff(self.offsets))
        begins, lasts = self.offsets[filled], self.offsets[filled + 1] - 1
        start, end = inside.copy(), inside.copy()
        start[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        start[begins], end[lasts] = inside[begins], inside[lasts]
        starts = np.flatnonzero(start)
        return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, self.offsets)

    def chunks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pieces cut before every space that a visible character follows: starts, ends, and
        each text's first piece.  Together they are the whole text."""
        cut = np.zeros(len(self.bytes), bool)
        cut[:-1] = (self.bytes[:-1] == 32) & VISIBLE[self.bytes[1:]]
        cut[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        return starts, np.append(starts[1:], len(cut))[:len(starts)], np.searchsorted(starts, self.offsets)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(SPACE)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """A 64-bit hash of each span's bytes; ``fold`` ignores the case of A-Z."""
        prefix = self._prefix.get(fold)
        if prefix is None:
            values = _BYTE_VALUES[LETTER_CASE_FOLD] if fold else _BYTE_VALUES
            prefix = np.zeros(len(self.bytes) + 1, np.uint64)
            np.multiply(values[self.bytes], powers(_BASE, len(self.bytes)), out=prefix[1:])
            np.cumsum(prefix[1:], out=prefix[1:])
            self._prefix[fold] = prefix
        back = powers(_INVERSE, len(self.bytes) + 1)
        return mix((prefix[ends] - prefix[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def shingles(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every ``k`` consecutive words, ignoring the case of A-Z, and each
        text's first one.  A text of fewer words has one shingle, all of its words; a
        text without words has none."""
        starts, ends, first = self.words()
        return sequence_hashes(self.hashes(starts, ends, fold=True), first, k)


def sequence_hashes(items: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive items of each segment (all, if it has fewer)."""
    counts = np.diff(first)
    windows = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(windows)])
    at = np.repeat(first[:-1] - bounds[:-1], windows) + np.arange(bounds[-1])
    left = np.repeat(np.minimum(counts, k), windows)
    h = np.zeros(len(at), np.uint64)
    for j in range(k):
        there = left > j
        h = np.where(there, h * np.uint64(_BASE) + mix(items[np.where(there, at + j, 0)] + np.uint64(j)), h)
    return mix(h + left.astype(np.uint64)), bounds
