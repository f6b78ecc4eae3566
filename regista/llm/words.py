"""Words of many texts at once, as numpy arrays over the UTF-8 bytes that Arrow hands over.

Tasks get texts in Arrow batches whose strings lie one after another in a single buffer. Words,
their hashes and the hashes of word windows are computed for a whole slice of that buffer, so
no Python code runs per word. Every word separator is an ASCII byte, which never occurs inside
a longer UTF-8 sequence, so bytes can stand for characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
#: Words are runs of anything but ASCII white space.
SPACED = ~np.isin(_BYTES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can choose a bucket."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WINDOW = np.uint64(0x2545F4914F6CDD1D)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest slice has needed."""

    up = _powers(_BASE, SLICE_BYTES + 1)
    down = _powers(_INVERSE, SLICE_BYTES + 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up[:n], cls.down[:n]
        return _powers(_BASE, n), _powers(_INVERSE, n)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; equal bytes have equal hashes everywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _Powers.of(len(data) + 1)  # An empty span may begin where the data end.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_CODES[LOWER] if lower else _CODES)[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Texts:
    """Some consecutive texts of a batch: the first one's row, their bytes and their bounds."""

    row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()


@dataclass
class Words:
    """Words of some texts: byte bounds, the text each is in, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in runs of about ``size`` bytes; a longer text stands alone.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield Texts(row, whole[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def runs(texts: Texts, member: np.ndarray) -> Words:
    """Maximal runs of the bytes that ``member`` marks, never across two texts."""
    inside = member[texts.data]
    full = np.flatnonzero(np.diff(texts.bounds))
    before = np.concatenate([[False], inside[:-1]]) if len(inside) else inside
    before[texts.bounds[full]] = False
    after = np.concatenate([inside[1:], [False]]) if len(inside) else inside.copy()
    after[texts.bounds[full + 1] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    first = np.searchsorted(starts, texts.bounds)
    return Words(starts, ends, np.repeat(np.arange(len(texts)), np.diff(first)), first)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each window of ``size`` consecutive words; windows may cross two texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out *= _WINDOW
        out += hashes[k : k + n]
    return mix(out)


def within(words: Words, size: int) -> np.ndarray:
    """Which windows of ``size`` words lie in one text."""
    n = max(0, len(words.text) - size + 1)
    return words.text[:n] == words.text[size - 1 : size - 1 + n]


def repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether its owner has an equal one earlier, and whether one anywhere else."""
    keys = keys ^ mix(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    earlier, other = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = equal
    other[order[1:]] = equal
    other[order[:-1]] |= equal
    return earlier, other
