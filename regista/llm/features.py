"""Hashed features of texts for linear models: words, word pairs and byte n-grams.

Features come as one flat array of bucket numbers for all texts of a slice, with the position at
which each text's features begin, so that models score a slice with a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from regista.llm import words as w


def bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first ``bits`` bits of 64-bit hashes."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def byte_grams(texts: w.Texts, n: int, bits: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the runs of ``n`` bytes (up to 4) without white space, and where each text begins."""
    data = w.LOWER[texts.data] if lower else texts.data
    size = max(0, len(data) - n + 1)
    code, whole = np.full(size, n, np.uint32), np.ones(size, bool)
    inside = w.SPACED[data]
    for k in range(n):
        part = data[k : k + size].astype(np.uint32)
        code = (code ^ part) * np.uint32(0x01000193) if k else part + np.uint32(n * 0x9E3779B1 & 0xFFFFFFFF)
        whole &= inside[k : k + size]
    for k in range(1, n):
        crossing = texts.bounds[1:-1] - k
        whole[crossing[(crossing >= 0) & (crossing < size)]] = False
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x2C1B3C6D)
    at = np.flatnonzero(whole)
    return (code[at] >> np.uint32(32 - bits)).astype(np.int64), np.searchsorted(at, texts.bounds)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of the values (one row each) of every text."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def counted(column: pa.Array, features) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct buckets and how often each occurs; for training on a sample.

    ``features`` gives a list of (buckets, where each text begins) for a slice.
    """
    for texts in w.slices(column):
        found = features(texts)
        for i in range(len(texts)):
            yield np.unique(np.concatenate([b[f[i] : f[i + 1]] for b, f in found]), return_counts=True)
