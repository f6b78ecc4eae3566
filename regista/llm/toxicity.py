"""Toxicity by FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Each coordinate has its own learning rate, so rare insults are learned from few texts, and the L1
penalty sets the weights of words that tell nothing to exactly zero. What is left is small enough
to send to every executor and lets scoring skip almost all features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from regista.llm import words as w
from regista.llm.batches import add_columns
from regista.llm.features import bucket, counted

LEARN_ROWS = 20_000
BITS = 20


def features(texts: w.Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of each text's words, neighbouring pairs, and pairs with one word between them."""
    found = w.runs(texts, w.ALPHANUMERIC)
    hashes = w.span_hashes(texts.data, found.starts, found.ends, lower=True)
    out = [(bucket(hashes, BITS), found.first)]
    for gap in (1, 2):
        n = max(0, len(hashes) - gap)
        together = np.flatnonzero(found.text[:n] == found.text[gap:])
        pairs = w.mix(hashes[together] * np.uint64(2 * gap + 1) + hashes[together + gap])
        out.append((bucket(pairs, BITS), np.searchsorted(together, found.first)))
    return out


@dataclass
class SparseLogistic:
    """The non-zero weights, by bucket."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: w.Texts) -> np.ndarray:
        """Of each text; a feature counts once however often it occurs."""
        table = np.zeros(1 << BITS, np.float32)
        table[self.buckets] = self.weights
        total = np.full(len(texts), self.bias)
        seen = []
        for found, first in features(texts):
            at = np.flatnonzero(table[found])
            seen.append((np.searchsorted(first, at, "right") - 1 << BITS) + found[at])
        seen = np.unique(np.concatenate(seen))
        np.add.at(total, seen >> BITS, table[seen & (1 << BITS) - 1])
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(
    texts: pa.Array, labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 3.0, epochs: int = 6, seed: int = 1
) -> SparseLogistic:
    """Follow the regularized leader, one text at a time; ``z`` and ``n`` are its usual sums."""
    z, n = np.zeros((2, (1 << BITS) + 1))
    rows = [np.append(found, 1 << BITS) for found, _ in counted(texts, features)]

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(np.asarray(at) == 1 << BITS, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            now = weights(rows[i])
            gradient = 1 / (1 + np.exp(-np.clip(now.sum(), -30, 30))) - labels[i]
            before = n[rows[i]]
            after = before + gradient * gradient
            z[rows[i]] += gradient - (np.sqrt(after) - np.sqrt(before)) / alpha * now
            n[rows[i]] = after
    found = weights(np.arange((1 << BITS) + 1))
    kept = np.flatnonzero(found[:-1])
    return SparseLogistic(kept, found[kept].astype(np.float32), float(found[-1]))


def score(docs: DataFrame, model: SparseLogistic, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is toxic.

    Null and empty texts get the score of a text without any known feature.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [sent.value.probabilities(t) for t in w.slices(column)]
        return [pa.array(np.concatenate([np.zeros(0), *parts]))]

    return add_columns(docs, compute, [StructField("score", DoubleType())], keep)
