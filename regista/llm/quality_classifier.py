"""Supervised subword embeddings that score the quality of a text.

Words and byte n-grams are hashed to learned vectors; a text is the average of its vectors, and a
softmax over it gives the classes. Training is plain stochastic gradient descent in numpy on a
bounded sample. For scoring, each bucket's vector is multiplied with the output layer beforehand,
so a text costs one table lookup for each feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from regista.llm import words as w
from regista.llm.batches import add_columns
from regista.llm.features import bucket, byte_grams, counted, sums

LEARN_ROWS = 5_000
WORD_BITS, GRAM_BITS = 17, 16
GRAMS = (2, 3, 4)
_WORDS, _GRAMS = 1 << WORD_BITS, 1 << GRAM_BITS
#: The last bucket stands for a word that equals the one before it.
BUCKETS = _WORDS + len(GRAMS) * _GRAMS + 1


def features(texts: w.Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a slice's words, repeated words and byte n-grams."""
    found = w.runs(texts, w.SPACED)
    hashes = w.span_hashes(texts.data, found.starts, found.ends)
    again = 1 + np.flatnonzero((hashes[1:] == hashes[:-1]) & (found.text[1:] == found.text[:-1]))
    out = [
        (bucket(hashes, WORD_BITS), found.first),
        (np.full(len(again), BUCKETS - 1), np.searchsorted(again, found.first)),
    ]
    for k, n in enumerate(GRAMS):
        grams, first = byte_grams(texts, n, GRAM_BITS)
        out.append((grams + _WORDS + k * _GRAMS, first))
    return out


@dataclass
class SubwordClassifier:
    """``table`` has each bucket's contribution to each class's logit."""

    table: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: w.Texts) -> np.ndarray:
        total, number = np.zeros((len(texts), len(self.bias))), np.zeros(len(texts))
        for found, first in features(texts):
            total += sums(self.table[found], first)
            number += np.diff(first)
        return softmax(total / np.maximum(number, 1)[:, None] + self.bias)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: pa.Array, labels: np.ndarray, size: int = 8, epochs: int = 10, rate: float = 20.0, seed: int = 1) -> SubwordClassifier:
    """Learn vectors of ``size`` numbers and the output layer; the rate falls to zero over time."""
    classes = int(labels.max(initial=1)) + 1
    share = (np.bincount(labels, minlength=classes) + 1) / (len(labels) + classes)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, size)).astype(np.float32) / size
    out, bias = np.zeros((size, classes), np.float32), np.log(share)
    rows = [(found, (n / max(1, n.sum())).astype(np.float32)) for found, n in counted(texts, features)]
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, weights = rows[i]
            now = rate * (1 - step / steps)
            step += 1
            mean = weights @ vectors[found]
            error = softmax(mean @ out + bias)
            error[labels[i]] -= 1
            back = (out @ error).astype(np.float32)
            out -= 0.05 * now * np.outer(mean, error).astype(np.float32)
            bias -= 0.001 * now * error
            vectors[found] -= np.outer(now * weights, back)
    return SubwordClassifier(vectors @ out, bias)


def score(docs: DataFrame, model: SubwordClassifier, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: the probability of class 1 for each whole text.

    Null and empty texts get the score of the classes' shares alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [sent.value.probabilities(t)[:, 1] for t in w.slices(column)]
        return [pa.array(np.concatenate([np.zeros(0), *parts]))]

    return add_columns(docs, compute, [StructField("score", DoubleType())], keep)
