"""Language identification by error-correcting output codes.

Every language has a codeword, and a binary classifier over byte n-grams predicts each of its
bits. A text gets the language whose codeword loses least against the predicted bits, where
classifiers count by how well they did on each language. A few wrong bits do no harm, and a small
distance between the two best codewords shows that a text is ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from regista.llm import words as w
from regista.llm.batches import add_columns
from regista.llm.features import byte_grams

ROWS_PER_LANGUAGE = 1_000
BITS = 12
GRAMS = (1, 2, 3)
UNKNOWN = "und"
#: Texts whose best codeword leads by less than this share of the loss are ambiguous.
MARGIN = 0.1


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """A row of -1 and 1 for each language; every two rows differ in about half of the columns.

    Up to six languages get every way to split them in two, more get random splits.
    """
    if languages < 2:
        return np.ones((languages, 1))
    if languages <= 6:
        splits = np.arange(1, 1 << (languages - 1))
        return np.where(splits >> np.arange(languages)[:, None] & 1, 1.0, -1.0)
    length = max(31, int(12 * np.log2(languages)))
    codes = np.random.default_rng(seed).choice([-1.0, 1.0], (64, languages, length))
    apart = [min((c[i] != c[j]).sum() for i in range(languages) for j in range(i)) for c in codes]
    best = codes[int(np.argmax(apart))]
    return best[:, np.abs(best.sum(axis=0)) < languages]


def frequencies(texts: w.Texts) -> np.ndarray:
    """The share of each n-gram bucket in each text, one row each; the root evens them out."""
    counts = np.zeros(len(texts) << BITS)
    for n in GRAMS:
        found, first = byte_grams(texts, n, BITS, lower=True)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        counts += np.bincount((owner << BITS) + found, minlength=len(counts))
    counts = np.sqrt(counts.reshape(len(texts), -1))
    return (counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    #: How much each classifier counts for each language; a language's shares add up to 1.
    trust: np.ndarray

    def losses(self, x: np.ndarray) -> np.ndarray:
        """The weighted logistic loss of each language's codeword (columns) for each text."""
        margins = x @ self.weights + self.bias
        return sum(np.logaddexp(0, -margins[:, [b]] * self.codes[:, b]) * self.trust[:, b] for b in range(self.codes.shape[1]))


def train(texts: pa.Array, languages: np.ndarray, steps: int = 300, rate: float = 0.5) -> LanguageModel:
    """Fit all bit classifiers together by logistic regression with per-weight rates."""
    names = sorted(set(languages.tolist()))
    label = np.searchsorted(names, languages)
    codes = codewords(len(names))
    x = np.concatenate([frequencies(t) for t in w.slices(texts)])
    y = codes[label]
    each = (1 / np.bincount(label))[label][:, None] / len(names)
    weights, bias = np.zeros((x.shape[1], codes.shape[1]), np.float32), np.zeros(codes.shape[1])
    seen, seen_bias = np.full(weights.shape, 1e-8, np.float32), np.full(bias.shape, 1e-8)
    for _ in range(steps):
        pull = -y * each / (1 + np.exp(np.clip(y * (x @ weights + bias), -30, 30)))
        gradient, gradient_bias = x.T @ pull.astype(np.float32), pull.sum(axis=0)
        seen += gradient**2
        seen_bias += gradient_bias**2
        weights -= rate * gradient / np.sqrt(seen)
        bias -= rate * gradient_bias / np.sqrt(seen_bias)
    right = (np.sign(x @ weights + bias) == y).astype(float)
    trust = np.stack([right[label == k].mean(axis=0) for k in range(len(names))]) + 1e-6
    return LanguageModel(names, codes, weights, bias, trust / trust.sum(axis=1, keepdims=True))


def labelled_languages(docs: DataFrame, learn: Column, rows: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """About ``rows`` texts of each language in ``lang``, chosen by a hash of ``doc_id``."""
    known = docs.where(learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = known.groupBy("lang").count().collect()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    chosen = [(F.col("lang") == r["lang"]) & (part < min(1 << 30, rows * (1 << 30) // r["count"])) for r in sizes]
    return known.where(reduce(lambda a, b: a | b, chosen, F.lit(False))).select("text", "lang")


_HAS_LETTER = r"\p{L}"


def identify(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text.

    Null texts and texts without a letter are "und" with score 0 and not ambiguous.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        model = sent.value
        parts = [model.losses(frequencies(t)) for t in w.slices(column)]
        losses = np.concatenate([np.zeros((0, len(model.languages))), *parts])
        letters = pc.fill_null(pc.match_substring_regex(column, _HAS_LETTER), False).to_numpy(zero_copy_only=False)
        if not model.languages:
            return [pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column))), pa.array(np.zeros(len(column), bool))]
        best = losses.argmin(axis=1)
        likely = np.exp(-8 * (losses - losses.min(axis=1, keepdims=True)))
        score = 1 / likely.sum(axis=1)
        ranked = np.sort(losses, axis=1)
        near = (ranked[:, 1] - ranked[:, 0] < MARGIN * ranked[:, 1]) if len(model.languages) > 1 else np.zeros(len(best), bool)
        return [
            pa.array(np.where(letters, np.array(model.languages, object)[best], UNKNOWN), pa.string()),
            pa.array(np.where(letters, score, 0.0)),
            pa.array(near & letters),
        ]

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("ambiguous", BooleanType())]
    return add_columns(docs, compute, fields, keep)
