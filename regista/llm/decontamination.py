"""Finding benchmark passages in training texts, and removing the texts or the passages.

The benchmark's word windows are broadcast as a hash set. Each text's windows are screened by
hash in numpy; what passes is looked up as words, so a hash collision is never a hit.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from regista.llm import words as w
from regista.llm.batches import PART_ROWS, add_columns, restored, set_aside

WINDOW = 13
#: Benchmark texts broadcast at once; a larger benchmark takes more passes over the documents.
BLOCK_CHARS = 32_000_000
SCREEN_BITS = 22


class WindowIndex:
    """The windows of some benchmark items, by their words."""

    def __init__(self, items: list[tuple[str, str]], size: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for texts in w.slices(pa.array([text for _, text in items], pa.string())):
            found = w.runs(texts, w.ALPHANUMERIC)
            words = w.span_hashes(texts.data, found.starts, found.ends, lower=True)
            lower = w.LOWER[texts.data]
            for i, n in enumerate(found.counts):
                if not n:
                    continue
                length = min(size, int(n))
                first, last = found.first[i], found.first[i + 1]
                hashes[length].append(w.windows(words[first:last], length))
                for k in range(first, last - length + 1):
                    self.items[joined(lower, found, k, length)].add(items[texts.row + i][0])
        self.screens = {}
        for length, parts in hashes.items():
            known = np.unique(np.concatenate(parts))
            screen = np.zeros(1 << SCREEN_BITS, bool)
            screen[known & np.uint64((1 << SCREEN_BITS) - 1)] = True
            self.screens[length] = (screen, known)

    def candidates(self, words: np.ndarray, length: int) -> np.ndarray:
        """Where windows of this length start whose hash is one of the index."""
        hashes = w.windows(words, length)
        screen, known = self.screens[length]
        maybe = np.flatnonzero(screen[hashes & np.uint64((1 << SCREEN_BITS) - 1)])
        place = np.minimum(np.searchsorted(known, hashes[maybe]), len(known) - 1)
        return maybe[known[place] == hashes[maybe]]


def joined(lower: np.ndarray, found: w.Words, first: int, length: int) -> bytes:
    """The words of a window, one blank between them."""
    bounds = zip(found.starts[first : first + length].tolist(), found.ends[first : first + length].tolist(), strict=True)
    return b" ".join([lower[a:b].tobytes() for a, b in bounds])


def _hits(texts: w.Texts, index: WindowIndex) -> tuple[np.ndarray, list[list[int]], list[list[str]]]:
    """Of each text: the number of words, the words inside hit windows, and the items hit."""
    found = w.runs(texts, w.ALPHANUMERIC)
    words = w.span_hashes(texts.data, found.starts, found.ends, lower=True)
    lower, hit, items = None, np.zeros(len(words), bool), defaultdict(set)
    for length in index.screens:
        at = index.candidates(words, length)
        for k in at[found.text[at] == found.text[at + length - 1]].tolist():
            lower = w.LOWER[texts.data] if lower is None else lower
            if known := index.items.get(joined(lower, found, k, length)):
                hit[k : k + length] = True
                items[int(found.text[k])] |= known
    where = [[] for _ in range(len(texts))]
    for i in items:
        where[i] = np.flatnonzero(hit[found.first[i] : found.first[i + 1]]).tolist()
    return found.counts, where, [sorted(items.get(i, ())) for i in range(len(texts))]


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions of words, from 0) and ``items``.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters. An item's
    windows are its runs of ``size`` words, or all its words if it has fewer. ``hit_words`` lists
    each word inside a window that occurs in the text, ``items`` the ids (as text, sorted) of the
    items with such windows. Null and empty texts and items have no words and no hits; an item
    without an id is listed as "".

    A benchmark of more than BLOCK_CHARS characters is dealt into blocks that are broadcast one
    after the other, so its size only adds passes.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    spark, columns = docs.sparkSession, list(docs.columns if keep is None else keep)
    fields = [
        StructField("n_words", LongType()),
        StructField("hit_words", ArrayType(IntegerType())),
        StructField("items", ArrayType(StringType())),
    ]
    out = docs
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(WindowIndex([(r["id"], r["text"]) for r in rows], size))

        def compute(column: pa.Array, index=index) -> list[pa.Array]:
            parts = [_hits(t, index.value) for t in w.slices(column)]
            return [
                pa.array(np.concatenate([np.zeros(0, np.int64), *[p[0] for p in parts]]), pa.int64()),
                pa.array([x for p in parts for x in p[1]], pa.list_(pa.int32())),
                pa.array([x for p in parts for x in p[2]], pa.list_(pa.string())),
            ]

        if block == 0:
            last = blocks == 1
            out = add_columns(out, compute, fields, columns if last else list(dict.fromkeys([*columns, "text"])), rows=PART_ROWS)
            continue
        earlier = {"hit_words": "__hit_words", "items": "__items"}
        out = add_columns(out.withColumnsRenamed(earlier).checkpoint(), compute, fields, rows=PART_ROWS)
        both = {new: F.array_sort(F.array_union(new, old)) for new, old in earlier.items()}
        out = out.withColumns(both).drop(*earlier.values())
    return out.select(*[c for c in out.columns if c in columns or c in ("n_words", "hit_words", "items")])


def contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a text's words are benchmark words, given its hits."""
    hits = F.size("hit_words")
    return (hits > 0) & (100 * hits >= percent * F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW, percent: int = 5) -> DataFrame:
    """The rows of ``docs`` whose text isn't contaminated, unchanged."""
    found = benchmark_hits(set_aside(docs), benchmark, size)
    return restored(found.where(~contaminated(percent)), docs.columns)


def without_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text, from its first to its last word."""
    found = benchmark_hits(set_aside(docs), benchmark, size)

    @F.pandas_udf("string")
    def cut(texts, hits):
        out = []
        for text, hit in zip(texts, hits, strict=True):
            if text is None or not len(hit):
                out.append(text)
                continue
            data = text.encode()
            found = w.runs(next(w.slices(pa.array([text]))), w.ALPHANUMERIC)
            hit = np.asarray(hit)
            first = hit[np.concatenate([[True], np.diff(hit) > 1])]
            last = hit[np.concatenate([np.diff(hit) > 1, [True]])]
            ends = [0, *found.ends[last].tolist()]
            out.append(b"".join(data[a:b] for a, b in zip(ends, [*found.starts[first].tolist(), len(data)], strict=True)).decode())
        return type(texts)(out, dtype=object)

    return restored(found.withColumn("text", cut("text", "hit_words")), docs.columns)
