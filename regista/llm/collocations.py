"""Word pairs and triples that occur together more often than their parts suggest, by language.

Each task indexes its texts shard by shard: an FM-index over word numbers, sorted as deep as the
longest phrase. Extending the intervals of an index by one word lists every phrase with its count,
and the counts of all shards add up to those of the corpus.

Most phrases are rare, and a phrase can't be frequent unless its parts are. First passes therefore
count mere hashes over the whole corpus, of words and pairs, then of the longer phrases whose parts
are frequent, and mark the frequent ones in a bit map of fixed size. The last pass lists only marked
phrases. A false mark costs a row and changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regista.llm import words as w
from regista.session import fresh_dir

#: Text indexed at once in a task; a longer text makes a shard of its own.
SHARD_BYTES = 3 << 20
#: Hashes that a task sums before it hands them over (16 bytes each).
HELD_HASHES = 1_000_000
#: Bits in the map of frequent parts (32 MB, whatever the size of the corpus).
MARK_BITS = 28
#: Characters for each group in which hashes are summed; such a group then holds some 15 MB.
GROUP_CHARS = 50_000_000

_BYTES = np.arange(256)
_BREAKS = np.isin(_BYTES, [ord(c) for c in ".,;:!?\n\x0b\x0c\r"])
_MEMBERS = ~_BREAKS & (_BYTES != 0x20) & (_BYTES != 0x09)


@dataclass
class Shard:
    """Words of some texts: their bounds, the piece of text each is in, its language and a hash of both."""

    data: np.ndarray
    words: w.Words
    piece: np.ndarray
    lang: np.ndarray
    hashes: np.ndarray

    def joined(self, size: int) -> np.ndarray:
        """Which runs of ``size`` words lie in one piece."""
        n = max(0, len(self.piece) - size + 1)
        return self.piece[:n] == self.piece[size - 1 : size - 1 + n]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Shard, list[str]]]:
    """The shards of batches with the columns ``lang`` and ``text``, and the languages that their numbers stand for."""
    for batch in batches:
        langs = batch.column(0).dictionary_encode()
        names = langs.dictionary.to_pylist()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        seeds = np.concatenate([w.span_hashes(t.data, t.bounds[:-1], t.bounds[1:]) for t in w.slices(langs.dictionary)] or [np.zeros(0, np.uint64)])
        for texts in w.slices(batch.column(1), SHARD_BYTES):
            found = w.runs(texts, _MEMBERS)
            breaks = np.cumsum(_BREAKS[texts.data], dtype=np.int64) if len(texts.data) else np.zeros(0, np.int64)
            lang = codes[texts.row + found.text]
            # Mixed first: a word that is another language's name must not get that language's hash of ours.
            hashes = w.mix(w.span_hashes(texts.data, found.starts, found.ends, lower=True) ^ w.mix(seeds[lang]))
            yield Shard(texts.data, found, breaks[found.starts] + found.text, lang, hashes), names


# --- which words and pairs are frequent ------------------------------------------------------------


def _hash_counts(sizes: tuple[int, ...], bits: int, most: int, marks=None):
    """A ``mapInArrow`` function: hashes of phrases and their counts, packed by their first ``bits`` bits.

    With ``marks`` only phrases count whose parts, one word shorter, are marked.
    """
    def run(batches):
        known = None if marks is None else np.frombuffer(marks.value, np.uint8)
        held = []
        for shard, _ in shards(batches):
            found = []
            for size in sizes:
                use = shard.joined(size)
                if known is not None:
                    parts = marked(phrase_hashes(shard, size - 1), known)
                    use = use & parts[: len(use)] & parts[1 : len(use) + 1]
                found.append(phrase_hashes(shard, size)[use])
            keys, counts = np.unique(np.concatenate(found), return_counts=True)
            if len(keys):
                held.append((keys, counts))
            if sum(len(keys) for keys, _ in held) > HELD_HASHES:
                yield _packed(held, bits, most)
                held = []
        if held:
            yield _packed(held, bits, most)
    return run


def _packed(held: list[tuple[np.ndarray, np.ndarray]], bits: int, most: int) -> pa.RecordBatch:
    """Hashes and counts of several shards, summed, with one row for each group of hashes."""
    keys, counts = (np.concatenate(arrays) for arrays in zip(*held))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[first], np.minimum(np.add.reduceat(counts[order], first), most)
    groups = (keys >> np.uint64(64 - bits)).astype(np.int64)
    low = (keys >> np.uint64(32 - bits)).astype(np.uint32)
    present, starts = np.unique(groups, return_index=True)
    spans = list(zip(starts, [*starts[1:], len(keys)]))
    steps = pa.array([_planes(np.diff(low[i:j], prepend=np.uint32(0))) for i, j in spans], pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(present), steps, pa.array([_planes(counts[i:j]) for i, j in spans], pa.binary())], names=["part", "keys", "counts"]
    )


def _planes(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed, with all their first bytes together, then all second ones and so on.

    The higher bytes of small numbers take few values, which an entropy coder stores in few bits; the
    compression of the shuffle has none.
    """
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _from_planes(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def phrase_hashes(shard: Shard, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, whether or not it lies in one piece."""
    return shard.hashes if size == 1 else w.windows(shard.hashes, size)


def _marks(bits: int, least: int):
    """An ``applyInArrow`` function: the part of the bit map that a group of hashes decides."""
    def run(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.cumsum(_from_planes(k), dtype=np.uint32) for k in table["keys"].to_pylist()])
        counts = np.concatenate([_from_planes(c) for c in table["counts"].to_pylist()])
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        often = keys[first][np.add.reduceat(counts[order].astype(np.int64), first) >= least]
        marks = np.zeros(1 << (MARK_BITS - bits), bool)
        marks[often >> np.uint32(32 - (MARK_BITS - bits))] = True
        return pa.table({"part": table["part"][:1], "marks": pa.array([np.packbits(marks).tobytes()], pa.binary())})
    return run


def frequent_marks(docs: DataFrame, least: int, longest: int) -> Broadcast:
    """A bit for each value of the first MARK_BITS bits of a hash, set if a phrase with it may occur
    ``least`` times in its language. The driver gets 32 MB for each pass, whatever the size of the corpus."""
    context = docs.sparkSession.sparkContext
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    bits = min(20, max(8, ceil(log2(1 + chars / GROUP_CHARS))))
    marks, shared = bytearray(1 << (MARK_BITS - 3)), None
    size = len(marks) >> bits
    for sizes in [(1, 2), *[(n,) for n in range(3, longest + 1)]]:
        counts = docs.mapInArrow(_hash_counts(sizes, bits, least, shared), "part long, keys binary, counts binary")
        for part, bitmap in counts.groupBy("part").applyInArrow(_marks(bits, least), "part long, marks binary").collect():
            at = slice(part * size, (part + 1) * size)
            marks[at] = (np.frombuffer(marks[at], np.uint8) | np.frombuffer(bitmap, np.uint8)).tobytes()
        shared = context.broadcast(bytes(marks))
    return shared


# --- phrases of a shard ----------------------------------------------------------------------------


class PhraseIndex:
    """An FM-index over numbers, where 0 separates sequences; suffixes are sorted by their first ``depth`` numbers.

    An interval of the sorted suffixes stands for the phrase that they begin with. The number before
    each suffix (the Burrows-Wheeler transform) tells by what the phrase can be extended to the left.
    """

    def __init__(self, numbers: np.ndarray, depth: int):
        self.size = int(numbers.max(initial=0)) + 1
        columns = [np.concatenate([numbers[k:], np.zeros(min(k, len(numbers)), numbers.dtype)]) for k in range(depth)]
        if self.size**depth < 1 << 63:
            key = np.zeros(len(numbers), np.int64)
            for column in columns:
                key = key * self.size + column
            self.order = np.argsort(key, kind="stable")
        else:
            self.order = np.lexsort(columns[::-1])
        place = np.empty(len(numbers), np.int64)
        place[self.order] = np.arange(len(numbers))
        self.before = numbers[self.order - 1]
        self.place_before = place[self.order - 1]
        self.first = np.searchsorted(numbers[self.order], np.arange(1, self.size + 1))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Intervals (start, length) of the single numbers from 1 on."""
        return self.first[:-1], np.diff(self.first)

    def extend_left(self, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of all phrases that are one number longer to the left; shorter than ``depth`` before."""
        members = _ranges(starts, lengths)
        key = np.repeat(np.arange(len(starts)), lengths) * self.size + self.before[members]
        inside = self.before[members] > 0
        members, key = members[inside], key[inside]
        order = np.argsort(key, kind="stable")
        key = key[order]
        if not len(key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        return np.minimum.reduceat(self.place_before[members[order]], first), np.diff(np.concatenate([first, [len(key)]]))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of some ranges, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def marked(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set in the map, whose bytes hold eight bits each, highest first."""
    bits = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return marks[bits >> 3] >> (7 - bits & 7).astype(np.uint8) & 1 == 1


def frequent_phrases(shard: Shard, marks: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1: the first word (its number in the shard) of every marked phrase, and its count."""
    _, numbers = np.unique(shard.hashes, return_inverse=True)
    gap = np.concatenate([[1], (np.diff(shard.piece) != 0).astype(np.int64)])
    at = np.arange(len(numbers)) + np.cumsum(gap)
    line = np.zeros(len(numbers) + int(gap.sum()), np.int64)
    line[at] = numbers + 1
    word = np.cumsum(line > 0) - 1
    index = PhraseIndex(line, longest)

    starts, lengths = index.words()
    for size in range(1, longest + 1):
        if size > 1:
            starts, lengths = index.extend_left(starts, lengths)
        first = word[index.order[starts]]
        keep = marked(phrase_hashes(shard, size)[first], marks)
        starts, lengths = starts[keep], lengths[keep]
        yield first[keep], lengths


def _phrase_counts(marks, longest: int):
    """A ``mapInArrow`` function: language, phrase and count; the empty phrase counts all words."""
    def run(batches):
        bits = np.frombuffer(marks.value, np.uint8)
        for shard, names in shards(batches):
            if not len(shard.hashes):
                continue
            lower = w.LOWER[shard.data]
            langs = pa.array(names, pa.string())
            total = np.bincount(shard.lang, minlength=len(names))
            yield pa.RecordBatch.from_arrays([langs, pa.array([""] * len(names)), pa.array(total)], names=["lang", "phrase", "n"])
            for size, (first, counts) in enumerate(frequent_phrases(shard, bits, longest), start=1):
                parts = [_texts(lower, shard.words.starts[first + k], shard.words.ends[first + k]) for k in range(size)]
                phrases = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if size > 1 else parts[0]
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(shard.lang[first])), phrases.cast(pa.string()), pa.array(counts)], names=["lang", "phrase", "n"]
                )
    return run


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts between some bounds."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    content = data[_ranges(starts, ends - starts)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content)])


# --- scores ----------------------------------------------------------------------------------------


def phrase_counts(docs: DataFrame, least: int = 10, longest: int = 3) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``longest`` words that occur ``least`` times in
    their language, and of some rarer ones; the empty phrase has the number of all words.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty). Words are parted by
    blanks and tabs, A-Z is lower-cased, and no phrase crosses a full stop, comma, colon, semicolon,
    question or exclamation mark or line break. Repeated rows count each time.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    found = texts.mapInArrow(_phrase_counts(frequent_marks(texts, least, longest), longest), "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, least: int = 10, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two and three words of each language, by how firmly their words belong together.

    A phrase that occurs ``a`` times is cut in two parts with the counts ``l`` and ``r``; its score is
    the least of 1000000 * a * a / (l * r) over its cuts, rounded down. Phrases that mostly occur inside a
    longer one (half of the time or more) are left out. Columns: lang, rank, phrase, a, l, r, n (all words
    of the language) and score. Empty tables give no rows.
    """
    frequent = phrase_counts(docs, least).where(F.col("n") >= F.when(F.col("phrase") == "", 0).otherwise(least))
    frequent.write.option("compression", "zstd").parquet(path := fresh_dir(docs.sparkSession, "phrases"))
    counts = docs.sparkSession.read.schema(frequent.schema).parquet(path)
    words = F.split("phrase", " ", -1)
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    inner = phrases.where(F.size("words") == 3).select(
        "lang", F.explode(F.array(*[F.array_join(F.slice("words", k, 2), " ") for k in (1, 2)])).alias("phrase"), F.col("a").alias("longer")
    )
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = phrases.join(covered, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    cut = lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("left"), F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("right")
    )
    cuts = kept.select("lang", "phrase", "a", F.explode(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut)).alias("cut"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    parts = cuts.select("lang", "phrase", "a", "cut.*").join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    scored = parts.withColumns({f"exact_{c}": v for c, v in exact.items()}).withColumn(
        "score", F.expr("(1000000 * exact_a * exact_a) div (exact_l * exact_r)")
    )
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = lowest
    # The best of 64 parts of a language first, so that no task gets all its phrases.
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
