"""Exact Jaccard self-join of documents on their word shingles, and the groups that links form.

Documents with equal shingle sets form a class and are compared once. Classes meet in tiles:

1. Sets are looked up within their band of sizes, in one of two ways that lose no link. From
   ``BUCKETS_FROM`` percent on, sets are dealt into more buckets than linked ones can differ in, so
   these have a whole bucket in common. Below it a bucket would hold too few shingles to tell texts
   apart. There, sets are looked up by their rarest shingles: in any common order, linked sets share
   one among the first few of each. The order comes from a table of frequencies of a fixed size.
2. Candidates that hang together go to one tile. Large groups are banded by size, and there is a tile for
   each two slots of the same or of neighbouring bands, so a tile has a bounded number of shingles.
3. In a tile, sets of compatible size are compared by hashed bitmaps: the bits in which they
   differ bound the overlap from above. Only pairs within the bound are intersected exactly, and
   for groups only while they aren't already connected.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from regista.llm import words as w
from regista.llm.batches import PART_ROWS, add_columns
from regista.llm.components import connected_components

SHINGLE = 3
PERCENT = 90
TILE_SHINGLES = 1_000_000
BITMAP = 2048
BUCKETS_FROM = 90
#: The table of frequencies has 2 ** TABLE_BITS counters, sent around in parts.
TABLE_BITS = 23
PART = 1 << 16
#: Up to this many candidates are broadcast to the texts (some 40 MB); more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
#: The table that tells which marks several sets can share has 2 ** FILTER_BITS bits (16 MB).
FILTER_BITS = 27


def _bands(percent: int, up_to: int) -> np.ndarray:
    """The smallest set size of each band, to the second one past ``up_to``.

    Linked sets are at most one band apart. A limit never depends on ``up_to``, so that sets of
    different slices agree on it.
    """
    bounds = [1]
    while len(bounds) < 2 or bounds[-2] <= up_to:
        bounds.append(max(bounds[-1] + 1, -(-120 * bounds[-1] // percent)))
    return np.array(bounds)


def _shingles(texts: w.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: their hashes, and the text each belongs to."""
    found = w.runs(texts, w.SPACED)
    hashes = w.span_hashes(texts.data, found.starts, found.ends, lower=True)
    inside = np.flatnonzero(w.within(found, size))
    keys, owner = [w.windows(hashes, size)[inside]], [found.text[inside]]
    for n in range(1, size):
        short = np.flatnonzero(found.counts == n)
        keys.append(w.windows(hashes, n)[found.first[short]] if len(short) else keys[0][:0])
        owner.append(short)
    keys, owner = np.concatenate(keys), np.concatenate(owner)
    new = ~w.repeats(keys, owner)[0]
    return keys[new], owner[new]


def _buckets(keys: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bucket contents by which each set is looked up, and the set each belongs to.

    With ``spare`` buckets beyond ``d`` + 1, linked sets share more than ``spare`` buckets. A set
    with no more than ``spare`` thin buckets (under two shingles) can therefore leave those out.
    """
    bounds = _bands(percent, int(sizes.max(initial=0)))
    own = np.searchsorted(bounds, sizes, "right") - 1
    hashes, sets = [], []
    for step in (0, 1):
        band = own + step
        takes = (sizes > 0) & ((step == 0) | (100 * sizes >= percent * bounds[band]))
        most = bounds[band + 1] - 1
        differ = 2 * most * (100 - percent) // (100 + percent)
        spare = np.where(differ > 0, 1 + differ // 40, 0)
        number = np.where(takes & (differ > 0), differ + 1 + spare, 0)
        base = np.concatenate([[0], np.cumsum(number)])
        used = number[owner] > 0
        k, o = keys[used], owner[used]
        place = base[o] + ((k >> np.uint64(32)) * number[o].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(base[-1], np.uint64)
        np.add.at(sums, place, w.mix(k))
        filled = np.bincount(place, minlength=base[-1])
        member = np.repeat(np.arange(len(sizes)), number)
        thin = filled < 2
        all_of = np.bincount(member[thin], minlength=len(sizes)) > spare
        kept = ~thin | all_of[member]
        label = (band[member].astype(np.uint64) << np.uint64(40)) + (np.arange(base[-1]) - base[member]).astype(np.uint64)
        hashes.append(w.mix(sums + w.mix(label))[kept])
        sets.append(member[kept])
    return np.concatenate(hashes), np.concatenate(sets)


def _counter(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - TABLE_BITS)


def _added(kind: type) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adds up the same part of several tables, whose counters are of ``kind``."""

    def add(tables: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PART, np.uint64)
        for counts in tables["counts"]:
            total += np.frombuffer(zlib.decompress(counts), kind)
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        return pd.DataFrame({"part": tables["part"].iloc[:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    return add


def shingle_frequencies(docs: DataFrame, size: int = SHINGLE) -> np.ndarray:
    """In how many texts the shingles of each counter occur; the table's size is fixed."""

    def count(batches):
        found = np.zeros(1 << TABLE_BITS, np.uint32)
        for batch in batches:
            for texts in w.slices(batch.column(0)):
                np.add.at(found, _counter(_shingles(texts, size)[0]), 1)
        parts = np.minimum(found, np.iinfo(np.uint16).max).astype(np.uint16).reshape(-1, PART)
        columns = [pa.array(range(len(parts)), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in parts], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "counts"])

    fields = "part int, counts binary"
    tables = docs.select(F.col("text").cast("string")).mapInArrow(count, fields)
    some = tables.groupBy("part", F.spark_partition_id() % 1000).applyInPandas(_added(np.uint16), fields)
    out = np.zeros(((1 << TABLE_BITS) // PART, PART), np.uint32)
    for row in some.groupBy("part").applyInPandas(_added(np.uint32), fields).toLocalIterator():
        out[row["part"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return out.reshape(-1)


def _marks(
    keys: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The marks by which each set is looked up, and the set each belongs to.

    A set of n shingles shares ``percent`` of them or more with a linked one. Leaving out one fewer
    than that from the end of the order keeps a common shingle in both.
    """
    order = np.lexsort((keys, frequencies[_counter(keys)], owner))
    keys, owner = keys[order], owner[order]
    first = np.concatenate([[0], np.cumsum(sizes)])
    rare = np.arange(len(keys)) - first[owner] <= (sizes - -(-percent * sizes // 100))[owner]
    keys, owner = keys[rare], owner[rare]
    bounds = _bands(percent, int(sizes.max(initial=0)))
    own = np.searchsorted(bounds, sizes, "right") - 1
    near_next = (100 * sizes >= percent * bounds[own + 1])[owner]
    band = own[owner].astype(np.uint64)
    marks = [w.mix(keys + w.mix(band + np.uint64(1))), w.mix(keys + w.mix(band + np.uint64(2)))[near_next]]
    return np.concatenate(marks), np.concatenate([owner, owner[near_next]])


def shingle_sets(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's 128-bit hash ``k1``, ``k2``, and its ``marks``.

    Linked sets have a mark in common. Copies in one Arrow batch get their marks once: the others would only repeat them.
    """

    table = None
    if percent < BUCKETS_FROM:
        table = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs, size))

    def compute(column: pa.Array) -> list[pa.Array]:
        seen: set[tuple[int, int]] = set()
        n, k1, k2, counts, values = [], [], [], [], []
        for texts in w.slices(column):
            keys, owner = _shingles(texts, size)
            sizes = np.bincount(owner, minlength=len(texts))
            a = _set_sums(keys, owner, len(texts))
            b = _set_sums(keys ^ np.uint64(0x5851F42D4C957F2D), owner, len(texts))
            new = np.zeros(len(texts), bool)
            for i, pair in enumerate(zip(a.tolist(), b.tolist(), strict=True)):
                new[i] = pair not in seen
                seen.add(pair)
            first = new[owner]
            sets = keys[first], owner[first], np.where(new, sizes, 0), percent
            found, member = _buckets(*sets) if table is None else _marks(*sets, table.value)
            order = np.argsort(member, kind="stable")
            n.append(sizes), k1.append(a), k2.append(b)
            counts.append(np.bincount(member, minlength=len(texts))), values.append(found[order])
        join = lambda parts, kind: np.concatenate(parts).view(kind) if parts else np.zeros(0, kind)
        offsets = np.concatenate([[0], np.cumsum(join(counts, np.int64))]).astype(np.int32)
        return [
            *(pa.array(join(x, np.int64), pa.int64()) for x in (n, k1, k2)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(join(values, np.int64))),
        ]

    fields = [StructField(c, LongType()) for c in ("n_shingles", "k1", "k2")]
    return add_columns(docs, compute, [*fields, StructField("marks", ArrayType(LongType()))], ["doc_id"])


def _links(tile: pd.DataFrame, percent: int, every: bool = False) -> pd.DataFrame:
    """Links that connect all linked sets of a tile, at most one fewer than there are sets; or ``every`` link."""
    tile = tile.assign(n=tile["shingles"].map(len)).sort_values(["n", "k1"], ignore_index=True)
    sets, sizes = [np.asarray(x) for x in tile["shingles"]], tile["n"].to_numpy()
    bits = np.zeros((len(sets), BITMAP), np.uint8)
    for row, found in zip(bits, sets, strict=True):
        row[:] = np.bincount(found & (BITMAP - 1), minlength=BITMAP) & 1
    bits = np.packbits(bits, axis=1).view(np.uint64)
    left, pairs = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        reached = [start] if every or left[start] else []
        left[start] = False
        while reached:
            p = reached.pop()
            low = np.searchsorted(100 * sizes, percent * sizes[p], "left")
            high = np.searchsorted(percent * sizes, 100 * sizes[p], "right")
            near = low + np.flatnonzero(left[low:high])
            total = sizes[near] + sizes[p]
            most = (total - np.bitwise_count(bits[near] ^ bits[p]).sum(axis=1, dtype=np.int64)) // 2
            for q in near[100 * most >= percent * (total - most)]:
                shared = len(np.intersect1d(sets[p], sets[q], assume_unique=True))
                if 100 * shared >= percent * (sizes[p] + sizes[q] - shared):
                    pairs.append((p, q))
                    if not every:
                        left[q] = False
                        reached.append(q)
    keys = tile["k1"].to_numpy()
    p, q = np.array(pairs, np.int64).reshape(-1, 2).T
    return pd.DataFrame({"a": keys[p], "b": keys[q]})


def _set_sums(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A hash of each text's shingle set that doesn't depend on their order."""
    sums = np.zeros(texts, np.uint64)
    np.add.at(sums, owner, w.mix(keys))
    return sums


def _sets_of(docs: DataFrame, size: int) -> DataFrame:
    """``k1``, ``root`` and slots of ``docs`` with the sorted hashes of the shingles of ``text``.

    Where an id stands on several texts, only the text that ``k1`` was computed from counts.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        out, sums = [], []
        for texts in w.slices(column):
            keys, owner = _shingles(texts, size)
            order = np.lexsort((keys, owner))
            counts = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
            out += np.split(keys[order].view(np.int64), counts)
            sums += _set_sums(keys, owner, len(texts)).view(np.int64).tolist()
        return [pa.array(out, pa.list_(pa.int64())), pa.array(sums, pa.int64())]

    fields = [StructField("shingles", ArrayType(LongType())), StructField("own", LongType())]
    return add_columns(docs, compute, fields, ["k1", "root", "slot", "meets"], rows=PART_ROWS).where("own = k1").drop("own")


def _classes(sets: DataFrame) -> DataFrame:
    """The smallest id of the documents with each set."""
    return sets.where("n_shingles > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("smallest"))


def _bit(marks: np.ndarray) -> np.ndarray:
    return marks.view(np.uint64) >> np.uint64(64 - FILTER_BITS)


def _possible(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """``k1`` and ``mark`` for the marks of ``sets`` that can be in ``shared``: all that are, and few others.

    They are told by a table of bits, whose size is fixed and which is put together in parts.
    """
    size = 1 << (FILTER_BITS - 8)

    def pack(marks: pa.Table) -> pa.Table:
        bits = np.zeros(size, bool)
        bits[_bit(marks["mark"].to_numpy()) & np.uint64(size - 1)] = True
        return pa.table({"part": marks["part"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    parts = shared.select("mark", F.shiftrightunsigned("mark", 56).cast("int").alias("part"))
    table = np.zeros((256, size // 8), np.uint8)
    for row in parts.groupBy("part").applyInArrow(pack, "part int, bits binary").collect():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    known = sets.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def keep(batches):
        for batch in batches:
            lists = batch.column(1)
            marks, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy())
            bit = _bit(marks)
            found = np.flatnonzero(known.value[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8) & 1)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner[found])), pa.array(marks[found])], names=["k1", "mark"])

    return sets.select("k1", "marks").mapInArrow(keep, "k1 long, mark long")


def _neighbours(sets: DataFrame) -> DataFrame:
    """Each set ``k1`` with the smallest ``other`` set of each of its marks.

    Very many sets can have the same mark. The smallest is found by an aggregation, which combines
    rows before they are shuffled, and joined back, which Spark can split among tasks. Most marks
    belong to one set only and are left out before the join, so that they are shuffled once.
    """
    rows = sets.select("k1", F.explode("marks").alias("mark"))
    shared = rows.groupBy("mark").agg(F.min("k1").alias("other"), F.max("k1").alias("last")).where("other < last")
    shared = shared.select("mark", "other").checkpoint()
    return _possible(sets, shared).join(shared, "mark").where("other < k1").select("k1", "other").distinct()


def _slots(members: DataFrame, percent: int, tile: int) -> DataFrame:
    """``members`` (k1, root, n_shingles) with their ``slot`` and the slots that it ``meets``.

    A group of up to ``tile`` shingles has one slot. A larger one is banded by size, so that linked sets are
    in the same band or in neighbouring ones, and a band of more than ``tile`` shingles is dealt to
    several slots. A set only meets the slots of its own and of the neighbouring bands.
    """
    width = math.log(100 / percent) * 1.001 if percent < 100 else 1e-9
    whole = members.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    banded = members.join(whole, "root").withColumn(
        "band", F.when(F.col("total") <= tile, 0).otherwise(F.floor(F.log("n_shingles") / width)).cast("long")
    )
    bands = banded.groupBy("root", "band").agg(F.ceil(F.sum("n_shingles") / tile).alias("own"))
    by_band = Window.partitionBy("root").orderBy("band").rangeBetween
    beside = lambda step: F.coalesce(F.max("own").over(by_band(step, step)), F.lit(0))
    bands = bands.withColumns({"below": beside(-1), "above": beside(1)})

    slot = lambda band, block: band * (1 << 32) + block
    every = lambda band, n: F.when(n > 0, F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda i: slot(band, i))).otherwise(
        F.array().cast("array<long>")
    )
    band = F.col("band")
    near = F.concat(every(band - 1, F.col("below")), every(band, F.col("own")), every(band + 1, F.col("above")))
    placed = banded.join(bands, ["root", "band"]).withColumn("slot", slot(band, F.pmod(F.xxhash64("k1"), F.col("own"))))
    # Sets of one slot meet in any of its tiles; it has a tile of its own only if there is no other.
    return placed.withColumn("meets", F.when(F.size(near) == 1, near).otherwise(F.array_remove(near, F.col("slot"))))


def _tiles(docs: DataFrame, sets: DataFrame, size: int, percent: int, tile: int) -> GroupedData:
    """``k1`` and ``shingles`` of all candidates, so grouped that any two that hang together meet."""
    groups = connected_components(_neighbours(sets)).withColumnsRenamed({"node": "k1"})

    # Equal sets are combined before they are shuffled: most texts of a corpus can be copies of one.
    one_of = sets.groupBy("k1").agg(F.max("n_shingles").alias("n_shingles"), F.min("doc_id").alias("doc_id"))
    chosen = _slots(one_of.join(groups, "k1"), percent, tile).select("doc_id", "k1", "root", "slot", "meets").checkpoint()
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    members = _sets_of(docs.select("doc_id", "text").join(chosen, "doc_id").distinct(), size)
    tiles = members.withColumn("other", F.explode("meets"))
    return tiles.groupBy("root", F.least("slot", "other").alias("i"), F.greatest("slot", "other").alias("j"))


def linked_documents(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, tile: int = TILE_SHINGLES) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link when their sets of distinct ``size``-word shingles, ASCII letters lower-cased,
    have a Jaccard similarity of ``percent`` or more. ``component_id`` is the smallest id that links
    reach. A text of fewer words has one shingle, all of it. Null and empty texts, and texts of
    white space, have none and are linked with nothing. Repeated rows are copies of each other.
    """
    sets = shingle_sets(docs, size, percent).checkpoint()
    links = _tiles(docs, sets, size, percent, tile).applyInPandas(lambda pdf: _links(pdf, percent), "a long, b long")

    roots = connected_components(links).withColumnsRenamed({"node": "k1"})
    linked = _classes(sets).join(roots, "k1", "left").withColumn("root", F.coalesce("root", "k1"))
    smallest = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    found = linked.join(smallest, "root").select("k1", "k2", "component_id")
    out = sets.select("doc_id", "n_shingles", "k1", "k2").join(found, ["k1", "k2"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_links(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, tile: int = TILE_SHINGLES) -> DataFrame:
    """``doc_id`` and ``other_id`` for every link between two documents with different shingle sets.

    Links are those of :func:`linked_documents`. Documents with equal sets have the same links, which
    are given once, for the smallest id. Their number grows with the square of a group's size.
    """
    sets = shingle_sets(docs, size, percent).checkpoint()
    links = _tiles(docs, sets, size, percent, tile).applyInPandas(lambda pdf: _links(pdf, percent, every=True), "a long, b long").distinct()
    ids = _classes(sets)
    links = links.join(ids.select(F.col("k1").alias("a"), F.col("smallest").alias("one")), "a")
    links = links.join(ids.select(F.col("k1").alias("b"), F.col("smallest").alias("two")), "b")
    return links.select(F.least("one", "two").alias("doc_id"), F.greatest("one", "two").alias("other_id"))


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each linked group, the one with the smallest id.

    Texts without shingles stay. Of repeated rows one stays, also among rows without an id.
    """
    chosen = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    ids = linked_documents(docs, size, percent).groupBy("doc_id").agg(F.bool_or(chosen).alias("__first"), F.count("*").alias("__rows"))
    # Most documents stay and have one row. Only the others are looked up, so that texts needn't be shuffled.
    special = ids.where("doc_id is not null and (__rows > 1 or not __first)").select("doc_id", "__first").checkpoint()
    if special.count() <= BROADCAST_ROWS:
        special = F.broadcast(special)
    known = docs.where("doc_id is not null").join(special, "doc_id", "left")
    repeated = known.where("__first").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    nameless = docs.where("doc_id is null").dropDuplicates(["text"])
    return known.where("__first is null").select(*docs.columns).union(repeated).union(nameless)
