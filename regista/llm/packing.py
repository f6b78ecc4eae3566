"""Packing tokenized documents into training sequences with as little padding as possible.

Bins are built in rounds. In each, groups of items are packed on their own by best fit, largest
first. Nearly full bins are done; the others become the items of the next round, in fewer groups.
A group's bins depend only on its items, so a task that runs again makes the same ones.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Callable
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from regista.llm.batches import add_columns

LENGTH = 4096
END_ID = 1
#: Tokens that a finished bin may leave free.
SLACK = 8
GROUP_ITEMS = 20_000


def _splitter() -> re.Pattern:
    """The tokenizer's pre-tokenization for lower-case Latin-1 text."""
    kinds = {kind: "".join(re.escape(chr(c)) for c in range(256) if unicodedata.category(chr(c))[0] == kind) for kind in "LN"}
    blank = r"\t\n\x0b\x0c\r \x85\xa0"
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{kinds['L']}]+|[{kinds['N']}]|[^{blank}{kinds['L']}{kinds['N']}]+")


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + k for k, b in enumerate(others)}


class _Remembered(dict):
    """Token ids of each word as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        self[word] = found = np.array(self.encode(word), "<u4").tobytes()
        return found


class WordEncoder:
    """Token ids of whole texts from a tokenizer whose tokens never span a blank.

    Each distinct word is encoded once and remembered. Latin-1 texts are split as the tokenizer
    splits them, so its model alone can encode their words; others, and texts with its special
    strings, are split only at blanks and take the whole tokenizer.
    """

    MOST_WORDS = 1_000_000
    _loaded: dict[int, WordEncoder] = {}

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        model, letters = tokenizer.model, _byte_letters()
        self.split = _splitter().findall
        self.words = _Remembered(lambda x: [t.id for t in model.tokenize(x.encode().decode("latin-1").translate(letters))])
        self.parts = _Remembered(lambda x: tokenizer.encode(x, add_special_tokens=False).ids)

    @classmethod
    def of(cls, definition: str) -> WordEncoder:
        """The encoder of a tokenizer, kept from one task of this process to the next."""
        key = zlib.crc32(definition.encode())
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit integers."""
        known, words = self.parts, None
        if "<|" not in text:
            try:
                text.encode("latin-1")
                known, words = self.words, self.split(text.lower())
            except UnicodeEncodeError:
                pass
        if len(known) > self.MOST_WORDS:
            known.clear()
        return b"".join(map(known.__getitem__, text.split(" ") if words is None else words))


PIECE = StructType(
    [
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids_crc32", LongType()),
    ]
)
_ARROW_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and the pieces of each document: all its ids and the end id, cut every ``length``.

    ``tokenizer`` is a JSON file that the driver reads and sends to the executors. Null texts
    count as empty and have only the end id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    end = np.array([END_ID], "<u4").tobytes()

    def compute(column: pa.Array) -> list[pa.Array]:
        encoder, out = WordEncoder.of(definition.value), []
        for text in column:
            ids = encoder.encode(text.as_py() or "") + end
            parts = [ids[a : a + 4 * length] for a in range(0, len(ids), 4 * length)]
            out.append([{"piece": k, "start": k * length, "length": len(p) // 4, "ids_crc32": zlib.crc32(p)} for k, p in enumerate(parts)])
        return [pa.array(out, pa.list_(_ARROW_PIECE))]

    pieces = add_columns(docs, compute, [StructField("pieces", ArrayType(PIECE))], ["doc_id"])
    return pieces.select("doc_id", F.inline("pieces"))


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, taken in the given order: the fullest open bin that it fits."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, made, out = 0, 0, np.empty(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        if fits := free >> size:
            room = size + (fits & -fits).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                free ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        out[i] = chosen
        if left := room - size:
            open_bins[left].append(chosen)
            free |= 1 << left
    return out


def _pack_group(table: pa.Table, capacity: int) -> pa.Table:
    """A group's items (``members``, ``size``) as bins of the same form, members side by side."""
    members = table["members"].combine_chunks()
    sizes = table["size"].to_numpy()
    first = members.offsets.to_numpy()[:-1]
    values = members.values
    keys = [values.field(f).fill_null(-1).to_numpy(zero_copy_only=False)[first] for f in ("ids_crc32", "piece", "doc_id")]
    order = np.lexsort([*keys, -sizes])
    bins = best_fit(sizes[order], capacity)
    by_bin = np.argsort(bins, kind="stable")
    packed = members.take(pa.array(order[by_bin]))
    content = packed.flatten()
    counts = np.diff(packed.offsets.to_numpy())
    bounds = np.concatenate([[0], np.cumsum(np.bincount(bins[by_bin], counts).astype(np.int64))])
    lengths = content.field("length").to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths)])
    offsets = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
    fields = [content.field(k) if f.name != "offset" else pa.array(offsets) for k, f in enumerate(content.type)]
    content = pa.StructArray.from_arrays(fields, names=[f.name for f in content.type])
    made = len(bounds) - 1
    return pa.table(
        {
            "members": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), content),
            "size": pa.array(ends[bounds[1:]] - ends[bounds[:-1]]),
            "group": pa.array(np.full(made, table["group"][0].as_py()), pa.int64()),
            "number": pa.array(np.arange(made)),
        }
    )


def pack(pieces: DataFrame, length: int = LENGTH, slack: int = SLACK, group_items: int = GROUP_ITEMS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in sequences of ``length``.

    Every piece is placed exactly once and sequences have no gaps. Rounds end when a single group
    is left or when merging groups no longer saves a hundredth of the bins.
    """
    member = F.struct(*pieces.columns, F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.array(member).alias("members"), F.col("length").alias("size")).checkpoint()
    fields = [StructField(f.name, f.dataType) for f in items.schema["members"].dataType.elementType]
    schema = StructType([StructField("members", ArrayType(StructType(fields)))])
    for name in ("size", "group", "number"):
        schema = schema.add(name, LongType())
    left, turn, done = items.count(), 0, []
    while left or not done:
        groups = max(1, -(-left // group_items))
        key = F.pmod(F.xxhash64(F.col("members")[0]), F.lit(groups))
        bins = items.withColumn("group", key).groupBy("group").applyInArrow(lambda t: _pack_group(t, length), schema).checkpoint()
        unfilled = bins.where(F.col("size") < length - slack)
        still = unfilled.count()
        last = groups == 1 or still > 0.99 * left
        bin_id = F.shiftleft(F.lit(turn).cast("long"), 58) + F.shiftleft("group", 24) + F.col("number")
        done.append((bins if last else bins.where(F.col("size") >= length - slack)).select(bin_id.alias("sequence_id"), "members"))
        items, left, turn = unfilled.select("members", "size"), 0 if last else still, turn + 1
    sequences = reduce(DataFrame.union, done).select("sequence_id", F.inline("members"))
    return sequences.select(*pieces.columns, "sequence_id", "offset")
