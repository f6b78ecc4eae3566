"""Tokens against the tokenizer itself, and packings against their own conditions."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from regista.llm.packing import best_fit, pack, token_pieces

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, odd_docs):
    rng = random.Random(5)
    strange = ["".join(chr(rng.choice([rng.randrange(256), rng.randrange(128), 32, 39, 115, 0x301, 0x130, 0x3A3])) for _ in range(200)) for _ in range(40)]
    texts = ["It's 'S the <|endoftext|>end", *strange, *[r["text"] for r in odd_docs.collect()]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer, expected = Tokenizer.from_file(FILE), []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[start : start + 4096], "<u4")
            expected.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(map(tuple, token_pieces(docs, FILE).collect())) == expected


def test_every_piece_is_packed_once_without_gaps(spark):
    rng = random.Random(1)
    rows = [(i, 0, 0, rng.choice([1, 5, 40, 60, 99, 100]), i) for i in range(3000)] + [(7, 0, 0, 5, 7)] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long")
    packed = pack(pieces, length=100, slack=0, group_items=200).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(map(tuple, packed[pieces.columns].to_numpy().tolist())) == sorted(rows)
    assert (packed.groupby("sequence_id")["length"].cumsum() - packed["length"] == packed["offset"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 100
    fewest = -(-sum(r[3] for r in rows) // 100)
    assert packed["sequence_id"].nunique() <= 1.02 * fewest


def test_best_fit_takes_the_fullest_bin():
    assert best_fit(np.array([6, 7, 3, 4, 10]), 10).tolist() == [0, 1, 1, 0, 2]


def test_no_documents(no_docs):
    assert pack(token_pieces(no_docs, FILE)).count() == 0
