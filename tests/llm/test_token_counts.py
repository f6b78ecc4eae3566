"""Prefix counts against encoding every prefix anew."""

import os
import random
from pathlib import Path

from sentencepiece import SentencePieceProcessor

from regista.llm.token_counts import PrefixCounts, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    rng = random.Random(2)
    strange = ["".join(chr(rng.choice([rng.randrange(128), 32, 32, 0x2581, 0xE9, rng.randrange(0x3000)])) for _ in range(80)) for _ in range(30)]
    return ["", " ", "  two  blanks ", "Internationalisation, unbelievably!", "a\n\tb </s> <0x0A>", *strange]


def test_every_prefix_has_its_exact_count():
    library, counts = SentencePieceProcessor(model_file=FILE), PrefixCounts(Path(FILE).read_bytes())
    for text in texts():
        expected = [len(library.encode(text[:n])) for n in range(len(text) + 1)]
        assert counts.prefixes(text).tolist() == expected
        assert counts.count(text) == expected[-1]
        for budget in (0, 1, 5, 1000):
            assert counts.fit(text, budget) == max(n for n, c in enumerate(expected) if c <= budget)


def test_odd_rows(odd_docs, no_docs):
    library = SentencePieceProcessor(model_file=FILE)
    for row in token_counts(odd_docs, FILE, 4096).collect():
        text = row["text"] or ""
        assert (row["n_bytes"], row["n_tokens"]) == (len(text.encode()), len(library.encode(text)))
        assert row["fit_chars"] == len(text) or row["n_tokens"] > 4096
    assert token_counts(no_docs, FILE).count() == 0
