"""Exact token counts of every prefix of a text, by dynamic programming over its words.

In byte-pair encoding the last token of a text's encoding follows the encoding of what stands
before it. So the encoding of a prefix is known from a shorter prefix and the one token that may
follow there, and a single pass finds the token count of every prefix. Tokens here never span the
start of a word, so each distinct word is worked out once and a text adds up its words. With the
counts at hand, budget and truncation questions need no further encoding.
"""

from __future__ import annotations

import re
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField
from sentencepiece import SentencePieceProcessor

from regista.llm.batches import add_columns

BLANK = "▁"
_WORD = re.compile(f"{BLANK}+[^{BLANK}]*")
MASK = (1 << 32) - 1


class PrefixCounts(dict):
    """What is known of the beginnings of words: the last token and the number of tokens.

    Words include the blanks before them. Both numbers share an integer: the token's id + 1 (0 for
    a character outside the vocabulary) above COUNT_BITS, the count below.
    """

    MOST = 3_000_000
    #: Longer words are rare and worked out anew each time.
    SHARED = 40
    COUNT_BITS = 32
    _loaded: dict[int, PrefixCounts] = {}

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        ids = range(self.processor.get_piece_size())
        special = (self.processor.is_control, self.processor.is_unknown, self.processor.is_byte, self.processor.is_unused)
        self.pieces = {self.processor.id_to_piece(i): i + 1 for i in ids if not any(f(i) for f in special)}
        self.longest = max(map(len, self.pieces))
        self.follows: dict[int, bool] = {}

    @classmethod
    def of(cls, model: bytes) -> PrefixCounts:
        """The counts for a model, kept from one task of this process to the next."""
        key = zlib.crc32(model)
        if key not in cls._loaded:
            cls._loaded[key] = cls(model)
        return cls._loaded[key]

    def _stay(self, first: int, second: int) -> bool:
        """Whether two tokens stay as they are side by side; a line break keeps others away."""
        pair = [self.processor.id_to_piece(first - 1), self.processor.id_to_piece(second - 1)]
        return self.processor.encode("\n" + "".join(pair).replace(BLANK, " "), out_type=str)[2:] == pair

    def states(self, word: str) -> list[int]:
        """The state after 0, 1, 2 ... characters of a word."""
        found, shared = [0], len(word) <= self.SHARED
        while shared and len(found) <= len(word) and (state := self.get(word[: len(found)])) is not None:
            found.append(state)
        pieces, follows, bits = self.pieces, self.follows, self.COUNT_BITS
        for end in range(len(found), len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = pieces.get(word[start:end])
                if piece is None:
                    continue
                before = found[start] >> bits
                if before:
                    pair = before << 32 | piece
                    stay = follows.get(pair)
                    if stay is None:
                        stay = follows[pair] = self._stay(before, piece)
                    if not stay:
                        continue
                state = (piece << bits) + (found[start] & MASK) + 1
                break
            else:  # one token for each byte of a character outside the vocabulary
                state = (found[end - 1] & MASK) + len(word[end - 1].encode())
            found.append(state)
            if shared:
                self[word[:end]] = state
        return found

    def __missing__(self, word: str) -> int:
        return self.states(word)[-1]

    def words(self, text: str) -> list[str]:
        if len(self) > self.MOST:
            self.clear()
        return _WORD.findall(BLANK + text.replace(" ", BLANK)) if text else []

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        return sum([state & MASK for state in map(self.__getitem__, self.words(text))])

    def prefixes(self, text: str) -> np.ndarray:
        """The token count of ``text[:n]`` for each n."""
        counts, before = [], 0
        for word in self.words(text):
            counts += [before + (state & MASK) for state in self.states(word)[1:]]
            before = counts[-1]
        return np.array([0, *counts[1:]])

    def fit(self, text: str, budget: int) -> int:
        """The length of the longest prefix that has at most ``budget`` tokens."""
        length, before = -1, 0
        for word in self.words(text):
            after = before + (self[word] & MASK)
            if after > budget:
                fits = [n for n, state in enumerate(self.states(word)) if before + (state & MASK) <= budget]
                return max(0, length + fits[-1])
            length, before = length + len(word), after
        return len(text)


def token_counts(docs: DataFrame, model: str, budget: int = 4096, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``fit_chars``.

    ``n_tokens`` is the exact count of the whole text, ``fit_chars`` the number of characters that
    a cut to at most ``budget`` tokens can keep. ``model`` is a SentencePiece BPE file that the
    driver reads and sends to the executors. Null and empty texts have no tokens.
    """
    content = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())

    def compute(column: pa.Array) -> list[pa.Array]:
        counter, rows = PrefixCounts.of(content.value), []
        for value in column:
            text = value.as_py() or ""
            tokens = counter.count(text)
            rows.append((len(text.encode()), tokens, len(text) if tokens <= budget else counter.fit(text, budget)))
        return [pa.array(x, pa.int64()) for x in (zip(*rows, strict=True) if rows else ([], [], []))]

    return add_columns(docs, compute, [StructField(f, LongType()) for f in ("n_bytes", "n_tokens", "fit_chars")], keep)
