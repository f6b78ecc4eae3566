"""Which licences a text names or quotes.

Short phrases settle most cases. For notices, whose wording varies, a positional index holds where in each
notice its rare words stand. A text's licence words are looked up, rarest first by their inverse
document frequency among the notices; those that agree on where a notice would begin are its matches. A
notice counts when enough of its rare words agree and its key phrases stand there word by word.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType

from regista.llm import words as w
from regista.llm.batches import add_columns
from regista.llm.decontamination import WindowIndex, joined

#: Phrases that name a licence wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


@dataclass(frozen=True)
class Notice:
    """A licence's usual notice, and the phrases without which it is another text."""

    label: str
    text: str
    keys: tuple[str, ...]


#: The opening words of common licence notices.
NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction", ("hereby granted free of charge", "without restriction")),
    Notice("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License",
           ("apache license", "2 0")),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Notice("gpl-3", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
           "Foundation, either version 3 of the License, or any later version", ("gnu general public license", "version 3")),
    Notice("gpl-2", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
           "Foundation; either version 2 of the License, or any later version", ("gnu general public license", "version 2")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met", ("source and binary forms", "are permitted provided that")),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
           ("distribute this software for any purpose",)),
    Notice("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered software", "public domain")),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
           ("creative commons", "attribution noncommercial")),
    Notice("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
           ("creative commons", "attribution sharealike")),
]
#: Words in more notices than this part of them say nothing about which notice it is.
COMMON_PART = 0.4
#: The weight of a notice's rare words that must stand at matching places.
LEAST_MATCH = 0.6
#: Words by which places may be off, for inserted and missing words.
SHIFT = 3


@dataclass
class NoticeIndex:
    """For each rare word of the notices: in which of them it stands, where, and its share of their weight."""

    notices: list[Notice]
    phrases: dict[str, str]
    postings: dict[int, list[tuple[int, int, float]]] = field(default_factory=lambda: defaultdict(list))

    def __post_init__(self):
        keys = {key for notice in self.notices for key in notice.keys}
        self.exact = WindowIndex([(p, p) for p in {*self.phrases, *keys}], max(len(p.split()) for p in {*self.phrases, *keys}))
        hashes = []
        for texts in w.slices(pa.array([n.text for n in self.notices], pa.string())):
            found = w.runs(texts, w.ALPHANUMERIC)
            every = w.span_hashes(texts.data, found.starts, found.ends, lower=True).tolist()
            hashes += [every[a:b] for a, b in zip(found.first, found.first[1:])]
        self.sizes = [len(h) for h in hashes]
        spread = defaultdict(int)
        for own in hashes:
            for word in set(own):
                spread[word] += 1
        for number, own in enumerate(hashes):
            idf = [(place, word, log(len(hashes) / spread[word])) for place, word in enumerate(own) if spread[word] <= COMMON_PART * len(hashes)]
            total = sum(weight for _, _, weight in idf)
            for place, word, weight in idf:
                self.postings[word].append((number, place, weight / total))
        self.rare = np.array(sorted(self.postings), np.uint64)

    def aligned(self, hits: list[tuple[int, int]]) -> dict[int, list[tuple[float, int]]]:
        """For each notice, where it may begin in a text and how much of its weight agrees, best first.

        ``hits`` are the text's rare words: (place, word), by place.
        """
        votes = defaultdict(list)
        for at, word in hits:
            for number, place, weight in self.postings[word]:
                votes[number].append((at - place, place, weight))
        found = {}
        for number, cast in votes.items():
            cast.sort()
            begins, weights = np.array([c[0] for c in cast]), np.array([c[2] for c in cast])
            sums = np.concatenate([[0.0], np.cumsum(weights)])
            last = np.searchsorted(begins, begins + SHIFT, "right")
            for i in np.flatnonzero(sums[last] - sums[:-1] >= LEAST_MATCH - 1e-9).tolist():
                agreed = {place: weight for _, place, weight in cast[i : last[i]]}
                if sum(agreed.values()) >= LEAST_MATCH - 1e-9:
                    found.setdefault(number, []).append((min(1.0, sum(agreed.values())), int(begins[i])))
        return {number: sorted(places, key=lambda p: (-p[0], p[1])) for number, places in found.items()}


def phrase_places(lower: np.ndarray, found: w.Words, hashes: np.ndarray, index: WindowIndex) -> dict[int, list[tuple[int, str]]]:
    """For each text with any: the (place, phrase) of every phrase, word by word."""
    places = defaultdict(list)
    for length in index.screens:
        at = index.candidates(hashes, length)
        for k in at[found.text[at] == found.text[at + length - 1]].tolist():
            text = int(found.text[k])
            places[text] += [(k - int(found.first[text]), phrase) for phrase in index.items.get(joined(lower, found, k, length), ())]
    return places


def text_licenses(texts: w.Texts, index: NoticeIndex) -> tuple[np.ndarray, list[list[dict]]]:
    """The number of words of each text and what was found in it."""
    words = w.runs(texts, w.ALPHANUMERIC)
    hashes = w.span_hashes(texts.data, words.starts, words.ends, lower=True)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    places = phrase_places(w.LOWER[texts.data], words, hashes, index.exact)
    for text, phrases in places.items():
        found[text] = [
            {"label": index.phrases[p], "word": at, "score": 1.0, "phrase": True} for at, p in sorted(phrases) if p in index.phrases
        ]
    rare = np.flatnonzero(np.isin(hashes, index.rare))
    for text in np.unique(words.text[rare]).tolist():
        if text not in places:
            continue
        first = int(words.first[text])
        a, b = np.searchsorted(rare, [first, words.first[text + 1]])
        starts = defaultdict(list)
        for at, phrase in sorted(places[text]):
            starts[phrase].append(at)
        for number, begins in index.aligned([(int(i) - first, int(hashes[i])) for i in rare[a:b]]).items():
            notice, size = index.notices[number], index.sizes[number]
            for score, begin in begins:
                if all(_between(starts[key], begin - SHIFT, begin + size + SHIFT) for key in notice.keys):
                    found[text].append({"label": notice.label, "word": max(0, begin), "score": score, "phrase": False})
                    break
    return words.counts, found


def _between(places: list[int], low: int, high: int) -> bool:
    at = np.searchsorted(places, low)
    return at < len(places) and places[at] <= high


FOUND = StructType([
    StructField("label", StringType()), StructField("word", LongType()), StructField("score", DoubleType()), StructField("phrase", BooleanType()),
])
_ARROW_FOUND = pa.struct([("label", pa.string()), ("word", pa.int64()), ("score", pa.float64()), ("phrase", pa.bool_())])


def find_licenses(docs: DataFrame, keep: list[str] | None = None, notices: list[Notice] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: an array of (label, word, score, phrase) for each whole text.

    Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters; ``word`` is the place where a
    phrase or notice begins. Every place of a phrase is listed (``phrase`` true, score 1), and the best place of each
    notice with the part of its rare words found there. Null and empty texts have no words and no licences.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, phrases))

    def compute(column: pa.Array) -> list[pa.Array]:
        parts = [text_licenses(texts, index.value) for texts in w.slices(column)]
        counts = np.concatenate([c for c, _ in parts] or [np.zeros(0, np.int64)])
        return [pa.array(counts, pa.int64()), pa.array([f for _, found in parts for f in found], pa.list_(_ARROW_FOUND))]

    return add_columns(docs, compute, [StructField("n_words", LongType()), StructField("licenses", ArrayType(FOUND))], keep)
