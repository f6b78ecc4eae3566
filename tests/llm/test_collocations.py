import re
from collections import Counter

import pytest

from regista.llm import collocations as c


def brute_force(rows, least, best):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in frequent.items():
        longer = [n for (other, *w), n in frequent.items() if other == lang and len(w) > len(words) and " ".join(words) in {" ".join(w[:2]), " ".join(w[1:])}]
        if any(100 * n >= 50 * a for n in longer):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:best], start=1)
    )


TEXTS = [
    ("en", "New York city is big. New York City, new york\tcity! york city is\nnew york"),
    ("en", "the  cat sat; the cat sat on the mat: the the the the"),
    (None, "the cat sat the cat sat"),
    (None, None),
    ("fr", ""),
    ("fr", " \t.\n, "),
    ("de", "ñandú ça va ñandú ça va ÑANDÚ ça va"),
    ("de", "wort " * 30_000),
    ("en", "x" * 30_000),
]


@pytest.mark.parametrize("best", [3, 2000])
def test_equals_counting_every_phrase(spark, best):
    rows = TEXTS * 3
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = [tuple(r) for r in c.collocations(docs, 4, best).collect()]
    assert sorted(got) == brute_force(rows, 4, best)


def test_words_that_name_another_language(spark):
    rows = [("de", "en la mer en de")] * 5 + [("en", "de la mer de en")] * 4 + [("", "de en la")] * 4 + [(None, "de und")] * 4 + [("de", "und de")] * 6
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    assert sorted(tuple(r) for r in c.collocations(docs, 4).collect()) == brute_force(rows, 4, 2000)


def test_no_documents(no_docs):
    assert c.collocations(no_docs).count() == 0
