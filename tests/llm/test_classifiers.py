"""Held-out accuracy of the learned models on made-up texts, and their results for odd rows."""

import numpy as np
import pyarrow as pa

from regista.llm import language_id, quality_classifier, toxicity
from regista.llm import words as w
from regista.llm.batches import by_hash, labelled_texts

SYLLABLES = {"aa": "ka to mi re su no", "bb": "sch ung ein lich ver", "cc": "ción ado que ez ñ", "dd": "eau oi ê ment ç"}


def sentences(rng, syllables, n):
    parts = syllables.split()
    return [" ".join("".join(rng.choice(parts, rng.integers(1, 4))) for _ in range(rng.integers(10, 80))) for _ in range(n)]


def halves(texts, labels):
    return pa.array(texts[::2]), np.array(labels[::2]), pa.array(texts[1::2]), np.array(labels[1::2])


def all_of(column, score):
    return np.concatenate([score(t) for t in w.slices(column)])


def test_toxicity():
    rng = np.random.default_rng(1)
    texts, labels = sentences(rng, SYLLABLES["aa"], 800), [i // 2 % 4 == 0 for i in range(800)]
    texts = [t + " Grumble! " + t if bad else t for t, bad in zip(texts, labels, strict=True)]
    train, y, test, expected = halves(texts, np.array(labels).astype(int))
    model = toxicity.train(train, y)
    assert (((all_of(test, model.probabilities)) >= 0.5) == expected).mean() > 0.98
    assert len(model.buckets) < 1000


def test_quality():
    rng = np.random.default_rng(2)
    texts, labels = sentences(rng, SYLLABLES["aa"], 800), [i // 2 % 4 > 0 for i in range(800)]
    texts = [t if good else t.upper().replace(" ", "!! ") for t, good in zip(texts, labels, strict=True)]
    train, y, test, expected = halves(texts, np.array(labels).astype(int))
    model = quality_classifier.train(train, y)
    assert ((all_of(test, model.probabilities)[:, 1] >= 0.7) == expected).mean() > 0.98


def test_languages(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    texts, labels = [], []
    for _ in range(60):
        for name, syllables in SYLLABLES.items():
            texts += sentences(rng, syllables, 2)
            labels += [name, name]
    train, y, test, expected = halves(texts, labels)
    model = language_id.train(train, y)
    best = all_of(test, lambda t: model.losses(language_id.frequencies(t))).argmin(axis=1)
    assert (np.array(model.languages)[best] == expected).mean() > 0.98
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(odd_docs, model, ["doc_id"]).collect()}
    assert found[2] == found[3] == found[4] == ("und", 0.0)
    assert found[1][0] in SYLLABLES
    assert language_id.identify(no_docs, model).count() == 0


def test_codewords_are_far_apart():
    for n in (2, 4, 9, 30):
        codes = language_id.codewords(n)
        assert min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i)) >= codes.shape[1] // 4


def test_scores_of_odd_rows(odd_docs, no_docs):
    texts, y = pa.array(["good words", "bad words", None]), np.array([0, 1, 0])
    for module in (toxicity, quality_classifier):
        model = module.train(texts, y)
        scores = [r["score"] for r in module.score(odd_docs, model, ["doc_id"]).collect()]
        assert len(scores) == 9 and all(0 <= s <= 1 for s in scores)
        assert module.score(no_docs, model).count() == 0


def test_labelled_texts_skip_unknown_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    assert sorted(map(tuple, labelled_texts(docs, labels, "toxic", 100).collect())) == [("", 0), ("a", 1)]
    assert 60 < by_hash(spark.range(1000).withColumnRenamed("id", "doc_id"), 100).count() < 140
