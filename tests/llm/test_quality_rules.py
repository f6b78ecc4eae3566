"""Text statistics against plain Python, and rules learned from built examples."""

import random
import re
from collections import Counter

import numpy as np

from regista.llm import quality_rules as q


def statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_statistics_equal_plain_python(spark, odd_docs, no_docs):
    rng = random.Random(6)
    texts = ["".join(rng.choice(["a", "b ", "é", "\n", " ", "#", "日 ", "c d e f g h i j ", "\r", "\x1c"]) for _ in range(120)) for _ in range(50)]
    texts += [r["text"] for r in odd_docs.collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: tuple(r)[1:6] for r in q.text_statistics(docs, ["doc_id"]).collect()}
    assert found == {i: statistics(t) for i, t in enumerate(texts)}
    assert q.text_statistics(no_docs).count() == 0


def test_rules_find_the_bad_region():
    rng = np.random.default_rng(1)
    x = rng.uniform(0, 1, (3000, len(q.RATIOS)))
    bad = (x[:, 1] > 0.7) & (x[:, 3] <= 0.4)
    rules = q.learn_rules(x, bad)
    hit = np.any([r.covers(x) for r in rules], axis=0)
    assert hit[bad].mean() > 0.9 and hit[~bad].mean() < 0.01
    assert q.learn_rules(x, np.zeros(3000, bool)) == []


def test_rules_become_columns(spark, odd_docs):
    good = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, good), (2, good + " # # # # # # # # # #"), (3, "too short")], "doc_id long, text string")
    rule = q.Rule((("symbols_per_word", ">", 0.2), ("word_length", "<=", 50.0)))
    judged = {r["doc_id"]: (r["base_failed"], r["rule"], r["kept"]) for r in q.judge(docs, [rule]).collect()}
    assert judged == {1: (False, None, True), 2: (False, 0, False), 3: (True, None, False)}
    assert q.without_low_quality(docs, [rule]).collect() == docs.where("doc_id = 1").collect()
    assert {r["doc_id"] for r in q.judge(odd_docs, []).collect() if r["kept"]} == set()
