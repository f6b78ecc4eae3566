import math
import random
import re
from collections import Counter

from regista.llm import lexical_search as s

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, most=10):
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in {(i, t) for i, t in items if t is not None}:
        scores = []
        for doc, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // length
            weight = lambda t: int(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(x for x in scores if x[0] < 0)[:most], start=1)]
    return sorted(out)


def test_equals_scoring_every_document(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["ñandú", "日本", "It's", "a-b", "THE"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([5, 50, 305])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 40, 400]))) for i in range(600)]
    docs += [(1000 + i, docs[i][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, " .,; "), (2003, "w7 " * 30_000)]
    items = [(f"i{i}", text(rng.choice([1, 3, 30]))) for i in range(30)] + [("null", None), ("empty", ""), ("none", "unseen words"), ("i0", docs[3][1])]
    items += items[:1]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = s.ranked_documents(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items)


def test_odd_and_missing_documents(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("a", "one two")], "item_id string, text string")
    assert [(r["rank"], r["doc_id"]) for r in s.ranked_documents(odd_docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert s.ranked_documents(no_docs, items).count() == 0
    assert s.ranked_documents(odd_docs, items.where("false")).count() == 0
