"""Benchmark hits against looking for every window in plain Python."""

import random
import re

from regista.llm import decontamination as d


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items, size=13):
    out = []
    for i, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            known = words_of(passage)
            n = min(size, len(known))
            windows = {tuple(known[k : k + n]) for k in range(len(known) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        out.append((i, len(words), sorted(hit), sorted(found)))
    return sorted(out)


def tables(spark):
    """Made-up texts that quote parts of made-up benchmark items, changed in case and punctuation."""
    rng = random.Random(4)
    passage = lambda n: [f"q{rng.randrange(60)}" for _ in range(n)]
    items = [(k, " ".join(passage(rng.choice([0, 2, 5, 13, 14, 30])))) for k in range(12)] + [(3, None)]
    docs = []
    for i in range(60):
        quoted = items[rng.randrange(12)][1].split()[rng.randrange(3) :]
        docs.append((i, " ".join(passage(rng.randrange(40))) + ", " + "; ".join(quoted).upper() + " é " + " ".join(passage(5))))
    return docs, items, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


def test_equals_brute_force(spark, monkeypatch):
    docs, items, documents, benchmark = tables(spark)
    expected = brute_force(docs, items)
    assert any(r[2] for r in expected) and not all(r[2] for r in expected)
    assert sorted(map(tuple, d.benchmark_hits(documents, benchmark, keep=["doc_id"]).collect())) == expected
    monkeypatch.setattr(d, "BLOCK_CHARS", 200)  # several passes
    assert sorted(map(tuple, d.benchmark_hits(documents, benchmark, keep=["doc_id"]).collect())) == expected


def test_removal(spark, odd_docs, no_docs):
    quote = " ".join(f"k{i}" for i in range(14))
    benchmark = spark.createDataFrame([("a", quote)], "item_id string, text string")
    long = " ".join(f"own{i}" for i in range(400))
    docs = spark.createDataFrame([(1, f"so: {quote.upper()}! end"), (2, f"{long} {quote}"), (3, "clean")], "doc_id long, text string")
    assert [r["doc_id"] for r in d.without_contaminated(docs, benchmark).orderBy("doc_id").collect()] == [2, 3]
    assert d.without_passages(docs, benchmark).orderBy("doc_id").first()["text"] == "so: ! end"
    assert sorted(d.without_contaminated(odd_docs, benchmark).collect(), key=str) == sorted(odd_docs.collect(), key=str)
    assert d.benchmark_hits(no_docs, benchmark.where("false")).count() == 0
