"""The shingle join against a comparison of every pair."""

import itertools
import random
import re

from regista.llm.ngram_join import _neighbours, _possible, _slots, document_links, linked_documents, without_near_duplicates


def shingles(text, size=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def brute_force(rows, size=3, percent=90):
    sets = [shingles(text, size) for _, text in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    ids = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in root}
    return sorted((rows[i][0], len(sets[i]), ids[root[i]]) for i in range(len(rows)))


def near_copies(seed, texts=12, copies=7):
    """Made-up texts of 1 to 400 words and copies with a few words changed."""
    rng = random.Random(seed)
    rows = []
    for _ in range(texts):
        words = [f"w{rng.randrange(300)}" for _ in range(rng.choice([1, 2, 3, 12, 25, 60, 150, 400]))]
        for _ in range(copies):
            copy = list(words)
            for _ in range(rng.randrange(1 + len(words) // 25)):
                copy[rng.randrange(len(copy))] = f"W{rng.randrange(300)}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    return rows


def test_equals_comparing_every_pair(spark):
    rows = near_copies(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows)
    assert len({r[2] for r in expected}) < len({t for _, t in rows})
    assert sorted(map(tuple, linked_documents(docs).collect())) == expected
    assert sorted(map(tuple, linked_documents(docs, tile=300).collect())) == expected


def test_every_link_between_different_sets(spark):
    base = " ".join(f"v{i}" for i in range(59))
    rows = near_copies(3) + [(1000 + i, f"{base} last{i}") for i in range(6)]
    smallest = {}
    for i, text in sorted(rows):
        smallest.setdefault(shingles(text), i)
    pairs = itertools.combinations(smallest.items(), 2)
    expected = sorted((i, j) for (a, i), (b, j) in pairs if 100 * len(a & b) >= 90 * len(a | b))
    assert len(expected) > len({i for pair in expected for i in pair})
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, document_links(docs).collect())) == expected
    assert sorted(map(tuple, document_links(docs, tile=300).collect())) == expected


def test_lower_similarity_equals_comparing_every_pair(spark):
    rows = near_copies(5)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, linked_documents(docs, 5, 80).collect())) == brute_force(rows, 5, 80)


def test_links_across_bands_of_sizes_from_other_partitions(spark):
    """1150 and 1170 shingles, 1140 of them in both: each text alone in its partition, on two sides of a limit."""
    shared = " ".join(f"w{i}" for i in range(1142))
    rows = [(k, f"{shared} " + " ".join(f"{k}x{i}" for i in range(own))) for k, own in ((0, 10), (1, 30))]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    assert sorted(map(tuple, linked_documents(docs).collect())) == [(0, 1150, 0), (1, 1170, 0)]


def test_a_mark_of_very_many_sets_is_never_sorted_in_one_task(spark):
    sets = spark.range(500).selectExpr("id as k1", "array(-1L, id div 2, id + 1000) as marks")
    near = _neighbours(sets)
    assert sorted(map(tuple, near.collect())) == sorted({(k, 0) for k in range(1, 500)} | {(k, k - 1) for k in range(1, 500, 2)})
    assert "Window" not in near._jdf.queryExecution().toString()


def test_marks_of_one_set_are_left_out_before_the_join(spark):
    sets = spark.range(2000).selectExpr("id as k1", "array(xxhash64(id, 1L), xxhash64(id div 2, 2L)) as marks")
    shared = sets.selectExpr("marks[1] as mark").distinct()
    rows = set(map(tuple, _possible(sets, shared).collect()))
    assert rows >= {(r["k1"], r["marks"][1]) for r in sets.collect()}
    assert len(rows) < 2100


def test_repeated_rows_and_ids_with_several_texts(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "x y z"), (2, "A b c d"), (2, "A b c d"), (3, "other words here"), (None, "a b c d"), (None, "a b c d")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d"), (1, "x y z"), (3, "other words here"), (None, "a b c d")]


def test_odd_rows(odd_docs, no_docs):
    found = sorted(map(tuple, linked_documents(odd_docs).collect()), key=str)
    assert found == sorted(
        [(1, 8, 1), (1, 8, 1), (None, 1, None), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 1, 6), (7, 4, 7)], key=str
    )
    assert linked_documents(no_docs).count() == 0


def test_one_of_each_group_stays(spark, odd_docs):
    docs = spark.createDataFrame([(2, "a b c d"), (1, "A b c d"), (3, "other words here"), (1, "A b c d")], "doc_id long, text string")
    assert sorted(map(tuple, without_near_duplicates(docs).collect())) == [(1, "A b c d"), (3, "other words here")]
    kept = without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 8


def test_a_text_meets_only_neighbouring_sizes(spark):
    """Copies of a text depend on the texts of like size, not on how large the whole group is."""
    few = spark.createDataFrame([(i, 0, 100 + i % 3) for i in range(40)], "k1 long, root long, n_shingles long")
    many = few.union(spark.createDataFrame([(1000 * k + i, 0, int(100 * 1.5**k)) for k in range(1, 12) for i in range(40)], few.schema))
    copies = lambda sets: {r["k1"]: len(r["meets"]) for r in _slots(sets, 90, 1000).collect()}
    small, large = copies(few), copies(many)
    assert large.keys() > small.keys() and all(large[k] == small[k] for k in small)
