"""Ranked search: the best documents for each of some query texts, by weighted term frequencies.

A document's vector holds the impact of each query term in it, a query's vector the weights of its terms,
and a score is their product. Each task keeps the best documents of every query so far. It deals the
vectors of its documents into buckets by length: a bucket, and every one after it, is skipped for the queries whose
best documents its longest vector can't beat (the Cauchy-Schwarz bound). Inside a bucket the heaviest
terms of a query and the length of what is left bound each document's score again. Only
documents that pass both bounds are scored, exactly and in integers.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regista.llm import words as w

#: Characters of queries that are searched at once; more queries take more passes over the documents.
BLOCK_CHARS = 4_000_000
#: Cells of the table that holds a bucket's vectors: its documents times the terms of all queries.
BUCKET_CELLS = 4_000_000
#: Terms of a query, heaviest first, that bound a document's score before the others are looked at.
HEAVY_TERMS = 4
# Ids of the sums that stand beside the terms' document counts.
DOCUMENTS, LENGTH = -1, -2


def term_hashes(texts: w.Texts) -> tuple[w.Words, np.ndarray]:
    """Terms (runs of ASCII letters in lower case, digits and non-ASCII characters) and their 64-bit hashes."""
    found = w.runs(texts, w.ALPHANUMERIC)
    return found, w.span_hashes(texts.data, found.starts, found.ends, lower=True)


def known_terms(texts: w.Texts, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each text the number of its terms; and every (text, term, frequency) of the sorted ``terms``."""
    found, hashes = term_hashes(texts)
    place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[place] == hashes
    pairs, frequency = np.unique(found.text[hit] * len(terms) + place[hit], return_counts=True)
    return found.counts, pairs // len(terms), pairs % len(terms), frequency


def _document_counts(terms: np.ndarray):
    """A ``mapInArrow`` function: in how many texts each term occurs, how many have any, and all their lengths."""
    def run(batches):
        total, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            for texts in w.slices(batch.column(0)):
                counts, _, term, _ = known_terms(texts, terms)
                total += np.bincount(term, minlength=len(terms))
                documents, length = documents + int((counts > 0).sum()), length + int(counts.sum())
        seen = np.flatnonzero(total)
        ids, sums = [*seen.tolist(), DOCUMENTS, LENGTH], [*total[seen].tolist(), documents, length]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.int64())], names=["term", "n"])
    return run


@dataclass
class Query:
    """A query's terms, heaviest first, their weights (repeats added up), and the lengths of both parts."""

    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        self.length = float(np.sqrt((self.weights.astype(float) ** 2).sum()))
        self.rest = float(np.sqrt((self.weights[HEAVY_TERMS:].astype(float) ** 2).sum()))


@dataclass
class Index:
    """What a task must know to score documents: sorted term hashes, queries and corpus totals."""

    terms: np.ndarray
    queries: list[Query]
    documents: int
    length: int

    def impacts(self, counts: np.ndarray, text: np.ndarray, frequency: np.ndarray) -> np.ndarray:
        """The impact of each (text, term): frequent terms count more, those of long texts less."""
        size = np.array([25 + 75 * int(n) * self.documents // self.length for n in counts], np.int64)
        return 1_000_000_000 * frequency // (1000 * frequency + 8 * size[text])


class Best:
    """The best documents of each query so far; equal scores go by ascending document."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores = [np.zeros(0, np.int64)] * queries
        self.docs = [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries)

    def add(self, query: int, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores[query], scores]), np.concatenate([self.docs[query], docs])
        order = np.lexsort((docs, -scores))[: self.most]
        self.scores[query], self.docs[query] = scores[order], docs[order]
        if len(order) == self.most:
            self.least[query] = scores[order[-1]]


def search_texts(texts: w.Texts, docs: np.ndarray, index: Index, best: Best) -> None:
    """Search some texts, whose documents are ``docs``, for every query."""
    counts, text, term, frequency = known_terms(texts, index.terms)
    if not len(text):
        return
    impact = index.impacts(counts, text, frequency)
    lengths = np.sqrt(np.bincount(text, impact.astype(float) ** 2, len(counts)))
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    by_rank = np.argsort(rank[text], kind="stable")
    row, term, impact = rank[text][by_rank], term[by_rank], impact[by_rank]
    lengths, docs = lengths[order] * (1 + 1e-9), docs[order]
    full = int((lengths > 0).sum())
    reach = np.array([q.length for q in index.queries])

    bucket = max(1, min(1024, BUCKET_CELLS // len(index.terms)))
    for start in range(0, full, bucket):
        open_queries = np.flatnonzero(reach * lengths[start] >= best.least)
        if not len(open_queries):
            break
        stop = min(full, start + bucket)
        a, b = np.searchsorted(row, [start, stop])
        vectors = np.zeros((len(index.terms), stop - start), np.int64)
        vectors[term[a:b], row[a:b] - start] = impact[a:b]
        for i in open_queries.tolist():
            query, size = index.queries[i], lengths[start:stop]
            near = np.searchsorted(-size, -best.least[i] / query.length, "right")
            heavy = vectors[query.terms[:HEAVY_TERMS], :near].astype(float)
            left = np.sqrt(np.maximum(size[:near] ** 2 - (heavy**2).sum(axis=0), 0))
            bound = (query.weights[:HEAVY_TERMS] @ heavy + query.rest * left) * (1 + 1e-9)
            able = np.flatnonzero(bound >= best.least[i])
            if len(able):
                scores = query.weights @ vectors[np.ix_(query.terms, able)]
                good = scores >= best.least[i]
                best.add(i, scores[good], docs[start:stop][able[good]])


def _search(index, most: int):
    """A ``mapInArrow`` function over (doc_id, text): the best documents of a task for each query."""
    def run(batches):
        data = index.value
        best = Best(len(data.queries), most)
        for batch in batches:
            docs = batch.column(0).to_numpy(zero_copy_only=False)
            for texts in w.slices(batch.column(1)):
                search_texts(texts, docs[texts.row : texts.row + len(texts)], data, best)
        query = np.repeat(np.arange(len(data.queries)), [len(s) for s in best.scores])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(np.concatenate(best.docs)), pa.array(np.concatenate(best.scores))], names=["query", "doc_id", "score"]
        )
    return run


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each text of ``items``: item_id, rank, doc_id and score.

    A term that occurs in ``df`` of ``N`` documents weighs floor(1000 * ln((2 N + 2) / (2 df + 1))). A
    document's score for an item adds up, over the item's terms with repeats, the weight times the term's
    impact in the document. Only scores above 0 count; equal ones go by ascending doc_id.

    Null and empty texts have no terms and are never found, nor are documents without an id. Repeated
    documents each take a rank; equal items count once. Items are searched in blocks of BLOCK_CHARS
    characters, so their number only adds passes. Empty tables give no rows.
    """
    items = items.where("text is not null").select("item_id", F.col("text").cast("string").alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        ranked = _ranked(texts, part, most)
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _ranked(texts: DataFrame, items: DataFrame, most: int) -> DataFrame:
    spark = texts.sparkSession
    rows = items.toArrow().sort_by([("item_id", "ascending"), ("text", "ascending")])
    used = [term_hashes(t)[1][a:b] for t in w.slices(rows["text"]) for a, b in _bounds(t)]
    terms = np.unique(np.concatenate([*used, np.zeros(1, np.uint64)]))
    counted = texts.select("text").mapInArrow(_document_counts(terms), "term long, n long").groupBy("term").agg(F.sum("n"))
    totals = {term: n for term, n in counted.collect()}
    documents = totals.get(DOCUMENTS, 0)
    weight = np.array([int(1000 * log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(terms))], np.int64)
    queries = []
    for hashes in used:
        own, repeats = np.unique(np.searchsorted(terms, hashes), return_counts=True)
        weights = weight[own] * repeats
        order = np.argsort(-weights, kind="stable")
        queries.append(Query(own[order], weights[order]))
    index = spark.sparkContext.broadcast(Index(terms, queries, documents, max(1, totals.get(LENGTH, 0))))
    found = texts.mapInArrow(_search(index, most), "query long, doc_id long, score long")
    best_first = [F.desc("score"), "doc_id"]
    # Two steps, so that no task gets the finds of all tasks for one query.
    for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first))).where(F.col("rank") <= most)
    names = spark.createDataFrame(pa.table({"query": pa.array(range(len(rows)), pa.int64()), "item_id": rows["item_id"]}))
    return found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def _bounds(texts: w.Texts) -> list[tuple[int, int]]:
    first = w.runs(texts, w.ALPHANUMERIC).first.tolist()
    return list(zip(first, first[1:]))
