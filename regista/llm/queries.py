"""Ready-to-run jobs: each reads the tables of a folder and returns an operator's whole result.

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regista.llm import collocations as phrases
from regista.llm import decontamination, language_id, lexical_search, licenses, ngram_join, packing, quality_classifier
from regista.llm import quality_rules, secrets, toxicity
from regista.llm import token_counts as prefix_tokens
from regista.llm.batches import fold, labelled_texts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def _spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known formats, their digest, and all spans."""
    found = secrets.secret_spans(_table(spark, folder, "documents"), ["doc_id"])
    known = F.filter("secrets", lambda s: s.kind.isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(_spans(known), 256).alias("base_sha256"),
        _spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and whether that contaminates it."""
    documents, benchmark = _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    found = decontamination.benchmark_hits(documents, benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the learned rules keep it."""
    documents = _table(spark, folder, "documents")
    rules = quality_rules.rules_from_labels(documents, _table(spark, folder, "labels"))
    judged = quality_rules.judge(documents, rules, ["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.linked_documents(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document lies in the training sequences."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, and how much of it fits into 4096."""
    documents = _table(spark, folder, "documents")
    counted = prefix_tokens.token_counts(documents, tokenizer_file("piece_bpe_32k.model"), 4096, ["doc_id"])
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"), "fit_chars")


def _learnt_from(texts: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """A bounded sample of texts and their labels, in an order that doesn't depend on the cluster."""
    table = texts.toArrow().sort_by([("text", "ascending")])
    return table["text"].combine_chunks(), table[1].to_numpy()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, by a model that never saw the held-out fifth."""
    documents, held_out = _table(spark, folder, "documents"), fold(5) == 0
    texts = labelled_texts(documents, _table(spark, folder, "labels"), "toxic", toxicity.LEARN_ROWS, ~held_out)
    scored = toxicity.score(documents, toxicity.train(*_learnt_from(texts)), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a model that never saw the held-out quarter."""
    documents, held_out = _table(spark, folder, "documents"), fold(4) == 2
    texts = labelled_texts(documents, _table(spark, folder, "labels"), "quality", quality_classifier.LEARN_ROWS, ~held_out)
    scored = quality_classifier.score(documents, quality_classifier.train(*_learnt_from(texts)), ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never saw the held-out quarter."""
    documents, held_out = _table(spark, folder, "documents"), fold(4) == 2
    model = language_id.train(*_learnt_from(language_id.labelled_languages(documents, ~held_out)))
    found = language_id.identify(documents, model, ["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes, and where the plain phrases stand."""
    found = licenses.find_licenses(_table(spark, folder, "documents"), ["doc_id"])
    named = F.filter("licenses", lambda x: x.phrase)
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x.label))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda x: x.word)).alias("first_word"),
        F.array_max(F.transform(named, lambda x: x.word)).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x.score)), F.lit(0.0)).alias("score"),
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 firmest word pairs and triples of each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
