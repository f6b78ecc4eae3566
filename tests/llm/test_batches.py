"""Columns computed from texts, and what goes to the Python workers for them."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import IntegerType, StructField

from regista.llm.batches import add_columns

LENGTH = [StructField("length", IntegerType())]


def lengths(column: pa.Array) -> list[pa.Array]:
    return [pc.utf8_length(column)]


def test_kept_text_is_handed_over_once(spark, odd_docs, capsys):
    docs = odd_docs.select("doc_id", "text", "lang")
    found = add_columns(docs, lengths, LENGTH)
    found.explain()
    assert capsys.readouterr().out.count("AS __text") == 0
    expected = [(*r, None if r["text"] is None else len(r["text"])) for r in docs.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_text_that_is_left_out_or_no_string(spark):
    docs = spark.createDataFrame([(1, 12345), (2, None)], "doc_id long, text int")
    assert sorted(add_columns(docs, lengths, LENGTH, ["doc_id"]).collect()) == [(1, 5), (2, None)]
    assert sorted(add_columns(docs, lengths, LENGTH).collect()) == [(1, 12345, 5), (2, None, None)]


def test_a_batch_is_worked_on_in_parts(spark):
    docs = spark.range(7).selectExpr("id doc_id", "repeat('x', int(id)) text").coalesce(1)
    sizes = [StructField("length", IntegerType()), StructField("part", IntegerType())]
    found = add_columns(docs, lambda texts: [*lengths(texts), pa.array([len(texts)] * len(texts), pa.int32())], sizes, ["doc_id"], rows=3)
    assert sorted(map(tuple, found.collect())) == [(i, i, 1 if i == 6 else 3) for i in range(7)]
