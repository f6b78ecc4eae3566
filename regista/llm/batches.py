"""Running numpy code over the texts of a DataFrame, and choosing labelled texts to learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_TEXT, _ROW = "__text", "__row"

#: Rows to work on and hand back at once where results hold whole texts.
PART_ROWS = 1000


def quoted(name: str) -> Column:
    """The column of exactly this name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def add_columns(
    docs: DataFrame,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    fields: Iterable[StructField],
    keep: Sequence[str] | None = None,
    text: str = "text",
    rows: int | None = None,
) -> DataFrame:
    """``docs`` with the columns that ``compute`` makes of each Arrow batch of texts.

    ``keep`` names the columns to carry along (all by default). A column of ``docs`` with the
    name of a new one is replaced. It is a narrow step: one pass, no shuffle. Texts that are carried
    along go to the Python worker once, since they fill most of a batch. With ``rows``, a batch is worked
    on that many rows at a time, so neither side holds a whole batch of results.
    """
    fields = list(fields)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in new]
    carried = text in kept and docs.schema[text].dataType == StringType()
    apart = [] if carried else [quoted(text).cast("string").alias(_TEXT)]
    source = docs.select(*[quoted(c) for c in kept], *apart)
    names, n, at = [*kept, *[f.name for f in fields]], len(kept), kept.index(text) if carried else len(kept)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows or max(1, batch.num_rows)):
                part = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*part.columns[:n], *compute(part.column(at))], names=names)

    return source.mapInArrow(run, StructType([*source.schema.fields[:n], *fields]))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int, learn: Column | None = None) -> DataFrame:
    """About ``rows`` texts with a non-null label (columns ``text`` and ``label``) to learn from.

    Rows are chosen by a hash of ``doc_id``, so the choice is the same on every run and its size
    is bounded however large the tables are. ``learn`` restricts which documents may be used.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    if learn is not None:
        known = known.where(learn)
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    known = by_hash(known, rows)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.join(known, "doc_id").select("text", "label")


def by_hash(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` of the rows, chosen by a hash of ``doc_id``; all of them if there are no more."""
    share = rows / max(1, df.count())
    return df if share >= 1 else df.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))


def fold(parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``parts``; null ids are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(0))


def set_aside(docs: DataFrame) -> DataFrame:
    """``text`` and a struct of all other columns, whose names can then clash with no result's."""
    return docs.select(F.struct(*[quoted(c) for c in docs.columns if c != "text"]).alias(_ROW), "text")


def restored(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The original ``columns`` of what :func:`set_aside` returned."""
    return rows.select(*[F.col(c) if c == "text" else F.col(_ROW)[c].alias(c) for c in columns])
