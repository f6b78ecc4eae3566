"""Encoding labels with lookup codes, and finding the labels no lookup knows.

Lookups are code tables: their size is fixed by the domain (provinces, company types, address
states), not by the data, so they are broadcast and every encode is a map-side hash join.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import ENCODED_COLUMNS, UNKNOWN_CODE


def encode_labels(valid: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add the five lookup codes to valid rows; a missing or null label gives -1.

    ``lookups`` is the ``lookup_scan`` table (one code per lookup and label), so each join
    matches at most one row and the row count never changes. Labels must match exactly.
    """
    out = valid
    for label_col, (lookup, code_col) in ENCODED_COLUMNS.items():
        table = F.broadcast(
            lookups.filter(F.col("lookup") == lookup).select(
                F.col("label").alias(f"__label_{code_col}"), F.col("code").alias(f"__code_{code_col}")
            )
        )
        out = out.join(table, F.col(label_col) == F.col(f"__label_{code_col}"), "left")
        out = out.withColumn(code_col, F.coalesce(F.col(f"__code_{code_col}"), F.lit(UNKNOWN_CODE))).drop(
            f"__label_{code_col}", f"__code_{code_col}"
        )
    return out


def lookup_encode(valid: DataFrame, lookups: DataFrame) -> DataFrame:
    """Period, file, line and the five codes of every valid row."""
    encoded = encode_labels(valid, lookups)
    return encoded.select("period", "source_file", "line_no", *[c for _, c in ENCODED_COLUMNS.values()])


def unmapped_labels(encoded: DataFrame, lookups: DataFrame) -> DataFrame:
    """(period, column_name, label) of every encoded row whose non-null label no lookup has.

    One pass: the five label/code pairs are exploded per row and only those without a code are
    looked up again, since a known label can carry the code for unknown ones.
    """
    pairs = F.array(*[
        F.struct(
            F.lit(label_col).alias("column_name"), F.lit(lookup).alias("lookup"),
            F.col(label_col).alias("label"), F.col(code_col).alias("code"),
        )
        for label_col, (lookup, code_col) in ENCODED_COLUMNS.items()
    ])
    exploded = encoded.select("period", F.explode(pairs).alias("p")).select("period", "p.*")
    uncoded = exploded.filter(F.col("label").isNotNull() & (F.col("code") == UNKNOWN_CODE))
    known = F.broadcast(lookups.select("lookup", "label"))
    return uncoded.join(known, ["lookup", "label"], "left_anti").select("period", "column_name", "label")


def unmapped_values(valid: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct unknown labels per period and encoded column, among valid rows."""
    return unmapped_labels(encode_labels(valid, lookups), lookups).distinct()


def unmapped_label_trend(valid: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per encoded column and unknown label: first and last period seen, periods and valid rows."""
    misses = unmapped_labels(encode_labels(valid, lookups), lookups)
    return misses.groupBy("column_name", "label").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_distinct("period").alias("n_periods"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def folded_label():
    """A function of a label column: the label without case, accents and extra white space.

    Spark has no Unicode normalisation, so this is a pandas UDF; callers apply it to distinct
    labels only. Accents are all combining marks after canonical decomposition.
    """
    def fold(labels: pd.Series) -> pd.Series:
        import unicodedata
        bare = lambda t: "".join(c for c in unicodedata.normalize("NFD", t) if unicodedata.category(c)[0] != "M")
        return labels.map(lambda t: None if t is None else " ".join(bare(bare(t).lower()).split()))
    return F.pandas_udf(fold, "string")


def lookup_gap_proposals(valid: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each label that no lookup knows, the code already stored under another spelling, or none.

    Columns: lookup, label, n_values (how often valid rows hold it in any column of that lookup),
    known_label and code, both null when the label needs a new code. Spellings match when they differ
    only in case, accents and white space; of several entries the highest code counts.
    """
    fold = folded_label()
    lookup_of = F.create_map(*[F.lit(x) for column, (lookup, _) in ENCODED_COLUMNS.items() for x in (column, lookup)])
    gaps = unmapped_labels(encode_labels(valid, lookups), lookups)
    counted = gaps.groupBy(lookup_of[F.col("column_name")].alias("lookup"), "label").agg(F.count(F.lit(1)).alias("n_values"))
    known = lookups.withColumn("folded", fold("label")).groupBy("lookup", "folded").agg(
        F.max(F.struct("code", F.col("label").alias("known_label"))).alias("k")
    )
    return counted.withColumn("folded", fold("label")).join(F.broadcast(known), ["lookup", "folded"], "left").select(
        "lookup", "label", "n_values", "k.known_label", "k.code"
    )
