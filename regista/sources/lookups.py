"""The code lookups as one label-to-code table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regista.layout import LOOKUP_TABLES
from regista.sources.tables import read_table


def lookup_scan(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per lookup and distinct stored label with the highest code stored under it.

    ``tables`` maps a lookup name (``provincia``, ``tipo_societario``, ``estado_domicilio``)
    to its table. Labels are kept exactly as stored; taking the highest code for a repeated
    label guarantees that encoding never multiplies rows.
    """
    parts = [
        df.select(
            F.lit(name).alias("lookup"),
            F.col(LOOKUP_TABLES[name][2]).alias("label"),
            F.col(LOOKUP_TABLES[name][1]).cast("int").alias("code"),
        )
        for name, df in tables.items()
    ]
    union = reduce(DataFrame.unionByName, parts)
    return union.groupBy("lookup", "label").agg(F.max("code").alias("code"))


def read_lookups(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The three lookup tables of a dataset folder, by lookup name."""
    return {name: read_table(spark, base, table) for name, (table, _, _) in LOOKUP_TABLES.items()}
