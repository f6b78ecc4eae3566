"""Rebuilding a history period by period, and comparing two histories as multisets of rows."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regista.layout import HISTORY_COLUMNS, KEY, RUN
from regista.operators.versions import append_versions, is_open
from regista.session import fresh_dir


def stored_by_company(rows: DataFrame, name: str, sort_by: str = KEY) -> DataFrame:
    """``rows``, written once as Parquet in buckets of companies, so that steps that work company by
    company needn't shuffle them again.

    Spark only knows buckets of tables. The table's name is dropped at once; its files stay in the work folder.
    """
    spark = rows.sparkSession
    buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), f"{name}_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(sort_by)
    writer.option("path", fresh_dir(spark, name)).saveAsTable(table)
    stored = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return stored


def stepwise_history(incoming: DataFrame, history: DataFrame, periods: list[int], run_ids: dict[int, int]) -> DataFrame:
    """Apply ``append_versions`` one period after another.

    Each step is stored, so the plan does not grow with the number of periods. Closed versions never change
    again: a step only gets the open ones, and what it closes is put aside. Inputs from ``stored_by_company``
    are not shuffled.
    """
    closed, current = [history.filter(~is_open())], history.filter(is_open())
    for p in periods:
        step = stored_by_company(append_versions(incoming, current, p, run_ids[p]), "rebuild_step")
        closed.append(step.filter(~is_open()))
        current = step.filter(is_open())
    return reduce(DataFrame.unionByName, [part.select(*HISTORY_COLUMNS) for part in [*closed, current]])


def compare_histories(left: DataFrame, right: DataFrame, ignore: tuple[str, ...] = (RUN,)) -> DataFrame:
    """Row counts of two histories and the rows (with multiplicity) found in one and not the other."""
    cols = [c for c in HISTORY_COLUMNS if c not in ignore]
    side = lambda rows, a, b: rows.select(*cols, F.lit(a).alias("a"), F.lit(b).alias("b"))
    rows = side(left, 1, 0).unionByName(side(right, 0, 1))
    both = rows.groupBy(*cols).agg(F.sum("a").alias("na"), F.sum("b").alias("nb"))
    return both.agg(
        F.sum("na").cast("long").alias("n_stepwise"),
        F.sum("nb").cast("long").alias("n_single"),
        F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))).cast("long").alias("n_only_stepwise"),
        F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))).cast("long").alias("n_only_single"),
    )
