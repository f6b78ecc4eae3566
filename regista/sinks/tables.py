"""Small helpers to write stored tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def append_by_name(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the Parquet table at ``path``, matching columns by name.

    Every row is written; an empty input adds nothing.
    """
    target = rows.sparkSession.read.parquet(path)
    rows.select(*target.columns).write.mode("append").parquet(path)


def control_rows(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """A few rows of control data as a DataFrame; passed as Arrow, they need no Python worker."""
    schema = StructType.fromDDL(ddl)
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows]), schema)
