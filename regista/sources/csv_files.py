"""Monthly snapshots as the publisher ships them: a folder of CSV files.

Spark's own CSV reader parses the files under the fixed layout, every field as text. Quoted fields
may hold line breaks, so a file is read by one task, in order; numbering its records is then a
running count over Arrow batches, without a shuffle or a second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regista.layout import EXTRA_FIELD, RAW_FIELDS

BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def csv_snapshot_scan(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Snapshot lines of the CSV files in ``folder``, as the load takes them.

    Columns: source_file (the file's name), landed_at (its modification time), line_no (record
    number from 1, header included), the 22 fields in file order and ``extra_field``. Missing and
    empty fields are null; all other text stays as written. Short records are filled with
    nulls, fields past the 23rd are left out, empty lines are no records. ``line_sep`` ends a
    record; line breaks inside quotes belong to the field.
    """
    fields = [*RAW_FIELDS, EXTRA_FIELD]
    rows = (
        spark.read.schema(", ".join(f"{c} string" for c in fields))
        .options(header=False, multiLine=True, quote='"', escape='"', lineSep=line_sep, encoding="UTF-8", mode="PERMISSIVE")
        .csv(folder)
    )
    marked = F.col("_metadata.file_name").isin([path.rsplit("/", 1)[-1] for path in files_with_mark(spark, rows.inputFiles())])
    text = {c: F.nullif(F.col(c), F.lit("")) for c in fields}
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = rows.select(
        name.alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"), F.lit(0).cast("long").alias("line_no"),
        *[text[c].alias(c) for c in fields], marked.alias("marked"),
    )
    numbered = lines.mapInArrow(record_numbers(), lines.schema)
    first = F.when(F.col("marked") & (F.col("line_no") == 1), F.concat(F.lit("\ufeff"), F.coalesce("cuit", F.lit("")))).otherwise(F.col("cuit"))
    return numbered.withColumn("cuit", first).drop("marked")


def files_with_mark(spark: SparkSession, paths: list[str]) -> list[str]:
    """The files that start with a byte-order mark, which Spark's reader drops. Reads three bytes of each."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for path in paths:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path))
        stream = file.getFileSystem(conf).open(file)
        try:
            if all(stream.read() == byte for byte in BYTE_ORDER_MARK):
                found.append(path)
        finally:
            stream.close()
    return found


def record_numbers():
    """A ``mapInArrow`` function that numbers each file's records; a task holds whole files, one after another."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        current, count = None, 0
        for batch in batches:
            runs = pc.run_end_encode(batch.column("source_file"))
            numbers, start = np.empty(len(batch), dtype=np.int64), 0
            for name, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                count = count if name == current else 0
                numbers[start:end] = np.arange(count + 1, count + 1 + end - start)
                current, count, start = name, count + end - start, end
            yield batch.set_column(batch.schema.get_field_index("line_no"), "line_no", pa.array(numbers))
    return run
