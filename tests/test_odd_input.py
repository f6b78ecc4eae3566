"""Input that a load must survive; all rows are made up for the tests."""

import datetime as dt
import io
import zipfile

import pytest

from regista import jobs
from regista.functions import coerce_number, month_start
from regista.layout import ENCODED_COLUMNS, EXTRA_FIELD, HISTORY_DDL, RAW_FIELDS
from regista.operators.encode import unmapped_values
from regista.sources.files import file_validation


def values(df):
    return [r[0] for r in df.collect()]


def lines(spark, rows):
    """Landed lines from (file, line number, first field)."""
    ddl = "source_file string, landed_at timestamp, line_no long, " + ", ".join(f"{c} string" for c in [*RAW_FIELDS, EXTRA_FIELD])
    rest = [None] * len(RAW_FIELDS)
    return spark.createDataFrame([(f, dt.datetime(2020, 1, 1), n, first, *rest) for f, n, first in rows], ddl)


def test_numbers_with_unusual_blanks_and_long_fractions(spark):
    text = ["1234\u0085", "1234 ", "0.4999999999999999999", "0.5", "-2.5000000000000000000001", "12a"]
    df = spark.createDataFrame([(t,) for t in text], "t string")
    assert values(df.select(coerce_number(df.t))) == [1234, 1234, 0, 1, -3, None]


def test_a_month_that_no_calendar_has_is_a_rejected_file(spark):
    files = lines(spark, [("padron-201399.csv", 1, "cuit"), ("padron-201312.csv", 1, "cuit")])
    assert {r["source_file"]: r["status"] for r in file_validation(files).collect()} == {
        "padron-201399.csv": "no_period",
        "padron-201312.csv": "ok",
    }
    df = spark.createDataFrame([(201399,), (201312,)], "p int")
    assert values(df.select(month_start(df.p))) == [None, dt.date(2013, 12, 1)]


def test_a_known_label_under_the_unknown_code_is_known(spark):
    names = list(ENCODED_COLUMNS)
    known = sorted({lookup for lookup, _ in ENCODED_COLUMNS.values()})
    lookups = spark.createDataFrame([(k, "lost", -1) for k in known], "lookup string, label string, code int")
    valid = spark.createDataFrame([(201909, *["lost"] * (len(names) - 1), "new")], "period int, " + ", ".join(f"{n} string" for n in names))
    assert [tuple(r) for r in unmapped_values(valid, lookups).collect()] == [(201909, names[-1], "new")]


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """The smallest tables with an empty history and a newest month that holds header lines only."""
    out = str(tmp_path_factory.mktemp("odd"))
    for name in ("look_provincia", "look_tipo_societario", "look_estado_domicilio", "load_runs"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    rows = spark.read.parquet(f"{data_root}/sf0.001/registry_rows.parquet").where("source_file like '%201909.csv'")
    header = lines(spark, [("padron-sociedades-001-201910.csv", 1, "cuit")])
    rows.unionByName(header.select(*rows.columns)).write.parquet(f"{out}/registry_rows.parquet")
    spark.createDataFrame([], HISTORY_DDL).write.parquet(f"{out}/registry_history.parquet")
    return out


def test_load_into_an_empty_history_and_a_month_without_rows(spark, folder):
    history = jobs.monthly_registry_load(spark, folder)
    assert set(values(history.select("cd_periodo_proceso").distinct())) == {201909}
    assert jobs.quality_record(spark, folder).count() >= 1


def test_quarantine_counts_equal_the_rejected_rows(spark, folder):
    expected = jobs.rejected_rows_quarantine(spark, folder).groupBy("period", "reason").count()
    counts = sorted(map(tuple, jobs.quarantine_reason_counts(spark, folder).collect()))
    assert counts == sorted(map(tuple, expected.collect())) and counts


def test_staging_holds_only_changed_companies(spark, data_root, folder):
    changed = jobs.stamp_versions(spark, f"{data_root}/sf0.001").where("kind = 'changed'").drop("kind")
    staged = jobs.staging_overwrite(spark, f"{data_root}/sf0.001")
    assert staged.count() == changed.count() > 0 and staged.exceptAll(changed).count() == 0
    assert jobs.staging_overwrite(spark, folder).count() == 0


def test_one_month_is_filtered_in_the_scan(spark, data_root):
    plan = jobs.changed_rows(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "StringEndsWith(source_file,201909.csv)" in plan
