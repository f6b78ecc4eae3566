"""How much data the register's queries move; all rows are made up for the tests."""

import datetime as dt

import pytest

from regista import jobs
from regista.layout import FIRST_START, HISTORY_DDL, LANDED_DDL, OPEN_END
from regista.operators import reports, versions


@pytest.fixture
def large_tables(spark):
    """Plans as for large tables, of which Spark broadcasts none by itself."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def landed(spark, tmp_path):
    """A folder with two landed files, one with a header line."""
    rows = [("padron-201909.csv", dt.datetime(2019, 10, 1), n, key) for n, key in enumerate(["cuit", "30111111111", "30222222222"])]
    rows += [("padron-201910.csv", dt.datetime(2019, 11, 1), n, key) for n, key in enumerate(["30111111111", "cuit"])]
    rows = [(*r, *[None] * 22) for r in rows]
    spark.createDataFrame(rows, LANDED_DDL).write.parquet(f"{tmp_path}/registry_rows.parquet")
    return str(tmp_path)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ["snapshot_scan", "header_detect"])
def test_header_lines_are_found_without_shuffling_lines(spark, large_tables, landed, query):
    found = getattr(jobs, query)(spark, landed)
    joins = [line for line in plan(found).splitlines() if "LeftAnti" in line or "first_line" in line and "Join" in line and "Inner" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
    assert found.count() == {"snapshot_scan": 4, "header_detect": 2}[query]


def version(key, name, province, start, end, period):
    return (key, name, 1, dt.date(2000, 1, 1), None, province, *[None] * 15, start, end, 1, period)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.name_changes, [(1, dt.date(2020, 3, 1), "b", "c"), (1, dt.date(2020, 3, 1), "a", "c")]),
        (reports.province_moves, [(202002, 5, None, 1), (202003, None, 6, 2)]),
    ],
)
def test_versions_meet_their_predecessors_in_one_pass(spark, report, expected):
    feb, mar = dt.date(2020, 2, 1), dt.date(2020, 3, 1)
    day = dt.timedelta(days=1)
    rows = [
        version(1, "a", 5, FIRST_START, feb - day, 201901),
        version(1, "a", None, feb, mar - day, 202002),
        version(1, "b", None, FIRST_START, mar - day, 201901),
        version(1, "c", 6, mar, OPEN_END, 202003),
        version(2, "x", None, FIRST_START, mar - day, 201901),
        version(2, "x", 6, mar, OPEN_END, 202003),
        version(3, "y", 6, feb, OPEN_END, 202002),
    ]
    found = report(spark.createDataFrame(rows * 2, HISTORY_DDL))
    assert plan(found).count("Scan ExistingRDD") == 1
    assert sorted(found.collect(), key=str) == sorted(expected, key=str)


def test_changed_records_meet_what_they_replace_in_one_pass(spark):
    day = dt.date(2020, 1, 1)
    stored = [
        version(1, "a", 5, FIRST_START, OPEN_END, 201901),
        version(1, "b", 5, FIRST_START, OPEN_END, 201901),
        version(1, "b", 5, FIRST_START, OPEN_END, 201901),
        version(1, "z", 9, FIRST_START, day, 201901),
        version(2, "x", None, FIRST_START, OPEN_END, 201901),
    ]
    history = spark.createDataFrame(spark.sparkContext.parallelize(stored, 1), HISTORY_DDL)
    records = [(202002, "b", 5, 1), (202003, "b", 6, 1), (202002, "x", None, 2), (202003, "y", 7, 2), (202002, "n", 1, 3), (202003, "m", 1, 3)]
    rows = [(p, *version(key, name, province, day, day, p)[:21]) for p, name, province, key in records]
    ddl = "period INT, " + HISTORY_DDL.split(", fh_inicio_registro")[0]
    incoming = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), ddl)
    pairs = versions.replaced_pairs(versions.classify_periods(incoming, history), history)
    assert plan(pairs).count("Scan ExistingRDD") == 3  # the records, and the history for each of two steps
    found = {(r["period"], r["nu_cuit"], r["o"]["nb_razon_social"], r["n"]["nb_razon_social"]) for r in pairs.collect()}
    assert found == {(202002, 1, "a", "b"), (202002, 1, "b", "b"), (202003, 1, "b", "b"), (202003, 2, "x", "y"), (202003, 3, "n", "m")}
