"""Reading CSV files, loading from archives and mending lookups; all rows and files are made up for the tests."""

import csv
import datetime as dt
import io
import unicodedata
import zipfile

import pytest
from pyspark.sql import functions as F

from regista import jobs
from regista.layout import ENCODED_COLUMNS, EXTRA_FIELD, HISTORY_COLUMNS, HISTORY_DDL, LANDED_DDL, RAW_FIELDS
from regista.operators.encode import lookup_gap_proposals
from regista.plans.archives import load_from_archives
from regista.plans.load import RegisterInputs, loaded_history
from regista.plans.rebuild import compare_histories
from regista.session import fresh_dir
from regista.sinks.store import RUNS_DDL, HistoryStore
from regista.sources.csv_files import csv_snapshot_scan

MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def company(key, name, *rest):
    return [key, name, "2001-02-03", "sa", "2010-01-01", *rest]


FILES = {
    "padron-000-201909.csv": [
        [MARK + "cuit", *RAW_FIELDS[1:]],
        company("30111111111", 'Uno "el primero", SA'),
        company("30222222222", "Dos\nlineas\r\nmas", "7", " Salta ", "NULL"),
        company("33333333333", ""),
    ],
    "padron-001-201909.csv": [company("30444444444", " Cuatro ") + [None] * 17, ["34555555555"]],
    "padron a+b%-201910.csv": [company("30111111111", "Uno") + [""] * 17 + ["past the end"]],
}


def csv_text(records):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n").writerows(records)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("csv")
    for name, records in FILES.items():
        (path / name).write_bytes(csv_text(records).replace("\n30222222222", "\n\n30222222222").encode())
    return str(path)


def test_csv_files_as_published(spark, folder):
    lines = csv_snapshot_scan(spark, folder)
    got = {(r["source_file"], r["line_no"]): [r[c] for c in [*RAW_FIELDS, EXTRA_FIELD]] for r in lines.collect()}
    full = lambda record: [v or None for v in record] + [None] * (23 - len(record))
    assert got == {(name, n): full(record) for name, records in FILES.items() for n, record in enumerate(records, start=1)}
    assert lines.select("source_file", "landed_at").distinct().count() == len(FILES)


def test_csv_files_load(spark, folder):
    empty = lambda ddl: spark.createDataFrame([], ddl)
    inputs = RegisterInputs(csv_snapshot_scan(spark, folder), empty(HISTORY_DDL), empty("lookup string, label string, code int"), empty(RUNS_DDL))
    history, plan = loaded_history(inputs)
    assert (plan.periods, plan.rejected) == ([201909], 201910)
    assert {r["nu_cuit"]: r["nb_razon_social"] for r in history.collect()} == {
        30111111111: 'uno "el primero", sa', 30222222222: "dos lineas mas", 30444444444: "cuatro"
    }


def archive(members):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        for name, records in members.items():
            z.writestr(name, csv_text(records))
    return bytearray(content.getvalue())


def test_archives_load_only_when_no_file_is_pending(spark):
    day = dt.datetime(2021, 12, 1)
    page = '<a href="https://x.example/padron-sociedades-2021-semestre-2.zip">zip</a>'
    pages = spark.createDataFrame([(1, "u", day, page)], "page_id long, url string, fetched_at timestamp, html string")
    rows = [
        (1, "padron-sociedades-2021-semestre-2.zip", day, archive({"a-202111.csv": [company("30111111111", "old")]})),
        (2, "padron-sociedades-2021-semestre-2.zip", day, archive({
            "a-202111.csv": [company("30111111111", "uno")],
            "b-202112.csv": [company("30111111111", "uno nuevo"), company("30222222222", "dos")],
            "LEEME.txt": [["no period"]],
        })),
        (3, "other.zip", day, archive({"c-202111.csv": [company("30999999999", "not chosen")]})),
    ]
    archives = spark.createDataFrame(rows, "archive_id long, archive_name string, landed_at timestamp, content binary")
    empty = lambda ddl: spark.createDataFrame([], ddl)
    inputs = RegisterInputs(empty(LANDED_DDL), empty(HISTORY_DDL), empty("lookup string, label string, code int"), empty(RUNS_DDL))

    store = HistoryStore(spark, fresh_dir(spark, "store"))
    store.import_history(inputs.history, 202110)
    assert load_from_archives(store, inputs, pages, archives).periods == [202111, 202112]
    names = store.read().orderBy("nu_cuit", "fh_inicio_registro").select("nu_cuit", "nb_razon_social").collect()
    assert [tuple(r) for r in names] == [(30111111111, "uno"), (30111111111, "uno nuevo"), (30222222222, "dos")]
    assert store.runs().first()["files"] == ["a-202111.csv", "b-202112.csv"]
    assert load_from_archives(store, inputs, pages, archives).periods == []

    waiting = spark.createDataFrame([("p-202111.csv", day, 1, *company("30777777777", "landed"), *[None] * 18)], LANDED_DDL)
    other = HistoryStore(spark, fresh_dir(spark, "store"))
    other.import_history(inputs.history, 202110)
    inputs.lines = waiting
    assert load_from_archives(other, inputs, pages, archives).periods == [202111]
    assert [r["nb_razon_social"] for r in other.read().collect()] == ["landed"]


def test_archived_months_load_like_landed_ones(spark, data_root):
    """The archives hold the lines of the last landed months, so both ways give the same history."""
    base = f"{data_root}/sf0.001"
    inputs = RegisterInputs.read(spark, base)
    unpacked = jobs.archive_acquisition(spark, base)
    names = [r[0] for r in unpacked.select("member").distinct().collect()]
    landed = inputs.lines.where(F.col("source_file").isin(names))
    expected, _ = loaded_history(RegisterInputs(landed, inputs.history, inputs.lookups, inputs.runs))
    row = compare_histories(jobs.archive_to_history(spark, base).select(*HISTORY_COLUMNS), expected).first()
    assert names and (row["n_only_stepwise"], row["n_only_single"]) == (0, 0)


def test_proposals_match_without_case_accents_and_blanks(spark):
    fold = lambda t: " ".join("".join(c for c in unicodedata.normalize("NFD", t.lower()) if not unicodedata.category(c).startswith("M")).split())
    known = [("provincia", "río claro", 6), ("provincia", "Rio  Claro ", 9), ("provincia", "ñandú", 2), ("tipo_societario", "s.a.", 1)]
    labels = ["rio claro", "nandu", "rió claro", "s.a.", "unknown", "río claro", None]
    rows = [(201909, *[label] * len(ENCODED_COLUMNS)) for label in labels]
    valid = spark.createDataFrame(rows, "period int, " + ", ".join(f"{c} string" for c in ENCODED_COLUMNS))
    got = lookup_gap_proposals(valid, spark.createDataFrame(known, "lookup string, label string, code int")).collect()
    expected = {}
    for lookup, _ in ENCODED_COLUMNS.values():
        for label in labels:
            if label is not None and (lookup, label) not in {k[:2] for k in known}:
                same = max(((code, text) for name, text, code in known if name == lookup and fold(text) == fold(label)), default=(None, None))
                expected[lookup, label] = [expected.get((lookup, label), [0])[0] + 1, same[1], same[0]]
    assert {(r["lookup"], r["label"]): [r["n_values"], r["known_label"], r["code"]] for r in got} == expected
