"""The monthly load and everything that changes a stored history, against a replay in plain Python."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter

from regista import jobs
from regista.layout import ATTRIBUTES, END, OPEN_END, START
from regista.operators.reports import history_integrity_check
from regista.plans.load import RegisterInputs, incoming_records, last_loaded, plan_load
from regista.plans.monthly import LoadFailed, run_monthly_load
from regista.session import fresh_dir
from regista.sinks.store import HistoryStore
from tests.oracle import data_dir
from tests.replay import as_counter, plain_rows, replay

SIDE_TABLES = {
    "quality": "period int, invalid_key_rate double, run_id long",
    "quarantine": "source_file string, line_no long, reason string, run_id long, period int",
}


class Killed(BaseException):
    """Stands for a killed process: the load gets no chance to handle it."""


@pytest.fixture(scope="module")
def inputs(spark):
    return RegisterInputs.read(spark, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def expected(inputs):
    """Plain rows to replay: the starting history, the records and the periods applied."""
    plan = plan_load(inputs.lines, last_loaded(inputs.runs))
    return plain_rows(inputs.history), plain_rows(incoming_records(inputs.lines, inputs.lookups, plan.periods)), plan.periods


@pytest.fixture(scope="module")
def loaded(spark, inputs):
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    run_monthly_load(store, inputs)
    return store


def short(inputs, *periods):
    """The inputs with the files of a few months only."""
    from dataclasses import replace
    from regista.sources.snapshots import of_period
    return replace(inputs, lines=of_period(inputs.lines, *periods))


def recorded(store):
    """What a load leaves for its readers, without run ids and times."""
    tables = {name: sorted(map(repr, store.read_committed(name, ddl).drop("run_id").collect())) for name, ddl in SIDE_TABLES.items()}
    steps = store.audit().filter("step_num > 0").select("period", "step_num", "status", "n_rows")
    return as_counter(plain_rows(store.read())), sorted(map(repr, steps.collect())), tables


def test_history_and_counts_equal_the_replay(spark, loaded, expected):
    rows, counts = replay(*expected)
    assert as_counter(plain_rows(loaded.read())) == as_counter(rows)
    columns = ["new", "changed", "same", "absent", "history_rows", "open_rows"]
    got = {r["period"]: r for r in plain_rows(jobs.change_counts_by_period(spark, data_dir("sf0.001")))}
    assert {p: [got[p][c] for c in columns] for p in got} == {p: [n.get(c, 0) for c in columns] for p, n in counts.items()}
    stages = {r["period"]: r for r in plain_rows(jobs.stage_row_counts(spark, data_dir("sf0.001")))}
    assert {p: (r["inserted"], r["updated"], r["to_write"]) for p, r in stages.items()} == {
        p: (n.get("new", 0), n.get("changed", 0), n.get("new", 0) + n.get("changed", 0)) for p, n in counts.items()
    }
    assert all(stages[p]["read"] == got[p]["raw"] and stages[p]["valid"] == got[p]["valid"] for p in got)


def test_commit_log_counts_what_each_period_added(loaded, expected):
    _, counts = replay(*expected)
    log = plain_rows(loaded.commit_log())
    assert {r["period"]: (r["n_new"], r["n_changed"], r["history_rows"]) for r in log} == {
        p: (n.get("new", 0), n.get("changed", 0), n["history_rows"]) for p, n in counts.items()
    }
    assert len({r["run_id"] for r in log}) == len(log)


def test_change_feed_rebuilds_the_history(loaded, inputs):
    rows = plain_rows(inputs.history)
    feed = plain_rows(loaded.change_feed())
    same_version = lambda a, b: all(a[c] == b[c] for c in ["nu_cuit", START, "cd_periodo_proceso", "cd_log_proceso", *ATTRIBUTES])
    for period in sorted({f["feed_period"] for f in feed}):
        mine = [f for f in feed if f["feed_period"] == period]
        for closed in (f for f in mine if f["op"] == "close"):
            next(r for r in rows if r[END] == OPEN_END and same_version(r, closed))[END] = closed[END]
        rows += [{k: v for k, v in f.items() if k not in ("feed_period", "op")} for f in mine if f["op"] == "insert"]
    assert as_counter(rows) == as_counter(plain_rows(loaded.read()))


def test_a_load_killed_after_any_write_can_run_again(spark, inputs, monkeypatch):
    """One store, killed after the first write of the first run, the second write of the second run, ..."""
    months = short(inputs, 201909, 201910)
    whole = HistoryStore(spark, fresh_dir(spark, "store"))
    run_monthly_load(whole, months)
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    write, left = DataFrameWriter.parquet, [0]

    def counted(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        left[0] -= 1
        if left[0] == 0:
            raise Killed(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    for n in range(1, 40):
        left[0] = n
        try:
            run_monthly_load(store, months)
            break
        except Killed:
            store = HistoryStore(spark, store.root)
    monkeypatch.undo()
    assert n > 5 and recorded(store) == recorded(whole)
    assert store.read_labeled().count() == whole.read_labeled().count() > 0


@pytest.mark.parametrize("step", ["encode", "update", "finish"])
def test_a_failing_step_is_recorded_and_a_rerun_completes(spark, inputs, step):
    months = short(inputs, 201909, 201910, 201911)
    period = "cd_periodo_proceso" if step == "update" else "period"
    error = F.raise_error(F.lit("made-up error")).cast("boolean")
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    with pytest.raises(LoadFailed, match="made-up error"):
        run_monthly_load(store, months, checks={step: lambda rows: rows.filter(F.when(F.col(period) == 201910, error).otherwise(True))})
    audit = plain_rows(store.audit().filter("step_num > 0 and period >= 201910").orderBy("period", "step_num"))
    assert [r["status"] for r in audit] == ["OK"] * (len(audit) - 1) + ["ERROR"]
    assert audit[-1]["step_name"] == step and "made-up error" in audit[-1]["error_message"] and audit[-1]["period"] == 201910
    assert store.last_commit().period == 201909
    run = store.runs().first()
    assert (run["end_period"], run["error_step"]) == (201909, step)
    assert run_monthly_load(store, months).periods == [201910, 201911]
    whole = HistoryStore(spark, fresh_dir(spark, "store"))
    run_monthly_load(whole, months)
    assert as_counter(plain_rows(store.read())) == as_counter(plain_rows(whole.read()))


def mended(line: dict) -> dict:
    """A landed line with its tax id and incorporation date written as the load reads them."""
    digits = re.sub("[-./]", "", "".join((line["cuit"] or "").split()))
    date = re.match("([0-9]{2})/([0-9]{2})/([0-9]{4})", line["fecha_contrato_social"] or "")
    return line | ({"cuit": digits} if re.fullmatch("3[034][0-9]{9}", digits) else {}) | (
        {"fecha_contrato_social": "-".join(date.groups()[::-1])} if date else {}
    )
