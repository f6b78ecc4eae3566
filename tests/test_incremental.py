"""Landed files applied batch by batch, and what a run logs about itself; all rows are made up for the tests."""

from regista.layout import HISTORY_DDL
from regista.plans.load import RegisterInputs
from regista.plans.monthly import run_monthly_load
from regista.session import fresh_dir
from regista.sinks.store import RUNS_DDL, HistoryStore
from tests.test_odd_input import lines

LOOKUPS = "lookup string, label string, code int"


def inputs_of(spark, landed):
    empty = lambda ddl: spark.createDataFrame([], ddl)
    return RegisterInputs(lines=landed, history=empty(HISTORY_DDL), lookups=empty(LOOKUPS), runs=empty(RUNS_DDL))


def month(period, first="cuit"):
    return (f"padron-{period}.csv", 1, first)


def test_run_log_names_files_and_what_stopped_the_run(spark):
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    landed = lines(spark, [month(201905), month(201903), month(201904, "no header")])
    run_monthly_load(store, inputs_of(spark, landed))
    row = store.runs().drop("run_id", "run_ts").first()
    assert tuple(row) == (
        "padron_sociedades", "OK", None, 201903,
        ["padron-201903.csv", "padron-201904.csv", "padron-201905.csv"],
        "read", "period 201904 has rejected files",
    )
    other = HistoryStore(spark, fresh_dir(spark, "store"))
    run_monthly_load(other, inputs_of(spark, lines(spark, [])))
    assert tuple(other.runs().drop("run_id", "run_ts").first()) == (
        "padron_sociedades", "Sin actualizaciones", None, None, [], None, None
    )
