"""The monthly load into a store: equal to the one-pass history, visible only when committed,
and resumable after a stop between a commit's data and its audit records."""

import pytest
from pyspark.sql import functions as F

from regista.plans.load import RegisterInputs, loaded_history
from regista.plans.monthly import run_monthly_load
from regista.plans.rebuild import compare_histories
from regista.session import fresh_dir
from regista.sinks.store import HistoryStore
from tests.oracle import data_dir


class Stop(BaseException):
    """Stands for a killed process: the load gets no chance to handle it."""


@pytest.fixture(scope="module")
def inputs(spark):
    return RegisterInputs.read(spark, data_dir("sf0.001"))


def test_load_equals_one_pass(spark, inputs):
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    result = run_monthly_load(store, inputs)
    lazy, plan = loaded_history(inputs)
    assert result.periods == plan.periods and result.rejected == plan.rejected
    row = compare_histories(store.read(), lazy).first()
    assert (row["n_only_stepwise"], row["n_only_single"]) == (0, 0)
    audit = store.audit().filter("step_num > 0")
    assert audit.filter(F.col("step_name") == "finish").count() == len(result.periods)
    if result.rejected is not None:
        assert audit.filter(F.col("status") == "ERROR").select("period").first()[0] == result.rejected


def test_rerun_applies_nothing_twice(spark, inputs):
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    run_monthly_load(store, inputs)
    before = store.read().count()
    again = run_monthly_load(store, inputs)
    assert again.periods == [] and store.read().count() == before


def test_resume_after_stop_between_data_and_audit(spark, inputs):
    uninterrupted = HistoryStore(spark, fresh_dir(spark, "store"))
    run_monthly_load(uninterrupted, inputs, commit_every_period=True)
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    seen = []

    def stop_at_second(period):
        seen.append(period)
        if len(seen) == 2:
            raise Stop()

    with pytest.raises(Stop):
        run_monthly_load(store, inputs, commit_every_period=True, on_period_written=stop_at_second)
    assert [c.period for c in store.commits()][-1] == seen[0]
    resumed = run_monthly_load(store, inputs, commit_every_period=True)
    assert resumed.unfinished == [seen[1]]
    row = compare_histories(store.read(), uninterrupted.read()).first()
    assert (row["n_only_stepwise"], row["n_only_single"]) == (0, 0)
    finishes = store.audit().filter(F.col("step_name") == "finish").groupBy("period").count()
    assert finishes.filter(F.col("count") != 1).count() == 0


def test_single_period_refused_when_already_loaded(spark, inputs):
    store = HistoryStore(spark, fresh_dir(spark, "store"))
    result = run_monthly_load(store, inputs, only_period=201801)
    assert result.periods == []
