"""Versioned history: one-pass application equals period-by-period application, on small rows
built here with odd cases (several open versions, repeated rows, null attributes, returns)."""

import datetime as dt

from pyspark.sql import functions as F

from regista.layout import ATTRIBUTES, BUSINESS_COLUMNS, HISTORY_COLUMNS, HISTORY_DDL, OPEN_END
from regista.operators import reports, versions
from regista.plans import rebuild
from regista.plans.load import run_id_column
from regista.plans.rebuild import compare_histories, stepwise_history

FIRST = dt.date(1900, 1, 1)
TYPES = {
    "nu_cuit": "bigint", "nb_razon_social": "string", "cd_tipo_societario": "int", "fh_contrato_social": "date",
    "fh_actualizacion": "date",
}
for a in ("fiscal", "legal"):
    TYPES.update({
        f"cd_provincia_dom_{a}": "int", f"nb_localidad_dom_{a}": "string", f"cd_postal_dom_{a}": "bigint",
        f"nb_calle_dom_{a}": "string", f"nu_calle_dom_{a}": "bigint", f"tx_piso_dom_{a}": "string",
        f"tx_depto_dom_{a}": "string", f"cd_estado_dom_{a}": "int",
    })
INCOMING_DDL = "period int, " + ", ".join(f"{c} {TYPES[c]}" for c in BUSINESS_COLUMNS)


def record(key, name, piso=None, **extra):
    values = {a: None for a in ATTRIBUTES}
    values.update(nb_razon_social=name, cd_tipo_societario=1, fh_contrato_social=dt.date(2000, 1, 1),
                  cd_provincia_dom_fiscal=1, cd_estado_dom_fiscal=1, cd_provincia_dom_legal=1,
                  cd_estado_dom_legal=1, tx_piso_dom_fiscal=piso)
    values.update(extra)
    return [key] + [values[a] for a in ATTRIBUTES]


def history_row(rec, start, end):
    return rec + [start, end, None, None]


def small_inputs(spark):
    h = [
        history_row(record(1, "uno"), FIRST, OPEN_END),
        history_row(record(2, "dos"), FIRST, OPEN_END),
        history_row(record(2, "dos bis"), FIRST, OPEN_END),
        history_row(record(3, "tres"), FIRST, OPEN_END),
        history_row(record(3, "tres"), FIRST, OPEN_END),
        history_row(record(4, "cuatro"), FIRST, dt.date(2019, 5, 31)),
        history_row(record(6, "seis", piso=""), FIRST, OPEN_END),
    ]
    inc = [
        [201909] + record(1, "uno"),
        [201910] + record(1, "uno nuevo"),
        [201911] + record(1, "uno"),
        [201909] + record(2, "dos"),
        [201909] + record(3, "tres"),
        [201911] + record(3, "tres cambiado"),
        [201910] + record(4, "cuatro"),
        [201909] + record(5, "cinco"),
        [202001] + record(5, "cinco", piso="2"),
        [201909] + record(6, "seis", piso=None),
        [201910] + record(6, "seis", piso=None),
    ]
    history = spark.createDataFrame(h, HISTORY_DDL)
    incoming = spark.createDataFrame(inc, INCOMING_DDL)
    return history, incoming


def test_one_pass_equals_period_by_period(spark):
    history, incoming = small_inputs(spark)
    periods = [201909, 201910, 201911, 202001]
    run_ids = {p: 100 + i for i, p in enumerate(periods)}
    single = versions.apply_periods(incoming, history, run_id_column(run_ids))
    stepwise = stepwise_history(incoming, history, periods, run_ids)
    row = compare_histories(stepwise, single, ignore=()).first()
    assert (row["n_only_stepwise"], row["n_only_single"]) == (0, 0)
    assert row["n_single"] == row["n_stepwise"]


def test_closed_versions_are_not_stored_again_by_later_periods(spark, monkeypatch):
    history, incoming = small_inputs(spark)
    closed = []

    def counted(incoming, history, period, run_id):
        closed.append(history.filter(~versions.is_open()).count())
        return versions.append_versions(incoming, history, period, run_id)

    monkeypatch.setattr(rebuild, "append_versions", counted)
    stepwise_history(incoming, history, [201909, 201910, 201911], {201909: 1, 201910: 2, 201911: 3})
    assert closed == [0, 0, 0]


def test_expected_versions(spark):
    history, incoming = small_inputs(spark)
    periods = [201909, 201910, 201911, 202001]
    out = versions.apply_periods(incoming, history, run_id_column({p: 1 for p in periods}))
    got = sorted((r["nu_cuit"], r["nb_razon_social"], r["fh_inicio_registro"], r["fh_fin_registro"])
                 for r in out.collect())
    assert got == sorted([
        # changes, then changes back
        (1, "uno", FIRST, dt.date(2019, 9, 30)),
        (1, "uno nuevo", dt.date(2019, 10, 1), dt.date(2019, 10, 31)),
        (1, "uno", dt.date(2019, 11, 1), OPEN_END),
        # two different open rows: one differs, so both close
        (2, "dos", FIRST, dt.date(2019, 8, 31)),
        (2, "dos bis", FIRST, dt.date(2019, 8, 31)),
        (2, "dos", dt.date(2019, 9, 1), OPEN_END),
        # an open row stored twice stays twice until the company changes
        (3, "tres", FIRST, dt.date(2019, 10, 31)),
        (3, "tres", FIRST, dt.date(2019, 10, 31)),
        (3, "tres cambiado", dt.date(2019, 11, 1), OPEN_END),
        # all versions closed: the company counts as new
        (4, "cuatro", FIRST, dt.date(2019, 5, 31)),
        (4, "cuatro", FIRST, OPEN_END),
        # new, then a change after a missing month (202001 closes on the last day of 201912)
        (5, "cinco", FIRST, dt.date(2019, 12, 31)),
        (5, "cinco", dt.date(2020, 1, 1), OPEN_END),
        # null and empty text differ
        (6, "seis", FIRST, dt.date(2019, 8, 31)),
        (6, "seis", dt.date(2019, 9, 1), OPEN_END),
    ])


def test_catch_up_from_empty_is_a_clean_history(spark):
    _, incoming = small_inputs(spark)
    empty = spark.createDataFrame([], HISTORY_DDL)
    out = versions.apply_periods(incoming, empty, F.lit(7).cast("long"))
    assert reports.history_integrity_check(out).count() == 0
    firsts = out.groupBy("nu_cuit").agg(F.min("fh_inicio_registro").alias("s")).collect()
    assert {r["s"] for r in firsts} == {FIRST}


def test_identical_next_snapshot_changes_nothing(spark):
    _, incoming = small_inputs(spark)
    empty = spark.createDataFrame([], HISTORY_DDL)
    first = versions.apply_periods(incoming.filter("period = 201909"), empty, F.lit(1).cast("long"))
    again = incoming.filter("period = 201909").withColumn("period", F.lit(201910))
    after = versions.apply_periods(again, first, F.lit(2).cast("long"))
    row = compare_histories(first, after, ignore=()).first()
    assert (row["n_only_stepwise"], row["n_only_single"]) == (0, 0)


def test_close_versions_only_touches_open_rows_of_changed_keys(spark):
    history, incoming = small_inputs(spark)
    p = incoming.filter("period = 201909")
    changed = versions.changed_rows(p, history)
    closed = versions.close_versions(history, changed, 201909)
    assert closed.count() == history.count()
    ends = sorted((r["nu_cuit"], r["fh_fin_registro"]) for r in closed.select("nu_cuit", "fh_fin_registro").collect())
    assert (2, dt.date(2019, 8, 31)) in ends and (1, OPEN_END) in ends and (4, dt.date(2019, 5, 31)) in ends


def test_matched_keys_pairs_every_open_row(spark):
    history, incoming = small_inputs(spark)
    rows = versions.matched_keys(incoming.filter("period = 201909"), history).collect()
    pairs = sorted((r["nu_cuit"], r["is_equal"]) for r in rows)
    assert pairs == [(1, True), (2, False), (2, True), (3, True), (3, True), (6, False)]
