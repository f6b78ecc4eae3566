"""Versions by day and monthly province counts, against plain Python over histories built at random."""

import datetime as dt
import random
from collections import Counter

from regista.layout import ATTRIBUTES, END, HISTORY_DDL, OPEN_END, START
from regista.operators.duplicates import duplicate_companies
from regista.operators.timeline import province_balance, valid_on_day
from regista.operators.tracking import tracked_history
from tests.replay import plain_rows
from tests.test_history import FIRST, history_row, record

MONTHS = [201911, 201912, 202001, 202002, 202003]


def random_history(seed):
    """Chains of versions with overlaps, gaps, inverted intervals, repeated rows and late incorporation."""
    pick = random.Random(seed)
    days = [dt.date(2019, 10, 1) + dt.timedelta(days=n) for n in range(0, 190, 3)]
    days += [dt.date(2019, 12, 31), dt.date(2020, 1, 31), dt.date(2020, 2, 29)]
    rows = []
    for key in range(60):
        for _ in range(pick.randint(1, 4)):
            values = record(key, pick.choice("ab"), cd_provincia_dom_fiscal=pick.choice([-1, 1, 2]),
                            fh_contrato_social=pick.choice([dt.date(2000, 1, 1), *days]))
            rows.append(history_row(values, pick.choice([FIRST, *days]), pick.choice([OPEN_END, *days])))
        rows += pick.sample(rows, 1)
    return rows


def covering(rows, key, day):
    """The version that counts for a company on a day, in plain Python."""
    mine = [r for r in rows if r["nu_cuit"] == key and r[START] <= day <= r[END]]
    order = lambda r: [(r[a] is not None, r[a]) for a in ATTRIBUTES]
    newest = max(((r[START], r[END]) for r in mine), default=None)
    return min((r for r in mine if (r[START], r[END]) == newest), key=order, default=None)


def test_every_row_gets_the_version_of_its_day(spark):
    history = spark.createDataFrame(random_history(1), HISTORY_DDL)
    rows = plain_rows(history)
    asked = [(n, n % 70 if n % 9 else None, dt.date(2019, 9, 20) + dt.timedelta(days=n) if n % 11 else None) for n in range(200)]
    columns = ["nb_razon_social", "cd_provincia_dom_fiscal"]
    got = valid_on_day(spark.createDataFrame(asked * 2, "id int, nu_cuit long, day date"), history, columns)
    expected = []
    for n, key, day in asked * 2:
        version = covering(rows, key, day) if day else None
        expected.append((n, key, day, *[version and version[c] for c in [START, *columns]]))
    assert Counter(map(tuple, got.collect())) == Counter(expected)
    assert valid_on_day(spark.createDataFrame(asked, "id int, nu_cuit long, day date"), history.limit(0), columns).count() == 200


def test_province_balance_equals_counting_every_company_every_month(spark):
    for seed in (2, 3):
        history = spark.createDataFrame(random_history(seed), HISTORY_DDL)
        rows = plain_rows(history)

        def places(period):
            last = dt.date(period // 100 + period % 100 // 12, period % 100 % 12 + 1, 1) - dt.timedelta(days=1)
            found = {k: covering(rows, k, last) for k in range(60)}
            return {k: v["cd_provincia_dom_fiscal"] for k, v in found.items() if v and v["fh_contrato_social"] <= last}

        expected = {}
        before = places(201910)
        for period in MONTHS:
            now = places(period)
            for p in (-1, 1, 2):
                was, here = {k for k in before if before[k] == p}, {k for k in now if now[k] == p}
                counts = (len(was), len(here - set(before)), len((here - was) & set(before)), len(was - set(now)),
                          len((was - here) & set(now)), len(here))
                if any(counts):
                    expected[period, p] = counts
            before = now
        got = {(r[0], r[1]): tuple(r[2:]) for r in province_balance(history, MONTHS[0], MONTHS[-1]).collect()}
        assert got == expected
    assert province_balance(history.limit(0), 201911, 202003).isEmpty()


def test_tracked_history_of_any_dataset(spark):
    nan = float("nan")
    rows = [
        (202101, "a", 1.0, "x"), (202102, "a", 1.0, None), (202103, "a", 1.0, None), (202104, "a", 1.0, "X"),
        (202101, "b", nan, "x"), (202102, "b", nan, "x"), (202104, "b", None, "x"),
        (202103, "c", None, None), (202103, "c", None, None), (202104, "c", None, None),
    ]
    got = tracked_history(spark.createDataFrame(rows, "month int, id string, size double, label string"), "id", ["size", "label"], "month")
    day, first = dt.date, dt.date(1900, 1, 1)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, [
        ("a", 1.0, "x", first, day(2021, 1, 31), 202101),
        ("a", 1.0, None, day(2021, 2, 1), day(2021, 3, 31), 202102),
        ("a", 1.0, "X", day(2021, 4, 1), OPEN_END, 202104),
        ("b", nan, "x", first, day(2021, 3, 31), 202101),
        ("b", None, "x", day(2021, 4, 1), OPEN_END, 202104),
        ("c", None, None, first, OPEN_END, 202103),
    ]))


def test_duplicate_companies_ignore_case_accents_and_punctuation(spark):
    day = dt.date(2010, 5, 5)
    named = [(1, "Peña e Hijos S.A.", day), (2, "PENA E HIJOS SA", day), (2, "peña e hijos, s a", day), (3, "pena e hijos sa", FIRST),
             (4, "...", day), (5, "-", day), (6, "sola", day), (6, "s.o.l.a", day), (7, None, day), (8, None, day)]
    rows = [history_row(record(key, name, fh_contrato_social=d), FIRST, OPEN_END) for key, name, d in named]
    rows.append(history_row(record(9, "Pena e hijos SA", fh_contrato_social=day), FIRST, day))
    got = duplicate_companies(spark.createDataFrame(rows, HISTORY_DDL))
    assert sorted(map(tuple, got.collect())) == [("penaehijossa", day, 1, 2), ("penaehijossa", day, 2, 2)]
