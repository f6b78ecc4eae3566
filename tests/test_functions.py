"""Literal edge cases of the scalar functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from regista.functions import (
    coerce_number,
    invalid_key_kind,
    mend_date,
    mend_key,
    month_end,
    month_start,
    next_month_start,
    normalize_text,
    null_future_dates,
    null_overlong,
    parse_date_prefix,
    period_from_name,
    period_shift,
    strip_header_marks,
    validate_key,
)


def one_column(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text(spark):
    values = ["ÑANDÚ  S.A.", "   ", "\tA  B\n", None, "a\x1cb", "Ya  normal", "é"]
    assert one_column(spark, values, normalize_text) == ["ñandú s.a.", "", "a b", None, "a b", "ya normal", "é"]


def test_normalize_text_is_idempotent(spark):
    values = [" X  y ", "　z\r\n", "q"]
    once = one_column(spark, values, normalize_text)
    assert one_column(spark, once, normalize_text) == once


def test_parse_date_prefix(spark):
    values = ["2019-09-29-00:00", "2019-1-5", "2019-02-30", "2019", "05/01/2019", "0201-01-01",
              "SIN FECHA", None, "1677-09-22", "1677-09-21", "2020-02-29"]
    assert one_column(spark, values, parse_date_prefix) == [
        dt.date(2019, 9, 29), dt.date(2019, 1, 5), None, None, None, None, None, None,
        dt.date(1677, 9, 22), None, dt.date(2020, 2, 29),
    ]


@pytest.mark.parametrize("cutoff,expected", [
    ("month_end", [dt.date(2019, 9, 29), None, None]),
    ("next_month", [dt.date(2019, 9, 29), dt.date(2019, 9, 30), None]),
])
def test_null_future_dates(spark, cutoff, expected):
    df = spark.createDataFrame(
        [(201909, dt.date(2019, 9, 29)), (201909, dt.date(2019, 9, 30)), (201909, dt.date(2019, 10, 1))],
        "period int, d date",
    )
    got = [r[0] for r in df.select(null_future_dates(F.col("d"), F.col("period"), cutoff)).collect()]
    assert got == expected


def test_coerce_number(spark):
    values = ["0012", "12.0", "12.5", "-12.5", "1e3", "-5", " 7 ", "12d", "S/N", "C1425ABC", "NaN",
              "9" * 20, "45 BIS", None, "5.", ".5"]
    assert one_column(spark, values, coerce_number) == [
        12, 12, 13, -13, 1000, -5, 7, None, None, None, None, None, None, None, 5, 1,
    ]


def test_validate_key(spark):
    values = ["30123456789", "301234567890", "30123456789x", "33123456789", "34123456789",
              "20123456789", "30-12345678-9", "x30123456789", " 30123456789", None]
    assert one_column(spark, values, validate_key) == [True, True, True, True, True, False, False, False, False, None]


def test_invalid_key_kind(spark):
    values = [None, " 30123456789", "30-12345678-9", "3012345678x", "3012345", "20123456789"]
    assert one_column(spark, values, invalid_key_kind) == [
        "null", "blank_padded", "separators", "non_digit", "length", "prefix",
    ]


def test_mended_keys_and_dates(spark):
    keys = ["30-12345678-9", " 33.12345678/9\u00a0", "20-12345678-9", "30-1234567-8", "30_12345678_9", "30-12345678-91", "", None]
    assert one_column(spark, keys, mend_key) == ["30123456789", "33123456789", *keys[2:]]
    dates = ["31/12/2018", "05/01/1999 00:00", "31/02/2019", "1/2/2019", "2019-01-02", " 01/02/2019", "SIN FECHA", None]
    assert one_column(spark, dates, mend_date) == ["2018-12-31", "1999-01-05", "2019-02-31", *dates[3:]]


def test_null_overlong(spark):
    assert one_column(spark, ["x" * 20, "x" * 21, None, "ñ" * 20], null_overlong) == ["x" * 20, None, None, "ñ" * 20]


def test_strip_header_marks(spark):
    values = ["cuit", '"cuit"', "﻿cuit", '﻿"cuit"', "30123456789", '"', None]
    assert one_column(spark, values, strip_header_marks) == ["cuit", "cuit", "cuit", "cuit", "30123456789", '"', None]


def test_period_from_name(spark):
    values = ["padron-sociedades-000-201909.csv", "x-202112.csv", "padron.csv", "x-201909.csv.bak", "x-1201909.csv"]
    assert one_column(spark, values, period_from_name) == [201909, 202112, None, None, 201909]


def test_periods(spark):
    df = spark.createDataFrame([(201912,), (202001,), (202005,)], "p int")
    rows = df.select(
        period_shift(F.col("p"), 1), period_shift(F.col("p"), -1), month_start(F.col("p")),
        month_end(F.col("p")), next_month_start(F.col("p")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (202001, 201911, dt.date(2019, 12, 1), dt.date(2019, 12, 31), dt.date(2020, 1, 1)),
        (202002, 201912, dt.date(2020, 1, 1), dt.date(2020, 1, 31), dt.date(2020, 2, 1)),
        (202006, 202004, dt.date(2020, 5, 1), dt.date(2020, 5, 31), dt.date(2020, 6, 1)),
    ]
