"""Column expressions: white space, ticker spellings, names, dates, the lookback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerbook.functions import (
    compact_ticker,
    dash_ticker,
    first_year,
    parse_long_date,
    snake_case,
    strip_ws,
    window_bounds,
)


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_removes_unicode_white_space(spark):
    assert _one(spark, strip_ws, "\t\n A  \n") == "A"
    assert _one(spark, strip_ws, "  ") == ""
    assert _one(spark, strip_ws, "A B") == "A B"
    assert _one(spark, strip_ws, None) is None


def test_ticker_spellings(spark):
    assert _one(spark, compact_ticker, "A.B.C") == "AB.C"
    assert _one(spark, dash_ticker, "A.B.C") == "A-B-C"
    assert _one(spark, compact_ticker, "ABC") == "ABC"


def test_snake_case(spark):
    assert _one(spark, snake_case, "GICS Sub-Industry No.") == "gics_sub_industry_no"


def test_long_dates(spark):
    cases = {
        "March 4, 2024": dt.date(2024, 3, 4),
        "March 04, 2024": dt.date(2024, 3, 4),
        "  march   4,  2024 ": dt.date(2024, 3, 4),
        "MARCH 4, 2024": dt.date(2024, 3, 4),
        "March 4, 2024[1]": None,
        "2024-03-04": None,
        "February 30, 2023": None,
        "February 29, 2024": dt.date(2024, 2, 29),
        "": None,
        "Mar 4, 2024": None,
        "March 4 2024": None,
        None: None,
    }
    rows = [(k,) for k in cases]
    got = spark.createDataFrame(rows, "v string").select("v", parse_long_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in got} == cases


def test_first_year(spark):
    got = spark.createDataFrame([("1902",), ("2013 (1888)",), ("",), (None,), ("12345",), ("c. 1850s",)], "v string")
    years = [r["y"] for r in got.select(first_year("v").alias("y")).collect()]
    assert years == [1902, 2013, None, None, None, 1850]


def test_lookback_window():
    assert window_bounds("2001-11-05", 60) == (dt.date(1996, 11, 10), dt.date(2001, 11, 5))
    assert window_bounds("2027-01-01", 60)[0] == dt.date(2022, 1, 6)
