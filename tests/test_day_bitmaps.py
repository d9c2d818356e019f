"""Ranges from day bitmaps against the row-by-row ones, at word borders and on odd rows."""

from __future__ import annotations

import datetime as dt
import random

from tickerbook.operators.day_bitmaps import missing_words, word_ranges
from tickerbook.operators.gaps import gap_islands, gap_ranges, missing_prices
from tickerbook.plans import gaps
from tests.conftest import d, data_root

KEYS = "ticker string, date date"
EPOCH = d("1970-01-01")


def _days(ticker, *numbers):
    return [(ticker, EPOCH + dt.timedelta(days=n)) for n in numbers]


def _ranges(spark, expected, present, min_days=2):
    found = word_ranges(missing_words(spark.createDataFrame(expected, KEYS), spark.createDataFrame(present, KEYS)), min_days)
    return sorted(((r[0], (r[1] - EPOCH).days, (r[2] - EPOCH).days, r[3]) for r in found.collect()))


def test_runs_cross_word_borders_and_stop_at_stored_days(spark):
    expected = _days("A", *range(60, 200)) + _days("B", 63, 64, 127, 128, 192) + _days("C", *range(-70, -60)) + _days("D", *range(64, 128))
    present = _days("A", 100, 128, 128) + _days("B", 500) + _days("X", 63)
    assert _ranges(spark, expected, present) == [
        ("A", 60, 99, 40), ("A", 101, 127, 27), ("A", 129, 199, 71),
        ("B", 63, 64, 2), ("B", 127, 128, 2), ("C", -70, -61, 10), ("D", 64, 127, 64),
    ]
    assert ("B", 192, 192, 1) in _ranges(spark, expected, present, min_days=1)


def test_repeated_empty_and_keyless_rows(spark):
    assert _ranges(spark, [], _days("A", 1)) == []
    odd = _days("A", 1, 2, 2) + [(None, EPOCH), ("A", None)]
    assert _ranges(spark, odd, []) == [("A", 1, 2, 2)]
    assert _ranges(spark, odd, odd) == []


def test_same_ranges_as_islands_of_rows(spark):
    draw = random.Random(5)
    expected = [row for t in "ABCDEF" for row in _days(t, *(n for n in range(18_000, 18_700) if draw.random() < 0.9))]
    present = [row for row in expected if draw.random() < 0.4]
    frames = [spark.createDataFrame(rows, KEYS) for rows in (expected, present)]
    by_row = gap_ranges(gap_islands(missing_prices(frames[0].selectExpr("*", "0 as session_no"), frames[1])), 1)
    assert sorted(word_ranges(missing_words(*frames), 1).collect()) == sorted(by_row.select("ticker", "first_missing_date", "last_missing_date", "missing_count").collect())


def test_no_ticker_day_is_joined_on_the_way_to_the_ranges(spark):
    plan = gaps.gap_ranges(spark, str(data_root() / "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    anti_joins = [line for line in plan.splitlines() if "Join LeftAnti" in line]
    assert "bit_or" in plan and not any("date" in line for line in anti_joins)
