"""A hand-sized index whose membership and gaps were worked out by hand.

The window runs from 2024-01-02 to the day before 2024-01-20: thirteen
sessions (January 2-5, 8-12 and 16-19; the 15th is a holiday). The current
constituents are AAA, BBB and EEE. All tickers and prices are made up for the
test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tickerbook.operators import gaps, membership
from tickerbook.plans.context import IndexWindow
from tests.conftest import d, write_tables

SESSIONS = [d(f"2024-01-{day:02d}") for day in (2, 3, 4, 5, 8, 9, 10, 11, 12, 16, 17, 18, 19)]
NAN = float("nan")


def _companies():
    base = ("Co", "Sector", "Sub", "City, State", "2020-01-01", "0000000001", "1990", None)
    return [(sym,) + base for sym in ("AAA", " BBB\t", "EEE ")]


def _changes():
    rows = [
        ("June 5, 2023", "AAA", "ZZZ"),
        ("January 4, 2024", "DDD", "EEE"),
        ("January 8, 2024", "BBB", "CCC"),
        ("January 8, 2024", "BBB", "CCC"),
        ("January 11, 2024", "", "DDD"),
        ("January 16,  2024", " EEE", None),
        ("not a date[1]", "QQQ", ""),
    ]
    return [(i + 1, e, a, "A Inc.", r, "R Inc.", None, "reason") for i, (e, a, r) in enumerate(rows)]


def _prices():
    skip = {
        "AAA": {2, 3, 4},
        "BBB": {12, 16},
        "CCC": {4},
        "DDD": {9, 17, 18},
    }
    rows = []
    next_id = 1
    for ticker in ("AAA", "BBB", "CCC", "DDD", "EEE"):
        for day in SESSIONS:
            if day.day in skip.get(ticker, set()):
                continue
            open_ = 10.0
            if ticker == "CCC" and day.day == 3:
                open_ = None
            if ticker == "EEE" and day.day in (17, 18):
                open_ = NAN
            rows.append((next_id, ticker, day, open_, 11.0, 9.0, 10.5, 1000, dt.datetime(2024, 2, 1)))
            next_id += 1
    return rows


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_tables(
        spark,
        folder,
        index_companies=_companies(),
        index_changes=_changes(),
        price_history=_prices(),
        exchange_holidays=[(d("2024-01-15"), "Civil Rights Day")],
    )
    return folder


def _window(spark, folder, prices=None):
    return IndexWindow(spark, folder, as_of="2024-01-20", months=1, start="2024-01-02", prices=prices)


def _ranges(df):
    return sorted((r["ticker"], r["first_missing_date"], r["last_missing_date"]) for r in df.collect())


def test_calendar_has_thirteen_sessions(spark, golden):
    cal = _window(spark, golden).calendar.orderBy("date").collect()
    assert [r["date"] for r in cal] == SESSIONS
    assert [r["session_no"] for r in cal] == list(range(1, 14))


def test_membership_timeline(spark, golden):
    w = _window(spark, golden)
    rows = w.timeline.select("ticker", "date").collect()
    assert len(rows) == 37
    assert len({(r["ticker"], r["date"]) for r in rows}) == 37
    per = {}
    for r in rows:
        per.setdefault(r["ticker"], []).append(r["date"].day)
    assert sorted(per["AAA"]) == [2, 3, 4, 5, 8, 9, 10, 11, 12, 16, 17, 18, 19]
    assert sorted(per["BBB"]) == [8, 9, 10, 11, 12, 16, 17, 18, 19]
    assert sorted(per["CCC"]) == [2, 3, 4, 5]
    assert sorted(per["DDD"]) == [4, 5, 8, 9, 10]
    assert sorted(per["EEE"]) == [2, 3, 16, 17, 18, 19]
    assert "ZZZ" not in per and "QQQ" not in per


def test_per_event_timeline_repeats_days(spark, golden):
    w = _window(spark, golden)
    assert membership.timeline_per_event(w.universe, w.bounds, w.calendar, w.as_of).count() == 50


def test_missing_sessions(spark, golden):
    w = _window(spark, golden)
    missing = sorted((r["ticker"], r["date"].day) for r in w.missing.collect())
    assert missing == [
        ("AAA", 2), ("AAA", 3), ("AAA", 4),
        ("BBB", 12), ("BBB", 16),
        ("CCC", 3), ("CCC", 4),
        ("DDD", 9),
        ("EEE", 17), ("EEE", 18),
    ]


def test_missing_price_ranges_calendar_adjacency(spark, golden):
    assert _ranges(_window(spark, golden).missing_price_ranges()) == [
        ("AAA", "2024-01-02", "2024-01-04"),
        ("CCC", "2024-01-03", "2024-01-04"),
        ("EEE", "2024-01-17", "2024-01-18"),
    ]


def test_missing_price_ranges_session_adjacency(spark, golden):
    w = _window(spark, golden)
    assert _ranges(gaps.format_ranges(gaps.session_ranges(w.missing, 2))) == [
        ("AAA", "2024-01-02", "2024-01-04"),
        ("BBB", "2024-01-12", "2024-01-16"),
        ("CCC", "2024-01-03", "2024-01-04"),
        ("EEE", "2024-01-17", "2024-01-18"),
    ]


def test_ranges_with_min_one_cover_every_missing_day(spark, golden):
    w = _window(spark, golden)
    ranges = w.ranges(1).collect()
    assert sum(r["missing_count"] for r in ranges) == w.missing.count()


def test_cold_start_when_no_prices(spark, golden):
    empty = spark.createDataFrame([], _window(spark, golden).prices.schema)
    w = _window(spark, golden, prices=empty)
    assert _ranges(w.missing_price_ranges()) == [
        ("AAA", "2024-01-02", "2024-01-19"),
        ("BBB", "2024-01-08", "2024-01-19"),
        ("CCC", "2024-01-02", "2024-01-05"),
        ("DDD", "2024-01-04", "2024-01-10"),
        ("EEE", "2024-01-02", "2024-01-19"),
    ]


def test_prioritize_gaps_ranks_longest_first(spark, golden):
    ranked = gaps.prioritize_gaps(_window(spark, golden).ranges(2)).orderBy("priority").collect()
    assert [(r["ticker"], r["priority"]) for r in ranked] == [("AAA", 1), ("CCC", 2), ("EEE", 3)]


def test_members_on_date_and_counts(spark, golden):
    w = _window(spark, golden)
    on_9th = sorted(r["ticker"] for r in membership.members_on_date(w.intervals, w.calendar, "2024-01-09").collect())
    assert on_9th == ["AAA", "BBB", "DDD"]
    assert membership.members_on_date(w.intervals, w.calendar, "2024-01-15").count() == 0
    counts = {r["date"].day: r for r in membership.daily_member_counts(w.timeline, w.in_window, w.calendar).collect()}
    assert counts[8]["members"] == 3 and counts[8]["added"] == 1 and counts[8]["removed"] == 1
    assert counts[2]["members"] == 3


def test_spells_merge_across_the_holiday(spark, golden):
    w = _window(spark, golden)
    spells = {(r["ticker"], r["first_session"].day, r["last_session"].day, r["sessions"]) for r in membership.membership_spells(w.timeline).collect()}
    assert ("BBB", 8, 19, 9) in spells
    assert ("EEE", 2, 3, 2) in spells and ("EEE", 16, 19, 4) in spells


def test_same_day_removal_and_addition_stays_member(spark, tmp_path):
    folder = str(tmp_path)
    changes = [
        (1, "January 8, 2024", "XXX", "A", "XXX", "B", None, "re-listed"),
    ]
    write_tables(
        spark,
        folder,
        index_companies=[("XXX", "X", "S", "S", "H", "2020-01-01", "1", "1990", None)],
        index_changes=changes,
        exchange_holidays=[(d("2024-01-15"), "Civil Rights Day")],
    )
    w = _window(spark, folder)
    days = [r["date"] for r in w.timeline.where(F.col("ticker") == "XXX").collect()]
    assert sorted(days) == SESSIONS
