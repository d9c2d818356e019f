"""Joins on ticker-days shuffle both sides, so that no table of days is gathered on Spark's driver."""

from __future__ import annotations

import datetime as dt

from tickerbook.operators import page_history
from tickerbook.operators.backfill import served_bars
from tickerbook.operators.calendar import trading_calendar
from tickerbook.operators.membership import membership_timeline
from tickerbook.session import written
from tests.conftest import d


def joins_by_day(df) -> list[str]:
    """The kinds of join on ticker and date in the physical plan."""
    lines = df._jdf.queryExecution().sparkPlan().toString().splitlines()
    return [line.strip(" +-:").split(" ")[0] for line in lines if "Join [ticker#" in line and "date#" in line.split("]")[0]]


def calendar(spark):
    return trading_calendar(spark, spark.createDataFrame([], "holiday_date date"), "2026-01-01", "2026-01-31")


def test_sectors_of_member_sessions_are_not_broadcast(spark):
    began = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    columns = "url string, ticker string, gics_sector string, gics_sub_industry string, valid_from timestamp, valid_to timestamp"
    history = written(spark.createDataFrame([("u", "AAA", "Energy", "Oil", began, None)], columns), "history")
    member = spark.createDataFrame([("AAA", d("2026-01-05"), d("2026-01-08"))], "ticker string, valid_from date, valid_to date")
    sectors = page_history.sectors_by_session(history, membership_timeline(member, calendar(spark)), calendar(spark))
    assert joins_by_day(sectors) == ["SortMergeJoin"]
    assert [tuple(r) for r in sectors.orderBy("date").collect()] == [(d(f"2026-01-0{n}"), "AAA", "Energy", "Oil") for n in (5, 6, 7)]


def test_days_of_missing_ranges_are_not_broadcast(spark):
    ranges = written(
        spark.createDataFrame([("AAA", d("2026-01-05"), d("2026-01-06"))], "ticker string, first_missing_date date, last_missing_date date"), "ranges"
    )
    values = "open double, high double, low double, close double, volume double"
    bars = [("AAA", d(f"2026-01-0{n}"), 1.0, 2.0, 1.0, 2.0, 9.6) for n in (4, 5, 6, 7)]
    served = served_bars(ranges, spark.createDataFrame(bars, f"ticker string, date date, {values}"))
    assert joins_by_day(served) == ["SortMergeJoin"]
    assert sorted((r["date"], r["volume"]) for r in served.collect()) == [(d("2026-01-05"), 10), (d("2026-01-06"), 10)]
