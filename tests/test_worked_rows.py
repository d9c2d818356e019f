"""Jobs whose expected rows are written out by hand for one small index, made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerbook.plans import audit, backfill, gaps, store, vendor
from tests.conftest import d, write_tables
from tests.test_review import NAN, NOON, bar, rows

# The window runs from December 11, 2025; December 25 and January 1 are holidays.
WINDOW = {"as_of": "2026-01-10", "months": 1}
DECEMBER = [f"2025-12-{day}" for day in (11, 12, 15, 16, 17, 18, 19, 22, 23, 24, 26, 29, 30, 31)]
LATER = NOON + dt.timedelta(days=1)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    january = [f"2026-01-{day:02d}" for day in (2, 5, 6, 7, 8, 9)]
    stored = [bar(i, "AAA", day) for i, day in enumerate(DECEMBER)]
    stored += [bar(20, "AAA", january[0]), bar(21, "AAA", january[5]), bar(22, " B.B", january[1]), bar(23, "B.B", None), bar(24, None, january[1])]
    changes = [
        (1, "January 6, 2026", "B.B", "Bee", "CCC", "See", None, ""),
        (2, "January 8, 2026", "B.B", "Bee", None, "", None, ""),
        (3, "June 1, 2019", "B.B", "Bee", "", "", None, ""),
    ]
    delivered = [
        (7, "AAA", d(january[2]), 1.0, 2.0, 0.5, 1.5, 10.0, NOON),
        (8, "AAA", d(january[2]), 3.0, NAN, 0.5, 1.5, 10.4, LATER),
        (8, "B-B", d(january[3]), NAN, NAN, NAN, NAN, NAN, LATER),
    ]
    bars = [("B.B", 5.0, 6.0, 4.0, 5.5, 3.0), ("AAA", NAN, NAN, NAN, NAN, NAN)]
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("index")),
        index_companies=[("AAA", *(None,) * 4, "2020-01-01", None, None, None), (" B.B\n", *(None,) * 4, "2026-01-06", None, None, None), ("DDD", *(None,) * 8)],
        index_changes=changes,
        price_history=stored,
        vendor_bars=delivered,
        vendor_panels=[(9, LATER, d(january[2]), bars)],
        exchange_holidays=[(d("2025-12-25"), "Christmas"), (d("2026-01-01"), "New Year")],
    )


def test_stored_prices_are_read_as_they_are(spark, folder):
    found = rows(audit.scan_table(spark, folder).where("id >= 22"), "id", "ticker", "date", "open")
    assert found == [(22, " B.B", d("2026-01-05"), 10.0), (23, "B.B", None, 10.0), (24, None, d("2026-01-05"), 10.0)]


def test_sql_from_a_file_sees_every_table(spark, folder, scratch):
    with open(f"{scratch}/query.sql", "w") as file:
        file.write("SELECT c.symbol, count(p.id) AS n FROM index_companies c LEFT JOIN price_history p ON p.ticker = c.symbol GROUP BY c.symbol")
    assert rows(store.sql_query(spark, folder, f"{scratch}/query.sql")) == [(" B.B\n", 0), ("AAA", 16), ("DDD", 0)]


def test_bounds_and_coverage(spark, folder):
    first, last = d(DECEMBER[0]), d("2026-01-09")
    assert rows(audit.overall_bounds(spark, folder)) == [(first, last)]
    five = d("2026-01-05")
    bounds = {r[0]: tuple(r[1:]) for r in audit.ticker_bounds(spark, folder).collect()}
    assert bounds == {"AAA": (first, last), " B.B": (five, five), "B.B": (None, None), None: (five, five)}
    status = {r["ticker"]: r["missing_dates_status"] for r in audit.coverage_status(spark, folder).collect()}
    assert len({status["AAA"], status[" B.B"]}) == 2 and status["AAA"] == status["B.B"] and status[None] == status[" B.B"]
    assert rows(audit.coverage_totals(spark, folder)) == sorted([(status["AAA"], 2), (status[" B.B"], 2)])
    assert rows(store.materialize_coverage(spark, folder).where("ticker = 'AAA'")) == [("AAA", first, last, first, last, status["AAA"])]


def test_change_log_anomalies(spark, folder):
    # The second and the third addition follow another one.
    events = [(d("2019-06-01"), False), (d("2026-01-06"), False), (d("2026-01-08"), True)]
    history = audit.anomaly_history(spark, folder)
    date, valid = [c for c in history.columns if history.schema[c].dataType.simpleString() in ("date", "boolean")]
    assert {r["ticker"] for r in history.collect()} == {"B.B"} and rows(history, date, valid) == events
    assert rows(audit.recent_anomalies(spark, folder), date, valid) == events[1:]


def test_grid_and_timeline_of_events(spark, folder):
    sessions = [d(day) for day in DECEMBER] + [d(f"2026-01-{day:02d}") for day in (2, 5, 6, 7, 8, 9)]
    tickers = ("AAA", "B-B", "CCC", "DDD")
    assert rows(gaps.calendar_grid(spark, folder, **WINDOW), "date", "ticker") == sorted((day, t) for day in sessions for t in tickers)
    six, eight = d("2026-01-06"), d("2026-01-08")
    expected = [(day, t, None, None) for day in sessions for t in ("AAA", "DDD")]
    expected += [(day, "CCC", None, six) for day in sessions if day < six]
    expected += [(day, "B-B", start, None) for start in (six, eight) for day in sessions if day >= start]
    found = gaps.timeline_per_event(spark, folder, **WINDOW).select("date", "ticker", "added_date", "removed_date").collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    summary = gaps.describe_calendar(spark, folder, **WINDOW)
    places = [sessions[i] for i in (0, 5, 10, 14, 19)]  # at 0, 4.75, 9.5, 14.25 and 19
    assert rows(summary, "count", "null_count", "min", "q25", "q50", "q75", "max") == [(20, 0, *places)]


def test_vendor_answers(spark, folder):
    stacked = vendor.stack_prices(spark, folder)
    assert rows(stacked.where("ticker LIKE 'B%'"), "request_id", "date", "open", "volume") == [(9, d("2026-01-06"), 5.0, 3.0)]
    assert stacked.count() == 2
    together = vendor.union_batches(spark, folder)
    assert rows(together, "request_id", "date") == [(7, d("2026-01-06")), (8, d("2026-01-06")), (8, d("2026-01-07")), (9, d("2026-01-06")), (9, d("2026-01-06"))]
    assert rows(audit.vendor_tickers(spark, folder)) == [("AAA",), ("B-B",)]


def test_ranges_are_grouped_and_served(spark, folder):
    batches = {(r[0], r[1]): r["tickers"] for r in backfill.fetch_batches(spark, folder, **WINDOW).collect()}
    assert batches[("2026-01-05", "2026-01-08")] == ["AAA"]
    assert batches[("2025-12-22", "2025-12-24")] == ["CCC", "DDD"]
    served = backfill.fetch_prices(spark, folder, **WINDOW)
    assert rows(served, "ticker", "date", "open") == [("AAA", d("2026-01-06"), 3.0), ("B-B", d("2026-01-06"), 5.0)]


def test_huge_spans_are_cut():
    from tickerbook.sources.html import parse_tables

    page = "<table id=changes><tr><th colspan=99999999999>A<th colspan=²>B</tr><tr><td>1</table>"
    assert parse_tables(page)[0][4] == ["A"] * 1000 + ["B"]
