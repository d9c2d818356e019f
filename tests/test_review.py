"""Reviews, page history, first load and budget on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerbook.operators import backfill as bf
from tickerbook.plans import audit, backfill, gaps, initial_load, review
from tests.conftest import d, write_tables

NAN = float("nan")
NOON = dt.datetime(2026, 1, 1, 12)
URL = "https://example.org/members"


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def bar(number, ticker, date, open_=10.0, high=11.0, low=9.0, close=10.5):
    return (number, ticker, date and d(date), open_, high, low, close, 100, NOON)


def vendor_bar(request, ticker, date, close=10.5):
    return (request, ticker, d(date), 10.0, 11.0, 9.0, close, 100.0, NOON)


def page(*members, changes=()):
    """A page listing (symbol, sector, cik) members and (date, added, removed) changes."""
    listed = "".join(f"<tr><td>{s}</td><td>{sector}</td><td>{cik}</td></tr>" for s, sector, cik in members)
    logged = "".join(f"<tr><td>{day}</td><td>{a}</td><td>{r}</td></tr>" for day, a, r in changes)
    return (
        f"<table id=constituents><tr><th>Symbol<th>GICS Sector<th>CIK</tr>{listed}</table>"
        f"<table id=changes><tr><th>Effective Date<th>Added Ticker<th>Removed Ticker</tr>{logged}</table>"
    )


def snapshot(number, day, html, status=200):
    fetched = dt.datetime.combine(d(day), dt.time(12))
    return (number, URL, fetched, status, fetched - dt.timedelta(hours=1), html)


def test_price_outliers(spark, scratch):
    stored = [
        bar(1, "AAA", "2026-01-05"),
        bar(2, "AAA", "2026-01-06", high=8.0),
        bar(3, "AAA", "2026-01-07", close=11.0),
        bar(4, None, None, low=None, close=12.0),
        bar(5, "AAA", "2026-01-08", high=NAN, close=99.0),
    ]
    folder = write_tables(spark, scratch, price_history=stored, legacy_prices=[bar(1, "BBB", "2020-01-06", close=1.0)])
    assert rows(review.price_outliers(spark, folder), "source", "id", "issue") == [
        ("legacy_prices", 1, "close_outside_range"),
        ("price_history", 2, "high_below_low"),
        ("price_history", 4, "close_outside_range"),
    ]


def test_index_row_violations(spark, scratch):
    company = (None,) * 8
    changes = [(1, "January 5, 2026", "AAA", "", "TOOLONG", "", None, ""), (2, "2026-01-05", "TOO.LONG", "", None, "", None, "")]
    folder = write_tables(
        spark, scratch, index_companies=[(s, *company) for s in ("AAA", " AAA", "\t", "BRK.BB", "aaa")], index_changes=changes
    )
    assert rows(review.index_row_violations(spark, folder)) == [
        ("index_changes", "2", "too_long"),
        ("index_changes", "2", "unreadable_date"),
        ("index_companies", "\t", "no_key"),
        ("index_companies", " AAA", "repeated_key"),
        ("index_companies", "AAA", "repeated_key"),
        ("index_companies", "BRK.BB", "too_long"),
    ]


def test_outdated_history(spark, scratch):
    stored = [bar(i, "A.B", f"2026-01-0{i}", close=c) for i, c in ((5, 10.0), (6, 20.0), (7, 0.0), (8, None))]
    stored.append(bar(9, "CCC", "2026-01-05"))
    landed = [vendor_bar(1, "A-B", f"2026-01-0{i}", c) for i, c in ((5, 10.0), (6, 5.0), (7, 1.0), (8, 1.0))]
    folder = write_tables(spark, scratch, price_history=stored, vendor_bars=[*landed, *landed, vendor_bar(1, "CCC", "2026-01-05")])
    assert rows(review.outdated_history(spark, folder)) == [("A-B", 3, 2, d("2026-01-06"), d("2026-01-07"), 0.75)]


def test_stale_constituent_fields(spark, scratch):
    old = (7, URL, dt.datetime(2018, 1, 1), page(("A.B", "Energy", "1"), ("CCC", "Energy", "3")))
    withdrawn = (8, URL, dt.datetime(2018, 6, 1), None)
    folder = write_tables(
        spark,
        scratch,
        page_revisions=[old, withdrawn],
        page_snapshots=[
            snapshot(1, "2026-01-05", page(("CCC", "Energy", "3"))),
            snapshot(2, "2026-01-06", page(("A-B", "Energy", "2"), ("A.B", "Health", "1"))),
            snapshot(3, "2026-01-07", page(("A.B", "Energy", "1")), status=500),
        ],
    )
    found = rows(review.stale_constituent_fields(spark, folder), "ticker", "field", "old_value", "new_value", "old_time")
    assert found == [("A-B", "gics_sector", "Energy", "Health", dt.datetime(2018, 1, 1))]


def test_unlogged_changes(spark, scratch):
    one = lambda *symbols: page(*[(s, "", "") for s in symbols])
    pages = [
        snapshot(1, "2026-01-05", one("AAA", "BBB", "CCC")),
        snapshot(2, "2026-01-06", "<p>no table</p>"),
        snapshot(3, "2026-01-09", one("AAA", "DDD", "E.E")),
    ]
    changes = [
        (1, "January 9, 2026", "DDD", "", "BBB", "", None, ""),
        (2, "January 5, 2026", "E.E", "", None, "", None, ""),  # already over when the first page was fetched
    ]
    folder = write_tables(spark, scratch, page_snapshots=pages, index_changes=changes)
    assert rows(review.unlogged_changes(spark, folder), "page_id", "ticker", "action") == [(3, "CCC", "removed"), (3, "E-E", "added")]


# AAA is a member throughout; BBB left on the 7th and came back on the 13th.
WINDOW = {"as_of": "2026-01-17", "months": 1}
MEMBERS = [("AAA", "", "1"), ("BBB", "", "2")]
CHANGES = [("January 7, 2026", "", "BBB"), ("January 13, 2026", "BBB", "")]


def test_initial_load_stores_every_bar_of_a_range(spark, scratch):
    landed = [vendor_bar(1, "BBB", f"2026-01-{day}") for day in ("05", "08", "09", "13", "14")]
    tables = {"page_snapshots": [snapshot(1, "2026-01-15", page(*MEMBERS, changes=CHANGES))], "vendor_bars": landed}
    folder = write_tables(spark, f"{scratch}/tables", **tables)
    first = rows(initial_load.initial_load(spark, folder, store_dir=f"{scratch}/store", **WINDOW))
    bbb = next(r for r in first if r[0] == "BBB")
    assert bbb[2] == 5 and bbb[3] == bbb[1] - 3  # two of the bars lie between its two spells
    assert next(r for r in first if r[0] == "AAA")[2] == 0
    assert rows(initial_load.initial_load(spark, folder, store_dir=f"{scratch}/store", **WINDOW)) == first
    log = spark.read.json(f"{scratch}/store/prices_unavailable")
    assert [r["ticker"] for r in log.collect()] == ["AAA"]


def test_backfill_budget_counts_every_pass(spark, scratch):
    company = ("AAA", *(None,) * 8)
    sessions = [f"2026-01-{day:02d}" for day in (5, 6, 7, 8, 9, 12, 13, 14, 15, 16)]
    stored = [bar(i, "AAA", day) for i, day in enumerate(sessions) if day[-2:] not in ("06", "07", "08")]
    december = [(dt.date(2025, 12, 18) + dt.timedelta(i)).isoformat() for i in range(18)]
    stored += [bar(100 + i, "AAA", day) for i, day in enumerate(december)]
    folder = write_tables(spark, scratch, index_companies=[company], price_history=stored, vendor_bars=[vendor_bar(1, "AAA", "2026-01-06")])
    # Three days are asked for at first; one is served, and the other two are asked for again.
    assert rows(backfill.backfill_budget(spark, folder, **WINDOW)) == [(d("2027-01-04"), 2, 2, 5)]
    history = gaps.member_price_history(spark, folder, **WINDOW).where(F.col("date") >= "2026-01-05")
    assert [r[0].day for r in rows(history.where("close IS NULL"))] == [6, 7, 8]


def test_a_days_log_is_replaced_not_repeated(spark, scratch):
    schema = "run_date date, ticker string, start_date date, last_date date"
    day = d("2026-01-05")
    for tickers in ("AB", "BC"):
        bf.write_unavailable_log(spark.createDataFrame([(day, t, day, day) for t in tickers], schema), f"{scratch}/log")
    log = spark.read.json(f"{scratch}/log")
    assert sorted(r["ticker"] for r in log.collect()) == ["A", "B", "C"]
    assert len(log.inputFiles()) == 1


def test_rejected_rows_and_audit_results_are_written(spark, scratch):
    changes = [(i, day, "AAA", "", None, "", None, "") for i, day in enumerate(("January 5, 2026", "January 6, 2026", "soon"))]
    folder = write_tables(
        spark, f"{scratch}/tables", index_changes=changes, price_history=[bar(1, "AAA", "2026-01-05"), bar(2, None, "2026-01-05")]
    )
    audit.clean_changes(spark, folder, rejected_path=f"{scratch}/rejected")
    assert rows(spark.read.parquet(f"{scratch}/rejected"), "id") == [(2,)]
    audit.quarantine_invalid_prices(spark, folder, f"{scratch}/prices")
    assert rows(spark.read.parquet(f"{scratch}/prices/quarantined"), "id", "reason") == [(2, "null_key")]
    assert rows(spark.read.parquet(f"{scratch}/prices/passed"), "id") == [(1,)]
    audit.audit_changes(spark, folder, out_dir=f"{scratch}/audit")
    assert rows(spark.read.parquet(f"{scratch}/audit/totals")) == [(False, 1), (True, 1)]
    assert rows(spark.read.parquet(f"{scratch}/audit/flags"), "id", "target_ticker") == [(0, 1), (1, 1), (2, 1)]
