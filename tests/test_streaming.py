"""Streaming jobs: results equal the batch jobs whatever the arrival order, and
a restart from the checkpoint continues where the last run stopped.

Tickers, prices and pages are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickerbook.operators import backfill as bf
from tickerbook.operators import vendor
from tickerbook.operators.cleaning import clean_prices
from tickerbook.plans.context import IndexWindow
from tickerbook.schemas import PAGE_SNAPSHOTS, PRICE_HISTORY, REFRESH_STATE, VENDOR_BARS
from tickerbook.streaming import gap_monitor
from tickerbook.streaming.gap_monitor import stream_gap_monitor
from tickerbook.streaming.page_refresh import PageRefresher, stream_page_refresh
from tickerbook.streaming.price_upsert import stream_price_upsert
from tests.conftest import d, write_tables
from tests.test_pages import CHANGES_TABLE, CONSTITUENTS_TABLE

NAN = float("nan")


def _append_file(spark, folder, name, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(df):
    return sorted((r["ticker"], r["date"], r["open"], r["volume"], r["source"]) for r in df.collect())


def test_stream_price_upsert_matches_batch_and_resumes(spark, tmp_path):
    folder = str(tmp_path / "tables")
    stored = [
        (1, "AAA", d("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 3)),
        (2, "AAA", d("2024-01-03"), None, 1.0, 1.0, 1.0, 5, dt.datetime(2024, 1, 4)),
    ]
    write_tables(spark, folder, price_history=stored)
    t0, t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    newer = [(2, "AAA", d("2024-01-03"), 3.0, 3.0, 3.0, 3.0, 30.0, t1), (2, "AAA", d("2024-01-04"), 4.0, 4.0, 4.0, 4.0, 40.0, t1)]
    older = [(1, "AAA", d("2024-01-03"), 2.0, 2.0, 2.0, 2.0, 20.0, t0), (1, "AAA", d("2024-01-02"), 9.0, 9.0, 9.0, 9.0, 90.0, t0)]
    _append_file(spark, folder, "vendor_bars", VENDOR_BARS, newer)
    _append_file(spark, folder, "vendor_bars", VENDOR_BARS, older)
    _append_file(spark, folder, "vendor_bars", VENDOR_BARS, newer)
    work = str(tmp_path / "work")
    first = stream_price_upsert(spark, folder, work, max_files_per_trigger=1)

    def batch():
        bars = spark.read.schema(VENDOR_BARS).parquet(f"{folder}/vendor_bars.parquet")
        stored_df = clean_prices(spark.read.schema(PRICE_HISTORY).parquet(f"{folder}/price_history.parquet"), "dash", keep_ids=True)
        return bf.upsert_prices(stored_df, vendor.latest_vendor_bars(bars))

    assert _rows(first) == _rows(batch())
    by_day = {r["date"].day: r for r in first.collect()}
    assert by_day[2]["open"] == 1.0 and by_day[3]["open"] == 3.0 and by_day[4]["source"] == "vendor"
    late = [(3, "AAA", d("2024-01-04"), NAN, 0.0, 0.0, 0.0, 0.0, t2), (3, " AAA", d("2024-01-03"), 7.0, 7.0, 7.0, 7.0, 70.0, t2)]
    _append_file(spark, folder, "vendor_bars", VENDOR_BARS, late)
    resumed = stream_price_upsert(spark, folder, work, max_files_per_trigger=1)
    assert _rows(resumed) == _rows(batch())
    assert {r["date"].day: r["open"] for r in resumed.collect()}[3] == 7.0


def test_stream_gap_monitor_matches_batch_report(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_tables(
        spark,
        folder,
        index_companies=[("AAA", "A", "S", "S", "H", "2020-01-01", "1", "1990", None)],
        exchange_holidays=[(d("2024-01-15"), "Civil Rights Day")],
    )
    days = [d(f"2024-01-{n:02d}") for n in (2, 3, 4, 5, 8, 9, 10, 11, 12, 16, 17, 18, 19)]
    rows = [(i, "AAA", day, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 2, 1)) for i, day in enumerate(days)]
    spark.createDataFrame([], PRICE_HISTORY).write.mode("overwrite").parquet(f"{folder}/price_history.parquet")
    # First half of the bars, then a late batch that closes and splits earlier ranges.
    _append_file(spark, folder, "price_history", PRICE_HISTORY, [r for r in rows if r[2].day in (2, 3, 10)])
    _append_file(spark, folder, "price_history", PRICE_HISTORY, [r for r in rows if r[2].day in (4, 16, 19)])
    _append_file(spark, folder, "price_history", PRICE_HISTORY, [r for r in rows if r[2].day in (8,)])
    got = stream_gap_monitor(spark, folder, as_of="2024-01-20", months=1, work_dir=str(tmp_path / "work"), max_files_per_trigger=1)
    window = IndexWindow(spark, folder, as_of="2024-01-20", months=1)
    expected = window.missing_price_ranges()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    january = sorted(r for r in map(tuple, got.collect()) if r[1] >= "2024-01-01")
    assert january == [("AAA", "2024-01-11", "2024-01-12"), ("AAA", "2024-01-17", "2024-01-18")]


def test_stream_page_refresh_moves_markers_only_forward(spark, tmp_path):
    folder = str(tmp_path / "tables")
    t = dt.datetime
    write_tables(spark, folder, refresh_state=[("u", t(2024, 1, 5))])
    body = CHANGES_TABLE + CONSTITUENTS_TABLE
    _append_file(spark, folder, "page_snapshots", PAGE_SNAPSHOTS, [(1, "u", t(2024, 1, 6), 200, t(2024, 1, 4), body)])
    _append_file(spark, folder, "page_snapshots", PAGE_SNAPSHOTS, [(2, "u", t(2024, 1, 7), 200, t(2024, 1, 6), body), (3, "u", t(2024, 1, 8), 304, None, None)])
    _append_file(spark, folder, "page_snapshots", PAGE_SNAPSHOTS, [(4, "v", t(2024, 1, 9), 200, t(2024, 1, 8), body), (5, "v", t(2024, 1, 9), 503, None, "<h1>busy</h1>")])
    work = str(tmp_path / "work")
    markers = {r["url"]: r["last_modified"] for r in stream_page_refresh(spark, folder, work, max_files_per_trigger=1).collect()}
    assert markers == {"u": t(2024, 1, 6), "v": t(2024, 1, 8)}
    refresher = PageRefresher(spark, spark.createDataFrame([], REFRESH_STATE), work)
    companies = refresher.table("companies")
    assert sorted(r["url"] for r in companies.select("url").distinct().collect()) == ["u", "v"]
    assert companies.where(F.col("url") == "u").count() == 2

    # A later page without the changes table empties that table for its url alone.
    _append_file(spark, folder, "page_snapshots", PAGE_SNAPSHOTS, [(6, "u", t(2024, 1, 10), 200, t(2024, 1, 9), CONSTITUENTS_TABLE)])
    stream_page_refresh(spark, folder, work)
    assert {r["url"] for r in refresher.table("changes").collect()} == {"v"}
    assert {r["url"] for r in refresher.table("companies").collect()} == {"u", "v"}


def test_gap_monitor_restarts_after_a_stop_at_any_write(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "tables")
    write_tables(spark, folder, index_companies=[(s, "", "", "", "", "", "", "", None) for s in ("AAA", "BBB")])
    spark.createDataFrame([], PRICE_HISTORY).write.mode("overwrite").parquet(f"{folder}/price_history.parquet")
    for i, day in enumerate((3, 10, 11)):
        _append_file(spark, folder, "price_history", PRICE_HISTORY, [(i, "AAA", d(f"2024-01-{day:02d}"), 1.0, 1.0, 1.0, 1.0, 1, None)])
    run = lambda work: stream_gap_monitor(spark, folder, as_of="2024-01-20", months=1, work_dir=str(tmp_path / work), max_files_per_trigger=1)
    whole, write = sorted(map(tuple, run("whole").collect())), gap_monitor.write_table

    class Stopped(Exception):
        pass

    def failing(*args, **options):
        if not left:
            raise Stopped
        left.pop()
        return write(*args, **options)

    monkeypatch.setattr(gap_monitor, "write_table", failing)
    for writes in (0, 1, 3):
        left = [None] * writes
        try:
            run(f"stopped-{writes}")
        except Exception:  # a stream wraps the error of its batch
            pass
        left = [None] * 100
        assert sorted(map(tuple, run(f"stopped-{writes}").collect())) == whole
