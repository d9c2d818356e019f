"""Backfill planning, serving and loading on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerbook.operators import backfill as bf
from tickerbook.operators import vendor
from tickerbook.plans import backfill as jobs
from tickerbook.plans.context import IndexWindow
from tickerbook.schemas import PRICE_HISTORY, VENDOR_BARS
from tickerbook.sources.store import PriceStore
from tests.conftest import d, write_tables

NAN = float("nan")


def test_sub_batches_cut_120_tickers_into_50_50_20(spark):
    rows = [(f"T{i:03d}", "2024-01-02", "2024-01-05") for i in range(120)]
    ranges = spark.createDataFrame(rows, "ticker string, first_missing_date string, last_missing_date string")
    got = bf.fetch_sub_batches(ranges).orderBy("request_no").collect()
    assert [len(r["tickers"]) for r in got] == [50, 50, 20]
    assert [r["request_no"] for r in got] == [0, 1, 2]
    assert got[0]["tickers"][0] == "T000" and got[2]["tickers"][-1] == "T119"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 150), st.integers(0, 3)), min_size=1, max_size=200))
def test_sub_batches_never_exceed_50_and_cover_every_ticker(spark, pairs):
    rows = [(f"T{t:03d}", f"2024-01-0{r + 1}", "2024-01-09") for t, r in pairs]
    ranges = spark.createDataFrame(rows, "ticker string, first_missing_date string, last_missing_date string")
    got = bf.fetch_sub_batches(ranges).collect()
    assert all(0 < len(r["tickers"]) <= 50 for r in got)
    served = sorted((r["first_missing_date"], t) for r in got for t in r["tickers"])
    assert served == sorted(set((f, t) for t, f, _ in rows))


def _bars_table(rows):
    return [(rid, t, day, o, o, o, o, 100.0, ts) for rid, t, day, o, ts in rows]


def test_latest_bar_prefers_latest_usable_delivery(spark):
    t1, t2 = dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
    rows = _bars_table(
        [
            (1, "ABC.B", d("2024-01-02"), 10.0, t1),
            (2, "ABC-B", d("2024-01-02"), 11.0, t2),
            (3, " ABC-B", d("2024-01-02"), NAN, dt.datetime(2024, 4, 1)),
            (4, "XYZ", d("2024-01-02"), None, t2),
            (5, "ABC-B", d("2024-01-03"), 12.0, t1),
            (6, "ABC-B", d("2024-01-03"), 13.0, t1),
        ]
    )
    bars = spark.createDataFrame(rows, VENDOR_BARS)
    got = {(r["ticker"], r["date"].day): (r["open"], r["request_id"]) for r in vendor.latest_vendor_bars(bars).collect()}
    assert got == {("ABC-B", 2): (11.0, 2), ("ABC-B", 3): (13.0, 6)}


def _small_index(spark, folder, with_vendor=True):
    sessions = [d(f"2024-01-{day:02d}") for day in (2, 3, 4, 5, 8, 9, 10, 11, 12)]
    stored = []
    for i, day in enumerate(sessions):
        if day.day not in (3, 4, 5, 10, 11):
            stored.append((i + 1, "AAA", day, 1.0, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 2, 1)))
    stored.append((100, " AAA", d("2024-01-10"), None, 1.0, 1.0, 1.0, 10, dt.datetime(2024, 2, 1)))
    fetched = dt.datetime(2024, 3, 1)
    vendor_rows = [
        (7, "AAA", d("2024-01-03"), 2.0, 2.0, 2.0, 2.0, 20.4, fetched),
        (7, "AAA", d("2024-01-04"), 2.0, 2.0, 2.0, 2.0, 20.6, fetched),
        (7, "AAA", d("2024-01-10"), 3.0, 3.0, 3.0, 3.0, 30.0, fetched),
        (7, "AAA", d("2024-01-10"), 3.0, 3.0, 3.0, 3.0, 30.0, fetched),
    ]
    write_tables(
        spark,
        folder,
        index_companies=[("AAA", "A", "S", "S", "H", "2020-01-01", "1", "1990", None)],
        price_history=stored,
        vendor_bars=vendor_rows if with_vendor else [],
        exchange_holidays=[(d("2024-01-15"), "Civil Rights Day")],
    )
    return folder


def _window(spark, folder, prices=None):
    return IndexWindow(spark, folder, as_of="2024-01-13", months=1, start="2024-01-02", prices=prices)


def test_backfill_pass_is_idempotent_and_replaces_rows_without_open(spark, tmp_path):
    folder = _small_index(spark, str(tmp_path / "tables"))
    w = _window(spark, folder)
    store = PriceStore(spark, str(tmp_path / "store" / "prices")).replace_years(w.tables.price_history)
    latest = vendor.latest_vendor_bars(vendor.union_batches(w.tables.vendor_bars, w.tables.vendor_panels))
    log_path = str(tmp_path / "unavailable")
    report, written = jobs.run_backfill_pass(w, store, latest, "2024-01-13", "2024-01-13 00:00:00", log_path)
    rows = sorted((r["first_missing_date"], r["rows_written"], r["still_missing"]) for r in report.collect())
    assert rows == [("2024-01-03", 2, 1), ("2024-01-10", 1, 1)]
    assert written == 3
    stored = store.read()
    keys = stored.select(F.trim("ticker").alias("t"), "date").groupBy("t", "date").count()
    assert keys.where("count > 1").count() == 0
    tenth = stored.where(F.col("date") == d("2024-01-10")).collect()
    assert len(tenth) == 1 and tenth[0]["open"] == 3.0 and tenth[0]["id"] < 0
    assert {r["volume"] for r in stored.where(F.col("open") == 2.0).collect()} == {20, 21}
    again, written_again = jobs.run_backfill_pass(w, store, latest, "2024-01-13", "2024-01-13 00:00:00", log_path)
    assert written_again == 0
    logged = [json.loads(line) for p in Path(log_path).rglob("*.json") for line in p.read_text().splitlines()]
    # Both ranges got some bars, so neither request is logged as unavailable.
    assert logged == []


def test_backfill_until_complete_stops_on_an_unfillable_range(spark, tmp_path):
    folder = _small_index(spark, str(tmp_path / "tables"))
    out = jobs.backfill_until_complete(
        spark, folder, as_of="2024-01-13", months=1, store_path=str(tmp_path / "store")
    )
    rows = out.collect()
    assert {r["passes"] for r in rows} == {2}


def test_append_unique_writes_new_keys_once(spark, tmp_path):
    folder = _small_index(spark, str(tmp_path / "tables"))
    store_path = str(tmp_path / "store")
    first = jobs.append_unique(spark, folder, store_path=store_path)
    assert sorted(r["date"].day for r in first.collect()) == [3, 4]
    second = jobs.append_unique(spark, folder, store_path=store_path)
    assert second.count() == 0


def test_append_unique_returns_long_tickers_as_invalid(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "store")).ensure()
    rows = [("ABCDEFGHIJK", d("2024-01-02"), 1.0, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 1, 3))]
    latest = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume double, request_id bigint, fetched_at timestamp")
    appended, invalid = bf.append_unique(latest, store, "2024-01-13 00:00:00")
    assert appended.count() == 0 and invalid.count() == 1


def test_upsert_fills_only_missing_opens(spark, tmp_path):
    folder = _small_index(spark, str(tmp_path / "tables"))
    merged = jobs.upsert_prices(spark, folder, store_path=str(tmp_path / "store"))
    by_day = {r["date"].day: r for r in merged.collect()}
    assert by_day[10]["source"] == "vendor" and by_day[10]["open"] == 3.0
    assert by_day[2]["source"] == "stored"
    again = jobs.upsert_prices(spark, folder, store_path=str(tmp_path / "store"))
    assert {(r["date"], r["open"]) for r in again.collect()} == {(r["date"], r["open"]) for r in merged.collect()}


def test_stamped_ids_are_stable_and_negative(spark):
    bars = spark.createDataFrame([("AAA", d("2024-01-02")), ("AAB", d("2024-01-02"))], "ticker string, date date")
    a = bf.stamp_rows(bars, "2024-01-13 00:00:00").collect()
    b = bf.stamp_rows(bars, "2024-02-13 00:00:00").collect()
    assert [r["id"] for r in a] == [r["id"] for r in b]
    assert all(r["id"] < 0 for r in a) and len({r["id"] for r in a}) == 2


def test_ensure_tables_fills_only_the_tables_it_makes(spark, tmp_path):
    from tickerbook.plans import store as store_jobs

    folder = _small_index(spark, str(tmp_path / "tables"))
    root = str(tmp_path / "stored")
    PriceStore(spark, f"{root}/prices").ensure()  # emptied on purpose
    first = {r["table"]: r["rows"] for r in store_jobs.ensure_tables(spark, folder, root).collect()}
    assert first == {"companies": 1, "changes": 0, "prices": 0}
    again = {r["table"]: r["rows"] for r in store_jobs.ensure_tables(spark, folder, root).collect()}
    assert again == first
    bare = store_jobs.ensure_tables(spark, folder, str(tmp_path / "bare"), fill=False)
    assert {r["rows"] for r in bare.collect()} == {0}


def _bars(spark, *keys):
    rows = [(i, ticker, d(day) if day else None, 1.0, 1.0, 1.0, 1.0, 1, None) for i, (ticker, day) in enumerate(keys)]
    return spark.createDataFrame(rows, PRICE_HISTORY)


def _keys(bars):
    return sorted((r["ticker"], str(r["date"])) for r in bars.select("ticker", "date").collect())


def test_a_stopped_write_leaves_the_stored_bars(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path / "prices")).replace_years(_bars(spark, ("A", "2023-01-03"), ("B", None)))
    # Made up for the test: what is left of a write that stopped before Spark marked it complete.
    _bars(spark, ("C", "2023-01-03")).write.parquet(f"{store.path}/version=2/year=2023")
    assert _keys(store.read()) == [("A", "2023-01-03"), ("B", "None")]
    store.append(_bars(spark, ("D", "2023-01-04")))
    assert _keys(store.read()) == [("A", "2023-01-03"), ("B", "None"), ("D", "2023-01-04")]


def test_new_bars_touch_only_their_years(spark, tmp_path):
    landed = _bars(spark, ("A", "2022-01-03"), ("A", "2023-01-03"), ("A", "2024-01-03"), ("B", None))
    for store in (
        PriceStore(spark, str(tmp_path / "own")).replace_years(landed),
        PriceStore(spark, str(tmp_path / "over"), landed),
    ):
        before = store.year_folders()
        bf.merge_into_store(store, _bars(spark, ("B", "2023-01-03")))
        after = store.year_folders()
        assert {year for year in after if after[year] != before.get(year)} == {2023}
        assert _keys(store.read()) == sorted([*_keys(landed), ("B", "2023-01-03")])
        assert _keys(store.read([2023])) == [("A", "2023-01-03"), ("B", "2023-01-03")]
        assert all("year=2023" in f for f in store.read([2023]).inputFiles())


def test_a_second_upsert_writes_nothing(spark, tmp_path):
    folder = _small_index(spark, str(tmp_path / "tables"))
    store = PriceStore(spark, str(tmp_path / "store"))
    merged = jobs.upsert_prices(spark, folder, store_path=store.path)
    assert _keys(store.read()) == _keys(merged)
    before = store.year_folders()
    jobs.upsert_prices(spark, folder, store_path=store.path)
    assert store.year_folders() == before


def test_gap_length_quantiles_are_within_one_percent_of_exact(spark):
    from tickerbook.operators import gaps
    from tests.conftest import data_root

    w = IndexWindow(spark, str(data_root() / "sf0.01"))
    runs = sorted(r["missing_count"] for r in gaps.session_ranges(w.missing, 1).collect())
    got = {r["p"]: (r["length"], r["runs"]) for r in gaps.gap_length_quantiles(w.missing).collect()}
    n = len(runs)
    assert got[1.0] == (runs[-1], n)
    for p in (0.5, 0.9, 0.99):
        length, total = got[p]
        assert total == n
        ranks = [i + 1 for i, v in enumerate(runs) if v == length]
        assert any((p - 0.01) * n <= rank <= (p + 0.01) * n for rank in ranks) or length in runs[int((p - 0.01) * n): int((p + 0.01) * n) + 1]


def test_unserved_ranges_go_to_the_daily_log(spark, tmp_path):
    folder = _small_index(spark, str(tmp_path / "tables"), with_vendor=False)
    w = _window(spark, folder)
    store = PriceStore(spark, str(tmp_path / "store" / "prices")).replace_years(w.tables.price_history)
    latest = vendor.latest_vendor_bars(vendor.union_batches(w.tables.vendor_bars, w.tables.vendor_panels))
    log_path = str(tmp_path / "unavailable")
    _, written = jobs.run_backfill_pass(w, store, latest, "2024-01-13", "2024-01-13 00:00:00", log_path)
    assert written == 0
    files = list(Path(log_path).glob("run_date=2024-01-13/*.json"))
    assert len(files) == 1
    logged = {(x["ticker"], x["start_date"], x["last_date"]) for x in map(json.loads, files[0].read_text().splitlines())}
    assert logged == {("AAA", "2024-01-03", "2024-01-05"), ("AAA", "2024-01-10", "2024-01-11")}
