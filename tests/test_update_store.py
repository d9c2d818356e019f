"""Refresh, first load, gaps and backfill on one store, with pages and bars made up for the test."""

from __future__ import annotations

from tickerbook.plans.initial_load import initial_load
from tickerbook.plans.update import refresh_index_tables, update_store
from tickerbook.sources.index_store import IndexStore
from tickerbook.sources.tables import Tables
from tests.conftest import d, write_tables
from tests.test_review import NOON, URL, WINDOW, bar, page, rows, snapshot, vendor_bar

OLD = ("AAA", *(None,) * 8)
DAYS = ("2026-01-12", "2026-01-13", "2026-01-14")
JOINED = [("January 12, 2026", "N.EW", "")]


def tables(spark, folder, *snapshots, marker=None):
    stored = [bar(i, "AAA", f"2026-01-{day:02d}") for i, day in enumerate((5, 6, 7, 8, 9, 12, 13, 14, 15, 16))]
    stored[3] = bar(3, "AAA", "2026-01-08", open_=None)
    landed = [vendor_bar(1, "NEW", DAYS[0]), *(vendor_bar(1, "N-EW", day) for day in DAYS), vendor_bar(1, "AAA", "2026-01-07", 99.0)]
    markers = [(URL, marker)] if marker else []
    return write_tables(
        spark, folder, index_companies=[OLD], price_history=stored, vendor_bars=landed, page_snapshots=list(snapshots), refresh_state=markers
    )


def test_a_new_member_is_found_and_its_prices_filled(spark, scratch):
    folder = tables(
        spark,
        f"{scratch}/tables",
        snapshot(1, "2026-01-15", page(("AAA", "", "1"), ("N.EW", "", "2"), changes=JOINED)),
        snapshot(2, "2026-01-16", page(("AAA", "", "1")).split("<table id=changes>")[0]),  # lacks a table
    )
    store = f"{scratch}/store"
    first = {r["ticker"]: r for r in update_store(spark, folder, store_dir=store, **WINDOW).collect()}
    assert (first["N-EW"]["newly_listed"], *first["N-EW"][2:]) == (True, 5, 3, 2)
    assert not first["AAA"]["newly_listed"] and first["AAA"]["bars_added"] == 0
    held = IndexStore(spark, store, Tables(spark, folder))
    assert sorted(r["symbol"] for r in held.index_companies.collect()) == ["AAA", "N.EW"]
    assert rows(held.refresh_state) == [(URL, NOON.replace(day=15, hour=11))]
    bars = held.price_history.where("ticker = 'N-EW'").collect()
    assert sorted(str(r["date"]) for r in bars) == list(DAYS) and len({r["id"] for r in bars}) == 3

    again = {r["ticker"]: r for r in update_store(spark, folder, store_dir=store, **WINDOW).collect()}
    assert again["N-EW"][1:] == (False, 2, 0, 2)
    assert held.price_history.count() == 13


def test_old_pages_leave_the_index_tables(spark, scratch):
    late = NOON.replace(year=2027)
    folder = tables(spark, f"{scratch}/tables", snapshot(1, "2026-01-15", page(("ZZZ", "", "1"), changes=JOINED)), marker=late)
    assert rows(refresh_index_tables(spark, folder, f"{scratch}/store")) == [(URL, late)]
    assert [r["symbol"] for r in IndexStore(spark, f"{scratch}/store", Tables(spark, folder)).index_companies.collect()] == ["AAA"]


def test_an_update_goes_on_from_a_first_load(spark, scratch):
    one = snapshot(1, "2026-01-15", page(("N.EW", "", "2"), changes=JOINED))
    folder = tables(spark, f"{scratch}/tables", one)
    assert rows(initial_load(spark, folder, store_dir=f"{scratch}/store", **WINDOW)) == [("N-EW", 5, 3, 2)]
    assert rows(update_store(spark, folder, store_dir=f"{scratch}/store", **WINDOW)) == [("N-EW", False, 2, 0, 2)]
    # The store has its own prices, so the landed ones, which lack this ticker, play no part.
    assert {r["ticker"] for r in IndexStore(spark, f"{scratch}/store", Tables(spark, folder)).price_history.collect()} == {"N-EW"}
    assert d(DAYS[0]) == spark.read.parquet(f"{scratch}/store/prices/version=1").agg({"date": "min"}).first()[0]
