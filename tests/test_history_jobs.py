"""Histories, repairs and migration: small made-up tables worked out by hand, and exhaustive searches."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerbook.operators.adjustments import cut_pieces
from tickerbook.operators.column_matching import assign
from tickerbook.operators.log_repair import repair
from tickerbook.plans import backfill, review, sectors
from tickerbook.sources.store import PriceStore
from tests.conftest import d, write_tables
from tests.test_review import NAN, URL, bar, page, rows, snapshot, vendor_bar

DAY = dt.timedelta(days=1)


def revision(number, day, html):
    return (number, URL, dt.datetime.combine(d(day), dt.time(8)), html)


@pytest.mark.parametrize("seed", range(30))
def test_pieces_have_the_least_cost(seed):
    draw = random.Random(seed)
    levels = [draw.choice([1, 1.01, 0.5, 2]) for _ in range(3) for _ in range(draw.randint(1, 14))][:26]
    ratios = [level * draw.choice([1, 1, 1.015, 3]) for level in levels]

    def misfits(part):
        return len(part) - max(sum(low <= r <= low * 1.02 / 0.98 + 1e-9 for r in part) for low in part)

    n = len(ratios)
    best = min(
        (10 * (len(cuts) + 1) + sum(misfits(ratios[a:b]) for a, b in zip((0, *cuts), (*cuts, n))), len(cuts), cuts)
        for size in range(3)
        for cuts in combinations(range(1, n), size)
    )
    assert cut_pieces(np.array(ratios)) == [0, *best[2]]


def test_adjustment_factors(spark, scratch):
    days = [str(d("2026-01-05") + DAY * i) for i in range(40)]
    stored = [bar(i, "A.B", day, close=20.0 if i < 25 else 10.0) for i, day in enumerate(days)]
    stored += [bar(90, "A.B", "2026-03-05", close=NAN), bar(91, "CCC", days[0], close=0.0)]
    folder = write_tables(spark, scratch, price_history=stored, vendor_bars=[vendor_bar(1, t, day, 10.0) for day in days for t in ("A-B", "CCC")])
    assert rows(review.adjustment_factors(spark, folder)) == [
        ("A-B", d(days[0]), d(days[24]), 25, 0.5),
        ("A-B", d(days[25]), d(days[39]), 15, 1.0),
    ]


@pytest.mark.parametrize("seed", range(30))
def test_columns_are_assigned_as_in_an_exhaustive_search(seed):
    draw = random.Random(seed)
    scores = [{c: draw.choice([0, 0, 1, 2, 5]) for c in draw.sample("abcd", draw.randint(0, 4))} for _ in range(4)]
    ways = {}
    for columns in set(permutations([*"abcd", None, None, None, None], 4)):
        found = tuple((c, scores[i].get(c, 0)) for i, c in enumerate(columns))
        ways.setdefault(sum(n for _, n in found), []).append([(c, n) if n else (None, 0) for c, n in found])
    best = ways[max(ways)]
    want = [options.pop() if len(options := {way[i] for way in best}) == 1 else (None, 0) for i in range(4)]
    assert assign(scores) == want


def test_renamed_and_reordered_headers_are_recognized(spark, scratch):
    html = (
        "<table id=constituents><tr><th>Industry group<th>Code<th>Empty</tr><tr><td>Energy<td>AAA<td></tr>"
        "<tr><td>Health<td> BBB <td></tr><tr><td>short</tr></table>"
    )
    companies = [(s, "", sector, "", "", "", "", "", None) for s, sector in ((" AAA", "Energy"), ("BBB", "Health"))]
    folder = write_tables(spark, scratch, page_snapshots=[snapshot(1, "2026-01-05", html)], index_companies=companies)
    assert rows(review.match_page_columns(spark, folder), "position", "header", "matched_column", "score") == [
        (0, "industry_group", "gics_sector", 2),
        (1, "code", "symbol", 2),
        (2, "empty", None, 0),
    ]


@pytest.mark.parametrize("seed", range(40))
def test_repairs_are_the_smallest(seed):
    draw = random.Random(seed)
    days = [d("2026-01-05") + DAY * i for i in range(6)]
    every = list(product(days, ("removed", "added")))
    order = lambda log: sorted(log, key=lambda e: (e[0], e[1] == "added"))
    events = set(draw.sample(every[:10], draw.randint(1, 4)))
    listed = {day: draw.choice([(1, 0), (0, 1), (2, 1)]) for day in draw.sample(days, draw.randint(0, 3))}
    member = draw.random() < 0.5

    def cost(log):
        """Corrections, pages that disagree and added events; None if the log is impossible."""
        log = order(log)
        if any(a[1] == b[1] for a, b in zip(log, log[1:])) or (log and (log[-1][1] == "added") != member):
            return None
        against = 0
        for day, (lists, lacks) in listed.items():
            past = [action for date, action in log if date <= day]
            state = past[-1] == "added" if past else log[0][1] == "removed" if log else member
            against += lacks if state else lists
        return len(events ^ set(log)), against, len(set(log) - events)

    best = min(c for size in range(6) for log in combinations(every, size) if (c := cost(log)))
    found = repair(events, listed, member, days[-1] + DAY)
    assert {(date, action) for date, action, correction in found if correction != "added"} == events
    assert cost([(date, action) for date, action, correction in found if correction != "dropped"]) == best


def test_repair_change_log(spark, scratch):
    changes = [
        (1, "January 5, 2026", "AAA", "", None, "", None, ""),
        (2, "January 9, 2026", "AAA", "", None, "", None, ""),  # a second addition; pages saw it from the 7th on
        (3, "January 6, 2026", "BBB", "", None, "", None, ""),
    ]
    pages = [snapshot(1, "2026-01-07", page(("AAA", "", ""), ("BBB", "", ""))), snapshot(2, "2026-01-12", page(("AAA", "", ""), ("BBB", "", "")))]
    companies = [(s, *(None,) * 8) for s in ("AAA", "BBB")]
    folder = write_tables(spark, scratch, index_changes=changes, page_snapshots=pages, index_companies=companies)
    assert rows(review.repair_change_log(spark, folder)) == [
        ("AAA", d("2026-01-05"), "added", "kept"),
        ("AAA", d("2026-01-09"), "added", "dropped"),
    ]


def test_constituent_history_and_sectors(spark, scratch):
    folder = write_tables(
        spark,
        f"{scratch}/tables",
        page_revisions=[revision(1, "2018-01-01", page(("A.B", "Energy", ""), ("CCC", "Tech", ""))), revision(2, "2018-06-01", None)],
        page_snapshots=[
            snapshot(1, "2026-01-06", page(("A.B", "Health", ""))),
            snapshot(2, "2026-01-08", page(("A.B", "Health", ""), ("CCC", "Tech", "")) + "<p>"),
            snapshot(3, "2026-01-09", page(("A.B", "Energy", "")), status=500),
        ],
        index_companies=[("A.B", *(None,) * 8)],
        price_history=[bar(i, "A-B", day, close=c) for i, (day, c) in enumerate([("2025-12-30", 8.0), ("2025-12-31", 10.0), ("2026-01-15", 15.0), ("2026-01-16", NAN)])],
    )
    window = {"as_of": "2026-01-17", "months": 1}
    t = lambda day, hour=11: dt.datetime.combine(d(day), dt.time(hour))
    found = {(r[1], r[2]): tuple(r[4:]) for r in sectors.constituent_history(spark, folder, out_dir=f"{scratch}/out", **window).where("ticker = 'A-B'").collect()}
    assert found == {("A-B", "Energy"): (t("2018-01-01", 8), t("2026-01-06")), ("A-B", "Health"): (t("2026-01-06"), None)}
    twice = sectors.constituent_history(spark, folder, **window).where("ticker = 'CCC'")
    assert rows(twice, "valid_from", "valid_to") == [(t("2018-01-01", 8), t("2026-01-06")), (t("2026-01-08"), None)]
    daily = dict(rows(spark.read.parquet(f"{scratch}/out/member_sectors"), "date", "gics_sector"))
    assert (daily[d("2026-01-05")], daily[d("2026-01-06")]) == ("Energy", "Health")
    assert rows(sectors.sector_returns(spark, folder, **window)) == [(d("2026-01-01"), "Energy", 1, 1, 0.5)]


def test_company_identities(spark, scratch):
    def listed(*members):
        cells = "".join(f"<tr><td>{s}<td>{name}<td>{cik}" for s, name, cik in members)
        return f"<table id=constituents><tr><th>Symbol<th>Security<th>CIK{cells}</table>"

    pages = [
        snapshot(1, "2026-01-05", listed(("OLD", "First Co", "0012"), ("B.A", "Bee", "7"), ("XXX", "Ex", ""), ("", "none", "12"))),
        snapshot(2, "2026-01-06", listed(("NEW", "First Corp", "12"), ("B.B", "Bee", "7"), ("XXX", "EX [3]", "n/a"))),
        snapshot(3, "2026-01-07", listed(("NEW", " first corp", ""), ("OLD", "Other", "99"))),
    ]
    folder = write_tables(spark, scratch, page_snapshots=pages)
    assert rows(review.company_identities(spark, folder), "tickers", "ciks") == [
        (["B-A", "B-B"], ["7"]),
        (["OLD"], ["99"]),
        (["OLD", "NEW"], ["12"]),
        (["XXX"], []),
    ]


def test_migration_accounts_for_every_row(spark, scratch):
    early = dt.datetime(2020, 1, 1)
    legacy = [
        bar(1, " ", "2020-01-06"),
        bar(2, "ABCDEFGHIJK", "2020-01-06"),
        bar(3, "AAA", "2020-01-06", open_=NAN),
        bar(4, "AAA", "2020-01-06", high=1.0),
        bar(5, "AAA", "2020-01-07"),
        (*bar(6, " A.B", "2020-01-08")[:-1], early),
        bar(7, "A-B", "2020-01-08", low=NAN),
        (*bar(8, "A.B", "2020-01-08")[:-1], None),
    ]
    stored = [bar(1, "AAA", "2020-01-07"), bar(2, "A.B", "2020-01-08", open_=None), bar(3, "AAA", "2020-01-06", open_=None)]
    folder = write_tables(spark, f"{scratch}/tables", legacy_prices=legacy, price_history=stored)
    run = lambda: dict(rows(backfill.migrate_legacy_prices(spark, folder, store_path=f"{scratch}/store"), "id", "outcome"))
    first = run()
    assert first == {
        1: "null_key", 2: "ticker_too_long", 3: "no_open", 4: "outlier", 5: "already_stored", 6: "repeated", 7: "loaded", 8: "repeated"
    }
    held = PriceStore(spark, f"{scratch}/store").read()
    assert rows(held.where("date = '2020-01-08'"), "ticker", "open", "low") == [("A-B", 10.0, None)]
    assert held.count() == 3 and held.select(F.countDistinct("id")).first()[0] == 3
    assert rows(spark.read.parquet(f"{scratch}/store_quarantine"), "id") == [(1,), (2,), (3,), (4,)]
    assert run() == {**first, 6: "already_stored", 7: "already_stored", 8: "already_stored"}
