"""Packed requests: every range covered, within the limits, and as few as an exhaustive search finds."""

from __future__ import annotations

import random

import pytest

from tickerbook.operators import request_packing
from tickerbook.operators.request_packing import Packer, Request
from tickerbook.plans import backfill
from tickerbook.plans.context import IndexWindow
from tests.conftest import data_root


def made_up(draw, tickers, days, gaps):
    """Missing sessions as bits, and the runs of at least two of them as ranges."""
    lacking, ranges = {}, []
    for name in (f"T{i:03d}" for i in range(tickers)):
        gone = set()
        for _ in range(draw.randint(0, gaps)):
            start = draw.randrange(days)
            gone |= set(range(start, min(days, start + draw.randint(1, 9))))
        lacking[name] = sum(1 << day for day in gone)
        starts = [day for day in gone if day - 1 not in gone and day + 1 in gone]
        ranges += [(day, next(d for d in range(day, days + 1) if d + 1 not in gone), name) for day in starts]
    return lacking, ranges


def check(packer, requests, ranges):
    for request in requests:
        asked, missing = packer.counts(request)
        assert request.tickers.bit_count() <= packer.most and 100 * missing >= packer.percent * asked
    for first, last, name in ranges:
        assert any(r.first <= first and last <= r.last and r.tickers >> packer.place[name] & 1 for r in requests)
    assert all(packer.join((a, b)) is None for i, a in enumerate(requests) for b in requests[:i])


def partitions(items):
    if not items:
        yield []
        return
    for parts in partitions(items[1:]):
        yield [[items[0]], *parts]
        for i, part in enumerate(parts):
            yield [*parts[:i], [items[0], *part], *parts[i + 1 :]]


@pytest.mark.parametrize("seed", range(12))
def test_few_ranges_take_the_fewest_requests(seed):
    lacking, ranges = made_up(random.Random(seed), 4, 25, 2)
    ranges = ranges[:7]
    packer = Packer(lacking, most=3)
    found = packer.pack(ranges)
    check(packer, found, ranges)
    single = [Request(first, last, 1 << packer.place[name]) for first, last, name in ranges]
    assert len(found) == min(len(p) for p in partitions(single) if all(packer.join(part) for part in p))


@pytest.mark.parametrize("seed", range(4))
def test_many_ranges_take_no_more_requests_than_days_alone(seed):
    lacking, ranges = made_up(random.Random(seed), 60, 200, 4)
    packer = Packer(lacking, most=20)
    found = packer.pack(ranges)
    check(packer, found, ranges)
    assert len(found) <= len(packer.share_days([(f, l, packer.place[n]) for f, l, n in ranges]))


@pytest.mark.parametrize("tickers_per_task", [4000, 5])
def test_requests_of_the_stored_gaps(spark, monkeypatch, tickers_per_task):
    monkeypatch.setattr(request_packing, "TICKERS_PER_TASK", tickers_per_task)
    monkeypatch.setattr(request_packing, "TASKS_JOINED", 2)
    folder = str(data_root() / "sf0.01")
    requests = backfill.pack_requests(spark, folder).collect()
    w = IndexWindow(spark, folder)
    number = {r["date"]: r["session_no"] for r in w.calendar.collect()}
    lacking = {}
    for r in w.missing.collect():
        lacking[r["ticker"]] = lacking.get(r["ticker"], 0) | 1 << r["session_no"]
    packer = Packer(lacking)
    last = lambda r: max(n for day, n in number.items() if day < r["end_date"])
    packed = [Request(number[r["start_date"]], last(r), sum(1 << packer.place[t] for t in r["tickers"])) for r in requests]
    assert [packer.counts(p) for p in packed] == [(r["asked"], r["missing"]) for r in requests]
    ranges = w.missing_price_ranges().collect()
    text = {str(day): n for day, n in number.items()}
    check(packer, packed, [(text[r["first_missing_date"]], text[r["last_missing_date"]], r["ticker"]) for r in ranges])
    assert [r["request_no"] for r in sorted(requests)] == list(range(1, len(requests) + 1))
    assert 0 < len(requests) <= backfill.backfill_plan(spark, folder).count()
    assert all(r["tickers"] == sorted(set(r["tickers"])) and len(r["tickers"]) == r["n_tickers"] for r in requests)


def join_one_by_one(packer, requests):
    """What join_pairs returns, found by trying every pair."""
    waiting, settled = sorted(requests, reverse=True), []
    while waiting:
        request = waiting.pop()
        at = next((i for i in reversed(range(len(settled))) if packer.join((request, settled[i]))), None)
        if at is None:
            settled.append(request)
        else:
            waiting.append(packer.join((request, settled.pop(at))))
    return settled


def test_joining_tries_few_pairs_and_misses_none(monkeypatch):
    lacking, ranges = made_up(random.Random(1), 300, 400, 4)
    packer = Packer(lacking, most=20)
    single = packer.share_days([(first, last, packer.place[name]) for first, last, name in ranges])
    expected, tried, join = join_one_by_one(packer, single), [], Packer.join
    monkeypatch.setattr(Packer, "join", lambda self, requests: tried.append(1) or join(self, requests))
    assert packer.join_pairs(single) == expected
    assert len(tried) < 3 * len(single)
