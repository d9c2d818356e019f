"""Membership and gap ranges against a plain-Python brute force on random,
made-up change logs and price gaps (odd rows included: repeated changes,
padded and dotted tickers, blank sides, unreadable dates)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerbook.plans.context import IndexWindow
from tickerbook.schemas import TABLE_SCHEMAS
from tests.conftest import d

START = d("2024-01-02")
AS_OF = d("2024-02-01")
HOLIDAYS = [d("2024-01-15")]
SESSIONS = [
    START + dt.timedelta(days=i)
    for i in range((AS_OF - START).days)
    if (START + dt.timedelta(days=i)).weekday() < 5 and START + dt.timedelta(days=i) not in HOLIDAYS
]
TICKERS = ["AA", "B.B", "CC"]
SPELLINGS = {"AA": ["AA", " AA", "AA\t"], "B.B": ["B.B", "B-B", " B.B "], "CC": ["CC"]}
DAYS = [START + dt.timedelta(days=i) for i in range(-5, 35)]


def _long(day: dt.date) -> str:
    return f"{day.strftime('%B')} {day.day}, {day.year}"


def brute_force_membership(companies, events):
    """Rules applied literally: per ticker, distinct events ordered by date with
    removals first; an addition opens [date, next event or as_of); a leading
    removal opens [start, date); a listed ticker without events is always in."""
    first = SESSIONS[0]
    members = set()
    by_ticker = {}
    for ticker, day, action in set(events):
        if day >= first:
            by_ticker.setdefault(ticker, []).append((day, 0 if action == "removed" else 1, action))
    for ticker in set(companies) | set(by_ticker):
        evs = sorted(by_ticker.get(ticker, []))
        spans = []
        if not evs:
            if ticker in companies:
                spans.append((first, AS_OF))
        for i, (day, _, action) in enumerate(evs):
            end = evs[i + 1][0] if i + 1 < len(evs) else AS_OF
            if action == "added":
                spans.append((day, end))
            elif i == 0:
                spans.append((first, day))
        for lo, hi in spans:
            members |= {(ticker, s) for s in SESSIONS if lo <= s < hi}
    return members


def brute_force_ranges(members, present):
    missing = sorted((t, s) for t, s in members if (t, s) not in present)
    ranges = []
    for ticker, day in missing:
        if ranges and ranges[-1][0] == ticker and (day - ranges[-1][2]).days <= 1:
            ranges[-1][2] = day
            ranges[-1][3] += 1
        else:
            ranges.append([ticker, day, day, 1])
    return {(t, a.isoformat(), b.isoformat()) for t, a, b, n in ranges if n >= 2}


change = st.tuples(
    st.sampled_from(DAYS),
    st.sampled_from(TICKERS + [None]),
    st.sampled_from(TICKERS + [None]),
    st.sampled_from(["long", "padded", "bad"]),
    st.integers(0, 2),
)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    listed=st.sets(st.sampled_from(TICKERS)),
    changes=st.lists(change, max_size=8),
    holes=st.sets(st.tuples(st.sampled_from(TICKERS), st.sampled_from(SESSIONS)), max_size=25),
)
def test_membership_and_ranges_match_brute_force(spark, tmp_path_factory, listed, changes, holes):
    folder = str(tmp_path_factory.mktemp("prop"))
    companies = [(SPELLINGS[t][0], "Co", "S", "S", "H", "2020-01-01", "1", "1990", None) for t in listed]
    change_rows, events = [], []
    for i, (day, added, removed, form, spelling) in enumerate(changes):
        text = {"long": _long(day), "padded": f"  {_long(day).replace(' ', '  ')} ", "bad": _long(day) + "[1]"}[form]
        a = SPELLINGS[added][spelling % len(SPELLINGS[added])] if added else ""
        r = SPELLINGS[removed][spelling % len(SPELLINGS[removed])] if removed else None
        change_rows.append((i, text, a, "A", r, "R", None, "why"))
        if form != "bad":
            events += [(t.replace(".", "-"), day, act) for t, act in ((added, "added"), (removed, "removed")) if t]
    present = {(t.replace(".", "-"), s) for t in TICKERS for s in SESSIONS if (t, s) not in holes}
    prices = [
        (i, SPELLINGS[t][i % len(SPELLINGS[t])], s, 1.0, 1.0, 1.0, 1.0, 1, dt.datetime(2024, 3, 1))
        for i, (t, s) in enumerate(sorted((t, s) for t in TICKERS for s in SESSIONS if (t, s) not in holes))
    ]
    tables = {
        "index_companies": companies,
        "index_changes": change_rows,
        "price_history": prices,
        "exchange_holidays": [(h, "holiday") for h in HOLIDAYS],
    }
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    w = IndexWindow(spark, folder, as_of=AS_OF, months=1, start=START)
    listed_dash = {t.replace(".", "-") for t in listed}
    expected_members = brute_force_membership(listed_dash, events)
    got = {(r["ticker"], r["date"]) for r in w.timeline.collect()}
    assert got == expected_members
    assert w.timeline.count() == len(got)
    ranges = {(r["ticker"], r["first_missing_date"], r["last_missing_date"]) for r in w.missing_price_ranges().collect()}
    if prices:
        assert ranges == brute_force_ranges(expected_members, present)
