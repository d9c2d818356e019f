"""The smallest correction of the change log that makes each ticker's history possible.

A ticker can only join when it is out and leave when it is in, and its last event
must lead to what the member list says today. Walking through the days in which
something was logged or a page was fetched, dynamic programming keeps for both
states the best way to get there: fewest corrections, then agreement with most
pages, then fewest events added.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.dates import to_date, utc_date
from tickerbook.operators.cleaning import clean_changes, clean_companies
from tickerbook.operators.membership import window_events
from tickerbook.operators.page_history import counted_pages, listed_members
from tickerbook.session import written
from tickerbook.sources.pages import candidate_snapshots

REPAIRED = "ticker string, date date, action string, correction string"
#: On one day a removal comes before an addition; each needs one state and leads to the other.
STEPS = (("removed", True), ("added", False))


def repair(
    events: set[tuple[dt.date, str]], listed: dict[dt.date, tuple[int, int]], member: bool, as_of: dt.date
) -> list[tuple[dt.date, str, str]]:
    """The events with their corrections; all are kept where none is needed.

    ``listed`` has per day the numbers of pages that list the ticker and that do
    not. Added events are dated before ``as_of``.
    """
    day = dt.timedelta(days=1)
    known = {date for date, _ in events} | set(listed)
    dates = sorted(known | {date + day for date in known})
    # Per state: (corrections, pages that disagree, added events) and the corrected events so far, newest first.
    ways = {False: ((0, 0, 0), None), True: ((0, 0, 0), None)}
    for date in dates:
        for action, needed in STEPS:
            cost, past = ways[needed]
            step = None
            if (date, action) in events:
                step = cost, (past, (date, action, "kept"))
                ways = {s: (_plus(c, 1, 0), (earlier, (date, action, "dropped"))) for s, (c, earlier) in ways.items()}
            elif date < as_of:
                step = _plus(cost, 1, 1), (past, (date, action, "added"))
            if step and step[0] < ways[not needed][0]:
                ways = {**ways, not needed: step}
        lists, lacks = listed.get(date, (0, 0))
        ways = {s: ((c[0], c[1] + (lacks if s else lists), c[2]), past) for s, (c, past) in ways.items()}
    found, past = [], ways[member][1]
    while past:
        past, event = past
        found.append(event)
    return found[::-1]


def _plus(cost: tuple[int, int, int], corrections: int, added: int) -> tuple[int, int, int]:
    return cost[0] + corrections, cost[1], cost[2] + added


def repair_change_log(changes: DataFrame, companies: DataFrame, snapshots: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every event of each ticker whose log needs a correction: kept, dropped or added."""
    end = to_date(as_of)
    events = written(window_events(clean_changes(changes, "dash")), "events")
    tickers = events.select("ticker").distinct()
    logs = events.groupBy("ticker").agg(F.collect_list(F.struct("date", "action")).alias("events"))

    members = written(listed_members(candidate_snapshots(snapshots)), "members")
    pages = written(counted_pages(snapshots, members).select("page_id", "url", utc_date("fetched_at").alias("date")), "pages")
    named = members.join(tickers, "ticker", "left_semi").withColumn("_lists", F.lit(1))
    urls = named.join(pages, "page_id").select("ticker", "url").distinct()
    # Each ticker meets all pages of the urls that ever listed it, which is bounded by the number of fetches.
    seen = urls.join(pages, "url").join(named, ["page_id", "ticker"], "left").groupBy("ticker", "date").agg(
        F.count("_lists").alias("lists"), F.count_if(F.isnull("_lists")).alias("lacks")
    )
    listed = seen.groupBy("ticker").agg(F.collect_list(F.struct("date", "lists", "lacks")).alias("listed"))
    present = clean_companies(companies, "dash").select("ticker").distinct().withColumn("member", F.lit(True))

    def run(batches):
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                logged = {(e["date"], e["action"]) for e in row["events"]}
                days = {p["date"]: (p["lists"], p["lacks"]) for p in row["listed"] or ()}
                found = repair(logged, days, bool(row["member"]), end)
                if any(correction != "kept" for _, _, correction in found):
                    rows += [(row["ticker"], *event) for event in found]
            names = [field.split()[0] for field in REPAIRED.split(", ")]
            kinds = (pa.string(), pa.date32(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return logs.join(listed, "ticker", "left").join(present, "ticker", "left").mapInArrow(run, REPAIRED)
