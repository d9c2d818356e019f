"""Covering all missing ranges with few vendor requests.

A request asks for the same days for each of its tickers, so ranges that share
or nearly share their days can go together, as long as most of what is asked for
is really missing. Sessions are numbered, and a ticker's missing sessions are one
whole number with a bit for each, so a request's share is a count of bits.

Tickers are dealt to tasks; each packs its own. A request with the full number of
tickers cannot take in one from another task, so only those with room go on to
the next level, where fewer tasks pack them again, until one is left.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.operators.backfill import MAX_TICKERS_PER_REQUEST
from tickerbook.operators.common import global_rank
from tickerbook.session import written

#: At least this many percent of the ticker-sessions asked for must be missing.
LEAST_MISSING_PERCENT = 80
#: Tickers packed by one task, and tasks whose open requests one task of the next level takes.
TICKERS_PER_TASK, TASKS_JOINED = 4000, 8
#: With so few ranges, every way to share them out is tried.
EXHAUSTIVE = 8

PACKED = "first int, last int, tickers array<string>, asked long, missing long, task long, room boolean, lacking array<binary>"


class Request(NamedTuple):
    """Sessions ``first`` to ``last`` for the tickers whose bits are set."""

    first: int
    last: int
    tickers: int


class Settled:
    """Requests that cannot be joined with each other, in the order in which they came.

    ``before[i, d]`` counts the missing ticker-sessions of request i before
    session d, so those in any span are a difference of two numbers, and all
    requests are compared with a new one at once.
    """

    def __init__(self, packer: Packer):
        self.packer, self.requests, self.of_ticker = packer, [], defaultdict(set)
        self.spans = np.zeros((64, 3), np.int64)  # first session, last session, number of tickers
        self.before = np.zeros((64, packer.bits.shape[1] * 8 + 1), np.int32)

    def add(self, request: Request, members: list[int], before: np.ndarray) -> None:
        if len(self.requests) == len(self.spans):
            self._make_room()
        at = len(self.requests)
        self.requests.append(request)
        self.spans[at], self.before[at] = (request.first, request.last, len(members)), before
        for ticker in members:
            self.of_ticker[ticker].add(at)

    def remove(self, at: int) -> None:
        for ticker in self.packer.members(self.requests[at]):
            self.of_ticker[ticker].remove(at)
        self.requests[at] = None
        self.spans[at, 2] = 2 * self.packer.most + 1  # too many tickers for any other request

    def _make_room(self) -> None:
        """Close the gaps that removed requests left, and double the room if they were few."""
        kept = [i for i, request in enumerate(self.requests) if request]
        moved = {old: new for new, old in enumerate(kept)}
        size = len(self.spans) * (2 if 2 * len(kept) > len(self.spans) else 1)
        for name in ("spans", "before"):
            old = getattr(self, name)
            new = np.zeros((size, old.shape[1]), old.dtype)
            new[: len(kept)] = old[kept]
            setattr(self, name, new)
        self.requests = [self.requests[i] for i in kept]
        self.of_ticker = defaultdict(set, {t: {moved[i] for i in found} for t, found in self.of_ticker.items()})

    def partners(self, request: Request, members: list[int], before: np.ndarray) -> list[int]:
        """Those that the request may be joined with, the last first.

        Missing sessions of shared tickers count twice here, so none is left out.
        """
        n = len(self.requests)
        shared = np.bincount([i for ticker in members for i in self.of_ticker[ticker]], minlength=n)
        tickers = self.spans[:n, 2] + len(members) - shared
        at = np.flatnonzero(tickers <= self.packer.most)
        first, end = np.minimum(self.spans[at, 0], request.first), np.maximum(self.spans[at, 1], request.last) + 1
        missing = self.before[at, end] - self.before[at, first] + before[end] - before[first]
        return at[100 * missing >= self.packer.percent * (end - first) * tickers[at]][::-1].tolist()


class Packer:
    """Packs requests for some tickers, given the missing sessions of each as a number with their bits set."""

    def __init__(self, lacking: dict[str, int], most: int = MAX_TICKERS_PER_REQUEST, percent: int = LEAST_MISSING_PERCENT):
        self.names, self.most, self.percent = sorted(lacking), most, percent
        self.place = {name: i for i, name in enumerate(self.names)}
        self.lacking = [lacking[name] for name in self.names]
        width = max((bits.bit_length() for bits in self.lacking), default=0) // 8 + 1
        self.bits = np.frombuffer(b"".join(bits.to_bytes(width, "little") for bits in self.lacking), np.uint8).reshape(-1, width)

    def members(self, request: Request) -> list[int]:
        bits, found = request.tickers, []
        while bits:
            found.append((bits & -bits).bit_length() - 1)
            bits &= bits - 1
        return found

    def counts(self, request: Request) -> tuple[int, int]:
        """Ticker-sessions asked for, and those of them that are missing."""
        days = (1 << request.last + 1) - (1 << request.first)
        missing = sum((self.lacking[at] & days).bit_count() for at in self.members(request))
        return request.tickers.bit_count() * days.bit_count(), missing

    def missing_before(self, request: Request) -> np.ndarray:
        """For each session, how many ticker-sessions of the request's tickers are missing before it."""
        by_day = np.unpackbits(self.bits[self.members(request)], axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
        return np.concatenate(([0], by_day.cumsum(dtype=np.int32)))

    def join(self, requests: Iterable[Request]) -> Request | None:
        """One request in place of several, if it keeps within the limits."""
        first, last, tickers = zip(*requests)
        whole = 0
        for some in tickers:
            whole |= some
        joined = Request(min(first), max(last), whole)
        if whole.bit_count() > self.most:
            return None
        asked, missing = self.counts(joined)
        return joined if 100 * missing >= self.percent * asked else None

    def join_pairs(self, requests: Iterable[Request]) -> list[Request]:
        """Join pairs until no two of the requests can be joined."""
        waiting, settled = sorted(requests, reverse=True), Settled(self)
        while waiting:
            request = waiting.pop()
            members, before = self.members(request), self.missing_before(request)
            for at in settled.partners(request, members, before):
                if joined := self.join((request, settled.requests[at])):
                    settled.remove(at)
                    waiting.append(joined)
                    break
            else:
                settled.add(request, members, before)
        return [request for request in settled.requests if request]

    def share_days(self, ranges: Iterable[tuple[int, int, int]]) -> list[Request]:
        """One request for all tickers with the same days, or several if they are too many."""
        same = defaultdict(list)
        for first, last, at in sorted(set(ranges)):
            same[first, last].append(at)
        return [
            Request(*days, sum(1 << at for at in found[start : start + self.most]))
            for days, found in same.items()
            for start in range(0, len(found), self.most)
        ]

    def pack(self, ranges: list[tuple[int, int, str]]) -> list[Request]:
        """Few requests for ranges of single tickers; the fewest possible for very few ranges.

        Ranges are first put together either by their days or by their ticker,
        and the better of the two results counts.
        """
        placed = [(first, last, self.place[name]) for first, last, name in ranges]
        if len(placed) <= EXHAUSTIVE:
            return self.fewest([Request(first, last, 1 << at) for first, last, at in placed])
        of_ticker = defaultdict(list)
        for first, last, at in placed:
            of_ticker[at].append(Request(first, last, 1 << at))
        joined = [(r.first, r.last, at) for at, own in of_ticker.items() for r in self.join_pairs(own)]
        return min((self.join_pairs(self.share_days(some)) for some in (joined, placed)), key=len)

    def fewest(self, requests: list[Request]) -> list[Request]:
        """The smallest number of requests over all ways to share these out."""

        @cache
        def best(left: tuple[int, ...]) -> tuple[Request, ...]:
            if not left:
                return ()
            found = None
            for size in range(len(left) - 1, -1, -1):
                for others in combinations(left[1:], size):
                    if joined := self.join([requests[i] for i in (left[0], *others)]):
                        rest = (joined, *best(tuple(i for i in left[1:] if i not in others)))
                        found = rest if found is None or len(rest) < len(found) else found
            return found

        return list(best(tuple(range(len(requests)))))


def _bits(sessions: Iterable[int]) -> int:
    bits = bytearray()
    for session in sessions:
        bits.extend(bytes(max(0, session // 8 + 1 - len(bits))))
        bits[session // 8] |= 1 << session % 8
    return int.from_bytes(bits, "little")


def _table(packer: Packer, requests: list[Request], task: int) -> pa.Table:
    """The requests as rows; those with room for another ticker carry what the next level needs."""
    rows = []
    for request in requests:
        at, room = packer.members(request), request.tickers.bit_count() < packer.most
        asked, missing = packer.counts(request)
        lacking = [packer.bits[i].tobytes() for i in at] if room else None
        values = (request.first, request.last, [packer.names[i] for i in at], asked, missing, task, room, lacking)
        rows.append(dict(zip(("first", "last", "tickers", "asked", "missing", "task", "room", "lacking"), values)))
    kinds = [pa.int32(), pa.int32(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.binary())]
    return pa.Table.from_pylist(rows, pa.schema(list(zip(("first", "last", "tickers", "asked", "missing", "task", "room", "lacking"), kinds))))


def _pack_ranges(table: pa.Table) -> pa.Table:
    lacking, ranges = {}, []
    for row in table.to_pylist():
        days = [(r["first"], r["last"]) for r in row["ranges"]]
        lacking[row["ticker"]] = _bits(row["sessions"] or ())
        for first, last in days:
            lacking[row["ticker"]] |= (1 << last + 1) - (1 << first)
        ranges += [(first, last, row["ticker"]) for first, last in days]
    packer = Packer(lacking)
    return _table(packer, packer.pack(ranges), table["task"][0].as_py())


def _pack_again(table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    packer = Packer({name: int.from_bytes(bits, "little") for row in rows for name, bits in zip(row["tickers"], row["lacking"])})
    requests = [Request(r["first"], r["last"], sum(1 << packer.place[name] for name in r["tickers"])) for r in rows]
    return _table(packer, packer.join_pairs(requests), rows[0]["group"])


def pack_requests(ranges: DataFrame, missing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Vendor requests that together cover all ranges, each range in one of them.

    ``ranges`` has text dates that are sessions of ``calendar``; ``missing`` are
    single sessions without a price, which count as missing where a request spans
    them. A request's ``end_date`` is the day after its last one.
    """
    # The calendar has one row per session of the window, so it is safe to broadcast.
    number = lambda name: F.broadcast(calendar.select(F.col("date").cast("string").alias(f"{name}_missing_date"), F.col("session_no").cast("int").alias(name)))
    numbered = ranges.join(number("first"), "first_missing_date").join(number("last"), "last_missing_date")
    # A ticker has at most one range or missing row per session of the window.
    of_ticker = numbered.groupBy("ticker").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    single = missing.groupBy("ticker").agg(F.collect_list(F.col("session_no").cast("int")).alias("sessions"))
    tickers = written(of_ticker.join(single, "ticker", "left"), "ranges")

    tasks = max(1, -(-tickers.count() // TICKERS_PER_TASK))
    dealt = tickers.withColumn("task", F.pmod(F.xxhash64("ticker"), F.lit(tasks)))
    # Groups are small but take long, so they are spread over more partitions than there are groups.
    packed = written(dealt.repartition(4 * tasks, "task").groupBy("task").applyInArrow(_pack_ranges, PACKED), "requests")
    settled = packed.where("NOT room")
    while tasks > 1:
        tasks = -(-tasks // TASKS_JOINED)
        grouped = packed.where("room").withColumn("group", F.pmod("task", F.lit(tasks)))
        packed = written(grouped.repartition(4 * tasks, "group").groupBy("group").applyInArrow(_pack_again, PACKED), "requests")
        settled = settled.union(packed.where("NOT room"))
    requests = settled.union(packed.where("room"))

    day = lambda name: F.broadcast(calendar.select(F.col("date").alias(f"{name}_day"), F.col("session_no").cast("int").alias(name)))
    dated = requests.join(day("first"), "first").join(day("last"), "last").select(
        F.col("first_day").alias("start_date"),
        F.date_add("last_day", 1).alias("end_date"),
        "tickers",
        F.size("tickers").alias("n_tickers"),
        "asked",
        "missing",
    )
    ranked = global_rank(dated, [F.col("start_date"), F.col("end_date"), F.col("tickers")], "request_no")
    return ranked.select("request_no", "start_date", "end_date", "tickers", "n_tickers", "asked", "missing")
