"""Point-in-time index membership over the sessions of a lookback window.

Membership is held as half-open intervals ``[valid_from, valid_to)`` per ticker
and expanded to sessions on demand: each interval explodes into its days and an
equi-join with the (broadcast, window-bounded) calendar keeps the sessions. The
work is linear in the output; no cross product of tickers and sessions is ever
built and filtered.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.dates import to_date
from tickerbook.operators.cleaning import clean_changes, clean_companies
from tickerbook.operators.common import expand_dates

ACTIONS = ("added", "removed")


def first_session(calendar: DataFrame) -> Column:
    """The first session of a calendar, as a scalar subquery column."""
    return calendar.select(F.min("date")).scalar()


def changes_in_window(changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Cleaned changes (dash spelling) effective on or after the window's first session.

    There is no upper bound: changes after the as-of date are kept.
    """
    return clean_changes(changes, "dash").where(F.col("effective_date") >= first_session(calendar))


def change_bounds(in_window: DataFrame) -> DataFrame:
    """One bound per added or removed ticker: ``ticker, added_date, removed_date``.

    Exactly one of the two dates is set. The result is a multiset.
    """
    added = in_window.where(F.col("added_ticker").isNotNull()).select(
        F.col("added_ticker").alias("ticker"),
        F.col("effective_date").alias("added_date"),
        F.lit(None).cast("date").alias("removed_date"),
    )
    removed = in_window.where(F.col("removed_ticker").isNotNull()).select(
        F.col("removed_ticker").alias("ticker"),
        F.lit(None).cast("date").alias("added_date"),
        F.col("effective_date").alias("removed_date"),
    )
    return added.unionByName(removed)


def window_events(in_window: DataFrame) -> DataFrame:
    """Distinct ``(ticker, date, action)`` events of in-window changes."""
    return (
        change_bounds(in_window)
        .select(
            "ticker",
            F.coalesce("added_date", "removed_date").alias("date"),
            F.when(F.col("added_date").isNotNull(), "added").otherwise("removed").alias("action"),
        )
        .distinct()
    )


def ticker_universe(companies: DataFrame, in_window: DataFrame) -> DataFrame:
    """Current constituents plus tickers named in in-window changes, dash style, no repeats."""
    current = clean_companies(companies, "dash").select("ticker")
    named = change_bounds(in_window).select("ticker")
    return current.unionByName(named).where(F.col("ticker").isNotNull()).distinct()


def membership_intervals(
    companies: DataFrame,
    in_window: DataFrame,
    calendar: DataFrame,
    as_of: str | dt.date,
) -> DataFrame:
    """Membership stretches ``ticker, valid_from, valid_to`` (half-open).

    Per ticker, in-window events are ordered by date, a removal before an
    addition on the same day. An addition opens ``[date, next event or
    as_of)``; a first event that is a removal opens ``[first session, date)``;
    a current constituent with no event is a member over the whole window.
    """
    as_of_d = to_date(as_of)
    start = first_session(calendar)
    events = window_events(in_window)
    order = Window.partitionBy("ticker").orderBy(
        "date", F.when(F.col("action") == "removed", 0).otherwise(1)
    )
    sequenced = events.select(
        "ticker",
        "date",
        "action",
        F.lead("date").over(order).alias("next_date"),
        F.row_number().over(order).alias("event_no"),
    )
    opened = sequenced.where(F.col("action") == "added").select(
        "ticker",
        F.col("date").alias("valid_from"),
        F.coalesce("next_date", F.lit(as_of_d)).alias("valid_to"),
    )
    leading_removal = sequenced.where((F.col("action") == "removed") & (F.col("event_no") == 1)).select(
        "ticker", start.alias("valid_from"), F.col("date").alias("valid_to")
    )
    current = clean_companies(companies, "dash").select("ticker").distinct()
    untouched = current.join(events.select("ticker"), "ticker", "left_anti").select(
        "ticker", start.alias("valid_from"), F.lit(as_of_d).alias("valid_to")
    )
    return opened.unionByName(leading_removal).unionByName(untouched)


def expand_to_sessions(intervals: DataFrame, calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Sessions covered by each interval: ``date, ticker, session_no`` plus ``keep`` columns.

    The calendar is bounded by the window length, so it is broadcast.
    """
    days = intervals.select(
        "ticker", *keep, F.explode(expand_dates(F.col("valid_from"), F.col("valid_to"))).alias("date")
    )
    return days.join(F.broadcast(calendar), "date").select("date", "ticker", "session_no", *keep)


def membership_timeline(intervals: DataFrame, calendar: DataFrame) -> DataFrame:
    """One row per member ticker and session: ``date, ticker, session_no``."""
    return expand_to_sessions(intervals, calendar)


def calendar_grid(universe: DataFrame, calendar: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every session of the window paired with every ticker of the universe."""
    whole = universe.select("ticker", first_session(calendar).alias("valid_from"), F.lit(to_date(as_of)).alias("valid_to"))
    return expand_to_sessions(whole, calendar).select("date", "ticker")


def timeline_per_event(
    universe: DataFrame, bounds: DataFrame, calendar: DataFrame, as_of: str | dt.date
) -> DataFrame:
    """The per-event timeline: each bound filters the ticker's sessions on its own.

    A grid row ``(date, ticker)`` is kept once per bound with
    ``coalesce(added_date, first session) <= date < coalesce(removed_date, as_of)``;
    a ticker without bounds keeps every session with NULL dates. Days repeat
    when a ticker has overlapping bounds. The result is a multiset.
    """
    paired = universe.join(bounds, "ticker", "left").select(
        "ticker",
        "added_date",
        "removed_date",
        F.coalesce("added_date", first_session(calendar)).alias("valid_from"),
        F.coalesce("removed_date", F.lit(to_date(as_of))).alias("valid_to"),
    )
    return expand_to_sessions(paired, calendar, keep=("added_date", "removed_date")).select(
        "date", "ticker", "added_date", "removed_date"
    )


def membership_spells(timeline: DataFrame) -> DataFrame:
    """Unbroken stretches of membership: ``ticker, first_session, last_session, sessions``.

    Consecutive session numbers form one spell, so weekends and holidays do
    not split it. A ticker has at most one row per session of the window, which
    bounds each window partition.
    """
    w = Window.partitionBy("ticker").orderBy("session_no")
    keyed = timeline.select("ticker", "date", (F.col("session_no") - F.row_number().over(w)).alias("_spell"))
    return keyed.groupBy("ticker", "_spell").agg(
        F.min("date").alias("first_session"),
        F.max("date").alias("last_session"),
        F.count(F.lit(1)).alias("sessions"),
    ).drop("_spell")


def members_on_date(intervals: DataFrame, calendar: DataFrame, on_date: str | dt.date) -> DataFrame:
    """Index members on one session; a non-session or out-of-window date gives no rows.

    Works on the intervals directly, so it reads no expanded timeline.
    """
    day = F.lit(to_date(on_date))
    is_session = calendar.where(F.col("date") == day).select(F.count(F.lit(1))).scalar() > 0
    return (
        intervals.where((F.col("valid_from") <= day) & (day < F.col("valid_to")) & is_session)
        .select("ticker")
        .distinct()
    )


def daily_member_counts(timeline: DataFrame, in_window: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per session: members, and distinct tickers added and removed that day."""
    members = timeline.groupBy("date").agg(F.count(F.lit(1)).alias("members"))
    events = window_events(in_window)
    moves = events.groupBy("date").agg(
        F.countDistinct(F.when(F.col("action") == "added", F.col("ticker"))).alias("added"),
        F.countDistinct(F.when(F.col("action") == "removed", F.col("ticker"))).alias("removed"),
    )
    return (
        calendar.select("date")
        .join(members, "date", "left")
        .join(moves, "date", "left")
        .select(
            "date",
            F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
            F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
            F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"),
        )
    )


def constituent_log_conflicts(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Tickers where the constituents list and the change log disagree.

    A ticker's last event is its latest, an addition beating a removal on the
    same day. ``removed_but_listed``: listed, last event a removal.
    ``added_but_unlisted``: not listed, last event an addition.
    """
    cleaned = clean_changes(changes, "dash")
    events = change_bounds(cleaned).select(
        "ticker",
        F.coalesce("added_date", "removed_date").alias("date"),
        F.col("added_date").isNotNull().alias("is_added"),
    )
    last = events.groupBy("ticker").agg(F.max(F.struct("date", "is_added")).alias("_last"))
    listed = clean_companies(companies, "dash").select("ticker").distinct().withColumn("listed", F.lit(True))
    joined = last.join(listed, "ticker", "left")
    issue = (
        F.when(F.col("listed").isNotNull() & ~F.col("_last.is_added"), "removed_but_listed")
        .when(F.col("listed").isNull() & F.col("_last.is_added"), "added_but_unlisted")
    )
    return joined.select("ticker", issue.alias("issue"), F.col("_last.date").alias("last_event_date")).where(
        F.col("issue").isNotNull()
    )


def member_price_history(timeline: DataFrame, prices: DataFrame) -> DataFrame:
    """The bar of every member session, with NULL values where none is stored.

    ``prices`` holds one cleaned bar per ticker and date, spelled like the timeline.
    """
    return timeline.select("date", "ticker").join(prices, ["date", "ticker"], "left").select(
        "date", "ticker", "open", "high", "low", "close", "volume"
    )
