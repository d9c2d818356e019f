"""Ready-to-run gap and membership jobs over one folder of tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
lookback window is 60 months before 2027-01-01 unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators import calendar as cal
from tickerbook.operators import gaps, membership
from tickerbook.operators.cleaning import clean_prices
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow


def _window(spark, tables_dir, as_of=DEFAULT_AS_OF, months=DEFAULT_MONTHS) -> IndexWindow:
    return IndexWindow(spark, tables_dir, as_of, months)


def missing_price_ranges(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per index member, the ranges of sessions in the window with no usable stored price."""
    return _window(spark, tables_dir, as_of, months).missing_price_ranges()


def missing_prices(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every member session of the window without a usable stored price."""
    return _window(spark, tables_dir, as_of, months).missing.select("ticker", "date")


def gap_islands(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Missing sessions numbered by island of consecutive calendar days."""
    return _window(spark, tables_dir, as_of, months).islands.select("ticker", "date", "date_diff", "island")


def gap_ranges(spark: SparkSession, tables_dir: str, min_days: int = 2, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Islands of missing days collapsed into ranges of at least ``min_days`` days."""
    return _window(spark, tables_dir, as_of, months).ranges(min_days)


def cold_start_ranges(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Ranges for a store with no prices: each member's first to last member session."""
    return gaps.cold_start_ranges(_window(spark, tables_dir, as_of, months).timeline)


def prioritize_gaps(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Missing ranges ranked longest first."""
    return gaps.prioritize_gaps(_window(spark, tables_dir, as_of, months).ranges(2))


def missing_ranges_by_session(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Missing ranges where gaps continue across weekends and holidays."""
    w = _window(spark, tables_dir, as_of, months)
    return gaps.format_ranges(gaps.session_ranges(w.missing, 2), "missing_count")


def missing_ranges_per_event(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Missing ranges over the per-event timeline, repeated days counted."""
    w = _window(spark, tables_dir, as_of, months)
    expected = membership.timeline_per_event(w.universe, w.bounds, w.calendar, w.as_of)
    return gaps.per_event_ranges(expected, w.present)


def coverage_by_month(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Price completeness of the index per calendar month."""
    w = _window(spark, tables_dir, as_of, months)
    return gaps.coverage_by_month(w.timeline, w.missing, w.calendar)


def coverage_by_ticker(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per member, how many member sessions have a usable stored price."""
    w = _window(spark, tables_dir, as_of, months)
    return gaps.coverage_by_ticker(w.timeline, w.missing)


def gap_length_quantiles(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Approximate distribution of gap lengths in sessions."""
    return gaps.gap_length_quantiles(_window(spark, tables_dir, as_of, months).missing)


def trading_calendar(spark: SparkSession, tables_dir: str, start: str = "2020-01-01", end: str = "2026-12-31") -> DataFrame:
    """Trading sessions between two dates, both inclusive, numbered in order."""
    return cal.trading_calendar(spark, IndexWindow(spark, tables_dir).tables.exchange_holidays, start, end)


def describe_calendar(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Summary statistics of the window's session dates."""
    return cal.describe_calendar(_window(spark, tables_dir, as_of, months).calendar)


def changes_in_window(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Cleaned changes effective on or after the window's first session."""
    return _window(spark, tables_dir, as_of, months).in_window


def change_bounds(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """In-window changes unpivoted into one bound per ticker."""
    return _window(spark, tables_dir, as_of, months).bounds


def ticker_universe(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every ticker the membership timeline considers."""
    return _window(spark, tables_dir, as_of, months).universe


def calendar_grid(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Every session of the window paired with every ticker of the universe."""
    w = _window(spark, tables_dir, as_of, months)
    return membership.calendar_grid(w.universe, w.calendar, w.as_of)


def timeline_per_event(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The per-event timeline, where each change bound filters the grid on its own."""
    w = _window(spark, tables_dir, as_of, months)
    return membership.timeline_per_event(w.universe, w.bounds, w.calendar, w.as_of)


def membership_timeline(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Which tickers were in the index on which session of the window."""
    return _window(spark, tables_dir, as_of, months).timeline.select("date", "ticker")


def member_price_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """For backtests: on every session the bars of exactly the tickers then in the index, gaps left visible."""
    w = _window(spark, tables_dir, as_of, months)
    in_window = w.prices.where(F.col("date").between(F.lit(w.start), F.lit(w.end)))
    return membership.member_price_history(w.timeline, clean_prices(in_window, "dash"))


def membership_spells(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """One row per unbroken stretch of index membership."""
    return membership.membership_spells(_window(spark, tables_dir, as_of, months).timeline)


def members_on_date(spark: SparkSession, tables_dir: str, on_date: str = "2025-06-16", as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The index members on one session."""
    w = _window(spark, tables_dir, as_of, months)
    return membership.members_on_date(w.intervals, w.calendar, on_date)


def daily_member_counts(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Size of the index on every session, with the day's additions and removals."""
    w = _window(spark, tables_dir, as_of, months)
    return membership.daily_member_counts(w.timeline, w.in_window, w.calendar)


def constituent_log_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers where the constituents list and the change log disagree."""
    t = IndexWindow(spark, tables_dir).tables
    return membership.constituent_log_conflicts(t.index_companies, t.index_changes)

