"""One lookback window over the stored tables, with its derived DataFrames.

``IndexWindow`` wires the operators together for one ``as_of`` date and
lookback length so every job of a run sees the same calendar, membership and
missing sessions. All members are lazy DataFrames; nothing is computed until a
job asks for its result.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickerbook.functions.dates import to_date, window_bounds
from tickerbook.operators import calendar as cal
from tickerbook.operators import day_bitmaps, gaps, membership
from tickerbook.sources.tables import Tables

DEFAULT_AS_OF = "2027-01-01"
DEFAULT_MONTHS = 60


class IndexWindow:
    """The lookback window ``[as_of - lookback, as_of)`` over one folder of tables.

    ``start`` overrides the first day of the window computed from ``months``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: Tables | str,
        as_of: str | dt.date = DEFAULT_AS_OF,
        months: int = DEFAULT_MONTHS,
        prices: DataFrame | None = None,
        start: str | dt.date | None = None,
    ):
        self.spark = spark
        self.tables = Tables(spark, tables) if isinstance(tables, str) else tables
        self.as_of = to_date(as_of)
        self.months = months
        self.start, self.end = window_bounds(self.as_of, months)
        if start is not None:
            self.start = to_date(start)
        self._prices = prices

    @property
    def prices(self) -> DataFrame:
        """The stored price table this window reads (the folder's, unless replaced)."""
        return self._prices if self._prices is not None else self.tables.price_history

    def with_prices(self, prices: DataFrame) -> "IndexWindow":
        """The same window over another price table (for example a backfilled store)."""
        return IndexWindow(self.spark, self.tables, self.as_of, self.months, prices, self.start)

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.trading_calendar(
            self.spark, self.tables.exchange_holidays, self.start, self.end - dt.timedelta(days=1)
        )

    @cached_property
    def in_window(self) -> DataFrame:
        return membership.changes_in_window(self.tables.index_changes, self.calendar)

    @cached_property
    def bounds(self) -> DataFrame:
        return membership.change_bounds(self.in_window)

    @cached_property
    def universe(self) -> DataFrame:
        return membership.ticker_universe(self.tables.index_companies, self.in_window)

    @cached_property
    def intervals(self) -> DataFrame:
        return membership.membership_intervals(self.tables.index_companies, self.in_window, self.calendar, self.as_of)

    @cached_property
    def timeline(self) -> DataFrame:
        return membership.membership_timeline(self.intervals, self.calendar)

    @cached_property
    def present(self) -> DataFrame:
        return gaps.usable_price_keys(self.prices, self.start, self.end)

    @cached_property
    def member_present(self) -> DataFrame:
        """Usable stored keys of tickers that were ever members in the window."""
        return gaps.usable_price_keys(self.prices, self.start, self.end, members=self.intervals)

    @cached_property
    def missing(self) -> DataFrame:
        return gaps.missing_prices(self.timeline, self.member_present)

    @cached_property
    def islands(self) -> DataFrame:
        return gaps.gap_islands(self.missing)

    def ranges(self, min_days: int = 2) -> DataFrame:
        """Ranges of consecutive missing days, found on bitmaps so that no ticker-day is shuffled."""
        return day_bitmaps.word_ranges(day_bitmaps.missing_words(self.timeline, self.present), min_days)

    def missing_price_ranges(self) -> DataFrame:
        """Flagship report: per member, ranges of at least two missing sessions.

        When the price table holds no rows at all, every member ticker gets one
        range from its first to its last member session instead.
        """
        if self.prices.isEmpty():
            return gaps.cold_start_ranges(self.timeline)
        return gaps.format_ranges(self.ranges(2))
