"""Column expressions shared by the jobs."""

from tickerbook.functions.dates import (
    iso_date,
    lookback_days,
    parse_long_date,
    to_date,
    window_bounds,
)
from tickerbook.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_null,
    compact_ticker,
    dash_ticker,
    first_year,
    snake_case,
    squeeze_ws,
    strip_ws,
    styled_ticker,
    ticker_key,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "blank_to_null",
    "compact_ticker",
    "dash_ticker",
    "first_year",
    "iso_date",
    "lookback_days",
    "parse_long_date",
    "snake_case",
    "squeeze_ws",
    "strip_ws",
    "styled_ticker",
    "ticker_key",
    "to_date",
    "window_bounds",
]
