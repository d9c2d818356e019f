"""Date column expressions and the lookback window.

The change log writes dates in long form (``January 8, 2024``). Parsing is
strict: the text must be a full English month name, a one- or two-digit day
valid for that month, a comma, a space and a four-digit year, and nothing else.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerbook.functions.text import squeeze_ws

# English month names in calendar order; matched case-insensitively.
MONTH_NAMES = [
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
]

LONG_DATE_PATTERN = r"(?i)^(" + "|".join(MONTH_NAMES) + r") ([0-9]{1,2}), ([0-9]{4})$"

# Average days per month over a four-year cycle: (364 * 3 + 365) / 48.
DAYS_PER_MONTH = 30.35416


def parse_long_date(c: Column | str) -> Column:
    """Parse ``Month D, YYYY`` (inner white space runs count as one space).

    Anything else (NULL, empty, footnote marks, ISO text, impossible days such
    as February 30) gives NULL.
    """
    text = squeeze_ws(F.col(c) if isinstance(c, str) else c)
    month = F.lower(F.regexp_extract(text, LONG_DATE_PATTERN, 1))
    day = F.regexp_extract(text, LONG_DATE_PATTERN, 2)
    year = F.regexp_extract(text, LONG_DATE_PATTERN, 3)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)
    iso = F.concat_ws("-", year, F.lpad(month_no.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(LONG_DATE_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def coerce_range_dates(ranges, first: str = "first_date", last: str = "last_date"):
    """Type a table of text date ranges: unreadable text becomes NULL; no rows give no rows."""
    return ranges.withColumn(first, F.try_to_timestamp(F.col(first))).withColumn(
        last, F.try_to_timestamp(F.col(last))
    )


def iso_date(c: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def utc_date(c: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(c) if isinstance(c, str) else c)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def lookback_days(months: int) -> int:
    """Length of a lookback of ``months`` months in days: floor(30.35416 * months)."""
    return int(math.floor(DAYS_PER_MONTH * months))


def window_bounds(as_of: str | dt.date, months: int) -> tuple[dt.date, dt.date]:
    """The lookback window ``[start, as_of)`` as two dates.

    ``start`` is ``as_of`` minus floor(30.35416 * months) days; the last day of
    the window is the day before ``as_of``. 60 months before 2027-01-01 starts on
    2022-01-06.
    """
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return end - dt.timedelta(days=lookback_days(months)), end


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
