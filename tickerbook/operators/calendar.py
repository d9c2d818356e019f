"""The exchange's trading calendar as a small generated dimension.

A session is a Monday-to-Friday date that is not an exchange holiday. The
calendar of a window is bounded by the window's length in days (about 1,250
sessions for five years), so it is safe to broadcast; it is built from one row
with a date sequence, without any global sort.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.dates import to_date, window_bounds


def trading_calendar(
    spark: SparkSession,
    holidays: DataFrame,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Sessions from ``start`` to ``end`` (both inclusive): ``date, session_no``.

    ``session_no`` numbers the sessions from 1 in date order. An empty range,
    or ``start`` after ``end``, gives no rows.
    """
    start_d, end_d = to_date(start), to_date(end)
    closed = (
        holidays.where(F.col("holiday_date").between(F.lit(start_d), F.lit(end_d)))
        .agg(F.collect_set("holiday_date").alias("closed"))
    )
    # Holidays inside the range: at most a dozen a year, so one row holds them.
    days = F.when(F.lit(start_d) <= F.lit(end_d), F.sequence(F.lit(start_d), F.lit(end_d))).otherwise(
        F.array().cast("array<date>")
    )
    sessions = F.filter(
        days,
        lambda d: (F.dayofweek(d).between(2, 6)) & ~F.array_contains(F.col("closed"), d),
    )
    return closed.select(F.posexplode(sessions).alias("pos", "date")).select(
        "date", (F.col("pos") + 1).cast("int").alias("session_no")
    )


def window_calendar(spark: SparkSession, holidays: DataFrame, as_of: str | dt.date, months: int) -> DataFrame:
    """Sessions of the lookback window: from ``as_of`` minus the lookback through the day before ``as_of``."""
    start, end = window_bounds(as_of, months)
    return trading_calendar(spark, holidays, start, end - dt.timedelta(days=1))


def describe_calendar(calendar: DataFrame) -> DataFrame:
    """Summary statistics of the session dates of a calendar numbered from 1.

    count, null_count, mean (midnight UTC plus the fractional day, to the
    microsecond), min, the quartiles at 0-based position round((n-1)*q) with
    halves rounded up, and max.
    """
    n = calendar.select(F.count("date").alias("n")).scalar()
    micros_per_day = 86_400_000_000
    mean_micros = F.round(
        F.sum(F.unix_date("date")).cast("decimal(38,0)") * F.lit(micros_per_day) / F.count("date"), 0
    ).cast("bigint")

    def at(q: float):
        pos = F.round((n - 1) * F.lit(q)) + 1
        return F.max(F.when(F.col("session_no") == pos, F.col("date")))

    return calendar.agg(
        F.count("date").alias("count"),
        F.sum(F.when(F.col("date").isNull(), 1).otherwise(0)).cast("bigint").alias("null_count"),
        F.timestamp_micros(mean_micros).alias("mean"),
        F.min("date").alias("min"),
        at(0.25).alias("q25"),
        at(0.5).alias("q50"),
        at(0.75).alias("q75"),
        F.max("date").alias("max"),
    )

