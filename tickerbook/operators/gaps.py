"""Gap detection: which member sessions have no usable stored price, and as
which date ranges.

A session is missing unless a stored bar for the ticker (stripped, dash
spelling) and date has an open that is neither NULL nor NaN. The price scan is
filtered to the window's dates and to non-NULL opens, which Spark pushes into
the Parquet reader. Per-ticker windows are bounded: a ticker has at most one
missing row per session of the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.dates import iso_date, to_date
from tickerbook.functions.text import ticker_key
from tickerbook.operators.common import global_rank, usable


def usable_price_keys(
    prices: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    members: DataFrame | None = None,
) -> DataFrame:
    """``(ticker, date)`` keys of stored bars with a usable open; a key stored twice comes twice.

    ``start`` and ``end`` (exclusive) bound the dates read from storage. With
    ``members`` (a column ``ticker``) only their keys are kept, so that the bars
    of all other tickers are dropped where they are read. Adaptive execution
    broadcasts the tickers when their measured size allows.
    """
    df = prices.where(F.col("open").isNotNull() & F.col("date").isNotNull())
    if start is not None:
        df = df.where(F.col("date") >= F.lit(to_date(start)))
    if end is not None:
        df = df.where(F.col("date") < F.lit(to_date(end)))
    keys = df.where(usable("open")).select(ticker_key("ticker").alias("ticker"), "date").where(F.col("ticker").isNotNull())
    if members is not None:
        keys = keys.join(members.select("ticker"), "ticker", "left_semi")
    return keys


def missing_prices(timeline: DataFrame, present: DataFrame) -> DataFrame:
    """Member sessions without a usable stored price: ``ticker, date, session_no``."""
    return timeline.join(present, ["ticker", "date"], "left_anti").select("ticker", "date", "session_no")


def gap_islands(missing: DataFrame) -> DataFrame:
    """Number the islands of consecutive missing days per ticker.

    ``date_diff`` is the calendar-day distance to the ticker's previous missing
    day (NULL for the first); a new island starts whenever it exceeds 1.
    """
    w = Window.partitionBy("ticker").orderBy("date")
    diffed = missing.select(
        "ticker", "date", "session_no", F.datediff("date", F.lag("date").over(w)).alias("date_diff")
    )
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return diffed.withColumn(
        "island", (F.sum(F.when(F.col("date_diff") > 1, 1).otherwise(0)).over(running) + 1).cast("int")
    )


def gap_ranges(islands: DataFrame, min_days: int = 2) -> DataFrame:
    """One range per island: first and last missing date and the number of days."""
    return (
        islands.groupBy("ticker", "island")
        .agg(
            F.min("date").alias("first_missing_date"),
            F.max("date").alias("last_missing_date"),
            F.count_distinct("date").alias("missing_count"),
        )
        .where(F.col("missing_count") >= min_days)
        .drop("island")
    )


def session_ranges(missing: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Ranges of consecutive missing sessions (weekends and holidays do not split them)."""
    w = Window.partitionBy("ticker").orderBy("session_no")
    keyed = missing.select("ticker", "date", (F.col("session_no") - F.row_number().over(w)).alias("_run"))
    return (
        keyed.groupBy("ticker", "_run")
        .agg(
            F.min("date").alias("first_missing_date"),
            F.max("date").alias("last_missing_date"),
            F.count(F.lit(1)).alias("missing_count"),
        )
        .where(F.col("missing_count") >= min_sessions)
        .drop("_run")
    )


def format_ranges(ranges: DataFrame, *extra: str) -> DataFrame:
    """Ranges with ISO ``yyyy-MM-dd`` text dates."""
    return ranges.select(
        "ticker",
        iso_date("first_missing_date").alias("first_missing_date"),
        iso_date("last_missing_date").alias("last_missing_date"),
        *extra,
    )


def cold_start_ranges(timeline: DataFrame) -> DataFrame:
    """With no stored prices: one range per member ticker, first to last member session."""
    spans = timeline.groupBy("ticker").agg(
        F.min("date").alias("first_missing_date"), F.max("date").alias("last_missing_date")
    )
    return format_ranges(spans)


def prioritize_gaps(ranges: DataFrame) -> DataFrame:
    """Rank ranges longest first, then ticker, then first missing date."""
    return global_rank(
        ranges,
        [F.col("missing_count").desc(), F.col("ticker").asc(), F.col("first_missing_date").asc()],
        name="priority",
    )


def per_event_ranges(expected: DataFrame, present: DataFrame, min_rows: int = 2) -> DataFrame:
    """Ranges over a timeline whose days can repeat, counting repeated rows.

    Rows of a ticker form one range while each is at most one calendar day
    after the previous one (repeats are zero days apart).
    """
    missing = expected.select("ticker", "date").join(present, ["ticker", "date"], "left_anti")
    w = Window.partitionBy("ticker").orderBy("date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    diffed = missing.select("ticker", "date", F.datediff("date", F.lag("date").over(w)).alias("_gap"))
    keyed = diffed.withColumn("_run", F.sum(F.when(F.col("_gap") > 1, 1).otherwise(0)).over(running))
    ranges = (
        keyed.groupBy("ticker", "_run")
        .agg(
            F.min("date").alias("first_missing_date"),
            F.max("date").alias("last_missing_date"),
            F.count(F.lit(1)).alias("missing_rows"),
        )
        .where(F.col("missing_rows") >= min_rows)
    )
    return format_ranges(ranges, "missing_rows")


def coverage_by_month(timeline: DataFrame, missing: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar month of the window: expected member sessions, missing, covered share."""
    month = F.date_format("date", "yyyy-MM")
    months = calendar.select(month.alias("month")).distinct()
    expected = timeline.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("expected"))
    lacking = missing.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("missing"))
    joined = months.join(expected, "month", "left").join(lacking, "month", "left")
    exp = F.coalesce("expected", F.lit(0)).cast("bigint")
    miss = F.coalesce("missing", F.lit(0)).cast("bigint")
    return joined.select(
        "month",
        exp.alias("expected"),
        miss.alias("missing"),
        F.when(exp > 0, (exp - miss) / exp).alias("coverage"),
    )


def coverage_by_ticker(timeline: DataFrame, missing: DataFrame) -> DataFrame:
    """Per member ticker: member sessions, present, missing and the covered share."""
    members = timeline.groupBy("ticker").agg(F.count(F.lit(1)).alias("member_sessions"))
    lacking = missing.groupBy("ticker").agg(F.count(F.lit(1)).alias("missing"))
    joined = members.join(lacking, "ticker", "left")
    miss = F.coalesce("missing", F.lit(0)).cast("bigint")
    return joined.select(
        "ticker",
        "member_sessions",
        (F.col("member_sessions") - miss).alias("present"),
        miss.alias("missing"),
        ((F.col("member_sessions") - miss) / F.col("member_sessions")).alias("coverage"),
    )


def gap_length_quantiles(missing: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of run lengths (in sessions) of missing sessions.

    Runs use session adjacency and include one-session runs. The 0.5, 0.9 and
    0.99 quantiles come from a mergeable sketch (relative rank error at most
    1/accuracy); 1.0 is the exact maximum and ``runs`` the exact count.
    """
    runs = session_ranges(missing, min_sessions=1)
    stats = runs.agg(
        F.percentile_approx("missing_count", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("missing_count").alias("longest"),
        F.count(F.lit(1)).alias("runs"),
    )
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.lit(0.5).alias("p"), F.col("q")[0].alias("length")),
                F.struct(F.lit(0.9).alias("p"), F.col("q")[1].alias("length")),
                F.struct(F.lit(0.99).alias("p"), F.col("q")[2].alias("length")),
                F.struct(F.lit(1.0).alias("p"), F.col("longest").alias("length")),
            )
        ).alias("row"),
        "runs",
    ).select(F.col("row.p").alias("p"), F.col("row.length").cast("bigint").alias("length"), "runs")
