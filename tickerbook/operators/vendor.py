"""Landed vendor answers: reshaping, the current bar per key, and traffic audits.

The vendor answers backfill requests in two forms: long rows (``vendor_bars``)
and wide multi-ticker panels (``vendor_panels``, one array element per
requested ticker). Both are brought to one long form first. Answers can land
twice, restate prices and arrive out of order; the current bar per
``(ticker, date)`` is the usable delivery with the latest ``fetched_at``, then
the larger ``request_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.text import ticker_key
from tickerbook.operators.common import expand_dates, keep_latest, nan_to_null, not_broadcast, usable

LONG_COLUMNS = ["request_id", "ticker", "date", "open", "high", "low", "close", "volume", "fetched_at"]
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def stack_prices(panels: DataFrame) -> DataFrame:
    """One long row per panel element, values unchanged (all-NaN elements kept)."""
    return panels.select("request_id", "fetched_at", "date", F.explode("bars").alias("b")).select(
        "request_id",
        F.col("b.ticker").alias("ticker"),
        "date",
        *[F.col(f"b.{c}").alias(c) for c in VALUE_COLUMNS],
        "fetched_at",
    )


def union_batches(bars: DataFrame, panels: DataFrame | None = None) -> DataFrame:
    """All long answers followed by all stacked panels, matched by column name, repeats kept."""
    out = bars.select(*LONG_COLUMNS)
    if panels is not None:
        out = out.unionByName(stack_prices(panels).select(*LONG_COLUMNS), allowMissingColumns=True)
    return out


def usable_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deliveries with a usable open, tickers in dash style."""
    return deliveries.where(usable("open")).withColumn("ticker", ticker_key("ticker")).where(
        F.col("ticker").isNotNull()
    )


def latest_vendor_bars(deliveries: DataFrame, keep_nan: bool = False) -> DataFrame:
    """One current bar per ``(ticker, date)``: latest ``fetched_at``, then larger ``request_id``.

    Only deliveries whose open is neither NULL nor NaN compete. NaN in the
    winner's other values becomes NULL unless ``keep_nan``. The choice is an
    aggregate, so a ticker requested over and over collapses map-side.
    """
    winners = keep_latest(
        usable_deliveries(deliveries).select("ticker", "date", "fetched_at", "request_id", *VALUE_COLUMNS),
        ["ticker", "date"],
        ["fetched_at", "request_id"],
    )
    values = [F.col(c) if keep_nan else nan_to_null(c).alias(c) for c in VALUE_COLUMNS]
    return winners.select("ticker", "date", *values, "request_id", "fetched_at")


def vendor_restatements(deliveries: DataFrame) -> DataFrame:
    """Keys delivered with two or more different value tuples."""
    df = usable_deliveries(deliveries)
    stats = df.groupBy("ticker", "date").agg(
        F.count_distinct("request_id").alias("deliveries"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        (F.max("close") - F.min("close")).alias("close_spread"),
    )
    return stats.where(F.col("versions") >= 2)


def redelivery_counts(deliveries: DataFrame) -> DataFrame:
    """Per ticker: rows, distinct dates, usable dates, requests and rows per date.

    Pre-aggregated per ``(ticker, date)`` and per ``(ticker, request_id)``
    first, so a ticker fetched over and over never reaches one task whole.
    """
    df = deliveries.select(ticker_key("ticker").alias("ticker"), "date", "request_id", usable("open").alias("ok"))
    per_date = df.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("ok").cast("int")).alias("ok")
    )
    per_ticker = per_date.groupBy("ticker").agg(
        F.sum("n").alias("rows"),
        F.count("date").alias("dates"),
        F.sum("ok").cast("bigint").alias("usable_dates"),
    )
    requests = df.select("ticker", "request_id").distinct().groupBy("ticker").agg(
        F.count("request_id").alias("requests")
    )
    joined = per_ticker.join(requests, per_ticker["ticker"].eqNullSafe(requests["ticker"]), "left")
    return joined.select(
        per_ticker["ticker"],
        F.col("rows").cast("bigint").alias("rows"),
        F.col("dates").cast("bigint").alias("dates"),
        "usable_dates",
        F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        (F.col("rows") / F.col("dates")).alias("repeat_ratio"),
    )


def request_outcomes(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per request: tickers asked, rows answered, usable keys, tickers served."""
    answers = deliveries.select("request_id", "ticker", "date", usable("open").alias("ok"))
    rows = answers.groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
    good = answers.where("ok").select("request_id", "ticker", "date").distinct()
    usable_rows = good.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("usable_rows"), F.count_distinct("ticker").alias("served")
    )
    out = requests.select("request_id", F.size(F.array_distinct("tickers")).cast("int").alias("asked"))
    out = out.join(rows, "request_id", "left").join(usable_rows, "request_id", "left")
    return out.select(
        "request_id",
        "asked",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("usable_rows", F.lit(0)).cast("bigint").alias("usable_rows"),
        F.coalesce("served", F.lit(0)).cast("bigint").alias("served"),
        (F.coalesce("rows", F.lit(0)) > 0).alias("answered"),
    )


def unfillable_ranges(requests: DataFrame, missing: DataFrame) -> DataFrame:
    """Ticker ranges requested at least twice that still have missing sessions.

    Each distinct range is expanded to its days and equi-joined with the
    missing sessions, so the work is linear in the ranges' length.
    """
    asked = (
        requests.select("request_id", F.explode("tickers").alias("raw"), "start_date", "end_date", "requested_at")
        .select("request_id", ticker_key("raw").alias("ticker"), "start_date", "end_date", "requested_at")
        .distinct()
    )
    repeated = (
        asked.groupBy("ticker", "start_date", "end_date")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("requested_at").alias("first_requested_at"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .where(F.col("times") >= 2)
    )
    days = repeated.select(
        "ticker", "start_date", "end_date", F.explode(expand_dates(F.col("start_date"), F.col("end_date"))).alias("date")
    )
    hits = not_broadcast(days).join(missing.select("ticker", "date"), ["ticker", "date"]).groupBy(
        "ticker", "start_date", "end_date"
    ).agg(F.count(F.lit(1)).alias("still_missing"))
    return repeated.join(hits, ["ticker", "start_date", "end_date"]).select(
        "ticker", "start_date", "end_date", "times", "first_requested_at", "last_requested_at", "still_missing"
    )
