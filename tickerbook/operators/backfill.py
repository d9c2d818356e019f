"""Backfill planning and loading: from missing ranges to stored bars.

A pass finds the missing ranges, groups tickers sharing a range into vendor
requests of at most 50 tickers, serves the requests from the landed vendor
answers, stamps the new bars and stores them under the table's key rules.
Everything stays a DataFrame; ranges are expanded to their days and joined on
``(ticker, date)``, so the work is linear in the requested days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.text import ticker_key
from tickerbook.operators.common import expand_dates, global_rank, not_broadcast, usable
from tickerbook.session import written
from tickerbook.sources.store import PriceStore, years_of

# The vendor accepts at most this many tickers per request.
MAX_TICKERS_PER_REQUEST = 50
# The store's ticker column holds at most this many characters.
MAX_TICKER_LENGTH = 10
# Sign bit set on every surrogate id, so stamped ids never equal the table's positive ids.
STAMP_ID_SIGN = -(1 << 63)


def fetch_batches(ranges: DataFrame) -> DataFrame:
    """One row per distinct range with the sorted tickers that share it.

    The ticker list of a range is bounded by the index universe.
    """
    return ranges.groupBy("first_missing_date", "last_missing_date").agg(
        F.sort_array(F.collect_set("ticker")).alias("tickers")
    )


def fetch_sub_batches(ranges: DataFrame, size: int = MAX_TICKERS_PER_REQUEST) -> DataFrame:
    """Cut each range's sorted tickers into consecutive requests of at most ``size``.

    Computed from the ranges directly: each ticker's position within its range
    picks its slice, so no whole ticker list is gathered before slicing.
    """
    tickers = ranges.select("first_missing_date", "last_missing_date", "ticker").distinct()
    w = Window.partitionBy("first_missing_date", "last_missing_date").orderBy("ticker")
    sliced = tickers.withColumn("request_no", (F.floor((F.row_number().over(w) - 1) / size)).cast("int"))
    return sliced.groupBy("first_missing_date", "last_missing_date", "request_no").agg(
        F.sort_array(F.collect_list("ticker")).alias("tickers")
    )


def timed_requests(sub_batches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Vendor requests with their exclusive end date and length.

    ``sessions`` counts the window sessions from ``start_date`` to the last missing day.
    """
    first = F.to_date("first_missing_date")
    last = F.to_date("last_missing_date")
    # The calendar has one row per session of the window, so it is safe to broadcast.
    sessions = F.broadcast(calendar.select("date", "session_no"))
    return (
        sub_batches.select(
            first.alias("start_date"),
            F.date_add(last, 1).alias("end_date"),
            last.alias("_last"),
            "request_no",
            "tickers",
            F.size("tickers").cast("int").alias("n_tickers"),
        )
        .join(sessions.select(F.col("date").alias("start_date"), F.col("session_no").alias("_s0")), "start_date", "left")
        .join(sessions.select(F.col("date").alias("_last"), F.col("session_no").alias("_s1")), "_last", "left")
        .withColumn("sessions", (F.col("_s1") - F.col("_s0") + 1).cast("bigint"))
    )


def backfill_plan(sub_batches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Ordered vendor requests: longest ranges first, exclusive vendor end dates.

    ``rank`` numbers all requests (sessions descending, then start, last day and
    request number ascending).
    """
    ranked = global_rank(
        timed_requests(sub_batches, calendar),
        [F.col("sessions").desc(), F.col("start_date").asc(), F.col("_last").asc(), F.col("request_no").asc()],
    )
    return ranked.select("rank", "start_date", "end_date", "sessions", "request_no", "tickers", "n_tickers")


def plan_days(plan: DataFrame) -> DataFrame:
    """Every ``(rank, ticker, date)`` a plan asks for, ``date`` in ``[start_date, end_date)``."""
    return plan.select(
        "rank", F.explode("tickers").alias("ticker"), "start_date", "end_date"
    ).select(
        "rank",
        ticker_key("ticker").alias("ticker"),
        "start_date",
        "end_date",
        F.explode(expand_dates(F.col("start_date"), F.col("end_date"))).alias("date"),
    )


def fetch_prices(plan: DataFrame, latest: DataFrame) -> DataFrame:
    """Serve a plan from the landed answers: the current bar of each requested key."""
    bars = latest.select("ticker", "date", "open", "high", "low", "close", "volume", "fetched_at")
    return not_broadcast(plan_days(plan)).join(bars, ["ticker", "date"]).select(
        "rank", "ticker", "date", "open", "high", "low", "close", "volume", "fetched_at"
    )


def log_unavailable(plan: DataFrame, served: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Requested ticker ranges that got no usable bar: ``run_date, ticker, start_date, last_date``."""
    asked = plan.select("rank", F.explode("tickers").alias("ticker"), "start_date", "end_date").select(
        "rank", ticker_key("ticker").alias("ticker"), "start_date", "end_date"
    )
    got = served.select("rank", "ticker").distinct()
    lacking = asked.join(got, ["rank", "ticker"], "left_anti")
    return lacking.select(
        F.lit(_date(run_date)).alias("run_date"),
        "ticker",
        "start_date",
        F.date_sub("end_date", 1).alias("last_date"),
    ).distinct()


def write_unavailable_log(log: DataFrame, path: str) -> None:
    """Write the log as one JSON-lines file per run day, each line a ticker and its dates.

    What the same day logged before is kept, each ticker range once.
    """
    log = written(log.select("run_date", "ticker", "start_date", "last_date"), "unavailable")
    merged = log
    try:
        earlier = log.sparkSession.read.schema(log.schema).json(path).select(*log.columns)
        merged = written(log.union(earlier.join(log, "run_date", "left_semi").select(*log.columns)).distinct(), "unavailable")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    days = merged.repartition("run_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    days.partitionBy("run_date").json(path)


def stamp_rows(bars: DataFrame, load_ts: str | dt.datetime) -> DataFrame:
    """Add a surrogate ``id`` and the load's ``created_at`` to new bars.

    The id is a 64-bit hash of the key ``(ticker, date)`` with the sign bit set:
    a retry gives the same id, and it never equals the table's positive ids.
    """
    return bars.withColumn("id", stamp_id(F.col("ticker"), F.col("date"))).withColumn("created_at", _ts(load_ts))


def stamp_id(ticker: Column, date: Column) -> Column:
    return F.xxhash64(ticker, date).bitwiseOR(F.lit(STAMP_ID_SIGN))


def bars_to_store(latest: DataFrame) -> DataFrame:
    """Vendor bars in the store's shape: volume rounded to a whole number."""
    return latest.select(
        "ticker",
        "date",
        "open",
        "high",
        "low",
        "close",
        F.round(F.col("volume")).cast("bigint").alias("volume"),
    )


def split_invalid(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split candidates into (valid, invalid); invalid tickers exceed the column length."""
    too_long = F.length("ticker") > MAX_TICKER_LENGTH
    return candidates.where(~too_long), candidates.where(too_long)


def stored_keys(stored: DataFrame, with_open_only: bool = False) -> DataFrame:
    """Keys of stored rows (dash spelling), optionally only rows with a usable open."""
    df = stored.where(usable("open")) if with_open_only else stored
    return df.select(ticker_key("ticker").alias("ticker"), "date").where(
        F.col("ticker").isNotNull() & F.col("date").isNotNull()
    ).distinct()


def append_unique(candidates: DataFrame, store: PriceStore, load_ts: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Append candidate bars whose key is not stored yet; return (appended, invalid).

    A key counts as stored even when its stored row has no open. The new rows
    are staged before the append and returned from the stage, so the result
    does not change once the table does, and a second run appends nothing.
    """
    valid, invalid = split_invalid(bars_to_store(candidates))
    new = valid.join(stored_keys(store.read()), ["ticker", "date"], "left_anti")
    staged = written(stamp_rows(new, load_ts), "append")
    store.append(staged)
    return staged.select("ticker", "date", "open", "high", "low", "close", "volume"), invalid


def served_bars(ranges: DataFrame, latest: DataFrame) -> DataFrame:
    """Bars that fill the ranges: ``ticker, date, open..volume``.

    A range is served by the current vendor bar of its ticker for each of its
    days, both ends inclusive.
    """
    days = ranges.select(
        "ticker",
        F.explode(
            F.sequence(F.to_date("first_missing_date"), F.to_date("last_missing_date"))
        ).alias("date"),
    )
    return bars_to_store(not_broadcast(days).join(latest, ["ticker", "date"]))


def merge_into_store(store: PriceStore, new_bars: DataFrame) -> None:
    """Store new bars: replace stored rows of their keys that lack an open, never duplicate a key.

    Only the years holding new bars are read and rewritten. A stop before the
    end leaves the table as it was.
    """
    keyed = store.read(years_of(new_bars)).withColumn("_key", ticker_key("ticker"))
    replaced = keyed.join(
        new_bars.select(F.col("ticker").alias("_key"), "date").withColumn("_new", F.lit(True)),
        ["_key", "date"],
        "left",
    )
    kept = replaced.where(F.col("_new").isNull() | usable("open")).drop("_new")
    fresh = new_bars.join(kept.select(F.col("_key").alias("ticker"), "date"), ["ticker", "date"], "left_anti")
    store.replace_years(kept.drop("_key").unionByName(fresh))


def upsert_prices(stored: DataFrame, latest: DataFrame, load_ts: str | dt.datetime | None = None) -> DataFrame:
    """Merge stored bars with the current vendor bars, one row per ``(ticker, date)``.

    The stored row wins when its open is set; otherwise the vendor winner, when
    there is one; otherwise the stored row. ``source`` says which side won.
    """
    s = stored.select(
        "ticker", "date", *[F.col(c).alias(f"s_{c}") for c in ("open", "high", "low", "close", "volume", "id", "created_at")]
    )
    v = bars_to_store(latest).select("ticker", "date", *[F.col(c).alias(f"v_{c}") for c in ("open", "high", "low", "close", "volume")]).withColumn("_v", F.lit(True))
    both = s.join(v, ["ticker", "date"], "full_outer")
    take_vendor = F.col("s_open").isNull() & F.col("_v").isNotNull()
    cols = [F.when(take_vendor, F.col(f"v_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in ("open", "high", "low", "close", "volume")]
    return both.select(
        "ticker",
        "date",
        *cols,
        F.when(take_vendor, "vendor").otherwise("stored").alias("source"),
        F.when(take_vendor, stamp_id(F.col("ticker"), F.col("date"))).otherwise(F.col("s_id")).alias("id"),
        F.when(take_vendor, _ts(load_ts)).otherwise(F.col("s_created_at")).alias("created_at"),
    )


def _ts(value: str | dt.datetime | None) -> Column:
    """A load timestamp as an exact instant; text without an offset is read as UTC.

    Built from epoch microseconds, so the session time zone cannot shift it.
    """
    if value is None:
        return F.current_timestamp()
    moment = dt.datetime.fromisoformat(value) if isinstance(value, str) else value
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
