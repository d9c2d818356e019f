"""Backfill jobs: plan vendor requests, serve them from landed answers, store bars.

The jobs that write work on a price store. Pass ``store_path`` to work on the
live table; without it the folder's ``price_history`` is read where it lies, and
only the years that a job changes are written, under the session's shared
checkpoint folder. The landed tables are never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.dates import iso_date
from tickerbook.operators import backfill as bf
from tickerbook.operators import gaps
from tickerbook.operators import migration
from tickerbook.operators import request_packing as packing
from tickerbook.operators import vendor
from tickerbook.operators.cleaning import clean_prices
from tickerbook.operators.common import not_broadcast
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow
from tickerbook.plans.vendor import deliveries
from tickerbook.session import fresh_work_dir, written
from tickerbook.sources.store import PRICE_COLUMNS, PriceStore, write_table
from tickerbook.sources.tables import Tables

DEFAULT_RUN_DATE = "2027-01-04"
DEFAULT_LOAD_TS = "2027-01-04 00:00:00"


def _ranges(w: IndexWindow) -> DataFrame:
    """Missing ranges as yyyy-MM-dd text, with the cold-start rule of the flagship report."""
    return w.missing_price_ranges()


def fetch_batches(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Tickers sharing an identical missing range, grouped per range."""
    return bf.fetch_batches(_ranges(IndexWindow(spark, tables_dir, as_of, months)))


def fetch_sub_batches(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Each range's tickers cut into vendor requests of at most 50."""
    return bf.fetch_sub_batches(_ranges(IndexWindow(spark, tables_dir, as_of, months)))


def _plan(w: IndexWindow) -> DataFrame:
    return bf.backfill_plan(bf.fetch_sub_batches(_ranges(w)), w.calendar)


def backfill_plan(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The ordered vendor requests of one pass, longest gaps first."""
    return _plan(IndexWindow(spark, tables_dir, as_of, months))


def pack_requests(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Few vendor requests for all missing ranges, asking for few days that are not missing."""
    w = IndexWindow(spark, tables_dir, as_of, months)
    return packing.pack_requests(_ranges(w), w.missing, w.calendar)


def fetch_prices(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """The plan served from the landed vendor answers."""
    w = IndexWindow(spark, tables_dir, as_of, months)
    return bf.fetch_prices(_plan(w), vendor.latest_vendor_bars(deliveries(w.tables), keep_nan=True))


def log_unavailable(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    log_path: str | None = None,
) -> DataFrame:
    """Requested ticker ranges the vendor had no usable data for; written as one JSON file per day."""
    w = IndexWindow(spark, tables_dir, as_of, months)
    plan = _plan(w)
    served = bf.fetch_prices(plan, vendor.latest_vendor_bars(deliveries(w.tables), keep_nan=True))
    log = bf.log_unavailable(plan, served, run_date)
    path = log_path or f"{fresh_work_dir(spark, 'unavailable')}/log"
    bf.write_unavailable_log(log, path)
    return spark.read.schema("ticker string, start_date date, last_date date, run_date date").json(path).where(
        F.col("run_date") == F.lit(dt.date.fromisoformat(run_date))
    ).select("run_date", "ticker", "start_date", "last_date")


def _open_store(spark: SparkSession, tables: Tables, store_path: str | None, name: str) -> PriceStore:
    """The price store at ``store_path``, created from the folder's ``price_history`` when absent.

    Without a path, changed years go to the shared checkpoint folder and all others are read from ``price_history``.
    """
    if not store_path:
        return PriceStore(spark, f"{fresh_work_dir(spark, name)}/prices", tables.price_history)
    store = PriceStore(spark, store_path)
    return store if store.exists() else store.replace_years(tables.price_history)


def ranges_for_pass(missing: DataFrame, empty_store: bool) -> DataFrame:
    """The ranges that one pass asks for, given the member sessions without a price.

    With no stored price at all, each member's range runs from its first to
    its last member session, as in the flagship report.
    """
    if not empty_store:
        return gaps.gap_ranges(gaps.gap_islands(missing), 2)
    return missing.groupBy("ticker").agg(
        F.min("date").alias("first_missing_date"),
        F.max("date").alias("last_missing_date"),
        F.count(F.lit(1)).alias("missing_count"),
    )


def run_backfill_pass(
    w: IndexWindow,
    store: PriceStore,
    latest: DataFrame,
    run_date: str = DEFAULT_RUN_DATE,
    load_ts: str = DEFAULT_LOAD_TS,
    log_path: str | None = None,
) -> tuple[DataFrame, int]:
    """One idempotent pass over ``store``; returns (report, rows written).

    The missing sessions, the ranges, the new bars and the report are written
    to the shared work folder first, which computes each of them once. A pass
    that stops before its bars are stored leaves the table as it was; running it
    again completes it, and a further pass writes nothing.
    """
    w = w.with_prices(store.read(range(w.start.year, w.end.year + 1)))
    missing = written(w.missing, "missing")
    ranges = written(ranges_for_pass(missing, store.read().isEmpty()), "ranges")
    bars = written(bf.stamp_rows(bf.served_bars(ranges, latest), load_ts), "bars")
    days = ranges.select(
        "ticker",
        "first_missing_date",
        "last_missing_date",
        F.explode(F.sequence("first_missing_date", "last_missing_date")).alias("date"),
    )
    stored = bars.select("ticker", "date", F.lit(1).alias("_w"))
    lacking = missing.select("ticker", "date", F.lit(1).alias("_m"))
    counts = (
        days.join(not_broadcast(stored), ["ticker", "date"], "left")
        .join(not_broadcast(lacking), ["ticker", "date"], "left")
        .groupBy("ticker", "first_missing_date", "last_missing_date")
        .agg(F.count("_w").alias("rows_written"), F.count_if(F.expr("_m = 1 AND _w IS NULL")).alias("still_missing"))
    )
    report = written(
        counts.select(
            "ticker",
            iso_date("first_missing_date").alias("first_missing_date"),
            iso_date("last_missing_date").alias("last_missing_date"),
            "rows_written",
            "still_missing",
        ),
        "report",
    )
    if log_path:
        # The plan asks for exactly the ranges' days, so the staged bars are what it would be served.
        plan = bf.backfill_plan(bf.fetch_sub_batches(gaps.format_ranges(ranges)), w.calendar)
        served_keys = not_broadcast(bf.plan_days(plan)).join(bars.select("ticker", "date"), ["ticker", "date"])
        log = bf.log_unavailable(plan, served_keys, run_date)
        bf.write_unavailable_log(log, log_path)
    n = bars.count()
    if n:
        bf.merge_into_store(store, bars.select(*PRICE_COLUMNS))
    return report, n


def backfill_pass(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    run_date: str = DEFAULT_RUN_DATE,
    load_ts: str = DEFAULT_LOAD_TS,
    store_path: str | None = None,
) -> DataFrame:
    """One backfill pass: per missing range, bars written and sessions still missing."""
    w = IndexWindow(spark, tables_dir, as_of, months)
    store = _open_store(spark, w.tables, store_path, "backfill")
    latest = vendor.latest_vendor_bars(deliveries(w.tables))
    report, _ = run_backfill_pass(w, store, latest, run_date, load_ts, f"{store.path}_unavailable")
    return report


def backfill_until_complete(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    run_date: str = DEFAULT_RUN_DATE,
    load_ts: str = DEFAULT_LOAD_TS,
    store_path: str | None = None,
) -> DataFrame:
    """Repeat passes until one stores nothing; report the ranges still missing.

    Each pass reads the table as the previous pass left it. A range that can
    never be served does not make the loop run on, because the pass that finds
    nothing new to store ends it.
    """
    w = IndexWindow(spark, tables_dir, as_of, months)
    store = _open_store(spark, w.tables, store_path, "backfill")
    latest = written(vendor.latest_vendor_bars(deliveries(w.tables)), "latest")
    passes = 0
    while True:
        passes += 1
        _, n = run_backfill_pass(w, store, latest, run_date, load_ts, f"{store.path}_unavailable")
        if n == 0:
            break
    final = w.with_prices(store.read()).missing_price_ranges()
    return written(final, "remaining").withColumn("passes", F.lit(passes).cast("int"))


def backfill_budget(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """What a full backfill would ask of the vendor: passes, requests and ticker-days.

    Plays the passes through on the missing sessions alone, so no price is
    copied or stored.
    """
    w = IndexWindow(spark, tables_dir, as_of, months)
    latest = written(vendor.latest_vendor_bars(deliveries(w.tables)), "latest")
    missing, empty_store = written(w.missing, "missing"), w.prices.isEmpty()
    passes = requests = ticker_days = 0
    while True:
        ranges = written(ranges_for_pass(missing, empty_store), "ranges")
        asked = bf.timed_requests(bf.fetch_sub_batches(gaps.format_ranges(ranges)), w.calendar)
        n, days = asked.agg(F.count(F.lit(1)), F.sum(F.col("n_tickers") * F.col("sessions"))).first()
        passes, requests, ticker_days = passes + 1, requests + n, ticker_days + (days or 0)
        served = written(bf.served_bars(ranges, latest).select("ticker", "date"), "served")
        if served.isEmpty():
            break
        missing, empty_store = written(missing.join(not_broadcast(served), ["ticker", "date"], "left_anti"), "missing"), False
    return spark.range(1).select(
        F.lit(dt.date.fromisoformat(run_date)).alias("run_date"),
        F.lit(passes).cast("int").alias("passes"),
        F.lit(requests).cast("long").alias("requests"),
        F.lit(ticker_days).cast("long").alias("ticker_days"),
    )


def stamp_rows(
    spark: SparkSession,
    tables_dir: str,
    load_ts: str = DEFAULT_LOAD_TS,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
) -> DataFrame:
    """The bars a backfill pass would store, with surrogate ids and the load timestamp."""
    w = IndexWindow(spark, tables_dir, as_of, months)
    ranges = ranges_for_pass(w.missing, w.prices.isEmpty())
    served = bf.served_bars(ranges, vendor.latest_vendor_bars(deliveries(w.tables)))
    return bf.stamp_rows(served, load_ts).select("ticker", "date", "id", "created_at")


def append_unique(
    spark: SparkSession,
    tables_dir: str,
    load_ts: str = DEFAULT_LOAD_TS,
    store_path: str | None = None,
) -> DataFrame:
    """Append the current vendor bars whose keys are not stored yet; return what was appended.

    Bars with a ticker too long for the table are written beside it, to ``<table>_invalid``.
    """
    t = Tables(spark, tables_dir)
    store = _open_store(spark, t, store_path, "append")
    appended, invalid = bf.append_unique(vendor.latest_vendor_bars(deliveries(t)), store, load_ts)
    write_table(invalid, f"{store.path}_invalid")
    return appended


def upsert_prices(
    spark: SparkSession,
    tables_dir: str,
    load_ts: str = DEFAULT_LOAD_TS,
    store_path: str | None = None,
) -> DataFrame:
    """Merge every landed delivery into the stored prices and write the result in place.

    Only years in which a stored row changes are written anew. Stored rows
    without a date belong to no bar and stay as they are.
    """
    t = Tables(spark, tables_dir)
    store = _open_store(spark, t, store_path, "upsert")
    current = store.read()
    stored = clean_prices(current, "dash", keep_ids=True)
    merged = written(bf.upsert_prices(stored, vendor.latest_vendor_bars(deliveries(t)), load_ts), "merged")
    changed = _year_digests(merged).exceptAll(_year_digests(current))
    years = [r["year"] for r in changed.collect()]
    if years:
        store.replace_years(merged.where(F.year("date").isin(years)))
    return merged.select("ticker", "date", "open", "high", "low", "close", "volume", "source")


def migrate_legacy_prices(
    spark: SparkSession,
    tables_dir: str,
    load_ts: str = DEFAULT_LOAD_TS,
    store_path: str | None = None,
) -> DataFrame:
    """Load the predecessor's bars that the store lacks; one row per legacy row with its outcome.

    Rows that break a rule of the price table are written beside it, to
    ``<table>_quarantine``. The store changes last and at once, so a run that
    stopped is completed by the next one.
    """
    t = Tables(spark, tables_dir)
    store = _open_store(spark, t, store_path, "migration")
    judged = written(migration.migration_outcomes(t.legacy_prices, bf.stored_keys(store.read(), with_open_only=True)), "migration")
    write_table(judged.where(F.col("outcome").isin(*migration.BROKEN)), f"{store.path}_quarantine")
    loaded = bf.stamp_rows(judged.where("outcome = 'loaded'").dropDuplicates(["ticker", "date"]), load_ts)
    if not loaded.isEmpty():
        bf.merge_into_store(store, loaded.select(*PRICE_COLUMNS))
    return judged.select("id", "ticker", "date", "outcome")


def _year_digests(bars: DataFrame) -> DataFrame:
    """Per calendar year, the number of bars and the sum of their hashes: equal for equal rows in any order."""
    row = F.xxhash64(*PRICE_COLUMNS).cast("decimal(38,0)")
    return bars.groupBy(F.year("date").alias("year")).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("hashes"))
