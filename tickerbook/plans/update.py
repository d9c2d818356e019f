"""The everyday run on one store: refresh the member lists, then fill the prices that members lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators.cleaning import clean_companies
from tickerbook.operators.vendor import latest_vendor_bars
from tickerbook.plans.backfill import DEFAULT_LOAD_TS, DEFAULT_RUN_DATE, run_backfill_pass
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow
from tickerbook.plans.vendor import deliveries
from tickerbook.session import fresh_work_dir, written
from tickerbook.sources.index_store import IndexStore
from tickerbook.sources.pages import index_tables, newest_complete
from tickerbook.sources.tables import Tables


def refresh_index(store: IndexStore, pages: DataFrame) -> bool:
    """Replace both index tables when a url's newest complete page is later than its marker; say whether they were.

    The tables then hold the members and changes of all urls' newest pages. A
    page that lacks one of the two tables is passed over.
    """
    newest = written(newest_complete(pages), "newest-pages")
    markers = store.refresh_state.select("url", F.col("last_modified").alias("_marker"))
    known = newest.join(markers, "url", "full_outer")
    if known.where("last_modified > _marker OR _marker IS NULL").isEmpty():
        return False
    companies, changes = index_tables(pages.join(newest, "page_id", "left_semi"))
    store.replace_index(companies, changes, known.select("url", F.greatest("last_modified", "_marker").alias("last_modified")))
    return True


def refresh_index_tables(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load the newest member-list pages into the store's index tables; return the markers then in force.

    ``store_dir`` is the store that the other jobs read, a fresh one by default.
    """
    landed = Tables(spark, tables_dir)
    store = IndexStore(spark, store_dir or fresh_work_dir(spark, "store"), landed)
    refresh_index(store, landed.page_snapshots)
    return store.refresh_state


def update_store(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    run_date: str = DEFAULT_RUN_DATE,
    load_ts: str = DEFAULT_LOAD_TS,
    store_dir: str | None = None,
) -> DataFrame:
    """Refresh the store's index tables, then find, fetch and store missing prices until a pass stores nothing.

    One row per member of the window: whether it is new on the list, how many of
    its sessions lacked a price, got one, and still lack one. A run that stopped
    is completed by the next one, and a run with nothing new stores nothing.
    """
    landed = Tables(spark, tables_dir)
    store = IndexStore(spark, store_dir or fresh_work_dir(spark, "store"), landed)
    tickers = lambda: clean_companies(store.index_companies, "dash").select("ticker").distinct()
    before = tickers()
    refresh_index(store, landed.page_snapshots)
    new = tickers().join(before, "ticker", "left_anti").withColumn("newly_listed", F.lit(True))

    window = IndexWindow(spark, store, as_of, months)
    latest = written(latest_vendor_bars(deliveries(landed)), "latest")
    lacked = written(window.missing.select("ticker", "date"), "lacked")
    while run_backfill_pass(window, store.prices, latest, run_date, load_ts, f"{store.prices.path}_unavailable")[1]:
        pass
    lacking = window.with_prices(store.price_history).missing.select("ticker", "date", F.lit(1).alias("_lacking"))
    sessions = lacked.join(lacking, ["ticker", "date"], "left").groupBy("ticker").agg(
        F.count("*").alias("missing_before"), F.count("_lacking").alias("still_missing")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long")
    report = window.timeline.select("ticker").distinct().join(sessions, "ticker", "left").join(new, "ticker", "left").select(
        "ticker",
        F.coalesce("newly_listed", F.lit(False)).alias("newly_listed"),
        count("missing_before").alias("missing_before"),
        (count("missing_before") - count("still_missing")).alias("bars_added"),
        count("still_missing").alias("still_missing"),
    )
    return written(report, "update")
