"""The first run on an empty store: index tables from the landed pages, then every member's prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators import backfill as bf
from tickerbook.operators.common import not_broadcast
from tickerbook.operators.vendor import latest_vendor_bars
from tickerbook.plans.backfill import DEFAULT_LOAD_TS, DEFAULT_RUN_DATE, ranges_for_pass
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow
from tickerbook.plans.vendor import deliveries
from tickerbook.session import fresh_work_dir, written
from tickerbook.sources.index_store import IndexStore
from tickerbook.sources.pages import changed_snapshots, index_tables
from tickerbook.sources.tables import Tables


def load_index_tables(store: IndexStore, pages: DataFrame) -> None:
    """Fill the index tables from each url's newest page, unless they are filled already."""
    if not store.has_index():
        chosen = written(changed_snapshots(pages, store.refresh_state), "newest-pages")
        store.replace_index(*index_tables(pages.join(chosen, "page_id", "left_semi")), chosen)


def initial_load(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    run_date: str = DEFAULT_RUN_DATE,
    load_ts: str = DEFAULT_LOAD_TS,
    store_dir: str | None = None,
) -> DataFrame:
    """Fill an empty store; per member, the bars it got and the member sessions it still lacks.

    One pass is enough: it asks for each member's whole time in the index, so
    what it leaves open the vendor does not have. Each table counts only once it
    is completely written, so a run that stopped is completed by the next one.
    """
    root = store_dir or fresh_work_dir(spark, "initial-load")
    landed = Tables(spark, tables_dir)
    index = IndexStore(spark, root, landed, start_empty=True)
    load_index_tables(index, landed.page_snapshots)
    store = index.prices
    members = written(IndexWindow(spark, index, as_of, months).timeline.select("ticker", "date"), "members")
    ranges = ranges_for_pass(members, empty_store=True)
    if not store.exists():
        store.replace_years(bf.stamp_rows(bf.served_bars(ranges, latest_vendor_bars(deliveries(landed))), load_ts))
    bars = store.read().select("ticker", "date")

    counts = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("bars"))
    unserved = ranges.join(counts, "ticker", "left_anti").select(
        F.lit(run_date).cast("date").alias("run_date"),
        "ticker",
        F.col("first_missing_date").alias("start_date"),
        F.col("last_missing_date").alias("last_date"),
    )
    bf.write_unavailable_log(unserved, f"{store.path}_unavailable")

    lacking = members.join(not_broadcast(bars), ["ticker", "date"], "left_anti").groupBy("ticker").agg(F.count(F.lit(1)).alias("still_missing"))
    sessions = members.groupBy("ticker").agg(F.count(F.lit(1)).alias("member_sessions"))
    return (
        sessions.join(counts, "ticker", "left")
        .join(lacking, "ticker", "left")
        .select("ticker", "member_sessions", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("bars", "still_missing")])
    )
