"""Jobs that need to know in which sector a member was at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.dates import utc_date
from tickerbook.operators import page_history
from tickerbook.operators.cleaning import clean_prices
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow
from tickerbook.session import fresh_work_dir, written
from tickerbook.sources.store import write_table


def constituent_history(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    out_dir: str | None = None,
) -> DataFrame:
    """From when to when each ticker was listed under which sector.

    Also writes ``member_sectors`` under ``out_dir`` (a fresh folder by default):
    every member session of the window with the sector valid at its end.
    """
    w = IndexWindow(spark, tables_dir, as_of, months)
    history = written(page_history.constituent_history(w.tables.page_snapshots, w.tables.page_revisions), "history")
    sectors = page_history.sectors_by_session(history, w.timeline, w.calendar)
    write_table(sectors, f"{out_dir or fresh_work_dir(spark, 'sectors')}/member_sectors")
    return history


def sector_returns(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Per month and sector, the mean return of those who were members when the month began.

    Members and sectors are those of the last session before the month, so
    companies that left since still count.
    """
    w = IndexWindow(spark, tables_dir, as_of, months)
    month = F.trunc("date", "month")
    bases = w.calendar.groupBy(F.add_months(month, 1).alias("month")).agg(F.max("date").alias("date"))
    bases = bases.join(w.calendar.select(month.alias("month")).distinct(), "month")
    members = w.timeline.select("date", "ticker").join(F.broadcast(bases), "date")  # one base day per month

    history = page_history.constituent_history(w.tables.page_snapshots, w.tables.page_revisions).withColumn("_from", utc_date("valid_from"))
    began = members.join(history, "ticker").where(F.col("_from") <= F.col("date"))
    newest = F.struct(-F.unix_micros("valid_from"), "url")
    sectors = began.groupBy("month", "ticker").agg(F.min_by("gics_sector", newest).alias("gics_sector"))

    good = F.col("close").isNotNull() & (F.col("close") > 0) & (F.col("close") < float("inf"))
    closes = clean_prices(w.prices, "dash").where(good).groupBy("ticker", month.alias("month")).agg(F.max_by("close", "date").alias("close"))
    before = closes.select("ticker", F.add_months("month", 1).alias("month"), F.col("close").alias("_before"))
    returns = closes.join(before, ["ticker", "month"]).select("ticker", "month", (F.col("close") / F.col("_before") - 1).alias("_return"))
    return (
        members.join(sectors, ["month", "ticker"], "left")
        .join(returns, ["month", "ticker"], "left")
        .groupBy("month", "gics_sector")
        .agg(F.count("*").alias("members"), F.count("_return").alias("priced"), F.avg("_return").alias("mean_return"))
    )
