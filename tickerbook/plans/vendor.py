"""Ready-to-run jobs over the landed vendor answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook.operators import vendor
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow
from tickerbook.sources.tables import Tables


def deliveries(tables: Tables) -> DataFrame:
    """All landed vendor answers in long form: long rows, then stacked panels."""
    return vendor.union_batches(tables.vendor_bars, tables.vendor_panels)


def stack_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor's wide multi-ticker answers as one long row per ticker and date."""
    return vendor.stack_prices(Tables(spark, tables_dir).vendor_panels)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed vendor answers, long and stacked wide ones, aligned by name."""
    return deliveries(Tables(spark, tables_dir))


def latest_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per ticker and day: the newest usable delivery wins."""
    return vendor.latest_vendor_bars(deliveries(Tables(spark, tables_dir)))


def vendor_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars delivered more than once with different values."""
    return vendor.vendor_restatements(deliveries(Tables(spark, tables_dir)))


def redelivery_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, how much vendor traffic repeats bars already delivered."""
    return vendor.redelivery_counts(deliveries(Tables(spark, tables_dir)))


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor request, how much of what was asked came back usable."""
    t = Tables(spark, tables_dir)
    return vendor.request_outcomes(t.fetch_requests, deliveries(t))


def unfillable_ranges(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, months: int = DEFAULT_MONTHS) -> DataFrame:
    """Ranges requested again and again that are still missing."""
    w = IndexWindow(spark, tables_dir, as_of, months)
    return vendor.unfillable_ranges(w.tables.fetch_requests, w.missing)
