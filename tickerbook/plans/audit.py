"""Ready-to-run audit and cleaning jobs over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook.operators import audit, cleaning
from tickerbook.session import fresh_work_dir
from tickerbook.sources.store import write_table
from tickerbook.sources.tables import Tables
from tickerbook.sources.tables import scan_table as _scan


def change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated additions and removals per ticker from the raw change log."""
    return audit.change_events(Tables(spark, tables_dir).index_changes)


def validate_alternation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct event marked valid when the ticker's next event is the opposite action."""
    return audit.validate_alternation(audit.change_events(Tables(spark, tables_dir).index_changes))


def validation_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of events per alternation verdict."""
    return audit.validation_totals(validate_alternation(spark, tables_dir))


def anomalous_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers with at least one event breaking the alternation."""
    return audit.anomalous_tickers(validate_alternation(spark, tables_dir))


def anomaly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All events of every anomalous ticker."""
    return audit.anomaly_history(validate_alternation(spark, tables_dir))


def recent_anomalies(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Anomaly history of the last five years before ``as_of``."""
    return audit.recent_anomalies(anomaly_history(spark, tables_dir), as_of)


def flag_raw_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw change rows flagged 1 when either ticker is anomalous, else NULL."""
    changes = Tables(spark, tables_dir).index_changes
    return audit.flag_raw_changes(changes, audit.anomalous_tickers(audit.validate_alternation(audit.change_events(changes))))


def audit_changes(spark: SparkSession, tables_dir: str, as_of: str = "2027-01-01", out_dir: str | None = None) -> DataFrame:
    """The change-log audit: every event of each ticker that fails to alternate.

    Writes the whole audit under ``out_dir`` (a fresh folder by default):
    ``history``, which is returned, ``totals`` per verdict, the raw rows with
    their ``flags``, and the ``recent`` part of the history.
    """
    out = out_dir or fresh_work_dir(spark, "change-audit")
    results = audit.audit_change_log(Tables(spark, tables_dir).index_changes, as_of)
    for name in ("history", "totals", "flags", "recent"):
        write_table(results[name], f"{out}/{name}")
    return spark.read.schema(results["history"].schema).parquet(f"{out}/history")


def overall_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last date of the whole stored price table."""
    return audit.overall_bounds(Tables(spark, tables_dir).read("price_history", ["date"]))


def ticker_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stored date of each ticker as stored."""
    return audit.ticker_bounds(Tables(spark, tables_dir).read("price_history", ["ticker", "date"]))


def coverage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored ticker: does its history start late or end early?"""
    return audit.coverage_status(Tables(spark, tables_dir).read("price_history", ["ticker", "date"]))


def coverage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored tickers per coverage status."""
    return audit.coverage_totals(coverage_status(spark, tables_dir))


def clean_companies(spark: SparkSession, tables_dir: str, ticker_style: str = "compact") -> DataFrame:
    """The stored constituents, cleaned."""
    return cleaning.clean_companies(Tables(spark, tables_dir).index_companies, ticker_style)


def clean_changes(
    spark: SparkSession, tables_dir: str, ticker_style: str = "as_is", rejected_path: str | None = None
) -> DataFrame:
    """The stored change log, cleaned; rows whose date cannot be read are written to ``rejected_path``.

    By default that is a fresh folder under the shared work folder.
    """
    changes = Tables(spark, tables_dir).index_changes
    write_table(cleaning.unreadable_changes(changes), rejected_path or f"{fresh_work_dir(spark, 'rejected')}/changes")
    return cleaning.clean_changes(changes, ticker_style)


def clean_prices(spark: SparkSession, tables_dir: str, ticker_style: str = "as_is") -> DataFrame:
    """The stored daily bars, cleaned: one bar per ticker and day."""
    return cleaning.clean_prices(Tables(spark, tables_dir).price_history, ticker_style)


def parse_change_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change row's long-form date, parsed, with a validity flag."""
    return cleaning.parse_change_dates(Tables(spark, tables_dir).index_changes)


def quarantine_invalid_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored price rows that break the store's rules, with the first rule broken.

    They are written to ``quarantined`` under ``out_dir`` (a fresh folder by
    default), and the rows that pass to ``passed``, ready to load.
    """
    out = out_dir or fresh_work_dir(spark, "quarantine")
    prices = Tables(spark, tables_dir).price_history
    invalid = cleaning.quarantine_invalid_prices(prices)
    write_table(invalid, f"{out}/quarantined")
    invalid = spark.read.schema(invalid.schema).parquet(f"{out}/quarantined")
    write_table(prices.join(invalid, "id", "left_anti"), f"{out}/passed")
    return invalid


def vendor_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Constituents' symbols in the vendor's spelling."""
    return cleaning.vendor_tickers(Tables(spark, tables_dir).index_companies)


def normalize_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw ticker spelling of every source, reconciled to one key."""
    t = Tables(spark, tables_dir)
    return cleaning.normalize_tickers(
        t.read("index_companies", ["symbol"]),
        t.read("index_changes", ["added_ticker", "removed_ticker"]),
        t.read("price_history", ["ticker"]),
        t.read("vendor_bars", ["ticker"]),
    )


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored price table read with its declared schema, values unchanged."""
    return _scan(spark, tables_dir, "price_history")
