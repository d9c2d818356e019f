"""Ready-to-run reviews of stored rows and of the member-list pages' history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook.operators import adjustments, column_matching, drawdowns, log_repair, page_history, review, sketches
from tickerbook.operators.cleaning import clean_prices
from tickerbook.operators.vendor import latest_vendor_bars
from tickerbook.plans.context import DEFAULT_AS_OF
from tickerbook.plans.vendor import deliveries
from tickerbook.session import fresh_work_dir, written
from tickerbook.sources.bucketed import bucketed_by_ticker
from tickerbook.sources.html import table_rows
from tickerbook.sources.tables import Tables


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and not yet loaded bars whose high, low and close contradict each other."""
    t = Tables(spark, tables_dir)
    return review.price_outliers(t.price_history, "price_history").union(
        review.price_outliers(t.legacy_prices, "legacy_prices")
    )


def index_row_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the two index tables that break the store's key and length rules or have an unreadable date."""
    t = Tables(spark, tables_dir)
    return review.company_violations(t.index_companies).union(review.change_violations(t.index_changes))


def outdated_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers whose stored closes no longer agree with the vendor's, as after a split."""
    t = Tables(spark, tables_dir)
    return review.outdated_history(clean_prices(t.price_history, "dash"), latest_vendor_bars(deliveries(t)))


def stale_constituent_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members whose sector, sub-industry or CIK changed between two versions of a page."""
    t = Tables(spark, tables_dir)
    return page_history.stale_constituent_fields(t.page_snapshots, t.page_revisions)


def unlogged_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members that joined or left the list without an entry in the change log."""
    t = Tables(spark, tables_dir)
    return page_history.unlogged_changes(t.page_snapshots, t.index_changes)


def adjustment_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, from when to when which factor takes its stored closes to the vendor's."""
    t = Tables(spark, tables_dir)
    return adjustments.adjustment_factors(clean_prices(t.price_history, "dash"), latest_vendor_bars(deliveries(t)))


def match_page_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known column that each column of the landed pages' tables holds, by its values."""
    t = Tables(spark, tables_dir)
    rows = written(table_rows(t.read("page_snapshots", ["page_id", "status", "html"])), "page-rows")
    return column_matching.match_page_columns(rows, t.index_companies, t.index_changes)


def company_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per company, with all symbols and CIKs that the pages listed it under."""
    t = Tables(spark, tables_dir)
    return page_history.company_identities(t.page_snapshots, t.page_revisions)


def repair_change_log(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The fewest corrections after which the change log is possible and agrees with the member list."""
    t = Tables(spark, tables_dir)
    return log_repair.repair_change_log(t.index_changes, t.index_companies, t.page_snapshots, as_of)


def volume_quantiles(spark: SparkSession, tables_dir: str, span: str = "year") -> DataFrame:
    """Usual and extreme daily volumes per year, which show years loaded in another unit; answered from monthly sketches."""
    prices = clean_prices(Tables(spark, tables_dir).price_history, "dash")
    return sketches.span_quantiles(written(sketches.monthly_sketches(prices, "volume"), "volume-sketches"), span)


def price_drawdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the deepest fall of its stored close below an earlier peak, to review losses and unadjusted splits."""
    prices = clean_prices(Tables(spark, tables_dir).price_history, "dash").select("ticker", "date", "close")
    folder = fresh_work_dir(spark, "prices-by-ticker")
    table = "prices_by_ticker_" + folder.rsplit("-", 1)[1]
    return drawdowns.deepest_falls(bucketed_by_ticker(prices, table, folder))
