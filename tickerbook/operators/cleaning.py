"""Cleaning of the stored tables: constituents, change log and daily bars.

Each cleaner strips Unicode white space, types the values, drops keyless rows
and keeps exactly one row per key, chosen deterministically. Ticker spelling is
a parameter (``as_is``, ``compact`` or ``dash``) so all tables of one job can be
joined under the same spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.dates import parse_long_date
from tickerbook.functions.text import (
    blank_to_null,
    dash_ticker,
    first_year,
    strip_ws,
    styled_ticker,
    compact_ticker,
)
from tickerbook.operators.common import keep_first, nan_to_null, usable

PRICE_COLUMNS = ["ticker", "date", "open", "high", "low", "close", "volume"]


def clean_companies(companies: DataFrame, ticker_style: str = "compact", partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Clean the stored constituents.

    Text is stripped, columns renamed, the symbol respelled (first dot dropped
    by default), ``founded`` read as the first four-digit year. Rows without a
    ticker are dropped and one row is kept per ``(ticker, date_added)`` (and
    per ``partition_cols``, which pass through, when several snapshots are
    cleaned at once).
    """
    df = companies.select(
        *partition_cols,
        blank_to_null(styled_ticker("symbol", ticker_style)).alias("ticker"),
        strip_ws("security").alias("company_name"),
        strip_ws("gics_sector").alias("sector"),
        strip_ws("gics_sub_industry").alias("sub_industry"),
        strip_ws("headquarters_location").alias("headquarters"),
        strip_ws("date_added").alias("date_added"),
        strip_ws("cik").alias("cik"),
        first_year(strip_ws("founded")).alias("founded_year"),
    ).where(F.col("ticker").isNotNull())
    return keep_first(
        df,
        [*partition_cols, "ticker", "date_added"],
        ["company_name", "sector", "sub_industry", "headquarters", "cik", "founded_year"],
    )


def parse_change_dates(changes: DataFrame, *keep: str) -> DataFrame:
    """Validate the change log's long-form dates: ``id, effective_date, date, valid`` and the columns to keep."""
    date = parse_long_date("effective_date")
    return changes.select(
        "id",
        "effective_date",
        date.alias("date"),
        F.coalesce(date.isNotNull(), F.lit(False)).alias("valid"),
        *keep,
    )


def _typed_changes(changes: DataFrame, ticker_style: str, partition_cols: tuple[str, ...] = ()) -> DataFrame:
    return changes.select(
        *partition_cols,
        parse_long_date("effective_date").alias("effective_date"),
        blank_to_null(styled_ticker("added_ticker", ticker_style)).alias("added_ticker"),
        strip_ws("added_security").alias("added_security"),
        blank_to_null(styled_ticker("removed_ticker", ticker_style)).alias("removed_ticker"),
        strip_ws("removed_security").alias("removed_security"),
        strip_ws("reason").alias("reason"),
    )


def clean_changes(changes: DataFrame, ticker_style: str = "as_is", partition_cols: tuple[str, ...] = ()) -> DataFrame:
    """Clean the stored change log.

    Dates are parsed strictly and undated rows dropped (see
    :func:`unreadable_changes` for the report of those rows); blank tickers
    become NULL; one row is kept per ``(effective_date, added_ticker,
    removed_ticker)``, the one with the least securities and reason.
    """
    df = _typed_changes(changes, ticker_style, partition_cols).where(F.col("effective_date").isNotNull())
    return keep_first(
        df,
        [*partition_cols, "effective_date", "added_ticker", "removed_ticker"],
        ["added_security", "removed_security", "reason"],
    )


def unreadable_changes(changes: DataFrame) -> DataFrame:
    """The raw change rows whose effective date cannot be read, for the report."""
    return changes.where(parse_long_date("effective_date").isNull())


def typed_prices(prices: DataFrame, ticker_style: str = "as_is", keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored bars with the ticker respelled and NaN prices turned into NULL.

    Keyless rows are kept; ``id``, ``created_at`` and the columns to keep pass through.
    """
    return prices.select(
        *keep,
        "id",
        blank_to_null(styled_ticker("ticker", ticker_style)).alias("ticker"),
        "date",
        *[nan_to_null(c).alias(c) for c in ("open", "high", "low", "close")],
        F.col("volume").cast("bigint").alias("volume"),
        "created_at",
    )


def clean_prices(prices: DataFrame, ticker_style: str = "as_is", keep_ids: bool = False) -> DataFrame:
    """Clean the stored daily bars: one row per ``(ticker, date)``.

    Of several bars for a key, the one with the least ``(open, high, low,
    close, volume)`` with NULLs last is kept, so a bar with an open beats one
    without. ``keep_ids`` also returns the kept row's ``id`` and ``created_at``.
    """
    df = typed_prices(prices, ticker_style).where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    kept = keep_first(df, ["ticker", "date"], ["open", "high", "low", "close", "volume", "id", "created_at"])
    return kept.select(*PRICE_COLUMNS, *(["id", "created_at"] if keep_ids else []))


def quarantine_invalid_prices(prices: DataFrame) -> DataFrame:
    """Stored rows that break the store's rules, with the first rule broken.

    Rules in order: ``null_key`` (no ticker after stripping, or no date),
    ``ticker_too_long`` (over 10 characters), ``no_open`` (open NULL or NaN),
    ``duplicate_key`` (another row of the same stripped ticker and date is the
    one :func:`clean_prices` keeps; equal bars keep the smaller id).
    """
    typed = typed_prices(prices, "as_is")
    keyed = typed.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
    winners = keep_first(keyed, ["ticker", "date"], ["open", "high", "low", "close", "volume", "id"]).select(
        F.col("id").alias("_kept_id")
    )
    # Joining on the unique id (not the ticker) keeps a hot ticker from skewing the join.
    flagged = prices.select("id", "ticker", "date", "open").join(
        winners, F.col("id") == F.col("_kept_id"), "left"
    )
    stripped = blank_to_null(strip_ws("ticker"))
    reason = (
        F.when(stripped.isNull() | F.col("date").isNull(), "null_key")
        .when(F.length(stripped) > 10, "ticker_too_long")
        .when(~usable("open"), "no_open")
        .when(F.col("_kept_id").isNull(), "duplicate_key")
    )
    return flagged.select("id", "ticker", "date", reason.alias("reason")).where(F.col("reason").isNotNull())


def vendor_tickers(companies: DataFrame) -> DataFrame:
    """Constituents' symbols in the vendor's spelling, for rows with a date added."""
    return (
        companies.where(F.col("date_added").isNotNull())
        .select(dash_ticker(strip_ws("symbol")).alias("ticker"))
        .distinct()
    )


def normalize_tickers(companies: DataFrame, changes: DataFrame, prices: DataFrame, vendor: DataFrame) -> DataFrame:
    """Every raw ticker spelling per source, with its stripped, dash and compact forms.

    ``spellings`` counts the distinct raw values, over all sources, that share
    the row's dash-style ticker.
    """
    raw = (
        companies.select(F.lit("companies").alias("source"), F.col("symbol").alias("raw"))
        .unionByName(changes.select(F.lit("changes").alias("source"), F.col("added_ticker").alias("raw")))
        .unionByName(changes.select(F.lit("changes").alias("source"), F.col("removed_ticker").alias("raw")))
        .unionByName(prices.select(F.lit("prices").alias("source"), F.col("ticker").alias("raw")))
        .unionByName(vendor.select(F.lit("vendor").alias("source"), F.col("ticker").alias("raw")))
        .where(F.col("raw").isNotNull())
        .distinct()
    )
    stripped = blank_to_null(strip_ws("raw"))
    forms = raw.select(
        "source",
        "raw",
        dash_ticker(stripped).alias("ticker"),
        blank_to_null(compact_ticker(stripped)).alias("compact"),
    )
    counts = (
        forms.select(F.col("ticker").alias("_t"), "raw")
        .distinct()
        .groupBy("_t")
        .agg(F.count(F.lit(1)).alias("spellings"))
    )
    joined = forms.join(counts, forms["ticker"].eqNullSafe(counts["_t"]), "left")
    return joined.select("source", "raw", "ticker", "compact", "spellings")
