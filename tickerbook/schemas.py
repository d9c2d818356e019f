"""Declared schemas of the stored and landed tables.

Tables are read with these schemas instead of inferring them, so a file with a
drifting type fails loudly and every job sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

INDEX_COMPANIES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("security", T.StringType()),
        T.StructField("gics_sector", T.StringType()),
        T.StructField("gics_sub_industry", T.StringType()),
        T.StructField("headquarters_location", T.StringType()),
        T.StructField("date_added", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("founded", T.StringType()),
        T.StructField("registry_date", T.DateType()),
    ]
)

INDEX_CHANGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("effective_date", T.StringType()),
        T.StructField("added_ticker", T.StringType()),
        T.StructField("added_security", T.StringType()),
        T.StructField("removed_ticker", T.StringType()),
        T.StructField("removed_security", T.StringType()),
        T.StructField("date_added", T.DateType()),
        T.StructField("reason", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

BAR_FIELDS = ["open", "high", "low", "close", "volume"]

VENDOR_BARS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

PANEL_ELEMENT = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

VENDOR_PANELS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("bars", T.ArrayType(PANEL_ELEMENT)),
    ]
)

FETCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
    ]
)

PAGE_SNAPSHOTS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("last_modified", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

REFRESH_STATE = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

EXCHANGE_HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("name", T.StringType()),
    ]
)

PAGE_REVISIONS = T.StructType(
    [
        T.StructField("revision_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("saved_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "index_companies": INDEX_COMPANIES,
    "index_changes": INDEX_CHANGES,
    "price_history": PRICE_HISTORY,
    "vendor_bars": VENDOR_BARS,
    "vendor_panels": VENDOR_PANELS,
    "fetch_requests": FETCH_REQUESTS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "refresh_state": REFRESH_STATE,
    "exchange_holidays": EXCHANGE_HOLIDAYS,
    "page_revisions": PAGE_REVISIONS,
    "legacy_prices": PRICE_HISTORY,
}

CLEAN_COMPANIES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("sub_industry", T.StringType()),
        T.StructField("headquarters", T.StringType()),
        T.StructField("date_added", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("founded_year", T.IntegerType()),
    ]
)

CLEAN_CHANGES = T.StructType(
    [
        T.StructField("effective_date", T.DateType()),
        T.StructField("added_ticker", T.StringType()),
        T.StructField("added_security", T.StringType()),
        T.StructField("removed_ticker", T.StringType()),
        T.StructField("removed_security", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

CLEAN_PRICES = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)
