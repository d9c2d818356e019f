"""Reviews of stored rows: what a person should look at before the rows are trusted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.text import strip_ws
from tickerbook.operators.cleaning import parse_change_dates
from tickerbook.operators.common import nan_to_null

# The index tables' ticker columns hold at most this many characters.
MAX_SYMBOL_LENGTH = 5


def outlier_issue() -> Column:
    """What contradicts in a bar's high, low and close; NULL if nothing does.

    A value that is NULL or NaN settles nothing; the others are still compared.
    """
    high, low, close = nan_to_null("high"), nan_to_null("low"), nan_to_null("close")
    return F.when(high < low, "high_below_low").when((close > high) | (close < low), "close_outside_range")


def price_outliers(prices: DataFrame, source: str) -> DataFrame:
    """Bars whose high is below their low, or whose close lies outside the two."""
    return prices.select(
        F.lit(source).alias("source"), "id", "ticker", "date", "high", "low", "close", outlier_issue().alias("issue")
    ).where(F.col("issue").isNotNull())


def _violations(rows: DataFrame, source: str, row_key: str, **rules: Column) -> DataFrame:
    """One row per row of ``rows`` and rule that it breaks."""
    broken = F.array_compact(F.array(*[F.when(breaks, name) for name, breaks in rules.items()]))
    return rows.select(
        F.lit(source).alias("source"), F.col(row_key).cast("string").alias("row_key"), F.explode(broken).alias("rule")
    )


def company_violations(companies: DataFrame) -> DataFrame:
    """Constituents without a symbol, with one that is too long, or with one that another row has too."""
    keyed = companies.select("symbol", F.coalesce(strip_ws("symbol"), F.lit("")).alias("_key"))
    repeated = keyed.where("_key != ''").groupBy("_key").count().where("count > 1")
    return _violations(
        keyed.join(repeated, "_key", "left"),
        "index_companies",
        "symbol",
        no_key=F.col("_key") == "",
        too_long=F.length("_key") > MAX_SYMBOL_LENGTH,
        repeated_key=F.col("count").isNotNull(),
    )


def change_violations(changes: DataFrame) -> DataFrame:
    """Change-log rows whose date cannot be read or whose added ticker is too long."""
    dated = parse_change_dates(changes, "added_ticker")
    return _violations(
        dated,
        "index_changes",
        "id",
        unreadable_date=~F.col("valid"),
        too_long=F.length(strip_ws("added_ticker")) > MAX_SYMBOL_LENGTH,
    )


def outdated_history(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Tickers whose stored closes differ from the vendor's newest ones, with the dates to fetch anew.

    Both sides hold one bar per ticker and date. A split or a dividend restates
    a ticker's whole past, which shows here as many differing closes.
    """
    old = stored.where("close IS NOT NULL").select("ticker", "date", F.col("close").alias("_old"))
    new = latest.where("close IS NOT NULL").select("ticker", "date", F.col("close").alias("_new"))
    differs = F.col("_old") != F.col("_new")
    return (
        old.join(new, ["ticker", "date"])
        .groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("compared"),
            F.count_if(differs).alias("differing"),
            F.min(F.when(differs, F.col("date"))).alias("first_date"),
            F.max(F.when(differs, F.col("date"))).alias("last_date"),
            F.max(F.when(differs, F.abs(F.try_divide("_new", "_old") - 1))).alias("largest_change"),
        )
        .where("differing > 0")
    )
