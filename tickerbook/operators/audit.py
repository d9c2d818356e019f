"""Audits: the change log's add/remove alternation and stored price coverage.

The change-log audit turns every readable change row into dated ``added`` and
``removed`` events and checks that each ticker's events alternate. The coverage
audit compares each stored ticker's first and last date with the whole table's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.functions.dates import parse_long_date, to_date
from tickerbook.functions.text import blank_to_null, strip_ws
from tickerbook.session import written

# Look-back of the recent-anomaly view: five years of 364.25 days, floored.
RECENT_DAYS = 1821

COVERAGE_STATUSES = (
    "Missing start and end dates",
    "Missing start dates",
    "Missing end dates",
    "No missing dates",
)


def change_events(changes: DataFrame) -> DataFrame:
    """Dated events ``date, action, ticker`` from readable change rows.

    Tickers are stripped and keep their dots; blank and NULL tickers give no
    event. Rows stored several times give several equal events.
    """
    dated = changes.select(
        parse_long_date("effective_date").alias("date"),
        blank_to_null(strip_ws("added_ticker")).alias("added"),
        blank_to_null(strip_ws("removed_ticker")).alias("removed"),
    ).where(F.col("date").isNotNull())
    events = dated.select(
        "date",
        F.explode(
            F.array(
                F.struct(F.lit("added").alias("action"), F.col("added").alias("ticker")),
                F.struct(F.lit("removed").alias("action"), F.col("removed").alias("ticker")),
            )
        ).alias("e"),
    )
    return events.select("date", "e.action", "e.ticker").where(F.col("ticker").isNotNull())


def validate_alternation(events: DataFrame) -> DataFrame:
    """Mark each distinct event valid unless the ticker's next event has the same action.

    Events are ordered by date, a removal before an addition on the same day.
    A ticker's events are bounded by its change-log rows, so the per-ticker
    window stays small.
    """
    distinct = events.select("ticker", "date", "action").distinct()
    w = Window.partitionBy("ticker").orderBy("date", F.when(F.col("action") == "removed", 0).otherwise(1))
    nxt = F.lead("action").over(w)
    return distinct.select("ticker", "date", "action", F.coalesce(F.col("action") != nxt, F.lit(True)).alias("validate"))


def validation_totals(validated: DataFrame) -> DataFrame:
    """Number of events per verdict: ``validate, len``."""
    return validated.groupBy("validate").agg(F.count(F.lit(1)).alias("len"))


def anomalous_tickers(validated: DataFrame) -> DataFrame:
    """Tickers with at least one event that breaks the alternation."""
    return validated.where(~F.col("validate")).select("ticker").distinct()


def anomaly_history(validated: DataFrame) -> DataFrame:
    """Every event of every anomalous ticker, once each."""
    return validated.join(anomalous_tickers(validated), "ticker", "left_semi")


def recent_anomalies(history: DataFrame, as_of: str | dt.date = "2027-01-01", days: int = RECENT_DAYS) -> DataFrame:
    """Anomaly history dated on or after ``as_of`` minus ``days`` (later dates kept)."""
    return history.where(F.col("date") >= F.lit(to_date(as_of) - dt.timedelta(days=days)))


def flag_raw_changes(changes: DataFrame, anomalous: DataFrame) -> DataFrame:
    """Every raw change row with ``target_ticker`` 1 when a side names an anomalous ticker, else NULL."""
    bad = anomalous.select(F.col("ticker").alias("_bad")).distinct().withColumn("_hit", F.lit(1))
    keyed = changes.select(
        "id",
        "added_ticker",
        "removed_ticker",
        blank_to_null(strip_ws("added_ticker")).alias("_a"),
        blank_to_null(strip_ws("removed_ticker")).alias("_r"),
    )
    hit_a = bad.select(F.col("_bad").alias("_a"), F.col("_hit").alias("_ha"))
    hit_r = bad.select(F.col("_bad").alias("_r"), F.col("_hit").alias("_hr"))
    flagged = keyed.join(hit_a, "_a", "left").join(hit_r, "_r", "left")
    return flagged.select(
        "id",
        "added_ticker",
        "removed_ticker",
        F.when(F.col("_ha").isNotNull() | F.col("_hr").isNotNull(), F.lit(1)).alias("target_ticker"),
    )


def audit_change_log(changes: DataFrame, as_of: str | dt.date = "2027-01-01") -> dict[str, DataFrame]:
    """The full change-log audit: validated events, totals, anomalies, flags, recent view."""
    validated = written(validate_alternation(change_events(changes)), "validated")
    history = anomaly_history(validated)
    anomalous = anomalous_tickers(validated)
    return {
        "validated": validated,
        "totals": validation_totals(validated),
        "anomalous": anomalous,
        "history": history,
        "flags": flag_raw_changes(changes, anomalous),
        "recent": recent_anomalies(history, as_of),
    }


def overall_bounds(prices: DataFrame) -> DataFrame:
    """First and last stored date of the whole price table."""
    return prices.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"))


def ticker_bounds(prices: DataFrame) -> DataFrame:
    """First and last stored date per ticker exactly as stored (NULL tickers form one group)."""
    return prices.groupBy("ticker").agg(
        F.min("date").alias("stock_start_date"), F.max("date").alias("stock_end_date")
    )


def coverage_status(prices: DataFrame) -> DataFrame:
    """Classify each stored ticker by whether its history starts late or ends early.

    The whole table's first and last dates are taken from the per-ticker
    bounds (a small aggregate) as scalar subqueries, so the price table is
    scanned once and no join is needed.
    """
    per = ticker_bounds(prices)
    start = per.select(F.min("stock_start_date")).scalar()
    end = per.select(F.max("stock_end_date")).scalar()
    late = F.col("stock_start_date") > F.col("start_date")
    early = F.col("stock_end_date") < F.col("end_date")
    status = (
        F.when(late & early, COVERAGE_STATUSES[0])
        .when(late, COVERAGE_STATUSES[1])
        .when(early, COVERAGE_STATUSES[2])
        .otherwise(COVERAGE_STATUSES[3])
    )
    return per.select(
        "ticker", start.alias("start_date"), end.alias("end_date"), "stock_start_date", "stock_end_date"
    ).withColumn("missing_dates_status", status)


def coverage_totals(status: DataFrame) -> DataFrame:
    """Number of tickers per coverage status."""
    return status.groupBy("missing_dates_status").agg(F.count(F.lit(1)).alias("count"))
