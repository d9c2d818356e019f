"""How far prices fell below their earlier peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deepest_falls(prices: DataFrame) -> DataFrame:
    """``ticker, peak_date, low_date, fall``: the largest share that a close lost since an earlier peak.

    ``prices`` has one bar per ticker and date. Closes that are not positive
    take no part; a ticker that never fell has a fall of 0. Of equal peaks and
    of equal falls the earliest counts. A table bucketed by ticker is not shuffled.
    """
    so_far = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = prices.where(F.col("ticker").isNotNull() & F.col("date").isNotNull() & (F.col("close") > 0) & ~F.isnan("close"))
    # The greatest of these pairs is the highest close and, among equal ones, the earliest.
    peak = F.max(F.struct("close", (-F.unix_date("date")).alias("back"))).over(so_far)
    falls = known.select("ticker", "date", "close", peak.alias("peak")).select(
        "ticker",
        F.struct(
            (F.col("close") / F.col("peak.close") - 1).alias("change"),
            F.col("date").alias("low_date"),
            F.date_from_unix_date(-F.col("peak.back")).alias("peak_date"),
        ).alias("fall"),
    )
    worst = falls.groupBy("ticker").agg(F.min("fall").alias("fall"))
    return worst.select("ticker", "fall.peak_date", "fall.low_date", F.abs("fall.change").alias("fall"))
