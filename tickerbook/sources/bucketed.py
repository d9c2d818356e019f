"""Bars bucketed by ticker, for jobs that join or order them by ticker again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKETS = 64


def bucketed_by_ticker(bars: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``bars`` once as the catalog table ``table`` at ``path``, and read it back.

    Joins and windows by ticker then need no shuffle of the bars. Choose about
    one bucket per few hundred megabytes. An existing table is an error.
    """
    placed = bars.repartition(buckets, "ticker").sortWithinPartitions("ticker", "date")
    writer = placed.write.format("parquet").mode("error").option("path", path)
    writer.bucketBy(buckets, "ticker").sortBy("ticker", "date").saveAsTable(table)
    return bars.sparkSession.table(table)
