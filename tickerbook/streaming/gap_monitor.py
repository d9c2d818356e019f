"""Streaming gap monitor: keep the missing-range report current as bars arrive.

Stored price rows are read as a stream. Each micro-batch records the usable
keys it brought (one folder per batch, replaced on a replay) and writes the
ranges of the tickers it touched only. The report takes each ticker's ranges from
the last batch that wrote any, so a restart from the checkpoint gives exactly the
same report, and rows that arrive late close or split ranges reported earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.functions.text import ticker_key
from tickerbook.operators import gaps
from tickerbook.operators.common import usable
from tickerbook.plans.context import DEFAULT_AS_OF, DEFAULT_MONTHS, IndexWindow
from tickerbook.session import fresh_work_dir
from tickerbook.sources.store import exists, write_table
from tickerbook.sources.tables import read_stream

REPORT_SCHEMA = "ticker string, first_missing_date string, last_missing_date string"
KEY_SCHEMA = "ticker string, date date"


def _ranges(timeline: DataFrame, present: DataFrame) -> DataFrame:
    missing = gaps.missing_prices(timeline, present)
    return gaps.format_ranges(gaps.gap_ranges(gaps.gap_islands(missing), 2))


# Tickers are spread over this many hash buckets; a micro-batch reads only the
# buckets of the tickers it touched.
BUCKETS = 64


def _bucket(ticker: Column) -> Column:
    return F.pmod(F.xxhash64(ticker), F.lit(BUCKETS)).cast("int")


class GapMonitor:
    """Missing-range report over a fixed membership timeline.

    The timeline and the recorded price keys are partitioned by ticker bucket,
    so the work of a micro-batch grows with the tickers it touched, not with
    everything recorded so far.
    """

    def __init__(self, spark: SparkSession, window: IndexWindow, work_dir: str):
        self.spark = spark
        self.window = window
        self.work = work_dir
        self.timeline_path = f"{work_dir}/timeline"

    def prepare(self) -> None:
        """Write the timeline and the report with no stored price, unless a start before this one did."""
        if not exists(self.spark, self.timeline_path):
            timeline = self.window.timeline.withColumn("bucket", _bucket(F.col("ticker")))
            write_table(timeline, self.timeline_path, partition_by=("bucket",))
        first = f"{self.work}/report/batch_id=-1"
        if not exists(self.spark, first):
            write_table(_ranges(self.timeline(), self.spark.createDataFrame([], KEY_SCHEMA)), first)

    def timeline(self, buckets: list[int] | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.timeline_path)
        return (df if buckets is None else df.where(F.col("bucket").isin(buckets))).drop("bucket")

    def reports(self) -> DataFrame:
        return self.spark.read.schema(REPORT_SCHEMA + ", batch_id bigint").parquet(f"{self.work}/report")

    def keys(self, upto: int, buckets: list[int]) -> DataFrame:
        df = self.spark.read.schema(KEY_SCHEMA + ", batch_id bigint, bucket int").parquet(f"{self.work}/present")
        pruned = df.where((F.col("batch_id") <= upto) & F.col("bucket").isin(buckets))
        return pruned.select("ticker", "date").distinct()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        w = self.window
        keys = (
            batch.where(usable("open") & F.col("date").between(F.lit(w.start), F.date_sub(F.lit(w.end), 1)))
            .select(ticker_key("ticker").alias("ticker"), "date")
            .where(F.col("ticker").isNotNull())
            .distinct()
            .withColumn("bucket", _bucket(F.col("ticker")))
        )
        folder = f"{self.work}/present/batch_id={batch_id}"
        keys.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        written = self.spark.read.schema(KEY_SCHEMA + ", bucket int").parquet(folder)
        touched = written.select("ticker").distinct()
        # At most BUCKETS small integers, used to prune folders.
        buckets = [r["bucket"] for r in written.select("bucket").distinct().collect()]
        timeline = self.timeline(buckets).join(touched, "ticker", "left_semi")
        ranges = _ranges(timeline, self.keys(batch_id, buckets).join(touched, "ticker", "left_semi"))
        # A ticker with no range left keeps a row without dates, which takes the place of its earlier ranges.
        write_table(touched.join(ranges, "ticker", "left"), f"{self.work}/report/batch_id={batch_id}")

    def current(self) -> DataFrame:
        """The ranges that each ticker's last batch left."""
        last = self.reports().groupBy("ticker").agg(F.max("batch_id").alias("batch_id"))
        newest = self.reports().join(last, ["ticker", "batch_id"], "left_semi")
        return newest.where("first_missing_date IS NOT NULL").drop("batch_id")


def stream_gap_monitor(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    months: int = DEFAULT_MONTHS,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume all stored price rows as a stream and return the current report."""
    work = work_dir or fresh_work_dir(spark, "gap-monitor")
    window = IndexWindow(spark, tables_dir, as_of, months)
    monitor = GapMonitor(spark, window, work)
    monitor.prepare()
    query = (
        read_stream(spark, tables_dir, "price_history", max_files_per_trigger)
        .writeStream.foreachBatch(monitor.apply)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if window.prices.isEmpty():
        return gaps.cold_start_ranges(window.timeline)
    return monitor.current()
