"""Streaming upsert of landed vendor bars into the stored price history.

Vendor bars are read as a stream in whatever order they landed. A streaming
aggregation keeps, per ``(ticker, date)``, the usable delivery with the latest
``fetched_at`` (then the larger ``request_id``) in Spark's fault-tolerant state
store; every micro-batch writes the keys whose winner changed to its own
folder, replacing that folder on a replay, so a restart from the checkpoint
reaches the same table. The stored history is the stored bars merged with the
newest winner of each key: a stored open is never replaced, and a late
delivery that wins replaces a value written earlier from a loser.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators import backfill as bf
from tickerbook.operators.cleaning import clean_prices
from tickerbook.operators.common import keep_latest, nan_to_null
from tickerbook.operators.vendor import VALUE_COLUMNS, usable_deliveries
from tickerbook.session import fresh_work_dir
from tickerbook.sources.tables import Tables, read_stream

WINNER_SCHEMA = (
    "ticker string, date date, fetched_at timestamp, request_id bigint, "
    "open double, high double, low double, close double, volume double"
)


def winners_stream(bars: DataFrame) -> DataFrame:
    """Streaming per-key winner of the usable deliveries (update mode)."""
    usable_rows = usable_deliveries(bars).select("ticker", "date", "fetched_at", "request_id", *VALUE_COLUMNS)
    best = usable_rows.groupBy("ticker", "date").agg(
        F.max(F.struct("fetched_at", "request_id", *VALUE_COLUMNS)).alias("_w")
    )
    return best.select("ticker", "date", "_w.*")


def start_upsert(bars: DataFrame, work_dir: str, trigger_once: bool = True):
    """Start the stream; each micro-batch's changed winners go to ``work_dir/winners``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work_dir}/winners/batch_id={batch_id}")

    writer = (
        winners_stream(bars)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{work_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def merged_history(spark: SparkSession, stored: DataFrame, work_dir: str, load_ts: str | None = None) -> DataFrame:
    """The stored bars merged with the newest winner per key written so far."""
    try:
        written = spark.read.schema(WINNER_SCHEMA + ", batch_id int").parquet(f"{work_dir}/winners")
    except AnalysisException:
        written = spark.createDataFrame([], WINNER_SCHEMA + ", batch_id int")
    latest = keep_latest(written.drop("batch_id"), ["ticker", "date"], ["fetched_at", "request_id"])
    latest = latest.select("ticker", "date", *[nan_to_null(c).alias(c) for c in VALUE_COLUMNS], "request_id", "fetched_at")
    return bf.upsert_prices(stored, latest, load_ts)


def stream_price_upsert(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream all landed vendor bars into a copy of the stored history; return the final table.

    Running again with the same ``work_dir`` resumes from the checkpoint and
    consumes only files that landed since.
    """
    work = work_dir or fresh_work_dir(spark, "price-upsert")
    t = Tables(spark, tables_dir)
    query = start_upsert(read_stream(spark, tables_dir, "vendor_bars", max_files_per_trigger), work)
    query.awaitTermination()
    stored = clean_prices(t.price_history, "dash", keep_ids=True)
    merged = merged_history(spark, stored, work)
    out = f"{work}/history-{uuid.uuid4().hex[:8]}"
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(
        "ticker", "date", "open", "high", "low", "close", "volume", "source"
    )
