"""Streaming refresh of the index tables from landed member-list page fetches.

Page fetches are read as a stream. In each micro-batch, per url, the newest
status-200 response with a body that is later than the url's marker is applied:
its members and changes go to the batch's own folders, and then the new markers
are written, which put these rows in place of the url's earlier ones. So a body
without one of the tables leaves that table empty for its url, other urls keep
their rows, and a batch that stopped half-way changes nothing until it is
replayed. A replayed batch whose markers exist is skipped; 304s, errors and stale
copies never move a marker.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators.cleaning import clean_changes, clean_companies
from tickerbook.session import fresh_work_dir, written
from tickerbook.sources.pages import changed_snapshots, snapshot_tables
from tickerbook.sources.store import exists, write_table
from tickerbook.sources.tables import Tables, read_stream

MARKER_SCHEMA = "url string, last_modified timestamp"


class PageRefresher:
    """Applies page fetches batch by batch, keeping versioned markers."""

    def __init__(self, spark: SparkSession, markers: DataFrame, work_dir: str):
        self.spark = spark
        self.work = work_dir
        self.start_markers = markers.select("url", "last_modified")

    def _applied(self) -> DataFrame:
        """The markers that batches have written, with the batch."""
        schema = MARKER_SCHEMA + ", batch_id bigint"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.work}/markers")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def markers(self, before: int | None = None) -> DataFrame:
        """The markers in force: starting markers plus those of every batch before ``before``."""
        applied = self._applied() if before is None else self._applied().where(F.col("batch_id") < before)
        both = self.start_markers.unionByName(applied.drop("batch_id"))
        return both.groupBy("url").agg(F.max("last_modified").alias("last_modified"))

    def table(self, name: str) -> DataFrame:
        """The rows in force of ``companies`` or ``changes``, with their url: those of each url's last applied page."""
        last = self._applied().groupBy("url").agg(F.max("batch_id").alias("batch_id"))
        return self.spark.read.parquet(f"{self.work}/{name}").join(last, ["url", "batch_id"], "left_semi").drop("batch_id")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        marker_path = f"{self.work}/markers/batch_id={batch_id}"
        if exists(self.spark, marker_path):
            return
        chosen = changed_snapshots(batch, self.markers(before=batch_id))
        pages = written(batch.join(chosen.select("url", "page_id"), ["url", "page_id"], "left_semi"), "pages")
        companies, changes = snapshot_tables(pages)
        urls = pages.select("page_id", "url").distinct()
        cleaned = {
            "companies": clean_companies(companies.join(urls, "page_id"), partition_cols=("url",)),
            "changes": clean_changes(changes.join(urls, "page_id"), partition_cols=("url",)),
        }
        for name, rows in cleaned.items():
            write_table(rows, f"{self.work}/{name}/batch_id={batch_id}")
        write_table(pages.groupBy("url").agg(F.max("last_modified").alias("last_modified")), marker_path)


def stream_page_refresh(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every landed page fetch as a stream; return the final marker per url.

    The refreshed tables are kept under ``work_dir``; :meth:`PageRefresher.table` reads them.
    """
    work = work_dir or fresh_work_dir(spark, "page-refresh")
    refresher = PageRefresher(spark, Tables(spark, tables_dir).refresh_state, work)
    query = (
        read_stream(spark, tables_dir, "page_snapshots", max_files_per_trigger)
        .writeStream.foreachBatch(refresher.apply)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = f"{work}/final_markers-{uuid.uuid4().hex[:8]}"
    refresher.markers().write.mode("overwrite").parquet(out)
    return spark.read.schema(MARKER_SCHEMA).parquet(out)
