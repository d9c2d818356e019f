"""tickerbook: keep the daily price history of a stock index complete, on Spark.

The package is organised by role:

- ``functions``: column expressions (white-space stripping, ticker spellings,
  long-form date parsing, the lookback window).
- ``sources``: reading and writing the stored tables, landed vendor answers and
  landed member-list pages.
- ``operators``: DataFrame -> DataFrame jobs (cleaning, trading calendar,
  membership timeline, gap detection, backfill planning, audits).
- ``plans``: ready-to-run jobs that take ``(spark, tables_dir)`` and read the
  stored tables from one folder of Parquet files.
- ``streaming``: Structured Streaming versions of the upsert, the gap monitor
  and the page refresh.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
