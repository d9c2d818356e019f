"""Jobs over the landed member-list page fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook.sources import html
from tickerbook.sources import pages as pg
from tickerbook.sources.tables import Tables


def changed_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page url, the landed response that is new since the stored marker."""
    t = Tables(spark, tables_dir)
    return pg.changed_snapshots(t.page_snapshots, t.refresh_state)


def html_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the constituents and changes tables in landed page bodies."""
    rows = html.table_rows(Tables(spark, tables_dir).read("page_snapshots", ["page_id", "status", "html"]))
    return rows.select("page_id", "table_id", "row_no", "kind", "cells")


def html_header_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One snake-case column name per header position of each extracted table."""
    rows = html.table_rows(Tables(spark, tables_dir).read("page_snapshots", ["page_id", "status", "html"]))
    return html.header_positions(rows)


def html_table_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows of the extracted tables as header-to-cell records."""
    rows = html.table_rows(Tables(spark, tables_dir).read("page_snapshots", ["page_id", "status", "html"]))
    return html.table_records(rows)
