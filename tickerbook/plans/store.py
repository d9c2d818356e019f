"""Jobs that create, replace and query the stored tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.operators import audit, cleaning
from tickerbook.session import fresh_work_dir
from tickerbook.sources import store as st
from tickerbook.sources.index_store import IndexStore
from tickerbook.sources.tables import Tables
from tickerbook.sources.tables import sql_query as _sql_query

SQL_DIR = Path(__file__).parent / "sql"
COVERAGE_TABLE = "missing_dates_range"


def sql_query(spark: SparkSession, tables_dir: str, query_file: str | Path = SQL_DIR / "stored_coverage.sql") -> DataFrame:
    """Run SQL text from a file against the stored tables (by default the coverage report)."""
    return _sql_query(spark, tables_dir, query_file)


def ensure_tables(spark: SparkSession, tables_dir: str, root: str | None = None, fill: bool = True) -> DataFrame:
    """Create the constituents, change-log and price tables when absent; one row per table with its row count.

    With ``fill``, a table made by this run starts with the folder's landed
    rows; one that existed, even empty, stays as it is. With no ``root`` the
    tables are made in a fresh folder under the shared checkpoint folder.
    """
    landed = Tables(spark, tables_dir)
    store = IndexStore(spark, root or fresh_work_dir(spark, "tables"), landed, start_empty=not fill)
    if not store.has_index():
        store.replace_index(store.index_companies, store.index_changes, store.refresh_state)
    if not store.own_prices.exists():
        store.own_prices.replace_years(store.price_history)
    tables = {"companies": store.index_companies, "changes": store.index_changes, "prices": store.own_prices.read()}
    counts = [rows.agg(F.lit(name).alias("table"), F.lit(store.root).alias("store"), F.count("*").alias("rows")) for name, rows in tables.items()]
    return counts[0].union(counts[1]).union(counts[2])


def replace_snapshot(spark: SparkSession, tables_dir: str, target: str | None = None, mode: str = "overwrite") -> DataFrame:
    """Replace the stored constituents with the cleaned snapshot of the landed ones; read back."""
    path = target or f"{fresh_work_dir(spark, 'snapshot')}/companies"
    snapshot = cleaning.clean_companies(Tables(spark, tables_dir).index_companies)
    return st.replace_snapshot(snapshot, path, mode)


def materialize_coverage(spark: SparkSession, tables_dir: str, name: str = COVERAGE_TABLE, path: str | None = None) -> DataFrame:
    """Save the per-ticker coverage report as a named table, replacing an earlier one; read back."""
    report = audit.coverage_status(Tables(spark, tables_dir).read("price_history", ["ticker", "date"]))
    location = path or f"{fresh_work_dir(spark, 'coverage')}/{name}"
    report.write.mode("overwrite").option("path", location).saveAsTable(name)
    return spark.table(name)
