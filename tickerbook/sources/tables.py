"""Reading the stored and landed tables of one folder.

Every table is one Parquet dataset named ``<table>.parquet`` (a file or a folder
of files) under the tables folder, read with its declared schema so filters and
projections reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
import os
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickerbook.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{str(tables_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read one stored table with its declared schema, optionally projected."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def scan_table(spark: SparkSession, tables_dir: str, name: str = "price_history", columns: Sequence[str] | None = None) -> DataFrame:
    """Read a stored table exactly as stored: no value changed, no row dropped.

    NaN stays distinct from NULL and white space in text is kept. A projection
    returns the same rows restricted to the named columns.
    """
    return read_table(spark, tables_dir, name, columns)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).price_history``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = str(tables_dir)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, columns)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def sql_query(spark: SparkSession, tables_dir: str, query_file: str | Path, args: dict | None = None) -> DataFrame:
    """Run the SQL text of a file against the stored tables.

    Every table of the folder is registered as a temporary view under its own
    name (tables missing from the folder are skipped); ``args`` become named
    parameters (``:name`` in the text).
    """
    for name in TABLE_SCHEMAS:
        try:
            read_table(spark, tables_dir, name).createOrReplaceTempView(name)
        except AnalysisException:
            continue
    text = Path(query_file).read_text()
    return spark.sql(text, args or None)


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of files, with its declared schema.

    A table stored as a folder streams the folder's files; a table stored as
    one file streams that file from its parent folder through a glob filter.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(str(tables_dir))
    return reader.parquet(path)
