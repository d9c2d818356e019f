"""The stored tables as Parquet folders that a stopped job cannot damage.

Every write of a table goes to a new folder, ``version=<n>``, which counts only
once Spark has marked it as complete. Readers take the newest complete version,
so a table is never emptied before its successor stands, and a job that stops
half-way can simply run again. Plans made from an older version stay valid,
because its files are left in place.

The price table is kept by year: a version holds only the years that changed, or
rows added to them, and each year is read from the newest version that has it
whole and what was added since.

Parquet offers neither unique keys nor MERGE: key rules are enforced by the
jobs with anti joins, which is safe with one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerbook.schemas import PRICE_HISTORY

PRICE_COLUMNS = PRICE_HISTORY.names
WRITE_MODES = ("overwrite", "append", "ignore", "error")


def listed(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a pattern of the table's file system."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def exists(spark: SparkSession, path: str) -> bool:
    """True when a table (possibly empty) was completely written to ``path``.

    Spark marks a folder once all its files are in place; one without the mark
    is left over from a write that stopped.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet; an unknown mode is an error, never an append."""
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def version_number(version: str) -> int:
    return int(version.rsplit("=", 1)[1])


def versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table's complete versions, oldest first."""
    marks = listed(spark, f"{path.rstrip('/')}/version=*/_SUCCESS")
    return sorted((mark.rsplit("/", 1)[0] for mark in marks), key=version_number)


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for a table's next version; numbers of writes that stopped are not used again."""
    used = listed(spark, f"{path.rstrip('/')}/version=*")
    return f"{path.rstrip('/')}/version={max(map(version_number, used), default=0) + 1}"


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a dimension table's newest complete version."""
    return spark.read.schema(schema).parquet(versions(spark, path)[-1])


def replace_snapshot(snapshot: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Replace a dimension table's whole content with ``snapshot`` and read it back.

    The target afterwards holds exactly the snapshot's rows; an empty snapshot
    leaves it empty with the same columns. A snapshot computed from the target
    itself is safe.
    """
    if mode != "overwrite":
        raise ValueError(f"a snapshot replaces the table; mode {mode!r} is not supported")
    spark = snapshot.sparkSession
    write_table(snapshot, new_version(spark, path), "error")
    return read_snapshot(spark, path, snapshot.schema)


class PriceStore:
    """The stored daily bars, by year.

    Rows keep the declared price-table columns; tickers are stored as given,
    so keys are compared after stripping and dash spelling. With ``landed``,
    years that were never written are read from that table, which is itself
    left as it is.
    """

    def __init__(self, spark: SparkSession, path: str, landed: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.landed = landed

    def exists(self) -> bool:
        return bool(versions(self.spark, self.path))

    def ensure(self) -> "PriceStore":
        """Create an empty table when absent."""
        return self if self.exists() else self.replace_years(self.spark.createDataFrame([], PRICE_HISTORY))

    def _folders(self, part: str) -> dict[int | None, list[tuple[int, str]]]:
        """Per year the folders of complete versions, with their version, oldest first; None stands for rows without a date."""
        complete, found = {version_number(v) for v in versions(self.spark, self.path)}, defaultdict(list)
        for folder in listed(self.spark, f"{self.path}/version=*/{part}=*"):
            version, year = folder.rsplit(f"/{part}=", 1)
            if version_number(version) in complete:
                found[int(year) if year.isdigit() else None].append((version_number(version), folder))
        return {year: sorted(folders) for year, folders in found.items()}

    def year_folders(self) -> dict[int | None, str]:
        """The folder that holds each written year; rows added since lie in folders of their own."""
        return {year: folders[-1][1] for year, folders in self._folders("year").items()}

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """The stored bars, or only those of some years, whose folders alone are then read."""
        whole, wanted = self._folders("year"), None if years is None else set(years)
        chosen = {year: folders[-1] for year, folders in whole.items()}
        added = [
            folder
            for year, folders in self._folders("added").items()
            for version, folder in folders
            if (wanted is None or year in wanted) and version > chosen.get(year, (0,))[0]
        ]
        current = [folder for year, (_, folder) in chosen.items() if wanted is None or year in wanted]
        read = self.spark.read.schema(PRICE_HISTORY).option("basePath", self.path).parquet
        parts = [read(*paths).select(*PRICE_COLUMNS) for paths in (current, added) if paths]
        rows = reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], PRICE_HISTORY)
        if self.landed is None:
            return rows
        # Years are few, and -1 stands for a row without a date.
        year = F.coalesce(F.year("date"), F.lit(-1))
        rest = self.landed.where(~year.isin([-1 if y is None else y for y in whole]))
        return rows.union((rest if wanted is None else rest.where(year.isin(list(wanted)))).select(*PRICE_COLUMNS))

    def append(self, rows: DataFrame) -> None:
        """Add rows, which alone are written; the caller has already removed keys that are stored."""
        added = rows.select(*PRICE_COLUMNS, F.year("date").alias("added"))
        write_table(added.repartition("added"), new_version(self.spark, self.path), "error", ("added",))

    def replace_years(self, content: DataFrame) -> "PriceStore":
        """Put ``content`` in place of all stored rows of the years that it has; other years stay as they are.

        Files cover narrow ranges of tickers within a year, so that readers can skip most of them.
        """
        out = content.select(*PRICE_COLUMNS, F.year("date").alias("year"))
        out = out.repartitionByRange("year", "ticker", "date").sortWithinPartitions("year", "ticker", "date")
        write_table(out, new_version(self.spark, self.path), "error", ("year",))
        return self


def years_of(bars: DataFrame) -> list[int]:
    """The calendar years in which there are bars."""
    return [r[0] for r in bars.select(F.year("date")).distinct().collect()]
