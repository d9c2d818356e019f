"""One store for all jobs: the two index tables with their page markers, and the prices.

A refresh writes both index tables and then the markers into one new version
folder, which counts once the markers are there. So the tables and the markers
change together, and a refresh that stops half-way leaves the earlier ones in
force. Until a table is written, the landed one is read in its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerbook.schemas import INDEX_CHANGES, INDEX_COMPANIES, REFRESH_STATE, TABLE_SCHEMAS
from tickerbook.sources.store import PriceStore, listed, new_version, version_number, write_table
from tickerbook.sources.tables import Tables


class IndexStore:
    """Has the index tables, prices and holidays as attributes, so a lookback window can be opened over it."""

    def __init__(self, spark: SparkSession, root: str, landed: Tables, start_empty: bool = False):
        self.spark, self.root, self.landed = spark, root.rstrip("/"), landed
        self.start_empty = start_empty
        # A store with prices of its own never looks at the landed ones; any other keeps only the years it changes.
        self.own_prices = PriceStore(spark, f"{self.root}/prices")
        on_landed = PriceStore(spark, f"{self.root}/changed_prices", landed.price_history)
        self.prices = self.own_prices if start_empty or self.own_prices.exists() else on_landed

    def _versions(self) -> list[str]:
        """The folders of complete versions of the index tables, oldest first."""
        complete = listed(self.spark, f"{self.root}/index/version=*/refresh_state/_SUCCESS")
        return sorted((mark.rsplit("/", 2)[0] for mark in complete), key=version_number)

    def has_index(self) -> bool:
        return bool(self._versions())

    def _read(self, name: str) -> DataFrame:
        versions = self._versions()
        if versions:
            return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{versions[-1]}/{name}")
        return self.spark.createDataFrame([], TABLE_SCHEMAS[name]) if self.start_empty else self.landed.read(name)

    @property
    def index_companies(self) -> DataFrame:
        return self._read("index_companies")

    @property
    def index_changes(self) -> DataFrame:
        return self._read("index_changes")

    @property
    def refresh_state(self) -> DataFrame:
        return self._read("refresh_state")

    @property
    def exchange_holidays(self) -> DataFrame:
        return self.landed.exchange_holidays

    @property
    def price_history(self) -> DataFrame:
        return self.prices.read()

    def replace_index(self, companies: DataFrame, changes: DataFrame, markers: DataFrame) -> None:
        """Put new index tables and markers in place of the stored ones, all at once."""
        folder = new_version(self.spark, f"{self.root}/index")
        write_table(companies.select(*INDEX_COMPANIES.names), f"{folder}/index_companies", "error")
        write_table(changes.select(*INDEX_CHANGES.names), f"{folder}/index_changes", "error")
        write_table(markers.select(*REFRESH_STATE.names), f"{folder}/refresh_state", "error")
