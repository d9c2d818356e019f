"""Steps shared by the operators that link documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickerbook.operators.graph import connected_components
from tickerbook.session import fresh_work_dir

__all__ = ["connected_components", "stored"]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back, so that a lost executor costs no recomputation."""
    path = f"{fresh_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
