"""Columns computed in Python over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def add_columns(
    df: DataFrame, added: dict[str, str], make: Callable[[pa.RecordBatch], list[pa.Array]], rows: int = 256
) -> DataFrame:
    """Add columns (name: type), made from at most ``rows`` rows at a time; columns of ``df`` with their names go."""
    df = df.select(*[f"`{c}`" for c in df.columns if c not in added])
    schema = T.StructType([*df.schema.fields, *T._parse_datatype_string(", ".join(f"{n} {t}" for n, t in added.items()))])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                some = batch.slice(start, rows)
                yield pa.RecordBatch.from_arrays([*some.columns, *make(some)], schema.names)

    return df.mapInArrow(run, schema)
