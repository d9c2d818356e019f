"""Quantiles of any span of months from small stored sketches, without reading the rows again.

Each month keeps one KLL sketch of a few kilobytes. Sketches merge, so a year or
the whole history is answered from its months, and a new month costs one scan of
that month alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_SIZE = 800
RANK_ERROR = 0.005
"""With this size, a quantile's true rank is off by at most this share of the rows (99 times in 100)."""


def monthly_sketches(rows: DataFrame, value: str, date: str = "date") -> DataFrame:
    """``month, sketch``: one sketch per first day of a month; rows without a value or date take no part."""
    known = rows.where(F.col(value).isNotNull() & F.col(date).isNotNull())
    month = F.trunc(date, "month").alias("month")
    return known.groupBy(month).agg(F.kll_sketch_agg_bigint(F.col(value).cast("bigint"), SKETCH_SIZE).alias("sketch"))


def span_quantiles(sketches: DataFrame, span: str = "year", shares: Sequence[float] = (0.01, 0.5, 0.99)) -> DataFrame:
    """``span_start, rows, share, value``: quantiles of each year, quarter or month, merged from its months."""
    start = F.trunc("month", span).alias("span_start")
    merged = sketches.groupBy(start).agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
    value = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(share)))
    answers = F.array(*[F.struct(F.lit(float(s)).alias("share"), value(s).alias("value")) for s in shares])
    found = merged.select("span_start", F.kll_sketch_get_n_bigint("sketch").alias("rows"), F.explode(answers).alias("a"))
    return found.select("span_start", "rows", "a.share", "a.value")
