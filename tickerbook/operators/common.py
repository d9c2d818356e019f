"""Building blocks shared by the operators: deterministic dedup, usable bars,
range expansion and a distributed global rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerbook.session import written


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values (NULL included) pass unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def usable(c: Column | str = "open") -> Column:
    """True when the value is neither NULL nor NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNotNull() & ~F.isnan(col)


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the least ``order`` values, NULLs last.

    NULL keys are equal to each other. The remaining columns break ties, so the
    choice is deterministic. Implemented as a minimum over a struct, so repeats
    collapse map-side before the shuffle and a hot key never reaches one task
    whole.
    """
    names = list(order) + [c for c in df.columns if c not in keys and c not in order]
    fields = []
    for i, name in enumerate(names):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_v{i}"))
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v{i}").alias(n) for i, n in enumerate(names)]).select(*df.columns)


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values.

    The remaining columns break ties, so identical repeats collapse to one row
    and the choice is deterministic. Like :func:`keep_first` it aggregates
    map-side first.
    """
    names = list(order) + [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(
        F.max(F.struct(*[F.col(n).alias(f"_v{i}") for i, n in enumerate(names)])).alias("_best")
    )
    return best.select(*keys, *[F.col(f"_best._v{i}").alias(n) for i, n in enumerate(names)]).select(*df.columns)


def not_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for a join that is to shuffle both of its sides.

    Spark takes the days exploded from ranges, and files of repeating values,
    for far smaller than they are in memory. It would gather them all on its
    driver to broadcast them.
    """
    return df.hint("merge")


def expand_dates(lo: Column, hi: Column) -> Column:
    """All days of ``[lo, hi)``; an empty array when ``lo >= hi`` or a bound is NULL."""
    return F.when(lo < hi, F.sequence(lo, F.date_sub(hi, 1))).otherwise(F.array().cast("array<date>"))


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank", dtype: str = "int") -> DataFrame:
    """Number all rows from 1 in ``order`` without pulling them into one task.

    Rows are range-partitioned on the order, sorted within each partition and
    written once to the shared work folder, because range boundaries are sampled
    anew whenever a plan runs; a row's number is its position in its partition plus the row count of all
    earlier partitions. Only one row per partition is gathered to compute the
    offsets. ``order`` must be a total order for the numbering to be unique. Use ``dtype`` long for over two billion rows.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = (
        ranged.withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", 33))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    )
    numbered = written(numbered, "rank")
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # One row per partition, so the offsets table is bounded by the partition count.
    offsets = counts.select("_part", (F.sum("_n").over(before) - F.col("_n")).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast(dtype)).drop(
        "_mid", "_part", "_pos", "_offset"
    )
