"""Finding where stored prices lack a split or another adjustment.

After a split the vendor restates a ticker's past, so the ratio of its closes to
the stored ones is constant up to some day and jumps there. Each ticker's ratios
are cut into pieces with a level each, so that few pieces leave few days far from
their level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What one more piece costs, where a day away from its piece's level costs 1.
PIECE_COST = 10
#: A ratio may differ from its piece's level by this share of the level.
TOLERANCE = 0.02

FACTORS = "ticker string, first_date date, last_date date, bars long, factor double"


def cut_pieces(ratios: np.ndarray) -> list[int]:
    """Where the pieces of least cost start; of several, the fewest, then those that start earliest.

    Costs from each day on are found from the last day backwards, for every level
    that fits a window of ratios best; a walk forwards then takes the earliest next
    start that keeps the least cost.
    """
    n = len(ratios)
    # A window of ratios that fits one level can be taken to begin at a ratio.
    lowest = np.unique(ratios)
    highest = lowest * ((1 + TOLERANCE) / (1 - TOLERANCE)) * (1 + 1e-12)
    away = lambda i: (ratios[i] < lowest) | (ratios[i] > highest)
    unit = n + 1  # so that the number of pieces decides between equal costs
    piece = PIECE_COST * unit + 1
    from_here, within = np.zeros(n + 1, np.int64), np.zeros(len(lowest), np.int64)
    for i in range(n - 1, -1, -1):
        if i < n - 1:
            within = np.minimum(within, from_here[i + 1])
        within = within + away(i) * unit
        from_here[i] = piece + within.min()
    starts = [0]
    while True:
        cost = np.zeros(len(lowest), np.int64)
        for end in range(starts[-1], n):
            cost += away(end) * unit
            if piece + cost.min() + from_here[end + 1] == from_here[starts[-1]]:
                break
        if end + 1 == n:
            return starts
        starts.append(end + 1)


def _factors(table: pa.Table) -> pa.Table:
    table = table.sort_by("date")
    ratios, dates = table["ratio"].to_numpy(), table["date"]
    starts = cut_pieces(ratios)
    rows = [
        (table["ticker"][0], dates[start], dates[end - 1], end - start, float(np.median(ratios[start:end])))
        for start, end in zip(starts, [*starts[1:], len(ratios)])
    ]
    kinds = (pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64())
    names = [field.split()[0] for field in FACTORS.split(", ")]
    return pa.table([pa.array([v.as_py() if isinstance(v, pa.Scalar) else v for v in c], k) for c, k in zip(zip(*rows), kinds)], names)


def adjustment_factors(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Per ticker, the pieces of its history with the factor that takes stored closes to the vendor's.

    Both sides hold one bar per ticker and date, so a ticker's rows are bounded
    by the sessions of its history.
    """
    good = lambda name: F.col(name).isNotNull() & ~F.isnan(name) & (F.col(name) > 0) & (F.col(name) < float("inf"))
    old = stored.where(good("close")).select("ticker", "date", F.col("close").alias("_old"))
    new = latest.where(good("close")).select("ticker", "date", F.col("close").alias("_new"))
    ratios = old.join(new, ["ticker", "date"]).select("ticker", "date", (F.col("_new") / F.col("_old")).alias("ratio"))
    return ratios.where(good("ratio")).groupBy("ticker").applyInArrow(_factors, FACTORS)
