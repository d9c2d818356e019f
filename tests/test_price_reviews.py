"""Volume quantiles from monthly sketches, and falls below earlier peaks on bucketed bars."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest

from tickerbook.operators.drawdowns import deepest_falls
from tickerbook.operators.sketches import RANK_ERROR, monthly_sketches, span_quantiles
from tickerbook.plans import review
from tickerbook.sources.bucketed import bucketed_by_ticker
from tests.conftest import d, write_tables

BARS = "ticker string, date date, close double"


def test_years_are_answered_from_their_months_within_the_rank_error(spark):
    draw = random.Random(3)
    rows = [(d("2024-01-01") + dt.timedelta(days=draw.randrange(731)), int(draw.lognormvariate(10, 2))) for _ in range(60_000)]
    odd = [(None, 5), (d("2024-03-01"), None)]
    months = monthly_sketches(spark.createDataFrame(rows + odd, "date date, volume long"), "volume")
    assert months.count() == 24
    found = span_quantiles(months, "year", (0.0, 0.1, 0.5, 0.99, 1.0)).collect()
    assert len(found) == 10
    for start, n, share, value in found:
        exact = sorted(v for day, v in rows if day.year == start.year)
        assert n == len(exact)
        assert bisect_left(exact, value) / n - RANK_ERROR <= share <= bisect_right(exact, value) / n + RANK_ERROR


def test_deepest_fall_of_each_ticker(spark):
    closes = {"A": [10, 20, 15, 20, 10, 30, 16], "B": [1, 2, 3], "C": [5, -1, float("nan"), None, 4], "D": [None]}
    rows = [(t, d("2024-01-01") + dt.timedelta(days=i), None if c is None else float(c)) for t, cs in closes.items() for i, c in enumerate(cs)]
    found = {r[0]: (r[1].day, r[2].day, r[3]) for r in deepest_falls(spark.createDataFrame(rows + [(None, None, 1.0)], BARS)).collect()}
    assert found == {"A": (2, 5, 0.5), "B": (1, 1, 0.0), "C": (1, 5, pytest.approx(0.2))}
    assert deepest_falls(spark.createDataFrame([], BARS)).count() == 0


def test_bucketed_bars_are_not_shuffled_again(spark, scratch):
    rows = [(f"T{i % 50}", d("2024-01-01") + dt.timedelta(days=i // 50), float(i % 7 + 1)) for i in range(5_000)]
    bars = spark.createDataFrame(rows, BARS)
    stored = bucketed_by_ticker(bars, "bars_of_the_test", f"{scratch}/bars", buckets=4)
    falls = deepest_falls(stored)
    assert "Exchange" not in falls._jdf.queryExecution().executedPlan().toString()
    assert sorted(falls.collect()) == sorted(deepest_falls(bars).collect())


def test_both_jobs_on_an_empty_store(spark, scratch):
    folder = write_tables(spark, scratch)
    assert review.volume_quantiles(spark, folder).count() == 0
    assert review.price_drawdowns(spark, folder).count() == 0
