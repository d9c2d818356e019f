"""Shared building blocks against plain-Python versions on made-up rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from tickerbook.operators.common import global_rank, keep_first, keep_latest


def test_global_rank_numbers_every_row_in_order(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(5)
    got = global_rank(df, [F.col("a").desc(), F.col("b").asc()]).collect()
    ordered = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r["rank"], r["a"], r["b"]) for r in got) == [(i + 1, a, b) for i, (a, b) in enumerate(ordered)]
    assert global_rank(df.limit(0), [F.col("a")]).count() == 0


def test_keep_first_orders_nulls_last_and_groups_null_keys(spark):
    rows = [("x", None, 2), ("x", 1, 9), ("x", 1, 3), (None, None, 5), (None, 4, 6)]
    df = spark.createDataFrame(rows, "k string, v int, w int")
    got = {r["k"]: (r["v"], r["w"]) for r in keep_first(df, ["k"], ["v"]).collect()}
    assert got == {"x": (1, 3), None: (4, 6)}


def test_keep_latest_takes_the_greatest_order_then_the_rest(spark):
    rows = [("x", 1, 10.0), ("x", 2, 5.0), ("x", 2, 7.0), ("y", 1, 1.0), ("y", 1, 1.0)]
    df = spark.createDataFrame(rows, "k string, t int, v double")
    got = {r["k"]: (r["t"], r["v"]) for r in keep_latest(df, ["k"], ["t"]).collect()}
    assert got == {"x": (2, 7.0), "y": (1, 1.0)}


def test_quarantine_names_the_first_rule_each_row_breaks(spark):
    import datetime as dt

    from tickerbook.operators.cleaning import quarantine_invalid_prices
    from tickerbook.schemas import PRICE_HISTORY

    day, ts, nan = dt.date(2024, 1, 2), dt.datetime(2024, 1, 3), float("nan")
    rows = [
        (1, " \t", day, 1.0, 1.0, 1.0, 1.0, 1, ts),
        (2, "AAA", None, 1.0, 1.0, 1.0, 1.0, 1, ts),
        (3, "ABCDEFGHIJK", day, None, 1.0, 1.0, 1.0, 1, ts),
        (4, "BBB", day, nan, 1.0, 1.0, 1.0, 1, ts),
        (5, "CCC", day, 2.0, 1.0, 1.0, 1.0, 1, ts),
        (6, " CCC ", day, 1.0, 1.0, 1.0, 1.0, 1, ts),
        (7, "DDD", day, 1.0, 1.0, 1.0, 1.0, 1, ts),
        (8, "DDD", day, 1.0, 1.0, 1.0, 1.0, 1, ts),
    ]
    got = {r["id"]: r["reason"] for r in quarantine_invalid_prices(spark.createDataFrame(rows, PRICE_HISTORY)).collect()}
    assert got == {1: "null_key", 2: "null_key", 3: "ticker_too_long", 4: "no_open", 5: "duplicate_key", 8: "duplicate_key"}


def test_ranks_stay_unique_on_many_rows_with_further_columns(spark):
    rows = spark.range(200_000, numPartitions=8).select((F.col("id") * 7919 % 200_000).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("note"))
    ranked = global_rank(rows, [F.col("k")])
    assert ranked.where("rank != k + 1").count() == 0
