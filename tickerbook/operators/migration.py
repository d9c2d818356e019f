"""Loading the bars of an older store, with an account of every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.functions.text import ticker_key
from tickerbook.operators.backfill import MAX_TICKER_LENGTH
from tickerbook.operators.cleaning import typed_prices
from tickerbook.operators.common import usable
from tickerbook.operators.review import outlier_issue

#: Outcomes of rows that break a rule of the price table; they are not loaded.
BROKEN = ("null_key", "ticker_too_long", "no_open", "outlier")


def migration_outcomes(legacy: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``legacy``, typed, each with the first ``outcome`` that applies.

    ``stored`` has the keys of stored bars with an open. Of several rows for one
    key that could be loaded the one created last is, then the one with the larger id.
    """
    rule = (
        F.when(ticker_key("ticker").isNull() | F.col("date").isNull(), "null_key")
        .when(F.length(ticker_key("ticker")) > MAX_TICKER_LENGTH, "ticker_too_long")
        .when(~usable("open"), "no_open")
        .when(outlier_issue().isNotNull(), "outlier")
    )
    typed = typed_prices(legacy.withColumn("_rule", rule), "dash", ("_rule",))
    held = stored.select("ticker", "date").distinct().withColumn("_held", F.lit(True))
    able = typed.where("_rule IS NULL").join(held, ["ticker", "date"], "left")
    chosen = able.where("_held IS NULL").groupBy("ticker", "date").agg(F.max(F.struct("created_at", "id")).alias("_best"))
    judged = able.join(chosen, ["ticker", "date"], "left").withColumn(
        "outcome", F.when(F.col("_held"), "already_stored").when(F.col("id") == F.col("_best.id"), "loaded").otherwise("repeated")
    )
    broken = typed.where("_rule IS NOT NULL").withColumn("outcome", F.col("_rule"))
    return broken.drop("_rule").unionByName(judged.drop("_rule", "_held", "_best"))
