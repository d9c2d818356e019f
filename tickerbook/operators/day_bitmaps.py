"""Missing price ranges from bitmaps of days, without joining ticker-days.

A ticker's days are kept as 64-bit words, one bit per calendar day. Spark ORs
the bits of the days on which a price is expected and of those on which one is
stored before anything is shuffled, so only one row per ticker and 64 days
travels, however many bars there are or how often they repeat. What is expected
and not stored is then plain bit arithmetic, and so are the first and last days
of its ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_DAYS = 64


def _shift(how: str, value: Column, by: Column) -> Column:
    return F.call_function(how, value, by)


def missing_words(expected: DataFrame, present: DataFrame) -> DataFrame:
    """``ticker, word, missing``: the days of each word that are in ``expected`` and not in ``present``.

    Both tables have ``ticker`` and ``date``; repeated rows count once, and rows
    without a ticker or date take no part. Bit b of word w is the day 64 * w + b
    after 1970-01-01. Words without a missing day are left out.
    """
    day, none = F.unix_date("date"), F.lit(0).cast("bigint")
    place = F.pmod(day, F.lit(WORD_DAYS))
    bit = _shift("shiftleft", F.lit(1).cast("bigint"), place)
    word = ((day - place) / WORD_DAYS).cast("int")

    def marked(rows: DataFrame, wanted: Column, stored: Column) -> DataFrame:
        known = rows.where(F.col("ticker").isNotNull() & F.col("date").isNotNull())
        return known.select("ticker", word.alias("word"), wanted.alias("wanted"), stored.alias("stored"))

    words = marked(expected, bit, none).union(marked(present, none, bit)).groupBy("ticker", "word")
    missing = F.bit_or("wanted").bitwiseAND(F.bitwise_not(F.bit_or("stored")))
    return words.agg(missing.alias("missing")).where("missing != 0")


def word_ranges(words: DataFrame, min_days: int = 2) -> DataFrame:
    """The runs of at least ``min_days`` consecutive days in the words, across their borders.

    A day starts a run if the day before it is not missing, and ends one if the
    day after it is not. A ticker has as many starts as ends, and the n-th start
    belongs to the n-th end.
    """
    in_order = Window.partitionBy("ticker").orderBy("word")
    last_bit = F.shiftrightunsigned(F.lag("missing").over(in_order), WORD_DAYS - 1)
    first_bit = F.shiftleft(F.lead("missing").over(in_order), WORD_DAYS - 1)
    beside = words.select(
        "ticker",
        "word",
        "missing",
        F.when(F.lag("word").over(in_order) == F.col("word") - 1, last_bit).otherwise(0).alias("before"),
        F.when(F.lead("word").over(in_order) == F.col("word") + 1, first_bit).otherwise(0).alias("after"),
    )
    missing = F.col("missing")
    starts = missing.bitwiseAND(F.bitwise_not(F.shiftleft(missing, 1).bitwiseOR(F.col("before"))))
    ends = missing.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(missing, 1).bitwiseOR(F.col("after"))))
    bits = F.sequence(F.lit(0), F.lit(WORD_DAYS - 1))

    def days(mask: str) -> Column:
        is_set = lambda b: _shift("shiftright", F.col(mask), b).bitwiseAND(F.lit(1).cast("bigint")) == 1
        return F.transform(F.filter(bits, is_set), lambda b: F.col("word") * WORD_DAYS + b)

    edges = beside.select("ticker", "word", starts.alias("starts"), ends.alias("ends"))
    # A ticker's runs are at most half the days of the window.
    runs = (
        edges.select("ticker", days("starts").alias("first"), days("ends").alias("last"))
        .groupBy("ticker")
        .agg(*[F.sort_array(F.flatten(F.collect_list(c))).alias(c) for c in ("first", "last")])
        .select("ticker", F.explode(F.arrays_zip("first", "last")).alias("run"))
    )
    return runs.select(
        "ticker",
        F.date_from_unix_date("run.first").alias("first_missing_date"),
        F.date_from_unix_date("run.last").alias("last_missing_date"),
        (F.col("run.last") - F.col("run.first") + 1).cast("bigint").alias("missing_count"),
    ).where(F.col("missing_count") >= min_days)
