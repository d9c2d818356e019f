"""Drawing the documents that look most like a target collection.

Every word, or run of words, falls into one of a fixed number of buckets. A
bucket's gain is the logarithm of how much more common it is in the target than
in the corpus, and a document's weight is the sum of its words' gains. Adding a
Gumbel-distributed number to each weight and keeping the highest scores draws
documents without replacement with chances in proportion to the exponential of
their weights.

The draw is a distributed quickselect: random keys cut the rows still in question,
exact counts of the rows above, at and below each cut tell between which two the
last winner lies, and the search goes on there. Only winners are sorted.

Null texts have no words. A null id draws its number like an empty one and comes
last among equal scores; repeated rows take a rank each.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.batches import add_columns
from tickerbook.llm.graph import stored
from tickerbook.operators.common import global_rank

#: ASCII letters in lower case, digits and all bytes of other characters form words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Random keys per step of the search.
PIVOTS = 31


def word_buckets(text: bytes | None, buckets: int, longest_run: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``longest_run`` words."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs = list(words)
    for length in range(2, longest_run + 1):
        runs += map(b" ".join, zip(*(words[at:] for at in range(length))))
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets


def bucket_counts(df: DataFrame, buckets: int, longest_run: int = 1, text: str = "text") -> np.ndarray:
    """How often the texts' runs of words fall into each bucket; counted in the tasks, one row a bucket from each."""

    def tally(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column(0):
                total += np.bincount(word_buckets(value.as_py(), buckets, longest_run)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = df.select(F.encode(text, "UTF-8").alias("text")).mapInArrow(tally, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row a bucket
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of its share in the target over that in the corpus, rounded down.

    Every bucket counts once more than it was seen.
    """
    buckets, in_corpus, in_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = (target + 1.0) * (in_corpus + buckets) / ((corpus + 1.0) * (in_target + buckets))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def add_weights(df: DataFrame, gains: np.ndarray, longest_run: int = 1, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features."""

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [word_buckets(t.as_py(), len(gains), longest_run) for t in batch.column("_bytes")]
        rows = [(words, len(at), int(gains[at].sum())) for words, at in found]
        return [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3

    added = {"n_words": "long", "n_features": "long", "weight": "long"}
    return add_columns(df.withColumn("_bytes", F.encode(text, "UTF-8")), added, score).drop("_bytes")


def gumbel_noise(key: str, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number, rounded down; it depends on the key and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def kth_smallest(rows: DataFrame, order: str, k: int) -> Column | None:
    """The ``k``-th smallest value of a column of structs of whole numbers, different in each row.

    Each step draws random rows of those still in question as pivots and counts
    the others between them, so that about a thirtieth stays in question. None
    if there are fewer than ``k`` rows, or ``k`` is 0.
    """
    low = high = None
    for step in count():
        inside = rows if low is None else rows.where(F.col(order) > low)
        inside = inside if high is None else inside.where(F.col(order) < high)
        drawn = inside.select(order).orderBy(F.xxhash64(F.lit(step), order), order).limit(PIVOTS).orderBy(order)
        pivots = [F.struct(*[F.lit(n).cast("long") for n in row[0]]) for row in drawn.collect()]
        if not pivots or k < 1:
            return None
        # Rows below the first pivot have place 0, the pivot itself 1, those up to the second one 2, and so on.
        reached = F.filter(F.array(*pivots), lambda pivot: pivot <= F.col(order))
        place = 2 * F.size(reached) - F.exists(reached, lambda pivot: pivot == F.col(order)).cast("int")
        counts = dict(inside.groupBy(place.alias("place")).count().collect())
        passed = np.cumsum([counts.get(i, 0) for i in range(2 * len(pivots) + 1)]).tolist()
        if k > passed[-1]:
            return None
        found = bisect_left(passed, k)
        if found % 2:
            return pivots[found // 2]
        k -= passed[found - 1] if found else 0
        low = pivots[found // 2 - 1] if found else low
        high = pivots[found // 2] if found // 2 < len(pivots) else high


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    buckets: int = 10_000,
    longest_run: int = 1,
    seed: int = 2024,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Rank the drawn ``percent`` of the documents with at least ``least_words`` words; the others' rank is null.

    Returns ``key, n_features, weight, score, rank`` for every document. Both
    tables have the column ``text``, and ids are whole numbers. An empty target
    makes words that are rare in the corpus count most.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest_run, text), bucket_counts(target, buckets, longest_run, text))
    weighed = add_weights(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), gains, longest_run).drop("text")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise("key", seed))
    # The highest score first, then the smaller id, null ids last, then repeated rows in any order.
    place = [-F.col("score"), F.isnull("key"), F.col("key"), F.monotonically_increasing_id()]
    order = F.struct(*[part.cast("long").alias(name) for name, part in zip("abcd", place)])
    rows = stored(scored.withColumn("order", order), "scored")

    able = F.col("n_words") >= least_words
    last = kth_smallest(rows.where(able), "order", percent * rows.where(able).count() // 100)
    drawn = F.lit(False) if last is None else able & (F.col("order") <= last)
    winners = global_rank(rows.where(drawn), [F.col("order")], dtype="long")
    ranked = winners.unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", "rank")


def draw_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents that is most like the benchmark's texts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return resample(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
