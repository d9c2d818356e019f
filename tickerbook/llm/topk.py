"""Exact top-k search by inner product with MaxScore.

Vectors of small integers are treated like documents of weighted terms: a term
is a dimension together with a sign. For each query, a term's bound is the most
it can add to any score in the shard. The terms whose bounds together stay below
the k-th best score so far are non-essential: a row that has only those cannot
win. So the essential terms are summed for all rows, and the others only looked
up for rows that can still compete. Shards are searched independently,
each block of queries against each, and their best rows are merged.

Null vectors, and those with a null or non-finite component, take no part. A
vector shorter than others counts as zero beyond its end. Ties go to the smaller
id; rows with the query's own id are left out.

Repeated rows count once. An id with several different vectors stands for all of
them: two ids score the largest product of any of their vectors, and each id
takes one rank.

Scores are exact where the largest components cannot lead beyond 64 bits; elsewhere
they are compared as doubles and given as the nearest number that fits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a shard and queries of a block, which bound what one task holds.
SHARD_ROWS = 8192
QUERY_ROWS = 8192
#: Terms looked up between two tests of whether a row still competes.
PROBED = 8


def quantize(df: DataFrame, key: str, vector: str, scale: float = 64.0) -> DataFrame:
    """``id, v``: each finite vector with its components times ``scale``, rounded down."""
    double = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.transform(double, lambda x: F.floor(x * scale)).alias("v")
    )


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of column v as rows, filled up with zeros."""
    column = table.column("v").combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Shard:
    """Rows of vectors, by dimension. Few components are zero, so a term's postings are a whole column."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, number: type = np.float64):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T, number)
        self.most = np.maximum(self.columns.max(1), 0)
        self.least = np.maximum(-self.columns.min(1), 0)
        self.vectors_per_id = int(np.unique(ids, return_counts=True)[1].max())

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best ids and their scores, best first."""
        ids_wanted, k = k, (k - 1) * self.vectors_per_id + 1  # so many rows hold k ids at least
        query = query.astype(self.columns.dtype)
        bounds = np.abs(query) * np.where(query < 0, self.least, self.most)
        terms = np.argsort(-bounds, kind="stable")
        left = np.append(np.cumsum(bounds[terms][::-1])[::-1], 0)  # what the terms from here on can add

        # The rows strongest in the first terms are scored outright, for a first k-th best score.
        lead = query[terms[:PROBED]] @ self.columns[terms[:PROBED]]
        first = np.argpartition(-lead, min(4 * k, len(lead) - 1))[: 4 * k + 1]
        first = first[self.ids[first] != own]
        scores = query @ self.columns[:, first]
        enough = np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf

        # From here on, the terms together cannot lift a row without the others into the best k.
        essential = max(int(np.argmax(left < enough)) if left[-1] < enough else len(terms), PROBED)
        scores = lead + query[terms[PROBED:essential]] @ self.columns[terms[PROBED:essential]]
        able = (scores + left[min(essential, len(terms))] >= enough) & (self.ids != own)
        rows, scores = np.flatnonzero(able), scores[able]
        for at in range(essential, len(terms), PROBED):
            some = terms[at : at + PROBED]
            scores = scores + query[some] @ self.columns[np.ix_(some, rows)]
            able = scores + left[min(at + PROBED, len(terms))] >= enough
            rows, scores = rows[able], scores[able]
        best = np.lexsort((self.ids[rows], -scores))[:k]
        best = best[np.sort(np.unique(self.ids[rows[best]], return_index=True)[1])][:ids_wanted]
        return self.ids[rows[best]], _whole(scores[best])


def _whole(scores: np.ndarray) -> np.ndarray:
    """Scores as 64-bit integers."""
    if scores.dtype == np.int64:
        return scores
    return np.where(np.abs(scores) < 2.0**63, scores, 0).astype(np.int64) + np.where(scores >= 2.0**63, 2**63 - 1, 0) + np.where(
        scores <= -(2.0**63), -(2**63), 0
    )


def _number_type(asked: np.ndarray, held: np.ndarray) -> type:
    """Doubles, which are fastest, while they hold every possible score exactly; else 64-bit integers if those do."""
    largest = sum(int(a) * int(b) for a, b in zip(np.abs(asked).max(0), np.abs(held).max(0)))
    return np.int64 if 2**53 <= largest < 2**63 else np.float64


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k best of ``rows`` for each query; both have columns id and v."""
    queries, rows = queries.select("id", "v").distinct(), rows.select("id", "v").distinct()
    n_rows, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    n_queries = queries.count()
    shards, blocks = -(-n_rows // SHARD_ROWS) or 1, -(-n_queries // QUERY_ROWS) or 1
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = queries.select("id", "v", deal(blocks).alias("block"), every(shards, "shard"))
    right = rows.select("id", "v", deal(shards).alias("shard"), every(blocks, "block"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            queries, vectors = _matrix(asked, width), _matrix(held, width)
            shard = Shard(held.column("id").to_numpy(), vectors, _number_type(queries, vectors))
            for own, query in zip(asked.column("id").to_numpy(), queries, strict=True):
                ids, scores = shard.search(own, query, k)
                found.append(np.stack([np.full(len(ids), own), ids, scores]))
        table = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        # All vectors of an id meet here: of each pair of ids the best score stays.
        table = table[:, np.lexsort((-table[2], table[1], table[0]))]
        table = table[:, np.append(True, (np.diff(table[:2]) != 0).any(0))[: table.shape[1]]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, table), strict=True)))

    key = ["shard", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings closest to every twentieth one, among all others."""
    rows = quantize(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "vec_id", "embedding")
    return top_k(rows.where("id % 20 = 0"), rows, 20)
