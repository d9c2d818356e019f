"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerbook.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns a, b): root is the smallest node reachable.

    Alternates the large-star and small-star steps: each node hands its larger,
    then its smaller neighbours to the smallest node it knows, until nothing
    changes, which takes about the logarithm of the longest path. Minima are
    written before they are joined, so adaptive execution can split the rows of
    a node with very many links. Links to itself or with a null end are ignored.
    """
    links = links.select("a", "b").where("a != b")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "least")
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = written(larger.where("a != b").distinct(), "larger")

        # Every link now leads from a node to a smaller one.
        least = written(larger.groupBy("a").agg(F.min("b").alias("m")), "least")
        handed = larger.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(handed.where("a != b").union(least).distinct(), "smaller")

        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select("b", "b").distinct())
        seen = now
