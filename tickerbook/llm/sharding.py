"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws an exponential waiting time from a hash of the
row's key and the child's name, divided by the child's weight, and the shortest
wait wins; so a child receives rows in proportion to its weight. Draws depend on
nothing else, so a changed weight moves rows only into or out of the subtree it
belongs to. A tree grows by a region of its own for each new shard, which then
only receives rows: no row moves between shards that were there before.

Rows with a null key go to one shard, chosen like any other. Null texts have no
bytes. Repeated rows take a slot each.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerbook.llm.graph import stored


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 4, racks: int = 2, shards: int = 5) -> list[Shard]:
    """Shards of equal weight, numbered from 0, in racks and regions of equal size."""
    return [
        Shard(f"region {n // (racks * shards)}", f"rack {n // shards}", n) for n in range(regions * racks * shards)
    ]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own."""
    n = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region of {n}", f"rack of {n}", n, weight)]


def _draw(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the shortest wait; a tie goes to the smaller value."""
    waits = []
    for name, (weight, value) in children.items():
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        waits.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("wait"), value.alias("value")))
    return F.array_min(F.array(*waits))["value"] if len(waits) > 1 else waits[0]["value"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key, as one expression."""
    racks, regions = defaultdict(list), defaultdict(dict)
    for s in tree:
        if s.weight <= 0:
            raise ValueError(f"shard {s.number} has no weight")
        racks[s.region, s.rack].append(s)
    for (region, rack), members in racks.items():
        regions[region][rack] = members

    def descend(names: list[str], chosen: Column, below) -> Column:
        found = F.lit(None).cast("int")
        for i, name in enumerate(names):
            found = F.when(chosen == i, below(name)).otherwise(found)
        return found

    def weight(members: list[Shard]) -> float:
        return sum(s.weight for s in members)

    def in_rack(region: str, rack: str) -> Column:
        return _draw(key, {f"{region}/{rack}/{s.number}": (s.weight, F.lit(s.number)) for s in regions[region][rack]})

    def in_region(region: str) -> Column:
        names = list(regions[region])
        draws = {f"{region}/{r}": (weight(regions[region][r]), F.lit(i)) for i, r in enumerate(names)}
        return descend(names, _draw(key, draws), lambda rack: in_rack(region, rack))

    names = list(regions)
    draws = {r: (sum(map(weight, regions[r].values())), F.lit(i)) for i, r in enumerate(names)}
    return descend(names, _draw(key, draws), in_region)


def number_slots(placed: DataFrame, shard: str = "shard", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Number the rows of each shard from 0 without gaps, as ``slot``.

    Rows are numbered within the part of a shard that one task wrote, then moved
    up by the size of the earlier parts; no task sees a whole shard.
    """
    parts = stored(placed.withColumn("_part", F.spark_partition_id()), "placed")
    sizes = parts.groupBy(shard, "_part").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(shard, "_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*order)) - 1
    numbered = parts.withColumn("_within", within).join(starts, [shard, "_part"])
    return numbered.select(*placed.columns, (F.col("_start") + F.col("_within")).alias("slot"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 40 shards by its id, and say where it would be with one more shard."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tree = even_tree()
    body = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grown(tree)).alias("grown_shard"),
    )
    return number_slots(placed, order=("doc_id", "text_crc32", "size")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
