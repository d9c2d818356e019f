"""Near-duplicate documents by SimHash, searched with a generalised pigeonhole.

Two fingerprints that differ in at most ``max_bits`` bits are linked. The 64
bits are dealt into partitions, correlated bits together, and partition i gets
a threshold t_i of its own (-1: not searched). If the t_i + 1 add up to
``max_bits`` + 1, every link differs in at most t_i bits inside some partition,
so it is enough to compare fingerprints that meet there. Thresholds and the
number of partitions are chosen by dynamic programming on the expected number
of rows and comparisons, which follows from how often each bit is set.

Equal fingerprints are one node; comparisons yield a spanning forest per group
instead of all its pairs, and large groups are compared in blocks.

Null and empty texts have fingerprint zero. Repeated rows are linked like any
other documents; a component whose ids are all null has a null id.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.graph import connected_components, stored

BITS = 64
SEED = 42
#: Shingles counted at a time, which bounds the memory for a very long text.
AT_ONCE = 1 << 15
#: Fingerprints of one group that a task compares at once; larger groups are split.
BLOCK = 2048
#: Cost of a shuffled row, in comparisons.
ROW_COST = 500
#: Rows that one fingerprint may become in a partition; plans that need more are not considered.
MOST_PROBES = 1000


def fingerprint(text: str | None, words: int = 4) -> int:
    """The text's SimHash: bit i is set if it is set in over half the hashes of its word shingles."""
    parts = (text or "").encode("utf-8", "replace").lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return 0
    words = min(words, len(parts))
    total = len(parts) - words + 1
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, AT_ONCE):
        stop = min(start + AT_ONCE, total)
        shingles = map(b" ".join, zip(*[parts[start + k : stop + k] for k in range(words)], strict=True))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", stop - start)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", words: int = 4) -> DataFrame:
    """Replace the text by ``_fp``, its fingerprint as a signed long; other columns stay."""

    def run(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            made = pa.array((fingerprint(t.as_py(), words) for t in batch.column(at)), pa.int64())
            yield batch.set_column(at, "_fp", made)

    names = ["_fp" if c == text else c for c in docs.columns]
    kinds = ["bigint" if f.name == text else f.dataType.simpleString() for f in docs.schema]
    return docs.mapInArrow(run, ", ".join(f"`{n}` {k}" for n, k in zip(names, kinds, strict=True)))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and for each pair of bits how many have both set. One 64 x 64 table per task."""

    def run(batches):
        both = np.zeros((BITS, BITS))
        for batch in batches:
            fp = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(fp.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"at": np.arange(BITS * BITS), "n": both.ravel().astype(np.int64)})

    rows = prints.select("_fp").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect()
    both = np.zeros(BITS * BITS)
    for at, n in rows:
        both[at] = n
    return prints.count(), both.reshape(BITS, BITS)


def partition_bits(total: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into ``parts`` groups of near equal size, each around the bits most correlated with it."""
    p = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(total, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(total: int, both: np.ndarray, max_bits: int) -> list[tuple[list[int], int]]:
    """The cheapest partitions with their thresholds: pairs of (bits, threshold), those of -1 left out."""
    total = max(total, 1)
    p = np.diag(both) / total
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(1, max_bits + 2):
        groups = partition_bits(total, both, parts)
        plans = {0: (0.0, [])}  # thresholds plus one spent so far -> cost and choices
        for bits in groups:
            differ = np.array([1.0])  # chance that a pair of fingerprints differs in 0, 1, ... of these bits
            for b in bits:
                d = 2 * p[b] * (1 - p[b])
                differ = np.convolve(differ, [1 - d, d])
            grown: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, max_bits - spent + 1):
                    variants = sum(comb(len(bits), k) for k in range(t + 1))
                    if variants > MOST_PROBES:
                        break
                    rows = total * variants
                    more = cost + ROW_COST * rows + total * rows * differ[: t + 1].sum() / 2
                    if more < grown.get(spent + t + 1, (float("inf"),))[0]:
                        grown[spent + t + 1] = (more, [*chosen, (bits, t)])
            plans = grown
        best = min(best, plans.get(max_bits + 1, best), key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def probes(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """``part, key, _fp``: each fingerprint under every value within the threshold of its own bits, per partition."""
    flips, masks = [], []
    as_long = lambda bits: int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))
    for bits, threshold in plan:
        masks.append(as_long(bits))
        flips.append([as_long(c) for k in range(threshold + 1) for c in combinations(bits, k)])

    def values(part: int) -> Column:
        own = F.col("_fp").bitwiseAND(F.lit(masks[part]))
        flipped = F.array(*[F.lit(x).cast("long") for x in flips[part]])
        return F.transform(flipped, lambda x: F.struct(F.lit(part).alias("part"), own.bitwiseXOR(x).alias("key")))

    found = [values(part) for part in range(len(plan))]
    return prints.select("_fp", F.explode(F.concat(*found)).alias("p")).select("p.part", "p.key", "_fp")


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of a group which links can join: at most one for each."""
    links, rest = [], fps
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count((rest ^ one).view(np.uint64)) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(one), int(x)) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a, b``: links between distinct fingerprints (column _fp) that connect all that differ in few enough bits."""
    total, both = bit_statistics(prints)
    met = probes(prints, allocate(total, both, max_bits))
    crowded = met.groupBy("part", "key").count().where(f"count > {BLOCK}")
    # A crowded group is dealt into blocks, and each pair of blocks is compared by itself.
    crowded = crowded.select("part", "key", F.ceil(F.col("count") / (BLOCK // 2)).alias("blocks"))
    met = met.join(crowded, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("_fp"), F.col("blocks"))
    pair = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.least(own, o) * F.col("blocks") + F.greatest(own, o)
    )
    met = met.select("part", "key", F.explode(pair).alias("pair"), "_fp")

    def run(batches):
        held = None
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)])
            held = rows if held is None else np.concatenate([held, rows], axis=1)
            cuts = np.flatnonzero((held[:3, 1:] != held[:3, :-1]).any(0)) + 1
            if len(cuts):
                yield from _compare(held[:, : cuts[-1]], cuts[:-1], max_bits)
                held = held[:, cuts[-1] :]
        if held is not None:
            yield from _compare(held, np.array([], np.int64), max_bits)

    group = ["part", "key", "pair"]
    dealt = met.repartition(*group).sortWithinPartitions(*group)
    return dealt.selectExpr("cast(part as bigint) part", "key", "pair", "_fp").mapInArrow(run, "a bigint, b bigint")


def _compare(rows: np.ndarray, cuts: np.ndarray, max_bits: int):
    """Links within each group of sorted rows; ``cuts`` are the starts of all groups but the first."""
    starts, ends = np.concatenate([[0], cuts]), np.concatenate([cuts, [rows.shape[1]]])
    several = ends - starts > 1
    links = []
    for start, end in zip(starts[several], ends[several], strict=True):
        links += _forest(rows[3, start:end], max_bits)
    if links:
        a, b = zip(*links, strict=True)
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, fingerprint, component_id`` per document: the smallest key its links lead to, itself included."""
    prints = stored(fingerprints(docs.select(key, text), text, words), "fingerprints")
    nodes = prints.groupBy("_fp").agg(F.min(key).alias("first"))
    roots = connected_components(stored(near_links(nodes.select("_fp"), max_bits), "links"))
    nodes = nodes.join(roots.withColumnRenamed("node", "_fp"), "_fp", "left").withColumn("root", F.coalesce("root", "_fp"))
    nodes = stored(nodes, "nodes")
    least = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    nodes = stored(nodes.join(least, "root").select("_fp", "component_id"), "components")
    return prints.join(nodes, "_fp").select(
        key, F.lower(F.lpad(F.hex("_fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the near copies among all documents, by four-word shingles and at most four differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
