"""Near copies, packing, shards and top-k against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickerbook.llm import packing, sharding, simhash, topk
from tickerbook.llm.graph import connected_components


def _roots(nodes, links):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_long_paths_and_hubs(spark):
    draw = random.Random(2)
    path = [(i, i + 1) for i in range(60)]
    hub = [(1000, 1000 + i) for i in range(1, 50)]
    loose = [(draw.randrange(2000, 2080), draw.randrange(2000, 2080)) for _ in range(50)]
    links = [*path, *hub, *loose, (5, 5)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = [(a, b) for a, b in links if a != b]
    assert found == _roots({n for link in linked for n in link}, linked)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_equal_all_pairs(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS")]
    for group in range(12):
        text = [draw.choice(words) for _ in range(200)]
        for _ in range(6):
            copy = list(text)
            copy[draw.randrange(200)] = draw.choice(words)
            rows.append((len(rows), " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {i: simhash.fingerprint(t) & (2**64 - 1) for i, t in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == _roots(prints, links)
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_a_crowded_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    prints = [(i << 20) | 7 for i in range(64)]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "_fp long"), 1).collect()
    assert set(_roots(prints, [tuple(x) for x in links]).values()) == {7}


def test_every_plan_of_partitions_covers_all_links():
    both = np.full((64, 64), 250.0)
    np.fill_diagonal(both, 500)
    for total in (1000, 10**7, 10**10):
        plan = simhash.allocate(total, both * total / 1000, 4)
        assert sum(t + 1 for _, t in plan) == 5
        bits = [b for part, _ in plan for b in part]
        assert len(bits) == len(set(bits))


@pytest.mark.parametrize("length", [10, 50])
def test_sequences_hold_every_piece_once(length):
    draw = np.random.default_rng(length)
    sizes = draw.integers(1, length + 1, 500)
    packed = list(packing.best_two_fit(sizes, length))
    assert sorted(i for p in packed for i in p) == list(range(500))
    assert all(sizes[p].sum() <= length for p in packed)
    assert len(packed) <= 1.1 * sizes.sum() / length + 1


def test_a_smallest_piece_gives_way_to_two_that_fit_better():
    packed = list(packing.best_two_fit(np.array([6, 3, 2, 2]), 10))
    assert sorted(map(len, packed)) == [1, 3]  # 6 + 3 leaves a gap of 1, 6 + 2 + 2 none


def test_documents_are_cut_only_where_they_are_too_long(spark):
    assert list(packing.cut(10, 4)) == [(0, 2), (2, 4), (6, 4)] and list(packing.cut(4, 4)) == [(0, 4)]
    docs = spark.createDataFrame([(1, None), (2, "a b " * 20), (2, "a b " * 20), (3, "x")], "doc_id long, text string")
    rows = packing.packed_sequences(docs, length=16).collect()
    assert [(r.start, r.length) for r in rows if r.doc_id == 1] == [(0, 1)]
    taken = {(r.sequence_id, r.offset + k) for r in rows for k in range(r.length)}
    assert len(taken) == sum(r.length for r in rows)
    assert packing.packed_sequences(docs.limit(0)).count() == 0


def test_a_new_shard_only_receives_rows(spark):
    tree = sharding.even_tree(2, 2, 2)
    keys = spark.range(4000)
    from pyspark.sql import functions as F

    rows = keys.select("id", sharding.shard_of(F.col("id"), tree).alias("a"), sharding.shard_of(F.col("id"), sharding.grown(tree)).alias("b"))
    rows = rows.collect()
    assert {r.b for r in rows if r.a != r.b} == {8}
    sizes = np.bincount([r.a for r in rows])
    assert len(sizes) == 8 and sizes.min() > 350 and sizes.max() < 650


def test_slots_have_no_gaps_even_if_all_rows_share_a_key(spark):
    rows = [(None, 0)] * 3 + [(7, 1)] * 40 + [(i, 1) for i in range(9)]
    placed = spark.createDataFrame(rows, "doc_id long, shard int").repartition(5)
    slots = sharding.number_slots(placed).collect()
    for shard, n in ((0, 3), (1, 49)):
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(n))


def test_top_k_equals_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 50)
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in draw.normal(0, 0.1, 12)]) for i in range(200)]
    rows += [(300 + i, rows[40][1]) for i in range(30)]  # ties
    rows += [(400, None), (401, [float("nan")] * 12), (402, [None, 1.0]), (403, [0.5])]
    vectors = topk.quantize(spark.createDataFrame(rows, "vec_id long, e array<double>"), "vec_id", "e")
    held = {r.id: np.array([*r.v, *[0] * (12 - len(r.v))]) for r in vectors.collect()}
    assert len(held) == 231
    found = topk.top_k(vectors.where("id % 40 = 0"), vectors, 5).collect()
    expected = set()
    for q in (i for i in held if i % 40 == 0):
        best = sorted((-int(held[q] @ v), i) for i, v in held.items() if i != q)[:5]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {tuple(r) for r in found} == expected


def test_top_k_gives_each_id_one_rank(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 50)
    draw = np.random.default_rng(8)
    rows = [(i, draw.integers(-9, 10, 12).tolist()) for i in range(120)]
    rows += rows[:60]  # repeated rows
    rows += [(i, draw.integers(-9, 10, 12).tolist()) for i in range(0, 120, 5) for _ in range(3)]  # ids with several vectors
    vectors = spark.createDataFrame(rows, "id long, v array<int>")
    found = topk.top_k(vectors.where("id % 20 < 2"), vectors, 6).collect()
    score = {}
    for q, a in rows:
        for i, b in rows:
            if q % 20 < 2 and i != q:
                score[q, i] = max(score.get((q, i), -(10**9)), int(np.dot(a, b)))
    expected = set()
    for q in {q for q, _ in score}:
        best = sorted((-s, i) for (own, i), s in score.items() if own == q)[:6]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
