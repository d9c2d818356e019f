"""The draw of target-like documents against a plain Python version."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tickerbook.llm.resampling import kth_smallest, resample

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def expected(docs, target, percent, least_words, buckets, longest_run, seed):
    """Rows (id, features, weight, score, rank), those of equal score and id in any order."""

    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    size, size_wanted = corpus.total(), wanted.total()
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1.0) * (size + buckets) / ((corpus[b] + 1.0) * (size_wanted + buckets))))
        for b in range(buckets)
    ]
    rows = []
    for doc_id, text in docs:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found)
        drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return [tuple(row[:5]) for row in rows]


def check(spark, docs, target, **options):
    df = spark.createDataFrame([(i, t, "x", -1.0) for i, t in docs], "doc_id long, text string, key string, score double")
    found = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), **options).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected(docs, target, **options), key=repr)
    return found


def test_the_draw_equals_the_plain_version(spark):
    draw = random.Random(5)
    words = ["Bond", "yield", "rate9", "straße", "ÉCU", "a-b", "x_y", " ", "9"]
    text = lambda n: " ".join(draw.choices(words, k=n))
    docs = [(i, text(draw.randint(0, 30))) for i in range(300)]
    docs += [(None, text(25)), (None, ""), (500, None), (501, text(20_000)), (502, "!?"), *docs[:40]]
    target = [text(9), None, ""]
    found = check(spark, docs, target, percent=30, least_words=5, buckets=50, longest_run=2, seed=1)
    assert sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 1 + sum(r["rank"] is not None for r in found)))
    check(spark, docs, [], percent=100, least_words=0, buckets=7, longest_run=1, seed=2)


def test_small_tables(spark):
    options = dict(percent=10, least_words=1, buckets=10, longest_run=1, seed=3)
    assert check(spark, [], ["a"], **options) == []
    check(spark, [(1, "a b"), (2, "a")], ["a"], **options)


def test_search_finds_every_place(spark):
    values = [(v, i) for i, v in enumerate([5, 5, 5, -1, 0, 7, 7, None] * 40)]
    rows = spark.createDataFrame([(v,) for v in values], "v struct<a: long, b: long>").cache()
    ordered = sorted(values, key=lambda v: (v[0] is not None, v[0] or 0, v[1]))  # nulls come first
    for k in (1, 2, 100, 319, 320):
        assert tuple(spark.range(1).select(F.inline(F.array(kth_smallest(rows, "v", k)))).first()) == ordered[k - 1]
    assert kth_smallest(rows, "v", 0) is None and kth_smallest(rows, "v", 321) is None
