"""Toxicity scores from a small convolutional text classifier.

Words are hashed to embeddings; filters of several widths slide over the whole
text, and each filter's largest answer goes into a logistic layer. A bucket
belongs to one word of the training texts, the most telling one, and remembers
its hash, so that unknown words are not mistaken for it. Spark hashes the words and scores the texts; the network is trained in numpy on a bounded
sample of labelled documents. A filter's answer is a sum over its places, so
for scoring each place is looked up in a table made once per model.

Scores are calibrated by language, as seen from a text's function words, so
that the same threshold fits each. A null text counts as empty; empty texts get
the score of a text without words. Labels other than 0 and 1 teach nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.batches import add_columns
from tickerbook.llm.language import held_out
from tickerbook.llm.quality import STOP_WORDS

BUCKETS = 1 << 18
SIZE = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: Labelled documents learned from, at most about so many.
LEARNED_TEXTS = 8_000
#: Their characters together, about; a text with over a hundredth of these teaches nothing.
LEARNED_CHARACTERS = 24_000_000
#: Scores from here on count as toxic.
THRESHOLD = 0.3
#: A language needs so many toxic and so many other examples for a threshold of its own.
OWN_EXAMPLES = 30
LANGUAGES = sorted(STOP_WORDS)


#: The hash of an empty place, and of no word.
EMPTY = -(1 << 31)


def hashed_words(text: Column) -> Column:
    """The hashes of the text's words, in order, then empty places for the widest filter."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+")
    hashes = F.transform(words, lambda w: (F.crc32(w.cast("binary")) + EMPTY).cast("int"))
    return F.concat(hashes, F.array(*[F.lit(EMPTY)] * (max(WIDTHS) - 1)))


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of all texts in one array, and where each text's words start and end."""
    offsets = column.offsets.to_numpy().astype(np.int64)
    words = column.values.to_numpy(zero_copy_only=False)[offsets[0] : offsets[-1]]
    return words, offsets[:-1] - offsets[0], offsets[1:] - offsets[0] - max(WIDTHS) + 1


@dataclass
class Network:
    """Embeddings with the hash that owns each (the last is for all others), filters by width, and the logistic layer."""

    owners: np.ndarray
    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    #: Per language, the answer at which the score reaches the threshold.
    cuts: list[float] = field(default_factory=lambda: [0.0] * (len(LANGUAGES) + 1))

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        own = hashes & (BUCKETS - 1)
        return np.where(self.owners[own] == hashes, own, BUCKETS)

    def tables(self) -> dict[int, list[np.ndarray]]:
        """For each width and place, what each bucket adds to the filters there."""
        return {w: [self.embeddings @ f[i * SIZE : (i + 1) * SIZE] for i in range(w)] for w, f in self.filters.items()}


def pooled(tables: dict[int, list[np.ndarray]], words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The largest answer of each filter in each text, at least 0."""
    bounds, out = np.stack([starts, ends], axis=1).ravel(), []
    for width, places in tables.items():
        answers = places[0][words]
        for i in range(1, width):
            answers[:-i] += places[i][words[i:]]
        out.append(np.maximum.reduceat(answers, bounds, axis=0)[::2])
    return np.maximum(np.concatenate(out, axis=1), 0)


_FUNCTION_WORDS = [np.array([crc32(w.encode()) + EMPTY for w in STOP_WORDS[n]]) for n in LANGUAGES]


def spoken(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The language with most function words in each text; the number of languages where there are none."""
    counts = []
    for own in _FUNCTION_WORDS:
        before = np.append(0, np.cumsum(np.isin(hashes, own)))
        counts.append(before[ends] - before[starts])
    counts = np.stack(counts)
    return np.where(counts.any(0), counts.argmax(0), len(LANGUAGES))


def _association(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words, and how surely each goes with the label: the signed root of its likelihood ratio."""
    known, at = np.unique(hashes, return_inverse=True)
    with_it = np.zeros((2, len(known)))
    for start, end, label in zip(starts, ends, toxic, strict=True):
        with_it[label, np.unique(at[start:end])] += 1
    totals = np.bincount(toxic, minlength=2).reshape(2, 1)
    expected = np.maximum(with_it.sum(0) * totals / totals.sum(), 1e-9)
    ratio = 2 * (with_it * np.log(np.maximum(with_it, 1e-9) / expected)).sum(0)
    return known, np.sqrt(np.maximum(ratio, 0)) * np.sign(with_it[1] - expected[1])


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> Network:
    """Fit the network to hashed texts and their labels.

    A first network learns from three quarters of the texts, and its answers to
    the others set the cuts. The one returned has learned from all texts, since
    rare words may occur in a few of them only.
    """
    hashes, starts, ends = _flat(texts)
    checks = np.random.default_rng(seed).permutation(len(toxic)) % 4 == 0
    held = np.flatnonzero(checks)
    cuts = None
    if len(set(toxic[~checks].tolist())) == 2:
        net = _fit(hashes, starts, ends, toxic, np.flatnonzero(~checks), seed)
        answers = pooled(net.tables(), net.buckets(hashes), starts[held], ends[held]) @ net.weights + net.bias
        languages = spoken(hashes, starts[held], ends[held])
        overall = _cut(answers, toxic[held])
        cuts = [overall] * (len(LANGUAGES) + 1)
        for i in range(len(cuts)):
            own = languages == i
            if min(toxic[held][own].sum(), (1 - toxic[held][own]).sum()) >= OWN_EXAMPLES:
                cuts[i] = _cut(answers[own], toxic[held][own])
        del net
    final = _fit(hashes, starts, ends, toxic, np.arange(len(toxic)), seed)
    final.cuts = cuts or final.cuts
    return final


def _fit(
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    toxic: np.ndarray,
    learned: np.ndarray,
    seed: int,
    epochs: int = 4,
    batch: int = 64,
) -> Network:
    """Learn from the texts with the positions ``learned``.

    One embedding dimension starts as the word's own association with the label
    and one filter of each width reads it, so few examples suffice to find rare
    words; the rest starts at random.
    """
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.05, (BUCKETS + 1, SIZE)).astype(np.float32)
    embeddings[:, 0], embeddings[-1] = 0, 0
    owners = np.full(BUCKETS, EMPTY, np.int32)
    filters = {w: random.normal(0, 0.1, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS}
    net = Network(owners, embeddings, filters, random.normal(0, 0.05, len(WIDTHS) * FILTERS).astype(np.float32))
    if len(set(toxic.tolist())) < 2:  # nothing to tell apart
        net.weights[:], net.bias = 0, (4.0 if len(toxic) and toxic[0] else -4.0)
        return net

    known, surely = _association(hashes, starts[learned], ends[learned], toxic[learned])
    order = np.argsort(np.abs(surely), kind="stable")  # of equal buckets the last, most telling word stays
    owners[known[order] & (BUCKETS - 1)] = known[order]
    net.embeddings[known[order] & (BUCKETS - 1), 0] = surely[order] / 4
    words = net.buckets(hashes)
    for k, w in enumerate(WIDTHS):
        net.filters[w][:, 0], net.weights[k * FILTERS] = 0, 1
        net.filters[w][::SIZE, 0] = 1
    net.bias = -3.0

    rate = 0.02
    for _ in range(epochs):
        order = random.permutation(learned)
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            windows, best = [], []
            for w in WIDTHS:
                index = []
                for t in chosen:
                    seen = words[np.arange(starts[t], ends[t])[:, None] + np.arange(w)]
                    answers = net.embeddings[seen].reshape(len(seen), -1) @ net.filters[w]
                    index.append(seen[answers.argmax(0)])
                    best.append(answers.max(0))
                windows.append(np.stack(index))  # texts x filters x places: the words that answered best
            features = np.concatenate(np.split(np.stack(best), len(WIDTHS)), axis=1)
            active = np.maximum(features, 0)
            chance = 1 / (1 + np.exp(-np.clip(active @ net.weights + net.bias, -30, 30)))
            error = (chance - toxic[chosen]) / len(chosen)
            back = error[:, None] * net.weights * (features > 0)
            net.weights -= rate * 10 * (active.T @ error).astype(np.float32)
            net.bias -= rate * 10 * float(error.sum())
            for k, w in enumerate(WIDTHS):
                part = back[:, k * FILTERS : (k + 1) * FILTERS].astype(np.float32)
                inputs = net.embeddings[windows[k]].reshape(len(chosen), FILTERS, -1)
                to_words = np.einsum("tf,df->tfd", part, net.filters[w]).reshape(-1, SIZE)
                net.filters[w] -= rate * np.einsum("tf,tfd->df", part, inputs)
                np.add.at(net.embeddings, windows[k].ravel(), -rate * to_words)
            net.embeddings[-1] = 0
    return net


def _cut(answers: np.ndarray, toxic: np.ndarray) -> float:
    """The threshold with the best balance of precision and recall, halfway to the next answer."""
    if not toxic.any():
        return 0.0
    order = np.argsort(-answers)
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + toxic.sum())
    ranked = np.append(answers[order], answers.min() - 1)
    best = np.flatnonzero(f1 == f1.max())[0]
    return float((ranked[best] + ranked[best + 1]) / 2)


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", texts: int = LEARNED_TEXTS) -> Network:
    """Train on about ``texts`` of the labelled documents, chosen by a hash of their key, or on all if fewer.

    Where texts are long, fewer are chosen, so that the driver's memory suffices.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select(key, "toxic")
    docs = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= LEARNED_CHARACTERS // 100)
    # Only keys and lengths meet the labels, which are not bounded.
    lengths = docs.select(key, F.length("text").alias("_length"))
    n, characters = lengths.join(labels.select(key), key).agg(F.count("*"), F.sum("_length")).first()
    share = min(texts / max(n, 1), LEARNED_CHARACTERS / max(characters or 0, 1))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share * (1 << 20))
    # The chosen labels are bounded by ``texts``, so that they can go to every task.
    rows = docs.select(key, "text").join(F.broadcast(chosen), key).select(key, hashed_words(F.col("text")).alias("w"), "toxic")
    table = rows.toArrow().sort_by(key).combine_chunks()
    if not table.num_rows:
        return train(pa.array([], pa.list_(pa.int32())), np.zeros(0, int))
    return train(table.column("w").chunk(0), table.column("toxic").to_numpy().astype(int))


def score(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """Replace the text by ``score`` (0 to 1) and ``predicted`` (1 from the threshold on)."""
    sent = docs.sparkSession.sparkContext.broadcast(net)
    cache: dict[str, dict] = {}
    lift = float(np.log(THRESHOLD / (1 - THRESHOLD)))

    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        net = sent.value
        if "tables" not in cache:
            cache["tables"] = net.tables()
        hashes, starts, ends = _flat(batch.column("_words"))
        answers = pooled(cache["tables"], net.buckets(hashes), starts, ends) @ net.weights + net.bias
        answers += lift - np.array(net.cuts)[spoken(hashes, starts, ends)]
        scores = 1 / (1 + np.exp(-np.clip(answers, -30, 30).astype(float)))
        return [pa.array(scores), pa.array((scores >= THRESHOLD).astype(np.int32))]

    others = [f"`{c}`" for c in docs.columns if c not in (text, "_words")]
    hashed = docs.select(*others, hashed_words(F.col(text)).alias("_words"))
    return add_columns(hashed, {"score": "double", "predicted": "int"}, run).drop("_words")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    net = learn(docs, labels.where(~held_out()))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), net)
