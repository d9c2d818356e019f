"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into one vector: the letters' vectors, permuted by their place, multiplied. The
vectors of all runs of a text are bundled, that is added, and so are the texts
of a language, which gives its prototype. A text gets the language whose
prototype has the largest cosine with its own bundle.

Everything other than a letter counts as one gap between words. A null text, or
one without a letter, is ``und`` with score 0. Ties go to the smaller name.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.batches import add_columns

DIMENSIONS = 1024
RUN = 3
#: Texts learned from per language: enough for a stable bundle, and a bound on the work.
LEARNED_TEXTS = 2000
#: Texts are bundled so many at a time, and runs so many at a time, which bounds a worker's memory.
TEXTS_AT_ONCE = 256
CHARS_AT_ONCE = 1 << 20
GAP = ord(" ")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a gap."""
    table = np.full(0x110000, GAP, np.uint32)
    for code in range(0x110000):
        if (c := chr(code)).isalpha():
            table[code] = ord(c.lower()[0])
    return table


@lru_cache(maxsize=100_000)
def _letter_vector(code: int, place: int, dimensions: int) -> np.ndarray:
    signs = np.random.Generator(np.random.PCG64(code)).integers(0, 2, dimensions, dtype=np.int8) * 2 - 1
    return np.roll(signs, place)


def _runs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of letters, packed into one integer each, and how often each occurs."""
    codes, counts = np.zeros(0, np.uint64), np.zeros(0)
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(0, start - RUN + 1) : start + CHARS_AT_ONCE].encode("utf-32-le", "replace")
        letters = _letters()[np.frombuffer(part, "<u4")].astype(np.uint64)
        letters = np.concatenate([[GAP], letters, [GAP]]).astype(np.uint64)
        letters = letters[(letters != GAP) | (np.append(0, letters[:-1]) != GAP)]
        packed = letters[: 1 - RUN].copy()
        for k in range(1, RUN):
            packed = packed << np.uint64(21) | letters[k : len(letters) - RUN + 1 + k]
        new, n = np.unique(packed, return_counts=True)
        codes, at = np.unique(np.append(codes, new), return_inverse=True)
        counts = np.bincount(at, np.append(counts, n))
    return codes, counts


def bundles(texts: list[str | None], dimensions: int = DIMENSIONS) -> np.ndarray:
    """One row per text: the sum of its runs' vectors, scaled to length 1; zero for a text without letters."""
    found = [_runs(t or "") for t in texts]
    codes = np.unique(np.concatenate([c for c, _ in found])) if found else np.zeros(0, np.uint64)
    out = np.zeros((len(texts), dimensions), np.float32)
    for start in range(0, len(codes), 1 << 14):
        some = codes[start : start + (1 << 14)]
        counts = np.zeros((len(texts), len(some)), np.float32)
        for i, (own, n) in enumerate(found):
            here = slice(*np.searchsorted(own, [some[0], some[-1] + np.uint64(1)]))
            counts[i, np.searchsorted(some, own[here])] = n[here]
        vectors = np.ones((len(some), dimensions), np.int8)
        for place in range(RUN):
            letters, at = np.unique(some >> np.uint64(21 * place) & np.uint64(0x1FFFFF), return_inverse=True)
            vectors *= np.stack([_letter_vector(int(c), place, dimensions) for c in letters])[at]
        out += counts @ vectors.astype(np.float32)
    length = np.linalg.norm(out, axis=1, keepdims=True)
    lettered = np.array([bool((c & np.uint64(0x1FFFFF) != GAP).any() or (c >> np.uint64(21) != GAP).any()) for c, _ in found])
    return np.where(lettered[:, None] & (length > 0), out / np.maximum(length, 1e-9), 0) if len(texts) else out


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", texts: int = LEARNED_TEXTS) -> dict[str, np.ndarray]:
    """Prototypes by language from about ``texts`` different texts of each, or all where there are fewer.

    Texts are chosen by their hash, so equal inputs give equal prototypes
    however they are partitioned. A text counts once per language, however many
    copies it has. Rows with a null in either column teach nothing.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    different = docs.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("n"))
    share = {r["lang"]: texts / r["n"] for r in different.collect()}
    if not share:
        return {}
    shares = F.create_map(*[F.lit(x) for item in share.items() for x in item])
    chosen = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(shares, F.col("lang")) * (1 << 20))
    chosen = chosen.distinct()

    def run(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                for name, vector in zip(some.column(1).to_pylist(), bundles(some.column(0).to_pylist()), strict=True):
                    sums[name] = sums.get(name, 0) + vector
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "v": [v.astype(float).tolist() for v in sums.values()]})

    total: dict[str, np.ndarray] = {}
    for name, vector in chosen.mapInArrow(run, "lang string, v array<double>").collect():
        total[name] = total.get(name, 0) + np.array(vector)
    return {name: (v / max(np.linalg.norm(v), 1e-9)).astype(np.float32) for name, v in sorted(total.items())}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's prototype, at least 0."""
    names = [*prototypes, "und"]
    matrix = np.stack([*prototypes.values(), np.zeros(DIMENSIONS, np.float32)])

    def score(batch: pa.RecordBatch) -> list[pa.Array]:
        vectors = bundles(batch.column(text).to_pylist())
        cosines = vectors @ matrix.T
        cosines[:, -1] = np.where(vectors.any(1), -2, 2)  # und: for texts without letters only
        best = cosines.argmax(1)
        scores = np.where(best == len(names) - 1, 0, cosines.max(1).clip(0, 1)).astype(float)
        return [pa.array([names[b] for b in best]), pa.array(scores)]

    return add_columns(docs, {"lang_pred": "string", "score": "double"}, score, TEXTS_AT_ONCE)


def held_out(key: str = "doc_id") -> Column:
    """True for the quarter of the documents that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    prototypes = learn(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text", held_out().alias("held_out")), prototypes)
    return found.select("doc_id", "held_out", "lang_pred", "score")
