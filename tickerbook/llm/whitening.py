"""Whitening of embeddings: independent components of equal variance.

The covariance is never formed, since that would square its condition. Each task
reduces its rows, centred around the exact mean, to a triangular matrix by QR, and
groups of these are reduced again until one is left. It is made bidiagonal with
Householder reflections; the differential quotient-difference algorithm with
shifts finds its singular values to high relative accuracy, and twisted
factorizations give the directions that belong to the largest of them.

Null vectors, and those with a null or non-finite component or one of 2**56 or
more, take no part. A vector shorter than others counts as zero beyond its end.
Repeated vectors count once in the fit, and each gets its result. Directions
without variance are no components, so fewer than two different vectors give no
rows.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerbook.llm.graph import stored

#: Components are counted in steps of 1/64, from a zero that keeps ordinary ones positive.
SCALE, ZERO = 64, 1_000_000
#: Triangular matrices that one task reduces to one.
FAN_IN = 16
EPS = np.finfo(float).eps


def stepped(df: DataFrame, vector: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and ``x``: each finite vector in whole steps."""
    double = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(double, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < 2.0**56))
    steps = F.transform(double, lambda c: F.floor(c * SCALE) + ZERO)
    return df.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))).select(*keep, steps.alias("x"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows, filled up with the step of zero."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.full((len(sizes), width), ZERO, np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


class Fit:
    """Number and exact mean of the fitted vectors, and later their components."""

    def __init__(self, n: int, sums: list[int]):
        self.n, self.width = n, len(sums)
        self.floor = np.array([s // n for s in sums], np.int64)
        self.rest = [s % n for s in sums]  # the mean is floor + rest / n

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.floor) - np.array([r / self.n for r in self.rest])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Per row the sum of ``(n * x - sum) ** 2``, exactly; None where it does not fit 64 bits."""
        away = x - self.floor
        sizes = ((self.centred(x) * self.n) ** 2).sum(1)
        rest = np.array(self.rest, np.int64)
        small = sizes < 2.0**62
        found = np.zeros(len(x), object)
        found[small] = ((away[small] * self.n - rest) ** 2).sum(1)
        found[~small] = None
        for row in np.flatnonzero(~small & (sizes < 2.0**64)):
            exact = sum((int(a) * self.n - r) ** 2 for a, r in zip(away[row], self.rest))
            found[row] = exact if exact < 2**63 else None
        return found.tolist()


def fit_mean(distinct: DataFrame) -> Fit | None:
    """Count and sum different vectors; sums are exact at any size."""
    width, n = distinct.agg(F.max(F.size("x")), F.count("*")).first()
    if not width:
        return None

    def add(batches):
        high, low = np.zeros(width, np.int64), np.zeros(width, np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), width)
            high += (x >> 31).sum(0)
            low += (x & (1 << 31) - 1).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width)), pa.array(high), pa.array(low)], ["at", "high", "low"])

    parts = distinct.select("x").mapInArrow(add, "at long, high long, low long")
    whole = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]
    sums = {r["at"]: (int(r["high"]) << 31) + int(r["low"]) for r in parts.groupBy("at").agg(*whole).collect()}
    return Fit(n, [sums[at] for at in range(width)])


def triangle(distinct: DataFrame, fit: Fit) -> np.ndarray:
    """The triangular factor of all centred rows, reduced in blocks: its square is ``n`` times the covariance."""
    width = fit.width

    def reduce_rows(batches):
        r = np.zeros((0, width))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                block = fit.centred(_matrix(batch.column(0).slice(start, 4096), width))
                r = np.linalg.qr(np.vstack([r, block]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array([r.tobytes()], pa.binary())], ["r"])

    def join(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(r.as_py()).reshape(-1, width) for r in table.column("r")]
        r = reduce(lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r"), rows)
        return pa.table({"part": pa.array([table.column("group")[0].as_py()], pa.int64()), "r": [r.tobytes()]})

    parts = distinct.select("x").mapInArrow(reduce_rows, "r binary").withColumn("part", F.spark_partition_id().cast("long"))
    parts = stored(parts, "triangles")
    last = parts.agg(F.max("part")).first()[0] + 1
    while last > 1:
        grouped = parts.withColumn("group", F.floor(F.col("part") / FAN_IN))
        parts, last = stored(grouped.groupBy("group").applyInArrow(join, "part long, r binary"), "triangles"), -(-last // FAN_IN)
    return np.frombuffer(parts.first()["r"]).reshape(-1, width)


def bidiagonalize(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, above, v``: orthogonal reflections turn ``r`` into a bidiagonal matrix times ``v`` transposed."""
    a, n = np.array(r, float), r.shape[1]
    a = np.vstack([a, np.zeros((max(0, n - len(a)), n))])
    v = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray | None:
        """The unit vector across which ``x`` is mirrored onto the first axis."""
        size = np.linalg.norm(x)
        if size == 0:
            return None
        w = x / size
        w[0] += np.copysign(1, w[0])
        return w / np.linalg.norm(w)

    for k in range(n):
        if (w := mirror(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(w, w @ a[k:, k:])
        if k < n - 2 and (w := mirror(a[k, k + 1 :])) is not None:
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, largest first, by the shifted qd algorithm.

    A shift that makes a quotient negative was too large and is tried again at a quarter.
    """
    found = []
    blocks = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        shift = 0.0
        while q:
            if len(q) == 1:
                found.append(q.pop() + total)
                break
            split = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS**2 * (total + min(q[i], q[i + 1]))), None)
            if split is not None:
                blocks.append((q[: split + 1], e[:split], total))
                q, e = q[split + 1 :], e[split + 1 :]
                shift = 0.0
                continue
            if 1.5 * q[0] < q[-1]:  # the small values are found at the end
                q, e = q[::-1], e[::-1]
            step = _qd_step(q, e, shift)
            while step is None:
                shift = shift / 4 if shift > EPS * total + 1e-300 else 0.0
                step = _qd_step(q, e, shift)
            q, e, least = step
            total += shift
            # The smallest quotient bounds the least value from above; near the end it is close to it.
            shift = least * (0.98 if e[-1] < 1e-3 * least else 0.25)
    return np.sort(found)[::-1]


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float] | None:
    d = least = q[0] - shift
    new_q, new_e = [], []
    for above, after in zip(e, q[1:]):
        if d < 0:
            return None
        whole = d + above
        new_q.append(whole)
        new_e.append(above * (after / whole))
        d = d * (after / whole) - shift
        least = min(least, d)
    return None if d < 0 else ([*new_q, d], new_e, least)


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray]:
    """Where to twist, best first, and per place the vector that the factorization twisted there gives.

    Factorizes the squared matrix minus ``value`` from both ends; where they meet
    with the smallest rest, the vector follows from the two factors.
    """
    n, tiny = len(diagonal), EPS**2 * value + 1e-300
    d, l = diagonal**2, above / diagonal[:-1]
    down, up = np.zeros(n - 1), np.zeros(n - 1)
    s, p = np.full(n, -value), np.full(n, d[-1] - value)
    for i in range(n - 1):
        pivot = s[i] + d[i] or tiny
        down[i] = d[i] * l[i] / pivot
        s[i + 1] = down[i] * l[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        pivot = d[i] * l[i] ** 2 + p[i + 1] or tiny
        up[i] = l[i] * d[i] / pivot
        p[i] = p[i + 1] * d[i] / pivot - value
    rest = np.abs(s + p + value)
    return np.argsort(rest, kind="stable"), np.stack([down, up])


def _twist(factors: np.ndarray, at: int) -> np.ndarray:
    down, up = factors
    z = np.ones(len(down) + 1)
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, len(up)):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def components(r: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The largest squared singular values of ``r``, their directions as columns, and the sum of all squares."""
    diagonal, above, v = bidiagonalize(r)
    size = max(np.abs(diagonal).max(), np.abs(above).max(initial=0))
    if size == 0:
        return np.zeros(0), np.zeros((r.shape[1], 0)), 0.0
    # Rounding leaves as much in a diagonal entry that is zero.
    diagonal = np.where(np.abs(diagonal) < EPS * size, EPS * size, diagonal)
    ends = [0, *(np.flatnonzero(np.abs(above) <= EPS * size) + 1), len(diagonal)]
    pairs, whole = [], 0.0
    for start, end in zip(ends, ends[1:]):
        part = diagonal[start:end], above[start : end - 1]
        values = squared_singular_values(*part)
        whole += values.sum()
        pairs += [(value, start, end, part) for value in values[:most]]
    pairs.sort(key=lambda pair: -pair[0])
    pairs = [pair for pair in pairs[:most] if pair[0] > (8 * len(diagonal) * EPS) ** 2 * pairs[0][0]]

    vectors = np.zeros((len(diagonal), len(pairs)))
    for i, (value, start, end, part) in enumerate(pairs):
        # Vectors of nearly equal values are made orthogonal; one that hardly differs is twisted elsewhere.
        near = [j for j in range(i) if pairs[j][1] == start and pairs[j][0] - value < 1e-5 * value]
        places, factors = twisted_vectors(*part, value) if end - start > 1 else ([0], np.zeros((2, 0)))
        for at in places:
            z = np.zeros(len(diagonal))
            z[start:end] = _twist(factors, at)
            for _ in range(2):
                z -= vectors[:, near] @ (vectors[:, near].T @ z)
            if np.linalg.norm(z) > 1e-3:
                break
        vectors[:, i] = z / np.linalg.norm(z)
    directions = v @ vectors
    strongest = directions[np.abs(directions).argmax(0), np.arange(len(pairs))] if pairs else np.ones(0)
    return np.array([pair[0] for pair in pairs]), directions * np.sign(strongest), whole


def identity_error(distinct: DataFrame, fit: Fit, projection: np.ndarray) -> float:
    """The largest entry by which the covariance of the whitened fit list differs from the identity."""
    width, m = projection.shape

    def multiply(batches):
        total = np.zeros((m + 1, m + 1))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                w = fit.centred(_matrix(batch.column(0).slice(start, 4096), width)) @ projection
                w = np.column_stack([w, np.ones(len(w))])
                total += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size)), pa.array(total.ravel())], ["at", "part"])

    sums = distinct.select("x").mapInArrow(multiply, "at long, part double").groupBy("at").agg(F.sum("part")).collect()
    total = np.array([value for _, value in sorted(map(tuple, sums))]).reshape(m + 1, m + 1) / fit.n
    return float(np.abs(total[:m, :m] - np.outer(total[m, :m], total[m, :m]) - np.eye(m)).max())


def whiten(df: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = 16) -> DataFrame:
    """Each vector's ``most`` strongest whitened components, one per row.

    Columns: the key, ``component`` from 1, ``n`` different vectors fitted, the
    vector's exact ``deviation`` from the mean (the sum of squares of n times the
    difference; null where it exceeds 64 bits), its ``whitened`` value, the share of
    the variance ``explained`` by the component, and the ``identity_error`` of the whole.
    """
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = stepped(df.select(F.col(key).alias("key"), F.col(vector).alias("vector")), "vector", ("key",))
    distinct = stored(rows.select("x").distinct(), "distinct")
    fit = fit_mean(distinct)
    squares, directions, whole = components(triangle(distinct, fit), most) if fit else (np.zeros(0), None, 0.0)
    m = len(squares)
    if not m:
        return rows.where("false").select(F.col("key").alias(key), *_nulls(schema))
    projection = directions / np.sqrt(squares / fit.n)
    error, explained = identity_error(distinct, fit, projection), squares / whole

    def project(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 2048):
                some = batch.slice(start, 2048)
                x = _matrix(some.column("x"), fit.width)
                size, each = len(x), np.arange(len(x)).repeat(m)
                deviations = pa.array(fit.deviations(x), pa.int64())
                columns = [
                    some.column("key").take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, m + 1, dtype=np.int32), size)),
                    pa.array(np.full(size * m, fit.n)),
                    deviations.take(pa.array(each)),
                    pa.array((fit.centred(x) @ projection).ravel()),
                    pa.array(np.tile(explained, size)),
                    pa.array(np.full(size * m, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", *(f.split()[0] for f in schema.split(", "))])

    return rows.mapInArrow(project, f"key {rows.schema['key'].dataType.simpleString()}, {schema}").withColumnRenamed("key", key)


def _nulls(schema: str) -> list[Column]:
    return [F.lit(None).cast(kind).alias(name) for name, kind in map(str.split, schema.split(", "))]


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
