"""Whitening of embeddings: their strongest principal components, each scaled to variance one.

The covariance is never built.  A block Jacobi-Davidson solver only asks for its
product with a few vectors, which is one pass of centred products over the
distinct vectors.  Ritz pairs are taken from a growing subspace; those whose
residuals have reached double precision are locked, and for the others an inner
MINRES solves the projected correction equation that extends the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import read_table
from bidtrail.sources.storage import cut_lineage

COMPONENTS = 16
#: Vectors are compared and centred as whole numbers: floor(SCALE * entry) + OFFSET.
SCALE = 64
OFFSET = 1_000_000
#: Larger entries could not be whole numbers exactly; their vectors are left out like infinite ones.
LARGEST = 2.0 ** 46
INNER_STEPS = 4
#: The subspace starts with, is cut back to, and grows up to so many vectors for each wanted component.
START, KEPT, MOST = 2, 3, 6
MOST_ROUNDS = 300


class Whitening(NamedTuple):
    """``n`` distinct vectors with their sums by dimension; components as columns, by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def whole_numbers(vector: Column) -> Column:
    """The vector as whole numbers; null if it is null, empty or holds a null, non-finite or huge entry."""
    entries = vector.cast("array<double>")
    usable = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < LARGEST)) & (F.size(entries) > 0)
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * SCALE).cast("long") + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _matrix(batch.column(0))
            narrow = x.astype(np.int32)
            yield pa.RecordBatch.from_pydict({"n": [len(x)], "block": [(narrow if (narrow == x).all() else x).tobytes()]})


def _unpack(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for n, block in zip(*(column.to_pylist() for column in batch.columns)):
            kind = np.int32 if len(block) == 4 * n * dimensions else np.int64
            yield np.frombuffer(block, kind).reshape(n, dimensions).astype(np.int64)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean.  The mean's whole part goes first, as whole numbers, so that no digit is lost."""
    whole, rest = np.divmod(sums, n)
    return (x - whole) - rest / n


def _summed(blocks: DataFrame, shape: tuple[int, ...], kind: type,
            partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """The sum over all tasks of an array that each one makes from its blocks, added up in two levels."""

    def one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"part": [partial(batches).astype(kind).tobytes()]})

    def total(parts: list[bytes]) -> np.ndarray:
        return sum((np.frombuffer(part, kind) for part in parts), np.zeros(int(np.prod(shape)), kind))

    def some(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"part": [total([p for batch in batches for p in batch.column(0).to_pylist()]).tobytes()]})

    middle = isqrt(blocks.rdd.getNumPartitions())
    parts = blocks.mapInArrow(one, "part binary").repartition(max(middle, 1)).mapInArrow(some, "part binary").collect()
    return total([row.part for row in parts]).reshape(shape)


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    for _ in range(2):
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        new = new - basis @ (basis.T @ new)
        u, size, _ = np.linalg.svd(new, full_matrices=False)
        new = u[:, size > 1e-8]
    return new


def corrections(product: Callable[[np.ndarray], np.ndarray], known: np.ndarray, values: np.ndarray,
                residuals: np.ndarray, steps: int = INNER_STEPS) -> np.ndarray:
    """Approximate solutions ``t`` of (I-UU')(A-value)(I-UU') t = -residual, one column each, by MINRES in step."""
    project = lambda v: v - known @ (known.T @ v)
    divide = lambda a, b: np.divide(a, b, out=np.zeros_like(a), where=b > 1e-290)
    v, v_old = project(-residuals), np.zeros_like(residuals)
    norm = np.linalg.norm(v, axis=0)
    rest, x, w, w_old = norm, np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    c_old = c = np.ones_like(norm)
    s_old = s = np.zeros_like(norm)
    for _ in range(steps):
        v = divide(v, norm + 0 * v)
        image = project(product(v) - v * values)
        slope = (v * image).sum(0)
        following = image - slope * v - norm * v_old
        next_norm = np.linalg.norm(following, axis=0)
        a0 = c * slope - c_old * s * norm
        a1 = np.hypot(a0, next_norm)
        w, w_old = divide(v - s_old * norm * w_old - (s * slope + c_old * c * norm) * w, a1 + 0 * v), w
        c_old, c, s_old, s = c, divide(a0, a1), s, divide(next_norm, a1)
        x = x + c * rest * w
        rest = -s * rest
        v_old, v, norm = v, following, next_norm
    return project(x)


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products alone."""
    wanted = min(wanted, dimensions)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(dimensions, min(dimensions, START * wanted))))[0]
    images = product(basis)
    for _ in range(MOST_ROUNDS):
        inner = basis.T @ images
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        vectors = basis @ turn[:, :wanted]
        residuals = images @ turn[:, :wanted] - vectors * values[:wanted]
        precise = 16 * np.sqrt(dimensions) * np.finfo(float).eps * max(abs(values[0]), abs(values[-1]))
        open_ = np.linalg.norm(residuals, axis=0) > precise
        if basis.shape[1] == dimensions or not open_.any():
            return values[:wanted], vectors / np.linalg.norm(vectors, axis=0)
        steps = corrections(product, vectors, values[:wanted][open_], residuals[:, open_])
        if basis.shape[1] + open_.sum() > MOST * wanted:
            basis, images = basis @ turn[:, :KEPT * wanted], images @ turn[:, :KEPT * wanted]
        steps = _orthonormal(steps, basis)[:, :dimensions - basis.shape[1]]
        if not steps.shape[1]:
            steps = _orthonormal(np.random.default_rng(basis.shape[1]).normal(size=(dimensions, 1)), basis)
        basis, images = np.hstack([basis, steps]), np.hstack([images, product(steps)])
    raise RuntimeError(f"the components did not converge in {MOST_ROUNDS} rounds")


def fit(df: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from each distinct vector once; None if there is none.

    Vectors of another length than most (the longer, if two are as frequent)
    are left out.  Directions without variance can't be whitened, so there are
    fewer components than asked for if the vectors span fewer dimensions.
    """
    x = df.select(whole_numbers(F.col(vector)).alias("x")).where("x IS NOT NULL")
    usual = x.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return None
    d = usual["size"]
    blocks = cut_lineage(x.where(F.size("x") == d).distinct().mapInArrow(_pack, "n long, block binary"))
    n = blocks.agg(F.sum("n")).first()[0]
    sums = _summed(blocks, (d,), np.int64, lambda batches: sum((x.sum(0) for x in _unpack(batches, d)), np.zeros(d, np.int64)))

    def product(vectors: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(vectors.shape)
            for x in _unpack(batches, d):
                rows = _centred(x, n, sums)
                total += rows.T @ (rows @ vectors)
            return total
        return _summed(blocks, vectors.shape, float, partial) / n

    trace = _summed(blocks, (1,), float, lambda batches: np.array(
        [sum((_centred(x, n, sums) ** 2).sum() for x in _unpack(batches, d))], float))[0] / n
    if not trace:
        return Whitening(n, sums, np.zeros((d, 0)), np.zeros(0), 0.0, 0.0)
    variances, found = leading_eigenpairs(product, d, components)
    real = variances > d * np.finfo(float).eps * variances[0]
    variances, found = variances[real], found[:, real]
    scaled = found / np.sqrt(variances)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(variances))).max()
    return Whitening(n, sums, found, variances, float(trace), float(error))


def _deviations(x: np.ndarray, model: Whitening) -> list[int | None]:
    """Squared distances of ``n * x`` from the sums, exact; null where a long can't hold one."""
    away = x * model.n - model.sums
    if np.abs(away).max(initial=0) < np.sqrt(2.0 ** 62 / x.shape[1]):
        return (away * away).sum(1).tolist()
    return [int(v) if v < 2 ** 63 else None for v in (away.astype(object) ** 2).sum(1)]


def whiten(df: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """For each usable row and component, the row without its vector, and the component's figures.

    ``component`` counts from 1, ``n`` is the number of distinct vectors,
    ``deviation`` the row's squared distance from their mean times n squared,
    ``whitened`` its coordinate, ``explained`` the component's share of all
    variance, and ``identity_error`` how far the whitened covariance is from
    the identity.  Rows without a usable vector of the model's length give
    nothing; equal rows give equal results.  Columns named like the new ones
    are replaced.
    """
    added = {"component": "int", "n": "long", "deviation": "long", "whitened": "double", "explained": "double",
             "identity_error": "double"}
    d, k = model.components.shape if model else (0, 0)
    rows = df.withColumn(vector, whole_numbers(F.col(vector))).where(F.size(vector) == d).select(
        vector, *(c for c in df.columns if c != vector and c not in added))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[1:]] + [f"{n} {t}" for n, t in added.items()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x = _matrix(batch.column(0))
            size = len(x)
            repeated = np.repeat(np.arange(size), k)
            whitened = _centred(x, model.n, model.sums) @ (model.components / np.sqrt(model.variances))
            yield pa.RecordBatch.from_arrays(
                [c.take(pa.array(repeated)) for c in batch.columns[1:]]
                + [pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), size)), pa.array(np.full(size * k, model.n)),
                   pa.array(_deviations(x, model), pa.int64()).take(pa.array(repeated)), pa.array(whitened.ravel()),
                   pa.array(np.tile(model.variances / model.total_variance, size)),
                   pa.array(np.full(size * k, model.identity_error))],
                names=[*batch.schema.names[1:], *added])

    return rows.mapInArrow(run, schema)


def run_embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of every embedding."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return whiten(vectors, fit(vectors))
