"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The components are the right singular vectors of the matrix X of all distinct,
centred vectors. X stays distributed. Each step sends one direction w to the
tasks, which return the sums for u = Xw and Xᵀu; only arrays as long as a vector
reach Spark's driver. There both families of directions are made orthogonal to
all earlier ones, and the steps' lengths fill a small bidiagonal matrix, whose
singular value decomposition gives the components and their deviations.

Vectors are first put on a grid, where counts, means and distances are exact
whatever the order in which tasks finish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refusalscope.llm.rows import stored

#: Vectors with an entry of so many grid steps are dropped, as infinite ones are.
MOST_STEPS = 1 << 40
#: Variance below this share of the whole is taken for rounding noise.
NOISE = 1e-12


def _on_grid(rows: DataFrame, vector_col: str, scale: float, *others: Column) -> DataFrame:
    """``codes``, the entries in whole steps of 1/``scale``, rounded down; rows with other entries are left out."""
    vector = F.transform(F.col(f"`{vector_col}`"), lambda c: c.cast("double") * F.lit(float(scale)))
    usable = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float(MOST_STEPS)))
    codes = F.transform("vector", lambda c: F.floor(c)).alias("codes")
    return rows.select(*others, vector.alias("vector")).where(usable).withColumn("codes", codes).drop("vector")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["codes"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch["codes"]), -1)


def _summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of an array that is computed from each batch of vectors; tasks send theirs to other tasks to add up."""
    dtype = pa.int64() if kind == "long" else pa.float64()

    def partly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch["codes"]):
                part = of_rows(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel(), dtype)], ["place", "part"])

    parts = vectors.mapInArrow(partly, f"place int, part {kind}")
    part = F.col("part").cast("decimal(38,0)") if kind == "long" else F.col("part")
    found = parts.groupBy("place").agg(F.sum(part).alias("total")).collect()
    return np.array([r.total for r in sorted(found)], object if kind == "long" else float)


def bidiagonalised(product: Callable[[np.ndarray], tuple[float, np.ndarray]], dims: int, total: float, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions V (columns) and the bidiagonal B with XV = UB.

    ``product(w)`` gives the squared length of u = Xw, and Xᵀu. ``total`` is the
    sum of all squares in X. Ends when V explains all of it.
    """
    rng = np.random.default_rng(seed)
    shortest = np.sqrt(NOISE * total) / 1000
    v, w, back = np.zeros((3, dims, 0))  # the directions, what X turns into U, and XᵀU
    diagonal, above, left = [], [], total

    def orthogonal(direction: np.ndarray) -> np.ndarray:
        for _ in range(2):
            direction = direction - v @ (v.T @ direction)
        return direction

    onward, beta = rng.standard_normal(dims), 0.0
    while v.shape[1] < dims and left > NOISE * total:
        if not beta:
            onward = orthogonal(onward)
            onward /= np.linalg.norm(onward)
            onward = orthogonal(onward)
        now = onward / np.linalg.norm(onward)
        direction = now - beta * w[:, -1] if beta else now
        squared, returned = product(direction)
        # What is left of earlier u in the new one.
        shared = w.T @ returned
        direction, returned = direction - w @ shared, returned - back @ shared
        alpha = np.sqrt(max(0.0, squared - shared @ shared))
        if alpha <= shortest:
            alpha, direction, returned = 0.0, np.zeros(dims), np.zeros(dims)
        else:
            direction, returned = direction / alpha, returned / alpha
        left -= alpha**2 + beta**2
        v, w, back = (np.column_stack(x) for x in ((v, now), (w, direction), (back, returned)))
        diagonal.append(alpha)
        onward = orthogonal(returned - alpha * now)
        beta = float(np.linalg.norm(onward))
        if beta <= shortest:
            onward, beta = rng.standard_normal(dims), 0.0
        above.append(beta)
    return v, np.diag(diagonal) + np.diag(above[:-1], 1) if diagonal else np.zeros((0, 0))


@dataclass
class Whitening:
    """Components of a set of vectors, and how to put vectors in their terms.

    ``n`` distinct vectors were used. ``components`` has a row per component, and
    ``variances`` and ``explained`` (the share of all variance) an entry; they fall
    from component to component. ``identity_error`` is the largest difference
    between the covariance of the whitened vectors and the identity.
    """

    n: int
    whole: np.ndarray
    rest: np.ndarray
    scale: float
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def centred(self, codes: np.ndarray) -> np.ndarray:
        return (codes - self.whole) - self.rest / self.n

    def whitened(self, codes: np.ndarray) -> np.ndarray:
        return self.centred(codes) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, codes: np.ndarray) -> pa.Array:
        steps = codes - self.whole
        too_wide = len(self.whole) * (self.n * (np.abs(steps).max(axis=1, initial=0) + 1.0)) ** 2 >= 2.0**63
        return pa.array(((self.n * steps - self.rest) ** 2).sum(axis=1), pa.int64(), mask=too_wide)

    def apply(self, rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
        """``id``, ``deviation`` and ``whitened`` for every row with a usable vector.

        ``whitened`` has a coordinate per component. ``deviation`` is the exact sum
        over all dimensions of (n·x - S)², with x in grid steps and S the sum over
        the n vectors; NULL where it could pass 64 bits.
        """

        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            k = len(self.variances)
            for batch in batches:
                if len(batch["id"]):
                    codes = _matrix(batch)
                    ends = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * np.int32(k))
                    whitened = pa.ListArray.from_arrays(ends, pa.array(self.whitened(codes).ravel()))
                    yield pa.RecordBatch.from_arrays([batch["id"], self.deviations(codes), whitened], ["id", "deviation", "whitened"])

        source = _on_grid(rows, vector_col, self.scale, F.col(f"`{id_col}`").alias("id")).where(F.size("codes") == len(self.whole))
        if not len(self.whole):
            source = source.limit(0)
        kind = source.schema["id"].dataType.simpleString()
        return source.mapInArrow(of_batches, f"id {kind}, deviation long, whitened array<double>")


def fit_whitening(rows: DataFrame, vector_col: str = "embedding", components: int = 16, scale: float = 64, seed: int = 42) -> Whitening:
    """The strongest ``components`` of a table's vectors, each distinct vector counted once.

    Entries are rounded down to steps of 1/``scale``. Vectors that are NULL or hold
    NULL, NaN or infinite entries are left out, and so are those of another length
    than most (of equally many, the longest stay). Components without variance are
    left out, so there are fewer where vectors are few or alike, and none in an
    empty table. Other columns are ignored.
    """
    codes = _on_grid(rows, vector_col, scale)
    longest = codes.groupBy(F.size("codes").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = longest.dims if longest else 0
    if not dims:
        nothing = np.zeros(0, np.int64)
        return Whitening(0, nothing, nothing, scale, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    vectors = stored(codes.where(F.size("codes") == dims).distinct(), "distinct-vectors")
    n, *sums = (int(s) for s in _summed(vectors, lambda x: np.array([len(x), *x.sum(axis=0)]), "long"))
    whole, rest = np.array([divmod(s, n) for s in sums], np.int64).T
    fitted = Whitening(n, whole, rest, scale, np.zeros((0, dims)), np.zeros(0), np.zeros(0))
    total = float(_summed(vectors, lambda x: np.array([(fitted.centred(x) ** 2).sum()]))[0])

    def product(direction: np.ndarray) -> tuple[float, np.ndarray]:
        def of_rows(codes: np.ndarray) -> np.ndarray:
            centred = fitted.centred(codes)
            u = centred @ direction
            return np.array([u @ u, *(u @ centred)])

        squared, *returned = _summed(vectors, of_rows)
        return squared, np.array(returned)

    directions, small = bidiagonalised(product, dims, total, seed)
    _, lengths, turned = np.linalg.svd(small)
    kept = np.flatnonzero(lengths**2 > NOISE * total)[:components]
    variances = lengths[kept] ** 2 / n
    fitted = Whitening(n, whole, rest, scale, (turned @ directions.T)[kept], variances, variances / (total / n) if total else variances)
    if len(kept):
        squares = _summed(vectors, lambda x: (w := fitted.whitened(x)).T @ w).reshape(len(kept), len(kept)) / n
        fitted.identity_error = float(np.abs(squares - np.eye(len(kept))).max())
    return fitted
