"""Whitening of embedding vectors: projection on the leading components, scaled to unit variance.

The leading eigenvectors of the covariance are found by repeated multiplication of a small
block of vectors with it. The covariance itself is never built: each product is one pass over
the stored vectors, which are centred before they are multiplied, and only the block crosses
the network. A Chebyshev polynomial of the covariance, computed by its recurrence, damps the
unwanted part of the spectrum; the block is then made orthogonal and its eigenvalue problem
solved (Rayleigh-Ritz). This repeats until the residuals are at the level of rounding errors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedhouse.session import shared_scratch

BLOCK_BYTES = 4 << 20
DEGREE = 8
_BLOCKS = pa.schema([("block", pa.binary())])


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


class StoredVectors:
    """Distinct vectors packed into blocks in the shared folder, with their number and mean."""

    def __init__(self, vectors: DataFrame, width: int, at_most: int):
        """``at_most`` bounds the number of vectors, from which that of the tasks of a pass follows."""
        rows = max(1, BLOCK_BYTES // (8 * width))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch.column(0), width)
                parts = [x[i:i + rows].tobytes() for i in range(0, len(x), rows)]
                yield pa.record_batch([pa.array(parts, pa.binary())], schema=_BLOCKS)

        distinct = vectors.select("vector").distinct()
        self.width = width
        self.tasks = at_most // rows + 1
        self.blocks = distinct.mapInArrow(pack, "block binary").checkpoint().rdd.coalesce(self.tasks)
        sums = self._sum(lambda x: np.concatenate(([len(x)], x.sum(axis=0))), 1 + width)
        self.n, self.mean = int(sums[0]), sums[1:] / max(sums[0], 1)
        # The mean of large values is rounded; what it is off by is found from the centred vectors.
        self.mean = self.mean + self._centred(lambda x: x.sum(axis=0), width) / max(self.n, 1)

    def _sum(self, part, size: int, kind: type = np.float64) -> np.ndarray:
        """The sum over all blocks of ``part(block)``, an array of ``size`` numbers; one pass."""
        width = self.width

        def run(blocks: Iterator) -> Iterator[np.ndarray]:
            total = np.zeros(size, dtype=kind)
            for (block,) in blocks:
                total += part(np.frombuffer(block, dtype=np.float64).reshape(-1, width)).ravel()
            yield total

        return self.blocks.mapPartitions(run).treeReduce(np.add, depth=1 if self.tasks <= 64 else 2)

    def whole_sums(self) -> np.ndarray:
        """The exact sum of each entry, if all are whole numbers."""
        return self._sum(lambda x: x.astype(np.int64).sum(axis=0), self.width, np.int64)

    def _centred(self, part, size: int) -> np.ndarray:
        mean = self.mean
        return self._sum(lambda x: part(x - mean), size)

    def times_covariance(self, q: np.ndarray) -> np.ndarray:
        """The covariance times the columns of ``q``."""
        return self._centred(lambda x: x.T @ (x @ q), q.size).reshape(q.shape) / self.n

    def variance(self) -> float:
        """The trace of the covariance."""
        return float(self._centred(lambda x: np.array([np.square(x).sum()]), 1)[0]) / self.n

    def covariance_of(self, q: np.ndarray) -> np.ndarray:
        """The covariance of the vectors projected on the columns of ``q``."""
        k = q.shape[1]
        return self._centred(lambda x: (x @ q).T @ (x @ q), k * k).reshape(k, k) / self.n


def smallest_eigenvalue_bound(multiply, width: int, steps: int = 10) -> float:
    """A value below the smallest eigenvalue, or close to it, from a few Lanczos steps."""
    v = np.random.default_rng(1).standard_normal(width)
    basis, alpha, beta = [v / np.linalg.norm(v)], [], []
    for _ in range(min(steps, width)):
        w = multiply(basis[-1][:, None])[:, 0]
        alpha.append(float(w @ basis[-1]))
        for _ in range(2):
            for u in basis:
                w = w - (w @ u) * u
        beta.append(float(np.linalg.norm(w)))
        if beta[-1] <= 1e-12 * abs(alpha[0]):
            break
        basis.append(w / beta[-1])
    tied = np.diag(alpha) + np.diag(beta[:len(alpha) - 1], 1) + np.diag(beta[:len(alpha) - 1], -1)
    return max(0.0, float(np.linalg.eigvalsh(tied)[0]) - beta[-1])


def leading_components(multiply, width: int, k: int, degree: int = DEGREE, rounds: int = 60
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors.

    ``multiply(q)`` returns the matrix times ``q``. The block holds as many vectors again as are
    wanted, so that the polynomial has a gap to work with. A round ends the search when all
    residuals are small and no longer shrink; a search that never gets there is an error.
    """
    size = min(width, 2 * k)
    low = smallest_eigenvalue_bound(multiply, width) if size < width else 0.0
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    before = np.inf
    for _ in range(rounds):
        product = multiply(q)
        small = q.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        top = max(values[0], 0.0)
        worst = float(np.linalg.norm(product[:, :k] - q[:, :k] * values[:k], axis=0).max())
        if worst <= 1e-11 * top and worst > before / 4 or worst <= 1e-15 * top or size == width:
            return values[:k], q[:, :k]
        before = worst
        # Eigenvalues between ``low`` and the smallest of the block are damped.
        half, middle = max((values[-1] - low) / 2, 1e-3 * top), (values[-1] + low) / 2
        # The top may grow by this much more than the last wanted one before rounding drowns the latter.
        spread = np.diff(np.arccosh(np.maximum((values[[k - 1, 0]] - middle) / half, 1)))[0]
        older, newer = q, (product - middle * q) / half
        for _ in range(max(2, min(degree, int(np.log(1e12) / max(spread, 1e-9)))) - 1):
            older, newer = newer, 2 * (multiply(newer) - middle * newer) / half - older
            scale = np.linalg.norm(newer, axis=0).max()
            older, newer = older / scale, newer / scale
        q = np.linalg.qr(newer)[0]
    raise ArithmeticError(f"residual {worst:.3g} of the components after {rounds} rounds")


def exact_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """Of each row of whole numbers, the sum of (n * x - sums) squared; None if a long can't hold it."""
    whole = (x == np.floor(x)).all(axis=1)
    largest = int(np.abs(x).max(initial=0)) + 1
    kind = np.int64 if 2 * n * largest < 1 << 62 else object
    apart = x.astype(np.int64).astype(kind) * n - sums.astype(kind)
    if kind is object or len(x[0:1]) and int(np.abs(apart).max()) ** 2 * x.shape[1] >= 1 << 63:
        apart = apart.astype(object)
    return [int(d) if ok and d < 1 << 63 else None for d, ok in zip((apart * apart).sum(axis=1), whole)]


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """``vectors`` (``vec_id``, ``vector``) projected on their leading components at unit variance.

    The components are fitted to the distinct vectors, so copies do not weigh more. Returns one
    row per vector and component, numbered from 1: ``n`` distinct vectors, ``deviation`` (the
    exact sum of (n * x - sum of all x) squared; null if the vectors aren't whole numbers or it exceeds a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the result is from the identity). Vectors that are null, hold a
    null or a number that is not finite, or are shorter than the others are left out. Components
    without variance are, too: no rows, or a single distinct vector, give no rows. Repeated rows
    are returned as often as they come; other columns are ignored.
    """
    shared_scratch(vectors.sparkSession)
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    usable = (vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
              .filter(F.col("vector").isNotNull() & F.forall("vector", finite)))
    width, rows = usable.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    schema = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    nothing = vectors.limit(0).selectExpr("vec_id", *[f"cast(null as {c.split()[1]}) {c.split()[0]}" for c in schema.split(", ")])
    if not width:
        return nothing
    usable = usable.filter(F.size("vector") == width)
    stored = StoredVectors(usable, width, rows)
    total = stored.variance()
    if total <= 0:
        return nothing
    values, q = leading_components(stored.times_covariance, width, min(components, width))
    kept = values > 1e-12 * values[0]
    values, scaled = values[kept], q[:, kept] / np.sqrt(values[kept])
    error = float(np.abs(stored.covariance_of(scaled) - np.eye(len(values))).max())
    mean, n, sums = stored.mean, stored.n, stored.whole_sums()

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        x = np.stack(column.to_numpy()) if len(column) else np.zeros((0, width))
        return pd.DataFrame({"deviation": pd.array(exact_deviation(x, n, sums), dtype="Int64"),
                             "whitened": list((x - mean) @ scaled)})

    shares = F.array(*[F.lit(float(v / total)) for v in values])
    rows = usable.select("vec_id", project("vector").alias("p")).select("vec_id", "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                       "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
