"""Whitened embeddings by Chebyshev-filtered subspace iteration.

The covariance of the vectors is never formed. Spark multiplies it with a thin
block of directions by one pass over the centred vectors, XᵀXQ, and a polynomial
recurrence of such passes shrinks whatever lies in the unwanted part of the
spectrum. The driver holds the thin block only: it makes its columns orthogonal
(QR), solves the small problem within their span (Rayleigh-Ritz), and stops once
the residuals certify every wanted component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinecast.llm.scratch import Scratch

COMPONENTS = 32
#: Directions carried beside the wanted ones; the filter need not tell the last components from the next.
GUARD = 16
#: Passes over the vectors between two looks at the residuals.
DEGREE = 10
#: Residual of a certified component, as a share of the largest variance.
TOLERANCE = 1e-13
MOST_ROUNDS = 60
#: Vectors are held as whole multiples of 1 / SCALE, so that their sums are exact in any order.
SCALE = 64
#: Larger multiples are held at this one.
LARGEST = 1 << 44
#: Tasks that add up the partial products of all others.
MERGING_TASKS = 8


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: type = float) -> np.ndarray:
    """The sum of ``part`` over all batches of the vectors in ``rows``."""
    def total(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = None
        for one in arrays:
            found = one if found is None else found + one
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()])], ["part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(part(_matrix(b["steps"])) for b in batches if b.num_rows)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return total(np.frombuffer(p, kind) for b in batches for p in b["part"].to_pylist())

    parts = rows.select("steps").mapInArrow(add, "part binary").repartition(MERGING_TASKS).mapInArrow(merge, "part binary")
    return sum(np.frombuffer(p.part, kind).astype(object if kind is np.int64 else kind) for p in parts.collect())


class Centre:
    """Takes the mean off whole-numbered vectors; its whole part exactly, so that large means cost no digits."""

    def __init__(self, count: int, sums: list[int]):
        self.whole = np.array([s // count for s in sums], np.int64)
        self.rest = np.array([s % count / count for s in sums])

    def __call__(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.whole) - self.rest


class Covariance:
    """The covariance of the vectors in ``rows``, known by its products alone."""

    def __init__(self, rows: DataFrame, count: int, centre: Centre):
        self.rows, self.count, self.centre, self.size = rows, count, centre, len(centre.whole)

    def times(self, block: np.ndarray) -> np.ndarray:
        """One pass over all vectors."""
        centre = self.centre

        def part(steps: np.ndarray) -> np.ndarray:
            x = centre(steps)
            return x.T @ (x @ block)

        return _summed(self.rows, part).reshape(block.shape) / self.count

    def trace(self) -> float:
        centre = self.centre
        return float(_summed(self.rows, lambda steps: np.array([(centre(steps) ** 2).sum()]))[0]) / self.count


def leading_components(matrix: Covariance, wanted: int, trace: float, guard: int = GUARD, degree: int = DEGREE,
                       tolerance: float = TOLERANCE) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of ``matrix``, falling, and their unit eigenvectors as columns."""
    size = matrix.size
    width = min(size, wanted + guard)
    block = np.linalg.qr(np.random.default_rng(size).standard_normal((size, width)))[0]
    low = np.inf
    for _ in range(MOST_ROUNDS):
        image = matrix.times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        apart = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if (apart <= tolerance * max(values[0], np.finfo(float).tiny)).all():
            return values[:wanted], block[:, :wanted]
        # The unwanted part reaches from about as far below its mean as twice the mean is below its top.
        high = values[-1]
        mean = (trace - values.sum()) / max(1, size - width)
        low = min(low, values[-1], max(0.0, mean - 2 * abs(high - mean)))
        middle, half = (high + low) / 2, max((high - low) / 2, 1e-9 * values[0])
        # T(k + 1) = 2 x T(k) - T(k - 1), scaled at the largest value to stay within range.
        scale = first = half / (middle - values[0])
        before, now = block, (image - middle * block) * (first / half)
        for _ in range(degree - 1):
            after = 1 / (2 / first - scale)
            before, now = now, (matrix.times(now) - middle * now) * (2 * after / half) - scale * after * before
            scale = after
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {MOST_ROUNDS} rounds; residuals {apart.max():.1e}")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Each vector of ``vectors`` along the leading principal components, with unit variance on each.

    Takes ``vec_id`` and ``embedding``; other columns are ignored. Entries are held as
    ``floor(scale * entry)``. Returns one row per vector and component, which are
    numbered from 1 by falling variance: ``n``, the vectors fitted on; ``deviation``,
    the exact sum of squares of n times the vector less the sum of all; ``whitened``;
    ``explained``, the component's share of all variance; and ``identity_error``, how
    far the covariance of the whitened vectors is from the identity at most.

    Vectors that are null or empty, or hold null or non-finite numbers, are left out,
    and so are those that do not have the most frequent length (the longest of such).
    Repeated rows and rows without an id count like any other. Directions without
    variance are no components, so equal vectors, a single one or none give no rows.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    sound = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    steps = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x * F.lit(float(scale)), F.lit(float(LARGEST))), F.lit(-float(LARGEST)))))
    rows = scratch.keep(vectors.select("vec_id", F.col("embedding").cast("array<double>")).where(sound).select("vec_id", steps.alias("steps")))
    lengths = rows.groupBy(F.size("steps").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    empty = spark.createDataFrame([], f"vec_id {rows.schema['vec_id'].dataType.simpleString()}, component int, n bigint, "
                                      "deviation decimal(38,0), whitened double, explained double, identity_error double")
    if not lengths:
        return empty
    size, count = lengths
    rows = rows.where(F.size("steps") == size)
    sums = [int(s) for s in _summed(rows, lambda steps: steps.sum(0), np.int64)]
    centre = Centre(count, sums)
    matrix = Covariance(rows, count, centre)
    trace = matrix.trace()
    if trace == 0:
        return empty
    values, block = leading_components(matrix, min(components, size), trace)
    real = values > 1e-12 * values[0]
    values, block = values[real], block[:, real]
    spread = block / np.sqrt(values)
    error = float(np.abs(spread.T @ matrix.times(spread) - np.eye(len(values))).max())
    # Squares of whole numbers up to this size add up exactly in 64 bits.
    small = int((2**62 / size) ** 0.5)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                own = _matrix(some["steps"])
                if count * int(np.abs(own).max()) + max(map(abs, sums)) > small:
                    own = own.astype(object)
                apart = ((own * count - np.array(sums, own.dtype)) ** 2).sum(1)
                along = centre(own.astype(np.int64)) @ spread
                yield pa.RecordBatch.from_arrays(
                    [some["vec_id"], pa.array([str(a) for a in apart.tolist()]), pa.array(list(along))], ["vec_id", "deviation", "along"])

    shares = F.array(*(F.lit(float(v)) for v in values / trace))
    kind = rows.schema["vec_id"].dataType.simpleString()
    found = rows.mapInArrow(project, f"vec_id {kind}, deviation string, along array<double>").select(
        "vec_id", F.col("deviation").cast("decimal(38,0)").alias("deviation"), F.posexplode("along").alias("at", "whitened"))
    return found.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their 32 leading principal components, each with unit variance."""
    found = whitened_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("deviation", F.col("deviation").cast("long"))
