"""Embedding whitening from exact cross-products, counted on bit planes.

Entries become integers. Each dimension is then stored as bit planes: plane b holds bit b of all rows,
packed 64 rows to a word. The product of two dimensions, summed over the rows, is the number
of ones that their planes share, weighted by the planes' places, so AND and popcount give it exactly.
A dimension that is 1 in every row goes along; its products are the row count and the sums. The
tasks' sums add up to exact totals, which are centred as integers before anything is rounded:
a large common offset in the data costs no precision.

Only the totals of the dimension pairs reach Spark's driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, work_root
from .vectors import is_usable, matrices

# An entry c counts as the integer floor(SCALE * c), held within MOST.
SCALE = 1024
MOST = 2**40
# Rows whose planes are packed at once.
BLOCK = 8192


class Whitening(NamedTuple):
    """What a fit found out about vectors of ``size`` dimensions."""

    size: int
    n: int
    sums: list[int]
    axes: np.ndarray  # a column per component: unit eigenvector over the root of its eigenvalue
    explained: list[float]
    identity_error: float


def as_integers(vectors: np.ndarray) -> np.ndarray:
    """Entries in whole steps of 1 / SCALE, rounded down."""
    return np.clip(np.floor(vectors * SCALE), -MOST, MOST).astype(np.int64)


def cross_products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all columns of an integer matrix, the first one being all 1.

    Only the upper triangle is filled.
    """
    low = int(rows.min())
    shifted = (rows - low).T
    shifted[0] = 1
    bits = int(shifted.max()).bit_length()
    planes = np.zeros((len(shifted), bits, -(-len(rows) // 64) * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits(((shifted >> b) & 1).astype(np.uint8), axis=1)
        planes[:, b, : packed.shape[1]] = packed
    words = planes.view(np.uint64)
    weights = np.array([1 << b for b in range(bits)], np.int64 if 2 * bits + 20 < 63 else object)
    total = np.zeros((len(shifted), len(shifted)), object)
    for i, own in enumerate(words):
        for b in range(bits):
            shared = np.bitwise_count(own[b] & words[i:]).sum(2, np.int64)
            total[i, i:] += ((shared * weights).sum(1) << b) if weights.dtype != object else (shared.astype(object) * weights).sum(1) * (1 << b)
    # Undo the shift: (x + low) (y + low) = x y + low (x + y) + low ** 2.
    n, sums = total[0, 0], total[0].copy()
    sums[0] = 0
    total[1:, 1:] += low * (sums[1:, None] + sums[None, 1:]) + n * low * low
    total[0, 1:] += n * low
    return total


def scatter(embeddings: DataFrame) -> DataFrame:
    """``size``, ``i``, ``j``, ``total``: summed products of dimensions i <= j, from 1, of all vectors of a size.

    Dimension 0 is 1 in every row.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, vectors in matrices(batch.column(0)):
                for at in range(0, len(vectors), BLOCK):
                    rows = as_integers(vectors[at : at + BLOCK])
                    part = cross_products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
                    totals[rows.shape[1]] = totals.get(rows.shape[1], 0) + part
        for size, total in totals.items():
            i, j = np.triu_indices(len(total))
            values = pa.array([Decimal(int(x)) for x in total[i, j]], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(i), size), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["size", "i", "j", "total"])

    parts = embeddings.where(is_usable(F.col("embedding"))).select("embedding").mapInArrow(count, "size int, i int, j int, total decimal(38,0)")
    return parts.groupBy("size", "i", "j").agg(F.sum("total").alias("total"))


def fit_whitening(embeddings: DataFrame, components: int = 8) -> Whitening | None:
    """Principal axes of the usable vectors of ``embedding``; None if there is none.

    Vectors need one length: that of most vectors counts, of equally many the greater one. Axes
    along which the vectors don't differ can't be whitened and are left out.
    """
    work_root(embeddings.sparkSession)  # checkpoints need the session's shared folder
    totals = scatter(embeddings).checkpoint()
    most = totals.where("i = 0 AND j = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    size, n = most["size"], int(most["total"])
    products = np.zeros((size + 1, size + 1), object)
    for row in totals.where(F.col("size") == size).collect():
        products[row["i"], row["j"]] = products[row["j"], row["i"]] = int(row["total"])
    sums = products[0, 1:]
    covariance = ((n * products[1:, 1:] - np.outer(sums, sums)) / (n * n)).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    differ = values > max(values[0], 0) * size * np.finfo(float).eps
    values, vectors = values[differ], vectors[:, differ]
    axes = vectors / np.sqrt(values)
    error = np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0)
    return Whitening(size, n, list(sums), axes, list(values / np.trace(covariance)), float(error))


def whiten(embeddings: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's place on the principal axes, scaled to variance 1: a row per vector and component.

    ``vec_id``; ``component`` from 1, by falling variance; ``n`` vectors in the fit; ``deviation``, the
    squared distance from the mean, times n ** 2 and in squared steps of 1 / SCALE, null if it takes more
    than 38 digits; ``whitened``; ``explained``, the component's share of the variance; ``identity_error``,
    how far the covariance of the result is from the identity.

    Vectors that are null, empty, or hold null or non-finite entries are left out, as are those of another
    length than most. Equal rows count and return as often as they occur. If all vectors are
    equal, or there is none, the result is empty.
    """
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    fit = fit_whitening(embeddings, components)
    if fit is None:
        return embeddings.sparkSession.createDataFrame([], schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, vectors in matrices(batch.column("embedding")):
                count = len(fit.explained)
                if vectors.shape[1] != fit.size or not count:
                    continue
                rows = as_integers(vectors)
                widest = fit.n * (int(np.abs(rows).max()) + MOST // 2**20) + max(map(abs, fit.sums))
                kind = np.int64 if fit.size * widest**2 < 2**63 else object
                apart = rows.astype(kind) * fit.n - np.array(fit.sums, kind)
                squares = [Decimal(int(x)) if x < 10**38 else None for x in (apart * apart).sum(1)]
                whitened = (apart / fit.n).astype(np.float64) @ fit.axes
                columns = [
                    np.repeat(batch.column("vec_id").take(pa.array(places)).to_pylist(), count).tolist(),
                    np.tile(np.arange(1, count + 1), len(rows)),
                    np.full(whitened.size, fit.n),
                    [x for x in squares for _ in range(count)],
                    whitened.ravel(),
                    np.tile(fit.explained, len(rows)),
                    np.full(whitened.size, fit.identity_error),
                ]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.decimal128(38, 0), pa.float64(), pa.float64(), pa.float64()]
                names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return embeddings.where(is_usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), "embedding").mapInArrow(place, schema)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first eight whitened components of all embeddings."""
    found = whiten(read_table(spark, tables, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
