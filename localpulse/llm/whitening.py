"""Embedding whitening: vectors on their principal components, each scaled to a variance of 1.

The covariance matrix is never formed. The components come from products of it with a few vectors, each a pass over the
centred rows in which every task adds up its own share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from localpulse.llm.eigenpairs import largest_eigenpairs
from localpulse.llm.vectors import dimensions, matrix, summed, whole_vectors
from localpulse.sources.staging import stage

NO_VARIANCE = 1e-12  # of the largest component's, below which a component is constant


def whiten(
    vectors: DataFrame, components: int = 16, factor: float = 64.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``<id>, component, n, deviation, whitened, explained, identity_error`` for each row and each of its components.

    Vectors are multiplied by ``factor`` and rounded down to whole numbers x. Mean and covariance are those of the ``n``
    different vectors, each counted once. Components are numbered from 1 by falling variance; there are at most as many as
    dimensions. ``whitened`` is the centred vector's share of the component over its standard deviation, and NULL for a component
    without variance. ``explained`` is the component's share of all variance, NULL if there is none. ``deviation`` is n^2
    times the squared distance of x from the mean, as an exact whole number, or NULL if that doesn't fit a long.
    ``identity_error`` is the largest difference between the covariance of ``whitened`` and the identity.

    Rows without a vector or with a missing or non-finite component are left out. Repeated rows and rows without an id are
    returned like any others. Other columns are ignored.
    """
    rows = stage(whole_vectors(vectors, factor, vector_column, (id_column,)).drop("norm"), "vectors")
    width = dimensions(rows)
    fit = stage(rows.select(F.expr(f"rpad(x, {4 * width}, X'00')").alias("x")).distinct(), "distinct")
    n = fit.count()
    sums = summed(fit, lambda x: x.sum(axis=0, dtype=np.int64), width, "long")
    mean = sums / max(n, 1)

    def covariance_times(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return summed(fit, part, width) / max(n, 1)

    variance = float(summed(fit, lambda x: ((x - mean) ** 2).sum(axis=0), width).sum()) / max(n, 1)
    values, directions = largest_eigenpairs(covariance_times, width, components) if width else (np.empty(0), np.empty((0, 0)))
    varies = values > NO_VARIANCE * values.max(initial=0)
    scaled = directions / np.sqrt(np.where(varies, values, 1.0))

    def products(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ scaled[:, varies]
        return white.T @ white

    error = float(np.abs(summed(fit, products, width) / max(n, 1) - np.eye(int(varies.sum()))).max(initial=0))
    count = len(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            white = (x - mean) @ scaled
            away = n * x.astype(np.int64) - sums
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
            deviation = pa.array((away * away).sum(axis=1), mask=~fits)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            shares = np.tile(values / variance if variance else np.zeros(count), len(x))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(each), n, np.int64)),
                    deviation.take(each),
                    pa.array(white.ravel(), mask=~np.tile(varies, len(x))),
                    pa.array(shares, mask=np.full(len(each), not variance)),
                    pa.array(np.full(len(each), error)),
                ],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    kind = dict(vectors.dtypes)[id_column]
    return rows.mapInArrow(
        project,
        f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double",
    )
