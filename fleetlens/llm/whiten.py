"""Whitening of embeddings: principal components scaled to unit variance.

Mean and covariance of all vectors are summed up in whole numbers, so they are exact for
any offset and do not depend on how the rows are dealt to tasks. Only sums per dimension
and per pair of dimensions leave the tasks.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.eigen import leading_eigenpairs
from fleetlens.llm.frames import map_arrow, materialize, pick

COMPONENTS = 32
_SUMS = pa.decimal128(38)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; short ones are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _product_sums(df: DataFrame, width: int, rows) -> dict[tuple[int, int], int]:
    """Sums of ``x[i] * x[j]`` over all rows of ``rows(batch)``; place ``width`` is always 1,
    so that ``(width, i)`` holds plain sums."""
    def run(batches):
        total = np.zeros((width + 1, width + 1), object)
        for batch in batches:
            x = rows(batch)
            x = np.concatenate([x, np.ones((len(x), 1), np.int64)], axis=1)
            # whole numbers up to 2**53 are exact in floating point, which is faster
            fits = int(np.abs(x).max()) ** 2 * len(x) < 2 ** 53
            x = x.astype(float if fits else object)
            total += (x.T @ x).astype(np.int64).astype(object) if fits else x.T @ x
        i, j = np.triu_indices(width + 1)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array([Decimal(v) for v in total[i, j]], _SUMS)],
                              names=["i", "j", "total"])

    sums = (df.mapInArrow(run, "i long, j long, total decimal(38,0)")
            .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")))
    return {(r.i, r.j): int(r.total) for r in sums.collect()}


def covariance(sums: dict[tuple[int, int], int], width: int, n: int) -> np.ndarray:
    """The covariance with divisor ``n``, rounded once at its end."""
    out = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            out[i, j] = out[j, i] = (n * sums[i, j] - sums[i, width] * sums[j, width]) / (n * n)
    return out


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``vectors`` (``vec_id``, ``code``: whole numbers) along the leading principal
    components, in one row per vector and component: ``vec_id``, ``component`` (from 1 by falling
    variance), ``n`` (vectors in all), ``deviation`` (the sum over dimensions of
    ``(n * x - sum of x) ** 2``, exact), ``whitened``, ``explained`` (the component's share of the
    total variance) and ``identity_error``, the largest difference between the results'
    covariance and the identity, measured over all rows.

    Components without variance have no rows, so vectors that are all equal, or a single one,
    give none. Vectors that are NULL or hold a NULL are left out; short vectors are filled up with zeros. Repeated
    rows count and stay.
    """
    vectors = materialize(pick(vectors, "vec_id", "code").filter("forall(code, x -> x is not null)"), "vectors")
    n, width = vectors.agg(F.count("*"), F.max(F.size("code"))).first()
    width = width or 0
    sums = vectors.select(F.posexplode("code").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"))
    total = np.zeros(width, np.int64)
    for row in sums.collect():
        total[row.i] = row.x
    base = total // max(n, 1)  # centred to the nearest whole number; the rest is exact arithmetic

    raw = _product_sums(vectors, width, lambda b: _rows(b["code"], width) - base)
    spread = covariance(raw, width, n) if n else np.zeros((width, width))
    values, axes = leading_eigenpairs(spread, components)
    rest = np.array([int(t) - n * int(b) for t, b in zip(total, base)], np.int64)
    scaled = axes / np.sqrt(values)

    def project(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        centred = _rows(column, width) - base
        return centred, (centred - rest / max(n, 1)) @ scaled

    error = _identity_error(vectors, lambda b: project(b["code"])[1], len(values), n)
    shares = values / np.trace(spread) if len(values) else values

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        centred, found = project(batch["code"])
        k = len(values)
        return pa.record_batch([
            batch["vec_id"].take(pa.array(np.repeat(np.arange(len(found)), k))),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(found))),
            pa.array(np.repeat(_squares(centred, n, rest), k), _SUMS),
            pa.array(found.ravel()), pa.array(np.tile(shares, len(found)))],
            names=["vec_id", "component", "deviation", "whitened", "explained"])

    found = map_arrow(vectors, rows, "vec_id long, component int, deviation decimal(38,0), "
                                     "whitened double, explained double")
    return found.select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                        "explained", F.lit(error).alias("identity_error"))


def _squares(centred: np.ndarray, n: int, rest: np.ndarray) -> np.ndarray:
    """Each row's sum of ``(n * x - sum) ** 2`` as exact decimals."""
    size = n * int(np.abs(centred).max(initial=0)) + int(np.abs(rest).max(initial=0))
    exact = np.int64 if size ** 2 * centred.shape[1] < 2 ** 63 else object
    off = centred.astype(exact) * n - rest.astype(exact)
    return np.array([Decimal(int(v)) for v in (off * off).sum(axis=1)], object)


def _identity_error(vectors: DataFrame, rows, k: int, n: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most."""
    if not k:
        return 0.0

    def run(batches):
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            x = rows(batch)
            x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
            total += x.T @ x
        i, j = np.triu_indices(k + 1)
        yield pa.record_batch([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    sums = (vectors.mapInArrow(run, "i long, j long, total double").groupBy("i", "j")
            .agg(F.sum("total").alias("total")).collect())
    out = np.zeros((k + 1, k + 1))
    for row in sums:
        out[row.i, row.j] = row.total / n
    mean = out[:k, k]
    return float(np.abs(np.triu(out[:k, :k] - np.outer(mean, mean) - np.eye(k))).max())
