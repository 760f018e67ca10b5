"""Embeddings on uncorrelated axes of equal spread.

Mean and covariance are summed over the partitions, so only tables of the size of
one covariance matrix reach Spark's driver, however many vectors there are. There
the leading eigenvectors are computed (``contour``), and every vector is then
projected on them where it lies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.contour import leading_eigenpairs

BLOCK = 4096  # vectors multiplied at once


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: ``centre``, unit ``axes`` as columns, their variances and that of all dimensions.

    ``totals`` are the sums that the centre comes from.
    """

    rows: int
    totals: list
    centre: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float


def is_complete(vector: str) -> Column:
    """Whether a vector is there and has finite entries only."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, finite)


def _matrices(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(-1, size)
    for low in range(0, len(values), BLOCK):
        yield values[low: low + BLOCK]


def _products(batches: Iterable[pa.RecordBatch], centre: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros((len(centre), len(centre)))
    for batch in batches:
        for block in _matrices(batch.column(0), len(centre)):
            block = block - centre
            total += block.T @ block
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "part"])


def covariance(df: DataFrame, vector: str, centre: np.ndarray, rows: int) -> np.ndarray:
    """Covariance (divisor ``rows``) of the vectors around ``centre``, which is taken off before multiplying."""
    parts = df.select(vector).mapInArrow(partial(_products, centre=centre), "place long, part double")
    sums = np.zeros(len(centre) ** 2)
    for place, part in parts.groupBy("place").agg(F.sum("part")).collect():
        sums[place] = part
    return sums.reshape(len(centre), len(centre)) / max(rows, 1)


def dimension_sums(df: DataFrame, vector: str) -> tuple[int, list]:
    """The number of vectors and the sum of each dimension, exact for whole numbers.

    Where lengths differ, only vectors of the most frequent length count (of equals the longest).
    """
    sums = (df.select(F.size(vector).alias("size"), F.posexplode(vector).alias("place", "x"))
            .groupBy("size", "place").agg(F.count("*").alias("rows"), F.sum("x").alias("total")))
    found = sums.groupBy("size").agg(F.max("rows").alias("rows"), F.sort_array(F.collect_list(
        F.struct("place", "total"))).alias("totals")).orderBy(F.desc("rows"), F.desc("size")).first()
    return (found.rows, [t.total for t in found.totals]) if found else (0, [])


def fit_whitening(df: DataFrame, vector: str, components: int) -> Whitening:
    """Fit on all complete vectors of ``df``; fewer ``components`` where fewer axes vary."""
    whole = df.where(is_complete(vector))
    rows, totals = dimension_sums(whole, vector)
    centre = np.array([float(t) for t in totals]) / max(rows, 1)
    spread = covariance(whole.where(F.size(vector) == len(centre)), vector, centre, rows)
    variances, axes = leading_eigenpairs(spread, components)
    return Whitening(rows, totals, centre, axes, variances, float(spread.trace()))


def _project(batches: Iterable[pa.RecordBatch], vector: str, name: str, fitted: Whitening) -> Iterator[pa.RecordBatch]:
    scaled = fitted.axes / np.sqrt(fitted.variances)
    for batch in batches:
        blocks = [(m - fitted.centre) @ scaled for m in _matrices(batch.column(vector), len(fitted.centre))]
        flat = np.concatenate(blocks or [np.zeros((0, scaled.shape[1]))])
        offsets = pa.array(np.arange(len(flat) + 1, dtype=np.int32) * scaled.shape[1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(flat.ravel()))], names=[*batch.schema.names, name])


def whitened(df: DataFrame, vector: str, fitted: Whitening, name: str = "whitened") -> DataFrame:
    """The rows of ``df`` that have a complete vector of the fitted length, with its projections as ``name``.

    NULL vectors, those with a NULL, infinite or NaN entry and those of another length are left out.
    """
    usable = df.where(is_complete(vector) & (F.size(vector) == len(fitted.centre)))
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))])
    return usable.mapInArrow(partial(_project, vector=vector, name=name, fitted=fitted), schema)


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Each vector's place on the leading axes, one row for each axis, with figures to judge the fit by.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers.
    Returns ``vec_id``, ``component`` (from 1, by falling variance), ``n``
    (vectors fitted), ``deviation`` (sum over dimensions of ``(n * x - total) ^ 2``,
    exact; NULL beyond 64 bits), ``whitened``, ``explained`` (the axis' share of
    all variance) and ``identity_error``, by how much the covariance of the result
    is off the identity at most. Incomplete vectors are left out. Vectors that
    don't vary give no rows.
    """
    whole = vectors.select("vec_id", "vector").where(is_complete("vector"))
    fitted = fit_whitening(whole, "vector", components)
    count = len(fitted.variances)
    columns = "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    if not count:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows, totals = fitted.rows, fitted.totals
    result = whitened(whole, "vector", fitted)
    off = covariance(result, "whitened", np.zeros(count), rows) - np.eye(count)
    apart = lambda x, total: F.try_subtract(F.try_multiply(F.lit(rows), x), total)
    squares = F.transform(F.zip_with("vector", F.array(*(F.lit(t) for t in totals)), apart), lambda a: F.try_multiply(a, a))
    shares = F.array(*(F.lit(float(v / fitted.total_variance)) for v in fitted.variances))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda a, x: F.try_add(a, x))
    return (result.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .withColumns({"component": F.col("at") + 1, "n": F.lit(rows).cast("long"), "explained": F.get(shares, F.col("at")),
                          "identity_error": F.lit(float(np.abs(off).max()))}).select(*columns))
