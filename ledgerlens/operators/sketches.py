"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are single aggregates whose partial states merge map-side, so a group
holding most of the table costs one small state per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import as_column


def approx_distinct_by_group(df: DataFrame, keys: Sequence[str], value: str | Column,
                             name: str, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Estimated distinct non-NULL values per group, exact for small groups.

    A HyperLogLog++ estimate (relative standard deviation ``rsd``) is taken
    for every group. Groups whose estimate is below a safe multiple of
    ``exact_below`` are counted exactly from their own rows only, so small
    groups get exact answers and large groups never pay for an exact
    distinct.
    """
    v = as_column(value)
    staged = df.select(*keys, v.alias("__v"))
    est = staged.groupBy(*keys).agg(F.approx_count_distinct("__v", rsd).alias("__est"))
    est = est.withColumn("__gk", F.struct(*keys))
    threshold = 4 * exact_below
    small = est.where(F.col("__est") < threshold).select("__gk")
    exact = (staged.withColumn("__gk", F.struct(*keys))
             .join(small, "__gk", "left_semi")
             .groupBy("__gk").agg(F.count_distinct("__v").alias("__exact")))
    return (est.join(exact, "__gk", "left")
            .select(*keys, F.coalesce("__exact", "__est").cast("long").alias(name)))


def approx_quantiles_by_group(df: DataFrame, keys: Sequence[str], value: str | Column,
                              probabilities: Sequence[float], names: Sequence[str],
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (rank error at most n / ``accuracy``).

    The value returned for probability p sits at rank ceil(p * n) of the
    group's sorted non-NULL values, give or take the rank error; groups
    with fewer than ``accuracy`` values get exact ranks. NULL when the group
    has no values.
    """
    v = as_column(value)
    q = F.percentile_approx(v, list(probabilities), accuracy).alias("__q")
    out = df.groupBy(*keys).agg(q)
    return out.select(*keys, *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_totals(df: DataFrame, key: str, value: str | Column, k: int, name: str) -> DataFrame:
    """The ``k`` keys with the largest sum of ``value`` and their sums.

    The per-key sums come from one aggregate (map-side combined, one row per
    key afterwards); the top-k keeps k rows per task before merging, so no
    task sees more than k rows per input partition. Ties break by key.
    """
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(as_column(value)).alias(name))
    return totals.orderBy(F.col(name).desc(), F.col(key).asc()).limit(k)
