"""Per-group extremes, totals and group values attached to detail rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import as_column
from ledgerlens.session import checkpoint_root


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key once, NULL included."""
    return df.select(*keys).distinct()


def group_min_max(df: DataFrame, keys: Sequence[str], value: str | Column,
                  min_name: str = "min_value", max_name: str = "max_value",
                  keep_null_keys: bool = False) -> DataFrame:
    """One row per key with the lowest and highest non-NULL value.

    Rows with a NULL key are dropped unless ``keep_null_keys``; a key whose
    values are all NULL keeps its row with NULL extremes. One aggregate, so
    one scan and one shuffle of map-side partial results.
    """
    v = as_column(value)
    if not keep_null_keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.min(v).alias(min_name), F.max(v).alias(max_name))


def broadcast_if_small(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``max_rows`` rows.

    The frame is first materialised with a reliable checkpoint (so it is
    computed once and the count is exact), then counted. Beyond the bound
    it is marked for a sort-merge join, so no size estimate can broadcast it.
    """
    checkpoint_root(small.sparkSession)
    materialised = small.checkpoint(eager=True)
    if materialised.count() <= max_rows:
        return F.broadcast(materialised)
    return materialised.hint("merge")


def with_group_values(df: DataFrame, keys: Sequence[str | Column],
                      aggregates: Mapping[str, Column],
                      broadcast_below: int | None = None) -> DataFrame:
    """Attach per-group aggregates to every row of the group.

    Equivalent to an unordered window over the group, computed as an
    aggregate joined back on the group key instead: the aggregate combines
    map-side, the joined side has one row per group, and no task ever holds
    a whole group (adaptive execution splits skewed partitions of the
    detail side). With ``broadcast_below`` the group table is counted and,
    when it has at most that many rows, broadcast, so the detail rows are
    not shuffled at all. NULL keys form one group: the key is wrapped in a
    struct, which is never NULL itself.
    """
    cols = df.columns
    gkey = F.struct(*[as_column(k) for k in keys])
    keyed = df.withColumn("__gk", gkey)
    totals = keyed.groupBy("__gk").agg(*[a.alias(n) for n, a in aggregates.items()])
    if broadcast_below is not None:
        totals = broadcast_if_small(totals, broadcast_below)
    return keyed.join(totals, on="__gk", how="inner").select(*cols, *aggregates.keys())


def with_partition_total(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
                         name: str, broadcast_below: int | None = None) -> DataFrame:
    """Every row with the sum of ``value`` over its group (NULL keys one group)."""
    return with_group_values(df, keys, {name: F.sum(as_column(value))}, broadcast_below)
