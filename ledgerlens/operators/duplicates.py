"""Finding repeated records.

Two readings of "duplicate" are offered, and they return different rows:

* ``duplicate_extras``: every row after the first of its key, the rows a
  clean-up would delete (NULL keys form one group).
* ``duplicate_members``: every row whose key is shared with a row carrying
  a different id (NULL keys and NULL ids never match).

Neither numbers rows with a window over the key, because one key may hold
a large share of the table; both find what they need with aggregates that
combine map-side, then filter the table against that small result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.groups import broadcast_if_small
from ledgerlens.operators.ordering import Sort, as_column, ordering_struct

SHARED_KEYS_BROADCAST = 1_000_000


def _with_keys(df: DataFrame, keys: Sequence[str | Column],
               collation: str | None = None) -> tuple[DataFrame, list[str]]:
    names = [f"__dk{i}" for i in range(len(keys))]
    cols = [as_column(k) for k in keys]
    if collation:
        cols = [F.collate(c, collation) for c in cols]
    return df.select("*", *[c.alias(n) for c, n in zip(cols, names)]), names


def duplicate_extras(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Sort],
                     drop_null_keys: bool = False, collation: str | None = None) -> DataFrame:
    """Every row except the first of its key group, input columns unchanged.

    ``order`` should order each group completely up to identical copies;
    of several rows tied for first place all but one are returned. With
    ``drop_null_keys`` rows whose key is NULL are left out entirely;
    otherwise all NULL keys form one group. ``collation`` (for example
    ``UTF8_LCASE_RTRIM``) compares string keys under that collation. The
    result has as many rows as the input minus its number of distinct keys.

    Plan: the first order key of each group is an aggregate of small rows
    (combined map-side). Rows are matched with it, and numbered among their
    copies, by group and order key together, so a large group spreads over
    tasks; a row is returned when it isn't its group's first or is a second or
    later copy of it.
    """
    cols = df.columns
    keyed, names = _with_keys(df, keys, collation)
    if drop_null_keys:
        for n in names:
            keyed = keyed.where(F.col(n).isNotNull())
    keyed = keyed.withColumns({"__gk": F.struct(*names), "__o": ordering_struct(keyed, order)})
    firsts = keyed.groupBy("__gk").agg(F.min("__o").alias("__o")).withColumn("__first", F.lit(True))
    joined = keyed.join(firsts, ["__gk", "__o"], "left")
    copy = F.row_number().over(Window.partitionBy("__gk", "__o").orderBy("__o"))
    keep = F.col("__first").isNull() | (F.col("__n") > 1)
    return joined.withColumn("__n", copy).where(keep).select(*cols)


def duplicate_members(df: DataFrame, keys: Sequence[str | Column], id_col: str,
                      collation: str | None = None) -> DataFrame:
    """Rows whose non-NULL key is shared with a row of a different non-NULL id.

    Each qualifying input row is returned once per occurrence, with the
    input columns unchanged. A key qualifies exactly when its smallest and
    largest id differ, so only one small row per repeated key is joined back.
    ``collation`` compares string keys under that collation. Up to
    ``SHARED_KEYS_BROADCAST`` repeated keys are broadcast, so that the rows of a
    frequent key stay where they are.
    """
    cols = df.columns
    keyed, names = _with_keys(df, keys, collation)
    base = keyed.where(F.col(id_col).isNotNull())
    for n in names:
        base = base.where(F.col(n).isNotNull())
    shared = (base.groupBy(*names)
              .agg((F.min(id_col) != F.max(id_col)).alias("__shared"))
              .where("__shared").select(*names))
    shared = broadcast_if_small(shared, SHARED_KEYS_BROADCAST)
    return base.join(shared, on=names, how="left_semi").select(*cols)


def exact_copies(df: DataFrame, id_cols: Sequence[str], copies: str = "copies") -> DataFrame:
    """Rows occurring more than once with equal values in every column.

    NULL equals NULL here. Returns ``id_cols`` of each repeated row and its
    number of occurrences.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
    return counted.where(F.col(copies) > 1).select(*id_cols, copies)
