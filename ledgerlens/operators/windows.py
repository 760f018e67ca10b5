"""Rankings, running totals and top-n on detail rows.

A plain Spark window puts a whole group into one task. A group (or, for a
table-wide running total, the whole table) can hold a large share of the rows,
so the operators here first deal the rows into ranges of the full sort key:
group, order and, among equal rows, their place in the input. Every range holds
about equally many rows however often one value repeats. Windows then run
within a range, and a small table carries what earlier ranges hold of the same
group: only a group that crosses a range boundary has rows there, at most two
for each range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import Sort, as_column, window_order
from ledgerlens.session import work_path

# monotonically_increasing_id() counts rows in its lower 33 bits and partitions above them.
_ROW_BITS = 33


def _placed(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Sort],
            ranges: int | None) -> DataFrame:
    """``df`` with its group ``__g``, range ``__range`` and place in the sort order ``__at``.

    Written once to the work folder, so that all later steps see the same ranges.
    """
    # A struct is never NULL, so NULL group values partition and join as one group.
    group = F.struct(*[as_column(k).alias(f"k{i}") for i, k in enumerate(keys)]) if keys else F.lit(0)
    staged = df.withColumns({"__g": group, "__tie": F.monotonically_increasing_id()})
    sort = [F.col("__g").asc(), *window_order(order), F.col("__tie").asc()]
    dealt = staged.repartitionByRange(*([ranges] if ranges else []), *sort)
    placed = (dealt.sortWithinPartitions(*sort).drop("__tie")
              .withColumn("__at", F.monotonically_increasing_id()))
    path = work_path(df.sparkSession, "sorted-ranges")
    placed.write.parquet(path)
    return (df.sparkSession.read.schema(placed.schema).parquet(path)
            .withColumn("__range", F.shiftright("__at", _ROW_BITS)))


def _with_running(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Sort],
                  sums: Mapping[str, Column], means: Mapping[str, Column],
                  ranges: int | None) -> DataFrame:
    """``df`` with running sums, and means over the whole group, of the given values."""
    cols = df.columns
    values = {f"__v{i}": v for i, v in enumerate([*sums.values(), *means.values()])}
    placed = _placed(df.withColumns(values), keys, order, ranges)
    earlier = Window.partitionBy("__g").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy("__g")
    totals = placed.groupBy("__g", "__range").agg(
        *[F.sum(v).alias(f"__s{v}") for v in values], *[F.count(v).alias(f"__c{v}") for v in values])
    crossing = totals.select(
        "__g", "__range", F.count("*").over(group).alias("__parts"),
        *[F.sum(f"__s{v}").over(earlier).alias(f"__b{v}") for v in values],
        *[F.sum(f"__s{v}").over(group).alias(f"__t{v}") for v in values],
        *[F.sum(f"__c{v}").over(group).alias(f"__n{v}") for v in values]).where("__parts > 1")
    # At most two rows for each range: one group begun earlier, one that goes on in the next.
    joined = placed.join(F.broadcast(crossing), ["__g", "__range"], "left")
    within = Window.partitionBy("__range", "__g")
    so_far = within.orderBy("__at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = {}
    for v, name in zip(values, [*sums, *means], strict=True):
        if name in sums:
            local, before = F.sum(v).over(so_far), F.col(f"__b{v}")
            out[name] = F.coalesce(before + local, before, local)
        else:
            total = F.when(F.col("__parts").isNull(), F.sum(v).over(within)).otherwise(F.col(f"__t{v}"))
            count = F.coalesce(F.col(f"__n{v}"), F.count(v).over(within))
            out[name] = F.when(count > 0, total.cast("double") / count)
    return joined.select(*cols, *[c.alias(n) for n, c in out.items()])


def running_total(df: DataFrame, value: str | Column, order: Sequence[Sort],
                  partition_by: Sequence[str | Column] = (), name: str = "running_total",
                  ranges: int | None = None) -> DataFrame:
    """Add the running sum of ``value`` per group along ``order``.

    Inclusive ``ROWS`` frame: tied rows get different totals, so ``order``
    should be unique up to identical copies. NULL values are skipped and the
    total stays NULL until the first non-NULL value. NULL group values form
    one group. ``ranges`` is the number of ranges that the rows are dealt
    into; by default Spark's shuffle settings decide.
    """
    v = as_column(value)
    result_type = df.select(F.sum(v)).schema.fields[0].dataType
    out = _with_running(df, partition_by, order, {"__rt": v}, {}, ranges)
    return out.select(*df.columns, F.col("__rt").cast(result_type).alias(name))


def number_rows(df: DataFrame, order: Sequence[Sort], partition_by: Sequence[str | Column] = (),
                name: str = "row_number", ranges: int | None = None) -> DataFrame:
    """Number rows 1..n per group along ``order`` (ties numbered arbitrarily)."""
    return _with_running(df, partition_by, order, {name: F.lit(1).cast("long")}, {}, ranges)


def rank_and_average(df: DataFrame, keys: Sequence[str | Column], value: str | Column,
                     order: Sequence[Sort], rank_name: str, avg_name: str,
                     ranges: int | None = None) -> DataFrame:
    """Number rows within each group along ``order`` and add the group mean.

    The mean is over the whole group (not a running mean), of non-NULL
    values, computed from the exact sum and returned as a double.
    """
    return _with_running(df, keys, order, {rank_name: F.lit(1).cast("long")},
                         {avg_name: as_column(value)}, ranges)


def top_n_per_group(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Sort],
                    n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows of each group along ``order``, numbered 1..n.

    The filter on the row number lets Spark keep only n rows per group in
    each task before the shuffle, so a huge group moves n rows per task.
    """
    w = Window.partitionBy(*[as_column(k) for k in keys]).orderBy(*window_order(order))
    return df.withColumn(name, F.row_number().over(w).cast("long")).where(F.col(name) <= n)
