"""Table-wide checks of declared key, not-null and length constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import as_column


def over_length(c: str | Column, n: int) -> Column:
    """True when the text, trailing spaces dropped, has more than n code points."""
    return F.coalesce(F.length(F.rtrim(as_column(c))) > n, F.lit(False))


def key_missing(keys: Sequence[str]) -> Column:
    return F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False))


def constraint_violations(df: DataFrame, primary_key: Sequence[str],
                          row_rules: Mapping[str, Column],
                          key_rule: str = "primary_key") -> DataFrame:
    """Count breaches per rule, as rows ``(rule, violations)``.

    ``key_rule`` counts distinct key values (a NULL-containing key is one
    value per distinct combination) that contain a NULL or occur on more
    than one row. Each row rule is a boolean column and counts the rows
    where it is true. One scan: a grouping by key that also sums the row
    rules, then a global aggregate of that; rules with no breach give 0.
    """
    per_key = df.groupBy(*primary_key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(rule).alias(f"__r{i}") for i, rule in enumerate(row_rules.values())])
    totals = per_key.agg(
        F.count_if(key_missing(primary_key) | (F.col("__n") > 1)).alias("__k"),
        *[F.sum(f"__r{i}").alias(f"__r{i}") for i in range(len(row_rules))])
    entries = [F.struct(F.lit(key_rule).alias("rule"), F.col("__k").alias("violations"))]
    entries += [F.struct(F.lit(name).alias("rule"),
                         F.coalesce(F.col(f"__r{i}"), F.lit(0)).cast("long").alias("violations"))
                for i, name in enumerate(row_rules)]
    return totals.select(F.inline(F.array(*entries))).select(
        "rule", F.col("violations").cast("long").alias("violations"))


def first_failing(checks: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first check that is true, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for reason, cond in checks])
