"""Typed catalog tables and validated, whole-batch appends.

``create_table`` declares a Parquet table from a column spec (with
``VARCHAR(n)`` and ``NOT NULL`` as declared). ``append_rows`` checks a
batch against the declared key, not-null and length rules, including key
values already stored, and appends it whole or not at all. Parquet tables
do not enforce a primary key and accept NULL in a NOT NULL column, so the
check runs as a Spark job before the write. The batch is materialised
first, so the rows checked are the rows written. Safe for one writer at a
time per table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.constraints import constraint_violations, key_missing, over_length
from ledgerlens.session import checkpoint_root


@dataclass(frozen=True)
class Column:
    """One declared column: SQL type (e.g. ``BIGINT``, ``VARCHAR(30)``) and nullability."""

    name: str
    sql_type: str
    nullable: bool = True

    @property
    def max_length(self) -> int | None:
        t = self.sql_type.strip().upper()
        if t.startswith(("VARCHAR(", "CHAR(")):
            return int(t[t.index("(") + 1:t.index(")")])
        return None


@dataclass(frozen=True)
class TableSpec:
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()

    @property
    def not_null(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if not c.nullable)

    @property
    def max_lengths(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


class RejectedBatch(ValueError):
    """Raised when a batch breaks a declared rule; carries the counts per rule."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(f"batch rejected: {dict(violations)}")
        self.violations = dict(violations)


def create_table(spark: SparkSession, name: str, spec: TableSpec, path: str) -> None:
    """Declare the table (if missing) as Parquet at ``path``."""
    cols = ", ".join(f"{c.name} {c.sql_type}{'' if c.nullable else ' NOT NULL'}"
                     for c in spec.columns)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{path}'")


def declared_violations(df: DataFrame, spec: TableSpec,
                        stored_keys: DataFrame | None = None) -> DataFrame:
    """Rows ``(rule, violations)`` for primary_key, not_null and max_length.

    primary_key counts distinct key values that are NULL, repeat within the
    batch, or (with ``stored_keys``) already exist in the table.
    """
    rules = {
        "not_null": F.lit(False) if not spec.not_null else
        F.greatest(F.lit(False), *[F.col(c).isNull() for c in spec.not_null]),
        "max_length": F.greatest(F.lit(False), *[over_length(c, n)
                                                 for c, n in spec.max_lengths.items()]),
    }
    if not spec.primary_key:
        totals = df.agg(*[F.count_if(rule).alias(n) for n, rule in rules.items()])
        return totals.select(F.inline(F.array(
            F.struct(F.lit("primary_key").alias("rule"), F.lit(0).cast("long").alias("violations")),
            *[F.struct(F.lit(n).alias("rule"), F.col(n).cast("long").alias("violations"))
              for n in rules])))
    counts = constraint_violations(df, list(spec.primary_key), rules)
    if stored_keys is None:
        return counts
    pk = list(spec.primary_key)
    clashing = (df.where(~key_missing(pk)).select(*pk).distinct()
                .join(stored_keys.select(*pk).distinct(), pk, "left_semi").count())
    return counts.withColumn("violations", F.when(F.col("rule") == "primary_key",
                                                  F.col("violations") + F.lit(clashing))
                             .otherwise(F.col("violations")))


def append_rows(spark: SparkSession, df: DataFrame, name: str, spec: TableSpec) -> int:
    """Append ``df`` to table ``name`` if it breaks no declared rule.

    Returns the number of rows written; raises ``RejectedBatch`` (writing
    nothing) otherwise. Columns are matched by position, as in
    ``INSERT INTO``; a batch with more or fewer columns than the table is
    refused with ``ValueError``.
    """
    if len(df.columns) != len(spec.columns):
        raise ValueError(f"table {name} has {len(spec.columns)} columns, the batch has {len(df.columns)}")
    checkpoint_root(spark)
    batch = df.toDF(*[c.name for c in spec.columns])
    batch = batch.checkpoint(eager=True)
    stored = spark.table(name) if spec.primary_key else None
    counts = {r.rule: r.violations for r in declared_violations(batch, spec, stored).collect()}
    if any(counts.values()):
        raise RejectedBatch(counts)
    batch.write.insertInto(name)
    return batch.count()
