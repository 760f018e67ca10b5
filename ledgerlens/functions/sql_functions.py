"""Registering and calling named SQL scalar functions.

A function is defined once in a namespace of the session catalog with a
SQL body (``RETURN expr``). Spark inlines the body into every query that
calls it, so calls run as ordinary JVM expressions inside whole-stage
code generation, with no Python worker involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if missing, storing it at ``location`` if given."""
    if location is None:
        location = f"{checkpoint_root(spark)}/ledgerlens/catalog/{namespace}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")


def define_function(spark: SparkSession, name: str, returns: str, body: str,
                    params: Sequence[tuple[str, str]] = (),
                    namespace_location: str | None = None) -> str:
    """Create or replace the SQL function ``name`` and return its name.

    ``params`` are ``(name, type)`` pairs; ``body`` is one SQL expression
    over them. A qualified ``name`` (``ns.fn``) is stored in namespace
    ``ns``, created when missing. Defining the same name again replaces it.
    """
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0], namespace_location)
        kind = "FUNCTION"
    else:
        kind = "TEMPORARY FUNCTION"
    args = ", ".join(f"{p} {t}" for p, t in params)
    spark.sql(f"CREATE OR REPLACE {kind} {name}({args}) RETURNS {returns} RETURN {body}")
    return name


def call(name: str, *args: str | Column) -> Column:
    """A column calling the named function on the given columns."""
    return F.call_function(name, *[F.col(a) if isinstance(a, str) else a for a in args])


def with_function_column(df: DataFrame, name: str, alias: str, *args: str | Column) -> DataFrame:
    """``df`` with a column ``alias`` holding the named function applied to ``args``."""
    return df.withColumn(alias, call(name, *args))
