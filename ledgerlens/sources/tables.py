"""Reading tables by catalog name or Parquet path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.sources.schemas import schema_for


def table_path(folder: str, table: str) -> str:
    """Path of a table stored as ``<folder>/<table>.parquet``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, source: str, columns: Sequence[str] | None = None,
               schema: T.StructType | None = None) -> DataFrame:
    """Read all or some columns of a catalog table or a Parquet path.

    A source containing ``/`` is a path; anything else is a catalog name.
    For paths, ``schema`` (or the declared schema of a known table, taken
    from the file name) is applied instead of inferring one. Selecting
    ``columns`` here lets the scan read only those columns.
    """
    if "/" in source:
        if schema is None:
            stem = source.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
            schema = schema_for(stem)
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(source)
    else:
        df = spark.table(source)
    if columns is not None:
        df = df.select(*columns)
    return df
