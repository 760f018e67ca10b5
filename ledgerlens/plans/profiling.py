"""A profile of every column of the warehouse tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.timeparts import utc_date
from ledgerlens.sources import read_table, table_path

TABLES = ("users", "employees", "products", "internet_sales", "prospective_buyers")
# Sketches of 2^14 registers: a standard error of 0.8%, and exact counts while values are few.
SKETCH_BITS = 14


def _as_text(value: Column, kind: T.DataType) -> Column:
    """Timestamps as UTC with microseconds, everything else as Spark writes it."""
    if not isinstance(kind, T.TimestampType):
        return value.cast("string")
    micros = F.unix_micros(value)
    seconds = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    return F.when(value.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d.%06d", utc_date(value).cast("string"), F.floor(seconds / 3600),
        F.floor(seconds % 3600 / 60), seconds % 60, F.pmod(micros, F.lit(1_000_000))))


def _column_profile(field: T.StructField) -> Column:
    value = F.col(field.name)
    text = isinstance(field.dataType, T.StringType)
    # The sketch skips empty strings; the prefix makes them count as a value.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), value.cast("string")), F.lit(SKETCH_BITS))
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("distinct_values"),
        _as_text(F.min(value), field.dataType).alias("min_value"),
        _as_text(F.max(value), field.dataType).alias("max_value"),
        (F.max(F.char_length(F.rtrim(value))) if text else F.lit(None)).cast("long").alias("max_length"))


def column_profiles(df: DataFrame) -> DataFrame:
    """A row per column: rows, NULLs, estimated distinct values, range and longest text.

    One pass with partial results per task. Text lengths leave out trailing
    spaces and are NULL for other types.
    """
    profiles = df.agg(F.array(*[_column_profile(f) for f in df.schema.fields]).alias("p"))
    return profiles.select(F.inline("p"))


def warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The profile of every column of the five warehouse tables."""
    return reduce(DataFrame.unionByName, [
        column_profiles(read_table(spark, table_path(folder, name))).select(F.lit(name).alias("table_name"), "*")
        for name in TABLES])
