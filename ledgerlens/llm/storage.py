"""Materialised steps and small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerlens.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read columns of a file instead of computing the step
    again, and a lost executor costs only its own tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
