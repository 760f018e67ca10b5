"""A current-state table of order lines, upserted from delivered sale rows.

The table is a folder of versions, ``version=<n>``, each a complete copy
of the current lines written as one Spark job (visible once its
``_SUCCESS`` marker exists). A merge reads the newest committed version
below its own number, keeps per line the row with the greatest
``loaded_at`` among stored and incoming rows, and writes the next version.
Writing a version again replaces it, so a merge repeated after a failure
gives the same table; merging the same rows twice leaves the content
unchanged. Earlier versions stay as history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources import storage


def latest_version(spark: SparkSession, root: str, below: int | None = None) -> int | None:
    versions = storage.committed_partitions(spark, root, "version", require_marker=True)
    if below is not None:
        versions = [v for v in versions if v < below]
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    v = latest_version(spark, root) if version is None else version
    return None if v is None else spark.read.parquet(f"{root}/version={v}")


def latest_per_key(rows: DataFrame, keys: Sequence[str], newest: str) -> DataFrame:
    """Per key, the row with the greatest ``newest``; ties must be identical rows."""
    cols = rows.columns
    best = F.max(F.struct(F.col(newest).alias("__t"), F.struct(*cols).alias("r")))
    return rows.groupBy(*keys).agg(best.alias("__m")).select("__m.r.*")


def merge_into(spark: SparkSession, incoming: DataFrame, root: str, keys: Sequence[str],
               newest: str, version: int | None = None) -> int:
    """Upsert ``incoming`` into the table at ``root``; returns the version written."""
    if version is None:
        last = latest_version(spark, root)
        version = 0 if last is None else last + 1
    base_version = latest_version(spark, root, below=version)
    rows = incoming
    if base_version is not None:
        rows = read_current(spark, root, base_version).select(*incoming.columns).unionByName(rows)
    merged = latest_per_key(rows, keys, newest)
    merged.write.mode("overwrite").parquet(f"{root}/version={version}")
    return version
