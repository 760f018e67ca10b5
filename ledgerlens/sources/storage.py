"""Small helpers over the Hadoop file system of the session."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def committed_partitions(spark: SparkSession, path: str, column: str,
                         require_marker: bool = False) -> list[int]:
    """Integer values of the ``column=<n>`` sub-folders of ``path``.

    Partitions written by dynamic partition overwrite appear only when their
    job commits. Folders written directly as output paths carry a
    ``_SUCCESS`` marker on commit; ``require_marker`` skips those without.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{column}="):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if not require_marker or fs.exists(marker):
                values.append(int(name.split("=", 1)[1]))
    return sorted(values)
