"""Stream sources, idempotent per-epoch sinks and reading final results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.sources import storage


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``path`` (a folder, or a single file) as a stream.

    Files are taken oldest first; ``max_files_per_trigger`` bounds the
    size of each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def epoch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each micro-batch to ``path/epoch=<id>``.

    Replaying an epoch after a restart overwrites the same folder, so each
    epoch's rows are stored exactly once.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Everything an ``epoch_writer`` stored, with its ``epoch`` column."""
    full = T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])
    if not storage.exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key (NULL one key), the row of the newest epoch."""
    cols = [c for c in changes.columns if c != "epoch"]
    best = F.max(F.struct(F.col("epoch").alias("__e"), F.struct(*cols).alias("r")))
    return changes.groupBy(*keys).agg(best.alias("__m")).select("__m.r.*")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


SNAPSHOT_EVERY = 50


def read_state(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str],
               epoch: int, every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Newest state per key as of the start of ``epoch``.

    State is a per-epoch changelog in which every ``every``-th epoch holds a
    complete snapshot (see ``state_to_write``), so only the epochs since
    the last snapshot before ``epoch`` are read.
    """
    base = ((epoch - 1) // every) * every if epoch > 0 else 0
    changes = (read_epochs(spark, path, schema)
               .where((F.col("epoch") >= base) & (F.col("epoch") < epoch)))
    return latest_per_key(changes, keys)


def state_to_write(state: DataFrame, changes: DataFrame, keys: Sequence[str], epoch: int,
                   every: int = SNAPSHOT_EVERY) -> DataFrame:
    """What epoch ``epoch`` stores: its changes, or on snapshot epochs all state.

    ``state`` is the full state before the epoch (``read_state``) and
    ``changes`` the keys the epoch changed, with their new values.
    """
    if epoch == 0 or epoch % every:
        return changes
    kept = state.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes)
