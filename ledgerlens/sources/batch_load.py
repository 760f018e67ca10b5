"""Validated, batch-by-batch loading of the sign-up feed into a typed table.

The feed arrives in load batches (``batch_id``), taken in ascending
``(received_at, batch_id)``. A batch is appended whole or not at all: it
is rejected when any of its rows has a NULL user id, a user id repeated in
the batch, a user id already accepted in an earlier batch, a NULL name, or
a name or email over its declared length. Rows equal in
``(batch_id, line_no)`` are one row, however often they were delivered.

Whether a batch is accepted depends on which earlier batches were
accepted, but only through user ids that occur in more than one batch.
Batches without such ids are decided at once; the rest are decided in
rounds: a batch is accepted once every earlier batch sharing one of its
ids is decided and none of those was accepted, and rejected as soon as an
earlier accepted batch shares an id. Each round decides at least the
earliest open batch, and in practice all conflicts settle in a few rounds.

Each load run (or streaming micro-batch) is an *epoch*: it writes its
accepted rows to partition ``load_epoch=<e>`` of the users table and its
decisions to partition ``epoch=<e>`` of the decision log, replacing that
partition alone, and reads earlier state only from smaller
epochs. A run that stopped half-way is simply run again with the same
epoch number; no batch is appended twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.constraints import over_length
from ledgerlens.operators.groups import with_group_values
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import storage

NAME_LIMIT = 30
EMAIL_LIMIT = 50
DECISION_COLUMNS = ("batch_id", "received_at", "row_count", "accepted",
                    "primary_key_violations", "not_null_violations", "max_length_violations")
LOG_SCHEMA = ("batch_id long, received_at timestamp, row_count long, accepted boolean, primary_key_violations long, "
              "not_null_violations long, max_length_violations long, epoch long")


def users_table_name(root: str) -> str:
    """The catalog name of the users table of job folder ``root``, the same on every run."""
    return f"loaded_users_{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:12]}"


def create_users_table(spark: SparkSession, name: str, location: str) -> None:
    """The typed users table, partitioned by the load epoch that wrote each row.

    Declared over existing files, it sees the partitions that they hold.
    """
    known = spark.catalog.tableExists(name)
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} (
          user_id BIGINT, user_name VARCHAR({NAME_LIMIT}) NOT NULL, email VARCHAR({EMAIL_LIMIT}),
          batch_id BIGINT, line_no INT, received_at TIMESTAMP, load_epoch BIGINT)
        USING parquet PARTITIONED BY (load_epoch) LOCATION '{location}'""")
    if not known and storage.exists(spark, location):
        spark.catalog.recoverPartitions(name)


def _order() -> F.Column:
    return F.struct("received_at", "batch_id")


def _materialise(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def line_verdicts(lines: DataFrame, prior: DataFrame) -> DataFrame:
    """Decide every batch of ``lines`` given ``prior`` accepted rows, line by line.

    ``lines``: distinct feed rows of the batches to decide. ``prior``: rows
    (``user_id, batch_id, received_at``) of batches accepted before.
    Returns one row per line: ``batch_id, line_no, received_at, user_id``,
    the rules it breaks (``primary_key``, ``not_null``, ``max_length``) and
    whether its batch is ``accepted``.
    """
    flagged = with_group_values(lines, ["batch_id", "user_id"], {"__n": F.count(F.lit(1))})
    flagged = flagged.select(
        "batch_id", "line_no", "received_at", "user_id",
        (F.col("user_id").isNull() | (F.col("__n") > 1)).alias("own_key"),
        F.col("user_name").isNull().alias("no_name"),
        (over_length("user_name", NAME_LIMIT) | over_length("email", EMAIL_LIMIT)).alias("too_long"))
    flagged = _materialise(flagged)
    batches = flagged.groupBy("batch_id").agg(
        F.min("received_at").alias("received_at"),
        F.max(F.col("own_key") | F.col("no_name") | F.col("too_long")).alias("dirty"))
    clean_ids = (flagged.join(batches.where(~F.col("dirty")).select("batch_id"), "batch_id",
                              "left_semi")
                 .select("batch_id", _order().alias("o"), "user_id", F.lit("U").alias("status")))
    prior_ids = prior.select("batch_id", _order().alias("o"), "user_id",
                             F.lit("A").alias("status")).distinct()
    ids = clean_ids.unionByName(prior_ids)
    shared = (ids.groupBy("user_id").agg(F.count_distinct("batch_id").alias("k"))
              .where(F.col("k") > 1).select("user_id"))
    contested = _materialise(ids.join(shared, "user_id", "left_semi"))
    status = _materialise(contested.select("batch_id", "o", "status").distinct())
    while not status.where(F.col("status") == "U").isEmpty():
        joined = contested.drop("status").join(status.select("batch_id", "status"), "batch_id")
        per_id = joined.groupBy("user_id").agg(
            F.min(F.when(F.col("status") == "A", F.col("o"))).alias("min_a"),
            F.min(F.when(F.col("status") == "U", F.col("o"))).alias("min_u"))
        votes = (joined.where(F.col("status") == "U").join(per_id, "user_id")
                 .select("batch_id",
                         (F.col("min_a") < F.col("o")).alias("blocked"),
                         ((F.col("min_a").isNull() | (F.col("min_a") > F.col("o")))
                          & (F.col("min_u") == F.col("o"))).alias("free")))
        verdict = votes.groupBy("batch_id").agg(
            F.when(F.max("blocked"), "R").when(F.min("free"), "A").otherwise("U").alias("new"))
        status = _materialise(
            status.join(verdict, "batch_id", "left")
            .select("batch_id", "o", F.coalesce("new", "status").alias("status")))
    contested_new = status.where(F.col("status") != "A").select("batch_id")
    accepted = (batches.where(~F.col("dirty")).select("batch_id")
                .join(contested_new, "batch_id", "left_anti"))
    accepted = _materialise(accepted.withColumn("accepted", F.lit(True)))
    # Earliest accepted batch of each id, to flag ids taken by an earlier batch.
    taken = (flagged.join(accepted, "batch_id", "left_semi")
             .select("user_id", _order().alias("o"))
             .unionByName(prior.select("user_id", _order().alias("o")))
             .groupBy("user_id").agg(F.min("o").alias("first_o")))
    per_row = (flagged.join(taken, "user_id", "left")
               .withColumn("key_bad", F.col("own_key")
                           | F.coalesce(F.col("first_o") < _order(), F.lit(False))))
    return (per_row.join(accepted, "batch_id", "left")
            .select("batch_id", "line_no", "received_at", "user_id",
                    F.col("key_bad").alias("primary_key"), F.col("no_name").alias("not_null"),
                    F.col("too_long").alias("max_length"),
                    F.coalesce("accepted", F.lit(False)).alias("accepted")))


def decide_batches(lines: DataFrame, prior: DataFrame) -> DataFrame:
    """One row per batch of ``lines`` with the ``DECISION_COLUMNS`` (see ``line_verdicts``)."""
    verdicts = line_verdicts(lines, prior)
    return (verdicts.groupBy("batch_id").agg(
                F.min("received_at").alias("received_at"),
                F.count(F.lit(1)).alias("row_count"),
                F.max("accepted").alias("accepted"),
                F.count_if("primary_key").alias("primary_key_violations"),
                F.count_if("not_null").alias("not_null_violations"),
                F.count_if("max_length").alias("max_length_violations"))
            .select("batch_id", "received_at", "row_count", "accepted",
                    *[F.col(c).cast("long").alias(c) for c in DECISION_COLUMNS[4:]]))


def load_epoch(spark: SparkSession, feed: DataFrame, table: str, log_path: str,
               epoch: int) -> DataFrame:
    """Decide the feed's not yet decided batches and write epoch ``epoch``.

    Appends the rows of accepted batches to ``table`` (partition
    ``load_epoch=epoch``) and the decisions to ``log_path`` (partition
    ``epoch=epoch``); returns this epoch's decisions.
    """
    lines = _materialise(feed.dropDuplicates(["batch_id", "line_no"]))
    if storage.committed_partitions(spark, log_path, "epoch"):
        earlier = _read_log(spark, log_path).where(F.col("epoch") < epoch).select("batch_id")
        lines = lines.join(earlier, "batch_id", "left_anti")
    # Only stored ids that occur in the new batches can clash with them.
    prior = (spark.table(table).where(F.col("load_epoch") < epoch)
             .select("user_id", "batch_id", "received_at")
             .join(lines.select("user_id").where(F.col("user_id").isNotNull()).distinct(),
                   "user_id", "left_semi"))
    # Materialised: the decisions must not read the table they are written to.
    decisions = _materialise(decide_batches(lines, prior))
    accepted_rows = (lines.join(decisions.where("accepted").select("batch_id"), "batch_id",
                                "left_semi")
                     .select("user_id", "user_name", "email", "batch_id", "line_no", "received_at")
                     .sortWithinPartitions("received_at", "batch_id", "line_no"))
    # Naming the partition replaces it alone, also when no row was accepted.
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (load_epoch = {epoch}) SELECT * FROM {{rows}}",
              rows=accepted_rows)
    (decisions.withColumn("epoch", F.lit(epoch).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(log_path))
    return decisions


def next_epoch(spark: SparkSession, log_path: str) -> int:
    """The first epoch without committed decisions."""
    done = storage.committed_partitions(spark, log_path, "epoch")
    return (max(done) + 1) if done else 0


def decision_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All decisions so far; empty before the first one."""
    if not storage.committed_partitions(spark, log_path, "epoch"):
        return spark.createDataFrame([], LOG_SCHEMA).select(*DECISION_COLUMNS)
    return _read_log(spark, log_path).select(*DECISION_COLUMNS)


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
