"""Streaming jobs over the arriving sign-up feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.constraints import key_missing, over_length
from ledgerlens.operators.timeparts import utc_date
from ledgerlens.session import work_path
from ledgerlens.sources import batch_load
from ledgerlens.sources.schemas import USERS
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming.common import (SNAPSHOT_EVERY, epoch_writer, latest_per_key,
                                         read_epochs, read_state, read_stream,
                                         run_until_caught_up, state_to_write)

ARRIVAL_ORDER = ["received_at", "batch_id", "line_no"]


def load_user_batches_stream(spark: SparkSession, source: str, root: str,
                             table: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Load arriving sign-up batches into the users table; returns the decision log.

    Each micro-batch is one load epoch of the batch loader: batches already
    decided are skipped, the accepted ids of earlier epochs (read from the
    table) decide the new batches, accepted batches are appended and all
    decisions logged, each in the epoch's own partition. The newest load batch
    of a micro-batch may go on in the next one, so its lines are held back until
    then, or until everything available has arrived. A micro-batch replayed
    after a restart rewrites exactly its own partitions.
    """
    table = table or batch_load.users_table_name(root)
    batch_load.create_users_table(spark, table, f"{root}/users")
    log_path = f"{root}/decisions"
    feed = read_stream(spark, source, USERS, max_files_per_trigger)
    arrival = F.struct(F.unix_micros("received_at").alias("at"), "batch_id")

    def held(session: SparkSession, epoch_id: int) -> DataFrame:
        return read_epochs(session, f"{root}/held", USERS).where(F.col("epoch") == epoch_id).select(*USERS.names)

    # Stream epoch n is load epoch 2n; 2n + 1 closes what it held back at the end of a run.
    def load(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        lines = batch.select(*USERS.names).unionByName(held(session, epoch_id - 1))
        newest = lines.agg(F.max(arrival)).first()[0]
        is_newest = F.lit(newest is not None) & (arrival == F.struct(*(F.lit(v).cast("long") for v in newest or (0, 0))))
        epoch_writer(f"{root}/held")(lines.where(is_newest), epoch_id)
        batch_load.load_epoch(session, lines.where(~is_newest), table, log_path, 2 * epoch_id)

    query = (feed.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(load).trigger(availableNow=True).start())
    run_until_caught_up(query)
    last = read_epochs(spark, f"{root}/held", USERS).agg(F.max("epoch")).first()[0]
    if last is not None:
        batch_load.load_epoch(spark, held(spark, last), table, log_path, 2 * last + 1)
    return batch_load.decision_log(spark, log_path)


def stream_load_user_batches(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Decisions of the continuous, restart-safe batch load of the sign-up stream."""
    return load_user_batches_stream(spark, table_path(folder, "users"),
                                    job_folder or work_path(spark, "stream_user_batches"))


FIRST_SEEN_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
])


def user_first_seen_stream(spark: SparkSession, source: str, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Each user name's first row in arrival order, emitted once.

    A streaming aggregate keeps, per name in Spark's checkpointed state
    store, the earliest row tagged with the micro-batch that delivered it
    (``current_timestamp()`` is the micro-batch time, logged and reused on
    replay) and the latest micro-batch that touched the name. A name is
    written only in the micro-batch where both tags agree, that is when it
    first arrived; later arrivals update the state but emit nothing. Sink
    writes are per epoch, so a restart emits no name twice.
    """
    feed = (read_stream(spark, source, USERS, max_files_per_trigger)
            .where(F.col("user_name").isNotNull())
            .withColumn("seen_at", F.current_timestamp()))
    firsts = feed.groupBy("user_name").agg(
        F.min(F.struct(*ARRIVAL_ORDER, "user_id", "seen_at")).alias("f"),
        F.max("seen_at").alias("touched_at"))
    names_path = f"{root}/names"

    def emit(batch: DataFrame, epoch_id: int) -> None:
        fresh = batch.where(F.col("f.seen_at") == F.col("touched_at")).select(
            "user_name", "f.user_id", "f.batch_id", "f.line_no")
        epoch_writer(names_path)(fresh, epoch_id)

    query = (firsts.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(emit).trigger(availableNow=True).start())
    run_until_caught_up(query)
    # Two micro-batches sharing one millisecond would both write a name; the
    # rows are identical, so one per name is kept.
    return latest_per_key(read_epochs(spark, names_path, FIRST_SEEN_SCHEMA), ["user_name"])


def stream_user_first_seen(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Each user name with the first row that carried it."""
    return user_first_seen_stream(spark, table_path(folder, "users"),
                                  job_folder or work_path(spark, "stream_first_seen"))


FIRST_ROW_PER_NAME_SQL = """
SELECT user_name, user_id, batch_id, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name
                               ORDER BY received_at, batch_id, line_no) AS rn
  FROM users WHERE user_name IS NOT NULL) t WHERE rn = 1
"""

ALERT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("first_user_id", T.LongType()),
])
_POSITION = T.StructType([T.StructField("received_at", T.TimestampType()),
                          T.StructField("batch_id", T.LongType()),
                          T.StructField("line_no", T.IntegerType())])
_SEEN = T.StructType([T.StructField("pos", _POSITION), T.StructField("user_id", T.LongType())])
NAME_STATE_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()),
    T.StructField("first", _SEEN),
    T.StructField("second", _SEEN),
    T.StructField("last_pos", _POSITION),
])


def _name_alerts(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Alerts for one micro-batch and the names' new state.

    ``state`` holds, per name, its earliest row (``first``), its earliest
    row with an id other than the first's (``second``) and the last arrival
    position processed; rows at or before that position are repeated
    deliveries. A new row r is flagged with the earliest earlier row of
    another id: ``first`` when r's id differs from it, else ``second``.
    """
    pos = F.struct(*ARRIVAL_ORDER)
    fresh = (rows.dropDuplicates(["batch_id", "line_no"]).withColumn("pos", pos)
             .join(state.select("user_name", "last_pos"), "user_name", "left")
             .where(F.col("last_pos").isNull() | (F.col("pos") > F.col("last_pos")))
             .drop("last_pos"))
    seen = F.struct("pos", "user_id")
    candidates = (fresh.select("user_name", seen.alias("s"))
                  .unionByName(state.select("user_name", F.col("first").alias("s")))
                  .unionByName(state.where(F.col("second").isNotNull())
                               .select("user_name", F.col("second").alias("s"))))
    firsts = candidates.groupBy("user_name").agg(F.min("s").alias("first"))
    seconds = (candidates.join(firsts, "user_name")
               .where(F.col("s.user_id") != F.col("first.user_id"))
               .groupBy("user_name").agg(F.min("s").alias("second")))
    summary = firsts.join(seconds, "user_name", "left")
    flagged = fresh.join(summary, "user_name").withColumn(
        "first_user_id",
        F.when((F.col("user_id") != F.col("first.user_id")) & (F.col("first.pos") < F.col("pos")),
               F.col("first.user_id"))
        .when((F.col("user_id") == F.col("first.user_id")) & (F.col("second.pos") < F.col("pos")),
              F.col("second.user_id")))
    alerts = flagged.where(F.col("first_user_id").isNotNull()).select(
        *[f.name for f in ALERT_SCHEMA.fields])
    last = fresh.groupBy("user_name").agg(F.max("pos").alias("last_pos"))
    new_state = summary.join(last, "user_name").select(*[f.name for f in NAME_STATE_SCHEMA.fields])
    return alerts, new_state


def user_duplicate_alerts_stream(spark: SparkSession, source: str, root: str,
                                 max_files_per_trigger: int | None = None,
                                 snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Arriving rows whose name an earlier row with a different id already used.

    Per-name state is a changelog written per micro-batch with a full
    snapshot every ``snapshot_every`` epochs (epoch ``e`` reads the newest
    entry per name since the last snapshot); alerts and state of epoch
    ``e`` are written to their own partitions, so a replayed micro-batch
    reproduces them exactly. Rows are assumed to arrive in
    ascending (received_at, batch_id, line_no).
    """
    feed = (read_stream(spark, source, USERS, max_files_per_trigger)
            .where(F.col("user_name").isNotNull() & F.col("user_id").isNotNull())
            .select("user_name", "user_id", "batch_id", "line_no", "received_at"))
    state_path, alerts_path = f"{root}/names", f"{root}/alerts"

    def flag(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        everything = read_state(session, state_path, NAME_STATE_SCHEMA, ["user_name"], epoch_id,
                                snapshot_every)
        names = batch.select("user_name").distinct()
        alerts, new_state = _name_alerts(batch, everything.join(names, "user_name", "left_semi"))
        epoch_writer(alerts_path)(alerts, epoch_id)
        stored = state_to_write(everything, new_state, ["user_name"], epoch_id, snapshot_every)
        epoch_writer(state_path)(stored, epoch_id)

    query = (feed.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(flag).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_epochs(spark, alerts_path, ALERT_SCHEMA).drop("epoch")


def stream_user_duplicate_alerts(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Sign-ups reusing a name already used by an earlier row of another id."""
    return user_duplicate_alerts_stream(spark, table_path(folder, "users"),
                                        job_folder or work_path(spark, "stream_name_alerts"))


NAME_REUSE_ALERTS_SQL = """
WITH r AS (SELECT DISTINCT ON (batch_id, line_no) * FROM users
           WHERE user_name IS NOT NULL AND user_id IS NOT NULL),
pairs AS (
  SELECT a.batch_id, a.line_no, a.user_id, a.user_name, b.user_id AS first_user_id,
    row_number() OVER (PARTITION BY a.batch_id, a.line_no
                       ORDER BY b.received_at, b.batch_id, b.line_no) AS rn
  FROM r a JOIN r b ON b.user_name = a.user_name AND b.user_id <> a.user_id
   AND (b.received_at, b.batch_id, b.line_no) < (a.received_at, a.batch_id, a.line_no))
SELECT batch_id, line_no, user_id, user_name, first_user_id FROM pairs WHERE rn = 1
"""


def user_constraint_monitor_stream(spark: SparkSession, source: str, root: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Running breach counts over the sign-up stream; returns the final counts.

    The state store keeps, per user id, its row count and its rows breaking
    the not-null and length rules; each micro-batch logs the ids it
    changed. The final counts come from the newest entry per id.
    """
    feed = read_stream(spark, source, USERS, max_files_per_trigger)
    per_id = feed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("user_name").isNull()).alias("no_name"),
        F.count_if(over_length("user_name", batch_load.NAME_LIMIT)
                   | over_length("email", batch_load.EMAIL_LIMIT)).alias("too_long"))
    query = (per_id.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(epoch_writer(f"{root}/changes"))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    ids = latest_per_key(read_epochs(spark, f"{root}/changes", per_id.schema), ["user_id"])
    totals = ids.agg(
        F.count_if(key_missing(["user_id"]) | (F.col("rows") > 1)).alias("primary_key"),
        F.coalesce(F.sum("no_name"), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum("too_long"), F.lit(0)).alias("max_length"))
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(rule).cast("long").alias("violations"))
        for rule in ("primary_key", "not_null", "max_length")])))


def stream_user_constraint_monitor(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Breach counts of the users constraints after streaming the whole feed."""
    return user_constraint_monitor_stream(spark, table_path(folder, "users"),
                                          job_folder or work_path(spark, "stream_user_constraints"))


BURST_GAP_HOURS = 72
_DAY_SCHEMA = T.StructType([
    T.StructField("user_name", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("user_id", T.LongType()), T.StructField("first_at", T.TimestampType()),
    T.StructField("last_at", T.TimestampType()), T.StructField("sign_ups", T.LongType())])


def _name_days(rows: DataFrame) -> DataFrame:
    """Sign-ups summed up per name, UTC day and user id."""
    return rows.groupBy("user_name", utc_date("received_at").alias("day"), "user_id").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count("*").alias("sign_ups"))


def name_bursts(days: DataFrame) -> DataFrame:
    """Runs of sign-ups under one name with at least two user ids, from ``_name_days`` parts in any order.

    Less than ``BURST_GAP_HOURS`` lie between a sign-up and the next of its
    run. A name's sign-ups of one day always belong to one run, so runs are put
    together from days, however many sign-ups these hold.
    """
    by_day = days.groupBy("user_name", "day").agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("sign_ups").alias("sign_ups"),
        F.min("user_id").alias("low"), F.max("user_id").alias("high"))
    name = Window.partitionBy("user_name").orderBy("day")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(name))
    begins = F.when(F.coalesce(gap >= BURST_GAP_HOURS * 3_600_000_000, F.lit(True)), F.col("first_at"))
    placed = by_day.withColumn("started_at", F.last(begins, ignorenulls=True).over(name))
    run = Window.partitionBy("user_name", "started_at")
    # Most runs have one id only; the others' ids are counted from the parts.
    shared = placed.withColumns({"low": F.min("low").over(run), "high": F.max("high").over(run)}).where("low < high")
    ids = days.select("user_name", "day", "user_id").distinct().join(
        shared.select("user_name", "day", "started_at"), ["user_name", "day"]).groupBy("user_name", "started_at").agg(
        F.count_distinct("user_id").alias("user_ids"))
    return (shared.groupBy("user_name", "started_at").agg(F.max("last_at").alias("ended_at"), F.sum("sign_ups").alias("sign_ups"))
            .join(ids, ["user_name", "started_at"]).select("user_name", "started_at", "ended_at", "sign_ups", "user_ids"))


def user_name_bursts_stream(spark: SparkSession, source: str, root: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Bursts of sign-ups under one name, whatever the order in which the feed arrives.

    The state store remembers which lines came already; each micro-batch adds
    its new sign-ups per name, day and id to ``root/days``. Rows without a name
    or time are left out.
    """
    fresh = (read_stream(spark, source, USERS, max_files_per_trigger)
             .where(F.col("user_name").isNotNull() & F.col("received_at").isNotNull())
             .select("user_name", "user_id", "received_at", "batch_id", "line_no").dropDuplicates(["batch_id", "line_no"]))
    write = epoch_writer(f"{root}/days")
    query = (fresh.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(lambda batch, epoch: write(_name_days(batch), epoch)).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return name_bursts(read_epochs(spark, f"{root}/days", _DAY_SCHEMA))


def stream_user_name_bursts(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Names under which several users signed up in quick succession."""
    return user_name_bursts_stream(spark, table_path(folder, "users"), job_folder or work_path(spark, "stream_name_bursts"))


NAME_BURSTS_SQL = """
WITH r AS (SELECT DISTINCT ON (batch_id, line_no) * FROM users WHERE user_name IS NOT NULL AND received_at IS NOT NULL),
marked AS (
  SELECT *, coalesce(received_at - lag(received_at) OVER w >= INTERVAL 72 HOUR, true) AS begins FROM r
  WINDOW w AS (PARTITION BY user_name ORDER BY received_at)),
runs AS (
  SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_name ORDER BY received_at) AS run FROM marked)
SELECT user_name, min(received_at) AS started_at, max(received_at) AS ended_at, count(*) AS sign_ups,
       count(DISTINCT user_id) AS user_ids
FROM runs GROUP BY user_name, run HAVING count(DISTINCT user_id) > 1
"""
