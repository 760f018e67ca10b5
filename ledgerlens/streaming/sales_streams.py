"""Streaming jobs over arriving sale rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.ordering import asc
from ledgerlens.operators.timeparts import utc_date
from ledgerlens.operators.windows import running_total
from ledgerlens.session import work_path
from ledgerlens.sources import current_state
from ledgerlens.sources.schemas import INTERNET_SALES
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming.common import (SNAPSHOT_EVERY, epoch_writer, latest_per_key,
                                         read_epochs, read_state, read_stream,
                                         run_until_caught_up)

LINE_KEY = ("sales_order_number", "sales_order_line_number")
LATE_AFTER_SECONDS = 172_800


def product_profit_totals_stream(spark: SparkSession, source: str, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running profit per product, kept in the state store; final totals returned.

    Each micro-batch emits the products it changed (update mode) to a
    per-epoch changelog; the newest entry per product is its total.
    """
    sales = read_stream(spark, source, INTERNET_SALES, max_files_per_trigger)
    totals = sales.groupBy("product_key").agg(
        F.sum(F.col("sales_amount") - F.col("total_product_cost")).alias("total_profit"))
    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(epoch_writer(f"{root}/changes"))
             .trigger(availableNow=True).start())
    run_until_caught_up(query)
    changes = read_epochs(spark, f"{root}/changes", totals.schema)
    return latest_per_key(changes, ["product_key"])


def stream_product_profit_totals(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Each product's total profit, maintained as sale rows stream in."""
    return product_profit_totals_stream(spark, table_path(folder, "internet_sales"),
                                        job_folder or work_path(spark, "stream_product_profit"))


def merge_corrections_stream(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Upsert each micro-batch into the current-state table; returns its final content.

    Micro-batch ``e`` writes table version ``e``, so a replayed micro-batch
    rewrites the same version from the same base and changes nothing.
    """
    sales = read_stream(spark, source, INTERNET_SALES, max_files_per_trigger)
    table = f"{root}/current"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        current_state.merge_into(batch.sparkSession, batch, table, LINE_KEY, "loaded_at",
                                 version=epoch_id)

    query = (sales.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(merge).trigger(availableNow=True).start())
    run_until_caught_up(query)
    current = current_state.read_current(spark, table)
    if current is None:
        return spark.createDataFrame([], INTERNET_SALES)
    return current


def stream_merge_sales_corrections(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Current state of every order line after streaming all sale rows."""
    return merge_corrections_stream(spark, table_path(folder, "internet_sales"),
                                    job_folder or work_path(spark, "stream_sales_current"))


def _is_late() -> F.Column:
    lag = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("order_date"))
    return lag > F.lit(LATE_AFTER_SECONDS * 1_000_000)


def daily_sales_late_rows_stream(spark: SparkSession, source: str, root: str,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily on-time sales with late arrivals tallied separately.

    Each micro-batch adds its own part of every day it touches: the on-time
    sum and both counts. The parts are added up on reading, so a row counts
    however much later than its neighbours it arrives, and a replayed
    micro-batch replaces its part.
    """
    sales = read_stream(spark, source, INTERNET_SALES, max_files_per_trigger)
    money = INTERNET_SALES["sales_amount"].dataType
    parts_schema = T.StructType([
        T.StructField("order_day", T.DateType()), T.StructField("on_time_sales", T.DecimalType(38, money.scale)),
        T.StructField("on_time_rows", T.LongType()), T.StructField("late_rows", T.LongType())])

    def tally(batch: DataFrame, epoch_id: int) -> None:
        late = _is_late()
        parts = batch.groupBy(utc_date("order_date").alias("order_day")).agg(
            F.sum(F.when(~late, F.col("sales_amount"))).cast(parts_schema["on_time_sales"].dataType).alias("on_time_sales"),
            F.count_if(~late).alias("on_time_rows"), F.count_if(late).alias("late_rows"))
        epoch_writer(f"{root}/parts")(parts, epoch_id)

    query = (sales.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(tally).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return (read_epochs(spark, f"{root}/parts", parts_schema).groupBy("order_day")
            .agg(F.sum("on_time_sales").cast(T.DecimalType(money.precision + 10, money.scale)).alias("on_time_sales"),
                 F.sum("on_time_rows").alias("on_time_rows"), F.sum("late_rows").alias("late_rows")))


def stream_daily_sales_late_rows(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Daily on-time sales totals and late-row counts over the sale stream."""
    return daily_sales_late_rows_stream(spark, table_path(folder, "internet_sales"),
                                        job_folder or work_path(spark, "stream_daily_sales"))


DAILY_SALES_LATE_ROWS_SQL = """
SELECT CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS order_day,
  sum(sales_amount) FILTER (WHERE NOT late) AS on_time_sales,
  CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS on_time_rows,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(order_date) > 172800000000 AS late
      FROM internet_sales) t
GROUP BY 1
"""

ARRIVAL_RUNNING_SCHEMA = T.StructType([
    T.StructField("sales_order_number", T.StringType()),
    T.StructField("sales_order_line_number", T.IntegerType()),
    T.StructField("customer_key", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("running_sales", T.DecimalType(29, 4)),
])
CUSTOMER_TOTAL_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("total", T.DecimalType(29, 4)),
])
ARRIVAL_ORDER = (asc("loaded_at"), asc("sales_order_number"), asc("sales_order_line_number"))


def _continue_totals(rows: DataFrame, totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Running sales of one micro-batch, continued from each customer's stored total."""
    local = running_total(rows, "sales_amount", ARRIVAL_ORDER, ["customer_key"],
                          name="local")
    stored = totals.select(F.struct("customer_key").alias("__ck"), "total")
    joined = local.withColumn("__ck", F.struct("customer_key")).join(stored, "__ck", "left")
    running = F.coalesce(F.col("total") + F.col("local"), F.col("total"), F.col("local"))
    out = joined.select(*LINE_KEY, "customer_key", "loaded_at",
                        running.cast("decimal(29,4)").alias("running_sales"))
    added = (rows.groupBy(F.struct("customer_key").alias("__ck"))
             .agg(F.sum("sales_amount").alias("added")))
    new_totals = added.join(stored, "__ck", "left").select(
        F.col("__ck.customer_key").alias("customer_key"),
        F.coalesce(F.col("total") + F.col("added"), F.col("total"), F.col("added"))
        .cast("decimal(29,4)").alias("total"))
    return out, new_totals


def _totals_to_write(everything: DataFrame, new_totals: DataFrame, epoch_id: int,
                     every: int) -> DataFrame:
    """Changed totals, or every customer's total on snapshot epochs (NULL key one customer)."""
    if epoch_id == 0 or epoch_id % every:
        return new_totals
    kept = (everything.withColumn("__ck", F.struct("customer_key"))
            .join(new_totals.select(F.struct("customer_key").alias("__ck")), "__ck", "left_anti")
            .drop("__ck"))
    return kept.unionByName(new_totals)


def customer_arrival_running_sales_stream(spark: SparkSession, source: str, root: str,
                                          max_files_per_trigger: int | None = None,
                                          snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Each customer's running sales in arrival order, one output row per input row.

    Per-customer totals are a changelog written per micro-batch, with all
    totals every ``snapshot_every`` epochs; epoch ``e`` continues each
    customer from its newest total since the last snapshot and writes its
    rows and the customers' new totals to partitions of its own, so a
    restart emits each row once. Rows are assumed to
    arrive in ascending (loaded_at, sales_order_number, line).
    """
    sales = read_stream(spark, source, INTERNET_SALES, max_files_per_trigger).select(
        *LINE_KEY, "customer_key", "loaded_at", "sales_amount")
    totals_path, rows_path = f"{root}/totals", f"{root}/rows"

    def extend(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        everything = read_state(session, totals_path, CUSTOMER_TOTAL_SCHEMA, ["customer_key"],
                                epoch_id, snapshot_every)
        customers = batch.select(F.struct("customer_key").alias("__ck")).distinct()
        touched = (everything.withColumn("__ck", F.struct("customer_key"))
                   .join(customers, "__ck", "left_semi").drop("__ck"))
        out, new_totals = _continue_totals(batch, touched)
        epoch_writer(rows_path)(out, epoch_id)
        stored = _totals_to_write(everything, new_totals, epoch_id, snapshot_every)
        epoch_writer(totals_path)(stored, epoch_id)

    query = (sales.writeStream.option("checkpointLocation", f"{root}/checkpoint")
             .foreachBatch(extend).trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_epochs(spark, rows_path, ARRIVAL_RUNNING_SCHEMA).drop("epoch")


def stream_customer_arrival_running_sales(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Running sales per customer in the order rows reach the warehouse."""
    return customer_arrival_running_sales_stream(
        spark, table_path(folder, "internet_sales"), job_folder or work_path(spark, "stream_arrival_sales"))


ARRIVAL_RUNNING_SALES_SQL = """
SELECT sales_order_number, sales_order_line_number, customer_key, loaded_at,
  sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY loaded_at, sales_order_number,
    sales_order_line_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales
FROM internet_sales
"""
