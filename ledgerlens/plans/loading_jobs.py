"""Loading jobs: validated batch loads, quarantining imports and upserts.

Each job writes its tables below its job folder and returns the job's report
as a DataFrame. Running a job again with the same job folder resumes or
replaces its earlier output; without one it takes a fresh folder under the
session's checkpoint directory.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.constraints import first_failing, over_length
from ledgerlens.operators.groups import broadcast_if_small, with_group_values
from ledgerlens.operators.timeparts import utc_month
from ledgerlens.session import checkpoint_root, work_path
from ledgerlens.sources import batch_load, current_state
from ledgerlens.sources.schemas import INTERNET_SALES, PRODUCTS, PROSPECTIVE_BUYERS, USERS
from ledgerlens.sources.tables import read_table, table_path

LINE_KEY = ("sales_order_number", "sales_order_line_number")
# Catalogues up to this many products are broadcast to the sale rows.
PRODUCT_BROADCAST_ROWS = 1_000_000
SALE_ROW_BYTES = 200  # a sale row in memory, about
# Declared limits of the buyers table, in code points with trailing spaces ignored.
BUYER_TEXT_LIMITS = {"first_name": 50, "last_name": 50, "email_address": 50, "address_line1": 120}


def run_user_batch_load(spark: SparkSession, feed: DataFrame, root: str,
                        table: str | None = None) -> tuple[str, DataFrame]:
    """Load ``feed`` into a users table below ``root``; returns (table, decision log).

    Runs one epoch: the batches not decided by earlier runs. Calling it
    again after a stop resumes at the first undecided batch.
    """
    table = table or batch_load.users_table_name(root)
    batch_load.create_users_table(spark, table, f"{root}/users")
    log_path = f"{root}/decisions"
    epoch = batch_load.next_epoch(spark, log_path)
    batch_load.load_epoch(spark, feed, table, log_path, epoch)
    return table, batch_load.decision_log(spark, log_path)


def load_user_batches(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Load the whole sign-up feed batch by batch; one decision row per batch."""
    feed = read_table(spark, table_path(folder, "users"), schema=USERS)
    _, log = run_user_batch_load(spark, feed, job_folder or work_path(spark, "user_batches"))
    return log


def accepted_rows(spark: SparkSession, feed: DataFrame, table: str) -> DataFrame:
    """Feed rows of the batches the users table holds, values exactly as delivered.

    The table's VARCHAR columns drop trailing spaces beyond the declared
    length on insert; the report shows the delivered values instead.
    """
    batches = spark.table(table).select("batch_id").distinct()
    return (feed.dropDuplicates(["batch_id", "line_no"])
            .join(batches, "batch_id", "left_semi")
            .select("user_id", "user_name", "email", "batch_id", "line_no"))


def accepted_users(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Contents of the users table after loading the whole feed."""
    feed = read_table(spark, table_path(folder, "users"), schema=USERS)
    table, _ = run_user_batch_load(spark, feed, job_folder or work_path(spark, "accepted_users"))
    return accepted_rows(spark, feed, table)


def user_batch_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of rejected load batches that break a rule, and which rules.

    Judges the whole feed as the batch load does (same order, same rules,
    nothing written): one row per distinct line of a rejected batch that
    breaks at least one rule, with its user_id and one flag per rule. Lines
    of a rejected batch that break nothing are not listed.
    """
    feed = read_table(spark, table_path(folder, "users"), schema=USERS)
    lines = feed.dropDuplicates(["batch_id", "line_no"])
    nothing_stored = spark.createDataFrame(
        [], "user_id bigint, batch_id bigint, received_at timestamp")
    verdicts = batch_load.line_verdicts(lines, nothing_stored)
    broken = F.col("primary_key") | F.col("not_null") | F.col("max_length")
    return verdicts.where(~F.col("accepted") & broken).select(
        "batch_id", "line_no", "user_id", "primary_key", "not_null", "max_length")


def quarantine_buyers(buyers: DataFrame) -> DataFrame:
    """Every buyer row with the first failing reason, NULL when the row passes."""
    key = "prospective_buyer_key"
    counted = with_group_values(buyers, [key], {"__n": F.count(F.lit(1))})
    too_long = F.lit(False)
    for col, limit in BUYER_TEXT_LIMITS.items():
        too_long = too_long | over_length(col, limit)
    reason = first_failing([
        ("missing_key", F.col(key).isNull()),
        ("repeated_key", F.col("__n") > 1),
        ("missing_first_name", F.col("first_name").isNull()),
        ("too_long", too_long),
    ])
    return counted.withColumn("reason", reason).drop("__n")


def import_buyers(spark: SparkSession, buyers: DataFrame, root: str) -> DataFrame:
    """Write passing rows to ``root/buyers`` and the rest to ``root/quarantine``.

    Both outputs are replaced on every run. Returns the quarantine.
    """
    checkpoint_root(spark)
    checked = quarantine_buyers(buyers).checkpoint(eager=True)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        f"{root}/buyers")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("prospective_buyer_key", "reason")


def load_prospective_buyers(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Import the buyer list, quarantining rows breaking key, not-null or length limits."""
    buyers = read_table(spark, table_path(folder, "prospective_buyers"),
                        schema=PROSPECTIVE_BUYERS)
    return import_buyers(spark, buyers, job_folder or work_path(spark, "prospective_buyers"))


BUYER_QUARANTINE_SQL = """
WITH c AS (SELECT *, count(*) OVER (PARTITION BY prospective_buyer_key) AS n
           FROM prospective_buyers)
SELECT prospective_buyer_key, CASE
    WHEN prospective_buyer_key IS NULL THEN 'missing_key'
    WHEN n > 1 THEN 'repeated_key'
    WHEN first_name IS NULL THEN 'missing_first_name'
    ELSE 'too_long' END AS reason
FROM c WHERE prospective_buyer_key IS NULL OR n > 1 OR first_name IS NULL
  OR length(rtrim(first_name, ' ')) > 50 OR length(rtrim(last_name, ' ')) > 50
  OR length(rtrim(email_address, ' ')) > 50 OR length(rtrim(address_line1, ' ')) > 120
"""


def consolidate_buyers(spark: SparkSession, buyers: DataFrame, root: str) -> DataFrame:
    """One record per person in ``root/people``; ``root/key_map`` names the key kept for each key.

    Rows with equal names (ignoring case and outer spaces) and birth date are
    one person; a row that lacks any of the three stands alone. Each column
    takes the person's first known value in key order. Both tables are
    replaced on every run.
    """
    key = "prospective_buyer_key"
    first, last = (F.lower(F.trim(F.col(c))) for c in ("first_name", "last_name"))
    named = first.isNotNull() & last.isNotNull() & F.col("birth_date").isNotNull()
    person = F.when(named, F.struct(first.alias("first"), last.alias("last"), F.col("birth_date").alias("born"),
                                    F.lit(None).cast("long").alias("alone"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("first"), F.lit(None).cast("string").alias("last"),
                 F.lit(None).cast("date").alias("born"), F.col(key).alias("alone")))
    keyed = buyers.withColumn("person", person)
    known = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c) for c in buyers.columns if c != key]
    people = keyed.groupBy("person").agg(F.min(key).alias(key), *known, F.count("*").alias("source_rows"))
    people.select(*buyers.columns, "source_rows").write.mode("overwrite").parquet(f"{root}/people")
    (with_group_values(keyed.select(key, "person"), ["person"], {"kept_key": F.min(key)})
     .select(key, "kept_key").write.mode("overwrite").parquet(f"{root}/key_map"))
    return spark.read.parquet(f"{root}/people")


def consolidate_prospective_buyers(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """The marketing list with one record per person, gaps filled from the person's other entries."""
    buyers = read_table(spark, table_path(folder, "prospective_buyers"), schema=PROSPECTIVE_BUYERS)
    return consolidate_buyers(spark, buyers, job_folder or work_path(spark, "buyer_consolidation"))


ONE_RECORD_PER_PERSON_SQL = """
WITH p AS (
  SELECT *, CASE WHEN first_name IS NULL OR last_name IS NULL OR birth_date IS NULL
                 THEN 'key ' || prospective_buyer_key
                 ELSE 'name ' || lower(trim(first_name, ' ')) || chr(10) || lower(trim(last_name, ' ')) || chr(10)
                      || birth_date END AS person
  FROM prospective_buyers)
SELECT min(prospective_buyer_key) AS prospective_buyer_key,
       arg_min(COLUMNS(* EXCLUDE (prospective_buyer_key, person)), prospective_buyer_key), count(*) AS source_rows
FROM p GROUP BY person
"""


def check_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale row with its first failing reason, NULL when valid."""
    known = broadcast_if_small(
        products.select("product_key").distinct().withColumn("__known", F.lit(True)),
        PRODUCT_BROADCAST_ROWS)
    joined = sales.join(known, "product_key", "left")
    reason = first_failing([
        ("missing_product", F.col("product_key").isNull()),
        ("unknown_product", F.col("__known").isNull()),
        ("missing_customer", F.col("customer_key").isNull()),
    ])
    return joined.withColumn("reason", reason).select(*sales.columns, "reason")


def _task_rows(spark: SparkSession) -> int:
    """Sale rows that fill one task at the session's advisory partition size."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes").lower()
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", size).groups()
    return max(1, int(number) * 1024 ** " kmgt".index(unit or " ") // SALE_ROW_BYTES)


def distinct_by_month(sales: DataFrame) -> DataFrame:
    """Distinct rows with their ``order_month``, each month dealt over as many tasks as its size calls for.

    Equal rows fall into the same part of the same month, so the one shuffle that
    gathers the parts also serves to find copies.
    """
    task_rows = _task_rows(sales.sparkSession)
    dated = sales.withColumn("order_month", utc_month("order_date"))
    sizes = dated.groupBy(F.col("order_month").alias("__month")).agg(
        F.ceil(F.count(F.lit(1)) / task_rows).alias("__parts"))
    sized = dated.join(F.broadcast(sizes), F.col("order_month").eqNullSafe(F.col("__month")))
    part = F.pmod(F.xxhash64(*sales.columns), F.col("__parts")).alias("__part")
    return (sized.select(*dated.columns, part)
            .repartition(sales.count() // task_rows + 1, "order_month", "__part")
            .distinct().drop("__part"))


def import_sales(spark: SparkSession, sales: DataFrame, products: DataFrame,
                 root: str) -> DataFrame:
    """Write valid distinct rows to the fact table by order month; quarantine the rest.

    The fact table (``root/fact``, partitioned by ``order_month``) and the
    quarantine (``root/quarantine``) are replaced on every run, so a rerun
    after a stop leaves each valid row written once. A month is written by as
    many tasks as its size calls for. Returns the quarantine.
    """
    checked = check_sales(sales, products)
    (distinct_by_month(checked.where(F.col("reason").isNull()).drop("reason"))
     .write.mode("overwrite").partitionBy("order_month").parquet(f"{root}/fact"))
    (checked.where(F.col("reason").isNotNull())
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    return spark.read.parquet(f"{root}/quarantine").select(*LINE_KEY, "loaded_at", "reason")


def load_internet_sales(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Validate delivered sale rows into the fact table; returns the quarantine."""
    sales = read_table(spark, table_path(folder, "internet_sales"), schema=INTERNET_SALES)
    products = read_table(spark, table_path(folder, "products"), schema=PRODUCTS)
    return import_sales(spark, sales, products, job_folder or work_path(spark, "internet_sales"))


SALES_QUARANTINE_SQL = """
SELECT s.sales_order_number, s.sales_order_line_number, s.loaded_at, CASE
    WHEN s.product_key IS NULL THEN 'missing_product'
    WHEN s.product_key NOT IN (SELECT product_key FROM products) THEN 'unknown_product'
    ELSE 'missing_customer' END AS reason
FROM internet_sales s
WHERE s.product_key IS NULL OR s.customer_key IS NULL
   OR s.product_key NOT IN (SELECT product_key FROM products)
"""


def merge_sales_corrections(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Upsert all delivered rows into a current-state table of order lines."""
    sales = read_table(spark, table_path(folder, "internet_sales"), schema=INTERNET_SALES)
    root = job_folder or work_path(spark, "sales_current")
    version = current_state.merge_into(spark, sales, root, LINE_KEY, "loaded_at")
    return current_state.read_current(spark, root, version)


LATEST_LINE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number
                               ORDER BY loaded_at DESC) AS rn FROM internet_sales) t
WHERE rn = 1
"""
