"""Reports over the versions of order lines: the sales mart, restatements, cohorts, baskets, demand.

An order line is delivered again when it is corrected. These reports count
each line once, by the row loaded last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.groups import broadcast_if_small
from ledgerlens.operators.timeparts import utc_month
from ledgerlens.plans.sales_reports import (LINE_KEY, PRODUCT_BROADCAST_ROWS, read_products,
                                            read_sales, row_profit)
from ledgerlens.session import checkpoint_root, work_path
from ledgerlens.sources.current_state import latest_per_key

FORECAST_MONTHS = 3
# A year of history evens out seasons.
HISTORY_MONTHS = 12


def current_lines(sales: DataFrame, *columns: str | Column) -> DataFrame:
    """Each order line once, from the row loaded last, with the line key and ``columns``."""
    return latest_per_key(sales.select(*LINE_KEY, "loaded_at", *columns), LINE_KEY, "loaded_at")


def _months_between(later: str, earlier: str) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def publish_sales_mart(spark: SparkSession, sales: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Write current order lines to ``root/fact`` and their monthly summary to ``root/monthly``.

    Lines carry their product's category and subcategory (NULL if the product
    is missing or unknown). Both tables are replaced on every run. The fact
    table is partitioned by month; a large month is written by several tasks.
    Returns the summary.
    """
    lines = current_lines(sales, "product_key", "customer_key", "order_date", "order_quantity",
                          "sales_amount", "total_product_cost")
    attributes = broadcast_if_small(products.select("product_key", "category", "subcategory"),
                                    PRODUCT_BROADCAST_ROWS)
    fact = lines.join(attributes, "product_key", "left").withColumn("order_month", utc_month("order_date"))
    (fact.hint("rebalance", F.col("order_month"))
     .write.mode("overwrite").partitionBy("order_month").parquet(f"{root}/fact"))
    summary = spark.read.schema(fact.schema).parquet(f"{root}/fact").groupBy(
        "order_month", "category", "subcategory").agg(
        F.count_distinct("sales_order_number").alias("orders"),
        F.count("*").alias("order_lines"),
        F.sum("order_quantity").alias("units"),
        F.sum("sales_amount").alias("sales"),
        F.sum(row_profit()).alias("profit"))
    summary.write.mode("overwrite").parquet(f"{root}/monthly")
    return spark.read.schema(summary.schema).parquet(f"{root}/monthly")


def build_sales_mart(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Monthly orders, units, sales and profit per subcategory, from settled order lines."""
    return publish_sales_mart(spark, read_sales(spark, folder), read_products(spark, folder),
                              job_folder or work_path(spark, "sales_mart"))


MONTHLY_SUBCATEGORY_SALES_SQL = """
WITH lines AS (
  SELECT * FROM internet_sales QUALIFY row_number() OVER (
    PARTITION BY sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, subcategory,
       count(DISTINCT sales_order_number) AS orders, count(*) AS order_lines,
       sum(order_quantity) AS units, sum(sales_amount) AS sales,
       sum(sales_amount - total_product_cost) AS profit
FROM lines LEFT JOIN products USING (product_key) GROUP BY ALL
"""


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first order and months since: buyers still active and sales so far."""
    months = (current_lines(sales, "customer_key", "sales_amount", utc_month("order_date").alias("order_month"))
              .where(F.col("customer_key").isNotNull())
              .groupBy("customer_key", "order_month").agg(F.sum("sales_amount").alias("sales")))
    # One row per customer and month, so a customer's window holds no more rows than months.
    placed = months.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))
    active = (placed.groupBy("cohort_month", _months_between("order_month", "cohort_month").alias("months_since"))
              .agg(F.count("*").alias("active_customers"), F.sum("sales").cast("decimal(29,4)").alias("sales")))
    cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(cohort)
    return active.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers",
        (F.col("active_customers") / size).alias("retention"), "sales",
        F.sum("sales").over(cohort.orderBy("months_since")).cast("decimal(29,4)").alias("cumulative_sales"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers of each first-order month keep buying, and what they have spent."""
    return cohort_retention(read_sales(spark, folder))


COHORT_RETENTION_SQL = """
WITH lines AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS m FROM internet_sales QUALIFY row_number() OVER (
    PARTITION BY sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1),
placed AS (
  SELECT *, min(m) OVER (PARTITION BY customer_key) AS cohort_month FROM lines WHERE customer_key IS NOT NULL),
active AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INT) AS months_since,
         count(DISTINCT customer_key) AS active_customers, sum(sales_amount) AS sales
  FROM placed GROUP BY ALL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM placed GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, active_customers, active_customers / cohort_size AS retention,
       sales, sum(sales) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_sales
FROM active JOIN sizes USING (cohort_month)
"""


def restatements(sales: DataFrame) -> DataFrame:
    """Sales of each order month as known at the end of each load month, and what changed.

    Works on changes: a line's last row within a load month adds its amount
    and takes back what the line's row of an earlier load month had added.
    Summed per order month these give the known state by a running total.
    """
    state = F.struct(utc_month("order_date").alias("month"), F.coalesce("sales_amount", F.lit(0)).alias("amount"))
    versions = sales.groupBy(*LINE_KEY, utc_month("loaded_at").alias("load_month")).agg(
        F.max(F.struct("loaded_at", state.alias("now"))).getField("now").alias("now"))
    before = F.lag("now").over(Window.partitionBy(*LINE_KEY).orderBy("load_month"))
    changes = (versions.withColumn("before", before)
               .select("load_month", F.explode(F.array(
                   F.struct(F.col("now.month").alias("order_month"), F.lit(1).alias("lines"),
                            F.col("now.amount").alias("amount")),
                   F.struct(F.col("before.month").alias("order_month"), F.lit(-1).alias("lines"),
                            (-F.col("before.amount")).alias("amount")))).alias("c"))
               .select("load_month", "c.*").where(F.col("order_month").isNotNull())
               .groupBy("order_month", "load_month")
               .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))
    # From here on there is at most one row per pair of months.
    checkpoint_root(sales.sparkSession)
    changes = changes.checkpoint(eager=True)
    load_months = changes.select("load_month").distinct()
    last = changes.agg(F.max("load_month")).first()[0]
    quiet = (changes.groupBy("order_month").agg(F.min("load_month").alias("first"))
             .select("order_month", F.explode(F.sequence(
                 "first", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("load_month"),
                 F.lit(0).cast("long").alias("lines"), F.lit(0).cast("decimal(29,4)").alias("amount"))
             .join(load_months, "load_month", "left_semi"))
    so_far = Window.partitionBy("order_month").orderBy("load_month")
    return (changes.unionByName(quiet).groupBy("order_month", "load_month")
            .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
            .select("order_month", "load_month", F.sum("lines").over(so_far).alias("known_lines"),
                    F.sum("amount").over(so_far).cast("decimal(29,4)").alias("reported_sales"),
                    F.col("amount").cast("decimal(30,4)").alias("restated_by"))
            .where("known_lines > 0"))


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's reported sales changed as late rows and corrections arrived."""
    return restatements(read_sales(spark, folder))


SALES_RESTATEMENTS_SQL = """
WITH loads AS (SELECT DISTINCT date_trunc('month', loaded_at) AS l FROM internet_sales),
known AS (
  SELECT l, order_date, sales_amount FROM loads JOIN internet_sales ON date_trunc('month', loaded_at) <= l
  QUALIFY row_number() OVER (
    PARTITION BY l, sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1),
months AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(l AS DATE) AS load_month,
         count(*) AS known_lines, sum(coalesce(sales_amount, 0)) AS reported_sales
  FROM known GROUP BY ALL)
SELECT *, reported_sales - coalesce(lag(reported_sales) OVER (
  PARTITION BY order_month ORDER BY load_month), 0) AS restated_by FROM months
"""


def product_pairs(sales: DataFrame) -> DataFrame:
    """Products that occur in the same order, with their lift over chance.

    An order's products are gathered as a set, which is never larger than the
    catalogue. Each pair is counted once per order; a product paired with
    itself counts the orders that hold it.
    """
    baskets = (sales.where(F.col("product_key").isNotNull()).groupBy("sales_order_number")
               .agg(F.array_sort(F.collect_set("product_key")).alias("items")))
    pairs = (baskets.select("items", F.explode("items").alias("product_a"))
             .select("product_a", (F.col("product_a") == F.col("items")[0]).alias("leads"),
                     F.explode(F.filter("items", lambda x: x >= F.col("product_a"))).alias("product_b"))
             .groupBy("product_a", "product_b")
             .agg(F.count("*").alias("orders_together"), F.count_if("leads").alias("leading")))
    checkpoint_root(sales.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    single = pairs.where("product_a = product_b")
    # Exactly one product leads each order.
    orders = single.agg(F.sum("leading")).first()[0]
    counts = broadcast_if_small(single.select("product_a", "orders_together"), PRODUCT_BROADCAST_ROWS)
    lift = F.col("orders_together") * F.lit(orders).cast("double") / (
        F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs.where("product_a < product_b").drop("leading")
            .join(counts.toDF("product_a", "orders_a"), "product_a")
            .join(counts.toDF("product_b", "orders_b"), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products bought in one order, and how much more often than by chance."""
    return product_pairs(read_sales(spark, folder))


PRODUCT_PAIR_LIFT_SQL = """
WITH items AS (
  SELECT DISTINCT sales_order_number AS o, product_key AS p FROM internet_sales WHERE product_key IS NOT NULL),
held AS (SELECT p, count(*) AS n FROM items GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, any_value(x.n) AS orders_a,
       any_value(y.n) AS orders_b,
       count(*) * (SELECT count(DISTINCT o) FROM items)::DOUBLE / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM items a JOIN items b ON a.o = b.o AND a.p < b.p JOIN held x ON x.p = a.p JOIN held y ON y.p = b.p
GROUP BY a.p, b.p
"""


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Units per product in each of the next months: its mean over the last year.

    Months without an order count as 0; history shorter than a year is
    averaged over the months that it has.
    """
    lines = current_lines(sales, "product_key", "order_quantity", utc_month("order_date").alias("order_month"))
    monthly = (lines.where(F.col("product_key").isNotNull())
               .groupBy("product_key", "order_month").agg(F.sum("order_quantity").alias("units")))
    checkpoint_root(sales.sparkSession)
    monthly = monthly.checkpoint(eager=True)
    first, last = (F.lit(day).cast("date") for day in monthly.agg(F.min("order_month"), F.max("order_month")).first())
    span = F.least(F.lit(HISTORY_MONTHS), F.months_between(last, first).cast("int") + 1)
    recent = F.col("order_month") > F.add_months(last, -HISTORY_MONTHS)
    mean = F.coalesce(F.sum(F.when(recent, F.col("units"))), F.lit(0)) / span
    return (monthly.groupBy("product_key").agg(F.greatest(mean, F.lit(0.0)).alias("forecast_units"))
            .select("product_key", F.explode(F.array(
                *[F.add_months(last, k) for k in range(1, FORECAST_MONTHS + 1)])).alias("forecast_month"),
                "forecast_units"))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast how many units of each product are ordered in each of the next three months."""
    return demand_forecast(read_sales(spark, folder))
