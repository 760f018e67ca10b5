"""The customer table: buying history, favourite category and grades, from settled order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.groups import broadcast_if_small
from ledgerlens.operators.ordering import asc
from ledgerlens.operators.windows import running_total
from ledgerlens.plans.sales_history import current_lines
from ledgerlens.plans.sales_reports import PRODUCT_BROADCAST_ROWS, read_products, read_sales
from ledgerlens.session import work_path

GRADES = 5
GRADED = {"recency_score": "last_order_at", "frequency_score": "orders", "value_score": "sales"}


def with_grade(df: DataFrame, value: str, name: str, rows: int) -> DataFrame:
    """``df`` with the grade of ``value``, from 1 to ``GRADES`` by the share of rows with a smaller value.

    Rows are counted per value first. The counts are added up over ranges of
    the values, so neither a frequent value nor the whole table meets in one task.
    """
    counts = df.groupBy(value).agg(F.count("*").alias("__same"))
    smaller = running_total(counts, "__same", [asc(value)], name="__up_to")
    grade = (1 + F.floor(GRADES * (F.col("__up_to") - F.col("__same")) / F.lit(rows))).cast("int")
    return df.join(broadcast_if_small(smaller.select(value, grade.alias(name)), PRODUCT_BROADCAST_ROWS), value)


def customer_history(sales: DataFrame, products: DataFrame) -> DataFrame:
    """One row per customer: first and last order, orders, sales and the category most bought by units."""
    lines = current_lines(sales, "customer_key", "product_key", "order_date", "order_quantity", "sales_amount").where(
        F.col("customer_key").isNotNull())
    totals = lines.groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_at"), F.max("order_date").alias("last_order_at"),
        F.count_distinct("sales_order_number").alias("orders"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(29,4)").alias("sales"))
    categories = broadcast_if_small(products.where(F.col("category").isNotNull()).select("product_key", "category"),
                                    PRODUCT_BROADCAST_ROWS)
    # The smallest of (minus units, category) is the largest category, of equals the first by name.
    top = (lines.join(categories, "product_key").groupBy("customer_key", "category")
           .agg((-F.coalesce(F.sum("order_quantity"), F.lit(0))).alias("units"))
           .groupBy("customer_key").agg(F.min(F.struct("units", "category"))["category"].alias("top_category")))
    return totals.join(top, "customer_key", "left")


def publish_customers(spark: SparkSession, sales: DataFrame, products: DataFrame, root: str) -> DataFrame:
    """Write the customer table to ``root/customers``, replacing an earlier one, and return it."""
    history = customer_history(sales, products)
    columns = history.columns
    history.write.mode("overwrite").parquet(f"{root}/history")
    graded = spark.read.schema(history.schema).parquet(f"{root}/history")
    rows = graded.count()
    for name, value in GRADED.items():
        graded = with_grade(graded, value, name, rows)
    graded = graded.select(*columns, *GRADED)
    graded.write.mode("overwrite").parquet(f"{root}/customers")
    return spark.read.schema(graded.schema).parquet(f"{root}/customers")


def build_customer_table(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Each customer's buying history with grades for recency, frequency and value."""
    return publish_customers(spark, read_sales(spark, folder), read_products(spark, folder),
                             job_folder or work_path(spark, "customers"))


CUSTOMER_TABLE_SQL = """
WITH lines AS (
  SELECT * FROM internet_sales
  QUALIFY row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1),
totals AS (
  SELECT customer_key, min(order_date) AS first_order_at, max(order_date) AS last_order_at,
         count(DISTINCT sales_order_number) AS orders, coalesce(sum(sales_amount), 0) AS sales
  FROM lines WHERE customer_key IS NOT NULL GROUP BY customer_key),
units AS (
  SELECT customer_key, category, sum(order_quantity) AS units FROM lines JOIN products USING (product_key)
  WHERE category IS NOT NULL GROUP BY ALL),
top AS (
  SELECT customer_key, category AS top_category FROM units
  QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY units DESC, category) = 1)
SELECT customer_key, first_order_at, last_order_at, orders, CAST(sales AS DECIMAL(29,4)) AS sales, top_category,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER () AS INT) AS value_score
FROM totals LEFT JOIN top USING (customer_key)
"""
