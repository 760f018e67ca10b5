"""Reports over the delivered sale lines (``internet_sales``) and products.

Every delivery counts unless a report says otherwise: identical resent
rows and later corrections of an order line all stay in the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.constraints import constraint_violations, over_length
from ledgerlens.operators.duplicates import duplicate_extras, exact_copies
from ledgerlens.operators.groups import group_min_max, with_group_values
from ledgerlens.operators.ordering import asc, desc
from ledgerlens.operators.sketches import approx_distinct_by_group, top_totals
from ledgerlens.operators.timeparts import utc_month
from ledgerlens.operators.windows import number_rows, rank_and_average, running_total
from ledgerlens.sources import INTERNET_SALES, PRODUCTS, read_table, table_path

SALE_ORDER = (asc("order_date"), asc("sales_order_number"), asc("sales_order_line_number"),
              asc("loaded_at"))
LINE_KEY = ("sales_order_number", "sales_order_line_number")
TRACKING_LIMIT = 25
# Group tables up to this many rows (one per product) are broadcast to the sale rows.
PRODUCT_BROADCAST_ROWS = 1_000_000


def read_sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "internet_sales"), schema=INTERNET_SALES)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "products"), schema=PRODUCTS)


def row_profit() -> Column:
    """Sales minus cost, exact decimal; NULL if either is NULL."""
    return F.col("sales_amount") - F.col("total_product_cost")


def profit_per_sale(sales: DataFrame) -> DataFrame:
    staged = sales.select("product_key", "unit_price", "customer_key",
                          row_profit().alias("profit"))
    return with_group_values(staged, ["product_key"], {"total_profit": F.sum("profit")},
                             broadcast_below=PRODUCT_BROADCAST_ROWS).select(
        "product_key", "unit_price", "customer_key", "total_profit")


def product_profit_per_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale line with its product's total profit (NULL products one group)."""
    return profit_per_sale(read_sales(spark, folder))


PROFIT_PER_SALE_SQL = """
SELECT product_key, unit_price, customer_key,
  sum(sales_amount - total_product_cost) OVER (PARTITION BY product_key) AS total_profit
FROM internet_sales
"""


def profit_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("product_key").agg(F.sum(row_profit()).alias("total_profit"))


def product_profit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit per product key, NULL key included."""
    return profit_totals(read_sales(spark, folder))


PROFIT_PER_PRODUCT_SQL = """
SELECT product_key, sum(sales_amount - total_product_cost) AS total_profit
FROM internet_sales GROUP BY product_key
"""


def named_profits(sales: DataFrame, products: DataFrame) -> DataFrame:
    totals = profit_totals(sales.where(F.col("product_key").isNotNull()))
    return products.select("product_key", "product_name", "category", "subcategory").join(
        totals, "product_key", "inner")


def product_profit_named(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit per catalogued product with its name and categories."""
    return named_profits(read_sales(spark, folder), read_products(spark, folder))


NAMED_PROFIT_PER_PRODUCT_SQL = """
SELECT p.product_key, p.product_name, p.category, p.subcategory,
       sum(s.sales_amount - s.total_product_cost) AS total_profit
FROM products p JOIN internet_sales s ON s.product_key = p.product_key
GROUP BY p.product_key, p.product_name, p.category, p.subcategory
"""


def subcategory_profit_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Products ranked by profit within subcategory, with its mean product profit."""
    named = named_profits(read_sales(spark, folder), read_products(spark, folder))
    order = (desc("total_profit", nulls_last=True), asc("product_key"))
    return rank_and_average(named, ["subcategory"], "total_profit", order,
                            "profit_rank", "subcategory_avg_profit").select(
        "product_key", "subcategory", "total_profit", "profit_rank", "subcategory_avg_profit")


SUBCATEGORY_PROFIT_RANK_SQL = """
WITH t AS (
  SELECT p.product_key, p.subcategory, sum(s.sales_amount - s.total_product_cost) AS total_profit
  FROM products p JOIN internet_sales s ON s.product_key = p.product_key
  GROUP BY p.product_key, p.subcategory)
SELECT product_key, subcategory, total_profit,
  row_number() OVER (PARTITION BY subcategory ORDER BY total_profit DESC NULLS LAST,
                     product_key) AS profit_rank,
  avg(total_profit) OVER (PARTITION BY subcategory)::DOUBLE AS subcategory_avg_profit
FROM t
"""


def sale_profit_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale line's profit and its share of its product's total profit."""
    staged = read_sales(spark, folder).select(*LINE_KEY, "loaded_at", "product_key",
                                              row_profit().alias("row_profit"))
    with_total = with_group_values(staged, ["product_key"], {"total_profit": F.sum("row_profit")},
                                   broadcast_below=PRODUCT_BROADCAST_ROWS)
    share = F.when(F.col("total_profit") != 0,
                   F.col("row_profit").cast("double") / F.col("total_profit").cast("double"))
    return with_total.select(*LINE_KEY, "loaded_at", "product_key", "row_profit",
                             "total_profit", share.alias("profit_share"))


PROFIT_SHARE_SQL = """
WITH t AS (
  SELECT sales_order_number, sales_order_line_number, loaded_at, product_key,
    sales_amount - total_product_cost AS row_profit,
    sum(sales_amount - total_product_cost) OVER (PARTITION BY product_key) AS total_profit
  FROM internet_sales)
SELECT *, CASE WHEN total_profit <> 0 THEN row_profit::DOUBLE / total_profit::DOUBLE END
  AS profit_share FROM t
"""


def order_total_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale line with the total sales amount of its order."""
    staged = read_sales(spark, folder).select(*LINE_KEY, "loaded_at", "sales_amount")
    return with_group_values(staged, ["sales_order_number"],
                             {"order_sales": F.sum("sales_amount")})


ORDER_TOTAL_PER_LINE_SQL = """
SELECT sales_order_number, sales_order_line_number, loaded_at, sales_amount,
  sum(sales_amount) OVER (PARTITION BY sales_order_number) AS order_sales
FROM internet_sales
"""


def customer_running_sales(sales: DataFrame) -> DataFrame:
    staged = sales.select(*LINE_KEY, "customer_key", "order_date", "loaded_at", "sales_amount")
    return running_total(staged, "sales_amount", SALE_ORDER, ["customer_key"],
                         name="running_sales").drop("sales_amount")


def customer_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale line with its customer's running sales in order-date order."""
    return customer_running_sales(read_sales(spark, folder))


CUSTOMER_RUNNING_SALES_SQL = """
SELECT sales_order_number, sales_order_line_number, customer_key, order_date, loaded_at,
  sum(sales_amount) OVER (PARTITION BY customer_key ORDER BY order_date, sales_order_number,
    sales_order_line_number, loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS running_sales
FROM internet_sales
"""


def global_running_sales(sales: DataFrame) -> DataFrame:
    staged = sales.select(*LINE_KEY, "order_date", "loaded_at", "sales_amount")
    return running_total(staged, "sales_amount", SALE_ORDER, name="running_sales").drop("sales_amount")


def global_cumulative_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale line with the table-wide running sales in order-date order."""
    return global_running_sales(read_sales(spark, folder))


GLOBAL_RUNNING_SALES_SQL = """
SELECT sales_order_number, sales_order_line_number, order_date, loaded_at,
  sum(sales_amount) OVER (ORDER BY order_date, sales_order_number, sales_order_line_number,
    loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sales
FROM internet_sales
"""


def customer_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first order number and date."""
    sales = read_sales(spark, folder).where(F.col("customer_key").isNotNull())
    first = F.min(F.struct("order_date", "sales_order_number", "sales_order_line_number"))
    return sales.groupBy("customer_key").agg(first.alias("f")).select(
        "customer_key", F.col("f.sales_order_number").alias("first_order_number"),
        F.col("f.order_date").alias("first_order_date"))


FIRST_ORDER_PER_CUSTOMER_SQL = """
SELECT customer_key, first_order_number, first_order_date FROM (
  SELECT customer_key, sales_order_number AS first_order_number, order_date AS first_order_date,
    row_number() OVER (PARTITION BY customer_key ORDER BY order_date, sales_order_number,
                       sales_order_line_number) AS rn
  FROM internet_sales WHERE customer_key IS NOT NULL) t WHERE rn = 1
"""


def customer_order_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """First and last order date per customer."""
    return group_min_max(read_sales(spark, folder), ["customer_key"], "order_date",
                         "first_order_date", "last_order_date")


ORDER_DATE_RANGE_PER_CUSTOMER_SQL = """
SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM internet_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
"""


def customer_profit_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Total profit per customer and its position among all customers."""
    sales = read_sales(spark, folder).where(F.col("customer_key").isNotNull())
    totals = sales.groupBy("customer_key").agg(
        F.sum(row_profit()).cast("decimal(30,4)").alias("total_profit"))
    order = (desc("total_profit", nulls_last=True), asc("customer_key"))
    return number_rows(totals, order, name="profit_rank")


PROFIT_RANK_PER_CUSTOMER_SQL = """
WITH t AS (SELECT customer_key, sum(sales_amount - total_product_cost) AS total_profit
           FROM internet_sales WHERE customer_key IS NOT NULL GROUP BY customer_key)
SELECT customer_key, total_profit,
  row_number() OVER (ORDER BY total_profit DESC NULLS LAST, customer_key) AS profit_rank
FROM t
"""


def monthly_sales_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per UTC month and the running total from the first month."""
    months = (read_sales(spark, folder)
              .groupBy(utc_month("order_date").alias("order_month"))
              .agg(F.sum("sales_amount").alias("month_sales")))
    # One row per month: a single small window partition.
    w = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("running_sales",
                             F.sum("month_sales").over(w).cast("decimal(29,4)"))


MONTHLY_RUNNING_SALES_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS order_month,
                  sum(sales_amount) AS month_sales FROM internet_sales GROUP BY 1)
SELECT order_month, month_sales,
  CAST(sum(month_sales) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING
       AND CURRENT ROW) AS DECIMAL(29,4)) AS running_sales FROM m
"""


def product_monthly_cumulative_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC month: the month's profit and the cumulative profit."""
    monthly = (read_sales(spark, folder).where(F.col("product_key").isNotNull())
               .groupBy("product_key", utc_month("order_date").alias("order_month"))
               .agg(F.sum(row_profit()).alias("month_profit")))
    # At most one row per month and product: small window partitions.
    w = (Window.partitionBy("product_key").orderBy("order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("cumulative_profit",
                              F.sum("month_profit").over(w).cast("decimal(30,4)"))


PRODUCT_MONTHLY_PROFIT_SQL = """
WITH m AS (SELECT product_key,
                  CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS order_month,
                  sum(sales_amount - total_product_cost) AS month_profit
           FROM internet_sales WHERE product_key IS NOT NULL GROUP BY 1, 2)
SELECT product_key, order_month, month_profit,
  CAST(sum(month_profit) OVER (PARTITION BY product_key ORDER BY order_month
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(30,4)) AS cumulative_profit
FROM m
"""


def order_line_stale_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows superseded by a later delivery of the same line, surplus copies included."""
    return duplicate_extras(read_sales(spark, folder), [F.col(c) for c in LINE_KEY],
                            [desc("loaded_at")])


STALE_LINE_VERSIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number
                               ORDER BY loaded_at DESC) AS rn FROM internet_sales) t
WHERE rn > 1
"""


def sales_resent_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows delivered more than once.

    Rows of one order line with one loading time are copies of each other, so
    the other columns are not read.
    """
    delivery = [*LINE_KEY, "loaded_at"]
    return exact_copies(read_sales(spark, folder).select(*delivery), delivery)


RESENT_ROWS_SQL = """
SELECT sales_order_number, sales_order_line_number, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM internet_sales
GROUP BY sales_order_number, sales_order_line_number, product_key, customer_key, order_date,
  ship_date, order_quantity, unit_price, sales_amount, total_product_cost,
  carrier_tracking_number, loaded_at
HAVING count(*) > 1
"""


def sales_constraint_report(sales: DataFrame) -> DataFrame:
    return constraint_violations(sales, list(LINE_KEY), {
        "not_null_product_key": F.col("product_key").isNull(),
        "not_null_customer_key": F.col("customer_key").isNull(),
        "max_length_tracking": over_length("carrier_tracking_number", TRACKING_LIMIT),
    })


def sales_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the sale fact's declared key, not-null and length rules."""
    return sales_constraint_report(read_sales(spark, folder))


SALES_CONSTRAINT_BREACHES_SQL = """
WITH k AS (SELECT sales_order_number, sales_order_line_number, count(*) AS n
           FROM internet_sales GROUP BY 1, 2)
SELECT 'primary_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM k
  WHERE n > 1 OR sales_order_number IS NULL OR sales_order_line_number IS NULL
UNION ALL SELECT 'not_null_product_key', CAST(count(*) AS BIGINT) FROM internet_sales
  WHERE product_key IS NULL
UNION ALL SELECT 'not_null_customer_key', CAST(count(*) AS BIGINT) FROM internet_sales
  WHERE customer_key IS NULL
UNION ALL SELECT 'max_length_tracking', CAST(count(*) AS BIGINT) FROM internet_sales
  WHERE length(rtrim(carrier_tracking_number, ' ')) > 25
"""


def product_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest unit price charged per product."""
    return group_min_max(read_sales(spark, folder), ["product_key"], "unit_price",
                         "min_unit_price", "max_unit_price")


PRICE_RANGE_PER_PRODUCT_SQL = """
SELECT product_key, min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM internet_sales WHERE product_key IS NOT NULL GROUP BY product_key
"""


def approx_product_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per product, exact for small counts."""
    sales = read_sales(spark, folder).where(F.col("product_key").isNotNull())
    return approx_distinct_by_group(sales, ["product_key"], "customer_key", "customers")


def approx_top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most units sold, with their unit totals."""
    sales = read_sales(spark, folder)
    top = top_totals(sales, "product_key", "order_quantity", 10, "est_quantity")
    return top.select("product_key", F.col("est_quantity").cast("long").alias("est_quantity"))


LATE_AFTER_MICROS = 172_800 * 1_000_000


def late_sales_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and UTC order month: rows, rows loaded late, and the late share.

    A row is late when it reached the warehouse more than two days after its
    order date. Every delivery counts; NULL products are left out. One
    aggregate, combined map-side.
    """
    sales = read_sales(spark, folder).where(F.col("product_key").isNotNull())
    lag = F.unix_micros(F.col("loaded_at")) - F.unix_micros(F.col("order_date"))
    out = sales.groupBy("product_key", utc_month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(LATE_AFTER_MICROS)).alias("late_rows"))
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


LATE_SHARE_PER_PRODUCT_MONTH_SQL = """
SELECT product_key, CAST(date_trunc('month', order_date AT TIME ZONE 'UTC') AS DATE) AS order_month,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(order_date) > 172800000000)
       AS BIGINT) AS late_rows,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(order_date) > 172800000000)::DOUBLE
    / count(*) AS late_share
FROM internet_sales WHERE product_key IS NOT NULL GROUP BY 1, 2
"""
