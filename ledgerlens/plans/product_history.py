"""Products over time: lines waiting to be shipped, what changed the profit, and bundles bought together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.timeparts import utc_date
from ledgerlens.plans.sales_history import current_lines
from ledgerlens.plans.sales_reports import read_sales
from ledgerlens.session import checkpoint_root

LEAST_BUNDLE_ORDERS = 2
LEAST_BUNDLE_SHARE = 10_000  # a bundle is in one of this many orders at least


def shipping_backlog(sales: DataFrame) -> DataFrame:
    """Lines ordered, shipped and still open per product and day.

    Lines become changes of a day's backlog, which are summed per product and
    day before anything is ordered by time. Days on which nothing changed are
    then filled in while lines are open.
    """
    ordered = utc_date("order_date")
    shipped = F.greatest(utc_date("ship_date"), ordered)
    lines = current_lines(sales, "product_key", ordered.alias("ordered"),
                          F.when(F.col("ship_date").isNotNull(), shipped).alias("shipped"),
                          F.coalesce("sales_amount", F.lit(0)).alias("amount")).where(F.col("ordered").isNotNull())
    change = lambda day, sign: F.struct(
        F.col(day).alias("day"), F.lit(int(sign > 0)).alias("in"), F.lit(int(sign < 0)).alias("out"),
        (F.lit(sign) * F.col("amount")).alias("amount"))
    changes = (lines.select("product_key", F.explode(F.array(change("ordered", 1), change("shipped", -1))).alias("c"))
               .select("product_key", "c.*").where(F.col("day").isNotNull()).groupBy("product_key", "day")
               .agg(F.sum("in").alias("ordered_lines"), F.sum("out").alias("shipped_lines"), F.sum("amount").alias("amount")))
    # At most one row for each product and day from here on.
    checkpoint_root(sales.sparkSession)
    changes = changes.checkpoint(eager=True)
    last = F.lit(changes.agg(F.max("day")).first()[0]).cast("date")
    by_day = Window.partitionBy("product_key").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = changes.select(
        "product_key", "day", "ordered_lines", "shipped_lines",
        F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(so_far).alias("open_lines"),
        F.sum("amount").over(so_far).cast("decimal(29,4)").alias("open_sales"),
        F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), last).alias("until"))
    shown = F.when(F.col("open_lines") > 0, F.sequence("day", "until")).otherwise(F.array("day"))
    quiet = lambda c: F.when(F.col("at") == 0, F.col(c)).otherwise(F.lit(0)).alias(c)
    return (days.select("product_key", "ordered_lines", "shipped_lines", "open_lines", "open_sales",
                        F.posexplode(shown).alias("at", "day"))
            .select("product_key", "day", quiet("ordered_lines"), quiet("shipped_lines"), "open_lines", "open_sales"))


def product_shipping_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each product were waiting to be shipped at the end of each day, and their worth."""
    return shipping_backlog(read_sales(spark, folder))


SHIPPING_BACKLOG_SQL = """
WITH latest AS (
  SELECT * FROM internet_sales
  QUALIFY row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1),
lines AS (
  SELECT product_key, CAST(order_date AT TIME ZONE 'UTC' AS DATE) AS o, coalesce(sales_amount, 0) AS amount,
         CASE WHEN ship_date IS NOT NULL THEN greatest(CAST(ship_date AT TIME ZONE 'UTC' AS DATE),
              CAST(order_date AT TIME ZONE 'UTC' AS DATE)) END AS s FROM latest),
days AS (SELECT product_key, amount, o, s, CAST(unnest(generate_series(o, coalesce(s, (
           SELECT greatest(max(o), max(s)) FROM lines)), INTERVAL 1 DAY)) AS DATE) AS day FROM lines)
SELECT product_key, day, count(*) FILTER (WHERE day = o) AS ordered_lines,
       count(*) FILTER (WHERE day = s) AS shipped_lines, count(*) FILTER (WHERE s IS NULL OR day < s) AS open_lines,
       CAST(coalesce(sum(amount) FILTER (WHERE s IS NULL OR day < s), 0) AS DECIMAL(29,4)) AS open_sales
FROM days GROUP BY product_key, day
"""


def _rounded_ratio(part: Column, whole: Column) -> Column:
    """``part / whole`` of whole numbers, halves rounded away from zero, in exact arithmetic."""
    size = F.abs(whole)
    half_up = F.call_function("div", 2 * F.abs(part) + size, 2 * size)
    return F.when((part < 0) != (whole < 0), -half_up).otherwise(half_up)


def profit_drivers(sales: DataFrame) -> DataFrame:
    """Each product's change of profit from year to year, split by volume, price and cost.

    A year's sums count once for their own year and once as the past of the
    next, which puts both years into one row without a join.
    """
    lines = current_lines(sales, "product_key", F.year(utc_date("order_date")).alias("year"), "order_quantity",
                          "sales_amount", "total_product_cost").dropna(
        subset=["product_key", "year", "sales_amount", "total_product_cost"])
    # Money in its smallest unit, so that ratios are of whole numbers.
    money = lambda c: (F.sum(c) * 10_000).cast("decimal(23,0)")
    yearly = lines.groupBy("product_key", "year").agg(
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("decimal(14,0)").alias("q"),
        money("sales_amount").alias("s"), money("total_product_cost").alias("c"))
    checkpoint_root(sales.sparkSession)
    yearly = yearly.checkpoint(eager=True)
    first, last = yearly.agg(F.min("year"), F.max("year")).first()
    both = yearly.select("product_key", F.explode(F.array(
        F.struct("year", F.lit(False).alias("past"), "q", "s", "c"),
        F.struct((F.col("year") + 1).alias("year"), F.lit(True).alias("past"), "q", "s", "c"))).alias("y")
        ).select("product_key", "y.*")
    pick = lambda c, past: F.coalesce(F.max(F.when(F.col("past") == past, F.col(c))), F.lit(0)).cast(
        "decimal(14,0)" if c == "q" else "decimal(23,0)").alias(f"{c}{int(not past)}")
    pairs = both.groupBy("product_key", "year").agg(*[pick(c, past) for c in "qsc" for past in (False, True)]).where(
        (F.col("year") > F.lit(first)) & (F.col("year") <= F.lit(last)))
    q0, q1, s0, s1, c0, c1 = (F.col(n) for n in ("q0", "q1", "s0", "s1", "c0", "c1"))
    effect = lambda part: F.when((q0 != 0) & (q1 != 0), _rounded_ratio(part, q0)).otherwise(F.lit(0))
    effects = pairs.select(
        "product_key", "year", (s1 - c1).alias("profit"), (s1 - c1 - s0 + c0).alias("profit_change"),
        effect(s1 * q0 - s0 * q1).alias("price_effect"), effect(c0 * q1 - c1 * q0).alias("cost_effect"))
    volume = F.col("profit_change") - F.col("price_effect") - F.col("cost_effect")
    amount = lambda c, name: (c.cast("decimal(30,0)") * F.lit("0.0001").cast("decimal(4,4)")).cast("decimal(30,4)").alias(name)
    return effects.select("product_key", "year", *(amount(c, name) for c, name in (
        (F.col("profit"), "profit"), (F.col("profit_change"), "profit_change"), (volume, "volume_effect"),
        (F.col("price_effect"), "price_effect"), (F.col("cost_effect"), "cost_effect"))))


def profit_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each product's yearly change of profit came from units sold, price and cost."""
    return profit_drivers(read_sales(spark, folder))


PROFIT_DRIVERS_SQL = """
WITH latest AS (
  SELECT *, CAST(year(order_date AT TIME ZONE 'UTC') AS INT) AS y FROM internet_sales
  QUALIFY row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1),
yearly AS (
  SELECT product_key, y, sum(order_quantity)::HUGEINT AS q, (sum(sales_amount) * 10000)::HUGEINT AS s,
         (sum(total_product_cost) * 10000)::HUGEINT AS c
  FROM latest WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL AND total_product_cost IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT coalesce(a.product_key, b.product_key) AS product_key, coalesce(a.y, b.y + 1) AS year,
         coalesce(a.q, 0) AS q1, coalesce(a.s, 0) AS s1, coalesce(a.c, 0) AS c1,
         coalesce(b.q, 0) AS q0, coalesce(b.s, 0) AS s0, coalesce(b.c, 0) AS c0
  FROM yearly a FULL JOIN yearly b ON a.product_key = b.product_key AND a.y = b.y + 1),
effects AS (
  SELECT *, CASE WHEN q0 * q1 = 0 THEN 0 ELSE sign(s1 * q0 - s0 * q1) * ((2 * abs(s1 * q0 - s0 * q1) + q0) // (2 * q0)) END AS p,
         CASE WHEN q0 * q1 = 0 THEN 0 ELSE sign(c0 * q1 - c1 * q0) * ((2 * abs(c0 * q1 - c1 * q0) + q0) // (2 * q0)) END AS k
  FROM pairs WHERE year > (SELECT min(y) FROM yearly) AND year <= (SELECT max(y) FROM yearly))
SELECT product_key, year, (s1 - c1)::DECIMAL(30,0) * 0.0001 AS profit, (s1 - c1 - s0 + c0)::DECIMAL(30,0) * 0.0001 AS profit_change,
  (s1 - c1 - s0 + c0 - p - k)::DECIMAL(30,0) * 0.0001 AS volume_effect, p::DECIMAL(30,0) * 0.0001 AS price_effect,
  k::DECIMAL(30,0) * 0.0001 AS cost_effect
FROM effects
"""


def bundle_rules(sales: DataFrame) -> DataFrame:
    """Sets of three or more products that several orders hold, and what each adds to the others.

    FP-growth finds the sets. It deals the orders by product, so no task sees
    all of them, and only follows sets that are frequent enough.
    """
    baskets = (sales.where(F.col("product_key").isNotNull()).groupBy("sales_order_number")
               .agg(F.collect_set("product_key").alias("items")))
    checkpoint_root(sales.sparkSession)
    baskets = baskets.checkpoint(eager=True)
    orders = baskets.count()
    least = max(LEAST_BUNDLE_ORDERS, -(-orders // LEAST_BUNDLE_SHARE))
    # Half an order less, so that rounding can't ask for one too many.
    sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(orders, least)).fit(baskets).freqItemsets
    named = lambda items: F.array_join(F.transform(F.array_sort(items), lambda k: k.cast("string")), ",")
    sets = sets.select(F.col("items"), named(F.col("items")).alias("held"), F.col("freq").alias("orders_together"))
    sets = sets.checkpoint(eager=True)
    rules = sets.where(F.size("items") > 2).select("items", "orders_together", F.explode("items").alias("then_product")).select(
        named(F.array_remove("items", F.col("then_product"))).alias("if_bought"), "then_product", "orders_together")
    alone = sets.where(F.size("items") == 1).select(
        F.get("items", F.lit(0)).alias("then_product"), F.col("orders_together").alias("orders_then"))
    confidence = F.col("orders_together").cast("double") / F.col("orders_if")
    return (rules.join(sets.select(F.col("held").alias("if_bought"), F.col("orders_together").alias("orders_if")), "if_bought")
            .join(alone, "then_product")
            .select("if_bought", "then_product", "orders_together", confidence.alias("confidence"),
                    (confidence * F.lit(orders) / F.col("orders_then")).alias("lift")))


def product_bundle_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Bundles of three or more products, and how likely each product is once the others are in the basket."""
    return bundle_rules(read_sales(spark, folder))
