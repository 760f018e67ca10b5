"""What sales history says about days and customers: unusual days, who orders again, and what they buy next."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.groups import broadcast_if_small
from ledgerlens.operators.timeparts import utc_date, utc_month
from ledgerlens.plans.sales_history import current_lines
from ledgerlens.plans.sales_reports import PRODUCT_BROADCAST_ROWS, read_sales
from ledgerlens.session import checkpoint_root

TREND_DAYS = 30  # on either side of a day
UNUSUAL = 3.0  # standard deviations above what was to be expected
OUTLOOK_MONTHS = 3


def _surprise(units: Column, expected: Column, spread: Column) -> Column:
    """Standard deviations between two counts whose variance is ``spread`` times their mean.

    Square roots even out the variance of counts, small ones too, so a single
    sale of a product that hardly sells isn't unusual.
    """
    root = lambda c: 2 * F.sqrt(c / spread + 0.375)
    return root(units) - root(expected)


def unusual_days(sales: DataFrame) -> DataFrame:
    """Days on which a product sold unusually many units: ``product_key, day, units, expected_units``.

    What was to be expected is the mean of the days around, times the usual
    share of the weekday. Both are worked out twice, the second time with
    unusual days cut down to what was expected, so that peaks don't hide each
    other. Products have one row for each day from their first to their last sale.
    """
    daily = (current_lines(sales, "product_key", "order_quantity", utc_date("order_date").alias("day"))
             .where(F.col("product_key").isNotNull() & F.col("day").isNotNull())
             .groupBy("product_key", "day").agg(F.coalesce(F.sum("order_quantity"), F.lit(0)).alias("units")))
    checkpoint_root(sales.sparkSession)
    daily = daily.checkpoint(eager=True)
    days = (daily.groupBy("product_key").agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
            .select("product_key", F.explode("days").alias("day")).join(daily, ["product_key", "day"], "left")
            .select("product_key", "day", F.coalesce("units", F.lit(0)).alias("units"))
            .withColumn("usual", F.greatest(F.col("units"), F.lit(0)).cast("double")))
    product = Window.partitionBy("product_key")
    around = product.orderBy("day").rowsBetween(-TREND_DAYS, TREND_DAYS)
    weekday = Window.partitionBy("product_key", F.weekday("day"))
    for _ in range(2):
        others = F.count("*").over(around) - 1
        days = days.withColumn("trend", F.when(others > 0, (F.sum("usual").over(around) - F.col("usual")) / others)
                               .otherwise(F.col("usual")))
        share = F.sum("usual").over(weekday) / F.sum("trend").over(weekday)
        days = days.withColumn("expected_units", F.greatest(F.col("trend") * F.coalesce(share, F.lit(1.0)), F.lit(0.0)))
        spread = (F.sum((F.col("usual") - F.col("expected_units")) ** 2).over(product)
                  / F.sum("expected_units").over(product))
        days = days.withColumn("spread", F.greatest(F.coalesce(spread, F.lit(1.0)), F.lit(1.0)))
        unusual = _surprise(F.greatest("units", F.lit(0)), F.col("expected_units"), F.col("spread")) > UNUSUAL
        days = days.withColumn("unusual", unusual).withColumn(
            "usual", F.when(F.col("unusual"), F.col("expected_units")).otherwise(F.col("usual")))
    return days.where("unusual").select("product_key", "day", F.col("units").cast("long").alias("units"), "expected_units")


def unusual_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a product sold far more than its level, trend and weekday suggest."""
    return unusual_days(read_sales(spark, folder))


FEATURES = ["often", "lately", "since_last", "since_first"]


def _buying_habits(months: DataFrame, until: Column) -> DataFrame:
    """Each customer's orders before the month ``until``, as numbers to predict from."""
    ago = F.months_between(until, "order_month")
    return months.where(F.col("order_month") < until).groupBy("customer_key").agg(
        F.log1p(F.sum("orders")).alias("often"),
        F.log1p(F.coalesce(F.sum(F.when(ago <= 12, F.col("orders"))), F.lit(0))).alias("lately"),
        F.log1p(F.min(ago)).alias("since_last"), F.log1p(F.max(ago)).alias("since_first"))


def repurchase_outlook(sales: DataFrame) -> DataFrame:
    """The chance of each customer to order within the next months: ``customer_key, repurchase_probability``.

    A logistic model learns from all customers who had ordered before the last
    ``OUTLOOK_MONTHS`` months which of them ordered in these. With no such
    customer, everyone gets 0.5.
    """
    months = (current_lines(sales, "customer_key", utc_month("order_date").alias("order_month"))
              .where(F.col("customer_key").isNotNull()).groupBy("customer_key", "order_month")
              .agg(F.count_distinct("sales_order_number").alias("orders")))
    checkpoint_root(sales.sparkSession)
    months = months.checkpoint(eager=True)
    last = F.lit(months.agg(F.max("order_month")).first()[0]).cast("date")
    cut = F.add_months(last, 1 - OUTLOOK_MONTHS)
    came_back = months.where(F.col("order_month") >= cut).select("customer_key", F.lit(1.0).alias("label")).distinct()
    known = _buying_habits(months, cut).join(came_back, "customer_key", "left").fillna({"label": 0.0})
    habits = _buying_habits(months, F.add_months(last, 1))
    if known.isEmpty():
        return months.select("customer_key", F.lit(0.5).alias("repurchase_probability")).distinct()
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4).fit(vectors.transform(known))
    return model.transform(vectors.transform(habits)).select(
        "customer_key", vector_to_array("probability")[1].alias("repurchase_probability"))


def customer_repurchase_probability(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each customer is to order again within the next three months."""
    return repurchase_outlook(read_sales(spark, folder))


SUGGESTIONS = 5
PRIOR_STEPS = 100.0  # the weight of overall popularity against what followed one product


def next_products(sales: DataFrame) -> DataFrame:
    """Products that each customer is likeliest to buy first next: ``customer_key, suggestion_rank, product_key``.

    A product scores by how often it was the next new one for customers whose
    last new product was the same, drawn towards its share of all orders. The
    catalogue must fit in one row; a customer's purchases are compared with as
    many products as can matter, so the ranking is that of the whole catalogue.
    """
    bought = current_lines(sales, "customer_key", "product_key", "order_date").where(
        F.col("customer_key").isNotNull() & F.col("product_key").isNotNull())
    visits = (bought.groupBy("customer_key", "product_key").agg(F.min("order_date").alias("at"))
              .groupBy("customer_key", "at").agg(F.collect_set("product_key").alias("items"), F.max("product_key").alias("newest")))
    popular = bought.groupBy("product_key").agg(F.count_distinct("sales_order_number").alias("orders"))
    checkpoint_root(sales.sparkSession)
    visits, popular = visits.checkpoint(eager=True), popular.checkpoint(eager=True)
    total = popular.agg(F.sum("orders")).first()[0] or 1
    prior = popular.select("product_key", (PRIOR_STEPS * F.col("orders") / F.lit(total)).alias("prior"))

    earlier = F.lag("newest").over(Window.partitionBy("customer_key").orderBy("at"))
    steps = (visits.select(earlier.alias("newest"), F.explode("items").alias("product_key")).where(F.col("newest").isNotNull())
             .groupBy("newest", "product_key").agg(F.count("*").alias("steps"))
             .join(broadcast_if_small(prior, PRODUCT_BROADCAST_ROWS), "product_key"))
    # Scores are negative so that an ascending sort puts the best first, then the smaller key.
    best_first = lambda score: F.array_sort(F.collect_list(F.struct((-score).alias("score"), "product_key")))
    followers = steps.groupBy("newest").agg(best_first(F.col("steps") + F.col("prior")).alias("followers"))
    catalogue = prior.agg(best_first(F.col("prior")).alias("catalogue"))
    customers = visits.groupBy("customer_key").agg(
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("owned"), F.max_by("newest", "at").alias("newest"))
    ranked = (customers.join(broadcast_if_small(followers, PRODUCT_BROADCAST_ROWS), "newest", "left")
              .join(F.broadcast(catalogue)))  # one row
    enough = F.size("owned") + SUGGESTIONS
    first = lambda c: F.slice(F.coalesce(c, F.slice("catalogue", 1, 0)), F.lit(1), enough)
    products = F.array_sort(F.concat(first(F.col("followers")), first(F.col("catalogue"))))["product_key"]
    # A product on both lists counts where it comes first.
    suggested = F.slice(F.array_except(products, "owned"), 1, SUGGESTIONS)
    return ranked.select("customer_key", F.posexplode(suggested).alias("at", "product_key")).select(
        "customer_key", (F.col("at") + 1).alias("suggestion_rank"), "product_key")


def next_product_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Five products that each customer lacks and is likeliest to buy next."""
    return next_products(read_sales(spark, folder))
