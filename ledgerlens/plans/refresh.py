"""One job that loads the sign-up, sales and buyer feeds and reports on what was loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.duplicates import duplicate_extras
from ledgerlens.plans.buyer_reports import income_rank, read_buyers
from ledgerlens.plans.loading_jobs import LINE_KEY, import_buyers, import_sales, run_user_batch_load
from ledgerlens.plans.sales_reports import profit_per_sale, read_products, read_sales
from ledgerlens.plans.user_reports import KEEP_ORDER, read_users
from ledgerlens.session import work_path

SUMMARY = "table_name string, input_rows long, repeated_rows long, rejected_rows long, loaded_rows long"


def _load_users(spark: SparkSession, feed: DataFrame, root: str) -> tuple[DataFrame, tuple[int, ...]]:
    table, decisions = run_user_batch_load(spark, feed, root)
    broken = ("primary_key", "not_null", "max_length")
    reasons = F.array_compact(F.array(*[
        F.when(F.col(f"{rule}_violations") > 0, F.lit(rule)) for rule in broken]))
    rejected = decisions.where("not accepted").select("batch_id", F.concat_ws(", ", reasons).alias("reason"))
    refused = feed.join(rejected, "batch_id").dropDuplicates(["batch_id", "line_no"])
    refused.write.mode("overwrite").parquet(f"{root}/rejected")
    loaded = spark.table(table)
    return loaded, (feed.count(), feed.select("batch_id", "line_no").distinct().count(),
                    spark.read.parquet(f"{root}/rejected").count(), loaded.count())


def _load_sales(spark: SparkSession, sales: DataFrame, products: DataFrame, root: str
                ) -> tuple[DataFrame, tuple[int, ...]]:
    quarantine = import_sales(spark, sales, products, root)
    delivery = [*LINE_KEY, "loaded_at"]
    loaded = spark.read.parquet(f"{root}/fact")
    return loaded, (sales.count(), sales.select(*delivery).distinct().count(),
                    quarantine.select(*delivery).distinct().count(), loaded.count())


def _load_buyers(spark: SparkSession, buyers: DataFrame, root: str) -> tuple[DataFrame, tuple[int, ...]]:
    rejected = import_buyers(spark, buyers, root).count()
    loaded = spark.read.parquet(f"{root}/buyers")
    rows = buyers.count()
    return loaded, (rows, rows, rejected, loaded.count())


def refresh_warehouse(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Load the three feeds of ``folder`` below ``root`` and write reports to ``root/reports``.

    Rejected rows are kept with their reason beside each table. The user load
    goes on after the last batch that it decided; every other step replaces
    its own output. So the job can be stopped at any point and run again with
    the same ``root``. Returns, per table, how many rows were delivered,
    repeated, rejected and loaded.
    """
    users, user_rows = _load_users(spark, read_users(spark, folder), f"{root}/users")
    sales, sale_rows = _load_sales(spark, read_sales(spark, folder), read_products(spark, folder),
                                   f"{root}/internet_sales")
    buyers, buyer_rows = _load_buyers(spark, read_buyers(spark, folder), f"{root}/prospective_buyers")
    reports = {
        "duplicate_users": duplicate_extras(users, [F.col("user_name")], KEEP_ORDER),
        "product_profit": profit_per_sale(sales),
        "income_rank": income_rank(buyers, "occupation"),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{root}/reports/{name}")
    counts = {"users": user_rows, "internet_sales": sale_rows, "prospective_buyers": buyer_rows}
    return spark.createDataFrame(
        [(name, delivered, delivered - distinct, rejected, loaded)
         for name, (delivered, distinct, rejected, loaded) in counts.items()], SUMMARY)


def warehouse_refresh(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Load all feeds and build the reports; rows delivered, repeated, rejected and loaded per table."""
    return refresh_warehouse(spark, folder, job_folder or work_path(spark, "warehouse_refresh"))
