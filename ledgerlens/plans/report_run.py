"""Running the warehouse analysis reports and writing each to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.plans import buyer_reports, employee_reports, sales_reports, user_reports
from ledgerlens.session import work_path

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "user_duplicate_extras": user_reports.user_duplicate_extras,
    "user_duplicate_members": user_reports.user_duplicate_members,
    "department_pay_range": employee_reports.department_pay_range,
    "product_profit_per_sale": sales_reports.product_profit_per_sale,
    "buyer_income_rank": buyer_reports.buyer_income_rank,
    "customer_cumulative_sales": sales_reports.customer_cumulative_sales,
    "global_cumulative_sales": sales_reports.global_cumulative_sales,
}
SUMMARY = T.StructType([T.StructField("report", T.StringType()),
                        T.StructField("rows", T.LongType())])


def _write_report(spark: SparkSession, folder: str, out_root: str, name: str) -> int:
    target = f"{out_root}/{name}"
    REPORTS[name](spark, folder).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def run_reports(spark: SparkSession, folder: str, out_root: str,
                parallel: int = 4) -> DataFrame:
    """Write every report to ``out_root/<report>``; one summary row per report.

    Reports are submitted from ``parallel`` threads, so their Spark jobs
    share the cluster instead of queueing. Each folder is overwritten as a
    whole, so after a rerun it holds one complete copy even if an earlier
    run stopped part-way. The row counts are read back from the written files.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {name: pool.submit(_write_report, spark, folder, out_root, name)
                   for name in REPORTS}
        counts = [(name, futures[name].result()) for name in REPORTS]
    return spark.createDataFrame(counts, SUMMARY)


def analysis_report_run(spark: SparkSession, folder: str, job_folder: str | None = None) -> DataFrame:
    """Run the seven analysis reports into fresh folders; their row counts."""
    return run_reports(spark, folder, job_folder or work_path(spark, "analysis_reports"))
