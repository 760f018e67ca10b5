"""Physical plan shape of the reports: scans, shuffles and no Python."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.groups import group_min_max
from ledgerlens.plans import buyer_reports, employee_reports, sales_reports, user_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    user_reports.user_duplicate_extras, user_reports.user_duplicate_members,
    user_reports.user_constraint_violations, employee_reports.department_pay_range,
    employee_reports.employee_pay_rank, buyer_reports.buyer_income_rank,
    buyer_reports.buyer_name_function, user_reports.user_label_function,
    sales_reports.product_profit_per_sale, sales_reports.customer_cumulative_sales,
    sales_reports.global_cumulative_sales, sales_reports.order_line_stale_versions,
]


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_no_python_in_report_plans(spark, sf001, report):
    plan = plan_text(report(spark, sf001))
    assert not re.search(r"EvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)


def test_group_extremes_scan_once_and_shuffle_once(spark, sf001):
    df = employee_reports.read_employees(spark, sf001)
    plan = plan_text(group_min_max(df, ["department_name"], "base_rate"))
    assert plan.count("FileScan parquet") == 1
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "PushedFilters: [IsNotNull(department_name)]" in plan
    assert re.search(r"ReadSchema: struct<department_name:string,base_rate:decimal\(19,4\)>", plan)


def test_table_wide_running_total_keeps_detail_rows_spread(spark, sf001):
    """The rows are windowed by range; one task reads only the totals of the ranges."""
    sales = sales_reports.read_sales(spark, sf001)
    plan = plan_text(sales_reports.global_running_sales(sales)).splitlines()
    detail = [line for line in plan if "Window [" in line and "__at" in line]
    assert detail and all("__range" in line for line in detail)
    assert not any("Exchange SinglePartition" in line for line in plan)


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(sales_reports.product_price_range(spark, sf001))
    assert re.search(r"ReadSchema: struct<product_key:bigint,unit_price:decimal\(19,4\)>", plan)


def test_rank_with_mean_reads_detail_rows_once(spark, sf001):
    plan = plan_text(buyer_reports.buyer_income_rank(spark, sf001))
    wide = [s for s in re.findall(r"FileScan parquet \[([^\]]*)\]", plan) if "full_name" in s]
    assert len(wide) == 1


def test_checked_broadcast_of_small_group_table(spark, sf001):
    from ledgerlens.operators.groups import with_group_values
    assert "BroadcastHashJoin" in plan_text(sales_reports.product_profit_per_sale(spark, sf001))
    sales = sales_reports.read_sales(spark, sf001)
    over = with_group_values(sales, ["sales_order_number"], {"t": F.sum("sales_amount")},
                             broadcast_below=10)
    plan = plan_text(over)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_top_three_limits_each_group_before_the_shuffle(spark, sf001):
    plan = plan_text(buyer_reports.buyer_top_incomes(spark, sf001))
    limits = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit" in line]
    exchanges = [i for i, line in enumerate(plan.splitlines()) if "Exchange hashpartitioning" in line]
    assert len(limits) == 2 and exchanges
    assert max(limits) > min(exchanges)
