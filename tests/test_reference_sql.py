"""Each report against plain SQL stating the same result, run by DuckDB."""

from __future__ import annotations

from functools import partial

import pytest

from ledgerlens.operators import windows
from ledgerlens.plans import buyer_reports as b
from ledgerlens.plans import employee_reports as e
from ledgerlens.plans import sales_reports as s
from ledgerlens.plans import user_reports as u
from tests.compare import assert_same

CASES = [
    (u.user_constraint_violations, u.USER_CONSTRAINT_BREACHES_SQL),
    (u.user_duplicate_extras, u.EXTRA_ROWS_PER_NAME_SQL),
    (u.user_duplicate_extras_ignore_case, u.EXTRA_ROWS_PER_FOLDED_NAME_SQL),
    (u.user_duplicate_members, u.ROWS_SHARING_NAME_SQL),
    (u.user_duplicate_members_ignore_case, u.ROWS_SHARING_FOLDED_NAME_SQL),
    (u.user_email_duplicate_extras, u.EXTRA_ROWS_PER_EMAIL_SQL),
    (u.user_label_function, u.LABEL_PER_USER_ROW_SQL),
    (e.department_names, e.DEPARTMENT_LIST_SQL),
    (e.department_pay_range, e.PAY_RANGE_PER_DEPARTMENT_SQL),
    (e.department_pay_range_current, e.CURRENT_PAY_RANGE_PER_DEPARTMENT_SQL),
    (e.department_pay_range_with_null, e.PAY_RANGE_WITH_UNASSIGNED_SQL),
    (e.employee_namesakes, e.NAMESAKES_SQL),
    (e.employee_pay_rank, e.PAY_RANK_SQL),
    (e.employee_reporting_levels, e.REPORTING_LEVELS_SQL),
    (e.manager_total_payroll, e.MANAGER_PAYROLL_SQL),
    (b.buyer_duplicate_extras, b.EXTRA_BUYERS_PER_EMAIL_SQL),
    (b.buyer_duplicate_members, b.BUYERS_SHARING_EMAIL_SQL),
    (b.buyer_income_range_by_education, b.INCOME_RANGE_PER_EDUCATION_SQL),
    (b.buyer_income_rank, b.INCOME_RANK_PER_OCCUPATION_SQL),
    (b.buyer_income_rank_by_education, b.INCOME_RANK_PER_EDUCATION_SQL),
    (b.buyer_name_function, b.FULL_NAME_PER_BUYER_SQL),
    (b.buyer_top_incomes, b.TOP_THREE_INCOMES_SQL),
    (s.product_profit_per_sale, s.PROFIT_PER_SALE_SQL),
    (s.product_profit_totals, s.PROFIT_PER_PRODUCT_SQL),
    (s.product_profit_named, s.NAMED_PROFIT_PER_PRODUCT_SQL),
    (s.subcategory_profit_rank, s.SUBCATEGORY_PROFIT_RANK_SQL),
    (s.sale_profit_share, s.PROFIT_SHARE_SQL),
    (s.order_total_per_line, s.ORDER_TOTAL_PER_LINE_SQL),
    (s.customer_cumulative_sales, s.CUSTOMER_RUNNING_SALES_SQL),
    (s.global_cumulative_sales, s.GLOBAL_RUNNING_SALES_SQL),
    (s.customer_first_order, s.FIRST_ORDER_PER_CUSTOMER_SQL),
    (s.customer_order_date_range, s.ORDER_DATE_RANGE_PER_CUSTOMER_SQL),
    (s.customer_profit_rank, s.PROFIT_RANK_PER_CUSTOMER_SQL),
    (s.monthly_sales_running_total, s.MONTHLY_RUNNING_SALES_SQL),
    (s.product_monthly_cumulative_profit, s.PRODUCT_MONTHLY_PROFIT_SQL),
    (s.order_line_stale_versions, s.STALE_LINE_VERSIONS_SQL),
    (s.sales_resent_rows, s.RESENT_ROWS_SQL),
    (s.sales_constraint_violations, s.SALES_CONSTRAINT_BREACHES_SQL),
    (s.product_price_range, s.PRICE_RANGE_PER_PRODUCT_SQL),
    (s.late_sales_by_product, s.LATE_SHARE_PER_PRODUCT_MONTH_SQL),
    (e.employee_pay_history, e.PAY_HISTORY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(query(spark, folder), folder, sql)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_running_sales_and_rankings_over_many_ranges(spark, data_root, folder_name, monkeypatch):
    folder = f"{data_root}/{folder_name}"
    monkeypatch.setattr(windows, "_placed", partial(_in_ranges, windows._placed))
    for query, sql in ((s.customer_cumulative_sales, s.CUSTOMER_RUNNING_SALES_SQL),
                       (s.global_cumulative_sales, s.GLOBAL_RUNNING_SALES_SQL),
                       (s.customer_profit_rank, s.PROFIT_RANK_PER_CUSTOMER_SQL),
                       (b.buyer_income_rank, b.INCOME_RANK_PER_OCCUPATION_SQL),
                       (e.employee_pay_rank, e.PAY_RANK_SQL)):
        assert_same(query(spark, folder), folder, sql)


def _in_ranges(placed, df, keys, order, ranges):
    return placed(df, keys, order, 7)
