"""Customer table, backlog, profit drivers, retention and bundles against plain statements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from ledgerlens.plans import customers, product_history, staffing
from ledgerlens.sources.schemas import INTERNET_SALES
from tests.compare import assert_same

CASES = [
    (customers.build_customer_table, customers.CUSTOMER_TABLE_SQL),
    (product_history.product_shipping_backlog, product_history.SHIPPING_BACKLOG_SQL),
    (product_history.profit_change_drivers, product_history.PROFIT_DRIVERS_SQL),
    (staffing.employee_retention_curve, staffing.RETENTION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(query(spark, folder), folder, sql)


def test_a_second_run_replaces_the_customer_table(spark, odd, tmp_path):
    for _ in range(2):
        table = customers.build_customer_table(spark, odd, str(tmp_path))
    assert_same(table, odd, customers.CUSTOMER_TABLE_SQL)


def test_no_sales_give_empty_reports(spark):
    none = spark.createDataFrame([], INTERNET_SALES)
    for report in (product_history.shipping_backlog, product_history.profit_drivers, product_history.bundle_rules):
        assert report(none).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_bundles_match_a_count_of_all_sets(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    baskets = defaultdict(set)
    for order, product in duckdb.sql(f"SELECT sales_order_number, product_key FROM '{folder}/internet_sales.parquet' "
                                     "WHERE product_key IS NOT NULL").fetchall():
        baskets[order].add(product)
    held = Counter(c for b in baskets.values() for k in range(1, len(b) + 1) for c in combinations(sorted(b), k))
    least = max(2, len(baskets) / 10_000)
    expected = {}
    for items, n in held.items():
        if len(items) > 2 and n >= least:
            for then in items:
                others = tuple(i for i in items if i != then)
                confidence = n / held[others]
                expected[",".join(map(str, others)), then] = (n, confidence, confidence * len(baskets) / held[then,])
    got = {(r.if_bought, r.then_product): r for r in product_history.product_bundle_rules(spark, folder).collect()}
    assert got.keys() == expected.keys() and got
    for key, (n, confidence, lift) in expected.items():
        assert got[key].orders_together == n
        assert (got[key].confidence, got[key].lift) == pytest.approx((confidence, lift))
