"""Reports over settled order lines, the column profile, and jobs that keep a folder."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import loading_jobs, profiling, refresh, sales_history, staffing
from ledgerlens.plans.sales_reports import read_products, read_sales
from tests.compare import assert_same, duck

CASES = [
    (sales_history.build_sales_mart, sales_history.MONTHLY_SUBCATEGORY_SALES_SQL),
    (sales_history.customer_cohort_retention, sales_history.COHORT_RETENTION_SQL),
    (sales_history.sales_restatements, sales_history.SALES_RESTATEMENTS_SQL),
    (sales_history.products_bought_together, sales_history.PRODUCT_PAIR_LIFT_SQL),
    (staffing.department_staffing_history, staffing.STAFFING_HISTORY_SQL),
    (loading_jobs.consolidate_prospective_buyers, loading_jobs.ONE_RECORD_PER_PERSON_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, query, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(query(spark, folder), folder, sql)


def test_a_demand_forecast_beats_repeating_the_last_month(spark, sf001):
    sales = read_sales(spark, sf001)
    cut = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    forecast = {(r.product_key, r.forecast_month): r.forecast_units
                for r in sales_history.demand_forecast(sales.where(F.col("order_date") < F.lit(cut))).collect()}
    units = {(p, m): u for p, m, u in duck(sf001).execute("""
        SELECT product_key, CAST(date_trunc('month', order_date) AS DATE), sum(order_quantity) FROM (
          SELECT * FROM internet_sales QUALIFY row_number() OVER (
            PARTITION BY sales_order_number, sales_order_line_number ORDER BY loaded_at DESC) = 1)
        GROUP BY ALL""").fetchall()}
    last = dt.date(2024, 9, 1)
    error = sum(abs(units.get(k, 0) - v) for k, v in forecast.items())
    naive = sum(abs(units.get(k, 0) - units.get((k[0], last), 0)) for k in forecast)
    assert {m for _, m in forecast} == {dt.date(2024, m, 1) for m in (10, 11, 12)}
    assert error <= 0.95 * naive


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_the_profile_counts_every_column(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    con = duck(folder)
    for r in profiling.warehouse_profile(spark, folder).collect():
        c = r.column_name
        rows, known, distinct, low = con.execute(
            f"SELECT count(*), count({c}), count(DISTINCT {c}), min({c}) FROM {r.table_name}").fetchone()
        assert (r.row_count, r.null_count) == (rows, rows - known)
        assert r.distinct_values == distinct if distinct < 100 else abs(r.distinct_values - distinct) <= 0.05 * distinct
        if isinstance(low, dt.datetime):
            low = f"{low:%Y-%m-%d %H:%M:%S.%f}"
        assert r.min_value == (None if low is None else str(low))


def test_the_profile_counts_empty_text_and_skips_trailing_spaces(spark):
    rows = spark.createDataFrame([("",), ("ab  ",), (None,)], "t string")
    r = profiling.column_profiles(rows).first()
    assert (r.null_count, r.distinct_values, r.min_value, r.max_value, r.max_length) == (1, 2, "", "ab  ", 2)


def test_copies_are_found_in_the_shuffle_that_gathers_months(spark):
    rows = [(k % 50, dt.datetime(2024, k % 5 + 1, 5) if k % 5 else None) for k in range(150)]
    out = loading_jobs.distinct_by_month(spark.createDataFrame(rows, "line int, order_date timestamp"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    # One for the rows, one for the number of rows of each month.
    assert plan.count("- Exchange ") == 2
    assert sorted(r.line for r in out.collect()) == list(range(50))


def test_a_large_month_is_written_by_several_tasks(spark, sf001, tmp_path):
    sales = read_sales(spark, sf001).withColumn("order_date", F.lit(dt.datetime(2024, 5, 5)))
    small = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        loading_jobs.import_sales(spark, sales, read_products(spark, sf001), str(tmp_path))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    fact = spark.read.parquet(f"{tmp_path}/fact")
    assert len(list((tmp_path / "fact" / "order_month=2024-05-01").glob("*.parquet"))) > 3
    assert fact.count() == fact.distinct().count() > 0


def test_a_repeated_refresh_changes_nothing(spark, odd, tmp_path):
    first = refresh.warehouse_refresh(spark, odd, str(tmp_path)).collect()
    again = refresh.warehouse_refresh(spark, odd, str(tmp_path)).collect()
    assert first == again
    assert [r.table_name for r in first] == ["users", "internet_sales", "prospective_buyers"]
    for r in first:
        assert r.input_rows == r.repeated_rows + r.rejected_rows + r.loaded_rows
        assert r.loaded_rows > 0
