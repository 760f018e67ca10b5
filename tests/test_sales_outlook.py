"""Unusual days, repeat orders and contradictions: planted cases, held-out months and reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import sales_outlook
from ledgerlens.plans.sales_history import current_lines
from ledgerlens.plans.sales_reports import read_sales
from ledgerlens.sources.schemas import INTERNET_SALES


def _rows(spark, schema, *rows):
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def test_planted_peaks_are_found_and_few_other_days(spark, sf001):
    sales = read_sales(spark, sf001)
    lines = current_lines(sales, "product_key", "order_quantity", F.to_date("order_date").alias("day")).where(
        "product_key IS NOT NULL")
    first, last = lines.agg(F.min("day"), F.max("day")).first()
    span = (last - first).days + 1
    average = {r.product_key: r.n / span for r in lines.groupBy("product_key").agg(F.sum("order_quantity").alias("n")).collect()}
    average = {p: a for p, a in average.items() if a >= 2}
    rng = random.Random(5)
    chosen = {(p, first + dt.timedelta(d)) for p in average for d in range(span) if rng.random() < 1 / 500}
    peaks = _rows(spark, INTERNET_SALES, *[
        {"sales_order_number": f"peak{k}", "sales_order_line_number": 1, "product_key": p, "order_quantity": int(-(-10 * average[p] // 1)),
         "order_date": dt.datetime.combine(day, dt.time(12)), "loaded_at": dt.datetime.combine(day, dt.time(13))}
        for k, (p, day) in enumerate(sorted(chosen))])
    rows = sales_outlook.unusual_days(sales.unionByName(peaks)).collect()
    assert all(0 <= r.expected_units < r.units for r in rows)
    found = {(r.product_key, r.day) for r in rows if r.product_key in average}
    assert len(found & chosen) >= 0.9 * len(chosen) > 0
    assert len(found - chosen) <= 0.02 * (len(average) * span - len(chosen))


def test_customers_who_came_back_had_the_higher_chance(spark, sf001):
    sales = read_sales(spark, sf001).where("customer_key IS NOT NULL")
    month = F.trunc("order_date", "month")
    last = sales.agg(F.max(month)).first()[0]
    recent = month >= F.add_months(F.lit(last), -2)
    back = {r.customer_key for r in current_lines(sales, "customer_key", "order_date").where(recent).select("customer_key").distinct().collect()}
    chances = sales_outlook.repurchase_outlook(sales.where(~recent)).collect()
    yes = [r.repurchase_probability for r in chances if r.customer_key in back]
    no = [r.repurchase_probability for r in chances if r.customer_key not in back]
    better = sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))
    assert better >= 0.58, better
    assert abs(sum(yes) + sum(no) - len(yes)) <= len(yes) / 4 + 20


def test_suggestions_are_new_to_the_customer_and_hit_as_often_as_best_sellers(spark, sf001):
    month = F.trunc("order_date", "month")
    sales = current_lines(read_sales(spark, sf001), "customer_key", "product_key", "order_date", month.alias("month")).where(
        "customer_key IS NOT NULL AND product_key IS NOT NULL").toPandas()
    cut = sorted(sales.month.unique())[-3]
    before, after = sales[sales.month < cut], sales[sales.month >= cut]
    owned = before.groupby("customer_key").product_key.agg(set)
    later = set(zip(after.customer_key, after.product_key, strict=True))
    orders = before.groupby("product_key").sales_order_number.nunique().sort_values(ascending=False)
    best = {c: [p for p in orders.index if p not in has][:5] for c, has in owned.items()}
    rows = sales_outlook.next_products(read_sales(spark, sf001).where(month < F.lit(cut))).collect()
    got = {}
    for r in sorted(rows):
        got.setdefault(r.customer_key, []).append(r.product_key)
        assert r.suggestion_rank == len(got[r.customer_key])
    assert all(len(set(got.get(c, []))) == len(got.get(c, [])) == len(best[c]) for c in best)
    assert not any(set(got.get(c, [])) & has for c, has in owned.items())
    hits = lambda chosen: sum((c, p) in later for c, products in chosen.items() for p in products)
    assert hits(got) >= 0.9 * hits(best) - 10 and hits(best) > 50, (hits(got), hits(best))


def test_no_sales_give_empty_results(spark):
    none = spark.createDataFrame([], INTERNET_SALES)
    assert sales_outlook.unusual_days(none).count() == 0
    assert sales_outlook.repurchase_outlook(none).count() == 0
    assert sales_outlook.next_products(none).count() == 0
