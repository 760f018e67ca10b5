"""Operators on small hand-made tables, including NULLs, ties and repeated rows."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions import call, define_function
from ledgerlens.operators.constraints import constraint_violations, first_failing, over_length
from ledgerlens.operators.duplicates import duplicate_extras, duplicate_members, exact_copies
from ledgerlens.operators.groups import distinct_keys, group_min_max, with_group_values
from ledgerlens.operators.ordering import asc, desc
from ledgerlens.operators.windows import (number_rows, rank_and_average, running_total,
                                          top_n_per_group)
from tests.sign_ups import SIGN_UPS

def ids(df, col="user_id"):
    return sorted((r[0] for r in df.select(col).collect()), key=lambda v: (v is not None, v))


def test_planted_duplicate_two_readings(spark):
    users = spark.createDataFrame(SIGN_UPS, "user_id int, user_name string, email string")
    extras = duplicate_extras(users, [F.col("user_name")], [asc("user_id")])
    members = duplicate_members(users, [F.col("user_name")], "user_id")
    assert ids(extras) == [55, 70]
    assert ids(members) == [13, 55, 70]
    assert extras.columns == members.columns == ["user_id", "user_name", "email"]


NAMES = ["Ada", "Ada", "Ada", "ADA", "Ada ", "Bo", None, None]


@pytest.mark.parametrize("folded, extras, members", [
    (False, [2, 3, 8], [1, 2, 3]),
    (True, [2, 3, 4, 5, 8], [1, 2, 3, 4, 5]),
])
def test_duplicate_edge_cases(spark, folded, extras, members):
    users = spark.createDataFrame(list(zip(range(1, 9), NAMES)), "user_id int, user_name string")
    key = F.lower(F.rtrim("user_name")) if folded else F.col("user_name")
    assert ids(duplicate_extras(users, [key], [asc("user_id")])) == extras
    assert ids(duplicate_members(users, [key], "user_id")) == members


def test_extras_keep_one_copy_of_a_repeated_first_row(spark):
    # Row (1, 'x') is delivered three times; two copies are extras.
    rows = [(1, "x"), (1, "x"), (1, "x"), (2, "x"), (3, "y")]
    df = spark.createDataFrame(rows, "user_id int, user_name string")
    out = duplicate_extras(df, [F.col("user_name")], [asc("user_id")])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x"), (1, "x"), (2, "x")]
    assert out.count() == df.count() - df.select("user_name").distinct().count()


def test_extras_with_null_ids_first_and_descending_order(spark):
    rows = [(None, "a", 5), (1, "a", 7), (2, "a", 7), (3, "b", None)]
    df = spark.createDataFrame(rows, "user_id int, user_name string, t int")
    first_null = duplicate_extras(df, [F.col("user_name")], [asc("user_id", nulls_first=True)])
    assert ids(first_null) == [1, 2]
    newest = duplicate_extras(df, [F.col("user_name")], [desc("t"), asc("user_id")])
    assert ids(newest) == [None, 2]


def test_exact_copies(spark):
    rows = [(1, None), (1, None), (2, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "k int, v string")
    assert [tuple(r) for r in exact_copies(df, ["k"]).collect()] == [(1, 2)]


def test_department_extremes(spark):
    rows = [("Ops", D("10")), ("Ops", D("25.5")), ("Ops", None), ("Legal", D("40")),
            ("Lab", None), (None, D("99"))]
    df = spark.createDataFrame(rows, "dept string, rate decimal(19,4)")
    got = {r[0]: (r[1], r[2]) for r in group_min_max(df, ["dept"], "rate").collect()}
    assert got == {"Ops": (D("10"), D("25.5")), "Legal": (D("40"), D("40")), "Lab": (None, None)}
    with_null = group_min_max(df, ["dept"], "rate", keep_null_keys=True)
    assert with_null.count() == 4
    assert distinct_keys(df, ["dept"]).count() == 4


def test_group_total_sums_row_differences(spark):
    rows = [(1, D(10), D(6)), (1, D(10), D(6)), (1, D(12), None), (2, D(5), D("7.5")),
            (3, None, D(1)), (None, D(4), D(1)), (None, D(4), D(2))]
    df = spark.createDataFrame(rows, "p int, sales decimal(19,4), cost decimal(19,4)")
    out = with_group_values(df.withColumn("profit", F.col("sales") - F.col("cost")), ["p"],
                            {"total": F.sum("profit")})
    got = sorted(((r.p, r.total) for r in out.collect()), key=lambda x: (x[0] is None, x[0] or 0))
    assert got == [(1, D(8)), (1, D(8)), (1, D(8)), (2, D("-2.5")), (3, None), (None, D(5)),
                   (None, D(5))]


BUYERS = [(1, "Ada", "Ng", "Clerk", D(50000)), (2, "Bo", "Li", "Clerk", D(50000)),
          (3, "Cy", None, "Clerk", D(10000)), (4, "Di", "Oz", "Clerk", None),
          (5, "Ed", "Wu", "Pilot", None), (6, "Flo", "Yu", None, D(70000))]


@pytest.mark.parametrize("ranges", [None, 1, 4])
def test_rank_and_average(spark, ranges):
    df = spark.createDataFrame(BUYERS, "id int, first string, last string, occ string, "
                                       "income decimal(19,4)")
    df = df.withColumn("full", F.concat("first", "last"))
    out = rank_and_average(df, ["occ"], "income", [desc("income"), asc("id")], "rn", "avg",
                           ranges=ranges)
    got = {r.id: (r.full, r.rn, r.avg) for r in out.collect()}
    clerk = 110000 / 3
    assert got[1] == ("AdaNg", 1, pytest.approx(clerk))
    assert got[2] == ("BoLi", 2, pytest.approx(clerk))
    assert got[3] == (None, 3, pytest.approx(clerk))
    assert got[4] == ("DiOz", 4, pytest.approx(clerk))
    assert got[5] == ("EdWu", 1, None)
    assert got[6] == ("FloYu", 1, pytest.approx(70000.0))


def test_top_n_per_group(spark):
    df = spark.createDataFrame(BUYERS, "id int, first string, last string, occ string, "
                                       "income decimal(19,4)")
    out = top_n_per_group(df, ["occ"], [desc("income"), asc("id")], 3)
    assert sorted((r.occ or "", r.id, r.position) for r in out.collect()) == [
        ("", 6, 1), ("Clerk", 1, 1), ("Clerk", 2, 2), ("Clerk", 3, 3), ("Pilot", 5, 1)]


LEDGER = [(1, "A", 1, D(10)), (2, "A", 2, D(20)), (3, "A", 2, D(30)), (4, "A", 3, None),
          (5, "A", 4, D(-5)), (6, "B", 1, None), (7, "B", 2, D(7))]


def test_running_totals_per_account_and_table_wide(spark):
    df = spark.createDataFrame(LEDGER, "id int, account string, day int, amount decimal(19,4)")
    order = [asc("day"), asc("id")]
    per_account = running_total(df, "amount", order, ["account"], name="rt")
    assert {r.id: r.rt for r in per_account.collect()} == {
        1: D(10), 2: D(30), 3: D(60), 4: D(60), 5: D(55), 6: None, 7: D(7)}
    table_wide = running_total(df, "amount", order, name="rt", ranges=3)
    assert {r.id: r.rt for r in table_wide.collect()} == {
        1: D(10), 6: D(10), 2: D(30), 3: D(60), 7: D(67), 4: D(67), 5: D(62)}


@pytest.mark.parametrize("shared", [0.0, 0.9])
def test_running_totals_over_many_ranges_equal_one_window(spark, shared):
    """Also where most rows share one group and one time, and some are identical copies."""
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        amount = None if rng.random() < 0.1 else D(rng.randint(-500, 5000)) / 100
        key = None if rng.random() < 0.05 else rng.randint(1, 40)
        rows.append((i, 7, 200, amount) if rng.random() < shared else (i, key, rng.randint(0, 400), amount))
    df = spark.createDataFrame([*rows, *[(9000, 7, 200, D(1))] * 300], "id int, k int, t int, amount decimal(19,4)")
    order = [asc("t"), asc("id")]
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    plain = df.withColumns({"rt": F.sum("amount").over(w), "n": F.row_number().over(w).cast("long")})
    totals = running_total(df, "amount", order, ["k"], name="rt", ranges=11)
    assert totals.schema["rt"].dataType == plain.schema["rt"].dataType
    assert Counter(map(tuple, totals.collect())) == Counter(map(tuple, plain.drop("n").collect()))
    numbered = number_rows(df, order, ["k"], name="n", ranges=11)
    assert Counter(map(tuple, numbered.collect())) == Counter(map(tuple, plain.drop("rt").collect()))


def test_one_repeated_value_is_spread_over_ranges(spark):
    from ledgerlens.operators.windows import _placed
    df = spark.range(20_000).select((F.col("id") % 10 > 0).cast("int").alias("rate"), F.lit("x").alias("name"))
    sizes = [r["count"] for r in _placed(df, ["name"], [desc("rate")], 10).groupBy("__range").count().collect()]
    assert len(sizes) == 10 and max(sizes) < 4000


def test_constraint_counts(spark):
    rows = [(1, "ok", None), (1, "x" * 31, None), (None, None, "e" * 51),
            (2, "y" * 30 + "   ", "f" * 50)]
    df = spark.createDataFrame(rows, "user_id int, user_name string, email string")
    out = constraint_violations(df, ["user_id"], {
        "not_null": F.col("user_name").isNull(),
        "max_length": over_length("user_name", 30) | over_length("email", 50)})
    assert {r.rule: r.violations for r in out.collect()} == {
        "primary_key": 2, "not_null": 1, "max_length": 2}


def test_first_failing_reason(spark):
    df = spark.createDataFrame([(None, 1), (1, None), (1, 1)], "a int, b int")
    reason = first_failing([("no_a", F.col("a").isNull()), ("no_b", F.col("b").isNull())])
    assert [r.r for r in df.select(reason.alias("r")).collect()] == ["no_a", "no_b", None]


def test_function_registered_twice_in_namespace(spark):
    for _ in range(2):
        name = define_function(spark, "checks_ns.label", "STRING", "'analyst'")
    one = spark.range(1).select(call(name).alias("Name"))
    assert one.schema.simpleString() == "struct<Name:string>"
    assert one.collect()[0].Name == "analyst"
    users = spark.createDataFrame(SIGN_UPS, "user_id int, user_name string, email string")
    assert {r.n for r in users.select(call(name).alias("n")).collect()} == {"analyst"}
    joined = define_function(spark, "checks_ns.joined", "STRING", "concat(a, b)",
                             [("a", "STRING"), ("b", "STRING")])
    vals = spark.createDataFrame([("a ", "B"), ("x", None)], "f string, l string")
    assert [r.j for r in vals.select(call(joined, "f", "l").alias("j")).collect()] == ["a B", None]


def test_collation_variant_of_duplicate_operators(spark):
    users = spark.createDataFrame(list(zip(range(1, 9), NAMES)), "user_id int, user_name string")
    coll = "UTF8_LCASE_RTRIM"
    out = duplicate_extras(users, ["user_name"], [asc("user_id")], collation=coll)
    assert ids(out) == [2, 3, 4, 5, 8]
    assert out.schema == users.schema
    assert ids(duplicate_members(users, ["user_name"], "user_id", collation=coll)) == [1, 2, 3, 4, 5]


def test_partition_total_and_function_column(spark):
    from ledgerlens.functions import with_function_column
    from ledgerlens.operators.groups import with_partition_total
    df = spark.createDataFrame([(1, 2), (1, 3), (None, 4)], "k int, v int")
    got = sorted((r.k or 0, r.t) for r in with_partition_total(df, ["k"], "v", "t").collect())
    assert got == [(0, 4), (1, 5), (1, 5)]
    name = define_function(spark, "checks_ns.twice", "INT", "x * 2", [("x", "INT")])
    assert [r.d for r in with_function_column(df, name, "d", "v").orderBy("v").collect()] == [4, 6, 8]


def test_group_values_keep_null_group_under_sort_merge_join(spark):
    rows = [(None, 1), (None, 2), (1, 5), (2, None), (2, 4)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = with_group_values(df, ["k"], {"t": F.sum("v")}, broadcast_below=0)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    got = sorted(((r.k is None, r.k or 0, r.v or 0, r.t) for r in out.collect()))
    assert got == [(False, 1, 5, 5), (False, 2, 0, 4), (False, 2, 4, 4), (True, 0, 1, 3),
                   (True, 0, 2, 3)]
