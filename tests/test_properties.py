"""Properties of the operators on generated tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.duplicates import duplicate_extras, duplicate_members
from ledgerlens.operators.groups import group_min_max, with_partition_total
from ledgerlens.operators.ordering import asc
from ledgerlens.operators.windows import number_rows, running_total

ROWS = st.lists(st.tuples(st.integers(1, 30), st.sampled_from(["a", "b", "c", "A", "b ", None]),
                          st.one_of(st.none(), st.integers(-50, 50))), min_size=1, max_size=60)
SCHEMA = "id int, name string, v int"
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(ROWS)
def test_members_equal_direct_semi_join(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    a, b = df.alias("a"), df.alias("b")
    direct = a.join(b, (F.col("a.name") == F.col("b.name")) & (F.col("a.id") != F.col("b.id")),
                    "left_semi")
    got = duplicate_members(df, [F.col("name")], "id")
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, direct.collect()))


@SETTINGS
@given(ROWS)
def test_extras_count_and_subset(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    extras = duplicate_extras(df, [F.col("name")], [asc("id"), asc("v")])
    assert extras.count() == df.count() - df.select("name").distinct().count()
    left = Counter(map(tuple, df.collect())) - Counter(map(tuple, extras.collect()))
    assert sum(left.values()) == df.select("name").distinct().count()


@SETTINGS
@given(ROWS)
def test_running_total_ends_at_group_total_and_ignores_partitioning(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "seq int, " + SCHEMA)
    order = [asc("id"), asc("seq")]
    run = running_total(df, "v", order, ["name"], name="rt", ranges=4)
    again = running_total(df.repartition(3), "v", order, ["name"],
                          name="rt", ranges=4)
    assert sorted(map(tuple, run.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    totals = {r.name: r.t for r in with_partition_total(df, ["name"], "v", "t").collect()}
    last = number_rows(run, order, ["name"], name="n").groupBy("name").agg(
        F.max_by("rt", "n").alias("last"))
    assert {r.name: r.last for r in last.collect()} == totals


@SETTINGS
@given(ROWS)
def test_group_extremes_match_python(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.name: (r.min_value, r.max_value) for r in group_min_max(df, ["name"], "v").collect()}
    expected = {}
    for _, name, v in rows:
        if name is None:
            continue
        lo, hi = expected.get(name, (None, None))
        if v is not None:
            lo = v if lo is None else min(lo, v)
            hi = v if hi is None else max(hi, v)
        expected[name] = (lo, hi)
    assert got == expected
