"""Typed table creation and whole-batch validated appends."""

from __future__ import annotations

import uuid

import pytest

from ledgerlens.sources.typed_tables import Column, RejectedBatch, TableSpec, append_rows, create_table
from tests.sign_ups import SIGN_UPS

USERS = TableSpec((Column("user_id", "INT", False), Column("user_name", "VARCHAR(30)", False),
                   Column("email", "VARCHAR(50)")), primary_key=("user_id",))
SCHEMA = "user_id int, user_name string, email string"


def _fresh(spark, tmp_path):
    name = f"typed_users_{uuid.uuid4().hex[:8]}"
    create_table(spark, name, USERS, str(tmp_path / name))
    append_rows(spark, spark.createDataFrame(SIGN_UPS, SCHEMA), name, USERS)
    return name


@pytest.mark.parametrize("batch, rule", [
    ([(8, "Gus", None)], None),
    ([(8, "g" * 30, "e" * 50)], None),
    ([(34, "Gus", None)], "primary_key"),
    ([(8, "Gus", None), (8, "Hal", None)], "primary_key"),
    ([(None, "Gus", None)], "primary_key"),
    ([(8, "Gus", None), (9, None, None)], "not_null"),
    ([(8, "g" * 31, None)], "max_length"),
    ([(8, "Gus", "e" * 51)], "max_length"),
])
def test_append_whole_or_nothing(spark, tmp_path, batch, rule):
    name = _fresh(spark, tmp_path)
    df = spark.createDataFrame(batch, SCHEMA)
    if rule is None:
        assert append_rows(spark, df, name, USERS) == len(batch)
        assert spark.table(name).count() == len(SIGN_UPS) + len(batch)
    else:
        with pytest.raises(RejectedBatch) as err:
            append_rows(spark, df, name, USERS)
        assert err.value.violations[rule] > 0
        assert spark.table(name).count() == len(SIGN_UPS)


def test_rules_without_a_key(spark):
    from ledgerlens.sources.typed_tables import declared_violations
    spec = TableSpec((Column("a", "VARCHAR(2)", False),))
    df = spark.createDataFrame([("abc",), (None,), ("ab  ",)], "a string")
    got = {r.rule: r.violations for r in declared_violations(df, spec).collect()}
    assert got == {"primary_key": 0, "not_null": 1, "max_length": 1}


@pytest.mark.parametrize("schema", ["user_id int, user_name string", SCHEMA + ", note string"])
def test_a_batch_of_another_width_is_refused(spark, tmp_path, schema):
    name = _fresh(spark, tmp_path)
    row = (8, "Gus", None, "a note")[: schema.count(",") + 1]
    with pytest.raises(ValueError, match="columns"):
        append_rows(spark, spark.createDataFrame([row], schema), name, USERS)
    assert spark.table(name).count() == len(SIGN_UPS)


def test_columns_of_one_name_are_matched_by_position(spark, tmp_path):
    name = _fresh(spark, tmp_path)
    batch = spark.createDataFrame([(8, "Gus", "gus@example.com")], SCHEMA).toDF("a", "b", "b")
    assert append_rows(spark, batch, name, USERS) == 1
    assert spark.table(name).where("user_id = 8").first().email == "gus@example.com"
