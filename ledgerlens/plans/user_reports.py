"""Reports over the sign-up feed (``users``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import call, define_function
from ledgerlens.operators.constraints import constraint_violations, over_length
from ledgerlens.operators.duplicates import duplicate_extras, duplicate_members
from ledgerlens.operators.ordering import asc
from ledgerlens.operators.sketches import approx_distinct_by_group
from ledgerlens.operators.timeparts import utc_month
from ledgerlens.sources import USERS, read_table, table_path

# Declared limits of the users table: user_name VARCHAR(30) NOT NULL, email VARCHAR(50).
NAME_LIMIT = 30
EMAIL_LIMIT = 50
# Order in which the first of several rows of one name is the one kept.
KEEP_ORDER = (asc("user_id", nulls_first=True), asc("batch_id"), asc("line_no"))
LABEL_FUNCTION = "reports.report_label"
LABEL = "analyst"


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "users"), schema=USERS)


def folded(c: str) -> F.Column:
    """Name comparison ignoring case and trailing spaces (not accents)."""
    return F.lower(F.rtrim(F.col(c)))


def users_constraint_report(users: DataFrame) -> DataFrame:
    return constraint_violations(users, ["user_id"], {
        "not_null": F.col("user_name").isNull(),
        "max_length": over_length("user_name", NAME_LIMIT) | over_length("email", EMAIL_LIMIT),
    })


def user_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of the users table's declared constraints over the whole feed."""
    return users_constraint_report(read_users(spark, folder))


USER_CONSTRAINT_BREACHES_SQL = """
WITH per_id AS (SELECT user_id, count(*) AS n FROM users GROUP BY user_id)
SELECT 'primary_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM per_id
  WHERE user_id IS NULL OR n > 1
UNION ALL
SELECT 'not_null', CAST(count(*) AS BIGINT) FROM users WHERE user_name IS NULL
UNION ALL
SELECT 'max_length', CAST(count(*) AS BIGINT) FROM users
  WHERE length(rtrim(user_name, ' ')) > 30 OR length(rtrim(email, ' ')) > 50
"""


def user_duplicate_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after the first of each exact user name (NULL names one group)."""
    return duplicate_extras(read_users(spark, folder), [F.col("user_name")], KEEP_ORDER)


EXTRA_ROWS_PER_NAME_SQL = """
SELECT user_id, user_name, email, batch_id, line_no, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_name
      ORDER BY user_id ASC NULLS FIRST, batch_id, line_no) AS rn FROM users) t
WHERE rn > 1
"""


def user_duplicate_extras_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after the first of each name compared without case and trailing spaces."""
    return duplicate_extras(read_users(spark, folder), [folded("user_name")], KEEP_ORDER)


EXTRA_ROWS_PER_FOLDED_NAME_SQL = """
SELECT user_id, user_name, email, batch_id, line_no, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(rtrim(user_name, ' '))
      ORDER BY user_id ASC NULLS FIRST, batch_id, line_no) AS rn FROM users) t
WHERE rn > 1
"""


def user_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose exact name is shared with a row of another user id."""
    return duplicate_members(read_users(spark, folder), [F.col("user_name")], "user_id")


ROWS_SHARING_NAME_SQL = """
SELECT * FROM users r WHERE EXISTS (
  SELECT 1 FROM users s WHERE s.user_name = r.user_name AND s.user_id <> r.user_id)
"""


def user_duplicate_members_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose folded name is shared with a row of another user id."""
    return duplicate_members(read_users(spark, folder), [folded("user_name")], "user_id")


ROWS_SHARING_FOLDED_NAME_SQL = """
SELECT * FROM users r WHERE EXISTS (
  SELECT 1 FROM users s WHERE lower(rtrim(s.user_name, ' ')) = lower(rtrim(r.user_name, ' '))
    AND s.user_id <> r.user_id)
"""


def user_email_duplicate_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Rows after the first of each email, ignoring case and surrounding spaces."""
    key = F.lower(F.trim(F.col("email")))
    return duplicate_extras(read_users(spark, folder), [key], KEEP_ORDER, drop_null_keys=True)


EXTRA_ROWS_PER_EMAIL_SQL = """
SELECT user_id, user_name, email, batch_id, line_no, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(email, ' '))
      ORDER BY user_id ASC NULLS FIRST, batch_id, line_no) AS rn
  FROM users WHERE email IS NOT NULL) t
WHERE rn > 1
"""


def register_label_function(spark: SparkSession) -> str:
    """The zero-argument function returning the fixed report label."""
    return define_function(spark, LABEL_FUNCTION, "STRING", f"'{LABEL}'")


def user_label_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every users row with the registered label function's value as ``name``."""
    fn = register_label_function(spark)
    return read_users(spark, folder).select(
        "user_id", "batch_id", "line_no", call(fn).alias("name"))


LABEL_PER_USER_ROW_SQL = """
SELECT user_id, batch_id, line_no, 'analyst' AS name FROM users
"""


def approx_user_name_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct user names per UTC month of arrival."""
    users = read_users(spark, folder).select(
        utc_month("received_at").alias("received_month"), "user_name")
    return approx_distinct_by_group(users, ["received_month"], "user_name", "names")
