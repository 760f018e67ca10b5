"""Reports over the bought-in marketing list (``prospective_buyers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import call, define_function
from ledgerlens.operators.duplicates import duplicate_extras, duplicate_members
from ledgerlens.operators.groups import group_min_max
from ledgerlens.operators.ordering import asc, desc
from ledgerlens.operators.sketches import approx_quantiles_by_group
from ledgerlens.operators.windows import rank_and_average, top_n_per_group
from ledgerlens.sources import PROSPECTIVE_BUYERS, read_table, table_path

NAME_FUNCTION = "reports.full_name"
INCOME_ORDER = (desc("yearly_income", nulls_last=True), asc("prospective_buyer_key"))
LISTED = ("prospective_buyer_key", "email_address", "first_name", "last_name")


def read_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "prospective_buyers"), schema=PROSPECTIVE_BUYERS)


def mail_key() -> F.Column:
    return F.lower(F.trim(F.col("email_address")))


def buyer_duplicate_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers after the first (by key) of each normalised email address."""
    buyers = read_buyers(spark, folder).select(*LISTED)
    return duplicate_extras(buyers, [mail_key()], [asc("prospective_buyer_key")],
                            drop_null_keys=True)


EXTRA_BUYERS_PER_EMAIL_SQL = """
SELECT prospective_buyer_key, email_address, first_name, last_name FROM (
  SELECT *, row_number() OVER (PARTITION BY lower(trim(email_address, ' '))
                               ORDER BY prospective_buyer_key) AS rn
  FROM prospective_buyers WHERE email_address IS NOT NULL) t WHERE rn > 1
"""


def buyer_duplicate_members(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers whose normalised email is shared with another buyer key."""
    buyers = read_buyers(spark, folder).select(*LISTED)
    return duplicate_members(buyers, [mail_key()], "prospective_buyer_key")


BUYERS_SHARING_EMAIL_SQL = """
SELECT prospective_buyer_key, email_address, first_name, last_name FROM prospective_buyers r
WHERE EXISTS (SELECT 1 FROM prospective_buyers s
  WHERE lower(trim(s.email_address, ' ')) = lower(trim(r.email_address, ' '))
    AND s.prospective_buyer_key <> r.prospective_buyer_key)
"""


def buyer_income_range_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest income per non-NULL education level."""
    return group_min_max(read_buyers(spark, folder), ["education"], "yearly_income",
                         "min_yearly_income", "max_yearly_income")


INCOME_RANGE_PER_EDUCATION_SQL = """
SELECT education, min(yearly_income) AS min_yearly_income, max(yearly_income) AS max_yearly_income
FROM prospective_buyers WHERE education IS NOT NULL GROUP BY education
"""


def income_rank(buyers: DataFrame, group: str) -> DataFrame:
    return rank_and_average(buyers, [group], "yearly_income", INCOME_ORDER,
                            "row_number", "avg_yearly_income")


def buyer_income_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers numbered by income within occupation, with full name and mean income."""
    buyers = read_buyers(spark, folder).select(
        "prospective_buyer_key", F.concat("first_name", "last_name").alias("full_name"),
        "occupation", "education", "yearly_income")
    return income_rank(buyers, "occupation").select(
        "prospective_buyer_key", "full_name", "occupation", "education", "yearly_income",
        "row_number", "avg_yearly_income")


INCOME_RANK_PER_OCCUPATION_SQL = """
SELECT prospective_buyer_key, first_name || last_name AS full_name, occupation, education,
  yearly_income,
  row_number() OVER (PARTITION BY occupation ORDER BY yearly_income DESC NULLS LAST,
                     prospective_buyer_key) AS row_number,
  avg(yearly_income) OVER (PARTITION BY occupation)::DOUBLE AS avg_yearly_income
FROM prospective_buyers
"""


def buyer_income_rank_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers numbered by income within education level, with its mean income."""
    buyers = read_buyers(spark, folder).select("prospective_buyer_key", "education",
                                               "yearly_income")
    return income_rank(buyers, "education").select(
        "prospective_buyer_key", "education", "yearly_income", "row_number", "avg_yearly_income")


INCOME_RANK_PER_EDUCATION_SQL = """
SELECT prospective_buyer_key, education, yearly_income,
  row_number() OVER (PARTITION BY education ORDER BY yearly_income DESC NULLS LAST,
                     prospective_buyer_key) AS row_number,
  avg(yearly_income) OVER (PARTITION BY education)::DOUBLE AS avg_yearly_income
FROM prospective_buyers
"""


def register_name_function(spark: SparkSession) -> str:
    """Two-argument function: first name directly followed by last name."""
    return define_function(spark, NAME_FUNCTION, "STRING", "concat(first, last)",
                           params=[("first", "STRING"), ("last", "STRING")])


def buyer_name_function(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's full name through the registered name function."""
    fn = register_name_function(spark)
    return read_buyers(spark, folder).select(
        "prospective_buyer_key", call(fn, "first_name", "last_name").alias("full_name"))


FULL_NAME_PER_BUYER_SQL = """
SELECT prospective_buyer_key, first_name || last_name AS full_name FROM prospective_buyers
"""


def buyer_top_incomes(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-income buyers of each occupation."""
    buyers = read_buyers(spark, folder).select("occupation", "prospective_buyer_key",
                                               "yearly_income")
    return top_n_per_group(buyers, ["occupation"], INCOME_ORDER, 3, "position")


TOP_THREE_INCOMES_SQL = """
SELECT * FROM (
  SELECT occupation, prospective_buyer_key, yearly_income,
    row_number() OVER (PARTITION BY occupation ORDER BY yearly_income DESC NULLS LAST,
                       prospective_buyer_key) AS position
  FROM prospective_buyers) t WHERE position <= 3
"""


def approx_buyer_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate income quartiles per non-NULL occupation."""
    buyers = read_buyers(spark, folder).where(F.col("occupation").isNotNull())
    return approx_quantiles_by_group(buyers, ["occupation"], "yearly_income", [0.25, 0.5, 0.75],
                                     ["q1_income", "median_income", "q3_income"])
