"""Reports over the employee dimension (``employees``, with version history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.duplicates import duplicate_members
from ledgerlens.operators.graph import ancestor_pairs, chain_tops
from ledgerlens.operators.groups import distinct_keys, group_min_max
from ledgerlens.operators.ordering import asc, desc
from ledgerlens.operators.sketches import approx_quantiles_by_group
from ledgerlens.operators.windows import rank_and_average
from ledgerlens.sources import EMPLOYEES, read_table, table_path

CURRENT = "Current"


def read_employees(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "employees"), schema=EMPLOYEES)


def current_rows(employees: DataFrame) -> DataFrame:
    return employees.where(F.col("status") == CURRENT)


def department_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each department name once, exact spelling, NULL included."""
    return distinct_keys(read_employees(spark, folder), ["department_name"])


DEPARTMENT_LIST_SQL = "SELECT DISTINCT department_name FROM employees"


def pay_range(employees: DataFrame, keep_null: bool = False) -> DataFrame:
    return group_min_max(employees, ["department_name"], "base_rate",
                         "min_base_rate", "max_base_rate", keep_null_keys=keep_null)


def department_pay_range(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest base rate per named department, all versions."""
    return pay_range(read_employees(spark, folder))


PAY_RANGE_PER_DEPARTMENT_SQL = """
SELECT department_name, min(base_rate) AS min_base_rate, max(base_rate) AS max_base_rate
FROM employees WHERE department_name IS NOT NULL GROUP BY department_name
"""


def department_pay_range_current(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest base rate per named department, current rows only."""
    return pay_range(current_rows(read_employees(spark, folder)))


CURRENT_PAY_RANGE_PER_DEPARTMENT_SQL = """
SELECT department_name, min(base_rate) AS min_base_rate, max(base_rate) AS max_base_rate
FROM employees WHERE department_name IS NOT NULL AND status = 'Current' GROUP BY department_name
"""


def department_pay_range_with_null(spark: SparkSession, folder: str) -> DataFrame:
    """Pay range per department, employees without one forming their own group."""
    return pay_range(read_employees(spark, folder), keep_null=True)


PAY_RANGE_WITH_UNASSIGNED_SQL = """
SELECT department_name, min(base_rate) AS min_base_rate, max(base_rate) AS max_base_rate
FROM employees GROUP BY department_name
"""


def employee_namesakes(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees sharing first and last name with a different person."""
    current = current_rows(read_employees(spark, folder)).select(
        "employee_key", "employee_national_id", "first_name", "last_name")
    return duplicate_members(current, [F.col("first_name"), F.col("last_name")],
                             "employee_national_id")


NAMESAKES_SQL = """
WITH c AS (SELECT employee_key, employee_national_id, first_name, last_name
           FROM employees WHERE status = 'Current')
SELECT * FROM c r WHERE EXISTS (SELECT 1 FROM c s WHERE s.first_name = r.first_name
  AND s.last_name = r.last_name AND s.employee_national_id <> r.employee_national_id)
"""


def employee_pay_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Current employees numbered by rate within department, with its mean rate."""
    current = current_rows(read_employees(spark, folder)).select(
        "employee_key", "department_name", "base_rate")
    order = (desc("base_rate", nulls_last=True), asc("employee_key"))
    return rank_and_average(current, ["department_name"], "base_rate", order,
                            "pay_rank", "department_avg_rate")


PAY_RANK_SQL = """
SELECT employee_key, department_name, base_rate,
  row_number() OVER (PARTITION BY department_name ORDER BY base_rate DESC NULLS LAST, employee_key) AS pay_rank,
  avg(base_rate) OVER (PARTITION BY department_name)::DOUBLE AS department_avg_rate
FROM employees WHERE status = 'Current'
"""


def approx_department_pay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of base rate per named department."""
    employees = read_employees(spark, folder).where(F.col("department_name").isNotNull())
    return approx_quantiles_by_group(employees, ["department_name"], "base_rate",
                                     [0.5, 0.9], ["median_base_rate", "p90_base_rate"])


def reporting_levels(employees: DataFrame) -> DataFrame:
    edges = employees.select(F.col("employee_key").alias("node"),
                             F.col("parent_employee_key").alias("parent"))
    return chain_tops(edges).select(F.col("node").alias("employee_key"), "level",
                                    F.col("top").alias("top_employee_key"))


def employee_reporting_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Depth in the reporting hierarchy and top of the chain, per employee row."""
    return reporting_levels(read_employees(spark, folder))


REPORTING_LEVELS_SQL = """
WITH RECURSIVE walk(employee_key, cur, level, seen) AS (
  SELECT employee_key, employee_key, 0, [employee_key] FROM employees
  UNION ALL
  SELECT w.employee_key, p.employee_key, w.level + 1, list_append(w.seen, p.employee_key)
  FROM walk w JOIN employees e ON e.employee_key = w.cur
  JOIN employees p ON p.employee_key = e.parent_employee_key
  WHERE NOT list_contains(w.seen, p.employee_key)),
ends AS (
  SELECT w.employee_key, w.cur, w.level, e.parent_employee_key AS next_key,
         row_number() OVER (PARTITION BY w.employee_key ORDER BY w.level DESC) AS rn
  FROM walk w JOIN employees e ON e.employee_key = w.cur)
SELECT employee_key,
  CASE WHEN next_key IS NULL OR next_key NOT IN (SELECT employee_key FROM employees)
       THEN level END::INTEGER AS level,
  CASE WHEN next_key IS NULL OR next_key NOT IN (SELECT employee_key FROM employees)
       THEN cur END AS top_employee_key
FROM ends WHERE rn = 1
"""


def manager_payroll(employees: DataFrame) -> DataFrame:
    current = current_rows(employees).select("employee_key", "parent_employee_key", "base_rate")
    managers = current.select(F.col("employee_key").alias("parent"))
    edges = (current.where(F.col("parent_employee_key").isNotNull())
             .select(F.col("employee_key").alias("node"),
                     F.col("parent_employee_key").alias("parent"))
             .join(managers, "parent", "left_semi"))
    pairs = ancestor_pairs(edges).where(F.col("node") != F.col("anc"))
    rates = current.select(F.col("employee_key").alias("node"), "base_rate")
    return (pairs.join(rates, "node")
            .groupBy(F.col("anc").alias("employee_key"))
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.sum("base_rate").cast("decimal(29,4)").alias("reports_base_rate")))


def manager_total_payroll(spark: SparkSession, folder: str) -> DataFrame:
    """Per current manager: current direct and indirect reports and their rate sum."""
    return manager_payroll(read_employees(spark, folder))


MANAGER_PAYROLL_SQL = """
WITH RECURSIVE c AS (SELECT employee_key, parent_employee_key, base_rate FROM employees
                     WHERE status = 'Current'),
up(node, anc) AS (
  SELECT r.employee_key, m.employee_key FROM c r JOIN c m ON m.employee_key = r.parent_employee_key
  UNION
  SELECT u.node, m.employee_key FROM up u JOIN c a ON a.employee_key = u.anc
  JOIN c m ON m.employee_key = a.parent_employee_key)
SELECT u.anc AS employee_key, CAST(count(*) AS BIGINT) AS reports,
       CAST(sum(c.base_rate) AS DECIMAL(29,4)) AS reports_base_rate
FROM up u JOIN c ON c.employee_key = u.node WHERE u.node <> u.anc GROUP BY u.anc
"""


def employee_pay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each employee version with the rate change against the person's previous version.

    Versions of one person (employee_national_id) are ordered by start_date,
    then employee_key. previous_base_rate is the previous version's rate
    (NULL for the first), rate_change the exact difference (NULL if either
    is NULL) and days_in_version the days from start_date to end_date (NULL
    while the version is open). A person has few versions, so the window
    partitions stay small.
    """
    employees = read_employees(spark, folder)
    w = Window.partitionBy("employee_national_id").orderBy("start_date", "employee_key")
    previous = F.lag("base_rate").over(w)
    return employees.select(
        "employee_key", "employee_national_id", "start_date", "base_rate",
        previous.alias("previous_base_rate"),
        (F.col("base_rate") - previous).alias("rate_change"),
        F.datediff("end_date", "start_date").alias("days_in_version"))


PAY_HISTORY_SQL = """
SELECT employee_key, employee_national_id, start_date, base_rate,
  lag(base_rate) OVER w AS previous_base_rate,
  base_rate - lag(base_rate) OVER w AS rate_change,
  CAST(datediff('day', start_date, end_date) AS INTEGER) AS days_in_version
FROM employees
WINDOW w AS (PARTITION BY employee_national_id ORDER BY start_date, employee_key)
"""
