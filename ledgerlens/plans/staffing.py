"""Department headcount by month and how long people stay, from the versions of the employee dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources import EMPLOYEES, read_table, table_path


def staffing_history(employees: DataFrame) -> DataFrame:
    """Headcount, joiners, leavers and total base rate per month and department.

    A person counts at a month's end through the version in force on its last
    day (the latest started, if several). Each version yields a row per month
    that it covers; further work is per person, over months only.
    """
    first, last = (F.lit(day).cast("date") for day in employees.agg(
        F.trunc(F.min("start_date"), "month"),
        F.trunc(F.greatest(F.max("start_date"), F.max("end_date")), "month")).first())
    start = F.trunc("start_date", "month")
    # A version that ends within a month isn't in force on the month's last day.
    stop = F.coalesce(F.add_months(F.trunc("end_date", "month"), -1), last)
    covered = F.when(start <= stop, F.sequence(start, stop, F.expr("interval 1 month")))
    counted = (employees.select(
        "employee_national_id", F.explode(covered).alias("month"), "start_date", "employee_key",
        F.lower(F.rtrim("department_name")).alias("department_name"), "base_rate")
        .groupBy("employee_national_id", "month")
        .agg(F.max(F.struct("start_date", "employee_key", "department_name", "base_rate")).alias("v"))
        .select("employee_national_id", "month", "v.department_name", "v.base_rate"))

    person = Window.partitionBy("employee_national_id").orderBy("month")
    here = F.struct("month", "department_name")
    came_from = F.struct(F.add_months("month", -1).alias("month"), F.col("department_name"))
    goes_on = F.struct(F.add_months("month", 1).alias("month"), F.col("department_name"))
    moves = counted.select(
        "month", "department_name", "base_rate",
        (~F.lag(here).over(person).eqNullSafe(came_from)).alias("joined"),
        (~F.lead(here).over(person).eqNullSafe(goes_on)).alias("left"))
    present = F.struct("month", "department_name", F.lit(1).alias("head"), F.col("joined").cast("int").alias("joined"),
                       F.lit(0).alias("left"), "base_rate")
    gone = F.struct(F.add_months("month", 1).alias("month"), F.col("department_name"), F.lit(0).alias("head"),
                    F.lit(0).alias("joined"), F.lit(1).alias("left"), F.lit(None).cast("decimal(19,4)").alias("base_rate"))
    leaves = F.col("left") & (F.col("month") < last)
    return (moves.select(F.explode(F.when(leaves, F.array(present, gone)).otherwise(F.array(present))).alias("e"))
            .select("e.*").groupBy("month", "department_name").agg(
                F.sum("head").alias("headcount"), F.sum("joined").alias("joiners"), F.sum("left").alias("leavers"),
                F.sum("base_rate").alias("total_base_rate")))


def department_staffing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's headcount, joiners, leavers and total base rate, month by month."""
    return staffing_history(read_table(spark, table_path(folder, "employees"), schema=EMPLOYEES))


STAFFING_HISTORY_SQL = """
WITH ends AS (
  SELECT CAST(m AS DATE) AS month, last_day(m) AS d FROM (
    SELECT unnest(generate_series(date_trunc('month', min(start_date)),
                                  date_trunc('month', greatest(max(start_date), max(end_date))),
                                  INTERVAL 1 MONTH)) AS m FROM employees)),
counted AS (
  SELECT month, employee_national_id AS p, lower(rtrim(department_name, ' ')) AS dept, base_rate
  FROM ends JOIN employees ON start_date <= d AND (end_date IS NULL OR end_date > d)
  QUALIFY row_number() OVER (PARTITION BY month, p ORDER BY start_date DESC, employee_key DESC) = 1),
moves AS (
  SELECT c.month, c.dept, 1 AS head, CAST(b.p IS NULL AS INT) AS joined, 0 AS gone, c.base_rate
  FROM counted c LEFT JOIN counted b
    ON b.p = c.p AND b.dept IS NOT DISTINCT FROM c.dept AND b.month = c.month - INTERVAL 1 MONTH
  UNION ALL
  SELECT CAST(c.month + INTERVAL 1 MONTH AS DATE), c.dept, 0, 0, 1, NULL
  FROM counted c LEFT JOIN counted n
    ON n.p = c.p AND n.dept IS NOT DISTINCT FROM c.dept AND n.month = c.month + INTERVAL 1 MONTH
  WHERE n.p IS NULL AND c.month < (SELECT max(month) FROM ends))
SELECT month, dept AS department_name, sum(head) AS headcount, sum(joined) AS joiners, sum(gone) AS leavers,
       sum(base_rate) AS total_base_rate
FROM moves GROUP BY ALL
"""


def retention_curve(employees: DataFrame) -> DataFrame:
    """The share of each department's people who stay longer than each tenure (Kaplan-Meier).

    People still employed count among those at risk up to their present tenure.
    """
    last = F.lit(employees.agg(F.greatest(F.max("start_date"), F.max("end_date"))).first()[0]).cast("date")
    latest = F.max(F.struct("start_date", "employee_key", F.lower(F.rtrim("department_name")).alias("department_name")))
    people = employees.groupBy("employee_national_id").agg(
        latest["department_name"].alias("department_name"), F.min("hire_date").alias("hired"),
        F.max("end_date").alias("ended"), F.bool_and(F.col("end_date").isNotNull()).alias("left"))
    until = F.when(F.col("left"), F.col("ended")).otherwise(last)
    # At most one row for each department and day of tenure.
    tenures = people.groupBy("department_name", F.greatest(F.date_diff(until, "hired"), F.lit(0)).alias("tenure_days")).agg(
        F.count("*").alias("people"), F.count_if("left").alias("leavers"))
    department = Window.partitionBy("department_name")
    longer = department.orderBy(F.desc("tenure_days"))
    at_risk = tenures.withColumn("at_risk", F.sum("people").over(longer)).where("leavers > 0")
    survival = F.product(1 - F.col("leavers") / F.col("at_risk")).over(department.orderBy("tenure_days"))
    return at_risk.select("department_name", "tenure_days", "at_risk", "leavers", survival.alias("survival"))


def employee_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """How long employees stay in each department, those still employed taken into account."""
    return retention_curve(read_table(spark, table_path(folder, "employees"), schema=EMPLOYEES))


RETENTION_SQL = """
WITH people AS (
  SELECT employee_national_id, min(hire_date) AS hired, max(end_date) AS ended, bool_and(end_date IS NOT NULL) AS gone,
         arg_max(struct_pack(d := lower(rtrim(department_name, ' '))), (start_date, employee_key)).d AS department_name
  FROM employees GROUP BY employee_national_id),
tenures AS (
  SELECT department_name, gone, greatest(date_diff('day', hired, CASE WHEN gone THEN ended ELSE (
    SELECT greatest(max(start_date), max(end_date)) FROM employees) END), 0) AS t FROM people),
risk AS (
  SELECT a.department_name, a.t, count(*) AS at_risk, count(*) FILTER (WHERE b.gone AND b.t = a.t) AS leavers
  FROM (SELECT DISTINCT department_name, t FROM tenures WHERE gone) a
  JOIN tenures b ON a.department_name IS NOT DISTINCT FROM b.department_name AND b.t >= a.t GROUP BY ALL)
SELECT department_name, CAST(t AS INT) AS tenure_days, at_risk, leavers,
  product(1 - leavers / at_risk) OVER (PARTITION BY department_name ORDER BY t) AS survival FROM risk
"""
