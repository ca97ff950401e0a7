"""The building blocks of a keyed update, each runnable on its own over the HR tables.

A keyed update is a scan, a left join of the target with its updates, and a
projection that picks old or new values. These jobs run each piece separately,
so each can be inspected (``explain``) and checked by itself. Joins against the
change feed go through :func:`tablemend.operators.skew.salted_left_join`, since
the feed's keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.skew import salted_left_join
from tablemend.sources.tables import define_view, read_named


def _employee(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    return read_named(spark, data_dir, "employee", columns)


def _feed(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return read_named(spark, data_dir, "employee_update", columns)


def _feed_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows with a key, renamed so they never collide with employee columns; ``u_hit`` marks a match."""
    return (
        _feed(spark, data_dir, ["emp_id", "update_id", "salary"])
        .filter(F.col("emp_id").isNotNull())
        .select(
            F.col("emp_id").alias("u_emp_id"),
            F.col("update_id").alias("u_update_id"),
            F.col("salary").alias("u_salary"),
            F.lit(True).alias("u_hit"),
        )
    )


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``employee(emp_id, salary)`` left-joined with the keyed feed rows, hot keys split."""
    left = _employee(spark, data_dir, ["emp_id", "salary"])
    return salted_left_join(left, _feed_side(spark, data_dir), ["emp_id"], ["u_emp_id"], "u_hit")


SCAN_TABLE_SQL = "SELECT * FROM employee"


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole employee table, every column, with the schema the files carry."""
    return _employee(spark, data_dir)


_CHANGES_BY_DEPARTMENT = """
WITH changes AS (SELECT emp_id, count(salary) AS n, max(salary) AS highest FROM {feed} GROUP BY emp_id)
SELECT department, count(*) AS staff, sum(coalesce(n, 0)) AS salary_changes, max(highest) AS highest_salary
FROM {staff} LEFT JOIN changes USING (emp_id)
GROUP BY department
"""
SQL_OVER_VIEWS_SQL = _CHANGES_BY_DEPARTMENT.format(feed="employee_update", staff="employee")


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary changes per department, in SQL over session views; changes are counted by employee before the join."""
    feed = define_view(_feed(spark, data_dir, ["emp_id", "salary"]), "pending_changes")
    staff = define_view(_employee(spark, data_dir, ["emp_id", "department"]), "staff")
    return spark.sql(_CHANGES_BY_DEPARTMENT.format(feed=feed, staff=staff))


PROJECT_QUALIFIED_SQL = """
SELECT report.emp_id, report.salary, boss.emp_id AS boss_id, boss.salary AS boss_salary
FROM employee AS report JOIN employee AS boss ON report.manager_id = boss.emp_id
"""


def project_qualified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees next to their managers: the same columns of one table, told apart by the side they come from."""
    report = _employee(spark, data_dir, ["emp_id", "salary", "manager_id"]).alias("report")
    boss = _employee(spark, data_dir, ["emp_id", "salary"]).alias("boss")
    return report.join(boss, F.col("report.manager_id") == F.col("boss.emp_id")).select(
        "report.emp_id",
        "report.salary",
        F.col("boss.emp_id").alias("boss_id"),
        F.col("boss.salary").alias("boss_salary"),
    )


PROJECT_ALL_EXCEPT_SQL = "SELECT * EXCLUDE (salary) FROM employee"


def project_all_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee column but ``salary``, at full width and in order."""
    return _employee(spark, data_dir).drop("salary")


PROJECT_NON_KEY_SQL = "SELECT * EXCLUDE (emp_id) FROM employee_update"


def project_non_key(spark: SparkSession, data_dir: str, key: str = "emp_id") -> DataFrame:
    """The columns an update carries besides its key, derived from the update's own schema."""
    feed = read_named(spark, data_dir, "employee_update")
    return feed.select(*[F.col(c) for c in feed.columns if c.lower() != key.lower()])


NULL_PREDICATES_SQL = """
SELECT t.emp_id, u.update_id, t.salary IS NULL AS old_missing, u.salary IS NOT NULL AS new_present,
       u.emp_id IS NOT NULL AS matched
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def null_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per joined row: is the old salary missing, is a new one present, did an update match at all."""
    return _pairs(spark, data_dir).select(
        "emp_id",
        F.col("u_update_id").alias("update_id"),
        F.col("salary").isNull().alias("old_missing"),
        F.col("u_salary").isNotNull().alias("new_present"),
        F.col("u_hit").isNotNull().alias("matched"),
    )


JOIN_LEFT_USING_SQL = """
SELECT t.emp_id, t.salary, u.update_id, u.salary AS new_salary
FROM employee t LEFT JOIN employee_update u USING (emp_id)
"""


def join_left_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join on the shared column name; one key column in the result."""
    return _pairs(spark, data_dir).select(
        "emp_id", "salary", F.col("u_update_id").alias("update_id"), F.col("u_salary").alias("new_salary")
    )


JOIN_LEFT_ON_SQL = """
SELECT t.emp_id, u.emp_id AS update_emp_id, u.update_id
FROM employee t LEFT OUTER JOIN employee_update u ON t.emp_id = u.emp_id
"""


def join_left_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join on an explicit equality; both key columns stay visible (the update's is NULL when unmatched)."""
    return _pairs(spark, data_dir).select(
        "emp_id", F.col("u_emp_id").alias("update_emp_id"), F.col("u_update_id").alias("update_id")
    )


JOIN_LEFT_COMPOSITE_SQL = """
SELECT p.*, c.correction_id
FROM payslip p LEFT JOIN payslip_correction c ON p.emp_id = c.emp_id AND p.pay_period = c.pay_period
"""


def join_left_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join of payslips with corrections on the AND of both key equalities."""
    p = read_named(spark, data_dir, "payslip")
    c = read_named(spark, data_dir, "payslip_correction", ["correction_id", "emp_id", "pay_period"]).select(
        "correction_id", F.col("emp_id").alias("c_emp_id"), F.col("pay_period").alias("c_pay_period")
    ).withColumn("c_hit", F.lit(True))
    joined = salted_left_join(p, c, ["emp_id", "pay_period"], ["c_emp_id", "c_pay_period"], "c_hit")
    return joined.select(*p.columns, "correction_id")


COALESCE_SQL = """
SELECT t.emp_id, u.update_id, coalesce(CAST(u.salary AS INTEGER), t.salary) AS salary
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def coalesce_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First non-NULL of new and old salary, per joined row."""
    return _pairs(spark, data_dir).select(
        "emp_id",
        F.col("u_update_id").alias("update_id"),
        F.coalesce(F.col("u_salary").cast("int"), F.col("salary")).alias("salary"),
    )


WHEN_OTHERWISE_SQL = """
SELECT t.emp_id, u.update_id,
       CASE WHEN t.salary IS NULL THEN CAST(u.salary AS INTEGER) ELSE t.salary END AS salary
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def when_otherwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-branch conditional: take the new salary only where the old one is missing."""
    return _pairs(spark, data_dir).select(
        "emp_id",
        F.col("u_update_id").alias("update_id"),
        F.when(F.col("salary").isNull(), F.col("u_salary").cast("int")).otherwise(F.col("salary")).alias("salary"),
    )


CASE_WHEN_SQL = """
SELECT t.emp_id, u.update_id,
       CASE WHEN u.salary IS NOT NULL THEN CAST(u.salary AS INTEGER) ELSE t.salary END AS salary
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched CASE written as SQL text inside a DataFrame projection."""
    return _pairs(spark, data_dir).select(
        "emp_id",
        F.col("u_update_id").alias("update_id"),
        F.expr("CASE WHEN u_salary IS NOT NULL THEN CAST(u_salary AS INT) ELSE salary END").alias("salary"),
    )
