"""Who reports to whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.operators.chains import follow_chains
from tablemend.sources.tables import read_named

MANAGEMENT_CHAINS_SQL = """
WITH RECURSIVE n AS (SELECT emp_id, min(manager_id) AS manager FROM employee GROUP BY emp_id),
e AS (SELECT n.emp_id, m.emp_id AS manager FROM n LEFT JOIN n m ON n.manager = m.emp_id),
up AS (SELECT emp_id, manager AS boss FROM e WHERE manager IS NOT NULL
       UNION SELECT up.emp_id, e.manager FROM up JOIN e ON up.boss = e.emp_id WHERE e.manager IS NOT NULL),
tops AS (SELECT emp_id FROM e WHERE manager IS NULL),
in_cycle AS (SELECT emp_id FROM up WHERE emp_id = boss)
SELECT e.emp_id,
       CASE WHEN t.emp_id IS NOT NULL THEN e.emp_id ELSE max(up.boss) FILTER (up.boss IN (SELECT emp_id FROM tops)) END AS top_manager,
       CASE WHEN count(*) FILTER (up.boss IN (SELECT emp_id FROM in_cycle)) = 0 AND e.emp_id NOT IN (SELECT emp_id FROM in_cycle)
            THEN count(up.boss) END AS depth,
       min(up.boss) FILTER (up.boss IN (SELECT emp_id FROM in_cycle)) AS cycle_id
FROM e LEFT JOIN up ON e.emp_id = up.emp_id LEFT JOIN tops t ON e.emp_id = t.emp_id
GROUP BY e.emp_id, t.emp_id
"""


def management_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's top manager and distance from there, or the cycle that the chain of managers runs into.

    Where rows of one employee name several managers, the smallest id counts. A manager
    whom ``employee`` lacks ends the chain below. A cycle is named by its smallest id.
    """
    employee = read_named(spark, data_dir, "employee", ["emp_id", "manager_id"]).filter("emp_id IS NOT NULL")
    links = employee.groupBy(F.col("emp_id").alias("node")).agg(F.min("manager_id").alias("next"))
    return follow_chains(links).toDF("emp_id", "top_manager", "depth", "cycle_id")
