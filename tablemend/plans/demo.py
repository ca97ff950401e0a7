"""Patching literal employee rows with literal raises, then writing and showing the result.

This is the small interactive flow a team runs when trying an update out: rows
typed in (or handed over as plain rows) under a declared schema, a set of
raises, one salary patch, a named table written in overwrite mode, and a look
at what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemend.operators.latest import latest_per_key
from tablemend.operators.update import apply_updates
from tablemend.sources.sinks import new_work_dir, preview, save_named_table

#: Declared schema of stand-in employee rows: all four fields NOT NULL.
EMPLOYEE_ROW_SCHEMA = T.StructType(
    [
        T.StructField("emp_id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("salary", T.IntegerType(), False),
        T.StructField("department", T.StringType(), False),
    ]
)
#: Column names of update rows whose types are inferred from the values.
UPDATE_ROW_NAMES = ["emp_id", "name", "salary"]
#: Order in which several raises for one employee are resolved: the latest wins.
RAISE_ORDER = ["changed_at", "loaded_at", "update_id"]


def apply_raises(employees: DataFrame, raises: DataFrame) -> DataFrame:
    """Patch ``salary`` of ``employees`` with the latest raise per key (``RAISE_ORDER``), cast to INT.

    Raises are resolved first (one per key), so each employee row appears once.
    """
    latest = latest_per_key(raises.filter(F.col("salary").isNotNull()), ["emp_id"], RAISE_ORDER, ["salary"])
    return apply_updates(employees, latest, ["emp_id"], ["salary"], mode="patch", on_duplicate="unchecked")


def patch_rows(spark: SparkSession, employees: DataFrame, raises: DataFrame, table: str = "employee_salaries",
               path: str | None = None, show: bool = True) -> DataFrame:
    """Apply raises, overwrite the named table ``table`` with the result and show the written rows.

    Returns the table as written. The table is stored under the shared folder
    unless ``path`` is given.
    """
    path = path or new_work_dir(spark, table)
    written = save_named_table(apply_raises(employees, raises), table, path)
    if show:
        preview(written, 20, ["emp_id"], show=True)
    return written
