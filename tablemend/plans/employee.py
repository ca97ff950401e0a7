"""Jobs that patch the 100-column ``employee`` table from the ``employee_update`` change feed.

Each job takes the Spark session and the folder holding the tables
(``<data_dir>/<table>.parquet``) and returns a DataFrame; nothing here collects
table data. Where the result can be stated in SQL, the statement is kept next to
the job as a constant named for what it computes, and the tests run it in DuckDB
against the same files.

Two ways to apply the feed:

* *Row by row* (``update_salary_only``, ``update_employee_data``): every matching
  change row is applied, so an employee with several change rows appears several
  times. This is how a plain left join behaves, and the checks below
  (``update_only_check``, ``change_audit_log``) measure exactly that effect.
* *Latest change per key* (``patch_latest_update_per_key``): the feed is first
  folded to one change per employee, per column the latest non-NULL value by
  ``(changed_at, loaded_at, update_id)``, and then applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.values import distinct_from
from tablemend.operators.compare import compare_rows
from tablemend.operators.latest import latest_values
from tablemend.operators.update import apply_updates, pair_updates, patch_sql
from tablemend.sources.sinks import new_work_dir, overwrite_table, preview, rewrite_table
from tablemend.sources.tables import read_named

#: Columns the three-column patch updates.
PATCHED_COLUMNS = ["name", "salary", "department"]
#: Order in which change rows of one employee are applied.
CHANGE_ORDER = ["changed_at", "loaded_at", "update_id"]


def _employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "employee")


def _feed(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    return read_named(spark, data_dir, "employee_update", columns)


# ---------------------------------------------------------------- row-by-row patches

SALARY_PATCH_SQL = """
SELECT t.* REPLACE (coalesce(CAST(u.salary AS INTEGER), t.salary) AS salary)
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def update_salary_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch ``salary`` of every employee from every matching change row; all 99 other columns pass through."""
    return apply_updates(
        _employee(spark, data_dir),
        _feed(spark, data_dir, ["emp_id", "salary", "update_id"]),
        ["emp_id"],
        ["salary"],
        mode="patch",
        on_duplicate="keep",
    )


def patch_salary_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary patch written as one SQL statement; returns the same rows as :func:`update_salary_only`."""
    return patch_sql(
        _employee(spark, data_dir),
        _feed(spark, data_dir, ["emp_id", "salary", "update_id"]),
        ["emp_id"],
        ["salary"],
    )


THREE_COLUMN_PATCH_SQL = """
SELECT t.* REPLACE (
    coalesce(u.name, t.name) AS name,
    coalesce(CAST(u.salary AS INTEGER), t.salary) AS salary,
    coalesce(u.department, t.department) AS department)
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def update_employee_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch ``name``, ``salary`` and ``department``, each column decided on its own."""
    return apply_updates(
        _employee(spark, data_dir),
        _feed(spark, data_dir, ["emp_id", *PATCHED_COLUMNS, "update_id"]),
        ["emp_id"],
        PATCHED_COLUMNS,
        mode="patch",
        on_duplicate="keep",
    )


AUTO_PATCH_SQL = """
SELECT t.* REPLACE (
    coalesce(u.name, t.name) AS name,
    coalesce(CAST(u.salary AS INTEGER), t.salary) AS salary)
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def patch_carried_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch whichever columns the update set carries (here ``name`` and ``salary``); the rest survive."""
    return pair_updates(
        _employee(spark, data_dir),
        _feed(spark, data_dir, ["emp_id", "name", "salary", "update_id"]),
        ["emp_id"],
        columns=None,
        mode="patch",
        on_duplicate="keep",
        carry=["update_id"],  # not stored, but spreads the rows of a hot key
    ).result("patch")


SALARY_FILL_SQL = """
SELECT t.* REPLACE (CASE WHEN t.salary IS NULL THEN CAST(u.salary AS INTEGER) ELSE t.salary END AS salary)
FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
"""


def update_null_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``salary`` only where it is NULL; a present salary never changes."""
    return apply_updates(
        _employee(spark, data_dir),
        _feed(spark, data_dir, ["emp_id", "salary", "update_id"]),
        ["emp_id"],
        ["salary"],
        mode="fill",
        on_duplicate="keep",
    )


# ---------------------------------------------------------------- latest change per key

LATEST_CHANGE_PATCH_SQL = """
WITH feed AS (
    SELECT * FROM employee_update WHERE emp_id IS NOT NULL
),
n AS (
    SELECT emp_id, name FROM (
        SELECT emp_id, name, row_number() OVER (PARTITION BY emp_id
            ORDER BY changed_at DESC, loaded_at DESC, update_id DESC) AS r
        FROM feed WHERE name IS NOT NULL) WHERE r = 1
),
s AS (
    SELECT emp_id, salary FROM (
        SELECT emp_id, salary, row_number() OVER (PARTITION BY emp_id
            ORDER BY changed_at DESC, loaded_at DESC, update_id DESC) AS r
        FROM feed WHERE salary IS NOT NULL) WHERE r = 1
),
d AS (
    SELECT emp_id, department FROM (
        SELECT emp_id, department, row_number() OVER (PARTITION BY emp_id
            ORDER BY changed_at DESC, loaded_at DESC, update_id DESC) AS r
        FROM feed WHERE department IS NOT NULL) WHERE r = 1
)
SELECT t.* REPLACE (
    coalesce(n.name, t.name) AS name,
    coalesce(CAST(s.salary AS INTEGER), t.salary) AS salary,
    coalesce(d.department, t.department) AS department)
FROM employee t
LEFT JOIN n ON t.emp_id = n.emp_id
LEFT JOIN s ON t.emp_id = s.emp_id
LEFT JOIN d ON t.emp_id = d.emp_id
"""


def latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change per employee key: per column, the latest non-NULL value of the feed."""
    feed = _feed(spark, data_dir, ["emp_id"] + PATCHED_COLUMNS + CHANGE_ORDER)
    return latest_values(feed, ["emp_id"], CHANGE_ORDER, PATCHED_COLUMNS)


def _latest_pairs(spark: SparkSession, data_dir: str):
    return pair_updates(
        _employee(spark, data_dir),
        latest_changes(spark, data_dir),
        ["emp_id"],
        PATCHED_COLUMNS,
        mode="patch",
        on_duplicate="unchecked",
    )


def patch_latest_update_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the feed folded to its latest change per employee: one output row per employee row."""
    return _latest_pairs(spark, data_dir).result("patch")


SALARY_CHANGE_BY_DEPARTMENT_SQL = f"""
WITH patched AS ({LATEST_CHANGE_PATCH_SQL}),
old AS (SELECT emp_id, department, salary FROM employee)
SELECT department, count(*) AS n_rows,
       count(*) FILTER (WHERE new_salary IS DISTINCT FROM old_salary) AS n_changed,
       CAST(sum(old_salary) AS BIGINT) AS old_total, CAST(sum(new_salary) AS BIGINT) AS new_total,
       avg(old_salary) AS old_avg, avg(new_salary) AS new_avg
FROM (
    SELECT t.department, t.salary AS old_salary,
           coalesce(CAST(s.salary AS INTEGER), t.salary) AS new_salary
    FROM employee t LEFT JOIN (
        SELECT emp_id, salary FROM (
            SELECT emp_id, salary, row_number() OVER (PARTITION BY emp_id
                ORDER BY changed_at DESC, loaded_at DESC, update_id DESC) AS r
            FROM employee_update WHERE emp_id IS NOT NULL AND salary IS NOT NULL) WHERE r = 1
    ) s ON t.emp_id = s.emp_id
)
GROUP BY department
"""


def salary_change_summary_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per old department: rows, salaries changed, old and new totals and means after the latest-change patch."""
    p = _latest_pairs(spark, data_dir)
    old, new = p.old("salary"), p.value("salary", "patch")
    return p.joined.groupBy(p.old("department").alias("department")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(distinct_from(new, old)).alias("n_changed"),
        F.sum(old).cast("bigint").alias("old_total"),
        F.sum(new).cast("bigint").alias("new_total"),
        F.avg(old).alias("old_avg"),
        F.avg(new).alias("new_avg"),
    )


def approx_salary_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of salary per department after the latest-change patch.

    ``percentile_approx`` keeps a mergeable quantile summary per department, so a
    department holding most employees is still combined map-side; with the default
    accuracy the rank error is at most ``n / 10000``. Results are salaries present
    in the group.
    """
    patched = patch_latest_update_per_key(spark, data_dir).select("department", "salary")
    q = F.percentile_approx("salary", [0.5, 0.9], accuracy)
    return (
        patched.filter(F.col("salary").isNotNull())
        .groupBy("department")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "department",
            "n",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


# ---------------------------------------------------------------- audits of the row-by-row patch

CHANGE_AUDIT_SQL = """
WITH pairs AS (
    SELECT t.emp_id, u.update_id,
           t.name AS old_name, coalesce(u.name, t.name) AS new_name,
           t.salary AS old_salary, coalesce(CAST(u.salary AS INTEGER), t.salary) AS new_salary,
           t.department AS old_department, coalesce(u.department, t.department) AS new_department
    FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
)
SELECT emp_id, update_id, 'name' AS column_name, old_name AS old_value, new_name AS new_value
FROM pairs WHERE old_name IS DISTINCT FROM new_name
UNION ALL
SELECT emp_id, update_id, 'salary', CAST(old_salary AS VARCHAR), CAST(new_salary AS VARCHAR)
FROM pairs WHERE old_salary IS DISTINCT FROM new_salary
UNION ALL
SELECT emp_id, update_id, 'department', old_department, new_department
FROM pairs WHERE old_department IS DISTINCT FROM new_department
"""


def _row_by_row_pairs(spark: SparkSession, data_dir: str):
    return pair_updates(
        _employee(spark, data_dir),
        _feed(spark, data_dir, ["emp_id", "update_id"] + PATCHED_COLUMNS),
        ["emp_id"],
        PATCHED_COLUMNS,
        mode="patch",
        on_duplicate="keep",
        carry=["update_id"],
    )


def change_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per value the three-column patch actually changes: key, update id, column, old and new text."""
    p = _row_by_row_pairs(spark, data_dir)
    entries = []
    for c in PATCHED_COLUMNS:
        old, new = p.old(c), p.value(c, "patch")
        entry = F.struct(
            F.lit(c).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")
        )
        entries.append(F.when(distinct_from(new, old), entry))
    return p.joined.select(
        F.col("emp_id"),
        p.carried("update_id").alias("update_id"),
        F.explode(F.array_compact(F.array(*entries))).alias("change"),
    ).select("emp_id", "update_id", "change.column_name", "change.old_value", "change.new_value")


COLUMN_CHANGE_COUNTS_SQL = """
WITH pairs AS (
    SELECT t.name AS old_name, coalesce(u.name, t.name) AS new_name,
           t.salary AS old_salary, coalesce(CAST(u.salary AS INTEGER), t.salary) AS new_salary,
           t.department AS old_department, coalesce(u.department, t.department) AS new_department
    FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id
)
SELECT 'name' AS column_name, count(*) FILTER (WHERE old_name IS DISTINCT FROM new_name) AS n_changed,
       count(*) AS n_rows FROM pairs
UNION ALL
SELECT 'salary', count(*) FILTER (WHERE old_salary IS DISTINCT FROM new_salary), count(*) FROM pairs
UNION ALL
SELECT 'department', count(*) FILTER (WHERE old_department IS DISTINCT FROM new_department), count(*) FROM pairs
"""


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patched column, how many output rows of the three-column patch change it; one aggregation."""
    p = _row_by_row_pairs(spark, data_dir)
    counts = p.joined.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(distinct_from(p.value(c, "patch"), p.old(c))).alias(f"n_{c}") for c in PATCHED_COLUMNS],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n_changed"), F.col("n_rows").alias("n_rows"))
            for c in PATCHED_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


UPDATE_ONLY_CHECK_SQL = """
WITH before AS (SELECT emp_id, count(*) AS n_before FROM employee GROUP BY emp_id),
upd AS (SELECT emp_id, count(*) AS n_upd FROM employee_update WHERE emp_id IS NOT NULL GROUP BY emp_id),
after AS (SELECT t.emp_id, count(*) AS n_after FROM employee t LEFT JOIN employee_update u
          ON t.emp_id = u.emp_id GROUP BY t.emp_id)
SELECT b.emp_id, b.n_before, a.n_after, b.n_before * greatest(1, coalesce(u.n_upd, 0)) AS n_expected,
       a.n_after = b.n_before * greatest(1, coalesce(u.n_upd, 0)) AS ok
FROM before b LEFT JOIN upd u ON b.emp_id = u.emp_id LEFT JOIN after a ON b.emp_id = a.emp_id
"""


def update_only_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee key: rows before, rows after the salary patch, rows expected, and whether they agree.

    The expected count follows from key counts alone (every row of a key meets
    every change row of that key), so only the patch's key column is counted and
    Catalyst prunes its 99 other columns.
    """
    employee = _employee(spark, data_dir).select("emp_id")
    feed = _feed(spark, data_dir, ["emp_id"]).filter(F.col("emp_id").isNotNull())
    before = employee.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_before"))
    per_key = feed.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_upd"))
    after = update_salary_only(spark, data_dir).groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_after"))
    expected = F.col("n_before") * F.greatest(F.lit(1), F.coalesce(F.col("n_upd"), F.lit(0)))
    return (
        before.join(per_key, "emp_id", "left")
        .join(after, "emp_id", "left")
        .select(
            "emp_id",
            "n_before",
            F.coalesce(F.col("n_after"), F.lit(0)).alias("n_after"),
            expected.cast("bigint").alias("n_expected"),
            (F.coalesce(F.col("n_after"), F.lit(0)) == expected).alias("ok"),
        )
    )


# ---------------------------------------------------------------- writing the result


def rewrite_employee_salaries(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Copy ``employee`` to a writable table (unless ``target`` is given) and rewrite it in place with the salary patch.

    The rewrite is staged: the full result is written first, then the table is
    overwritten from that copy. Returns the table as read back.
    """
    if target is None:
        target = new_work_dir(spark, "employee")
        overwrite_table(_employee(spark, data_dir), target)
    feed = _feed(spark, data_dir, ["emp_id", "salary", "update_id"])
    return rewrite_table(
        spark,
        target,
        lambda current: apply_updates(current, feed, ["emp_id"], ["salary"], mode="patch", on_duplicate="keep"),
    )


def readback_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite a copy of ``employee`` with the salary patch, read it back and compare with the computed rows.

    The expected rows are computed again from the unchanged source tables, so the
    check does not depend on the staged copy it is checking.
    """
    written = rewrite_employee_salaries(spark, data_dir)
    expected = update_salary_only(spark, data_dir)
    return compare_rows(written, expected)


def write_salary_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the salary patch to a fresh table in overwrite mode and return the table as read back."""
    out = new_work_dir(spark, "salary_patch")
    overwrite_table(update_salary_only(spark, data_dir), out)
    return spark.read.parquet(out)


PREVIEW_SQL = """
SELECT emp_id, name, salary, department FROM (SELECT t.* REPLACE (
    coalesce(CAST(u.salary AS INTEGER), t.salary) AS salary)
    FROM employee t LEFT JOIN employee_update u ON t.emp_id = u.emp_id)
ORDER BY emp_id NULLS FIRST, salary NULLS FIRST, department NULLS FIRST, name NULLS FIRST
LIMIT 20
"""


def preview_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first 20 rows of the salary-patched table, ordered by key, salary, department, name."""
    patched = update_salary_only(spark, data_dir).select("emp_id", "name", "salary", "department")
    return preview(patched, 20, ["emp_id", "salary", "department", "name"])


#: Order in which change rows were loaded: batch ids rise with load time.
LOAD_ORDER = ["loaded_at", "batch_id", "changed_at", "update_id"]

LATE_ARRIVAL_CONFLICTS_SQL = """
WITH feed AS (SELECT * FROM employee_update WHERE emp_id IN (SELECT emp_id FROM employee)),
pairs AS (
    SELECT 'name' AS column_name, emp_id,
           arg_max(name, (changed_at, loaded_at, update_id)) AS by_change,
           arg_max(name, (loaded_at, batch_id, changed_at, update_id)) AS by_load
    FROM feed WHERE name IS NOT NULL GROUP BY emp_id
    UNION ALL
    SELECT 'salary', emp_id,
           CAST(arg_max(salary, (changed_at, loaded_at, update_id)) AS VARCHAR),
           CAST(arg_max(salary, (loaded_at, batch_id, changed_at, update_id)) AS VARCHAR)
    FROM feed WHERE salary IS NOT NULL GROUP BY emp_id
    UNION ALL
    SELECT 'department', emp_id,
           arg_max(department, (changed_at, loaded_at, update_id)),
           arg_max(department, (loaded_at, batch_id, changed_at, update_id))
    FROM feed WHERE department IS NOT NULL GROUP BY emp_id
)
SELECT emp_id, column_name, by_change AS change_order_value, by_load AS load_order_value
FROM pairs WHERE by_change IS DISTINCT FROM by_load
"""


def late_arrival_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee values that differ between applying the feed in change order and in load order.

    A row that arrives late carries an older change; a loader that applies
    batches in arrival order would let it overwrite a newer value. Both folds are
    map-side aggregations to one row per key, so comparing them is a join of two
    key-unique tables. One row per employee key (known to ``employee``) and column
    that differs, with both values as text.
    """
    feed = _feed(spark, data_dir, ["emp_id", "batch_id", *PATCHED_COLUMNS, *CHANGE_ORDER])
    by_change = latest_values(feed, ["emp_id"], CHANGE_ORDER, PATCHED_COLUMNS)
    by_load = latest_values(feed, ["emp_id"], LOAD_ORDER, PATCHED_COLUMNS).select(
        "emp_id", *[F.col(c).alias(f"load_{c}") for c in PATCHED_COLUMNS]
    )
    both = by_change.join(by_load, "emp_id").join(_employee(spark, data_dir).select("emp_id"), "emp_id", "left_semi")
    entries = [
        F.when(
            distinct_from(F.col(c), F.col(f"load_{c}")),
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("change_order_value"),
                F.col(f"load_{c}").cast("string").alias("load_order_value"),
            ),
        )
        for c in PATCHED_COLUMNS
    ]
    return both.select("emp_id", F.explode(F.array_compact(F.array(*entries))).alias("d")).select(
        "emp_id", "d.column_name", "d.change_order_value", "d.load_order_value"
    )


#: Source whose changes are withdrawn by default.
FAULTY_SOURCE = "bulk_reorg"

WITHDRAWN_SOURCE_SQL = """
WITH folded AS (
    SELECT emp_id,
           arg_max(name, o) FILTER (name IS NOT NULL) AS name,
           arg_max(name, o) FILTER (name IS NOT NULL AND source <> 'bulk_reorg') AS kept_name,
           arg_max(salary, o) FILTER (salary IS NOT NULL) AS salary,
           arg_max(salary, o) FILTER (salary IS NOT NULL AND source <> 'bulk_reorg') AS kept_salary,
           arg_max(department, o) FILTER (department IS NOT NULL) AS department,
           arg_max(department, o) FILTER (department IS NOT NULL AND source <> 'bulk_reorg') AS kept_department
    FROM (SELECT *, (changed_at, loaded_at, update_id) AS o FROM employee_update) GROUP BY emp_id
),
pairs AS (
    SELECT t.emp_id, 'name' AS column_name, coalesce(f.name, t.name) AS current_value,
           coalesce(f.kept_name, t.name) AS restored_value
    FROM employee t JOIN folded f ON t.emp_id = f.emp_id
    UNION ALL
    SELECT t.emp_id, 'salary', CAST(coalesce(f.salary, t.salary) AS VARCHAR), CAST(coalesce(f.kept_salary, t.salary) AS VARCHAR)
    FROM employee t JOIN folded f ON t.emp_id = f.emp_id
    UNION ALL
    SELECT t.emp_id, 'department', coalesce(f.department, t.department), coalesce(f.kept_department, t.department)
    FROM employee t JOIN folded f ON t.emp_id = f.emp_id
)
SELECT * FROM pairs WHERE current_value IS DISTINCT FROM restored_value
"""


def withdraw_source_changes(
    spark: SparkSession, data_dir: str, source: str = FAULTY_SOURCE, restored_table: str | None = None
) -> DataFrame:
    """Undo every change that ``source`` sent: write the restored employee table and return what differs.

    The restored table (a fresh folder unless ``restored_table`` is given) is what
    the latest-change patch gives without that source. Returned is one row per
    employee row and patched column whose value differs from the patch with it.
    Both states come from one fold of the feed, as NULLs never win in it.
    """
    feed = _feed(spark, data_dir, ["emp_id", "source", *PATCHED_COLUMNS, *CHANGE_ORDER])
    is_kept = ~F.col("source").eqNullSafe(F.lit(source))
    kept = feed.filter(is_kept)
    restored = apply_updates(
        _employee(spark, data_dir),
        latest_values(kept, ["emp_id"], CHANGE_ORDER, PATCHED_COLUMNS),
        ["emp_id"],
        PATCHED_COLUMNS,
        mode="patch",
        on_duplicate="unchecked",
    )
    overwrite_table(restored, restored_table or new_work_dir(spark, "restored_employee"))

    both = feed.select("*", *[F.when(is_kept, F.col(c)).alias(f"kept_{c}") for c in PATCHED_COLUMNS])
    changes = latest_values(both, ["emp_id"], CHANGE_ORDER, [*PATCHED_COLUMNS, *[f"kept_{c}" for c in PATCHED_COLUMNS]])
    before = _employee(spark, data_dir).select("emp_id", *[F.col(c).alias(f"first_{c}") for c in PATCHED_COLUMNS])
    entries = []
    for c in PATCHED_COLUMNS:
        current, undone = F.coalesce(c, f"first_{c}"), F.coalesce(f"kept_{c}", f"first_{c}")
        entry = F.struct(
            F.lit(c).alias("column_name"),
            current.cast("string").alias("current_value"),
            undone.cast("string").alias("restored_value"),
        )
        entries.append(F.when(distinct_from(current, undone), entry))
    return before.join(changes, "emp_id").select("emp_id", F.inline(F.array_compact(F.array(*entries))))
