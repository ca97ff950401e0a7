"""Jobs that correct ``payslip`` from ``payslip_correction`` on the composite key ``(emp_id, pay_period)``.

The three update modes apply here on a two-column key: *patch* (a non-NULL
corrected value wins), *fill* (only NULL payslip fields are filled) and *replace*
(a matched payslip takes every corrected field, NULLs included). Corrections
that name no payslip are dropped; only :func:`merge_payslips` inserts. A payslip corrected twice
appears twice, as a plain left join would have it, unless the corrections are
first resolved to the one with the highest ``correction_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemend.operators.latest import latest_per_key
from tablemend.operators.update import apply_updates
from tablemend.sources.sinks import new_work_dir, overwrite_table, rewrite_partitions, rewrite_table
from tablemend.sources.tables import read_named

KEYS = ["emp_id", "pay_period"]
FIELDS = ["gross", "tax", "net", "currency", "status", "paid_at"]


def _payslip(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "payslip")


def _corrections(spark: SparkSession, data_dir: str, with_id: bool = False) -> DataFrame:
    cols = (["correction_id"] if with_id else []) + KEYS + FIELDS
    return read_named(spark, data_dir, "payslip_correction", cols)


def _mode_sql(mode: str) -> str:
    exprs = []
    for f in FIELDS:
        if mode == "patch":
            exprs.append(f"coalesce(c.{f}, p.{f}) AS {f}")
        elif mode == "fill":
            exprs.append(f"coalesce(p.{f}, c.{f}) AS {f}")
        else:
            exprs.append(f"CASE WHEN c.emp_id IS NOT NULL THEN c.{f} ELSE p.{f} END AS {f}")
    return (
        "SELECT p.emp_id, p.pay_period, " + ", ".join(exprs) + "\nFROM payslip p LEFT JOIN {corr} c "
        "ON p.emp_id = c.emp_id AND p.pay_period = c.pay_period"
    )


PATCH_PAYSLIPS_SQL = _mode_sql("patch").replace("{corr}", "payslip_correction")
FILL_PAYSLIPS_SQL = _mode_sql("fill").replace("{corr}", "payslip_correction")
REPLACE_PAYSLIPS_SQL = _mode_sql("replace").replace("{corr}", "payslip_correction")
REPLACE_LATEST_CORRECTION_SQL = _mode_sql("replace").replace(
    "{corr}",
    "(SELECT * FROM payslip_correction WHERE emp_id IS NOT NULL AND pay_period IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY emp_id, pay_period ORDER BY correction_id DESC) = 1)",
)


def correct_payslips(payslip: DataFrame, corrections: DataFrame, mode: str, keys: Sequence[str] = KEYS) -> DataFrame:
    """Apply corrections in ``mode``; each matching correction yields its own row (corrections are not resolved)."""
    fields = [c for c in payslip.columns if c not in keys]
    return apply_updates(payslip, corrections, list(keys), fields, mode=mode, on_duplicate="keep")


def patch_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch payslips: a non-NULL corrected value wins, a NULL keeps the old value."""
    return correct_payslips(_payslip(spark, data_dir), _corrections(spark, data_dir), "patch")


def fill_payslip_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill NULL payslip fields from corrections; a present value never changes."""
    return correct_payslips(_payslip(spark, data_dir), _corrections(spark, data_dir), "fill")


def replace_matched_payslips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every field of matched payslips with the correction's, NULLs included (nothing written)."""
    return correct_payslips(_payslip(spark, data_dir), _corrections(spark, data_dir), "replace")


def replace_payslips(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    corrections: str = "payslip_correction",
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Replace matched payslips with their corrections and write the result back over the payslip table.

    ``table`` is the payslip table to rewrite; by default a fresh copy of the
    source payslips is made first, so the source stays untouched. The rewrite is
    staged (full result written first, then the table overwritten from it).
    Returns the table as written.
    """
    if table is None:
        table = new_work_dir(spark, "payslip")
        overwrite_table(_payslip(spark, data_dir), table)
    corr = read_named(spark, data_dir, corrections).select(*KEYS, *FIELDS)
    return rewrite_table(spark, table, lambda current: correct_payslips(current, corr, "replace", keys))


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """One correction per key with both parts non-NULL: the one with the highest ``correction_id``."""
    return latest_per_key(corrections, KEYS, ["correction_id"], FIELDS)


def replace_payslips_latest_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve repeated corrections to the latest ``correction_id``, then replace matched payslips with it.

    Resolution is a ``groupBy`` with ``max(struct(...))`` (combined map-side); the
    update then has one row per key, so each payslip row appears exactly once.
    """
    resolved = latest_corrections(_corrections(spark, data_dir, with_id=True))
    return apply_updates(_payslip(spark, data_dir), resolved, KEYS, FIELDS, mode="replace", on_duplicate="unchecked")


#: A month such as 2026-04, and nothing after it.
MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"

MERGED_PAYSLIPS_SQL = (
    REPLACE_LATEST_CORRECTION_SQL
    + """
UNION ALL
SELECT emp_id, pay_period, gross, tax, net, currency, status, paid_at FROM payslip_correction c
WHERE regexp_full_match(pay_period, '[0-9]{4}-(0[1-9]|1[0-2])') AND emp_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM payslip p WHERE p.emp_id = c.emp_id AND p.pay_period = c.pay_period)
QUALIFY row_number() OVER (PARTITION BY emp_id, pay_period ORDER BY correction_id DESC) = 1
"""
)
UNUSABLE_CORRECTIONS_SQL = """
SELECT c.* FROM payslip_correction c LEFT JOIN (SELECT DISTINCT emp_id, pay_period FROM payslip) p
    ON p.emp_id = c.emp_id AND p.pay_period = c.pay_period
WHERE p.emp_id IS NULL
  AND (c.emp_id IS NULL OR c.pay_period IS NULL OR NOT regexp_full_match(c.pay_period, '[0-9]{4}-(0[1-9]|1[0-2])'))
"""


def merge_payslips(spark: SparkSession, table: str, corrections: str, quarantine: str) -> DataFrame:
    """Merge the named table ``corrections`` into the named payslip table ``table`` and return that as read back.

    The latest correction of a key replaces its payslips, or becomes a new
    payslip if there is none and its pay period is a month. Corrections that can
    do neither are written to the folder ``quarantine``. The target keeps its
    partitioning, and stays as it is if the merge fails before its full result is
    stored. Merging the same corrections again changes nothing.
    """
    payslips, given = spark.table(table), spark.table(corrections)
    known = payslips.select(*KEYS).distinct()
    is_usable = F.col("emp_id").isNotNull() & F.col("pay_period").rlike(MONTH)
    unusable = given.join(known, KEYS, "left_anti").filter(~F.coalesce(is_usable, F.lit(False)))
    overwrite_table(unusable.select(*given.columns), quarantine)

    def merged(current: DataFrame) -> DataFrame:
        latest = latest_corrections(given)
        replaced = apply_updates(current, latest, KEYS, FIELDS, mode="replace", on_duplicate="unchecked")
        missing = latest.filter(is_usable).join(known, KEYS, "left_anti")
        return replaced.unionByName(missing)

    return rewrite_table(spark, table, merged, format="table")


def rewrite_corrected_periods(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Replace matched payslips with their latest correction, rewriting only the pay periods that have one.

    ``table`` is a payslip table partitioned by pay period; by default a fresh copy
    of the source payslips is partitioned so. Returns the table as written.
    """
    if table is None:
        table = new_work_dir(spark, "payslip_by_period")
        overwrite_table(_payslip(spark, data_dir), table, partition_by=["pay_period"])
    latest = latest_corrections(_corrections(spark, data_dir, with_id=True))

    def replaced(current: DataFrame) -> DataFrame:
        return apply_updates(current, latest, KEYS, FIELDS, mode="replace", on_duplicate="unchecked")

    return rewrite_partitions(spark, table, latest, KEYS, replaced).select(*KEYS, *FIELDS)


TERMS_IN_FORCE_SQL = """
WITH changes AS (
    SELECT emp_id, salary, department, changed_at, (changed_at, loaded_at, update_id, source_table) AS o FROM (
        SELECT emp_id, salary, department, changed_at, loaded_at, update_id, 0 AS source_table FROM employee_update
        UNION ALL SELECT emp_id, salary, department, changed_at, loaded_at, update_id, 1 FROM catchup_update)
),
slips AS (SELECT DISTINCT emp_id, pay_period FROM payslip WHERE regexp_full_match(pay_period, '[0-9]{4}-(0[1-9]|1[0-2])')),
first AS (SELECT emp_id, max(salary) AS salary, max(department) AS department FROM employee GROUP BY emp_id),
found AS (
    SELECT p.emp_id, p.pay_period,
           arg_max(c.salary, o) FILTER (c.salary IS NOT NULL) AS salary,
           arg_max(c.changed_at, o) FILTER (c.salary IS NOT NULL) AS salary_since,
           arg_max(c.department, o) FILTER (c.department IS NOT NULL) AS department
    FROM slips p LEFT JOIN changes c ON p.emp_id = c.emp_id AND strftime(c.changed_at, '%Y-%m') <= p.pay_period
    GROUP BY p.emp_id, p.pay_period
)
SELECT f.emp_id, f.pay_period, coalesce(f.salary, CAST(e.salary AS BIGINT)) AS salary, f.salary_since,
       coalesce(f.department, e.department) AS department
FROM found f LEFT JOIN first e ON f.emp_id = e.emp_id
"""


def payslip_terms_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payslip, the salary and department in force when its pay period ended.

    Both feeds count, whenever their rows were loaded. They are first folded to the
    last change of each employee and month, so an employee with very many changes has
    one row a month. What was in force is then the newest change up to the payslip's month, or else the
    highest value that ``employee`` holds. ``salary_since`` tells when that salary was set, if a change set it.
    """
    order = ["changed_at", "loaded_at", "update_id"]
    columns = ["emp_id", "salary", "department", *order]
    feeds = [
        read_named(spark, data_dir, t, columns).withColumn("is_late", F.lit(t == "catchup_update"))
        for t in ("employee_update", "catchup_update")
    ]

    def last(column: str):
        return F.max(F.when(F.col(column).isNotNull(), F.struct(*order, "is_late", column))).alias(column)

    changes = (
        feeds[0].union(feeds[1])
        .filter("emp_id IS NOT NULL AND (salary IS NOT NULL OR department IS NOT NULL)")
        .groupBy("emp_id", F.date_format("changed_at", "yyyy-MM").alias("pay_period"))
        .agg(last("salary"), last("department"))
    )
    slips = _payslip(spark, data_dir).filter(F.col("pay_period").rlike(MONTH)).select(*KEYS).distinct()
    so_far = Window.partitionBy("emp_id").orderBy("pay_period").rangeBetween(Window.unboundedPreceding, 0)
    both = changes.withColumn("is_slip", F.lit(False)).unionByName(slips.withColumn("is_slip", F.lit(True)), True)
    known = both.select(*KEYS, "is_slip", *[F.max(c).over(so_far).alias(c) for c in ("salary", "department")])
    first = read_named(spark, data_dir, "employee", ["emp_id", "salary", "department"]).groupBy("emp_id")
    first = first.agg(F.max("salary").alias("first_salary"), F.max("department").alias("first_department"))
    return known.filter("is_slip").join(first, "emp_id", "left").select(
        *KEYS,
        F.coalesce("salary.salary", F.col("first_salary").cast("bigint")).alias("salary"),
        F.col("salary.changed_at").alias("salary_since"),
        F.coalesce("department.department", "first_department").alias("department"),
    )


CORRECTION_OUTCOMES_SQL = """
WITH targets AS (SELECT emp_id, pay_period, count(*) AS n FROM payslip GROUP BY 1, 2),
corr_n AS (SELECT emp_id, pay_period, count(*) AS n FROM payslip_correction
           WHERE emp_id IS NOT NULL AND pay_period IS NOT NULL GROUP BY 1, 2)
SELECT c.correction_id, c.emp_id, c.pay_period,
       CASE WHEN c.emp_id IS NULL OR c.pay_period IS NULL THEN 'null_key'
            WHEN t.n IS NULL THEN 'unknown_key'
            WHEN k.n > 1 THEN 'conflict' ELSE 'applied' END AS outcome,
       coalesce(t.n, 0) AS n_targets
FROM payslip_correction c
LEFT JOIN targets t ON c.emp_id = t.emp_id AND c.pay_period = t.pay_period
LEFT JOIN corr_n k ON c.emp_id = k.emp_id AND c.pay_period = k.pay_period
"""


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each correction: ``applied``, ``conflict`` (another correction has its key), ``unknown_key`` or ``null_key``.

    Payslip and correction counts per key are aggregated first, so the joins see
    one row per key on the counted side.
    """
    corr = read_named(spark, data_dir, "payslip_correction", ["correction_id", *KEYS])
    targets = _payslip(spark, data_dir).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n_targets"))
    per_key = (
        corr.filter(F.col("emp_id").isNotNull() & F.col("pay_period").isNotNull())
        .groupBy(*KEYS)
        .agg(F.count(F.lit(1)).alias("n_corr"))
    )
    joined = corr.join(targets, KEYS, "left").join(per_key, KEYS, "left")
    outcome = (
        F.when(F.col("emp_id").isNull() | F.col("pay_period").isNull(), F.lit("null_key"))
        .when(F.col("n_targets").isNull(), F.lit("unknown_key"))
        .when(F.col("n_corr") > 1, F.lit("conflict"))
        .otherwise(F.lit("applied"))
    )
    return joined.select(
        "correction_id",
        "emp_id",
        "pay_period",
        outcome.alias("outcome"),
        F.coalesce(F.col("n_targets"), F.lit(0)).cast("bigint").alias("n_targets"),
    )


PAYSLIP_CONSISTENCY_SQL = """
WITH p AS (""" + PATCH_PAYSLIPS_SQL + """)
SELECT pay_period, count(*) AS n_rows,
       count(*) FILTER (WHERE gross IS NULL OR tax IS NULL OR net IS NULL) AS n_incomplete,
       count(*) FILTER (WHERE gross IS NOT NULL AND tax IS NOT NULL AND net IS NOT NULL
                        AND CAST(gross AS BIGINT) - tax <> net) AS n_net_mismatch,
       count(*) FILTER (WHERE status = 'PAID' AND paid_at IS NULL) AS n_paid_without_date
FROM p GROUP BY pay_period
"""


def payslip_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pay period after the corrections are patched in: incomplete amounts, net not equal to gross
    minus tax, and PAID payslips without a payment time."""
    patched = patch_payslips(spark, data_dir)
    amounts = F.col("gross").isNotNull() & F.col("tax").isNotNull() & F.col("net").isNotNull()
    return patched.groupBy("pay_period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~amounts).alias("n_incomplete"),
        F.count_if(amounts & (F.col("gross").cast("bigint") - F.col("tax") != F.col("net"))).alias("n_net_mismatch"),
        F.count_if((F.col("status") == "PAID") & F.col("paid_at").isNull()).alias("n_paid_without_date"),
    )


BACKDATED_SALARIES_SQL = """
WITH paid AS (SELECT DISTINCT emp_id, pay_period, paid_at FROM payslip WHERE status = 'PAID' AND paid_at IS NOT NULL),
due AS (
    SELECT p.emp_id, p.pay_period, p.paid_at,
           arg_max(u.salary, (u.changed_at, u.loaded_at, u.update_id)) FILTER (u.loaded_at <= p.paid_at) AS salary_known,
           arg_max(u.salary, (u.changed_at, u.loaded_at, u.update_id)) AS salary_due
    FROM paid p JOIN employee_update u ON p.emp_id = u.emp_id AND u.changed_at <= p.paid_at
    WHERE u.salary IS NOT NULL GROUP BY ALL
)
SELECT * FROM due WHERE salary_known IS DISTINCT FROM salary_due
"""


def backdated_salary_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid payslips that missed a salary change made before payment but delivered after it.

    Per payslip, the salary known when it was paid and the one that was due. Each
    change is first tied to the employee's first payment after it was made and
    the first after it was delivered. The feed then folds to the latest change
    for each such pair before it meets the payslips, so an employee with very
    many changes costs little more than others.
    """
    paid = (
        _payslip(spark, data_dir)
        .filter((F.col("status") == "PAID") & F.col("paid_at").isNotNull())
        .select(*KEYS, "paid_at")
        .dropDuplicates(KEYS)
    )
    payments = paid.groupBy("emp_id").agg(F.collect_set("paid_at").alias("payments"))
    feed = read_named(
        spark, data_dir, "employee_update", ["emp_id", "salary", "changed_at", "loaded_at", "update_id"]
    ).filter(F.col("salary").isNotNull())

    def first_payment(since):
        return F.array_min(F.filter("payments", lambda paid_at: paid_at >= since))

    changes = (
        feed.join(payments, "emp_id")
        .withColumn("due_from", first_payment(F.col("changed_at")))
        .withColumn("known_from", first_payment(F.greatest("changed_at", "loaded_at")))
        .filter(F.col("due_from").isNotNull())
        .groupBy("emp_id", "due_from", "known_from")
        .agg(F.max(F.struct("changed_at", "loaded_at", "update_id", "salary")).alias("change"))
    )
    is_known = F.col("known_from") <= F.col("paid_at")
    return (
        paid.join(changes, "emp_id")
        .filter(F.col("due_from") <= F.col("paid_at"))
        .groupBy(*KEYS, "paid_at")
        .agg(
            F.max(F.when(is_known, F.col("change")))["salary"].alias("salary_known"),
            F.max("change")["salary"].alias("salary_due"),
        )
        .filter(~F.col("salary_known").eqNullSafe(F.col("salary_due")))
    )
