"""Jobs over the ``employee_update`` change feed: ingest, quarantine, key checks and feed statistics.

The feed is the large, skewed input: one employee key can hold a large share of
all rows, about one row in a hundred has no key, and redelivered rows repeat an
``update_id``. Every job here either aggregates per key first (combined map-side,
so a hot key costs one partial aggregate per task) or joins against the distinct
employee keys, never against the wide employee rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemend.functions.types import store_verdict
from tablemend.functions.values import micros_between, whole_seconds_between
from tablemend.operators.numbering import number_within_key
from tablemend.operators.sketches import distinct_estimate, frequent_keys
from tablemend.operators.typos import one_error_away
from tablemend.sources.sinks import new_work_dir, overwrite_table
from tablemend.sources.tables import define_view, read_named, read_table, table_path

#: The change feed's declared schema, used when ingesting raw files.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("emp_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("salary", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
DAY_MICROS = 86_400 * 1_000_000


def _feed(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_named(spark, data_dir, "employee_update", columns)


def employee_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct employee keys: one narrow column, deduplicated with a map-side combine."""
    return read_named(spark, data_dir, "employee", ["emp_id"]).distinct()


# ---------------------------------------------------------------- reading


SCAN_COLUMNS_SQL = "SELECT emp_id, salary FROM employee_update"


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only ``emp_id`` and ``salary`` of the feed; the Parquet scan fetches no other column."""
    return read_named(spark, data_dir, "employee_update", ["emp_id", "salary"])


SCAN_VIEW_SQL = "SELECT emp_id, salary, changed_at FROM employee_update WHERE salary IS NOT NULL"
SALARY_CHANGES_VIEW = "salary_changes"


def scan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define a named view of the rows carrying a new salary, then read it by name.

    The view's filter and projection reach the Parquet scan (``IsNotNull(salary)``
    is pushed down, three columns are read).
    """
    define_view(
        _feed(spark, data_dir).filter(F.col("salary").isNotNull()).select("emp_id", "salary", "changed_at"),
        SALARY_CHANGES_VIEW,
    )
    return spark.table(SALARY_CHANGES_VIEW)


# ---------------------------------------------------------------- quarantine and ingest

QUARANTINE_SQL = """
SELECT u.*, CASE WHEN u.emp_id IS NULL THEN 'null_key' ELSE 'unknown_key' END AS reason
FROM employee_update u
WHERE u.emp_id IS NULL OR u.emp_id NOT IN (SELECT emp_id FROM employee)
"""


def unusable_updates(feed: DataFrame, keys: DataFrame) -> DataFrame:
    """Feed rows that cannot update any employee, with ``reason`` ``null_key`` or ``unknown_key``.

    A left anti join against the distinct employee keys; a NULL key never matches,
    so those rows survive it too. Keys compare exactly (case and blanks count).
    """
    reason = F.when(F.col("emp_id").isNull(), F.lit("null_key")).otherwise(F.lit("unknown_key"))
    return feed.join(keys, "emp_id", "left_anti").select(*feed.columns, reason.alias("reason"))


def quarantine_unmatched_updates(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the feed rows no employee can take (NULL or unknown keys) to their own table and return it."""
    quarantined = unusable_updates(_feed(spark, data_dir), employee_keys(spark, data_dir))
    out = out or new_work_dir(spark, "quarantine")
    overwrite_table(quarantined, out)
    return spark.read.parquet(out).select(*FEED_COLUMNS, "reason")


CLEAN_FEED_SQL = """
SELECT DISTINCT ON (update_id) * FROM employee_update
WHERE emp_id IN (SELECT emp_id FROM employee)
"""


def load_update_feed(
    spark: SparkSession,
    data_dir: str,
    clean_out: str | None = None,
    quarantine_out: str | None = None,
) -> DataFrame:
    """Ingest the raw feed with its declared schema: drop redelivered rows, quarantine unusable keys, write the clean feed.

    Redelivered rows repeat an ``update_id`` and are identical, so one copy per id
    is kept (a hash aggregate, combined map-side). Rows with a NULL or unknown key go
    to the quarantine table with a reason, repeats kept. Returns the clean table as written.
    """
    raw = read_table(spark, table_path(data_dir, "employee_update"), schema=FEED_SCHEMA)
    keys = employee_keys(spark, data_dir)
    clean = raw.join(keys, "emp_id", "left_semi").dropDuplicates(["update_id"]).select(*FEED_COLUMNS)
    quarantine_out = quarantine_out or new_work_dir(spark, "feed_quarantine")
    clean_out = clean_out or new_work_dir(spark, "feed_clean")
    overwrite_table(unusable_updates(raw, keys), quarantine_out)
    overwrite_table(clean, clean_out)
    return spark.read.schema(FEED_SCHEMA).parquet(clean_out)


REPAIRED_KEYS_SQL = """
WITH keys AS (SELECT DISTINCT emp_id FROM employee),
bad AS (SELECT DISTINCT update_id, emp_id FROM employee_update
        WHERE emp_id IS NOT NULL AND emp_id NOT IN (SELECT emp_id FROM keys)),
pairs AS (SELECT b.emp_id, k.emp_id AS candidate FROM (SELECT DISTINCT emp_id FROM bad) b
          JOIN keys k ON abs(length(b.emp_id) - length(k.emp_id)) <= 1 AND levenshtein(b.emp_id, k.emp_id) = 1)
SELECT b.update_id, b.emp_id, count(p.candidate) AS n_candidates,
       CASE WHEN count(p.candidate) = 1 THEN max(p.candidate) END AS repaired_emp_id
FROM bad b LEFT JOIN pairs p ON b.emp_id = p.emp_id GROUP BY b.update_id, b.emp_id
"""


def repair_misspelt_keys(
    spark: SparkSession, data_dir: str, repaired_out: str | None = None, quarantine_out: str | None = None
) -> DataFrame:
    """Repair keys of the feed that no employee has but that are one typing error away from exactly one employee's.

    Repaired change rows are written to ``repaired_out`` with the employee's key, ready to be applied. All other rows
    that no employee can take go to ``quarantine_out``, with the reason. Both are fresh folders by default. Returns one
    row for each change with such a key: its candidates' number, and the repaired key if there is exactly one.
    """
    feed, keys = _feed(spark, data_dir), employee_keys(spark, data_dir)
    unusable = unusable_updates(feed, keys)
    misspelt = unusable.filter("emp_id IS NOT NULL")
    found = one_error_away(misspelt, keys, "emp_id").groupBy("emp_id")
    found = found.agg(F.count("*").alias("n_candidates"), F.max("candidate").alias("candidate"))
    path = new_work_dir(spark, "key_repairs")
    found.select("emp_id", "n_candidates", F.when(F.col("n_candidates") == 1, F.col("candidate")).alias("repaired_emp_id")).write.parquet(path)
    repairs = spark.read.parquet(path)

    usable = repairs.filter("repaired_emp_id IS NOT NULL")
    repaired = misspelt.join(usable, "emp_id").withColumn("emp_id", F.col("repaired_emp_id")).dropDuplicates(["update_id"])
    overwrite_table(repaired.select(*feed.columns), repaired_out or new_work_dir(spark, "feed_repaired"))
    overwrite_table(unusable.join(usable, "emp_id", "left_anti").select(*feed.columns, "reason"), quarantine_out or new_work_dir(spark, "feed_quarantine"))
    return misspelt.select("update_id", "emp_id").dropDuplicates(["update_id"]).join(repairs, "emp_id", "left").select(
        "update_id", "emp_id", F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), "repaired_emp_id"
    )


# ---------------------------------------------------------------- key checks

VALIDATE_KEYS_SQL = """
WITH per_key AS (SELECT emp_id, count(*) AS n FROM employee_update GROUP BY emp_id),
classed AS (
    SELECT p.emp_id, p.n,
           CASE WHEN p.emp_id IS NULL THEN 'null_key'
                WHEN p.emp_id NOT IN (SELECT emp_id FROM employee) THEN 'unknown_key'
                WHEN p.n >= 2 THEN 'repeated_key' ELSE 'matched' END AS key_class
    FROM per_key p
)
SELECT key_class, CAST(sum(n) AS BIGINT) AS n_rows, count(emp_id) AS n_keys FROM classed GROUP BY key_class
"""


def validate_update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify feed rows by how their key meets ``employee`` and count rows and keys per class.

    Works on the per-key row counts (one row per distinct key), so the hot key is
    one row here rather than a skewed join input.
    """
    per_key = _feed(spark, data_dir, ["emp_id"]).groupBy("emp_id").agg(F.count(F.lit(1)).alias("n"))
    known = employee_keys(spark, data_dir).withColumn("known", F.lit(True))
    classed = per_key.join(known, "emp_id", "left").select(
        "emp_id",
        "n",
        F.when(F.col("emp_id").isNull(), F.lit("null_key"))
        .when(F.col("known").isNull(), F.lit("unknown_key"))
        .when(F.col("n") >= 2, F.lit("repeated_key"))
        .otherwise(F.lit("matched"))
        .alias("key_class"),
    )
    return classed.groupBy("key_class").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count("emp_id").alias("n_keys")
    )


DUPLICATE_KEYS_SQL = """
SELECT emp_id, count(*) AS n_updates, count(DISTINCT update_id) AS n_distinct_updates
FROM employee_update
WHERE emp_id IN (SELECT emp_id FROM employee)
GROUP BY emp_id HAVING count(*) >= 2
"""


def duplicate_update_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee keys receiving two or more feed rows (each would multiply the employee row in a patch)."""
    feed = _feed(spark, data_dir, ["emp_id", "update_id"]).filter(F.col("emp_id").isNotNull())
    per_key = feed.groupBy("emp_id").agg(
        F.count(F.lit(1)).alias("n_updates"), F.count_distinct("update_id").alias("n_distinct_updates")
    )
    return per_key.filter(F.col("n_updates") >= 2).join(employee_keys(spark, data_dir), "emp_id", "left_semi")


CONFLICTING_KEYS_SQL = """
WITH per_key AS (SELECT emp_id, count(*) AS n_rows FROM employee GROUP BY emp_id HAVING count(*) >= 2),
rows AS (SELECT DISTINCT * FROM employee WHERE emp_id IN (SELECT emp_id FROM per_key))
SELECT p.emp_id, p.n_rows, count(*) AS n_distinct, count(*) > 1 AS conflicting
FROM per_key p JOIN rows r ON p.emp_id = r.emp_id
GROUP BY p.emp_id, p.n_rows
"""


def conflicting_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee keys stored in more than one row, telling exact repeats from conflicting copies.

    Only rows of repeated keys are compared on all 100 columns. The repeated keys
    are found from the key column alone; when they are few, adaptive execution
    broadcasts them and the wide rows are never shuffled just to find them.
    """
    employee = read_named(spark, data_dir, "employee")
    repeated = employee.groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") >= 2)
    candidates = employee.join(repeated.select("emp_id"), "emp_id", "left_semi")
    distinct_rows = candidates.distinct().groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_distinct"))
    return repeated.join(distinct_rows, "emp_id").select(
        "emp_id", "n_rows", "n_distinct", (F.col("n_distinct") > 1).alias("conflicting")
    )


def update_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before any update: does each feed column exist in ``employee`` and can its type be stored there?

    Reads only the two schemas (no data). Verdicts: ``missing``, ``same``,
    ``widen``, ``narrow`` (checked per value at write) or ``reject``.
    """
    feed = _feed(spark, data_dir)
    target = {f.name.lower(): f.dataType for f in read_named(spark, data_dir, "employee").schema.fields}
    rows = []
    for f in feed.schema.fields:
        t = target.get(f.name.lower())
        verdict = "missing" if t is None else store_verdict(f.dataType, t)
        rows.append((f.name, f.dataType.simpleString(), t.simpleString() if t else None, t is not None, verdict))
    schema = "column_name string, update_type string, target_type string, in_target boolean, verdict string"
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- feed statistics

HOT_KEYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, emp_id) AS INTEGER) AS key_rank, emp_id, n_rows,
       n_rows / (SELECT count(*) FROM employee_update) AS share
FROM (SELECT emp_id, count(*) AS n_rows FROM employee_update WHERE emp_id IS NOT NULL GROUP BY emp_id)
ORDER BY n_rows DESC, emp_id LIMIT 10
"""


def hot_update_keys(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` employee keys with the most feed rows, with their share of all rows.

    Per-key counts are combined map-side; the top rows are taken per task and
    merged (no global sort). The total is a scalar subquery over the same counts.
    """
    per_key = _feed(spark, data_dir, ["emp_id"]).groupBy("emp_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = per_key.select(F.sum("n_rows")).scalar()
    # the NULL key sorts last and is dropped after the limit, so the key filter is not
    # pushed below the aggregate and the total's subquery can reuse the same shuffle
    ranked = (
        per_key.orderBy(F.col("emp_id").isNull(), F.desc("n_rows"), F.asc("emp_id"))
        .limit(top + 1)
        .filter(F.col("emp_id").isNotNull())
        .orderBy(F.desc("n_rows"), F.asc("emp_id"))
        .limit(top)
    )
    # ranks only the ``top`` rows left after the limit
    rank = F.row_number().over(Window.orderBy(F.desc("n_rows"), F.asc("emp_id")))
    return ranked.select(
        rank.cast("int").alias("key_rank"), "emp_id", "n_rows", (F.col("n_rows") / total).alias("share")
    )


LATE_UPDATES_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS n_rows,
       count(*) FILTER (WHERE date_diff('microsecond', changed_at, loaded_at) > 86400000000) AS n_late,
       max(CAST(floor(date_diff('microsecond', changed_at, loaded_at) / 1000000) AS BIGINT)) AS max_lag_s
FROM employee_update GROUP BY 1
"""


def late_update_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: feed rows, rows arriving more than a day after the change, and the largest lag in seconds."""
    feed = _feed(spark, data_dir, ["changed_at", "loaded_at"])
    lag = micros_between(F.col("changed_at"), F.col("loaded_at"))
    return feed.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(lag > F.lit(DAY_MICROS)).alias("n_late"),
        F.max(whole_seconds_between(F.col("changed_at"), F.col("loaded_at"))).alias("max_lag_s"),
    )


def approx_distinct_updated_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load batch, the estimated number of distinct employee keys it touches (mergeable sketch per batch)."""
    feed = _feed(spark, data_dir, ["batch_id", "emp_id"])
    return feed.groupBy("batch_id").agg(distinct_estimate("emp_id").alias("n_keys_est"))


def approx_hot_update_keys(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Every employee key holding at least ``min_share`` of the feed, found in one pass with small memory.

    Each task tracks 10,000 keys; estimates are at most 0.035% of the row count too
    high, and keys below ``min_share - 0.035%`` are never reported.
    """
    feed = _feed(spark, data_dir, ["emp_id"])
    return frequent_keys(feed, "emp_id", min_share, capacity=10_000)


SALARY_HISTORY_SQL = """
WITH d AS (
    SELECT DISTINCT ON (update_id) update_id, emp_id, salary, changed_at, loaded_at FROM employee_update
    WHERE salary IS NOT NULL AND emp_id IN (SELECT emp_id FROM employee)
)
SELECT emp_id, row_number() OVER (PARTITION BY emp_id ORDER BY changed_at, loaded_at, update_id) AS version,
       salary, changed_at, update_id
FROM d
"""


def salary_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A numbered salary history per employee: versions 1, 2, ... in change order, one per distinct update."""
    # redeliveries are dropped first, so a shuffled key check leaves the rows partitioned by
    # emp_id, which is what the numbering window needs
    feed = (
        _feed(spark, data_dir, ["update_id", "emp_id", "salary", "changed_at", "loaded_at"])
        .filter(F.col("salary").isNotNull())
        .dropDuplicates(["update_id"])
        .join(employee_keys(spark, data_dir), "emp_id", "left_semi")
    )
    numbered = number_within_key(feed, ["emp_id"], ["changed_at", "loaded_at", "update_id"], "version")
    return numbered.select("emp_id", "version", "salary", "changed_at", "update_id")


SALARY_VALIDITY_SQL = """
WITH d AS (
    SELECT DISTINCT ON (update_id) update_id, emp_id, salary, changed_at, loaded_at FROM employee_update
    WHERE salary IS NOT NULL AND emp_id IN (SELECT emp_id FROM employee)
)
SELECT emp_id,
       row_number() OVER w AS version, salary, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(changed_at) OVER w IS NULL AS is_current
FROM d
WINDOW w AS (PARTITION BY emp_id ORDER BY changed_at, loaded_at, update_id)
"""


def salary_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary version of an employee with the interval it was valid: from its change to the next one.

    A type-2 history built from the numbered salary history: each version meets
    the next on ``(emp_id, version)``, an equi-join whose key spreads an employee
    with many versions over many tasks. The newest version is open (``valid_to``
    NULL, ``is_current`` TRUE).
    """
    versions = salary_history_versions(spark, data_dir)
    following = versions.select(
        "emp_id", (F.col("version") - 1).alias("version"), F.col("changed_at").alias("valid_to")
    )
    return versions.join(following, ["emp_id", "version"], "left").select(
        "emp_id",
        "version",
        "salary",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


FEED_SOURCE_SUMMARY_SQL = """
WITH k AS (SELECT DISTINCT emp_id FROM employee)
SELECT u.source, count(*) AS n_rows, count(DISTINCT u.update_id) AS n_updates,
       count(*) FILTER (WHERE u.emp_id IS NULL) AS n_null_key,
       count(*) FILTER (WHERE u.emp_id IS NOT NULL AND k.emp_id IS NULL) AS n_unknown_key,
       count(*) FILTER (WHERE u.salary IS NOT NULL) AS n_salary,
       count(*) FILTER (WHERE u.name IS NOT NULL) AS n_name,
       count(*) FILTER (WHERE u.department IS NOT NULL) AS n_department,
       min(u.changed_at) AS first_change, max(u.loaded_at) AS last_load
FROM employee_update u LEFT JOIN k ON u.emp_id = k.emp_id
GROUP BY u.source
"""


def feed_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed source: rows, distinct updates, unusable keys, values carried per column, time span.

    The known-key flag comes from a join with the distinct employee keys; with
    the skewed feed on the preserved side, adaptive execution can split it.
    """
    known = employee_keys(spark, data_dir).withColumn("known", F.lit(True))
    rows = _feed(spark, data_dir, ["source", "update_id", "emp_id", "salary", "name", "department", "changed_at", "loaded_at"])
    joined = rows.join(known, "emp_id", "left")
    return joined.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("update_id").alias("n_updates"),
        F.count_if(F.col("emp_id").isNull()).alias("n_null_key"),
        F.count_if(F.col("emp_id").isNotNull() & F.col("known").isNull()).alias("n_unknown_key"),
        F.count("salary").alias("n_salary"),
        F.count("name").alias("n_name"),
        F.count("department").alias("n_department"),
        F.min("changed_at").alias("first_change"),
        F.max("loaded_at").alias("last_load"),
    )
