"""Salary estimates from peers: impute missing salaries, and score incoming salary changes.

Both jobs describe a salary by its peers, employees sharing grade, title,
department, country and location. Peer groups are plain ``groupBy``
aggregations with mergeable quantile summaries (``percentile_approx``), so a
large group never lands whole in one task, and the per-row work is a join
against one small statistics row per group.

Text attributes are compared after trimming and lower-casing: the table holds
``' Sales '`` and ``'SALES'`` for the same department.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.sources.tables import read_named

#: Peer groups from most to least specific.
LEVELS: list[tuple[str, list[str]]] = [
    ("grade_title_department_country_location", ["grade", "title", "department", "country", "location"]),
    ("grade_title_department_country", ["grade", "title", "department", "country"]),
    ("grade_title_department", ["grade", "title", "department"]),
    ("grade_title", ["grade", "title"]),
    ("grade", ["grade"]),
]
FEATURES = ["grade", "title", "department", "country", "location"]


def normalized_features(df: DataFrame) -> DataFrame:
    """``df`` with the five features cleaned: trimmed, lower-cased text; grade as is."""
    out = df
    for c in ("title", "department", "country", "location"):
        out = out.withColumn(f"f_{c}", F.lower(F.trim(F.col(c))))
    return out.withColumn("f_grade", F.col("grade"))


#: Weight of the coarser estimate, counted in salaries: a group of this size counts half.
PRIOR_STRENGTH = 20.0


@dataclass
class PeerModel:
    """Median salary and support per peer group at every level, plus the overall median."""

    levels: list[tuple[str, list[str], DataFrame]]
    overall: DataFrame
    min_support: int
    prior_strength: float = PRIOR_STRENGTH


def fit_peer_model(
    train: DataFrame, min_support: int = 1, accuracy: int = 10_000, prior_strength: float = PRIOR_STRENGTH
) -> PeerModel:
    """Peer medians from rows with a positive salary (``salary`` plus the five features)."""
    rows = normalized_features(train).filter(F.col("salary").isNotNull() & (F.col("salary") > 0))
    levels = []
    for name, cols in LEVELS:
        keys = [f"f_{c}" for c in cols]
        stats = (
            rows.filter(_all_present(keys))
            .groupBy(*keys)
            .agg(
                F.percentile_approx("salary", 0.5, accuracy).alias(f"m_{name}"),
                F.count(F.lit(1)).alias(f"n_{name}"),
            )
            .filter(F.col(f"n_{name}") >= min_support)
        )
        levels.append((name, keys, stats))
    overall = rows.agg(
        F.percentile_approx("salary", 0.5, accuracy).alias("m_overall"), F.count(F.lit(1)).alias("n_overall")
    )
    return PeerModel(levels, overall, min_support, prior_strength)


def predict_peer_salary(model: PeerModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``predicted_salary`` (INT), ``basis`` (the finest peer level found) and ``support`` (its size).

    The estimate shrinks from coarse to fine: starting at the overall median,
    each level that has the row's group moves the estimate towards that group's
    median with weight ``n / (n + prior_strength)``. Large groups decide; small
    groups only nudge, so noise in small groups is not mistaken for signal.
    """
    out = normalized_features(rows)
    for name, keys, stats in model.levels:
        out = out.join(stats, keys, "left")
    # the overall median is one value: a scalar subquery, not a join
    out = out.withColumn("m_overall", model.overall.select("m_overall").scalar()).withColumn(
        "n_overall", model.overall.select("n_overall").scalar()
    )
    names = [name for name, _, _ in model.levels] + ["overall"]
    k = F.lit(float(model.prior_strength))
    prediction = F.col("m_overall").cast("double")
    for name in reversed([name for name, _, _ in model.levels]):
        m, n = F.col(f"m_{name}").cast("double"), F.col(f"n_{name}").cast("double")
        prediction = F.when(m.isNotNull(), (n * m + k * prediction) / (n + k)).otherwise(prediction)
    basis = F.coalesce(*[F.when(F.col(f"m_{n}").isNotNull(), F.lit(n)) for n in names])
    support = F.coalesce(*[F.col(f"n_{n}") for n in names])
    return out.select(
        *rows.columns,
        F.round(prediction).cast("int").alias("predicted_salary"),
        basis.alias("basis"),
        support.cast("bigint").alias("support"),
    )


def impute_missing_salary(spark: SparkSession, data_dir: str, min_support: int = 1) -> DataFrame:
    """A predicted salary for every employee row whose salary is NULL, from peers with a known salary.

    Output: ``emp_id``, the five features as stored, ``predicted_salary``, the
    peer level it came from and how many salaries that level's group holds.
    """
    employee = read_named(spark, data_dir, "employee", ["emp_id", "salary", *FEATURES])
    model = fit_peer_model(employee, min_support)
    missing = employee.filter(F.col("salary").isNull()).select("emp_id", *FEATURES)
    return predict_peer_salary(model, missing)


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- unusual salary changes

#: A change is flagged when the new salary is at least this factor away from the current one.
JUMP_FACTOR = 3.0
#: ... or further than this many robust standard deviations from the peer median.
PEER_Z_LIMIT = 4.0
#: ... or within this distance (in log10) of a factor of ten, a typical extra or missing digit.
DIGIT_SLIP_TOLERANCE = 0.05


def score_salary_changes(changes: DataFrame, employees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Score each change ``(update_id, emp_id, salary)`` against the employee's current salary and peers.

    * ``ratio``: new over current salary (current = mean of the key's distinct
      positive salaries; a key can be stored twice).
    * ``peer_z``: distance from the median of the employee's department and
      grade, in robust standard deviations (interquartile range / 1.349). Of a key
      stored twice, the row with the greater department, then grade, decides.
    * ``reasons``: ``non_positive``, ``digit_slip`` (about 10x or 0.1x),
      ``jump`` (3x or more either way), ``peer_outlier``; ``flagged`` if any.
    * ``score``: the largest of ``|log2 ratio|`` and ``|peer_z| / PEER_Z_LIMIT``
      (1 or more is unusual), or 10 for a non-positive salary.
    """
    emp = normalized_features(employees.select("emp_id", "salary", "grade", "department", "title", "country", "location"))
    # one row for each employee; department and grade come from the same row of theirs
    known = emp.groupBy("emp_id").agg(
        F.expr("avg(DISTINCT salary) FILTER (WHERE salary > 0)").alias("current_salary"),
        F.max(F.struct("f_department", "f_grade")).alias("group"),
    ).select("emp_id", "current_salary", "group.*")
    peers = (
        emp.filter(F.col("salary") > 0)
        .groupBy("f_department", "f_grade")
        .agg(F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy).alias("q"), F.count(F.lit(1)).alias("n_peers"))
        .select(
            "f_department",
            "f_grade",
            F.col("q")[1].cast("double").alias("peer_median"),
            ((F.col("q")[2] - F.col("q")[0]) / F.lit(1.349)).cast("double").alias("peer_scale"),
            "n_peers",
        )
    )
    scored = changes.join(known, "emp_id", "left").join(peers, ["f_department", "f_grade"], "left")
    salary = F.col("salary").cast("double")
    ratio = F.when(F.col("current_salary") > 0, salary / F.col("current_salary"))
    log_ratio = F.log2(ratio)
    peer_z = F.when(F.col("peer_scale") > 0, (salary - F.col("peer_median")) / F.col("peer_scale"))
    slip = F.abs(F.abs(F.log10(ratio)) - F.lit(1.0)) <= F.lit(DIGIT_SLIP_TOLERANCE)
    reasons = F.array_compact(
        F.array(
            F.when(salary <= 0, F.lit("non_positive")),
            F.when((salary > 0) & slip, F.lit("digit_slip")),
            F.when((salary > 0) & (F.abs(log_ratio) >= F.lit(math.log2(JUMP_FACTOR))), F.lit("jump")),
            F.when(F.abs(peer_z) > F.lit(PEER_Z_LIMIT), F.lit("peer_outlier")),
        )
    )
    score = F.when(salary <= 0, F.lit(10.0)).otherwise(
        F.greatest(F.coalesce(F.abs(log_ratio), F.lit(0.0)), F.coalesce(F.abs(peer_z) / F.lit(PEER_Z_LIMIT), F.lit(0.0)))
    )
    return scored.select(
        "update_id",
        "emp_id",
        "salary",
        F.col("current_salary").cast("double").alias("current_salary"),
        ratio.alias("ratio"),
        "peer_median",
        peer_z.alias("peer_z"),
        score.alias("score"),
        reasons.alias("reasons"),
        (F.size(reasons) > 0).alias("flagged"),
    )


def flag_unusual_salary_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct change-feed salary for a known employee, scored; likely entry errors are flagged."""
    employees = read_named(spark, data_dir, "employee", ["emp_id", "salary", *FEATURES])
    keys = employees.select("emp_id").distinct()
    changes = (
        read_named(spark, data_dir, "employee_update", ["update_id", "emp_id", "salary"])
        .filter(F.col("salary").isNotNull())
        .join(keys, "emp_id", "left_semi")
        .dropDuplicates(["update_id"])
    )
    return score_salary_changes(changes, employees)
