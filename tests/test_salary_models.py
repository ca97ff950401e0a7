"""Peer models: held-out accuracy of imputation, and flags on hand-made changes."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablemend.plans.salary_models import fit_peer_model, predict_peer_salary, score_salary_changes
from tablemend.sources.tables import read_named

COLS = ["emp_id", "salary", "grade", "title", "department", "country", "location"]


def _held_out_errors(known):
    held_out = F.pmod(F.xxhash64("emp_id"), F.lit(5)) == 0
    train, test = known.filter(~held_out), known.filter(held_out)
    predicted = predict_peer_salary(fit_peer_model(train), test).collect()
    assert len(predicted) == test.count() and all(r.predicted_salary is not None for r in predicted)
    median = train.agg(F.percentile_approx("salary", 0.5)).first()[0]
    model_error = sum(abs(r.salary - r.predicted_salary) for r in predicted) / len(predicted)
    baseline_error = sum(abs(r.salary - median) for r in predicted) / len(predicted)
    return model_error, baseline_error


def test_imputation_learns_salaries_that_depend_on_peers(spark):
    # made-up employees: salary follows grade and department, plus noise
    rnd = random.Random(11)
    depts = {"sales": 0, "legal": 25_000, "research": 10_000}
    rows = []
    for i in range(3000):
        grade, dept = rnd.randrange(1, 9), rnd.choice(list(depts))
        salary = 30_000 + 8_000 * grade + depts[dept] + rnd.randrange(-4_000, 4_000)
        rows.append((f"E{i}", salary, grade, rnd.choice(["Rep", "Lead"]), dept.upper() if i % 3 else f" {dept} ", "US", "X"))
    df = spark.createDataFrame(
        rows, "emp_id string, salary int, grade int, title string, department string, country string, location string"
    )
    model_error, baseline_error = _held_out_errors(df)
    assert model_error < 0.3 * baseline_error


def test_imputation_on_the_employee_table_is_no_worse_than_the_overall_median(spark, sf001):
    employee = read_named(spark, sf001, "employee", COLS)
    model_error, baseline_error = _held_out_errors(employee.filter(F.col("salary") > 0))
    assert model_error <= 1.02 * baseline_error


def test_flags_on_made_up_changes(spark):
    # made-up employees and salary changes for this test
    employees = spark.createDataFrame(
        [(f"E{i}", 40_000 + 1_000 * i, 3, "Sales", "Rep", "US", "X") for i in range(40)]
        + [("E99", 60_000, 3, " sales ", "Rep", "US", "X")],
        "emp_id string, salary int, grade int, department string, title string, country string, location string",
    )
    changes = spark.createDataFrame(
        [(1, "E1", 52_000), (2, "E2", 420_000), (3, "E3", 0), (4, "E99", 63_000), (5, "E4", 4_400)],
        "update_id long, emp_id string, salary long",
    )
    got = {r.update_id: r for r in score_salary_changes(changes, employees).collect()}
    assert not got[1].flagged and not got[4].flagged
    assert got[2].flagged and "digit_slip" in got[2].reasons and got[2].score >= 1
    assert "non_positive" in got[3].reasons and got[3].score == 10.0
    assert "digit_slip" in got[5].reasons


def test_a_key_stored_twice_is_compared_with_peers_of_one_of_its_rows(spark):
    # made-up employees: E0 is in sales with grade 1 and in law with grade 9, and nobody is in sales with grade 9
    rows = [("E0", 50_000, 1, "Sales"), ("E0", 70_000, 9, "Law")]
    rows += [(f"S{i}", 50_000 + 100 * i, 1, "Sales") for i in range(9)] + [(f"L{i}", 90_000 + 100 * i, 9, "Law") for i in range(9)]
    employees = spark.createDataFrame(rows, "emp_id string, salary int, grade int, department string")
    employees = employees.selectExpr("*", "'Rep' title", "'US' country", "'X' location")
    changes = spark.createDataFrame([(1, "E0", 60_000)], "update_id long, emp_id string, salary long")
    (row,) = score_salary_changes(changes, employees).collect()
    assert row.current_salary == 60_000 and 50_000 <= row.peer_median < 51_000


def test_flags_match_a_brute_force_of_the_ratio_rules(spark, sf001):
    import math

    import pandas as pd

    from tablemend.plans.salary_models import DIGIT_SLIP_TOLERANCE, JUMP_FACTOR, flag_unusual_salary_updates

    got = flag_unusual_salary_updates(spark, sf001).toPandas().set_index("update_id")
    emp = pd.read_parquet(f"{sf001}/employee.parquet", columns=["emp_id", "salary"])
    feed = pd.read_parquet(f"{sf001}/employee_update.parquet", columns=["update_id", "emp_id", "salary"])
    feed = feed[feed.salary.notna() & feed.emp_id.isin(set(emp.emp_id))].drop_duplicates("update_id")
    positive = emp[emp.salary > 0].drop_duplicates(["emp_id", "salary"])
    current = positive.groupby("emp_id").salary.mean()
    assert set(got.index) == set(feed.update_id)
    for row in feed.itertuples():
        out = got.loc[row.update_id]
        cur = current.get(row.emp_id)
        reasons = set(out.reasons)
        assert ("non_positive" in reasons) == (row.salary <= 0)
        if cur is None or row.salary <= 0:
            continue
        ratio = row.salary / cur
        assert math.isclose(out.ratio, ratio, rel_tol=1e-9)
        assert ("jump" in reasons) == (abs(math.log2(ratio)) >= math.log2(JUMP_FACTOR))
        assert ("digit_slip" in reasons) == (abs(abs(math.log10(ratio)) - 1) <= DIGIT_SLIP_TOLERANCE)
