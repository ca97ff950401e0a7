"""Approximate jobs against exact answers computed in DuckDB, within their stated bounds."""

from __future__ import annotations

import math
import os

import pytest

from oracle import duckdb_rows
from tablemend.plans import employee, feed


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_salary_percentiles_are_present_values_at_nearly_the_exact_ranks(spark, data_dir):
    got = {r.department: r for r in employee.approx_salary_percentiles(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        data_dir,
        f"SELECT department, list(salary ORDER BY salary) FROM ({employee.LATEST_CHANGE_PATCH_SQL}) "
        "WHERE salary IS NOT NULL GROUP BY department",
    )
    assert set(got) == {d for d, _ in rows}
    for department, values in rows:
        n = len(values)
        row = got[department]
        assert row.n == n
        for p, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (department, p, value)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_keys_per_batch(spark, data_dir):
    got = {r.batch_id: r.n_keys_est for r in feed.approx_distinct_updated_employees(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        data_dir, "SELECT batch_id, count(DISTINCT emp_id) FROM employee_update GROUP BY batch_id"
    )
    assert set(got) == {b for b, _ in rows}
    for batch, exact in rows:
        if exact < 100:
            assert got[batch] == exact
        else:
            assert abs(got[batch] - exact) <= 0.05 * exact


def test_hot_keys_in_one_pass(spark, data_dir):
    got = {r.emp_id: r.n_est for r in feed.approx_hot_update_keys(spark, data_dir).collect()}
    _, rows = duckdb_rows(data_dir, "SELECT emp_id, count(*) FROM employee_update WHERE emp_id IS NOT NULL GROUP BY 1")
    (total,) = duckdb_rows(data_dir, "SELECT count(*) FROM employee_update")[1][0]
    exact = dict(rows)
    for key, n in exact.items():
        if n >= 0.01 * total:
            assert key in got
        if n < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total
