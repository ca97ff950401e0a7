"""Properties of keyed updates with unique update keys, on generated inputs."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablemend.operators.update import apply_updates, patch_sql

KEYS = st.sampled_from(["a", "b", "c", "d", "e", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))
TARGETS = st.lists(st.tuples(KEYS, VALUES, VALUES), max_size=8)
UPDATES = st.dictionaries(st.sampled_from(["a", "b", "c", "x"]), st.tuples(VALUES, VALUES), max_size=4)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, target, updates):
    t = spark.createDataFrame(target, "k string, p int, q int")
    u = spark.createDataFrame([(k, a, b) for k, (a, b) in updates.items()], "k string, p int, q int")
    return t, u


def _rows(df):
    return Counter(map(tuple, df.collect()))


@SETTINGS
@given(target=TARGETS, updates=UPDATES)
def test_schema_and_row_count_are_kept_and_modes_are_idempotent(spark, target, updates):
    t, u = _frames(spark, target, updates)
    for mode in ("patch", "fill", "replace"):
        once = apply_updates(t, u, ["k"], ["p", "q"], mode=mode)
        assert once.schema.simpleString() == t.schema.simpleString()
        assert once.count() == len(target)
        twice = apply_updates(once, u, ["k"], ["p", "q"], mode=mode)
        assert _rows(twice) == _rows(once)


@SETTINGS
@given(target=TARGETS, updates=UPDATES)
def test_fill_never_changes_a_present_value(spark, target, updates):
    t, u = _frames(spark, target, updates)
    before = Counter((k, p) for k, p, _ in target if p is not None)
    after = Counter((r.k, r.p) for r in apply_updates(t, u, ["k"], ["p"], mode="fill").collect())
    assert all(after[key] >= n for key, n in before.items())


@SETTINGS
@given(target=TARGETS, updates=UPDATES)
def test_sql_form_equals_dataframe_form(spark, target, updates):
    t, u = _frames(spark, target, updates)
    for mode in ("patch", "fill", "replace"):
        assert _rows(patch_sql(t, u, ["k"], ["p", "q"], mode=mode)) == _rows(apply_updates(t, u, ["k"], ["p", "q"], mode=mode))
