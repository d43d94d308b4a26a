"""Property tests: counts add up, the history rule holds, partitioning does not change results."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from officeflow.operators import history as H
from officeflow.operators import register as R
from officeflow.sources import tables

FAST = settings(max_examples=12, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture])

salaries = st.one_of(st.none(), st.floats(-1e6, 1e10, allow_nan=False),
                     st.sampled_from([70000.0, 85000.0, 69999.99, 0.0]))
departments = st.one_of(st.none(), st.sampled_from(["IT", "it", "IT ", "", "Ops", "h%r"]))


@FAST
@given(st.lists(st.tuples(departments, salaries), min_size=1, max_size=40))
def test_counts_add_up(spark, rows):
    data = [(i + 1, f"n{i}", None, d, s, None) for i, (d, s) in enumerate(rows)]
    staff = spark.createDataFrame(data, tables.STAFF)
    counts = R.band_counts(staff).first()
    assert counts["high_count"] + counts["medium_count"] + counts["low_count"] == len(rows)
    report = R.department_report(staff).collect()
    assert sum(r["total_employees"] for r in report) == len(rows)
    assert [r["rank"] for r in report] == list(range(1, len(report) + 1))
    again = R.department_report(staff.repartition(7)).collect()
    # A mean's last bits depend on summation order, which partitioning changes.
    assert [tuple(r)[:5] for r in again] == [tuple(r)[:5] for r in report]
    for a, b in zip(again, report):
        assert (a["avg_salary"] is None and b["avg_salary"] is None) or \
            math.isclose(a["avg_salary"], b["avg_salary"], rel_tol=1e-12)


@FAST
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from("abcdefgh")), max_size=80),
       st.integers(1, 5))
def test_history_rule(spark, events, cap):
    rows = [(s, i, i, e) for i, (s, e) in enumerate(events)]
    df = spark.createDataFrame(rows, "session_id bigint, ts bigint, request_id bigint, entry string")
    got: dict = {}
    for r in H.session_histories(df, cap=cap, partitions=3).orderBy("session_id", "position").collect():
        got.setdefault(r["session_id"], []).append(r["entry"])
    expected = {}
    for s in sorted({s for s, _ in events}):
        expected[s] = H.fold_entries([e for t, e in events if t == s], cap=cap)
    assert got == expected
    for s, entries in got.items():
        assert len(entries) <= cap and len(set(entries)) == len(entries)
        assert [e for t, e in events if t == s][-1] in entries
