"""One register through its whole life, and the reports over it."""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from officeflow.operators import intake as I
from officeflow.operators import register as R
from officeflow.plans import register as PR
from officeflow.sources import tables
from officeflow.streaming.intake import intake_stream


def forms(spark, first, n):
    # Made-up submissions; every third has an unreadable salary.
    return spark.createDataFrame(
        [(i, dt.datetime(2024, 2, 1, 0, i % 60), f"N{i}", "P", "D", "12x" if i % 3 == 0 else str(i), "soon")
         for i in range(first, first + n)], tables.STAFF_FORMS)


def removals(spark, *ids):
    return spark.createDataFrame([(i, dt.datetime(2024, 1, 1), i) for i in ids], tables.STAFF_REMOVALS)


def test_every_writer_shares_rows_and_last_id(spark, scratch):
    v1, v2, v3 = (os.path.join(scratch, v) for v in ("v1", "v2", "v3"))
    quarantine = os.path.join(scratch, "q")
    assert I.bootstrap(spark, v1).count() == 10
    I.apply_removals(spark, v1, removals(spark, 10), v2)
    I.apply_removals(spark, v2, removals(spark, 9), v3)
    assert I.read_last_id(spark, v3) == 10

    first = forms(spark, 100, 9)
    assert sorted(r["id"] for r in I.intake(spark, first, v3, None, quarantine).collect()) == list(range(11, 17))
    assert I.intake(spark, first, v3, None, quarantine).count() == 6  # nothing new
    typed = {r["submission_id"]: r for r in spark.read.parquet(quarantine).collect()}
    assert set(typed) == {102, 105, 108} and typed[102]["salary"] == "12x" and typed[102]["submitted_at"]

    source = os.path.join(scratch, "landing")
    forms(spark, 200, 6).write.parquet(os.path.join(source, "staff_forms.parquet"))
    got = intake_stream(spark, source, v3, I.read_register(spark, v3))
    assert sorted(r["id"] for r in got.collect()) == list(range(11, 21))
    ids = [r["id"] for r in I.read_register(spark, v3).collect()]
    assert sorted(ids) == [*range(1, 9), *range(11, 21)]

    v4 = os.path.join(scratch, "v4")
    I.apply_removals(spark, v3, removals(spark, 11, 20), v4)
    I.intake(spark, first, v4, None, quarantine)  # removed people do not come back
    assert I.read_register(spark, v4).count() == 16
    assert I.read_last_id(spark, v4) == 20


def test_salary_history_reads_both_date_forms(spark):
    rows = [(1, "a", None, "D", 10.0, "2024-02-29"), (2, "b", None, "D", None, " 01.03.2024 "),
            (3, "c", None, "D", 5.0, "2023-02-29"), (4, "d", None, None, 7.0, "soon")]
    got = R.salary_history(spark.createDataFrame(rows, tables.STAFF)).collect()
    assert {tuple(r) for r in got} == {("D", 2024, 2, 10.0), ("D", None, 1, 5.0), (None, None, 1, 7.0)}


def replay(staff, forms, removals):
    """The register after all events, applied one by one."""
    held, last = {r["id"]: tuple(r) for r in staff}, max(r["id"] for r in staff)
    events = [(f["submitted_at"], 0, f["submission_id"], f) for f in forms]
    events += [(r["requested_at"], 1, r["removal_id"], r) for r in removals]
    for _, kind, _, event in sorted(events, key=lambda e: e[:3]):
        if kind:
            held.pop(event["staff_id"], None)
        elif event["accepted"]:
            last += 1
            held[last] = (last, *(event[c] for c in I.FORM_FIELDS))
    return set(held.values())


def test_upkeep_equals_replay_also_when_run_twice(spark, small, scratch):
    staff = tables.read_table(spark, small, "staff")
    asked = tables.read_table(spark, small, "staff_removals")
    first = I.largest_id(staff)
    # Made-up requests around the time of submissions, for ids that these will get.
    times = [r[0] for r in tables.read_distinct(spark, small, "staff_forms").select("submitted_at")
             .orderBy("submitted_at").collect()]
    more = [(10_000 + i, times[i * 7 % len(times)], first + 1 + i % 40) for i in range(80)]
    asked = asked.unionByName(spark.createDataFrame(more, tables.STAFF_REMOVALS))
    forms = tables.read_distinct(spark, small, "staff_forms")
    expected = replay(staff.collect(), I.validate_submissions(forms).collect(), asked.collect())
    register, quarantine = os.path.join(scratch, "r"), os.path.join(scratch, "q")
    I.bootstrap(spark, register, staff)
    for _ in range(2):
        got = I.upkeep(spark, forms, asked, register, quarantine).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    added = [e["rows"] for e in I.writes(spark, register) if e["action"] == "rows"]
    assert len(added) == 3 and added[2] == 0 and sum(added) > len(expected)


def test_writers_at_the_same_time_repeat_nothing(spark, small, scratch):
    register = os.path.join(scratch, "r")
    got = PR.shared_register(spark, small, register).collect()
    accepted = {r[0] for r in I.validate_submissions(tables.read_distinct(spark, small, "staff_forms"))
                .where("accepted").select("submission_id").collect()}
    staff = tables.read_table(spark, small, "staff")
    removed = {r["staff_id"] for r in tables.read_table(spark, small, "staff_removals").collect()}
    started = [r["id"] for r in staff.collect()]
    assert sorted(r["source_id"] for r in got if r["source"] == "form") == sorted(accepted)
    assert sorted(r["id"] for r in got if r["source"] == "start") == sorted(set(started) - removed)
    assert len({r["id"] for r in got}) == len(got)
    assert min(r["id"] for r in got if r["source"] == "form") > max(started)
    rejects = [r[0] for r in spark.read.parquet(register + "/quarantine").select("submission_id").collect()]
    assert len(rejects) == len(set(rejects)) > 0
    again = PR.shared_register(spark, small, register).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_interleaved_writers_never_share_an_id(spark, scratch):
    register = os.path.join(scratch, "r")
    I.bootstrap(spark, register)
    with ThreadPoolExecutor(4) as pool:
        starts = list(pool.map(lambda i: I.issue_ids(spark, register, 5, f"w{i}"), range(12)))
    assert sorted(starts) == list(range(10, 70, 5))
    assert I.issue_ids(spark, register, 5, "w3") == starts[3]


def test_emptied_register_is_not_filled_with_old_rows(spark, scratch):
    register, emptied = os.path.join(scratch, "r"), os.path.join(scratch, "e")
    base = I.bootstrap(spark, register)
    I.apply_removals(spark, register, removals(spark, *range(1, 11)), emptied)
    got = I.intake(spark, forms(spark, 1, 2), emptied, base, os.path.join(scratch, "q"))
    assert [r["id"] for r in got.collect()] == [11, 12]
    assert I.read_register(spark, emptied).count() == 2
