"""Streaming jobs equal their batch versions across several files and a restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from officeflow.operators import conversion as C
from officeflow.operators import history as H
from officeflow.operators import rates as RT
from officeflow.operators import snapshots as S
from officeflow.plans.compare import differences
from officeflow.sources import tables
from officeflow.streaming import autosave, conversions, intake
from officeflow.streaming import rates as stream_rates


def split_table(src: str, name: str, dest: str, parts: int, key: str, copies: int = 5) -> None:
    """Write table ``name`` as ``parts`` files in key order, re-delivering a few rows at the end."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet")).sort_by(key)
    n = table.num_rows
    step = max(1, n // parts)
    for i in range(parts):
        chunk = table.slice(i * step, step if i < parts - 1 else n - i * step)
        pq.write_table(chunk, os.path.join(dest, f"{name}_{i:03d}.parquet"))
    pq.write_table(table.slice(0, copies), os.path.join(dest, f"{name}_{parts:03d}.parquet"))


def move_later(dest: str, name: str, first_run_parts: int, staging: str) -> list[str]:
    later = sorted(f for f in os.listdir(dest) if f.startswith(name))[first_run_parts:]
    for f in later:
        os.rename(os.path.join(dest, f), os.path.join(staging, f))
    return later


def restore(staging: str, dest: str, files: list[str]) -> None:
    for f in files:
        os.rename(os.path.join(staging, f), os.path.join(dest, f))


@pytest.fixture()
def folders(scratch):
    src = os.path.join(scratch, "in")
    staging = os.path.join(scratch, "later")
    os.makedirs(src)
    os.makedirs(staging)
    return src, staging, os.path.join(scratch, "out")


def test_stream_conversions_and_history_equal_batch(spark, medium, folders):
    src, staging, out = folders
    split_table(medium, "amount_edits", src, 4, "request_id")
    later = move_later(src, "amount_edits", 2, staging)
    resolved = RT.resolve(RT.ingest(tables.read_distinct(spark, medium, "rate_feed")))
    conversions.conversions(spark, src, lambda: resolved, out, max_files_per_trigger=1)
    restore(staging, src, later)
    got = conversions.conversions(spark, src, lambda: resolved, out, max_files_per_trigger=1)
    batch = C.convert_asof(tables.read_distinct(spark, medium, "amount_edits"), resolved)
    assert differences(got.toPandas(), batch.toPandas()) == []
    hist = conversions.histories(spark, os.path.join(out, "converted"), os.path.join(out, "h"))
    expected = H.history_of_conversions(batch, order=("request_id",))
    assert differences(hist.toPandas(), expected.toPandas()) == []


def test_history_stream_splits_crowded_sessions(spark, scratch, monkeypatch):
    # Made-up amounts: session 1 has most rows and few different amounts, 3 comes once, and copies come again.
    monkeypatch.setattr(conversions, "ALL_EVERY", 2)
    rows = [(i, 3 if i == 5 else 1 + (i % 10 == 0), float(i * i % 37 if i % 3 else i % 11)) for i in range(1600)]
    for batch in range(4):
        part = rows[batch * 400:batch * 400 + 400] + rows[max(0, batch * 400 - 30):batch * 400]
        spark.createDataFrame(part, "request_id bigint, session_id bigint, usd double") \
            .selectExpr("*", "true as valid", "usd as eur", "usd as rub").coalesce(1) \
            .write.parquet(f"{scratch}/in/batch={batch}")
    got = conversions.histories(spark, f"{scratch}/in", f"{scratch}/out", cap=7, max_files_per_trigger=1, crowded=100)
    lists = {}
    for r in got.orderBy("session_id", "position").collect():
        lists.setdefault(r["session_id"], []).append(r["entry"])
    assert lists == {s: H.fold_entries([f"USD: {x:.2f} → EUR: {x:.2f} → RUB: {x:.2f}" for _, of, x in rows if of == s], 7)
                     for s in (1, 2, 3)}


def test_stream_rates_equal_landing_order_resolution(spark, medium, folders):
    src, staging, out = folders
    split_table(medium, "rate_feed", src, 3, "fetch_id", copies=3)
    got = stream_rates.resolutions(spark, src, out, max_files_per_trigger=1)
    batch = RT.resolve(RT.ingest(tables.read_distinct(spark, medium, "rate_feed")), ("fetch_id",))
    assert differences(got.toPandas(), batch.toPandas()) == []


def test_rate_periods_do_not_depend_on_landing_order(spark, scratch):
    # Made-up responses, landed out of order; two share a time, and late ones split earlier periods.
    good = '{"rates": {"USD": %s, "EUR": 0.01}}'
    times = [(5, "x"), (9, good % 0.02), (7, None), (9, "late copy of the time"), (6, good % 0.04), (3, "x"), (8, "x"),
             (4, good % 0.05), (12, "x"), (10, "x"), (1, None)]
    rows = [(i, dt.datetime(2024, 1, t), 200, body) for i, (t, body) in enumerate(times)]
    whole = os.path.join(scratch, "whole")
    spark.createDataFrame(rows, tables.RATE_FEED).write.parquet(whole + "/rate_feed.parquet")
    expected = stream_rates.stream_rate_periods(spark, whole).toPandas()
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    for i in range(0, len(rows), 2):
        spark.createDataFrame(rows[i:i + 2] + rows[:1], tables.RATE_FEED).coalesce(1) \
            .write.parquet(f"{landing}/rate_feed_{i:02d}.parquet")
        got = stream_rates.stream_rate_periods(spark, landing, out)
    assert differences(got.toPandas(), expected) == []
    sources = {r["valid_from"] and r["valid_from"].day: r["source"] for r in got.collect()}
    assert sources == {None: "default", 1: "default", 3: "default", 4: "live", 5: "cache", 6: "live", 7: "cache",
                       8: "cache", 9: "cache", 10: "cache", 12: "cache"}


def test_stream_autosave_equals_latest(spark, medium, folders):
    src, staging, out = folders
    split_table(medium, "canvas_saves", src, 3, "save_id")
    later = move_later(src, "canvas_saves", 1, staging)
    once = {"availableNow": True}
    autosave.run_until_done(autosave.autosave(spark, src, out, once, max_files_per_trigger=1))
    restore(staging, src, later)
    autosave.run_until_done(autosave.autosave(spark, src, out, once, max_files_per_trigger=1))
    got = autosave.stored_autosaves(spark, out)
    latest = S.latest(tables.read_distinct(spark, medium, "canvas_saves"))
    expected = S.catalog(latest).join(latest.select("canvas_id", "save_id"), "canvas_id") \
        .selectExpr("canvas_id", "save_id", "created_at AS ts", "file_size", "width", "height")
    assert differences(got.toPandas(), expected.toPandas()) == []


def test_autosave_stores_only_changed_canvases(spark, folders):
    src, _, out = folders
    rows = [[(1, 1, 10, "a"), (2, 2, 10, "b")], [(3, 1, 11, "new"), (4, 2, 9, "late"), (2, 2, 10, "b")]]
    for i, saves in enumerate(rows):
        spark.createDataFrame([(s, c, str(m), t) for s, c, m, t in saves], "s bigint, c bigint, m string, t string") \
            .selectExpr("s as save_id", "c as canvas_id",
                        "cast('2024-01-01 10:' || lpad(m, 2, '0') || ':00' as timestamp_ntz) as ts",
                        "'auto' as kind", "cast(t as binary) as content", "cast(null as int) as width",
                        "cast(null as int) as height") \
            .write.parquet(f"{src}/canvas_saves_{i}.parquet")
        autosave.run_until_done(autosave.autosave(spark, src, out, {"availableNow": True}))
    stored = spark.read.parquet(f"{out}/store/v=1").collect()
    assert [(r["canvas_id"], bytes(r["content"])) for r in stored] == [(1, b"new")]
    assert spark.read.parquet(f"{out}/sidecars/v=1").count() == 1
    assert {r["canvas_id"]: r["save_id"] for r in autosave.stored_autosaves(spark, out).collect()} == {1: 3, 2: 2}


def test_stream_intake_gives_consecutive_unique_ids(spark, medium, folders):
    src, staging, out = folders
    split_table(medium, "staff_forms", src, 3, "submission_id")
    later = move_later(src, "staff_forms", 2, staging)
    staff = tables.read_table(spark, medium, "staff")
    intake.intake_stream(spark, src, out, staff, max_files_per_trigger=1)
    restore(staging, src, later)
    got = intake.intake_stream(spark, src, out, staff, max_files_per_trigger=1)
    from officeflow.operators.intake import largest_id, validate_submissions
    accepted = validate_submissions(tables.read_distinct(spark, medium, "staff_forms")).where("accepted")
    rows = got.collect()
    start = largest_id(staff)
    assert sorted(r["id"] for r in rows) == list(range(start + 1, start + accepted.count() + 1))
    assert sorted(r["submission_id"] for r in rows) == sorted(
        r["submission_id"] for r in accepted.collect())


def test_autosave_runs_on_a_timer_and_stops(spark, medium, folders):
    src, staging, out = folders
    split_table(medium, "canvas_saves", src, 2, "save_id")
    query = autosave.autosave(spark, src, out, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert not query.isActive
    expected = S.latest(tables.read_distinct(spark, medium, "canvas_saves")).count()
    assert autosave.stored_autosaves(spark, out).count() == expected
