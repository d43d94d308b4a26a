"""Inputs as they are stored: table layouts, JSON bodies and time zones."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from officeflow.operators import rates as RT
from officeflow.operators import snapshots as S
from officeflow.plans import conversion, rates, snapshots
from officeflow.sources import tables
from officeflow.streaming import autosave, conversions, intake
from officeflow.streaming import rates as stream_rates


@pytest.fixture(scope="module")
def as_folders(spark, small, tmp_path_factory):
    """The smallest tables, each a folder of part files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("staff", "staff_forms", "rate_feed", "amount_edits", "canvas_saves"):
        tables.read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [
    autosave.stream_autosave, conversions.stream_conversions, conversions.stream_history,
    intake.stream_staff_intake, stream_rates.stream_rate_resolution])
def test_streams_read_files_and_folders_alike(spark, small, as_folders, job):
    one, many = (sorted(map(repr, job(spark, d).collect())) for d in (small, as_folders))
    assert one and one == many


def test_restart_prices_at_rates_landed_since(spark, scratch):
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def land(name, rows):
        spark.createDataFrame(rows, tables.SCHEMAS[name]).write.mode("append").parquet(f"{source}/{name}.parquet")

    land("rate_feed", [(1, dt.datetime(2024, 1, 1), 200, '{"rates":{"USD":0.5,"EUR":0.5}}')])
    land("amount_edits", [(1, 1, dt.datetime(2024, 1, 2), "USD", "1")])
    conversions.stream_conversions(spark, source, out)
    land("rate_feed", [(2, dt.datetime(2024, 1, 3), 200, '{"rates":{"USD":0.1,"EUR":0.5}}')])
    land("amount_edits", [(2, 1, dt.datetime(2024, 1, 4), "USD", "1")])
    got = {r["request_id"]: r["rub"] for r in conversions.stream_conversions(spark, source, out).collect()}
    assert got == {1: 2.0, 2: 10.0}
    volume = {(str(r["day"]), r["currency"], r["conversions"], r["rub_total"])
              for r in conversion.conversion_volume_by_day(spark, source).collect()}
    assert volume == {("2024-01-02", "USD", 1, 2.0), ("2024-01-04", "USD", 1, 10.0)}


def test_json_is_taken_as_a_whole(spark):
    good = '{"rates":{"USD":0.1,"EUR":0.2}}'
    bodies = {good: True, good + " trailing": False, good + "]": False, good[:-1]: False, f"[{good}]": False,
              '{"rates":{"USD":9,"USD":0.1,"EUR":0.2}}': True, '{"rates":{"USD":"0.1","EUR":0.2}}': False,
              good + "," + good: False, "\n " + good + " \n": True, "": False}
    feed = spark.createDataFrame([(i, None, 200, b) for i, b in enumerate(bodies)], tables.RATE_FEED)
    got = {r["fetch_id"]: (r["valid"], r["usd_quote"]) for r in RT.ingest(feed).collect()}
    assert got == {i: (ok, 0.1 if ok else None) for i, ok in enumerate(bodies.values())}


def test_snapshot_names_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    saves = spark.createDataFrame([(1, 1, dt.datetime(2025, 3, 9, 2, 30, 0, 500), "manual", b"x", None, None)],
                                  tables.CANVAS_SAVES)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = S.sidecar_json(S.catalog(S.versioned(saves))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row["meta_name"] == "drawing_20250309_023000_meta.json"
    assert '"created_at":"2025-03-09T02:30:00.000500"' in row["body"]


def test_snapshot_jobs_store_what_they_return(spark, small, scratch):
    for job, parts in ((snapshots.versioned_snapshots, ("files", "errors")),
                       (snapshots.latest_snapshot, ("files",)), (snapshots.snapshot_catalog, ("sidecars",))):
        folder = os.path.join(scratch, job.__name__)
        rows = job(spark, small, folder).count()
        assert rows and spark.read.parquet(f"{folder}/{parts[0]}").count() == rows
        assert all(os.path.isdir(f"{folder}/{p}") for p in parts)
    plan = snapshots.snapshot_catalog(spark, small, os.path.join(scratch, "plan")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert all("content" not in line for line in plan.splitlines() if "HashAggregate" in line)


def test_rejected_texts_can_be_read_back(spark, small, scratch):
    for job, table, key, text, flag in (
            (rates.rate_feed_ingest, "rate_feed", "fetch_id", "payload", "valid"),
            (rates.rate_cache_read, "json_files", "file_id", "body", "accepted")):
        rejected = {r[key] for r in job(spark, small, f"{scratch}/{table}").where(f"not {flag}").collect()}
        raw = {r[key]: r[text] for r in tables.read_table(spark, small, table).collect()}
        kept = {r[key]: r[text] for r in spark.read.parquet(f"{scratch}/{table}").collect()}
        assert rejected and kept == {k: raw[k] for k in rejected}
