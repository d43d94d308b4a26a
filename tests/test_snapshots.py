"""Keep-latest and versioned snapshot rules, outcomes and sidecar loading."""

from __future__ import annotations

import datetime as dt

from officeflow import config
from officeflow.operators import snapshots as S
from officeflow.sources import tables

T0 = dt.datetime(2025, 12, 7, 23, 35, 32)


def saves(spark, rows):
    return spark.createDataFrame(rows, tables.CANVAS_SAVES)


def test_same_second_manual_saves_keep_the_last(spark):
    df = saves(spark, [(1, 7, T0.replace(microsecond=100000), "manual", b"a", None, None),
                       (2, 7, T0.replace(microsecond=900000), "manual", b"bb", 800, 600),
                       (3, 7, T0.replace(microsecond=950000), "manual", None, None, None)])
    kept = S.versioned(df).collect()
    assert [(r["file_name"], r["save_id"], r["file_size"]) for r in kept] == \
        [("drawing_20251207_233532.png", 2, 2)]
    assert [r["save_id"] for r in S.rejected_manual(df).collect()] == [3]
    outcomes = {r["save_id"]: r["outcome"] for r in S.save_outcomes(df).collect()}
    assert outcomes == {1: "superseded", 2: "stored", 3: "rejected"}


def test_autosave_skips_empty_saves(spark):
    df = saves(spark, [(1, 7, T0, "auto", b"a", None, None),
                       (2, 7, T0 + dt.timedelta(seconds=30), "auto", b"bb", None, None),
                       (3, 7, T0 + dt.timedelta(seconds=60), "auto", None, None, None),
                       (4, 7, T0 + dt.timedelta(seconds=90), "auto", b"", None, None)])
    kept = S.latest(df).collect()
    assert [(r["file_name"], r["save_id"]) for r in kept] == [(config.AUTOSAVE_FILE, 2)]
    cat = S.catalog(S.stored_files(df)).first()
    assert (cat["meta_name"], cat["width"], cat["height"], cat["file_size"]) == \
        ("autosave_backup_meta.json", 1024, 768, 2)
    outcomes = {r["save_id"]: r["outcome"] for r in S.save_outcomes(df).collect()}
    assert outcomes == {1: "superseded", 2: "stored", 3: "skipped", 4: "skipped"}


def test_sidecar_loading(spark):
    # Made-up sidecar bodies, including the two recorded layouts and broken ones.
    bodies = [
        '{\n  "image_path": "/d/autosave_backup.png",\n  "width": 1024,\n  "height": 768,\n'
        '  "created_at": "2025-12-08T00:47:42.122557",\n  "file_size": 4909\n}',
        '{"image_path": "/d/a.png", "width": 1024, "height": 768, "created_at": "2025-12-07T23:35:32", '
        '"file_size": 0}',
        '{"image_path": "/d/a.png", "width": "1024", "height": 768, "created_at": "2025-12-07T23:35:32", '
        '"file_size": 1}',
        '{"image_path": "/d/a.png", "width": 1024.0, "height": 768, "created_at": "2025-12-07T23:35:32", '
        '"file_size": 1}',
        '{"image_path": null, "width": 1, "height": 1, "created_at": "2025-12-07T23:35:32", "file_size": 1}',
        '{"image_path": "/d/a.png", "width": 1, "height": 1, "created_at": "2025-12-07 23:35:32", '
        '"file_size": 1}',
        '{"image_path": "/d/a.png", "width": 1',
        ""]
    files = spark.createDataFrame([(i, f"/d/f{i}_meta.json", T0, b) for i, b in enumerate(bodies)],
                                  tables.JSON_FILES)
    got = {r["file_id"]: r for r in S.load_sidecars(files).collect()}
    assert [got[i]["accepted"] for i in range(len(bodies))] == \
        [True, True, False, False, False, False, False, False]
    assert got[0]["created_at"] == dt.datetime(2025, 12, 8, 0, 47, 42, 122557)
    assert got[0]["file_size"] == 4909 and got[1]["file_size"] == 0
    assert S.sidecar_json(S.catalog(S.latest(saves(spark, [(1, 7, T0, "auto", b"abc", None, None)])))) \
        .first()["body"] == ('{"image_path":"autosave_backup.png","width":1024,"height":768,'
                             '"created_at":"2025-12-07T23:35:32","file_size":3}')
