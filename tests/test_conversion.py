"""Conversions, the as-of rule and the bounded history, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import pytest

from officeflow.operators import conversion as C
from officeflow.operators import history as H
from officeflow.operators import rates as RT
from officeflow.plans import conversion as PC
from officeflow.sources import tables


def edits(spark, rows):
    return spark.createDataFrame(rows, tables.AMOUNT_EDITS)


def test_conversions_at_default_rates(spark):
    df = edits(spark, [(1, 1, dt.datetime(2024, 1, 1), "USD", "100"),
                       (2, 1, dt.datetime(2024, 1, 1), " eur", "100"),
                       (3, 1, dt.datetime(2024, 1, 1), "RUB", "1000"),
                       (4, 1, dt.datetime(2024, 1, 1), "usd", "-1e3"),
                       (5, 1, dt.datetime(2024, 1, 1), "US D", "1"),
                       (6, 1, dt.datetime(2024, 1, 1), "USD", "abc")])
    conv = C.display_texts(C.convert(df, 81.5, 94.0)).orderBy("request_id").collect()
    texts = [(r["usd_text"], r["eur_text"], r["rub_text"]) for r in conv]
    assert texts[:4] == [("100.00", "86.70", "8 150.00"), ("115.34", "100.00", "9 400.00"),
                         ("12.27", "10.64", "1 000.00"), ("-1 000.00", "-867.02", "-81 500.00")]
    assert texts[4:] == [(None, None, None), (None, None, None)]
    reasons = {r["request_id"]: r["reason"] for r in C.rejects(df).collect()}
    assert reasons == {5: "unknown_currency", 6: "bad_amount"}


def test_pick_source_and_reprice(spark):
    forms = spark.createDataFrame([(1, 1, dt.datetime(2024, 1, 1), "", "abc", "5"),
                                   (2, 1, dt.datetime(2024, 1, 1), "8 150.00", "1", "1"),
                                   (3, 1, dt.datetime(2024, 1, 1), None, "", " ")],
                                  tables.FORM_STATES)
    got = {r["form_id"]: r for r in C.reprice(forms, 81.5, 94.0).collect()}
    assert got[1]["source_currency"] == "EUR" and got[1]["usd"] is None
    assert got[2]["source_currency"] == "USD" and got[2]["amount"] is None
    assert got[3]["source_currency"] == "RUB" and got[3]["rub"] is None


def test_history_rule_examples():
    assert H.fold_entries(list("abaca"), cap=2) == ["c", "a"]
    seq = [str(i) for i in range(1, 22)] + ["1"]
    assert H.fold_entries(seq, cap=20) == [str(i) for i in range(3, 22)] + ["1"]


def test_history_fold_across_batches(spark):
    rows = [(s, i, i, e) for s in (1, 2) for i, e in enumerate("abacadaeaf" * 3)]
    df = spark.createDataFrame(rows, "session_id bigint, ts bigint, request_id bigint, entry string")
    got = H.session_histories(df.repartition(5), ("ts", "request_id"), cap=3, partitions=3)
    lists = {}
    for r in got.orderBy("session_id", "position").collect():
        lists.setdefault(r["session_id"], []).append(r["entry"])
    expected = H.fold_entries(list("abacadaeaf" * 3), cap=3)
    assert lists == {1: expected, 2: expected}


def _python_asof(edit_rows, resolved_rows):
    points = sorted(resolved_rows, key=lambda r: (r["fetched_at"], r["fetch_id"]))
    out = {}
    for e in edit_rows:
        chosen = None
        for p in points:
            if p["fetched_at"] <= e["ts"]:
                chosen = p
        out[e["request_id"]] = chosen
    return out


def test_asof_matches_brute_force(spark, medium):
    resolved = RT.resolve(RT.ingest(tables.read_distinct(spark, medium, "rate_feed"))).collect()
    sample = tables.read_distinct(spark, medium, "amount_edits")
    got = {r["request_id"]: r for r in C.convert_asof(sample, spark.createDataFrame(resolved)).collect()}
    expected = _python_asof(sample.select("request_id", "ts").collect(), [r.asDict() for r in resolved])
    assert len(got) == len(expected)
    for rid, point in expected.items():
        row = got[rid]
        if point is None:
            assert row["rate_source"] == "default" and row["rate_fetch_id"] is None
        else:
            assert row["rate_fetch_id"] == point["fetch_id"] and row["rate_source"] == point["source"]


def _parse(text):
    if text is None:
        return None
    s = text.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def test_amount_parsing_and_formatting_against_python(spark, medium):
    rows = PC.amount_formatting(spark, medium).collect()
    source = {r["request_id"]: r["amount_text"]
              for r in tables.read_distinct(spark, medium, "amount_edits").collect()}
    assert len(rows) == sum(1 for t in source.values() if _parse(t) is not None)
    for r in rows:
        v = _parse(source[r["request_id"]])
        assert r["amount"] == v or (v == 0 and r["amount"] == 0)
        assert r["plain"] == "%.2f" % v
        assert r["grouped"] == f"{v:,.2f}".replace(",", " ")


def test_history_and_job_against_python(spark, medium, scratch):
    job = PC.conversion_job(spark, medium, os.path.join(scratch, "conv"))
    priced = spark.read.parquet(os.path.join(scratch, "conv", "priced")).collect()
    grouped = {}
    for r in priced:
        if r["valid"]:
            entry = (f"USD: {r['usd']:,.2f} → EUR: {r['eur']:,.2f} → RUB: {r['rub']:,.2f}"
                     .replace(",", " "))
            grouped.setdefault(r["session_id"], []).append((r["ts"], r["request_id"], entry))
    expected = {s: H.fold_entries([e for _, _, e in sorted(v)]) for s, v in grouped.items()}
    got = {}
    for r in spark.read.parquet(os.path.join(scratch, "conv", "history")) \
            .orderBy("session_id", "position").collect():
        got.setdefault(r["session_id"], []).append(r["entry"])
    assert got == expected
    texts = {r["request_id"]: r for r in job.collect()}
    for r in priced[:2000]:
        t = texts[r["request_id"]]
        if r["valid"]:
            assert t["rub_text"] == f"{r['rub']:,.2f}".replace(",", " ")
        else:
            assert t["usd_text"] is None


@pytest.mark.parametrize("cap", [2, 20])
def test_session_in_pieces_equals_one_fold(spark, cap):
    pick = random.Random(cap)
    # A crowded session whose entries repeat a lot, one with long runs of a few entries, and small ones.
    rows = [(1, i, f"e{int(pick.paretovariate(0.6)) % 60}") for i in range(3000)]
    rows += [(2, i, f"e{i // 700 * 2 + i % 2}") for i in range(3000)] + [(s, i, f"{i}") for s in (3, 4) for i in range(30)]
    pick.shuffle(rows)
    entries = spark.createDataFrame(rows, "session_id bigint, request_id bigint, entry string")
    got = {}
    for r in H.session_histories(entries, ("request_id",), cap, 8, crowded=1000).orderBy("session_id", "position").collect():
        got.setdefault(r["session_id"], []).append(r["entry"])
    assert got == {s: H.fold_entries([e for t, _, e in sorted(rows) if t == s], cap) for s in (1, 2, 3, 4)}


def test_visits_across_buckets(spark):
    start, pick = dt.datetime(2024, 1, 1, 23), random.Random(1)
    rows, expected = [], {}
    for session in (5, 6, 7):
        now = start
        for i in range(400 if session == 6 else 7):
            gap = pick.choice([0, 60, 1800, 1801, 90000]) if i else 0  # 1800 s is the longest pause within a visit
            now += dt.timedelta(seconds=gap)
            if not i or gap > 1800:
                expected[session, len([k for k in expected if k[0] == session]) + 1] = [now, now, 0, 0]
            visit = expected[max(k for k in expected if k[0] == session)]
            visit[1:] = now, visit[2] + 1, visit[3] + i % 2
            rows.append((session, now, i, i % 2 == 1))
    pick.shuffle(rows)
    got = H.visits(spark.createDataFrame(rows, "session_id bigint, ts timestamp_ntz, request_id bigint, valid boolean"),
                   buckets=9).collect()
    assert {(r[0], r[1]): list(r[2:]) for r in got} == expected and len(got) == len(expected)


def test_conversion_job_formats_each_amount_once(spark, scratch, monkeypatch):
    formatted, plain = [], C.fixed_grouped
    monkeypatch.setattr(C, "fixed_grouped", lambda x: formatted.append(x) or plain(x))
    typed = edits(spark, [(i, 1, dt.datetime(2024, 1, 1, 0, i), "USD", t) for i, t in enumerate(["1234567.125", "x", "2"])])
    resolved = RT.resolve(RT.ingest(spark.createDataFrame([], tables.RATE_FEED)))
    PC.run_conversion(spark, typed, resolved, scratch)
    assert sorted(formatted) == ["eur", "rub", "usd"]
    entries = [r["entry"] for r in spark.read.parquet(f"{scratch}/history").orderBy("position").collect()]
    assert entries[0].startswith("USD: 1 234 567.12 → EUR: ") and entries[1] == "USD: 2.00 → EUR: 1.73 → RUB: 163.00"
