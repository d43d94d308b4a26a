"""Jobs that mend or thin out what was stored: bad rates, doubled employees, old versions, staffing figures."""

from __future__ import annotations

import datetime as dt
import os
import random
import statistics

from pyspark.sql import functions as F

from officeflow.functions.ordering import with_neighbours
from officeflow.operators import rates as R
from officeflow.operators import register as G
from officeflow.operators import snapshots as S
from officeflow.operators import workforce as W
from officeflow.plans import snapshots as PS
from officeflow.plans.register import staff_merge
from officeflow.sources import tables

T0 = dt.datetime(2024, 1, 30, 12)


def test_neighbours_cross_block_edges(spark):
    values = random.Random(1).sample(range(1000), 57)
    df = spark.createDataFrame([(v,) for v in values], "v int")
    for block in (1, 3, 10, 1000):
        got = {r["v"]: [n["v"] for n in r["near"]] for r in
               with_neighbours(df, ["v"], ["v"], "near", 4, block).collect()}
        ordered = sorted(values)
        assert got == {v: ordered[max(0, i - 4):i + 5] for i, v in enumerate(ordered)}


def test_implausible_rates_equal_a_plain_loop(spark):
    # Made-up quotes: some fetches deliver a price far off, two of them in a row, also at both ends.
    rng = random.Random(2)
    rows = [(i, T0 + dt.timedelta(hours=i // 2), i % 7 != 3, 0.0125 * rng.uniform(0.95, 1.05),
             0.011 * rng.uniform(0.95, 1.05)) for i in range(60)]
    for i, usd, eur in ((0, 10, 1), (20, 1, 0.1), (21, 0.3, 1), (23, 5, 5), (58, 1, 3), (17, 9, 9)):
        rows[i] = (*rows[i][:3], rows[i][3] * usd, rows[i][4] * eur)
    df = spark.createDataFrame(rows, "fetch_id long, fetched_at timestamp_ntz, valid boolean, "
                                     "usd_quote double, eur_quote double")
    good, expected = [r for r in rows if r[2]], set()
    for i, row in enumerate(good):
        for c in (3, 4):
            middle = statistics.median(1 / r[c] for r in good[max(0, i - 4):i + 5])
            if not middle / 2 <= 1 / row[c] <= middle * 2:
                expected.add(row[0])
    assert {r[0] for r in R.implausible(df).collect()} == expected == {0, 20, 21, 23, 58}

    replaced = {r["fetch_id"]: r for r in R.replacements(df, R.implausible(df)).collect()}
    assert set(replaced) == expected | {24, 59}  # the last two failed after a suspect fetch
    assert replaced[0]["new_source"] == "default" and replaced[0]["usd_to_rub"] == 81.5
    assert replaced[24]["new_source"] == "cache" and replaced[24]["usd_to_rub"] == 1 / rows[22][3]


def test_payroll_keeps_small_salaries_beside_a_huge_one_that_left(spark):
    day = dt.timedelta(days=1)
    rows = [(1, "D", 5.0, None, None), (2, "D", 1e300, T0, T0 + 20 * day), (3, "D", None, T0 + day, T0 + day),
            (4, None, 7.0, T0 + 70 * day, None)]
    df = spark.createDataFrame(rows, "id long, department string, salary double, joined_at timestamp_ntz, "
                                     "removed_at timestamp_ntz")
    got = {(r["department"], r["month"].month): tuple(r)[2:] for r in
           W.by_month(df, dt.date(2024, 1, 30), dt.date(2024, 4, 9)).collect()}
    assert got == {("D", 1): (1, 2, 1, 2, 1e300), ("D", 2): (2, 0, 1, 1, 5.0), ("D", 3): (1, 0, 0, 1, 5.0),
                   ("D", 4): (1, 0, 0, 1, 5.0), (None, 1): (0, 0, 0, 0, 0.0), (None, 2): (0, 0, 0, 0, 0.0),
                   (None, 3): (0, 0, 0, 0, 0.0), (None, 4): (0, 1, 0, 1, 7.0)}
    assert W.by_month(df, None, None).count() == 0


def test_merging_fills_gaps_and_changes_nothing_twice(spark, scratch):
    # Made-up employees, some entered again with corrections.
    rows = [(1, "Ann  Lee", "Clerk", "Ops", 5.0, "01.02.2020"), (2, "ANN LEE", None, "ops", 6.0, "2020-02-01"),
            (3, "ann lee", " ", None, None, "2020-02-01"), (4, "Ann Lee", "Cook", "Ops", 1.0, "soon"),
            (5, "Ann Lee", "Cook", "Ops", 1.0, "soon"), (6, None, "Cook", None, 1.0, "2020-02-01"),
            (7, " ", "Cook", None, 1.0, "2020-02-01"), (8, "Bo", None, None, None, None)]
    source, target = (os.path.join(scratch, f) for f in ("in", "out"))
    spark.createDataFrame(rows, tables.STAFF).write.parquet(tables.table_path(source, "staff"))
    got = {r["id"]: tuple(r)[1:] for r in staff_merge(spark, source, target).collect()}
    assert got[3] == ("ann lee", "Clerk", "Ops", 6.0, "2020-02-01", 3)
    assert set(got) == {3, 4, 5, 6, 7, 8} and sum(r[-1] for r in got.values()) == len(rows)
    assert {tuple(r) for r in spark.read.parquet(f"{target}/replaced_ids").collect()} == {(1, 3), (2, 3)}
    merged = spark.createDataFrame([(i, *r[:-1]) for i, r in got.items()], tables.STAFF)
    again = G.merge_people(G.with_person(G.cleaned(merged))).collect()
    assert {r["id"]: tuple(r[c] for c in G.STAFF_COLUMNS[1:]) for r in again} == {i: r[:-1] for i, r in got.items()}


def test_thinned_versions_keep_one_a_month_and_free_the_rest(spark, medium, scratch):
    saves = tables.read_table(spark, medium, "canvas_saves")
    stored = os.path.join(scratch, "stored")
    S.versioned(saves).write.parquet(stored)
    files = spark.read.parquet(stored)
    got = PS.thin_out(spark, files, os.path.join(scratch, "thin"), keep_days=3).collect()
    newest, expected = max(r["ts"] for r in got), {}
    for r in got:
        later = any(o["canvas_id"] == r["canvas_id"] and o["ts"] > r["ts"]
                    and (o["ts"].year, o["ts"].month) == (r["ts"].year, r["ts"].month) for o in got)
        expected[r["save_id"]] = not (r["ts"] < newest - dt.timedelta(days=3) and later)
    assert {r["save_id"]: r["kept"] for r in got} == expected and len(set(expected.values())) == 2
    left = spark.read.parquet(os.path.join(scratch, "thin", "files"))
    assert {r[0] for r in left.select("save_id").collect()} == {s for s, kept in expected.items() if kept}
    freed = spark.read.parquet(os.path.join(scratch, "thin", "freed")).first()
    assert freed["files"] == 2 * list(expected.values()).count(False)
    assert freed["bytes"] > sum(r["file_size"] for r in got if not r["kept"])
    assert S.thinned(left, keep_days=3).where(~F.col("kept")).isEmpty()
    assert S.thinned(left.limit(0)).count() == 0
