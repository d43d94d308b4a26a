"""Rate ingest, the three resolution tiers, the cache and the summary line."""

from __future__ import annotations

import datetime as dt
import os

from officeflow.operators import rates as R
from officeflow.plans.rates import read_cache, refresh
from officeflow.sources import tables

GOOD = '{"rates":{"USD":0.0123,"EUR":0.0106}}'


def feed(spark, payloads):
    rows = [(i + 1, dt.datetime(2024, 1, 1 + i), 200, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, tables.RATE_FEED)


def test_ingest_validity(spark):
    payloads = [GOOD, "timeout", None, '{"rates":{"USD":0,"EUR":0.0106}}', '{"rates":{"USD":0.01}}',
                '{"rates":{"USD":"0.01","EUR":0.01}}', '{"rates":{"usd":0.01,"eur":0.01}}',
                '{"rates":{"USD":0.01,"EUR":-0.02}}', '{\n "rates": {\n  "USD": 1,\n  "EUR": 2\n }\n}',
                '{"rates": null}', '{"rates":{"USD":0.01,', '<html>429</html>']
    got = [r["valid"] for r in R.ingest(feed(spark, payloads)).orderBy("fetch_id").collect()]
    assert got == [True, False, False, False, False, False, False, True, True, False, False, False]


def test_tiers_default_live_cache_cache(spark):
    payloads = ["timeout", GOOD, '{"rates":{"USD":0,"EUR":0.0106}}', '{"rates":{"USD":0.01}}']
    rows = R.resolve(R.ingest(feed(spark, payloads))).orderBy("fetch_id").collect()
    assert [r["source"] for r in rows] == ["default", "live", "cache", "cache"]
    assert (rows[0]["usd_to_rub"], rows[0]["eur_to_rub"], rows[0]["usd_to_eur"]) == (81.5, 94.0, 0.86)
    assert rows[1]["usd_to_rub"] == 1.0 / 0.0123 == 81.30081300813008
    assert rows[1]["eur_to_rub"] == 94.33962264150944
    assert rows[1]["usd_to_eur"] == 0.8617886178861788
    assert rows[3]["from_fetch_id"] == 2
    basic = R.resolve_basic(R.ingest(feed(spark, payloads))).orderBy("fetch_id").collect()
    assert [r["source"] for r in basic] == ["default", "live", "default", "default"]


def test_summary_line(spark):
    rows = R.summary_line(R.resolve(R.ingest(feed(spark, ["timeout"])))).collect()
    assert rows[0]["summary"] == "1 USD = 81.50 RUB  |  1 EUR = 94.00 RUB  |  1 USD = 0.860 EUR"


def test_refresh_keeps_cache_on_failure(spark, scratch):
    out = os.path.join(scratch, "rates")
    current = refresh(spark, feed(spark, [GOOD, "timeout"]), out).first()
    assert current["source"] == "cache" and current["from_fetch_id"] == 1
    cached = read_cache(spark, os.path.join(out, "cache")).first()
    assert cached["usd_to_rub"] == 81.30081300813008
    out2 = os.path.join(scratch, "rates2")
    current = refresh(spark, feed(spark, ["timeout"]), out2).first()
    assert current["source"] == "default"
    assert read_cache(spark, os.path.join(out2, "cache")).count() == 0


def test_cache_files(spark):
    # Made-up cache files: pretty-printed, a number as a string, a NULL value, junk.
    files = spark.createDataFrame([
        (1, "/u/rates_cache.json", dt.datetime(2024, 1, 1),
         '{\n "usd_to_rub": 81.3,\n "eur_to_rub": 94.3,\n "usd_to_eur": 0.86\n}'),
        (2, "/u/rates_cache.json", dt.datetime(2024, 1, 2),
         '{"usd_to_rub": "81.3", "eur_to_rub": 94.3, "usd_to_eur": 0.86}'),
        (3, "/v/rates_cache.json", dt.datetime(2024, 1, 1),
         '{"usd_to_rub": null, "eur_to_rub": 94.3, "usd_to_eur": 0.86}'),
        (4, "/w/rates_cache.json", dt.datetime(2024, 1, 1), ""),
        (5, "/w/other.json", dt.datetime(2024, 1, 1), "{}")], tables.JSON_FILES)
    got = {r["file_id"]: r["accepted"] for r in R.read_cache_files(files).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
    newest = {r["path"]: (r["file_id"], r["accepted"]) for r in
              R.newest_per_path(R.read_cache_files(files),
                                ("file_id", "modified_at", "accepted", *R.SET_FIELDS)).collect()}
    assert newest["/u/rates_cache.json"] == (2, False)


def test_summary_text_matches_python_formatting(spark, data_dir):
    import os

    from officeflow.plans import rates as PR

    folder = os.path.join(data_dir, "sf0.1")
    resolved = {r["fetch_id"]: r for r in PR.rate_resolution(spark, folder).collect()}
    for row in PR.rate_summary(spark, folder).collect():
        r = resolved[row["fetch_id"]]
        expected = (f"1 USD = {r['usd_to_rub']:.2f} RUB  |  1 EUR = {r['eur_to_rub']:.2f} RUB  |  "
                    f"1 USD = {r['usd_to_eur']:.3f} EUR")
        assert row["summary"] == expected
