"""Global numbering and carry-forward agree with a sequential scan, whatever the bucket count."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from officeflow.functions.ordering import carry_forward, number_rows


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_numbering_and_carry_forward(spark, buckets):
    rng = random.Random(buckets)
    # A hot key value: a third of the rows share the same first sort key.
    rows = [(rng.choice([5] * 10 + list(range(20))), i, rng.random() < 0.1) for i in range(600)]
    df = spark.createDataFrame(rows, "k int, id int, mark boolean") \
        .withColumn("v", F.when(F.col("mark"), F.col("id")))
    numbered = {r["id"]: r["n"] for r in number_rows(df, ["k", "id"], "n", buckets=buckets).collect()}
    order = sorted(rows, key=lambda r: (r[0], r[1]))
    assert numbered == {r[1]: i + 1 for i, r in enumerate(order)}
    carried = {r["id"]: r["c"] for r in carry_forward(df, ["k", "id"], "v", "c", buckets=buckets).collect()}
    last = None
    for k, i, mark in order:
        if mark:
            last = i
        assert carried[i] == last
