"""Near-duplicate documents by SimHash.

A fingerprint bit is set when over half of the text's word shingles have it set
in their hash.  Two documents are linked when their fingerprints differ in few
bits, and groups are what links connect.

Links are found by multi-index hashing.  Fingerprints within ``2 r + 1`` bits of
each other differ in at most ``r`` bits in one of their two halves, so that both
reach a common value there by changing ``ceil(r / 2)`` and ``floor(r / 2)`` bits.
Each distinct fingerprint is entered under the values in that small ball around
either half; those that meet are compared in full.  Copies share a fingerprint
and never make pairs, and Spark splits a value that very many fingerprints reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables
from officeflow.llm.components import connected_components

WORDS = 4
BITS = 4
#: Shingles whose bits are counted at a time.
COUNTED = 1 << 16
#: The bit table of dropped ids has 2 to this power slots (2 MB), however many ids there are.
FILTER_BITS = 24


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text; 0 when it has no words."""
    from xxhash import xxh64_intdigest

    found = text.lower().split()  # for bytes: A-Z, and ASCII white space
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    stops = (ends[words - 1:] - 1).tolist() or [len(line)]
    starts = [0, *ends[:len(stops) - 1].tolist()]
    set_bits = np.zeros(64, dtype=np.int64)
    for lo in range(0, len(stops), COUNTED):
        hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in
                           zip(starts[lo:lo + COUNTED], stops[lo:lo + COUNTED], strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py() or b"", words) for t in batch["text"]], "<u8")
            yield pa.record_batch([batch["doc_id"], pa.array(bits.view("<i8"))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")) \
        .mapInArrow(run, "doc_id bigint, bits bigint")


def close_fingerprints(prints: DataFrame, distance: int = BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``bits`` that differ in 1 to ``distance`` bits.

    A pair is there in either order, or in both where both halves led to it.
    """
    # One half has at most distance // 2 differing bits; each side changes half of those.
    radius = (distance // 2 + 1) // 2
    ball = [sum(1 << bit for bit in flipped) for r in range(radius + 1)
            for flipped in combinations(range(32), r)]
    low = F.col("bits").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("bits", 32)
    entries = prints.select("bits", F.explode(F.array(low, high.bitwiseOR(F.lit(1 << 32)))).alias("half")) \
        .select("bits", F.explode(F.array(*[F.lit(m).cast("bigint") for m in ball])).alias("flip"), "half") \
        .select("bits", "flip", F.col("half").bitwiseXOR(F.col("flip")).alias("value"))
    # The entries are many times the fingerprints they are estimated by, so they are never broadcast.
    a, b = entries.alias("a"), entries.alias("b").hint("merge")
    # Two fingerprints meet at several values; one order of their changes is enough.
    once = (F.col("a.flip") < F.col("b.flip")) | ((F.col("a.flip") == 0) & (F.col("b.flip") == 0))
    return (a.join(b, (F.col("a.value") == F.col("b.value")) & (F.col("a.bits") != F.col("b.bits")) & once
                   & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= distance))
            .select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b")))


def near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest ``doc_id`` of the document's group.  NULL and
    empty texts have fingerprint 0 and are linked like any other.  Rows with the
    same ``doc_id`` stay separate rows; a NULL ``doc_id`` names no group unless its
    group has no other.  An empty table gives an empty result.
    """
    prints = tables.stored(fingerprints(docs, words), "fingerprints")
    distinct = tables.stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first")),
                             "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct.select("bits"), distance))
    groups = distinct.join(linked.withColumnRenamed("node", "bits"), "bits", "left") \
        .withColumn("component", F.coalesce("component", "bits"))
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = tables.stored(groups.join(smallest, "component").select("bits", "component_id"),
                          "fingerprint-groups")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(tables.read(spark, folder, "documents"))


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``dropped``.

    Texts are shuffled only where a bit table of fixed size cannot rule the id out.
    """
    slot = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("bigint")), 64 - FILTER_BITS)
    taken = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
    taken[dropped.select(slot.alias("slot")).distinct().toArrow()["slot"].to_numpy()] = 1
    shipped = docs.sparkSession.sparkContext.broadcast(np.packbits(taken, bitorder="little"))

    @F.pandas_udf("boolean")
    def maybe_dropped(slots: pd.Series) -> pd.Series:
        at = slots.to_numpy()
        return pd.Series((shipped.value[at >> 3] >> (at & 7)) & 1 == 1)

    return docs.where(~maybe_dropped(slot)).unionByName(
        docs.where(maybe_dropped(slot)).join(dropped, "doc_id", "left_anti"))


def keep_first(docs: DataFrame, words: int = WORDS, distance: int = BITS) -> DataFrame:
    """The rows of ``docs`` with the smallest ``doc_id`` of their group of near-duplicates.

    Rows that share a ``doc_id`` are versions of one document: one of them stays.  Rows
    without a ``doc_id`` cannot be told apart and all stay.
    """
    ids = tables.stored(
        near_duplicates(docs, words, distance).where("doc_id is not null").groupBy("doc_id")
        .agg(F.count("*").alias("versions"), F.max(F.expr("doc_id = component_id")).alias("first")),
        "first-of-groups")
    kept = without_ids(docs, ids.where("not first"))
    repeated = ids.where("first and versions > 1")
    if repeated.isEmpty():
        return kept
    one_each = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
                .agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("row")).select("row.*"))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one_each)
