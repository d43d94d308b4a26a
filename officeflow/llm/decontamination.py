"""Benchmark items inside training documents.

An item is found in a document that holds at least ``CONTAINED`` of its distinct
word shingles, wherever they stand and however long the document is.

Items are partitioned by size, and each partition has its own MinHash density:
an item's sketch keeps the shingles whose hash falls below the partition's bound,
all of them for short items and a thinning share for long ones, so that sketches
stay near ``SKETCH`` shingles.  A document that meets no sketch is dropped where it is
read.  Of the others, only shingles that occur in some item are passed on, and
the exact containment is counted from them.  Both filters are bit tables of fixed
size, however many items there are; what slips through finds no item in the join.

Words are runs of letters and digits in lower case.  A text with fewer words than
a shingle is one shingle, so that a very short item is found only in a document
that says just that.  NULL texts, and texts without words, hold nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables

WORDS = 5
CONTAINED = 0.8
#: Shingles that a sketch has room for; at this containment, all are missed once in 10^22.
SKETCH = 32
FILTER_BITS = 24

_WORD = re.compile(r"[^\W_]+")
_FACTOR = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """The 64-bit hash of each word met so far."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 500_000:
            self.clear()
        self[word] = out = xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return out


def shingles(text: str | None, known: WordHashes, words: int = WORDS) -> np.ndarray:
    """The distinct hashes of a text's word shingles."""
    found = _WORD.findall((text or "").lower())
    if not found:
        return np.zeros(0, dtype=np.uint64)
    each = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    out = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = (out ^ each[i:len(found) - width + 1 + i]) * np.uint64(_FACTOR)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def sketched(hashes: np.ndarray) -> np.ndarray:
    """Which of an item's shingles its sketch keeps: one in 2, 4, ... by the item's size."""
    halvings = max(0, (len(hashes) // SKETCH).bit_length() - 1)
    kept = hashes < np.uint64((1 << 64 - halvings) - 1)
    return kept if kept.sum() >= SKETCH // 2 else np.ones(len(hashes), dtype=bool)


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for each item of ``items`` in each of ``docs``.

    Both have a ``text``.  Items with the same ``item_id`` are one item, and so are
    documents with the same ``doc_id``.
    """
    spark = docs.sparkSession

    def item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for item, text in zip(batch["item_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                hashes = shingles(text, known)
                yield pa.record_batch([pa.array([item] * len(hashes), pa.int64()),
                                       pa.array(hashes.view(np.int64)), pa.array(sketched(hashes))],
                                      ["item_id", "shingle", "sketch"])

    parts = tables.stored(
        items.select(F.col("item_id").cast("bigint"), "text")
        .mapInArrow(item_rows, "item_id bigint, shingle bigint, sketch boolean")
        .groupBy("item_id", "shingle").agg(F.max("sketch").alias("sketch")), "benchmark-shingles")
    slot = F.shiftrightunsigned("shingle", 64 - FILTER_BITS)
    # At most 2^24 slots, whatever the number of items.
    slots = parts.groupBy(slot.alias("slot")).agg(F.max("sketch").alias("sketch")).toArrow()
    filters = np.zeros(1 << FILTER_BITS, dtype=np.uint8)
    filters[slots["slot"].to_numpy()] = 1 + slots["sketch"].to_numpy().astype(np.uint8)
    shipped = spark.sparkContext.broadcast(np.packbits(
        np.stack([filters > 0, filters > 1]), axis=1, bitorder="little"))

    def doc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (any_item, sketch) = WordHashes(), shipped.value

        def inside(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            at = hashes >> np.uint64(64 - FILTER_BITS)
            return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                hashes = shingles(text.as_py(), known)
                hashes = hashes[inside(any_item, hashes)]
                if len(hashes) and inside(sketch, hashes).any():
                    yield pa.record_batch([pa.array([doc] * len(hashes), pa.int64()),
                                           pa.array(hashes.view(np.int64))], ["doc_id", "shingle"])

    found = docs.select(F.col("doc_id").cast("bigint"), "text") \
        .mapInArrow(doc_rows, "doc_id bigint, shingle bigint")
    sizes = parts.groupBy("item_id").agg(F.count("*").alias("size"))
    return (found.join(parts, "shingle").groupBy("doc_id", "item_id")
            .agg(F.count_distinct("shingle").alias("held"), F.max("sketch").alias("sketch"))
            .where("sketch").join(sizes, "item_id")
            .withColumn("containment", F.col("held") / F.col("size"))
            .where(F.col("containment") >= CONTAINED).select("doc_id", "item_id", "containment"))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items in all documents."""
    return find_items(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))


def without_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item.

    Each row is judged by its own text, also where ids are NULL or repeated: rows are told
    apart by a 64-bit hash of id and text.
    """
    found = tables.stored(find_items(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"),
                                     tables.read(spark, folder, "benchmark"))
                          .select("doc_id").distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs["doc_id"], docs["text"]) == found["doc_id"], "left_anti")
