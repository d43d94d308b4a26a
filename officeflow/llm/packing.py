"""Packing documents into training sequences of a fixed length.

Documents are cut into pieces, which are stored.  Their lengths alone are then dealt
evenly to tasks, whatever the order of the documents, and each task packs all of
its lengths best-fit: the longest piece first, into the fullest sequence that still
holds it.  Nearly full sequences are done.  The emptiest of the others, few for each
task, are merged up a tree: each round packs the open sequences of several tasks as
items, best-fit again.

A document is its ids and an end id.  Only documents longer than a sequence are
cut, into full sequences and a first piece with the rest.  NULL text counts as
empty: a piece that holds the end id alone.  Rows with equal ``doc_id`` are packed
as separate documents, and an empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables, tokens

LENGTH = 2048
#: A sequence with at most this share of free places is done.
FREE = 0.005
#: Tasks whose open sequences meet in a round, and open sequences that each brings.
#: After best-fit at most one sequence of a task is half empty or more, so a round
#: has no use for more than ``FAN_IN`` hosts of each task; the emptiest go up.
FAN_IN = 32

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, key bigint"
PLACES = "key bigint, length bigint, sequence_id bigint, offset bigint, open boolean"


def best_fit(lengths: list[int], size: int) -> list[int]:
    """The number of each item's bin, when the longest goes first into the fullest bin with room."""
    bins_of: list[list[int]] = [[] for _ in range(size + 1)]  # by free places
    frees: list[int] = []  # those that occur, ascending
    out, n = [0] * len(lengths), 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        at = bisect_left(frees, lengths[item])
        if at < len(frees):
            free = frees[at]
            out[item] = bins_of[free].pop()
            if not bins_of[free]:
                frees.pop(at)
        else:
            free, out[item], n = size, n, n + 1
        left = free - lengths[item]
        if not bins_of[left]:
            insort(frees, left)
        bins_of[left].append(out[item])
    return out


def pack(docs: DataFrame, end_id: int, length: int = LENGTH, tokenizer: str | None = None,
         keep_ids: bool = True, specials: bool = False) -> DataFrame:
    """A row for each piece of ``docs`` (``doc_id``, ``text``): its ids and its place in a sequence.

    ``ids`` holds little-endian unsigned 32-bit numbers (NULL without ``keep_ids``).
    With ``specials``, strings of special tokens get the ids of those tokens.
    """
    shipped = tokens.ship(docs.sparkSession, tokenizer, specials)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shipped.value)
        key, end = TaskContext.get().partitionId() << 33, np.array([end_id], dtype="<u4")
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        names = [x.split()[0] for x in PIECES.split(", ")]
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part, pieces = batch.slice(lo, 1000), []
                for doc, ids in zip(part["doc_id"].to_pylist(),
                                    encoder.encode(part["text"].to_pylist()), strict=True):
                    ids = np.concatenate([ids, end])
                    first = len(ids) % length or length
                    for i, stop in enumerate(range(first, len(ids) + 1, length)):
                        start = 0 if i == 0 else stop - length
                        raw = ids[start:stop].tobytes()
                        pieces.append((doc, i, start, stop - start, raw if keep_ids else None,
                                       zlib.crc32(raw), key))
                        key += 1
                for at in range(0, len(pieces), 5000):
                    columns = zip(*pieces[at:at + 5000], strict=True)
                    yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["key"].to_numpy(), b["length"].to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        key, size = (np.concatenate(x) for x in zip(*parts, strict=True))
        number = np.array(best_fit(size.tolist(), length))
        order = np.argsort(number, kind="stable")
        key, size, number = key[order], size[order], number[order]
        filled = np.bincount(number, size).astype(np.int64)
        offset = np.cumsum(size) - size - (np.cumsum(filled) - filled)[number]
        emptiest = np.argsort(filled, kind="stable")[:FAN_IN]
        is_open = np.zeros(len(filled), dtype=bool)
        is_open[emptiest] = length - filled[emptiest] > FREE * length
        table = pa.table([key, size, number + (TaskContext.get().partitionId() << 33), offset,
                          is_open[number]], [x.split()[0] for x in PLACES.split(", ")])
        yield from table.to_batches(max_chunksize=100_000)

    pieces = tables.stored(docs.select(F.col("doc_id").cast("bigint"), "text")
                           .mapInArrow(cut, PIECES), "pieces")
    placed = tables.stored(pieces.select("key", "length").repartition("key")
                           .mapInArrow(place, PLACES), "placed-pieces")
    moves = merge_open(placed.where("open").groupBy("sequence_id")
                       .agg(F.sum("length").alias("filled")), length)
    moved = (placed.where("open").join(moves, "sequence_id", "left")
             .withColumn("offset", F.col("offset") + F.coalesce("shift", F.lit(0)))
             .withColumn("sequence_id", F.coalesce("host", "sequence_id")))
    places = placed.where("not open").unionByName(moved.select(placed.columns)).drop("length", "open")
    # Only the places are held in memory; the pieces need no sorting.
    return pieces.join(places.hint("shuffle_hash"), "key").drop("key")


def merge_open(bins: DataFrame, length: int) -> DataFrame:
    """Merge open sequences (``sequence_id``, ``filled``) up a tree.

    Returns ``sequence_id``, ``host`` and ``shift`` for each one that moved into another.
    """
    spark = bins.sparkSession

    def merge(keys: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["filled", "sequence_id"], ascending=[False, True])
        frame["bin"] = best_fit(frame["filled"].tolist(), length)
        frame["shift"] = frame.groupby("bin")["filled"].cumsum() - frame["filled"]
        frame["host"] = frame.groupby("bin")["sequence_id"].transform("first")
        total = frame.groupby("bin")["filled"].transform("sum")
        stays = frame["shift"] == 0
        # The emptiest go on to the next round.
        rank = total.where(stays).rank(method="first")
        goes_on = stays & (total < length * (1 - FREE)) & (rank <= FAN_IN)
        frame["total"] = total.where(goes_on).astype("Int64")
        frame["node"] = keys[0] // FAN_IN
        return frame[["sequence_id", "host", "shift", "total", "node"]]

    # A task numbered its sequences within its own range of 2^33.
    level = bins.withColumn("node", F.floor(F.shiftright("sequence_id", 33) / FAN_IN).cast("bigint"))
    top = level.agg(F.max("node")).first()[0] or 0
    rounds: list[DataFrame] = []
    while True:
        done = tables.stored(
            level.groupBy("node").applyInPandas(
                merge, "sequence_id bigint, host bigint, shift bigint, total bigint, node bigint"),
            "merged-sequences")
        rounds.append(done.where("shift > 0").select("sequence_id", "host", "shift"))
        if top == 0:
            break
        top //= FAN_IN
        level = done.where("total is not null").select(
            "sequence_id", F.col("total").alias("filled"), "node")
    moves = rounds.pop()
    for earlier in reversed(rounds):  # a host may itself have moved later
        later = moves.select(F.col("sequence_id").alias("host"), F.col("host").alias("last"),
                             F.col("shift").alias("more"))
        moves = earlier.join(later, "host", "left").select(
            "sequence_id", F.coalesce("last", "host").alias("host"),
            (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")).unionByName(moves)
    return tables.stored(moves, "sequence-moves") if rounds else moves


def packing_job(spark: SparkSession, folder: str, end_id: int = 0) -> DataFrame:
    """Pack all documents and report where each piece went."""
    return pack(tables.read(spark, folder, "documents"), end_id, keep_ids=False, specials=True).drop("ids")
