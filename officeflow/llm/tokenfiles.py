"""Token files: the ids of all documents, Huffman-coded in blocks.

A token file is a folder with two tables.  ``code`` holds the code length of
every id; lengths come from the counts over all documents and are at most
``LONGEST`` bits, and codes are canonical, so the lengths are all a reader needs.
``blocks`` holds whole documents in ascending ``doc_id`` order: their ids as one
bit stream, and the bit offset of every ``STRIDE``-th id.  A block is decoded on
its own through one lookup table, all its strides in step.

NULL text counts as empty, and an empty document still has its end id.  Rows
with the same ``doc_id`` are separate documents next to each other, and rows with
a NULL ``doc_id`` come first.  An empty table gives files without blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from officeflow.llm import tables, tokens
from officeflow.sources.storage import new_run_folder

LONGEST = 20
STRIDE = 256
BLOCK_IDS = 1 << 18

BLOCKS = ("place bigint, doc_ids array<bigint>, lengths array<bigint>, n_tokens bigint, "
          "offsets array<bigint>, bits binary")


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n < 2:
        return np.ones(n, dtype=np.int64)
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    single = np.asarray(counts, dtype=np.int64)[order]
    rounds, packages = [], single[:0]
    for _ in range(longest):
        both = np.concatenate([single, packages])
        by_weight = np.argsort(both, kind="stable")
        rounds.append(by_weight < n)
        both = both[by_weight][: len(both) // 2 * 2]
        packages = both[::2] + both[1::2]
    lengths, taken = np.zeros(n, dtype=np.int64), 2 * n - 2
    for is_single in reversed(rounds):
        singles = int(is_single[:taken].sum())
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


class Code:
    """The canonical code of some ids: codes by length, then by id."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        self.ids, self.lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        spans = np.left_shift(1, LONGEST - self.lengths)
        first = np.cumsum(spans) - spans
        size = int(self.ids.max(initial=0)) + 1
        self.code_of = np.zeros(size, dtype=np.uint64)
        self.length_of = np.zeros(size, dtype=np.int64)
        self.code_of[self.ids] = (first >> (LONGEST - self.lengths)).astype(np.uint64)
        self.length_of[self.ids] = self.lengths
        self.spans = spans

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """The bit offset of every ``STRIDE``-th id, and the bit stream."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        total = int(ends[-1]) if len(ends) else 0
        words = np.zeros(total // 64 + 2, dtype=np.uint64)
        if total:
            word, shift = starts >> 6, (starts & 63).astype(np.uint64)
            left = self.code_of[ids] << (64 - lengths).astype(np.uint64)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.bitwise_or.reduceat(left >> shift, first)
            over = np.flatnonzero((starts & 63) + lengths > 64)  # at most one id a word
            words[word[over] + 1] |= left[over] << (np.uint64(64) - shift[over])
        return starts[::STRIDE], words.astype(">u8").tobytes()[: (total + 7) // 8]

    def decoder(self) -> tuple[np.ndarray, np.ndarray]:
        """For every run of ``LONGEST`` bits, the id it starts with and that id's length."""
        rest = (1 << LONGEST) - int(self.spans.sum())
        return (np.append(np.repeat(self.ids, self.spans), np.zeros(rest, np.int64)).astype("<u4"),
                np.append(np.repeat(self.lengths, self.spans), np.ones(rest, np.int64)))


def decode(table: tuple[np.ndarray, np.ndarray], bits: bytes, offsets: np.ndarray,
           n_tokens: int) -> np.ndarray:
    """The ids of a block, one id of every stride at a time."""
    raw = np.frombuffer(bits + bytes(8), dtype=np.uint8).astype(np.int64)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
    id_of, length_of = table
    at, last = np.array(offsets, dtype=np.int64), len(window) - 1
    out = np.empty((len(at), STRIDE), dtype="<u4")
    for i in range(min(STRIDE, n_tokens)):
        ahead = window[np.minimum(at >> 3, last)] >> (32 - LONGEST - (at & 7))
        ahead &= (1 << LONGEST) - 1
        out[:, i] = id_of[ahead]
        at += length_of[ahead]
    return out.reshape(-1)[:n_tokens]


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None,
                      partitions: int | None = None, specials: bool = False) -> None:
    """Encode ``docs`` (``doc_id``, ``text``), add ``end_id`` to each, and write them to ``path``.

    With ``specials``, strings of special tokens get the ids of those tokens.
    """
    spark = docs.sparkSession
    shipped = tokens.ship(spark, tokenizer, specials)

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(shipped.value)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                ids = [np.concatenate([x, end]) for x in encoder.encode(part["text"].to_pylist())]
                yield pa.record_batch([part["place"], part["doc_id"],
                                       pa.array([x.tobytes() for x in ids], pa.binary())],
                                      ["place", "doc_id", "ids"])

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id")
               .select(F.monotonically_increasing_id().alias("place"), "doc_id", "text"))
    encoded = tables.stored(
        ordered.mapInArrow(encode_texts, "place bigint, doc_id bigint, ids binary"), "token-ids")

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            # A count per batch: one per document would fill an array of the vocabulary's size each time.
            more = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype="<u4"))
            if len(more) > len(counts):
                counts, more = more, counts
            counts[: len(more)] += more
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    # One row for each id of the vocabulary at most.
    counts = (encoded.select("ids").mapInArrow(count_ids, "id bigint, n bigint")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toArrow())
    ids = counts["id"].to_numpy()
    lengths = code_lengths(counts["n"].to_numpy())
    spark.createDataFrame(list(zip(ids.tolist(), lengths.tolist(), strict=True)),
                          "id bigint, length bigint").coalesce(1).write.parquet(f"{path}/code")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(ids, lengths)

        def block(rows: list[tuple]) -> pa.RecordBatch:
            held = np.frombuffer(b"".join([r[2] for r in rows]), dtype="<u4")
            offsets, bits = code.encode(held)
            return pa.record_batch(
                [pa.array([rows[0][0]], pa.int64()), pa.array([[r[1] for r in rows]], pa.list_(pa.int64())),
                 pa.array([[len(r[2]) // 4 for r in rows]], pa.list_(pa.int64())),
                 pa.array([len(held)], pa.int64()), pa.array([offsets], pa.list_(pa.int64())),
                 pa.array([bits], pa.binary())],
                ["place", "doc_ids", "lengths", "n_tokens", "offsets", "bits"])

        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("place", "doc_id", "ids")), strict=True):
                # A task may read pieces of several files: documents of a block follow each other.
                if rows and (size >= BLOCK_IDS * 4 or row[0] != rows[-1][0] + 1):
                    yield block(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield block(rows)

    encoded.mapInArrow(encode_blocks, BLOCKS).write.option("compression", "none") \
        .parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before the document), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers, the end id included.
    """
    code = spark.read.parquet(f"{path}/code").toArrow()  # a row for each id of the vocabulary
    ids, lengths = code["id"].to_numpy(), code["length"].to_numpy()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Code(ids, lengths).decoder() if len(ids) else None
        for batch in batches:
            for row in range(len(batch)):
                first, docs, sizes, n, offsets, bits = (batch[c][row].as_py() for c in (
                    "first", "doc_ids", "lengths", "n_tokens", "offsets", "bits"))
                raw = decode(table, bits, np.array(offsets), n).tobytes()
                ends = np.cumsum(sizes)
                starts = (ends - sizes).tolist()
                yield pa.record_batch(
                    [pa.array(docs, pa.int64()), pa.array([first + a for a in starts], pa.int64()),
                     pa.array(sizes, pa.int64()),
                     pa.array([raw[a * 4:b * 4] for a, b in zip(starts, ends.tolist(), strict=True)],
                              pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    # Places count within each partition that wrote, whose number is in their high bits.
    writer = F.shiftright("place", 33)
    earlier = Window.orderBy("writer").rowsBetween(Window.unboundedPreceding, -1)
    index = blocks.select("place", "n_tokens", writer.alias("writer"))
    writers = index.groupBy("writer").agg(F.sum("n_tokens").alias("n")) \
        .select("writer", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    in_writer = Window.partitionBy("writer").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    # A row for each block: joined before decoding, when a shuffle would move the coded bits at most.
    starts = (index.withColumn("earlier", F.coalesce(F.sum("n_tokens").over(in_writer), F.lit(0)))
              .join(writers, "writer").select("place", (F.col("before") + F.col("earlier")).alias("first")))
    return blocks.join(tables.stored(starts, "block-starts"), "place") \
        .select("first", "doc_ids", "lengths", "n_tokens", "offsets", "bits") \
        .mapInArrow(decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_files_job(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents and report each document as read back."""
    path = new_run_folder(spark, "token-files")
    write_token_files(tables.read(spark, folder, "documents"), path, end_id, specials=True)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
