"""Removing long repeated passages, found by sorting suffixes across the cluster.

A byte goes when a string of ``LENGTH`` bytes around it also starts anywhere else, in
the same text or another.  Sorting every suffix would move each byte hundreds of times,
so suffixes are sorted at *anchors* only: in every string of ``LENGTH`` bytes, the
position whose next ``GRAM`` bytes hash least.  Equal strings have their anchor at the
same place.  The strings that share an anchor overlap, and together form its *stretch*.

1. Anchors are counted by hash.  Most occur once: nothing around them repeats.  Where all
   stretches of an anchor are equal, all of their strings repeat.
2. The other stretches, mostly at the edges of a repeated passage, are sorted by what
   follows the anchor.  Each task sorts what it read and front-codes it into runs: every
   suffix is stored as the length it shares with the one before, and the rest.  Runs are
   exchanged by anchor and merged with a loser tree, which compares two suffixes only
   beyond the prefix that they are known to share.
3. The shared lengths that come out tell how far the text after two anchors agrees;
   together with the text before them they give every string that repeats.

Stretches are told apart by 64-bit hashes of both anchor and stretch, texts by MD5.
Strings are compared in full wherever stretches differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables

LENGTH = 200
GRAM = 100
#: Anchors that an anchor is the least of: strings of LENGTH bytes hold so many grams.
SPAN = LENGTH - GRAM + 1
#: Bytes hashed at a time, small enough for a core's cache.
STEP = 1 << 17
#: Bit tables have 2 to this power slots at most (16 MB), however many hashes there are.
TABLE_BITS = 27
#: Suffixes in a run, and about as many as a merging task holds.
RUN = 50_000
#: An anchor with more stretches than this is resolved string by string instead of in one task.
CROWDED = 100_000

PLACES = ("text_key binary, at int, first int, last int, anchor bigint, stretch bigint, "
          "before binary, after binary")
RUNS = "bucket bigint, shared binary, sizes binary, rests binary, befores binary, lengths binary, names binary"
FOUND = "anchor bigint, stretch bigint, nearest int, farthest int"

_BASE = 0x9E3779B97F4A7C15
_SALT = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    out = np.full(STEP + 2 * LENGTH, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, doubling the width covered."""
    covered = 1
    while covered < width:
        more = min(covered, width - covered)
        values = np.minimum(values[:-more], values[more:])
        covered += more
    return values


def anchors(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Position, hash, stretch hash, and first and last string start of every anchor.

    ``data`` holds texts one after another, cut at ``bounds``; no string crosses a cut.
    """
    low = np.uint64((1 << 20) - 1)
    for begin in range(0, len(data), STEP):
        start = max(0, begin - SPAN + 1)
        part = data[start:begin + STEP + LENGTH]
        n = len(part) - LENGTH + 1
        if n <= 0:
            continue
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_SALT[part] * _POWERS[:len(part)], out=sums[1:])
        grams = _mixed((sums[GRAM:] - sums[:-GRAM]) * _INVERSES[:len(sums) - GRAM])
        # The position in the low bits makes the first of equal grams the least.
        places = np.arange(len(grams), dtype=np.uint64)
        at = (_least((grams & ~low) | places, SPAN) & low).astype(np.int64)

        inner = np.searchsorted(bounds, [start, start + n], side="right")
        cuts = bounds[inner[0]:inner[1]] - start
        ends = np.append(cuts, bounds[min(inner[1], len(bounds) - 1)] - start)
        ends = np.repeat(ends, np.diff(np.concatenate([[0], cuts, [n]])))
        at[np.arange(LENGTH, n + LENGTH) > ends] = -1
        changes = np.flatnonzero(np.diff(at, prepend=-1, append=-1))
        first, last = changes[:-1], changes[1:] - 1
        keep = (at[first] >= begin - start) & (at[first] < begin - start + STEP)
        first, last = first[keep], last[keep]
        at = at[first]
        shape = (at - first) * LENGTH + last - first
        stretch = (sums[last + LENGTH] - sums[first]) * _INVERSES[first] + shape.astype(np.uint64)
        yield at + start, grams[at], _mixed(stretch), first + start, last + start


def _texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without copying them, and where each text starts and ends."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[bounds[0]:bounds[-1]], bounds - bounds[0]


def _batch(columns: list, schema: str) -> pa.RecordBatch:
    return pa.record_batch(columns, [c.split()[0] for c in schema.split(", ")])


# ---------------------------------------------------------------- counting anchors

def count_anchors(texts: DataFrame) -> DataFrame:
    """``anchor`` hashes that occur more than once, and the least and greatest hash of their stretches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(a, s) for _, a, s, _, _ in anchors(*_texts(batch["text"]))]
            if not found:
                continue
            anchor, stretch = (np.concatenate(x).view(np.int64) for x in zip(*found, strict=True))
            order = np.argsort(anchor)
            anchor, stretch = anchor[order], stretch[order]
            starts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
            yield pa.record_batch(
                [anchor[starts], np.diff(np.append(starts, len(anchor))),
                 np.minimum.reduceat(stretch, starts), np.maximum.reduceat(stretch, starts)],
                ["anchor", "n", "least", "greatest"])

    return (texts.select("text").mapInArrow(run, "anchor bigint, n bigint, least bigint, greatest bigint")
            .groupBy("anchor").agg(F.sum("n").alias("n"), F.min("least").alias("least"),
                                   F.max("greatest").alias("greatest"))
            .where("n > 1").drop("n"))


def bit_table(hashes: DataFrame, column: str, bits: int) -> np.ndarray:
    """A table of ``2 ** bits`` bits with a bit set for each hash; made by Spark in pieces of 4 kB."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    pieces = (hashes.groupBy(F.shiftright(slot, 15).alias("piece"))
              .agg(F.bitmap_construct_agg(slot.bitwiseAND(F.lit(32767))).alias("held")).toArrow())
    table = np.zeros((1 << bits - 15, 4096), dtype=np.uint8)
    for piece, held in zip(pieces["piece"].to_pylist(), pieces["held"].to_pylist(), strict=True):
        table[piece] = np.frombuffer(held, np.uint8)
    return table.reshape(-1)


def in_table(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - (len(table) * 8).bit_length() + 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def locate(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Where the anchors of ``repeated`` stand, with the bytes of stretches that differ.

    Both are looked up in bit tables, so a few other anchors come along.
    """
    bits = min(TABLE_BITS, max(16, (16 * repeated.count()).bit_length()))
    shipped = texts.sparkSession.sparkContext.broadcast(
        (bit_table(repeated, "anchor", bits), bit_table(repeated.where("least <> greatest"), "anchor", bits)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, differing = shipped.value
        for batch in batches:
            data, bounds = _texts(batch["text"])
            seen: dict[int, int] = {}
            for at, anchor, stretch, first, last in anchors(data, bounds):
                kept = in_table(known, anchor)
                if not kept.any():
                    continue
                at, anchor, stretch, first, last = (x[kept] for x in (at, anchor, stretch, first, last))
                before: list[bytes | None] = [None] * len(at)
                after: list[bytes | None] = [None] * len(at)
                for i in np.flatnonzero(in_table(differing, anchor)).tolist():
                    times = seen.get(name := int(stretch[i]), 0)
                    if times < 2:  # the second copy shows that the first one repeats
                        seen[name] = times + 1
                        before[i] = data[first[i]:at[i]].tobytes()
                        after[i] = data[at[i]:last[i] + LENGTH].tobytes()
                text = np.searchsorted(bounds, at, side="right") - 1
                places = [(x - bounds[text]).astype(np.int32) for x in (at, first, last)]
                yield _batch([batch["text_key"].take(pa.array(text)), *places,
                              anchor.view(np.int64), stretch.view(np.int64),
                              pa.array(before, pa.binary()), pa.array(after, pa.binary())], PLACES)

    return texts.select("text_key", "text").mapInArrow(run, PLACES)


# ---------------------------------------------------------------- sorting suffixes

def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """The length that ``a`` and ``b`` share, of which ``known`` bytes need no comparing."""
    n = min(len(a), len(b))
    differing = int.from_bytes(a[known:n], "big") ^ int.from_bytes(b[known:n], "big")
    return n - (differing.bit_length() + 7) // 8


def front_coded(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted suffixes: the length each shares with the one before it, and the rest."""
    shared = [0, *[common_prefix(a, b, 0) for a, b in zip(suffixes, suffixes[1:])]][:len(suffixes)]
    return shared, [s[n:] for s, n in zip(suffixes, shared, strict=True)]


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs: the run of the next suffix, its length, and the length it shares with the last.

    A loser tree holds at each node the suffix that lost there, with the length it shares
    with the winner.  Of two suffixes, the one that shares more with the last output comes
    first; only when both share as much are they compared, and then only beyond that.
    """
    held: list[bytes | None] = [b""] * len(runs)
    shared = [0] * len(runs)

    def advance(run: int) -> None:
        entry = next(runs[run], None)
        if entry is None:
            held[run], shared[run] = None, -1
        else:
            shared[run] = entry[0]
            held[run] = held[run][:entry[0]] + entry[1]

    def loses(a: int, b: int) -> bool:
        """Whether ``a`` comes after ``b``; the loser's shared length becomes that with the winner."""
        if shared[a] != shared[b]:
            return shared[a] < shared[b]
        x, y = held[a], held[b]
        if x is None or y is None:
            return x is None
        n = common_prefix(x, y, shared[a])
        after = x[n:n + 1] > y[n:n + 1]
        shared[a if after else b] = n
        return after

    for run in range(len(runs)):
        advance(run)
    size = len(runs)
    losers = [-1] * size
    winner = -1
    for run in range(size):  # play each leaf up to the first node that still waits for an opponent
        winner, node = run, (run + size) // 2
        while node > 0:
            if losers[node] < 0:
                losers[node], winner = winner, -1
                break
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2
    while winner >= 0 and held[winner] is not None:
        yield winner, len(held[winner]), shared[winner]
        advance(winner)
        node = (winner + size) // 2
        while node > 0:
            if loses(winner, losers[node]):
                winner, losers[node] = losers[node], winner
            node //= 2


def repeated_strings(shared: np.ndarray, sizes: np.ndarray, befores: list[bytes]) -> np.ndarray:
    """Which strings of each stretch repeat: a row for each stretch, a column for the distance to its anchor.

    Stretches come in the order of what follows their anchors.  A string that starts
    ``d`` bytes before its anchor repeats if another stretch has the same ``d`` bytes
    before and ``LENGTH - d`` bytes after.  With each ``d`` the stretches whose texts
    before the anchor agree split further, and those left alone need no more looking at.
    """
    n = len(shared)
    out = np.zeros((n, SPAN), dtype=bool)
    lengths = np.array([len(b) for b in befores], dtype=np.int64)
    back = np.frombuffer(b"".join([b[::-1].ljust(SPAN, b"\0") for b in befores]), np.uint8).reshape(n, SPAN)
    active, group = np.arange(n), np.cumsum(shared < GRAM)
    for d in range(SPAN):
        if d:
            active, group = active[(far := lengths[active] >= d)], group[far]
            group = group * 256 + back[active, d - 1]
        _, group, times = np.unique(group, return_inverse=True, return_counts=True)
        active, group = active[(many := times[group] > 1)], group[many]
        if not len(active):
            break
        ranks = np.cumsum(shared < LENGTH - d)
        full = sizes[active] >= LENGTH - d
        _, string, times = np.unique(group[full] * (n + 1) + ranks[active[full]],
                                     return_inverse=True, return_counts=True)
        out[active[full], d] = times[string] > 1
    return out


def sort_stretches(stretches: DataFrame, buckets: int) -> DataFrame:
    """The strings that repeat among ``stretches``, as distances from the anchor."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def coded(rows: list[tuple]) -> pa.RecordBatch:
            rows.sort()
            edges = [0, *[i for i in range(1, len(rows)) if rows[i][0] != rows[i - 1][0]], len(rows)]
            out = []
            for a, b in zip(edges, edges[1:]):
                _, afters, befores, *names = zip(*rows[a:b], strict=True)
                shared, rests = front_coded(list(afters))
                out.append((rows[a][0], np.array(shared, "<u2").tobytes(),
                            np.array([len(r) for r in rests], "<u2").tobytes(), b"".join(rests),
                            b"".join(befores), np.array([len(b) for b in befores], "<u2").tobytes(),
                            np.array(names, "<i8").tobytes()))
            return _batch([pa.array(c) for c in zip(*out, strict=True)], RUNS)

        rows: list[tuple] = []
        for batch in batches:
            rows += zip(*(batch[c].to_pylist() for c in ("bucket", "after", "before", "anchor", "stretch")),
                        strict=True)
            if len(rows) >= RUN:
                yield coded(rows)
                rows = []
        if rows:
            yield coded(rows)

    def pieces(raw: bytes, sizes: np.ndarray) -> list[bytes]:
        ends = np.cumsum(sizes, dtype=np.int64).tolist()
        return [raw[a:b] for a, b in zip([0, *ends], ends)]

    def merge(group: pa.Table) -> pa.Table:
        runs, befores, names = [], [], []
        for row in group.to_pylist():
            shared, sizes, lengths = (np.frombuffer(row[c], "<u2") for c in ("shared", "sizes", "lengths"))
            runs.append(zip(shared.tolist(), pieces(row["rests"], sizes), strict=True))
            befores.append(pieces(row["befores"], lengths))
            names.append(np.frombuffer(row["names"], "<i8").reshape(2, -1))
        source, sizes, shared = np.array(list(merged(runs)), dtype=np.int64).T
        # The n-th suffix to come from a run is its n-th stretch.
        order = np.argsort(np.argsort(source, kind="stable"), kind="stable")
        befores = [b for part in befores for b in part]
        found = repeated_strings(shared, sizes, [befores[i] for i in order])
        names = np.concatenate(names, axis=1)[:, order]
        # Several runs may hold the same stretch: one of them reports it.
        reported = np.zeros(len(found), dtype=bool)
        reported[np.unique(names[1], return_index=True)[1]] = True
        found &= reported[:, None]
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        rows, nearest = np.nonzero(edges == 1)
        farthest = np.nonzero(edges == -1)[1] - 1
        anchor, stretch = names[:, rows]
        return pa.table([anchor, stretch, nearest.astype(np.int32), farthest.astype(np.int32)],
                        [c.split()[0] for c in FOUND.split(", ")])

    return (stretches.withColumn("bucket", F.pmod("anchor", F.lit(buckets)))
            .select("bucket", "after", "before", "anchor", "stretch").mapInArrow(runs, RUNS)
            .groupBy("bucket").applyInArrow(merge, FOUND))


def compare_strings(stretches: DataFrame) -> DataFrame:
    """What ``sort_stretches`` finds, by counting every string: for anchors too crowded for one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in batches:
            for lo in range(0, len(batch), 1000):
                anchor, stretch, before, after = (batch[c].slice(lo, 1000).to_pylist() for c in (
                    "anchor", "stretch", "before", "after"))
                rows = [(a, s, d, xxh3_128_digest((b[len(b) - d:] + e)[:LENGTH]))
                        for a, s, b, e in zip(anchor, stretch, before, after, strict=True)
                        for d in range(max(0, LENGTH - len(e)), len(b) + 1)]
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)],
                                      ["anchor", "stretch", "distance", "string"])

    strings = tables.stored(
        stretches.select("anchor", "stretch", "before", "after")
        .mapInArrow(run, "anchor bigint, stretch bigint, distance bigint, string binary"), "strings")
    repeated = strings.groupBy("string").count().where("count > 1")
    distance = F.col("distance").cast("int")
    return strings.join(repeated, "string", "left_semi").select(
        "anchor", "stretch", distance.alias("nearest"), distance.alias("farthest")).distinct()


# ---------------------------------------------------------------- removing repeats

def repeated_spans(texts: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``text_key`` and ``spans``, the first and last starts of its strings that repeat, for ``texts``.

    Texts without such a string are left out.
    """
    repeated = tables.stored(count_anchors(texts), "repeated-anchors")
    places = tables.stored(locate(texts, repeated), "anchor-places")
    stretches = places.where("after is not null")
    # At most one row for each CROWDED stretches.
    packed = F.broadcast(stretches.groupBy("anchor").count().where(F.col("count") > crowded))
    buckets = stretches.count() // RUN + 1
    found = sort_stretches(stretches.join(packed, "anchor", "left_anti"), buckets)
    if not packed.isEmpty():
        found = found.unionByName(compare_strings(stretches.join(packed, "anchor", "left_semi")))
    everything = F.lit(None).cast("int")
    whole = repeated.where("least = greatest").select(
        "anchor", F.col("least").alias("stretch"), everything.alias("nearest"), everything.alias("farthest"))
    span = F.struct(F.coalesce(F.col("at") - F.col("farthest"), "first").alias("first"),
                    F.coalesce(F.col("at") - F.col("nearest"), "last").alias("last"))
    return (places.select("text_key", "at", "first", "last", "anchor", "stretch")
            .join(tables.stored(found.unionByName(whole), "repeated-strings"), ["anchor", "stretch"])
            .groupBy("text_key").agg(F.collect_set(span).alias("spans")))


def without_repeats(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) without the bytes of strings that repeat.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the bytes left; a cut may fall inside a
    character), ``n_removed`` and ``n_spans``, the maximal runs removed.  All copies of a
    string go, also the first.  NULL text counts as empty, and texts shorter than
    ``LENGTH`` bytes stay as they are.  Rows with equal texts lose all of them if long
    enough, whatever their ``doc_id``.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select("doc_id", text.alias("text")).withColumn("text_key", F.unhex(F.md5("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.slice(lo, 1000)
                kept, removed, spans = [], [], []
                for text, found in zip(part["text"].to_pylist(), part["spans"].to_pylist(), strict=True):
                    pieces, end, runs = [], 0, 0
                    for first, last in sorted((s["first"], s["last"]) for s in found or ()):
                        if first > end or not runs:
                            pieces.append(text[end:first])
                            runs += 1
                        end = max(end, last + LENGTH)
                    kept.append(b"".join([*pieces, text[end:]]))
                    removed.append(len(text) - len(kept[-1]))
                    spans.append(runs)
                yield pa.record_batch(
                    [part["doc_id"], pa.array([len(k) + r for k, r in zip(kept, removed, strict=True)], pa.int64()),
                     pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
                    ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(tables.stored(repeated_spans(texts, crowded), "repeated-spans"), "text_key", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, f"doc_id {kind}, n_bytes bigint, kept binary, n_removed bigint, n_spans bigint"))


def repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its repeated strings."""
    return without_repeats(tables.read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
