"""Language-model scores by prediction by partial matching (PPM).

The model is a trie of byte contexts of up to ``ORDER`` bytes with the number of
times each byte followed.  A byte is predicted from the longest known context;
if it never followed there, the model pays for an escape and tries the next
shorter one, leaving out the bytes that the longer one has ruled out (symbol
exclusion).  A text's score is the sum over its bytes.

Every training text is counted, and every context predicts, also one seen once,
however large the corpus is.  No task holds the whole model.  Texts
are handled in blocks: a block sends each distinct context with its byte to the
part of the model that has all contexts with the same last ``SHORT`` bytes, and
gets its log-probability back.  Only the contexts shorter than that, few in any
language, are known to all tasks.

Texts are read as their words, ``A-Z`` in lower case, one space between words and
a line feed as the end.  NULL and empty texts are the end alone.  Beside the
model's score stands that of a plain word model (see ``score``).  Rows with equal
or NULL ``doc_id`` are scored separately; with no training text, every byte costs
the same.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables
from officeflow.llm.compression import share

ORDER = 6
#: What a byte weighs for each time it followed a context.  One less, and one escape, for each kind
#: of byte: so a kind gives up 1 / SEEN of one occurrence to bytes that are new there.  A multiple
#: of 1/4 keeps sums exact.
SEEN = 2.75
#: The model's parts hold contexts of this length or more, by a hash of so many last bytes.
SHORT = 3
PARTS = 1 << 10
#: Words that tasks know the counts of: those with one in so many of all words.
COMMON_WORDS = 1 << 20
#: Texts and bytes handled at a time.
TEXTS = 200
BYTES = 1 << 20
#: Distinct words that a task counts before it passes them on; a block has about four times as many contexts.
HELD = 1 << 19
END = b"\n"

BLOCKS = "kind string, block bigint, key bigint, n bigint, keys binary, data binary"
SERVED = "block bigint, n bigint, keys binary, data binary"
SCORES = ("place bigint, doc_id bigint, held_out boolean, word bigint, n bigint, n_tokens bigint, "
          "n_known bigint, logs double, score double")


def word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.array([xxh64_intdigest(w) for w in words], dtype=np.uint64).view(np.int64)


def as_bytes(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array, each after ``ORDER`` ends, with their first and last positions.

    Positions count from the first byte after the leading context.
    """
    lines = [b" ".join(words) for words in texts]
    sizes = np.array([len(x) + ORDER for x in lines], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    buffer = END * ORDER + b"".join(x + END * ORDER for x in lines)
    return np.frombuffer(buffer, dtype=np.uint8), starts, starts + sizes - ORDER + 1


def contexts(buffer: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """For positions ``lo`` to ``hi``, the byte there (lowest) and the ``ORDER`` before it."""
    keys = np.zeros(hi - lo, dtype=np.uint64)
    for i in range(ORDER + 1):
        keys = keys << np.uint64(8) | buffer[lo + i:hi + i]
    return keys


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers: first the lowest byte of each, then the next."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), "zstd", asbytes=True)


def unpacked(raw: bytes, n: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(raw, n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of several sorted runs, and the sums of their counts."""
    keys, sizes = (np.concatenate(x) for x in zip(*runs, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, sizes = keys[order], sizes[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[first], np.add.reduceat(sizes, first)


def add_run(runs: list[tuple[np.ndarray, np.ndarray]], keys: np.ndarray, sizes: np.ndarray) -> None:
    """Add a run, and merge all when they have grown to half as much again."""
    runs.append((keys, sizes))
    if sum(len(r[0]) for r in runs) > 1.5 * len(runs[0][0]) + HELD:
        runs[:] = [merged(runs)]


def nodes(keys: np.ndarray, n: np.ndarray, orders: range) -> tuple[np.ndarray, ...]:
    """``order``, ``key``, weight and ``total`` of the nodes for bytes that followed ``n`` times."""
    parts = []
    for k in orders:
        key, at = np.unique(keys[n > 0] & np.uint64((1 << 8 * (k + 1)) - 1), return_inverse=True)
        sizes = np.bincount(at, n[n > 0], len(key)) * SEEN - 1
        owner = np.unique(key >> np.uint64(8), return_inverse=True)[1]
        total = np.bincount(owner, sizes)[owner] if len(key) else sizes
        parts.append((np.full(len(key), k), key, sizes, total))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


class Lookup:
    """Positions of 64-bit keys in a table, by hash."""

    def __init__(self, keys: np.ndarray):
        self.shift = np.uint64(64 - max(1, len(keys).bit_length()))
        slots = self._slot(keys)
        self.order = np.argsort(slots, kind="stable")
        self.keys = np.append(keys[self.order], np.uint64(2**64 - 1))
        sizes = np.bincount(slots.view(np.int64), minlength=1 << int(64 - self.shift))
        self.longest = int(sizes.max(initial=0))
        self.first = np.zeros(len(sizes) + 1, dtype=np.int32)
        np.cumsum(sizes, out=self.first[1:])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slot = self._slot(keys)
        at = self.first[slot]
        found = self.keys[at] == keys
        out = np.where(found, at, -1)
        open_ = np.flatnonzero(~found)
        for _ in range(1, self.longest):
            at = at[open_] if len(at) != len(open_) else at
            at = np.minimum(at + 1, len(self.keys) - 1)
            found = self.keys[at] == keys[open_]
            out[open_[found]] = at[found]
            open_, at = open_[~found], at[~found]
        known = out >= 0
        out[known] = self.order[out[known]]
        return out


class Trie:
    """Log10 probabilities from counted nodes.

    A node is an ``order``, a ``key`` (context and byte) and ``n``; ``total`` counts
    all bytes after its context, those without a node of their own included.
    ``shorter`` has the nodes of the lowest orders, if they are known already.
    """

    def __init__(self, order: np.ndarray, key: np.ndarray, n: np.ndarray, total: np.ndarray,
                 shorter: Trie | None = None, longest: int = ORDER):
        self.nodes, self.contexts = ([*shorter.nodes], [*shorter.contexts]) if shorter else ([], [])
        for k in range(len(self.nodes), longest + 1):
            at_order = np.flatnonzero(order == k)
            at_order = at_order[np.argsort(key[at_order])]
            keys, counts = key[at_order].astype(np.uint64), n[at_order].astype(np.float64)
            owner, first, at = np.unique(keys >> np.uint64(8), return_index=True, return_inverse=True)
            totals, kinds = total[at_order][first].astype(np.float64), np.bincount(at)
            # Escapes: one for each kind of byte, and all bytes without a node.
            escapes = kinds + totals - np.bincount(at, counts)
            # What the next shorter context has left once the bytes seen here are left out.
            rest, rest_escapes = np.zeros(len(owner)), np.zeros(len(owner))
            if k and len(owner):
                mask = np.uint64((1 << 8 * k) - 1)
                below, context = self.nodes[-1], self.contexts[-1]
                parent = context["find"].find(owner & (mask >> np.uint64(8)))
                seen_here = np.bincount(at, below["n"][below["find"].find(keys & mask)])
                rest = context["weight"][parent] - seen_here - kinds
                rest_escapes = context["escapes"][parent] - kinds
            left = rest > 0  # with nothing left, the shorter context is passed over for free
            weight = totals + kinds
            self.contexts.append({
                "find": Lookup(owner), "weight": weight, "escapes": escapes,
                "escape": np.log10(escapes / weight), "rest": np.log10(np.where(left, rest, 1)),
                "rest_escape": np.log10(np.where(left & (rest_escapes > 0), rest_escapes, 1)
                                        / np.where(left, rest, 1))})
            self.nodes.append({"find": Lookup(keys), "n": counts, "log": np.log10(counts),
                               "first": np.log10(counts / weight[at])})
        self.unseen = -np.log10(max(256 - len(self.nodes[0]["n"]), 1))

    def score(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte after its context."""
        out = np.zeros(len(keys))
        left = np.arange(len(keys))  # bytes not found so far
        above = np.full(len(keys), -1)  # the longer context each has escaped from
        for k in range(ORDER, -1, -1):
            nodes, here = self.nodes[k], self.contexts[k]
            key = keys[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            node = nodes["find"].find(key)
            found = node >= 0
            longest = above[found] < 0
            got = node[found]
            value = nodes["first"][got]
            if not longest.all():
                longer = self.contexts[k + 1]
                value = np.where(longest, value, nodes["log"][got] - longer["rest"][above[found]])
            out[left[found]] += value
            left, above, key = left[~found], above[~found], key[~found]
            if not len(left):
                return out
            context = here["find"].find(key >> np.uint64(8))
            known = context >= 0
            first = known & (above < 0)
            out[left[first]] += here["escape"][context[first]]
            later = above >= 0
            if later.any():
                out[left[later]] += self.contexts[k + 1]["rest_escape"][above[later]]
            above = context
        out[left] += self.unseen
        return out


def words_of(texts: pa.Array) -> list[list[bytes]]:
    return [(t or b"").lower().split() for t in texts.to_pylist()]


def in_blocks(docs: DataFrame) -> DataFrame:
    """The texts in blocks, with what they hold (``BLOCKS``).

    Rows of the ``kind`` word (by hash) and short (a byte and those before it) count
    training texts, ``n`` times each.  A row of kind part has ``n`` contexts of a block
    with their bytes (``keys``) for the model's part ``key``, and their counts in training
    texts (``data``).  One of kind texts has some of a block's rows of ``docs``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(kind: str, size: int, **columns) -> pa.RecordBatch:
            types = {"kind": pa.string(), "keys": pa.binary(), "data": pa.binary()}
            columns["kind"] = [kind] * size
            names = [x.split()[0] for x in BLOCKS.split(", ")]
            return pa.record_batch([pa.array(columns.get(c, [None] * size), types.get(c, pa.int64()))
                                    for c in names], names)

        block = TaskContext.get().partitionId() << 33
        words: Counter[bytes] = Counter()
        runs: list[tuple[np.ndarray, np.ndarray]] = []  # distinct contexts and their counts

        def passed_on() -> Iterator[pa.RecordBatch]:
            if words:
                yield rows("word", len(words), key=word_hashes(list(words)),
                           n=np.fromiter(words.values(), np.int64))
                words.clear()
            if runs:
                keys, sizes = merged(runs)
                runs.clear()
                short, at = np.unique(keys & np.uint64((1 << 8 * SHORT) - 1), return_inverse=True)
                yield rows("short", len(short), key=short.astype(np.int64),
                           n=np.bincount(at, sizes).astype(np.int64))
                last = keys >> np.uint64(8) & np.uint64((1 << 8 * SHORT) - 1)
                part = (last * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.uint16) % PARTS
                order = np.argsort(part, kind="stable")
                numbers, starts = np.unique(part[order], return_index=True)
                each = np.split(order, starts[1:])
                yield rows("part", len(each), block=[block] * len(each), key=numbers.astype(np.int64),
                           n=[len(x) for x in each], keys=[packed(keys[x]) for x in each],
                           data=[packed(sizes[x].astype(np.uint32)) for x in each])

        for batch in batches:
            for lo in range(0, len(batch), TEXTS):
                part = batch.slice(lo, TEXTS)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(
                        compression="zstd")) as writer:
                    writer.write_batch(part)
                yield rows("texts", 1, block=[block], data=[sink.getvalue().to_pybytes()])
                for held_out in (False, True):
                    texts = words_of(part["text"].filter(pa.array(
                        [h == held_out for h in part["held_out"].to_pylist()], pa.bool_())))
                    if not texts:
                        continue
                    if not held_out:
                        words.update(chain.from_iterable(texts))
                        words[END] += len(texts)
                    buffer, starts, stops = as_bytes(texts)
                    inside = np.zeros(len(buffer) - ORDER + 1, dtype=np.int8)
                    inside[starts] += 1
                    inside[stops] -= 1
                    inside = np.cumsum(inside, dtype=np.int8)[:-1].astype(bool)
                    for at in range(0, len(inside), BYTES):
                        stop = min(at + BYTES, len(inside))
                        new = np.sort(contexts(buffer, at, stop)[inside[at:stop]])
                        first = np.flatnonzero(np.diff(new, prepend=~new[:1]))
                        n = np.diff(first, append=len(new))
                        add_run(runs, new[first], n * (not held_out))
                if len(words) > HELD or runs and len(runs[0][0]) > 4 * HELD:
                    yield from passed_on()
                    block += 1
        yield from passed_on()

    return docs.mapInArrow(run, BLOCKS)


def served(blocks: DataFrame, short: Trie) -> DataFrame:
    """For each part of a block's contexts, their log-probabilities (``data``)."""
    shipped = blocks.sparkSession.sparkContext.broadcast(short)

    def serve(table: pa.Table) -> pa.Table:
        runs: list[tuple[np.ndarray, np.ndarray]] = []
        asked = list(zip(*(table[c].to_pylist() for c in ("n", "keys", "data")), strict=True))
        for n, keys, sizes in asked:
            add_run(runs, unpacked(keys, n, np.uint64), unpacked(sizes, n, np.uint32).astype(np.int64))
        keys, sizes = merged(runs)
        trie = Trie(*nodes(keys, sizes, range(SHORT, ORDER + 1)), shorter=shipped.value)
        logs = trie.score(keys).astype(np.float32)
        data = [packed(logs[np.searchsorted(keys, unpacked(k, n, np.uint64))]) for n, k, _ in asked]
        return pa.table({"block": table["block"], "n": table["n"], "keys": table["keys"],
                         "data": pa.array(data, pa.binary())})

    return blocks.where("kind = 'part'").groupBy("key").applyInArrow(serve, SERVED)


def frequent(counts: DataFrame, total: int, most: int) -> DataFrame:
    """Rows with at least one in ``most`` of the ``total``: ``most`` rows or fewer for each total."""
    return counts.where(F.col("n") >= -(-total // most))


def score(docs: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``, ``held_out``) by what the others teach.

    ``score`` is the model's log10 probability of the text.  ``base_score`` is that
    of the word model ``(c + 0.5) / (N + 0.5 (V + 1))``, where a word or end occurs
    ``c`` times among the ``N`` (``train_tokens``) of ``V`` kinds in training texts.
    ``n_tokens`` counts a text's words and its end, ``n_known`` those seen in training.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"),
                       F.coalesce(F.col(held_out), F.lit(False)).alias("held_out"))
    blocks = tables.stored(in_blocks(docs.select(
        F.monotonically_increasing_id().alias("place"), "doc_id", "text", "held_out")), "text-blocks")
    counts = tables.stored(blocks.where("kind in ('word', 'short')").groupBy("kind", "key")
                           .agg(F.sum("n").alias("n")), "corpus-counts")
    totals = {r["kind"]: r for r in counts.groupBy("kind").agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()}
    n, kinds = (totals["word"][c] if "word" in totals else 0 for c in ("n", "kinds"))
    word_counts = counts.where("kind = 'word'").select(F.col("key").alias("word"), F.col("n").alias("c"))

    short = counts.where("kind = 'short'").select("key", "n").toArrow()
    short = nodes(short["key"].to_numpy().astype(np.uint64), short["n"].to_numpy(), range(SHORT))
    common = frequent(counts.where("kind = 'word'"), n, COMMON_WORDS).select("key", "n").toArrow()
    shipped = spark.sparkContext.broadcast((common["key"].to_numpy(), common["n"].to_numpy()))

    def run(table: pa.Table) -> pa.Table:
        known_words, known_n = shipped.value
        lookup = Lookup(known_words.view(np.uint64))
        answers = [x for x in zip(*(table[c].to_pylist() for c in ("n", "keys", "data")), strict=True)]
        asked = Lookup(np.concatenate([unpacked(k, size, np.uint64) for size, k, _ in answers if k]))
        key_logs = np.concatenate([unpacked(x, size, np.float32) for size, k, x in answers if k])
        out: list[pa.RecordBatch] = []
        for raw in (x for _, k, x in answers if k is None):
            for part in pa.ipc.open_stream(raw):
                texts = words_of(part["text"])
                buffer, starts, stops = as_bytes(texts)
                logs = np.zeros(len(buffer) - ORDER + 1)
                for at in range(0, len(logs) - 1, BYTES):
                    stop = min(at + BYTES, len(logs) - 1)
                    at_keys = asked.find(contexts(buffer, at, stop))
                    logs[at:stop] = np.where(at_keys >= 0, key_logs[at_keys], 0)  # none between texts
                scores = np.add.reduceat(logs, np.stack([starts, stops], axis=1).ravel())[::2]

                number: defaultdict[bytes, int] = defaultdict(count().__next__)
                lengths = np.array([len(t) + 1 for t in texts])
                word = np.fromiter((number[w] for t in texts for w in (*t, END)), np.int64, lengths.sum())
                text = np.repeat(np.arange(len(texts)), lengths)
                hashes = word_hashes(list(number))
                at = lookup.find(hashes.view(np.uint64))
                is_known = (at >= 0)[word]
                c_log = np.log10(np.append(known_n, 1)[at] + 0.5)
                out.append(pa.record_batch(
                    [part["place"], part["doc_id"], part["held_out"],
                     pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.int64()),
                     pa.array(lengths), pa.array(np.bincount(text[is_known], minlength=len(texts))),
                     pa.array(np.bincount(text[is_known], c_log[word[is_known]], len(texts))),
                     pa.array(scores)], [x.split()[0] for x in SCORES.split(", ")]))
                # Words whose counts this task does not hold, to be looked up by a join.
                pairs, n_pairs = np.unique(text[~is_known] * len(number) + word[~is_known],
                                           return_counts=True)
                places = np.array(part["place"])[pairs // len(number)]
                none = pa.nulls(len(pairs), pa.int64())
                out.append(pa.record_batch(
                    [pa.array(places), none, none.cast(pa.bool_()), pa.array(hashes[pairs % len(number)]),
                     pa.array(n_pairs), none, none, none.cast(pa.float64()), none.cast(pa.float64())],
                    [x.split()[0] for x in SCORES.split(", ")]))
        return pa.Table.from_batches(out)

    answers = served(blocks, Trie(*short, longest=SHORT - 1))
    scored = tables.stored(answers.unionByName(blocks.where("kind = 'texts'").select(answers.columns))
                           .groupBy("block").applyInArrow(run, SCORES), "text-scores")
    c = F.coalesce("c", F.lit(0))
    looked_up = (scored.where("word is not null").select("place", "word", "n")
                 .join(word_counts, "word", "left")
                 .select("place", F.when(c > 0, F.col("n")).otherwise(0).alias("n_known"),
                         (F.col("n") * F.log10(c + 0.5)).alias("logs"))
                 .groupBy("place").agg(F.sum("n_known").alias("more_known"), F.sum("logs").alias("more_logs")))
    per_token = F.log10(F.lit(n + 0.5 * (kinds + 1)))
    return (scored.where("word is null").join(looked_up, "place", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(n).cast("bigint").alias("train_tokens"),
                    (F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
                     - F.col("n_tokens") * per_token).alias("base_score"), "score"))


def scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a fifth of them is held out from training."""
    docs = tables.read(spark, folder, "documents")
    return score(docs.select("doc_id", "text", (share("doc_id", 5) == 1).alias("held_out")))
