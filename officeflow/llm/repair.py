"""Repairing the structure of conversations with the cheapest edits.

A sound conversation has at most one system turn, first, and then user and assistant
turns by turns, ending with the assistant.  Each turn is kept, given another role or
deleted, and empty turns may be inserted; blank and repeated turns must be deleted.

The cheapest edits follow from the cost still to come, computed from the last turn to
the first for each of four states (what the turns so far end with).  These four costs
never differ by more than a few units, so that only a few dozen vectors occur once the
least is taken off.  As in the method of the Four Russians, a table holds what every
block of ``BLOCK`` turns makes of every such vector; a conversation then takes one lookup
a block.  To find the edits, blocks are expanded again from their end, and of equally
cheap edits the first in the alphabet is taken from the first turn on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from officeflow.llm import tables

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: Turns looked up at a time.
BLOCK = 4

# What a conversation ends with so far: nothing, a system, a user or an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)  # the role that a given or inserted turn must have
# Symbols of turns: 0, 2, 4 and 6 for the initials s, u, a and any other, 1 more if truncated; then
# a turn to delete, and no turn.
_DROP, _NONE = 8, 9
_SYMBOLS = 10

_WHITE = r"[\x20\x09-\x0D]"


def _keeps(state: int, symbol: int) -> int | None:
    """The state after keeping a turn as it is, or None where its role does not fit."""
    initial = symbol // 2
    if initial == 0:
        return _SYSTEM if state == _START else None
    role = (None, _USER, _ASSISTANT, None)[initial]
    return role if role == _NEXT[state] else None


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


_END = _with_inserts([0, 99, 99, 0])


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """The costs still to come before a turn, given those after it."""
    if symbol == _NONE:
        return after
    costs = [DELETE + cost for cost in after]
    if symbol != _DROP:
        more = TRUNCATED * (symbol % 2)
        for state in range(4):
            kept = _keeps(state, symbol)
            costs[state] = min(costs[state], REROLE + more + after[_NEXT[state]],
                               *([] if kept is None else [more + after[kept]]))
    return _with_inserts(costs)


@cache
def block_tables() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All vectors less their least cost, and for a vector and a block the vector before it and the cost added."""
    vectors = [tuple(c - min(_END) for c in _END)]
    number = {vectors[0]: 0}
    step, added = [], []
    for vector in vectors:  # grows while new vectors turn up
        costs = [_before(symbol, vector) for symbol in range(_SYMBOLS)]
        added.append([min(c) for c in costs])
        step.append([])
        for cost in costs:
            reduced = tuple(c - min(cost) for c in cost)
            if reduced not in number:
                number[reduced] = len(vectors)
                vectors.append(reduced)
            step[-1].append(number[reduced])
    one, one_added = np.array(step), np.array(added)
    before, cost = one, one_added
    for _ in range(BLOCK - 1):  # going back, the next turn is a higher digit of the block's number
        cost = (cost[:, :, None] + one_added[before]).transpose(0, 2, 1).reshape(len(vectors), -1)
        before = one[before].transpose(0, 2, 1).reshape(len(vectors), -1)
    return vectors, before, cost


def cheapest_edits(symbols: np.ndarray) -> tuple[int, list[str], list[str]]:
    """The cost, and for each turn (and the end) its edits and the initials of the roles they give."""
    vectors, before, added = block_tables()
    padding = -len(symbols) % BLOCK
    turns = np.concatenate([np.full(padding, _NONE), symbols]).astype(np.int64).reshape(-1, BLOCK)
    blocks = (turns @ _SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()
    vector, after, cost = 0, [], min(_END)
    for block in reversed(blocks):
        after.append(vector)
        cost += int(added[vector, block])
        vector = int(before[vector, block])
    cost += vectors[vector][_START]

    state = _START
    edits, roles = [], []

    def insert() -> tuple[str, str]:
        nonlocal state
        state = _NEXT[state]
        return "I", " sua"[state]

    for block, vector in zip(turns.tolist(), reversed(after), strict=True):
        ahead = [vectors[vector]]
        for symbol in reversed(block):
            ahead.append(_before(symbol, ahead[-1]))
        for symbol in block:
            here, then = ahead.pop(), ahead[-1]
            if symbol == _NONE:
                continue
            done, given = "", ""
            while True:
                left = here[state]
                more = TRUNCATED * (symbol % 2)
                if left == DELETE + then[state]:
                    done += "D"
                    break
                if left == INSERT + here[_NEXT[state]]:
                    letter, role = insert()
                    done, given = done + letter, given + role
                    continue
                kept = _keeps(state, symbol) if symbol != _DROP else None
                keep = kept is not None and left == more + then[kept]
                state = kept if keep else _NEXT[state]
                done, given = done + ("K" if keep else "R"), given + " sua"[state]
                break
            edits.append(done)
            roles.append(given)
    done, given = "", ""
    while _END[state]:
        letter, role = insert()
        done, given = done + letter, given + role
    return cost, [*edits, done], [*roles, given]


def inspect(turns: DataFrame) -> DataFrame:
    """Each turn with its ``place`` in its conversation (from 0), its ``fault`` and whether it is ``illegal``.

    A fault is ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (does
    not end like a sentence), the first that holds.  A turn is illegal if its role cannot
    follow that of the turn before it.
    """
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(Window.partitionBy("conv_id").orderBy("place")),
                    F.substring("role", 1, 1))
    return (turns.select("conv_id", F.col("turn").cast("bigint"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("place", F.row_number().over(in_order) - 1)
            .withColumn("again", F.row_number().over(same) > 1)
            .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))
            .withColumn("fault", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
                        .when(F.col("again"), "duplicate")
                        .when(~F.col("text").rlike(rf"[.!?]{_WHITE}*\z"), "truncated"))
            .drop("again"))


def plan_edits(inspected: DataFrame) -> DataFrame:
    """``conv_id``, ``cost``, and the ``edits`` and ``roles`` of each turn and of the end.

    Only a symbol for each turn is gathered, as long as the row of edits that comes out.
    """
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 2).when(initial == "a", 4).otherwise(6)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), _DROP).otherwise(
        role + F.when(F.col("fault") == "truncated", 1).otherwise(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest_edits(np.frombuffer(bytes.fromhex(s), np.uint8)) for s in batch["symbols"].to_pylist()]
            cost, edits, roles = zip(*found, strict=True) if found else ((), (), ())
            yield pa.record_batch([batch["conv_id"], pa.array(cost, pa.int64()), pa.array(edits, pa.list_(pa.string())),
                                   pa.array(roles, pa.list_(pa.string()))], ["conv_id", "cost", "edits", "roles"])

    kind = inspected.schema["conv_id"].dataType.simpleString()
    gathered = F.array_sort(F.collect_list(F.struct("place", F.lpad(F.hex(symbol), 2, "0").alias("symbol"))))
    return (inspected.groupBy("conv_id").agg(F.array_join(gathered["symbol"], "").alias("symbols"))
            .mapInArrow(run, f"conv_id {kind}, cost bigint, edits array<string>, roles array<string>"))


def repaired_turns(inspected: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place``, ``part``, ``role`` and ``text``.

    ``place`` is that of the turn that an edit belongs to and ``part`` counts within it.
    """
    steps = plan.select("conv_id", F.posexplode(F.arrays_zip("edits", "roles")).alias("place", "step")) \
        .where("step.roles <> ''")
    role = F.when(F.col("initial") == "u", "user").when(F.col("initial") == "a", "assistant").otherwise("system")
    own = F.col("part") == F.length("step.roles") - 1
    last = F.substring("step.edits", -1, 1)
    joined = steps.alias("s").join(
        inspected.select(F.col("conv_id").alias("c"), F.col("place").alias("p"), F.col("role").alias("old_role"), "text"),
        F.expr("conv_id <=> c and place = p"), "left")
    return (joined.select("conv_id", "place", "step", "old_role", "text",
                          F.posexplode(F.regexp_extract_all("step.roles", F.lit("."), F.lit(0))).alias("part", "initial"))
            .select("conv_id", "place", "part",
                    F.when(own & (last == "K"), F.col("old_role")).otherwise(role).alias("role"),
                    F.when(own & last.isin("K", "R"), F.col("text")).otherwise("").alias("text")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, hashed as they stream by in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = (), None
        for batch in batches:
            done = []
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist(), strict=True):
                if current != (conv,):
                    if digest:
                        done.append((*current, digest.hexdigest()))
                    current, digest = (conv,), hashlib.sha256(line)
                else:
                    digest.update(b"\n" + line)
            if done:
                yield rows(done, batch.schema.field("conv_id").type)
            kind = batch.schema.field("conv_id").type
        if digest:
            yield rows([(*current, digest.hexdigest())], kind)

    def rows(found: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        ids, digests = zip(*found, strict=True)
        return pa.record_batch([pa.array(ids, kind), pa.array(digests)], ["conv_id", "repaired_sha256"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "place", "part", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "place", "part").select("conv_id", "line")
            .mapInArrow(run, f"conv_id {kind}, repaired_sha256 string"))


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns``, its cheapest repair and the digest of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Turns follow each other by ``turn``, NULL first, and those of one number by role and
    text.  NULL text and roles count as empty; turns without a ``conv_id`` form one
    conversation.  An empty table gives an empty result.
    """
    inspected = tables.stored(inspect(turns), "inspected-turns")
    plan = tables.stored(plan_edits(inspected), "conversation-edits")
    faults = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    counts = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count.alias(name) for name, count in faults.items()], F.count_if("illegal").alias("illegal"))
    digests = conversation_digests(repaired_turns(inspected, plan))
    found = counts.alias("n").join(plan.alias("p"), F.expr("n.conv_id <=> p.conv_id")) \
        .join(digests.alias("d"), F.expr("n.conv_id <=> d.conv_id"), "left")
    return found.select("n.*", "cost", F.array_join("edits", "").alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
