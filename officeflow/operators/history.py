"""Per-session conversion history: a bounded list of distinct entries.

The rule is a fold over a session's entries in order: an entry already in the
list changes nothing (it is not moved); otherwise it is appended, and when the
list then holds more than ``cap`` entries the oldest is dropped.  A dropped
entry may come back later.  This is not ``distinct`` plus ``limit``: with a cap
of 2, ``a b a c a`` ends as ``[c, a]``.

The fold is sequential within a session, so sessions are hash-partitioned,
sorted, and folded while streaming through Arrow batches: the state per session
is at most ``cap`` strings and a long session never has to fit in memory.
Invalid rows and re-delivered copies are removed before the shuffle, and an
entry repeating the one just before it is dropped in the JVM before the fold.

A session with very many rows is folded in pieces at the same time.  A piece starts from
an empty list first, then from what the piece before it ended with, and only until the
two lists agree: from there on they stay equal.  This repeats while a piece's start
changes, so the result is that of one fold over the whole session.

The same order splits a session into visits, separated by long pauses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


from officeflow import config
from officeflow.functions.ordering import BUCKET, POSITION, ordered_buckets, with_previous

#: A session with more rows than this is folded in pieces.
CROWDED = 1_000_000

HISTORY_SCHEMA = "session_id bigint, position int, entry string"


def make_history_fold(cap: int = config.HISTORY_CAP):
    """Build the executor-side fold over Arrow batches sorted by session and order.

    Everything the executors run is defined inside this function, so it is
    shipped by value with the task and needs nothing installed on executors.
    The returned function takes an iterator of pandas batches with columns
    ``session_id`` and ``entry`` and yields each session's final list.
    """

    def add(entries: list, members: set, entry) -> None:
        if entry in members:
            return
        entries.append(entry)
        members.add(entry)
        if len(entries) > cap:
            members.discard(entries.pop(0))

    def fold(batches):
        import pandas as pd

        out_s: list = []
        out_p: list = []
        out_e: list = []

        def frame():
            return pd.DataFrame({"session_id": pd.Series(out_s, dtype="int64"),
                                 "position": pd.Series(out_p, dtype="int32"),
                                 "entry": pd.Series(out_e, dtype="object")})

        def flush(session, entries):
            for i, e in enumerate(entries, start=1):
                out_s.append(session)
                out_p.append(i)
                out_e.append(e)

        current, entries, members = None, [], set()
        for pdf in batches:
            for s, e in zip(pdf["session_id"].tolist(), pdf["entry"].tolist()):
                if s != current:
                    if current is not None:
                        flush(current, entries)
                    current, entries, members = s, [], set()
                add(entries, members, e)
            if len(out_s) >= 10000:
                yield frame()
                out_s, out_p, out_e = [], [], []
        if current is not None:
            flush(current, entries)
        if out_s:
            yield frame()

    return fold


def fold_entries(entries, cap: int = config.HISTORY_CAP) -> list:
    """The final list for one sequence of entries, folded one by one on the driver (for checks)."""
    out: list = []
    members: set = set()
    for e in entries:
        if e in members:
            continue
        out.append(e)
        members.add(e)
        if len(out) > cap:
            members.discard(out.pop(0))
    return out


def session_histories(entries: DataFrame, order: tuple[str, ...] = ("ts", "request_id"),
                      cap: int = config.HISTORY_CAP, partitions: int | None = None,
                      crowded: int = CROWDED) -> DataFrame:
    """Final history list per session from rows ``(session_id, *order, entry)``.

    Rows must already be the valid ones, one per request.  Output: one row per
    session and position, 1 being the oldest retained entry.
    """
    # At most one row for each ``crowded`` rows.
    packed = entries.groupBy("session_id").count().where(F.col("count") > crowded).select("session_id")
    if packed.isEmpty():
        return _folded_whole(entries, order, cap, partitions)
    packed = F.broadcast(packed)
    return _folded_whole(entries.join(packed, "session_id", "left_anti"), order, cap, partitions).unionByName(
        _folded_in_pieces(entries.join(packed, "session_id", "left_semi"), order, cap, partitions))


def _folded_whole(entries: DataFrame, order: tuple[str, ...], cap: int, partitions: int | None) -> DataFrame:
    n = partitions or int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_order = Window.partitionBy("session_id").orderBy(*order)
    # An entry equal to the one just before it in its session cannot change the
    # list (it was just appended or is already held), so it is dropped here in
    # the JVM, on the same partitioning and sort the fold uses.
    thinned = (entries.select("session_id", *order, "entry")
               .repartition(n, "session_id")
               .withColumn("_previous", F.lag("entry").over(by_order))
               .where(F.col("_previous").isNull() | (F.col("_previous") != F.col("entry")))
               .drop("_previous"))
    arranged = thinned.sortWithinPartitions("session_id", *order)
    return arranged.mapInPandas(make_history_fold(cap), HISTORY_SCHEMA)


def make_piece_fold(cap: int, starts: dict | None = None, alone: dict | None = None):
    """Fold each piece of a session (its rows in one bucket) from an empty list.

    With ``starts``, only its pieces are folded, from the lists given there.  ``alone``
    holds what each piece ends with from an empty list, which is the answer as soon as
    both lists agree.
    """
    def add(entries: list, entry) -> None:
        if entry not in entries:
            entries.append(entry)
            if len(entries) > cap:
                del entries[0]

    def fold(batches):
        import pandas as pd

        done, piece, held, empty, open_ = [], None, [], [], False

        def frame():
            return pd.DataFrame(done, columns=["bucket", "session_id", "entries"])

        for pdf in batches:
            for key in zip(pdf["bucket"].tolist(), pdf["session_id"].tolist(), pdf["entry"].tolist()):
                if key[:2] != piece:
                    if piece is not None and (starts is None or piece in starts):
                        done.append((*piece, held))
                    piece, empty = key[:2], []
                    held = [] if starts is None else list(starts.get(piece, ()))
                    open_ = starts is None or piece in starts
                if open_:
                    add(held, key[2])
                    if starts is not None:
                        add(empty, key[2])
                        if held == empty:
                            held, open_ = alone[piece], False
            if len(done) >= 10000:
                yield frame()
                done.clear()
        if piece is not None and (starts is None or piece in starts):
            done.append((*piece, held))
        if done:
            yield frame()

    return fold


def _folded_in_pieces(entries: DataFrame, order: tuple[str, ...], cap: int, buckets: int | None) -> DataFrame:
    schema = "bucket int, session_id bigint, entries array<string>"
    rows = ordered_buckets(entries.select("session_id", *order, "entry"), ["session_id", *order], buckets) \
        .select(F.col(BUCKET).alias("bucket"), "session_id", "entry")
    pieces = rows.mapInPandas(make_piece_fold(cap), schema).checkpoint()
    split = F.broadcast(pieces.groupBy("session_id").count().where("count > 1").select("session_id"))
    # A bucket holds two pieces of split sessions at most: its first and its last.
    alone = {(r["bucket"], r["session_id"]): list(r["entries"])
             for r in pieces.join(split, "session_id", "left_semi").collect()}
    in_order = sorted(alone, key=lambda piece: (piece[1], piece[0]))
    ends, used = dict(alone), {}
    while True:
        starts = {piece: ends[before] for before, piece in zip(in_order, in_order[1:])
                  if before[1] == piece[1] and ends[before] != used.get(piece, [])}
        if not starts:
            break
        again = rows.where(F.col("bucket").isin([bucket for bucket, _ in starts])) \
            .mapInPandas(make_piece_fold(cap, starts, alone), schema)
        ends |= {(r["bucket"], r["session_id"]): list(r["entries"]) for r in again.collect()}
        used |= starts
    last = {session: ends[bucket, session] for bucket, session in in_order}
    whole = pieces.join(split, "session_id", "left_anti").select("session_id", "entries")
    joined = entries.sparkSession.createDataFrame(list(last.items()), "session_id bigint, entries array<string>")
    return whole.unionByName(joined).select("session_id", F.posexplode("entries").alias("position", "entry")) \
        .withColumn("position", F.col("position") + 1)


def visits(edits: DataFrame, pause_minutes: float = 30, buckets: int | None = None) -> DataFrame:
    """Sessions split wherever more than ``pause_minutes`` pass between two edits.

    ``edits`` has ``session_id``, ``ts``, ``request_id`` and ``valid``, a row for each
    request.  Rows are numbered within range buckets and the counts of earlier buckets
    added, so a session shared by very many people is spread over all tasks.
    """
    tagged = ordered_buckets(edits.select("session_id", "ts", "request_id", "valid"),
                             ["session_id", "ts", "request_id"], buckets)
    rows = with_previous(tagged, F.struct("session_id", "ts"), "before")
    pause = F.make_dt_interval(secs=F.lit(pause_minutes * 60))
    starts = F.col("before").isNull() | (F.col("before.session_id") != F.col("session_id")) \
        | (F.col("ts") > F.col("before.ts") + pause)
    in_session = Window.partitionBy(BUCKET, "session_id").orderBy(POSITION)
    parts = (rows.withColumn("starts", starts.cast("long"))
             .withColumn("visit", F.sum("starts").over(in_session))
             .groupBy(BUCKET, "session_id", "visit")
             .agg(F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"),
                  F.count("*").alias("edits"), F.count_if("valid").alias("conversions")))
    # A session has one row here for each bucket that it reaches into.
    earlier = Window.partitionBy("session_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("session_id", BUCKET).agg(F.max("visit").alias("visits")) \
        .select("session_id", BUCKET, F.coalesce(F.sum("visits").over(earlier), F.lit(0)).alias("earlier"))
    return (parts.join(before, ["session_id", BUCKET])
            .groupBy("session_id", (F.col("earlier") + F.col("visit")).alias("visit"))
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("edits").alias("edits"), F.sum("conversions").alias("conversions")))


def history_of_conversions(converted: DataFrame, cap: int = config.HISTORY_CAP,
                           order: tuple[str, ...] = ("ts", "request_id")) -> DataFrame:
    """Session histories of converted rows (columns of ``convert_asof``)."""
    from officeflow.operators.conversion import history_entry

    valid = converted.where("valid").select("session_id", *order,
                                            history_entry().alias("entry"))
    return session_histories(valid, order, cap)


