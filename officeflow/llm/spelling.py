"""Grouping spelling variants: words one edit apart, found through permuterm rotations.

A word ends with a terminator and is written in all its rotations.  Two words that differ
in one replaced character share the rotation that starts after it, up to that character;
a word that lacks the character has the shared part as a whole rotation.  So after
sorting, all words one edit apart stand together, and each such group holds at most one
word for each letter of the alphabet.  Spark sorts the rotations and scans the groups.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from officeflow.llm import tables

SHORTEST = 5
OCCURRENCES = 3
#: A word's form is at least this many times as common.
RATIO = 2
#: Words that a task counts before it hands them on.
HELD_WORDS = 500_000
#: Longer words stand for their rotations by digests, so that rotations do not grow with the square.
WRITTEN_OUT = 64
_END = "\0"


def count_words(docs: DataFrame, shortest: int = SHORTEST, occurrences: int = OCCURRENCES) -> DataFrame:
    """``word`` and ``n`` for runs of Latin letters in ``docs`` (``text``), with A-Z in lower case."""
    pattern = re.compile(r"[a-zÀ-ÿ]{%d,}" % shortest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                   ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                # For bytes, lower() changes A-Z alone.
                counts.update(pattern.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return (docs.select(F.col("text").cast("binary")).mapInArrow(run, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


def rotations(word: str) -> Iterator[tuple[str, str]]:
    """The sorted keys of a word, each with its part in the group.

    ``whole`` is a full rotation, for words with a character more.  The others leave out
    the character after the key's text: ``repeat`` if it equals the one before it, when
    the same shorter word has been met already, and ``edited`` otherwise.
    """
    n = len(word)
    if n <= WRITTEN_OUT:
        around = word + _END + word + _END
        wholes = [around[i:i + n + 1] for i in range(n + 1)]
        edits = [around[i + 1:i + 1 + n] for i in range(n)]
    else:
        from xxhash import xxh3_128

        def digests(letters: str) -> list[str]:
            state, out = xxh3_128(), []
            for letter in ["", *letters]:
                state.update(letter.encode())
                out.append(state.hexdigest())
            return out

        heads, tails = digests(word), digests(word[::-1])[::-1]
        wholes = [f"{n}{_END}{heads[i]}{tails[i]}" for i in range(n + 1)]
        edits = [f"{n - 1}{_END}{heads[i]}{tails[i + 1]}" for i in range(n)]
    yield from ((key, "whole") for key in wholes)
    yield from ((key, "repeat" if i and word[i - 1] == word[i] else "edited") for i, key in enumerate(edits))


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (``word``, ``n``) with others one edit apart: ``n_near``, and the commonest as ``best``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, len(batch), 5000):
                part = batch.slice(lo, 5000)
                rows = [(key, role, word, n) for word, n in zip(
                    part["word"].to_pylist(), part["n"].to_pylist(), strict=True) for key, role in rotations(word)]
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)],
                                      ["rotation", "role", "word", "n"])

    group = Window.partitionBy("rotation")
    by_count = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less"), "word")
    excluded = F.when(F.col("role") == "whole", F.count_if(F.col("role") == "repeat").over(by_count)) \
        .when(F.col("role") == "repeat", F.count_if(F.col("role") == "whole").over(by_count)).otherwise(0)
    first, second = F.first(entry).over(by_count), F.nth_value(entry, 2).over(by_count)
    return (words.mapInArrow(run, "rotation string, role string, word string, n bigint")
            .select("word", (F.count("*").over(by_count) - 1 - excluded).alias("near"),
                    F.when(first["word"] == F.col("word"), second).otherwise(first).alias("best"))
            .where("best is not null")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best")))


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain, for the links ``word``, ``form``.

    Every pass doubles the steps taken.  Forms grow more common, so chains end.
    """
    state = tables.stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = tables.stored(
            state.join(further, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if state.where("moved").isEmpty():
            return state.drop("moved")
        state = state.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, occurrences: int = OCCURRENCES,
                      ratio: int = RATIO) -> DataFrame:
    """Common words of ``docs`` (``text``), each with the more common word that it is a variant of.

    Returns ``word``, ``form`` (the commonest word one edit away, if at least ``ratio``
    times as common; of equally common ones the first by code points), ``root`` (the end
    of the chain of forms), ``n``, ``n_near`` (words one edit away) and ``form_n``.  NULL
    and empty texts have no words, and repeated rows count again.  An empty table gives an
    empty result.
    """
    words = tables.stored(count_words(docs, shortest, occurrences), "words")
    near = words.join(near_words(words), "word", "left")
    form_n = -F.col("best.less")
    common = form_n >= ratio * F.col("n")
    found = tables.stored(near.select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, form_n).alias("form_n")), "word-forms")
    return (found.join(roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
