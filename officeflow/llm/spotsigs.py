"""Document fingerprints from spot signatures.

Common words are everywhere in running text and rare in menus and lists.  Each
one that stands before a content word is an anchor: it makes a signature of itself
and the chain of the next two content words.  A text's fingerprint is the set of
its signatures, and two texts are alike as far as their sets overlap (Jaccard).

The first content word of a text counts as anchored, and so does one in eight of
the others, chosen by their chain, so that tables and languages without listed
words have fingerprints too.  A text of common words alone has one signature, of
all its words.  NULL texts, and texts without words, have the empty set; two empty
sets are alike (1), an empty and another are not (0).

``likeness`` compares given sets, and ``similar_pairs`` finds all pairs of documents
that are alike enough.  All of it runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
COMMON = tuple(dict.fromkeys(
    "a an and are as at be but by for from had has have he her his in is it not of on or she that the "
    "their there they this to was we were which will with you "
    "aber als am auf aus bei das dem den der des die ein eine einem einen einer er es für hat ich im ist mit "
    "nach nicht sich sie sind so und von war wie wird zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il la le les leur mais ne nous on ou par pas pour "
    "que qui sa se ses son sont sur un une vous "
    "al como con de del el ella en entre era es esta este la las lo los más no o para pero por que se sin "
    "sobre su sus un una y ya".split()))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def signatures(text: Column) -> Column:
    """The sorted set of a text's signatures, 32-bit numbers."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def chains(every: Column) -> Column:
        content = F.filter(F.transform(every, lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                           lambda w: ~w["word"].isin(*COMMON))

        def signature(first: Column, second: Column) -> Column:
            chain = F.xxhash64(first["word"], second["word"])
            before = F.get(every, first["at"] - 1)
            anchored = before.isin(*COMMON)
            return F.when(anchored, F.xxhash64(before, chain)) \
                .when(first["first"] | (F.pmod(chain, F.lit(8)) == 0), chain)

        def anchored(found: Column) -> Column:
            numbered = F.transform(found, lambda w, i: F.struct(
                w["word"].alias("word"), w["at"].alias("at"), (i == 0).alias("first")))
            return F.when(F.size(found) == 0, F.when(
                F.size(every) > 0, F.array(F.xxhash64(F.array_join(every, " ")))).otherwise(F.array())) \
                .otherwise(F.zip_with(numbered, F.slice(found, 2, F.size(found)), signature))

        return _with(content, anchored)

    made = F.filter(_with(words, chains), lambda s: s.isNotNull())
    return F.array_sort(F.array_distinct(F.transform(made, lambda s: s.bitwiseAND(F.lit(0xFFFFFFFF)))))


def fingerprint(found: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda s: F.lower(F.lpad(F.hex(s), 8, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard overlap of two sets."""
    shared = F.size(F.array_intersect(a, b))
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(shared / (both - shared))


def similar_pairs(sets: DataFrame, minimum: float = 0.5) -> DataFrame:
    """All pairs (``a`` < ``b``) of ``sets`` (unique ``doc_id``, ``found``) with a ``likeness`` of ``minimum``.

    ``minimum`` is above 0.  Sets that are alike enough share one of their rarest signatures,
    and their lengths are in the same class or in neighbouring ones, so only such sets meet.
    Empty sets make no pairs.
    """
    # The small amounts keep rounding from parting sets that are just alike enough.
    length_class = F.floor(F.log("n") / (F.log(F.lit(1 / minimum)) + 1e-9))
    each = sets.select("doc_id", F.size("found").alias("n"), F.explode("found").alias("signature"))
    uses = each.groupBy("signature").agg(F.count("*").alias("uses"))
    rarest = (each.join(uses, "signature").groupBy("doc_id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("uses", "signature"))).alias("all"))
              .select("doc_id", "n", length_class.alias("class"), F.inline(F.slice(
                  "all", F.lit(1), (F.col("n") - F.ceil(F.col("n") * minimum - 1e-9) + 1).cast("int"))))
              .where("uses > 1"))
    left = rarest.select(F.col("doc_id").alias("a"), F.col("n").alias("n_a"), "signature", "class")
    right = rarest.select(F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "signature", F.explode(
        F.array(*[F.col("class") + i for i in (-1, 0, 1)])).alias("class"))
    fits = F.least("n_a", "n_b") >= F.greatest("n_a", "n_b") * minimum - 1e-9
    pairs = left.join(right, ["signature", "class"]).where((F.col("a") < F.col("b")) & fits).select("a", "b").distinct()
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("found").alias("found_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("found").alias("found_b")), "b")
            .select("a", "b", likeness(F.col("found_a"), F.col("found_b")).alias("likeness"))
            .where(F.col("likeness") >= minimum))
