"""The language of a text: the one whose sample text compresses it best.

Each language is a zstandard dictionary of raw text, made from a bounded sample:
one excerpt of ``EXCERPT`` characters from each of at most ``EXCERPTS`` labelled
texts.  Texts are compared by their letters in lower case, in full.

A text that is NULL or has no letter is ``und`` with score 0.  Ties go to the
language that labelled texts have most often.  With no labelled text at all,
every text is ``und``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables
from officeflow.llm.compression import Compressors, middle, sample, share

EXCERPTS = 256
EXCERPT = 160
DICTIONARY = 1 << 14
BLOCK = 1024
LEVEL = 12
#: The smallest lead over the second language, as a share of its size, that counts as certain.
MARGIN = 0.01
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str | None) -> str:
    return _NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn(docs: DataFrame) -> dict[str, bytes]:
    """The dictionary of each ``lang`` in ``docs`` (``doc_id``, ``text``, ``lang``), the commonest first."""
    docs = docs.where("lang is not null and text is not null")
    excerpts = sample(docs, "lang", "doc_id", middle("text", EXCERPT), EXCERPTS).toArrow().to_pandas()
    often = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    out = {}
    for lang in sorted(often, key=lambda x: (-often[x], x)):
        mine = excerpts[excerpts["label"] == lang].sort_values("slot")["value"]
        # A word that an excerpt repeats says nothing more.
        lines = dict.fromkeys(" ".join(dict.fromkeys(letters(x).split())) for x in mine)
        out[lang] = " ".join(lines).encode()[:DICTIONARY]
    return {lang: text for lang, text in out.items() if text.strip()}


def detect(model: dict[str, bytes]) -> Column:
    """A function of a text column: ``lang``, ``score`` (0 to 1) and ``certain``."""

    @F.pandas_udf("lang string, score double, certain boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, compressors = list(model), Compressors(list(model.values()), BLOCK, LEVEL)

        def one(text: str | None) -> tuple[str, float, bool]:
            text = letters(text)
            if not names or not any(map(str.isalpha, text)):  # fractions and the like are no letters
                return UNKNOWN, 0.0, False
            sizes = compressors.sizes(f" {text} ".encode())
            best = min(range(len(names)), key=sizes.__getitem__)
            second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
            lead = (second - sizes[best]) / second
            return names[best], min(1.0, 0.5 + 2.5 * lead), lead >= MARGIN

        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score", "certain"])

    return run


def learn_from_folder(spark: SparkSession, folder: str) -> dict[str, bytes]:
    """Learn from the labelled documents; a fifth of them is held out."""
    return learn(tables.read(spark, folder, "documents").where(share("doc_id", 5) != 0))


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    found = detect(learn_from_folder(spark, folder))
    return (tables.read(spark, folder, "documents")
            .select("doc_id", (share("doc_id", 5) == 0).alias("held_out"), found("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.certain"))


def keep_certain(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose language is certain; texts without letters and narrow margins go."""
    found = detect(learn_from_folder(spark, folder))
    return docs.where(found("text")["certain"])
