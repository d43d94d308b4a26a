"""The quality of a text: whether good or bad sample text compresses it better.

Two zstandard dictionaries hold excerpts of labelled texts.  The difference of the
two compressed sizes, as a share of the text's size, becomes a probability by
logistic regression on other labelled texts; its second input says how short the
text is, since short texts show little difference.  Both samples are bounded:
``EXCERPTS`` texts for each label for the dictionaries, ``CALIBRATION`` for the curve.

NULL and empty texts get the probability that the curve gives to no evidence.  If
the labels lack one of the two classes, every text gets the share of good labels
(0.5 without any label).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.llm import tables
from officeflow.llm.compression import Compressors, middle, sample, share

EXCERPTS = 1000
EXCERPT = 100
CALIBRATION = 1500
DICTIONARY = 1 << 16
BLOCK = 256
LEVEL = 12
GOOD = 0.7


class Model(NamedTuple):
    dictionaries: tuple[bytes, bytes]  # of bad and of good text
    weights: tuple[float, float, float]


def _evidence(dictionaries: tuple[bytes, bytes]) -> Column:
    """A function of a text column: the inputs of the curve."""

    @F.pandas_udf("difference double, short double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(dictionaries, BLOCK, LEVEL)
        for texts in batches:
            rows = []
            for text in texts:
                data = (text or "").encode()
                bad, good = compressors.sizes(data)
                rows.append(((bad - good) / max(len(data), 1), 1 / (1 + len(data) / 50)))
            yield pd.DataFrame(rows, columns=["difference", "short"], dtype="float64")

    return run


def _fit(inputs: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, slightly held back so that it always has an answer."""
    x = np.column_stack([np.ones(len(inputs)), inputs])
    w = np.zeros(x.shape[1])
    hold = np.array([1e-6, 1e-6, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (good - p)) - hold * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(hold)
        step = np.linalg.solve(bend, slope)
        w += np.clip(step, -20, 20)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) and the texts of ``docs``."""
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(counts) < 2:
        share_good = 0.5 if not counts else float(1 in counts)
        return Model((b"", b""), (30.0 * (2 * share_good - 1), 0.0, 0.0))
    # A few thousand ids, so that the texts are not shuffled to find them.
    chosen = F.broadcast(sample(labels, "quality", "doc_id", F.col("doc_id"), EXCERPTS + CALIBRATION)
                         .withColumnRenamed("value", "doc_id"))
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    excerpts = texts.where(F.col("slot") < EXCERPTS) \
        .select("label", "slot", middle("text", EXCERPT).alias("text")).toArrow().to_pandas().sort_values("slot")
    bad, good = ("\n".join(dict.fromkeys(excerpts[excerpts["label"] == q]["text"])).encode()[:DICTIONARY]
                 for q in (0, 1))
    curve = (texts.where(F.col("slot") >= EXCERPTS).select("label", _evidence((bad, good))("text").alias("x"))
             .select("label", "x.difference", "x.short").toArrow().to_pandas())
    label = curve["label"].to_numpy(dtype=float)
    # Both labels are sampled alike; the weights restore how common each is.
    sampled = {q: max(int((label == q).sum()), 1) for q in (0, 1)}
    weight = np.where(label == 1, counts[1] / sampled[1], counts[0] / sampled[0])
    return Model((bad, good), _fit(curve[["difference", "short"]].to_numpy(dtype=float), label,
                                   weight * len(label) / max(weight.sum(), 1)))


def rate(model: Model, text: str) -> Column:
    """The probability that a text is good."""
    x, (base, difference, short) = _evidence(model.dictionaries)(text), model.weights
    return 1 / (1 + F.exp(-(F.lit(base) + x["difference"] * difference + x["short"] * short)))


def learn_from_folder(spark: SparkSession, folder: str) -> Model:
    """Learn from the labels of three quarters of the documents; the rest is held out."""
    return learn(tables.read(spark, folder, "documents"),
                 tables.read(spark, folder, "labels").where(share("doc_id", 4) != 2))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    model = learn_from_folder(spark, folder)
    return (tables.read(spark, folder, "documents")
            .select("doc_id", (share("doc_id", 4) == 2).alias("held_out"), rate(model, "text").alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are good with a probability of ``GOOD`` or more."""
    return docs.where(rate(learn_from_folder(spark, folder), "text") >= GOOD)
