"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and the folder of the
tables it learns from.  ``run`` writes what a stage returns to the session's shared
folder and hands it on, so a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officeflow.llm import decontamination, language, packing, quality, simhash, tables


def language_id(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is uncertain."""
    return language.keep_certain(spark, docs, folder)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality."""
    return quality.keep_good(spark, docs, folder)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.without_items(spark, docs, folder)


def best_fit_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return packing.pack(docs, end_id=0)


STAGES = [
    ("language ID", language_id),
    ("quality classifier", quality_classifier),
    ("SimHash near-dedup", near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("best-fit packing", best_fit_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from ``documents`` in ``folder`` to packed sequences."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
