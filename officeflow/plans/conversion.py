"""Conversion jobs: parse, price and format typed amounts; keep session histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.operators import conversion as C
from officeflow.operators import history as H
from officeflow.operators import rates as RT
from officeflow.plans.rates import current_rates
from officeflow.sources import tables
from officeflow.sources.storage import new_run_folder


def _edits(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_distinct(spark, root, "amount_edits")


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return RT.resolve(RT.ingest(tables.read_distinct(spark, root, "rate_feed")))


def amount_parsing(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Parse every typed amount; text that is not a plain finite number goes to a quarantine table."""
    folder = new_run_folder(spark, "parsed-amounts")
    C.amount_parsing(_edits(spark, root)).write.parquet(folder)
    parsed = spark.read.parquet(folder)
    target = quarantine or new_run_folder(spark, "amount-quarantine")
    parsed.where(~F.col("valid")).select("request_id", "amount_text") \
        .write.mode("overwrite").parquet(target)
    return parsed


def amount_formatting(spark: SparkSession, root: str) -> DataFrame:
    return C.amount_formats(_edits(spark, root))


def pick_source_amount(spark: SparkSession, root: str) -> DataFrame:
    return C.pick_source(tables.read_table(spark, root, "form_states"))


def convert_to_base(spark: SparkSession, root: str) -> DataFrame:
    r = current_rates(spark, root)
    return C.to_base(_edits(spark, root), r["usd_to_rub"], r["eur_to_rub"])


def convert_from_base(spark: SparkSession, root: str) -> DataFrame:
    r = current_rates(spark, root)
    based = C.to_base(_edits(spark, root), r["usd_to_rub"], r["eur_to_rub"])
    return C.from_base(based, r["usd_to_rub"], r["eur_to_rub"])


def convert_amounts(spark: SparkSession, root: str) -> DataFrame:
    r = current_rates(spark, root)
    return C.convert(_edits(spark, root), r["usd_to_rub"], r["eur_to_rub"])


def conversion_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.rejects(_edits(spark, root))


def reprice_forms(spark: SparkSession, root: str) -> DataFrame:
    r = current_rates(spark, root)
    return C.reprice(tables.read_table(spark, root, "form_states"), r["usd_to_rub"],
                     r["eur_to_rub"])


def convert_asof(spark: SparkSession, root: str) -> DataFrame:
    """Price every request at the rates of its time (copies are dropped inside the as-of step)."""
    edits = tables.read_table(spark, root, "amount_edits")
    return C.convert_asof(edits, _resolved(spark, root))


def conversion_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Valid conversions and their rouble total per day and source currency, at the rates of their time."""
    return (convert_asof(spark, root).where("valid")
            .groupBy(F.to_date("ts").alias("day"), "currency")
            .agg(F.count(F.lit(1)).alias("conversions"), F.sum("rub").alias("rub_total")))


def conversion_history(spark: SparkSession, root: str) -> DataFrame:
    return H.history_of_conversions(convert_asof(spark, root))


def run_conversion(spark: SparkSession, edits: DataFrame, resolved: DataFrame,
                   folder: str) -> DataFrame:
    """Whole conversion job: price at the rates of their time, write every output.

    Writes ``converted`` (formatted table), ``quarantine`` (unparseable amounts
    and unknown currencies, with the reason) and ``history`` (per-session
    lists).  The priced rows are written once, the formatted table is made from
    that write and the histories from its texts: the as-of step runs once, and so
    does the formatting, which costs more than any other step.
    """
    base = folder.rstrip("/")
    priced = C.convert_asof(edits, resolved)
    priced.write.mode("overwrite").parquet(f"{base}/priced")
    stored = spark.read.parquet(f"{base}/priced")
    C.rejects(edits).distinct().write.mode("overwrite").parquet(f"{base}/quarantine")
    texts = C.display_texts(stored).select(
        "request_id", "session_id", "ts", "currency", "valid", "rate_source",
        "usd_text", "eur_text", "rub_text")
    texts.write.mode("overwrite").parquet(f"{base}/converted")
    converted = spark.read.parquet(f"{base}/converted")
    H.session_histories(converted.where("valid").select(
        "session_id", "ts", "request_id", C.entry_of_texts().alias("entry"))) \
        .write.mode("overwrite").parquet(f"{base}/history")
    return converted


def conversion_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return run_conversion(spark, tables.read_table(spark, root, "amount_edits"),
                          _resolved(spark, root), folder or new_run_folder(spark, "conversion"))



def session_activity(spark: SparkSession, root: str) -> DataFrame:
    return C.session_activity(_edits(spark, root))


def converter_visits(spark: SparkSession, root: str, pause_minutes: float = 30) -> DataFrame:
    """Visits of each converter session, to tell apart the people who share one."""
    r = current_rates(spark, root)
    return H.visits(C.convert(_edits(spark, root), r["usd_to_rub"], r["eur_to_rub"]), pause_minutes)


def fallback_repricing(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Restate conversions priced at cached or default rates, write the corrections and return them."""
    target = folder or new_run_folder(spark, "restated-conversions")
    resolved = _resolved(spark, root)
    C.restate(C.convert_asof(tables.read_table(spark, root, "amount_edits"), resolved), resolved) \
        .write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def bad_rate_correction(spark: SparkSession, root: str, folder: str | None = None, neighbours: int = 4,
                        factor: float = 2.0) -> DataFrame:
    """Find implausible rates that were delivered as valid, and restate what was priced with them.

    Writes the suspect responses as they came to ``suspects`` and the restated conversions to
    ``corrections``.
    """
    base = (folder or new_run_folder(spark, "corrected-rates")).rstrip("/")
    feed = tables.read_distinct(spark, root, "rate_feed")
    ingested = RT.ingest(feed)
    feed.join(RT.implausible(ingested, neighbours, factor), "fetch_id").write.parquet(f"{base}/suspects")
    suspects = spark.read.parquet(f"{base}/suspects").select("fetch_id")
    C.correct(convert_asof(spark, root), RT.replacements(ingested, suspects)).write.parquet(f"{base}/corrections")
    return spark.read.parquet(f"{base}/corrections")
