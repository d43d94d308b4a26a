"""Streaming conversion and streaming history.

``conversions``: each micro-batch leaves out the requests that earlier batches wrote, so a
re-delivered copy is dropped even after a restart.  It is priced at the rates in effect at
its time (late rows included) and written to its own batch folder, so a replayed batch
replaces its output instead of adding to it.  Of a table of rate periods, a batch reads
only those that its rows fall in.

``histories``: reads the converted rows as a stream and applies them to each session's
bounded history in arrival order (request id ascending).  A list is where its next rows start
from, so a batch folds the stored entries followed by the new ones, as the batch job does:
a session with very many rows is never held by one task.  The state per session is at
most ``cap`` strings and the last request applied, which tells copies from new rows.  Each
batch writes it to its own folder, so it survives restarts and replays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from officeflow import config
from officeflow.operators import conversion as C
from officeflow.operators import history as H
from officeflow.sources.storage import new_run_folder, path_has_data
from officeflow.streaming.common import (batch_folder, first_seen, read_batches, read_stream,
                                         run_until_done, start)
from officeflow.streaming.rates import rate_periods, read_periods

CONVERTED_SCHEMA = (
    "request_id bigint, session_id bigint, ts timestamp_ntz, currency string, amount double, "
    "valid boolean, usd double, eur double, rub double, rate_fetch_id bigint, rate_source string")


def conversion_handler(rates: Callable[[], DataFrame], output: str):
    """The ``foreachBatch`` step: price the batch as of each row's time, write its folder."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        history = rates()
        if "valid_to" in history.columns:
            first, last = batch.agg(F.min("ts"), F.max("ts")).first()
            history = history.where((F.col("fetched_at") <= F.lit(last))
                                    & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(first))))
        priced = C.convert_asof(first_seen(batch.sparkSession, batch, "request_id", output, batch_id), history)
        priced.write.mode("overwrite").parquet(batch_folder(output, batch_id))
    return handle


def conversions(spark: SparkSession, source_folder: str, rates: Callable[[], DataFrame], folder: str,
                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming conversion over ``source_folder``; return the converted rows.

    ``rates`` gives the resolved rate history (one row per fetch), or the periods of
    ``officeflow.streaming.rates``.  Every batch asks for it anew, so that fetches landed
    since the last one count.
    """
    base = folder.rstrip("/")
    output = f"{base}/converted"
    stream = read_stream(spark, source_folder, "amount_edits", max_files_per_trigger)
    query = start(stream, conversion_handler(rates, output),
                  f"{base}/_checkpoint_conversions", trigger, name="conversions")
    if trigger is None:
        run_until_done(query)
    return read_batches(spark, output, CONVERTED_SCHEMA)


def landed_rates(spark: SparkSession, root: str, folder: str) -> Callable[[], DataFrame]:
    """The periods of all fetches that have landed by the time of the call, kept up to date in ``folder``."""
    def periods() -> DataFrame:
        rate_periods(spark, root, folder)
        return read_periods(spark, folder).withColumnRenamed("valid_from", "fetched_at")
    return periods


def stream_conversions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    run = (folder or new_run_folder(spark, "stream-conversions")).rstrip("/")
    return conversions(spark, root, landed_rates(spark, root, f"{run}/rates"), run)


# ---------------------------------------------------------------- histories

#: Lists of a session, as a batch left them: position 0 holds the last request applied.
HISTORIES_SCHEMA = "session_id bigint, position int, entry string, last bigint, batch bigint"
#: Every so many batches the lists of all sessions are written, so that later batches read no older ones.
ALL_EVERY = 10
#: Stands for a missing session id, which joins would lose.
NO_SESSION = -(1 << 63)


def newest_histories(spark: SparkSession, folder: str, below: int | None = None) -> DataFrame:
    """What the last batch to change each session wrote (of the batches before ``below``)."""
    held = read_batches(spark, folder, HISTORIES_SCHEMA)
    if below is not None:
        held = held.where(F.col("batch").between((below - 1) // ALL_EVERY * ALL_EVERY, below - 1))
    newest = F.max("batch").over(Window.partitionBy("session_id"))
    return held.withColumn("newest", newest).where(F.col("batch") == F.col("newest")).drop("batch", "newest")


def history_handler(output: str, cap: int = config.HISTORY_CAP, crowded: int = H.CROWDED):
    """The ``foreachBatch`` step: fold the batch's new requests into the lists of their sessions."""
    order = ("is_new", "at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        held = newest_histories(spark, output, batch_id) if path_has_data(spark, output) else None
        new = batch
        if held is not None:
            # Requests arrive in order of their ids: what is not above the last one applied is a copy.
            applied = held.where("position = 0").select("session_id", "last")
            new = new.join(applied, "session_id", "left") \
                .where(F.col("last").isNull() | (F.col("request_id") > F.col("last"))).drop("last")
        changed = new.groupBy("session_id").agg(F.max("request_id").alias("last"))
        entries = new.select("session_id", F.lit(1).alias("is_new"),
                             F.coalesce("request_id", F.lit((1 << 63) - 1)).alias("at"), C.history_entry().alias("entry"))
        if held is not None:
            entries = entries.unionByName(
                held.where("position > 0").join(changed.select("session_id"), "session_id", "left_semi")
                .select("session_id", F.lit(0).alias("is_new"), F.col("position").cast("long").alias("at"), "entry"))
        lists = H.session_histories(entries, order, cap, crowded=crowded).unionByName(
            changed.withColumn("position", F.lit(0)), allowMissingColumns=True)
        if held is not None and batch_id % ALL_EVERY == 0:
            lists = lists.unionByName(held.join(changed.select("session_id"), "session_id", "left_anti"))
        lists.write.mode("overwrite").parquet(batch_folder(output, batch_id))
    return handle


def histories(spark: SparkSession, converted_folder: str, folder: str,
              cap: int = config.HISTORY_CAP, trigger: dict | None = None,
              max_files_per_trigger: int | None = None, crowded: int = H.CROWDED) -> DataFrame:
    """Maintain session histories from a stream of converted rows; return the final lists."""
    base = folder.rstrip("/")
    output = f"{base}/histories"
    reader = spark.readStream.schema(CONVERTED_SCHEMA + ", batch bigint").option("basePath", converted_folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    converted = reader.parquet(converted_folder).where("valid").select(
        F.coalesce("session_id", F.lit(NO_SESSION)).alias("session_id"), "request_id", "usd", "eur", "rub")
    # Not persisted: the handler reads few columns of its batch, and texts are made after that.
    query = start(converted, history_handler(output, cap, crowded), f"{base}/_checkpoint_histories", trigger,
                  name="history", persist=False)
    if trigger is None:
        run_until_done(query)
    return newest_histories(spark, output).where("position > 0").select(
        F.nullif("session_id", F.lit(NO_SESSION)).alias("session_id"), "position", "entry")


def stream_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    run = folder or new_run_folder(spark, "stream-history")
    conversions(spark, root, landed_rates(spark, root, f"{run.rstrip('/')}/rates"), f"{run.rstrip('/')}/conversions")
    return histories(spark, f"{run.rstrip('/')}/conversions/converted", run)
