"""Streaming autosave: keep each canvas's newest autosave and its sidecar.

Every trigger (30 seconds by default) picks the newest autosave of each canvas
in its micro-batch (latest ts, ties by larger save id) and stores it with its
sidecar if it is newer than the one held.  What is held stands in a light index
without images, so a batch writes the images of changed canvases alone, and late
older saves, empty saves, manual saves and re-delivered copies replace nothing.
The index names the batch folder that holds each canvas's image.  The query can be
stopped with ``stop()`` and restarts from its checkpoint; a batch that is run
again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow import config
from officeflow.operators import snapshots as S
from officeflow.sources.storage import new_run_folder
from officeflow.streaming.common import latest_version, read_stream, run_until_done, start

INDEX_SCHEMA = ("canvas_id bigint, file_name string, save_id bigint, ts timestamp_ntz, "
                "file_size bigint, width int, height int, batch bigint")


def autosave_handler(spark: SparkSession, base: str):
    index = f"{base}/index"

    def handle(batch: DataFrame, batch_id: int) -> None:
        newer = S.latest(batch)
        previous = latest_version(spark, index, batch_id)
        held = spark.createDataFrame([], INDEX_SCHEMA) if previous is None \
            else spark.read.schema(INDEX_SCHEMA).parquet(previous)
        last = held.select("canvas_id", F.struct("ts", "save_id").alias("last"))
        newer = newer.join(last, "canvas_id", "left") \
            .where(F.col("last").isNull() | (F.struct("ts", "save_id") > F.col("last"))).drop("last")
        files = f"{base}/store/v={batch_id}"
        newer.write.mode("overwrite").parquet(files)
        stored = spark.read.schema(newer.schema).parquet(files)
        if stored.isEmpty():
            return
        S.sidecar_json(S.catalog(stored)).write.mode("overwrite").parquet(f"{base}/sidecars/v={batch_id}")
        # The index comes last: until it is there, the batch has not happened.
        held.join(stored.select("canvas_id"), "canvas_id", "left_anti") \
            .unionByName(stored.drop("content").withColumn("batch", F.lit(batch_id).cast("bigint"))) \
            .write.mode("overwrite").parquet(f"{index}/v={batch_id}")
    return handle


def autosave(spark: SparkSession, source_folder: str, folder: str,
             trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the autosave stream and return the running query.

    By default it triggers every 30 seconds and runs until ``query.stop()``;
    pass ``trigger={"availableNow": True}`` to process what is there and stop.
    """
    trigger = trigger or {"processingTime": config.AUTOSAVE_INTERVAL}
    base = folder.rstrip("/")
    stream = read_stream(spark, source_folder, "canvas_saves", max_files_per_trigger)
    return start(stream, autosave_handler(spark, base), f"{base}/_checkpoint", trigger,
                 name="autosave", persist=False)


def stored_autosaves(spark: SparkSession, folder: str) -> DataFrame:
    """The autosave held for each canvas, with sidecar dimensions."""
    path = latest_version(spark, f"{folder.rstrip('/')}/index", 1 << 62)
    if path is None:
        store = spark.createDataFrame([], INDEX_SCHEMA)
    else:
        store = spark.read.schema(INDEX_SCHEMA).parquet(path)
    return store.select(
        "canvas_id", "save_id", "ts", "file_size",
        F.coalesce("width", F.lit(config.DEFAULT_WIDTH)).cast("int").alias("width"),
        F.coalesce("height", F.lit(config.DEFAULT_HEIGHT)).cast("int").alias("height"))


def stream_autosave(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    run = folder or new_run_folder(spark, "stream-autosave")
    query = autosave(spark, root, run, trigger={"availableNow": True})
    run_until_done(query)
    return stored_autosaves(spark, run)
