"""Shared pieces of the streaming jobs: sources, triggers and versioned state folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from officeflow.sources import tables
from officeflow.sources.storage import path_has_data


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` from ``folder`` with the declared schema.

    Whatever matches ``<name>*.parquet`` is read, be it a file, several files or
    a folder of part files.
    """
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface any failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def persisted(handler):
    """Run a ``foreachBatch`` handler on the micro-batch held in memory (spilling to disk).

    Handlers read their batch several times; without this each read would rerun
    the batch's plan, including its state-store steps.
    """
    from pyspark import StorageLevel

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def query_name(job: str, checkpoint: str) -> str:
    """``officeflow-<job>-<output folder>``: how a running job is found in ``spark.streams.active``."""
    folder = checkpoint.rstrip("/").rsplit("/", 2)[-2] if "/" in checkpoint else checkpoint
    return f"officeflow-{job}-{folder}"


def start(df: DataFrame, handler, checkpoint: str, trigger: dict | None = None,
          name: str | None = None, output_mode: str = "append",
          persist: bool = True) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` handler; ``availableNow`` unless told otherwise."""
    writer = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(persisted(handler) if persist else handler))
    if name:
        writer = writer.queryName(query_name(name, checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def batch_folder(folder: str, batch_id: int) -> str:
    """Where batch ``batch_id`` writes: rewriting it on a replay replaces, never adds."""
    return f"{folder.rstrip('/')}/batch={int(batch_id)}"


def read_batches(spark: SparkSession, folder: str, schema: str, below: int | None = None) -> DataFrame:
    """Rows written by all batches (or by those before ``below``) under ``folder``."""
    from pyspark.sql import functions as F

    columns = [c.strip().split(" ")[0] for c in schema.split(",")]
    if not path_has_data(spark, folder):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", folder).parquet(folder)
    if below is not None:
        df = df.where(F.col("batch") < F.lit(int(below)))
    return df.select(*columns)


def first_seen(spark: SparkSession, batch: DataFrame, key: str, folder: str, batch_id: int) -> DataFrame:
    """Rows of a batch whose ``key`` no earlier batch has written under ``folder``, one for each key.

    This replaces keys in the state store, which would grow for ever.  Keys follow the
    order of arrival, so Parquet skips all stored ones but those near the batch's own.
    """
    from pyspark.sql import functions as F

    low, high = batch.agg(F.min(key), F.max(key)).first()
    rows = batch.dropDuplicates([key])
    if low is None or not path_has_data(spark, folder):
        return rows
    stored = spark.read.option("basePath", folder).schema(f"{key} bigint, batch bigint").parquet(folder) \
        .where((F.col("batch") < int(batch_id)) & F.col(key).between(low, high))
    return rows.join(stored.select(key), key, "left_anti")


def latest_version(spark: SparkSession, folder: str, below: int) -> str | None:
    """The newest ``v=<n>`` sub-folder of ``folder`` with ``n < below`` that was completed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        n = int(name[2:])
        done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
        if n < below and done and (best is None or n > best):
            best = n
    return None if best is None else f"{folder.rstrip('/')}/v={best}"
