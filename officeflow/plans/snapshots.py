"""Snapshot jobs: apply save events, store files and sidecars, load sidecars from disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.operators import rates as RT
from officeflow.operators import snapshots as S
from officeflow.sources import tables
from officeflow.sources.storage import delete_folder, new_run_folder


def _saves(spark: SparkSession, root: str) -> DataFrame:
    """All saves as delivered: of equal copies the latest save wins as well."""
    return tables.read_table(spark, root, "canvas_saves")


def _kept(spark: SparkSession, stored: DataFrame, folder: str) -> DataFrame:
    stored.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/files")
    return spark.read.parquet(f"{folder.rstrip('/')}/files").select(*S.STORED_COLUMNS)


def versioned_snapshots(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Store every kept version of the manual saves under ``files``, and rejected ones under ``errors``."""
    folder = folder or new_run_folder(spark, "versioned-snapshots")
    saves = _saves(spark, root)
    S.rejected_manual(saves).distinct().write.mode("overwrite").parquet(f"{folder.rstrip('/')}/errors")
    return _kept(spark, S.versioned(saves), folder)


def latest_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Replace the stored autosaves by the newest one of each canvas."""
    return _kept(spark, S.latest(_saves(spark, root)), folder or new_run_folder(spark, "latest-snapshots"))


def snapshot_catalog(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write a JSON sidecar for each stored file, and return the records."""
    catalog = S.catalog(S.stored_files(S.without_bytes(_saves(spark, root))))
    S.sidecar_json(catalog).write.mode("overwrite").parquet(
        f"{(folder or new_run_folder(spark, 'snapshot-catalog')).rstrip('/')}/sidecars")
    return catalog


def store_saves(spark: SparkSession, saves: DataFrame, folder: str) -> DataFrame:
    """Apply every save: store kept files and sidecars, report errors and each outcome.

    Writes ``files`` (one row per stored file with its bytes), ``sidecars``
    (one JSON metadata body per stored file), ``errors`` (manual saves with no
    content) and ``outcomes``.  A failed write fails the job.
    """
    base = folder.rstrip("/")
    stored = S.stored_files(saves)
    stored.write.mode("overwrite").parquet(f"{base}/files")
    files = spark.read.parquet(f"{base}/files")
    S.sidecar_json(S.catalog(files)).write.mode("overwrite").parquet(f"{base}/sidecars")
    light = S.without_bytes(saves)
    S.rejected_manual(light).write.mode("overwrite").parquet(f"{base}/errors")
    S.save_outcomes(light).write.mode("overwrite").parquet(f"{base}/outcomes")
    return spark.read.parquet(f"{base}/outcomes")


def snapshot_save_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return store_saves(spark, _saves(spark, root), folder or new_run_folder(spark, "snapshots"))


def sidecar_catalog_load(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Load sidecars into a catalog; rejected ones are written to a quarantine table."""
    folder = new_run_folder(spark, "loaded-sidecars")
    S.load_sidecars(tables.read_table(spark, root, "json_files"), "body").write.parquet(folder)
    loaded = spark.read.parquet(folder)
    loaded.where("not accepted").select("file_id", "path", "modified_at", "body") \
        .write.mode("overwrite").parquet(quarantine or new_run_folder(spark, "sidecar-quarantine"))
    return loaded.drop("modified_at", "body")


def current_snapshot_metadata(spark: SparkSession, root: str) -> DataFrame:
    loaded = S.load_sidecars(tables.read_table(spark, root, "json_files"))
    return RT.newest_per_path(loaded, ("file_id", "modified_at", "accepted", *S.SIDECAR_FIELDS))


def snapshot_storage_by_canvas(spark: SparkSession, root: str) -> DataFrame:
    return S.storage_by_canvas(S.without_bytes(_saves(spark, root)))


def thin_out(spark: SparkSession, files: DataFrame, folder: str, keep_days: float = 30) -> DataFrame:
    """Write stored versions without the old ones that ``thinned`` gives up; return the decisions.

    Writes ``versions`` (each with ``kept``), the remaining ``files`` with their ``sidecars``,
    and ``freed``, the number of files and bytes given up.
    """
    base = folder.rstrip("/")
    S.thinned(files, keep_days).write.parquet(f"{base}/versions")
    versions = spark.read.parquet(f"{base}/versions")
    keys = ["canvas_id", "file_name"]
    files.join(versions.where("kept").select(*keys), keys, "left_semi").write.parquet(f"{base}/files")
    S.sidecar_json(S.catalog(spark.read.parquet(f"{base}/files"))).write.parquet(f"{base}/sidecars")
    gone = files.drop("content").join(versions.where("not kept").select(*keys), keys, "left_semi")
    sidecars = S.sidecar_json(S.catalog(gone)).select(F.octet_length("body").cast("bigint"))
    gone.select("file_size").unionAll(sidecars).agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("file_size"), F.lit(0)).alias("bytes")) \
        .write.parquet(f"{base}/freed")
    return versions


def snapshot_pruning(spark: SparkSession, root: str, folder: str | None = None, keep_days: float = 30) -> DataFrame:
    """Store the manual versions, thin out the old ones and delete what is given up."""
    stored = new_run_folder(spark, "all-versions")
    S.versioned(_saves(spark, root)).write.parquet(stored)
    versions = thin_out(spark, spark.read.parquet(stored), folder or new_run_folder(spark, "thinned-versions"),
                        keep_days)
    delete_folder(spark, stored)
    return versions
