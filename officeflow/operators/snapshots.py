"""Drawing snapshots: keep-latest autosaves, versioned manual saves and their metadata.

A manual save is stored as ``drawing_YYYYMMDD_HHMMSS.png`` (its time to the
second), so saves of one canvas within the same second share a file and the
last one wins (latest ts, ties by larger save_id).  An autosave replaces the
canvas's ``autosave_backup.png``.  A save without content is rejected (manual)
or skipped (auto).  Each stored file gets a metadata sidecar
``<stem>_meta.json``.  Winners are picked with a partial aggregate, so a canvas
with a large share of the saves is reduced map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from officeflow import config
from officeflow.functions import json as J

STORED_COLUMNS = ("canvas_id", "file_name", "save_id", "ts", "content", "file_size")
CATALOG_COLUMNS = ("canvas_id", "image_path", "meta_name", "width", "height", "created_at",
                   "file_size")
SIDECAR_FIELDS = ("image_path", "width", "height", "created_at", "file_size")


def with_size(saves: DataFrame) -> DataFrame:
    """Saves with ``file_size``, the length of their content, 0 when nothing was drawn."""
    if "file_size" in saves.columns:
        return saves
    return saves.withColumn("file_size", F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint"))


def without_bytes(saves: DataFrame) -> DataFrame:
    """One row per save with its size but not its image, for results that need no images."""
    return with_size(saves).drop("content").distinct()


def has_content() -> Column:
    return F.col("file_size") > 0


def target_file(kind: Column | str = "kind", ts: Column | str = "ts") -> Column:
    """The file a save writes: the autosave name, or the manual name from its second."""
    k = F.col(kind) if isinstance(kind, str) else kind
    t = F.col(ts) if isinstance(ts, str) else ts
    manual = F.concat(F.lit(config.MANUAL_PREFIX), F.translate(F.substring(t.cast("string"), 1, 19), " -:", "_"),
                      F.lit(config.SNAPSHOT_SUFFIX))
    return (F.when(k == "auto", F.lit(config.AUTOSAVE_FILE))
            .when(k == "manual", manual))


def _keep_last(saves: DataFrame) -> DataFrame:
    """Per (canvas_id, file_name): the save with the latest ts, ties by larger save_id."""
    columns = [c for c in ("save_id", "ts", "content", "file_size", "width", "height")
               if c in saves.columns]
    kept = saves.groupBy("canvas_id", "file_name").agg(
        F.max_by(F.struct(*columns), F.struct("ts", "save_id")).alias("k"))
    return kept.select("canvas_id", "file_name", "k.*")


def versioned(saves: DataFrame) -> DataFrame:
    """Manual saves kept as one version per canvas and second (``saves``: one row per save_id)."""
    manual = with_size(saves).where((F.col("kind") == "manual") & has_content())
    return _keep_last(manual.withColumn("file_name", target_file()))


def latest(saves: DataFrame) -> DataFrame:
    """The newest autosave with content per canvas, as ``autosave_backup.png``."""
    auto = with_size(saves).where((F.col("kind") == "auto") & has_content())
    return _keep_last(auto.withColumn("file_name", F.lit(config.AUTOSAVE_FILE)))


def stored_files(saves: DataFrame) -> DataFrame:
    return versioned(saves).unionByName(latest(saves))


def thinned(versions: DataFrame, keep_days: float = 30) -> DataFrame:
    """Stored versions with ``kept``: all of the last ``keep_days``, before that one per canvas and month.

    The days count back from the newest version of all; of a month, the last version stays.
    """
    month = F.trunc(F.to_date("ts"), "month")
    rows = versions.select("canvas_id", "file_name", "save_id", "ts", "file_size", month.alias("month"))
    last = rows.groupBy("canvas_id", "month").agg(F.max("ts").alias("last_of_month"))
    newest = rows.agg(F.max("ts")).first()[0]
    limit = str(newest - dt.timedelta(days=keep_days)) if newest else None
    old = F.col("ts") < F.lit(limit).cast("timestamp_ntz")
    return rows.join(last, ["canvas_id", "month"]).select(
        "canvas_id", "file_name", "save_id", "ts", "file_size",
        (~old | (F.col("ts") == F.col("last_of_month"))).alias("kept"))


def rejected_manual(saves: DataFrame) -> DataFrame:
    """Manual saves with no content: errors to report, nothing is stored for them."""
    return with_size(saves).where((F.col("kind") == "manual") & ~has_content()).select(
        "save_id", "canvas_id", "ts", F.lit("no_content").alias("error"))


def meta_name(image_path: Column | str = "image_path") -> Column:
    p = F.col(image_path) if isinstance(image_path, str) else image_path
    stem = F.regexp_replace(p, r"\.png$", "")
    return F.concat(stem, F.lit(config.META_SUFFIX))


def catalog(stored: DataFrame) -> DataFrame:
    """One metadata record per stored file, as written to its sidecar."""
    return stored.select(
        "canvas_id", F.col("file_name").alias("image_path"), meta_name("file_name").alias("meta_name"),
        F.coalesce(F.col("width"), F.lit(config.DEFAULT_WIDTH)).cast("int").alias("width"),
        F.coalesce(F.col("height"), F.lit(config.DEFAULT_HEIGHT)).cast("int").alias("height"),
        F.col("ts").alias("created_at"),
        F.coalesce(F.col("file_size"), F.lit(0)).cast("bigint").alias("file_size"))


def iso_timestamp(col: Column | str) -> Column:
    """ISO 8601 text of a naive timestamp; the fraction is written only when non-zero."""
    t = F.col(col) if isinstance(col, str) else col
    text = F.replace(t.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def sidecar_json(cat: DataFrame) -> DataFrame:
    """The sidecar body of every catalog record as one JSON object."""
    body = F.to_json(F.struct("image_path", "width", "height",
                              iso_timestamp("created_at").alias("created_at"), "file_size"))
    return cat.select("canvas_id", "meta_name", body.alias("body"))


def save_outcomes(saves: DataFrame) -> DataFrame:
    """Each save's target file and outcome: stored, superseded, rejected or skipped."""
    known = with_size(saves).where(F.col("kind").isin("auto", "manual"))
    kept = stored_files(saves).select("save_id", F.lit(True).alias("_kept"))
    outcome = (F.when(~has_content() & (F.col("kind") == "manual"), F.lit("rejected"))
               .when(~has_content(), F.lit("skipped"))
               .when(F.col("_kept"), F.lit("stored"))
               .otherwise(F.lit("superseded")))
    return (known.join(kept, "save_id", "left")
            .select("save_id", "canvas_id", "kind", target_file().alias("file_name"),
                    outcome.alias("outcome")))


# ---------------------------------------------------------------- sidecars on disk

_CREATED_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def load_sidecars(files: DataFrame, *also: str) -> DataFrame:
    """Metadata sidecars with ``accepted``, their parsed fields (NULL when not accepted) and the columns ``also``."""
    side = files.where(F.col("path").endswith(config.META_SUFFIX))
    body = F.col("body")
    v = J.members(body, ", ".join(f"{f} variant" for f in SIDECAR_FIELDS))
    image_path = J.string(v["image_path"])
    width = J.integer(v["width"], body, "$.width", "int")
    height = J.integer(v["height"], body, "$.height", "int")
    size = J.integer(v["file_size"], body, "$.file_size", "bigint")
    created_text = J.string(v["created_at"])
    created = F.when(created_text.rlike(_CREATED_PATTERN),
                     created_text.try_cast("timestamp_ntz"))
    accepted = F.coalesce(image_path.isNotNull() & width.isNotNull()
                          & height.isNotNull() & size.isNotNull() & created.isNotNull(),
                          F.lit(False))
    return side.select(
        "file_id", "path", "modified_at", accepted.alias("accepted"),
        F.when(accepted, image_path).alias("image_path"),
        F.when(accepted, width).alias("width"), F.when(accepted, height).alias("height"),
        F.when(accepted, created).alias("created_at"),
        F.when(accepted, size).alias("file_size"), *also)


def storage_by_canvas(saves: DataFrame) -> DataFrame:
    """Per canvas: saves, files kept, bytes kept, and saves superseded, rejected or skipped."""
    outcomes = save_outcomes(saves)
    kept = stored_files(saves).groupBy("canvas_id").agg(
        F.count(F.lit(1)).alias("stored_files"), F.sum("file_size").alias("stored_bytes"))
    counts = outcomes.groupBy("canvas_id").agg(
        F.count(F.lit(1)).alias("saves"),
        F.count_if(F.col("outcome") == "superseded").alias("superseded"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
        F.count_if(F.col("outcome") == "skipped").alias("skipped"))
    return counts.join(kept, "canvas_id", "left").select(
        "canvas_id", "saves", F.coalesce("stored_files", F.lit(0)).alias("stored_files"),
        F.coalesce("stored_bytes", F.lit(0)).cast("bigint").alias("stored_bytes"),
        "superseded", "rejected", "skipped")
