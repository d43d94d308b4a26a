"""Streaming rate resolution in landing order (fetch id ascending).

Fetches that an earlier batch wrote are left out.  Durable state is the table
of valid fetches seen so far (``good``), written per batch into a folder named
by batch id, so a replayed batch replaces its own rows.  An invalid fetch takes the valid fetch with the largest fetch id
below its own, so each batch resolves its rows against the good sets from the
last one before the batch's smallest id onward: a bounded slice, not the whole
history.  The cache is overwritten after every batch that holds a valid fetch.

``rate_periods`` keeps a table of the periods in which each rate set was in effect, by fetch
time.  A batch writes the periods that it changes: from the last valid fetch before its
earliest one up to the first valid fetch after its latest, which later periods rest on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from officeflow.functions.ordering import BUCKET, POSITION, ordered_buckets, with_previous
from officeflow.operators import rates as R
from officeflow.plans.rates import write_cache
from officeflow.sources.storage import new_run_folder
from officeflow.streaming.common import (batch_folder, first_seen, read_batches, read_stream,
                                         run_until_done, start)

RESOLVED_SCHEMA = ("fetch_id bigint, fetched_at timestamp_ntz, source string, usd_to_rub double, "
                   "eur_to_rub double, usd_to_eur double, from_fetch_id bigint")
GOOD_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, usd_to_rub double, eur_to_rub double, usd_to_eur double"


def rate_handler(spark: SparkSession, base: str):
    output, good_path, cache = f"{base}/resolved", f"{base}/good", f"{base}/cache"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = first_seen(spark, batch, "fetch_id", output, batch_id)
        live = R.live_sets(R.ingest(fresh))
        good_now = live.where("valid").select("fetch_id", "fetched_at", *R.SET_FIELDS)
        good_now.write.mode("overwrite").parquet(batch_folder(good_path, batch_id))
        lowest = fresh.agg(F.min("fetch_id")).first()[0]
        if lowest is None:
            return
        good = read_batches(spark, good_path, GOOD_SCHEMA)
        floor = good.where(F.col("fetch_id") < lowest).agg(F.max("fetch_id")).first()[0]
        carriers = good.where(F.col("fetch_id") >= (floor if floor is not None else lowest))
        carriers = carriers.join(fresh.select("fetch_id"), "fetch_id", "left_anti")
        timeline = live.unionByName(
            carriers.select("fetch_id", "fetched_at", F.lit(True).alias("valid"), *R.SET_FIELDS)
            .withColumn("_carrier", F.lit(True)), allowMissingColumns=True)
        resolved = R.finish_resolution(R.resolve_timeline(timeline, ("fetch_id",)))
        resolved.where(F.col("_carrier").isNull()).select(*R.RESOLVED_COLUMNS) \
            .write.mode("overwrite").parquet(batch_folder(output, batch_id))
        write_cache(R.newest_valid_by(good_now, ("fetch_id",)), cache)
    return handle


def resolutions(spark: SparkSession, source_folder: str, folder: str,
                trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    base = folder.rstrip("/")
    stream = read_stream(spark, source_folder, "rate_feed", max_files_per_trigger)
    query = start(stream, rate_handler(spark, base), f"{base}/_checkpoint", trigger, name="rates")
    if trigger is None:
        run_until_done(query)
    return read_batches(spark, f"{base}/resolved", RESOLVED_SCHEMA)


def stream_rate_resolution(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return resolutions(spark, root, folder or new_run_folder(spark, "stream-rates"))


# ---------------------------------------------------------------- periods

FETCHES_SCHEMA = ("fetch_id bigint, fetched_at timestamp_ntz, valid boolean, usd_to_rub double, "
                  "eur_to_rub double, usd_to_eur double")
PERIODS_SCHEMA = ("valid_from timestamp_ntz, valid_to timestamp_ntz, fetch_id bigint, source string, "
                  "usd_to_rub double, eur_to_rub double, usd_to_eur double")


def periods_of(fetches: DataFrame) -> DataFrame:
    """A row for each ``fetched_at`` of ``fetches`` (rows of ``live_sets``), up to the next one."""
    points = R.resolve_timeline(fetches, ("fetched_at", "fetch_id"))
    points = R.finish_resolution(points).groupBy(F.col("fetched_at").alias("valid_from")).agg(
        F.max_by(F.struct("fetch_id", "source", *R.SET_FIELDS), "fetch_id").alias("r"))
    backwards = ordered_buckets(points, [F.col("valid_from").desc()])
    return with_previous(backwards, F.col("valid_from"), "valid_to").drop(BUCKET, POSITION) \
        .select("valid_from", "valid_to", "r.*")


def period_handler(spark: SparkSession, base: str):
    seen, output = f"{base}/fetches", f"{base}/periods"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = R.live_sets(R.ingest(first_seen(spark, batch, "fetch_id", seen, batch_id)))
        fresh.write.mode("overwrite").parquet(batch_folder(seen, batch_id))
        known = read_batches(spark, seen, FETCHES_SCHEMA, below=batch_id + 1)
        new = spark.read.schema(FETCHES_SCHEMA).parquet(batch_folder(seen, batch_id))
        first, last = new.agg(F.min("fetched_at"), F.max("fetched_at")).first()
        if first is None:
            return
        at = F.col("fetched_at")
        since, until = known.where("valid").agg(
            F.max(F.when(at < F.lit(first), at)), F.min(F.when(at > F.lit(last), at))).first()
        if since is not None:
            known = known.where(at >= F.lit(since))
        if until is not None:
            known = known.where(at <= F.lit(until))
        changed = periods_of(known)
        if until is not None:  # there only to end the period before it
            changed = changed.where(F.col("valid_from") < F.lit(until))
        changed.write.mode("overwrite").parquet(batch_folder(output, batch_id))
    return handle


def rate_periods(spark: SparkSession, source_folder: str, folder: str, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> None:
    """Bring the table of rate periods in ``folder`` up to date with the responses that landed."""
    base = folder.rstrip("/")
    query = start(read_stream(spark, source_folder, "rate_feed", max_files_per_trigger),
                  period_handler(spark, base), f"{base}/_checkpoint_periods", trigger, name="rate-periods")
    if trigger is None:
        run_until_done(query)


def read_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The periods from the first fetch on: of each, what the last batch to change it wrote."""
    path = f"{folder.rstrip('/')}/periods"
    columns = [c.split()[0] for c in PERIODS_SCHEMA.split(", ")]
    held = read_batches(spark, path, PERIODS_SCHEMA + ", batch bigint")
    return held.groupBy("valid_from").agg(F.max_by(F.struct(*columns[1:]), "batch").alias("r")) \
        .select("valid_from", "r.*")


def stream_rate_periods(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All periods, with the defaults in effect before the first fetch."""
    base = folder or new_run_folder(spark, "rate-periods")
    rate_periods(spark, root, base)
    periods = read_periods(spark, base)
    d = R.default_set()
    before = periods.agg(F.min("valid_from").alias("valid_to")).select(
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to", F.lit(None).cast("bigint").alias("fetch_id"),
        F.lit("default").alias("source"), *[F.lit(d[k]).alias(k) for k in R.SET_FIELDS])
    return before.unionByName(periods)
