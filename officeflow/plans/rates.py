"""Rate jobs: ingest landed responses, resolve every fetch, keep the cache, publish the set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from officeflow.operators import rates as R
from officeflow.sources import tables
from officeflow.sources.storage import new_run_folder, path_has_data


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    return R.ingest(tables.read_distinct(spark, root, "rate_feed"))


def rate_feed_ingest(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Read every landed response; those without usable rates are also written out as they came."""
    feed = tables.read_distinct(spark, root, "rate_feed")
    R.rejected_responses(feed).write.mode("overwrite").parquet(
        quarantine or new_run_folder(spark, "rate-quarantine"))
    return R.ingest(feed)


def invert_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.invert(_ingested(spark, root))


def cross_rates(spark: SparkSession, root: str) -> DataFrame:
    return R.with_cross_rate(R.invert(_ingested(spark, root)))


def rate_resolution(spark: SparkSession, root: str) -> DataFrame:
    return R.resolve(_ingested(spark, root))


def rate_resolution_basic(spark: SparkSession, root: str) -> DataFrame:
    return R.resolve_basic(_ingested(spark, root))


def rate_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.summary_line(R.resolve(_ingested(spark, root)))


def rate_cache_write(spark: SparkSession, root: str, cache_path: str | None = None) -> DataFrame:
    """Write the newest valid rate set to the cache (left alone when none is valid); return it."""
    newest = R.newest_valid(_ingested(spark, root))
    write_cache(newest, cache_path or f"{new_run_folder(spark, 'rates')}/cache")
    return newest


def current_set(spark: SparkSession, root: str) -> DataFrame:
    return R.current_set_from_feed(_ingested(spark, root))


def current_rates(spark: SparkSession, root: str) -> dict:
    """The current rate set as plain values: one row, read once on the driver."""
    row = current_set(spark, root).first()
    return row.asDict()


def rate_dimension(spark: SparkSession, root: str) -> DataFrame:
    rates = current_rates(spark, root)
    currencies = tables.read_table(spark, root, "currency_ref")
    return R.dimension(currencies, rates["usd_to_rub"], rates["eur_to_rub"])


def rate_cache_read(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Read every rate-cache file; the bodies of unusable ones are written to a quarantine table."""
    cached = R.read_cache_files(tables.read_table(spark, root, "json_files"), "body")
    cached.where("not accepted").select("file_id", "path", "modified_at", "body") \
        .write.mode("overwrite").parquet(quarantine or new_run_folder(spark, "rate-cache-quarantine"))
    return cached.drop("body")


def current_rate_caches(spark: SparkSession, root: str) -> DataFrame:
    cached = R.read_cache_files(tables.read_table(spark, root, "json_files"))
    return R.newest_per_path(cached, ("file_id", "modified_at", "accepted", *R.SET_FIELDS))


def write_cache(newest: DataFrame, cache_path: str) -> bool:
    """Overwrite the cache with the newest valid set; leave it alone when there is none.

    The cache is one JSON object with keys usd_to_rub, eur_to_rub and
    usd_to_eur.  A failed write raises and fails the job.
    """
    content = newest.select(*R.SET_FIELDS)
    if content.isEmpty():
        return False
    content.coalesce(1).write.mode("overwrite").json(cache_path)
    return True


def refresh(spark: SparkSession, feed: DataFrame, folder: str) -> DataFrame:
    """Whole rate job over landed responses ``feed`` (one row per fetch_id).

    Writes the resolved set of every fetch as ``history``, overwrites
    ``cache`` with the newest valid set (never from a failed fetch) and
    publishes the current set as ``current``.  Returns the current set.
    """
    base = folder.rstrip("/")
    ingested = R.ingest(feed)
    resolved = R.resolve(ingested)
    resolved.write.mode("overwrite").parquet(f"{base}/history")
    history = spark.read.parquet(f"{base}/history")
    write_cache(R.newest_valid(ingested), f"{base}/cache")
    R.current_set(history).write.mode("overwrite").parquet(f"{base}/current")
    return spark.read.parquet(f"{base}/current")


def rate_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    feed = tables.read_distinct(spark, root, "rate_feed")
    return refresh(spark, feed, folder or new_run_folder(spark, "rates"))


def read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    """Read a stored cache (one line or pretty-printed JSON); empty when absent or unusable."""
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(k, T.DoubleType()) for k in R.SET_FIELDS])
    if not path_has_data(spark, cache_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("multiLine", "true").json(cache_path).dropna()



def rate_feed_health(spark: SparkSession, root: str) -> DataFrame:
    return R.feed_health(tables.read_distinct(spark, root, "rate_feed"))


def daily_rates(spark: SparkSession, root: str) -> DataFrame:
    """A calendar of the rates in effect at the end of each day."""
    return R.by_day(R.resolve(_ingested(spark, root)))


def offline_rate_check(spark: SparkSession, root: str) -> DataFrame:
    """The rates that each installation would show if the rate service failed now."""
    rates = current_rates(spark, root)
    return R.offline_rates(current_rate_caches(spark, root), rates["usd_to_rub"], rates["eur_to_rub"])
