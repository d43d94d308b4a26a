"""Global order without a single-partition window.

Several rules depend on one global order: consecutive ids for new employees,
a 1-based rank in a report, and "the last good rate set before this row".
A window with no ``partitionBy`` would move every row into one task.  Instead
the rows are range-partitioned on a total order (Spark samples the keys, so a
hot key range is split like any other), sorted within each bucket and tagged
with their bucket and position.  Only one row per bucket then needs a global
view, so that small table is broadcast: its size is the bucket count, a setting,
not a function of the data.

The tagged rows are checkpointed to the session's reliable checkpoint folder,
so bucket tags stay fixed even if executors are lost and tasks rerun, and the
lineage above them is cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from officeflow.sources.storage import checkpoint_root

BUCKET = "_ord_bucket"
POSITION = "_ord_position"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return int(buckets)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_buckets(df: DataFrame, order: Sequence[Column | str],
                    buckets: int | None = None) -> DataFrame:
    """Range-partition ``df`` by ``order`` and tag each row with bucket and position.

    ``order`` must be a total order (end it with a unique key).  Buckets are
    numbered in order and positions count from 0 within a bucket, so
    ``(bucket, position)`` sorts exactly like ``order``.
    """
    checkpoint_root(df.sparkSession)
    n = _bucket_count(df, buckets)
    part = F.spark_partition_id()
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(BUCKET, part)
        .withColumn(POSITION, F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    )
    return tagged.checkpoint(eager=True)


def number_rows(df: DataFrame, order: Sequence[Column | str], out_col: str,
                start: int = 1, buckets: int | None = None) -> DataFrame:
    """Add ``out_col``: the row's position in ``order``, counting from ``start``."""
    tagged = ordered_buckets(df, order, buckets)
    sizes = tagged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_ord_size"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        BUCKET, F.coalesce(F.sum("_ord_size").over(before), F.lit(0)).alias("_ord_offset"))
    return (
        tagged.join(F.broadcast(offsets), BUCKET)
        .withColumn(out_col, F.col("_ord_offset") + F.col(POSITION) + F.lit(start))
        .drop(BUCKET, POSITION, "_ord_offset")
    )


def carry_forward(df: DataFrame, order: Sequence[Column | str], value: str,
                  out_col: str, buckets: int | None = None,
                  drop_repeats: Sequence[str] = ()) -> DataFrame:
    """Add ``out_col``: the last non-NULL ``value`` at or before each row in ``order``.

    With ``drop_repeats``, a row equal to the row before it in ``order`` on
    those columns is dropped.  Rows whose order keys are equal are adjacent
    and land in the same bucket, so re-delivered copies are removed here
    without a shuffle of their own.
    """
    tagged = ordered_buckets(df, order, buckets)
    by_position = Window.partitionBy(BUCKET).orderBy(POSITION)
    within = by_position.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_ord_local", F.last(value, ignorenulls=True).over(within))
    if drop_repeats:
        key = F.struct(*[F.col(c) for c in drop_repeats])
        local = (local.withColumn("_ord_prev", F.lag(key).over(by_position))
                 .where(F.col("_ord_prev").isNull() | (F.col("_ord_prev") != key))
                 .drop("_ord_prev"))
    # The last carried value of each bucket, from the carrier rows only, then
    # for every bucket id the last one among earlier buckets (n rows in all).
    ends = (tagged.where(F.col(value).isNotNull()).groupBy(BUCKET)
            .agg(F.max_by(F.col(value), F.col(POSITION)).alias("_ord_end")))
    every_bucket = df.sparkSession.range(_bucket_count(df, buckets)) \
        .select(F.col("id").cast("int").alias(BUCKET))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = every_bucket.join(ends, BUCKET, "left").select(
        BUCKET, F.last("_ord_end", ignorenulls=True).over(earlier).alias("_ord_carry"))
    return (
        local.join(F.broadcast(carry_in), BUCKET, "left")
        .withColumn(out_col, F.coalesce(F.col("_ord_local"), F.col("_ord_carry")))
        .drop(BUCKET, POSITION, "_ord_local", "_ord_carry")
    )


def with_previous(tagged: DataFrame, value: Column, out_col: str) -> DataFrame:
    """Add ``out_col`` to rows of :func:`ordered_buckets`: ``value`` of the row before, across buckets."""
    by_position = Window.partitionBy(BUCKET).orderBy(POSITION)
    ends = tagged.groupBy(BUCKET).agg(F.max_by(value, F.col(POSITION)).alias("_ord_end"))
    # One row for each bucket that holds rows.
    earlier = ends.select(BUCKET, F.lag("_ord_end").over(Window.orderBy(BUCKET)).alias("_ord_carry"))
    return (tagged.withColumn("_ord_local", F.lag(value).over(by_position))
            .join(F.broadcast(earlier), BUCKET)
            .withColumn(out_col, F.when(F.col(POSITION) == 0, F.col("_ord_carry")).otherwise(F.col("_ord_local")))
            .drop("_ord_local", "_ord_carry"))


def with_neighbours(df: DataFrame, order: Sequence[Column | str], values: Sequence[str], out_col: str,
                    reach: int, block: int = 100_000) -> DataFrame:
    """Add ``out_col``: ``values`` of the row and of up to ``reach`` rows on each side of it in ``order``.

    The numbered rows are cut into blocks of equal length that windows run over; rows near
    an edge are copied to the next block, so no window sees all rows.
    """
    numbered = number_rows(df, order, "_ord_number", start=0)
    number = F.col("_ord_number")

    def block_of(n: Column) -> Column:
        return F.floor(n / F.lit(block))

    copied = numbered.withColumn("_ord_block", F.explode(F.sequence(
        block_of(F.greatest(number - reach, F.lit(0))), block_of(number + reach))))
    near = Window.partitionBy("_ord_block").orderBy("_ord_number").rowsBetween(-reach, reach)
    return (copied.withColumn(out_col, F.collect_list(F.struct(*values)).over(near))
            .where(F.col("_ord_block") == block_of(number)).drop("_ord_block", "_ord_number"))
