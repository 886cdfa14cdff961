"""Backward as-of join: for each probe, the series row with the greatest
position at or before the probe's position (equal counts), per key.

Spark has no as-of join in the DataFrame API.  This one is a union plus a
running ``last(..., ignorenulls)`` window, so no probe is ever paired with
more than one series row.  To keep one busy key (a token priced every block)
from landing in a single task, positions are cut into buckets of
``bucket_width``:

1. Within a bucket: probes and series rows of ``(keys, bucket)`` are sorted
   together; a probe takes the last series row before it.
2. Probes with nothing earlier in their bucket take the last row of the
   nearest earlier non-empty bucket, found by the same window over a table
   with one row per non-empty bucket and per bucket that holds probes,
   which is far smaller than the series.  Every probe is left-joined to the
   carried row of its bucket and keeps its in-bucket match when it has one,
   so the probes pass through one window and one join, never split and
   re-unioned.

The matched series row is carried as a struct, so a null value in the latest
row is returned as null instead of falling back to an older row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1_000_000


def asof_backward(
    probes: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    probe_at: str,
    series_at: str,
    values: Sequence[str],
    matched_at: str = "matched_at",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """All probe rows plus ``matched_at`` (the series position) and ``values``; null when nothing matches.

    ``series`` must hold one row per ``(keys, series_at)``.
    """
    keys = list(keys)
    width = F.lit(bucket_width).cast("bigint")
    probe_cols = probes.columns
    found = F.struct(F.col(series_at).alias(matched_at), *[F.col(v) for v in values])
    found_type = series.select(found.alias("f")).schema["f"].dataType

    tagged_series = series.where(F.col(series_at).isNotNull()).select(
        *keys,
        F.floor(F.col(series_at) / width).alias("__bucket"),
        F.col(series_at).alias("__at"),
        F.lit(0).alias("__side"),
        found.alias("__found"),
        F.lit(None).cast(probes.select(F.struct(*probe_cols).alias("p")).schema["p"].dataType).alias("__probe"),
    )
    tagged_probes = probes.select(
        *keys,
        F.floor(F.col(probe_at) / width).alias("__bucket"),
        F.col(probe_at).alias("__at"),
        F.lit(1).alias("__side"),
        F.lit(None).cast(found_type).alias("__found"),
        F.struct(*probe_cols).alias("__probe"),
    )
    running = Window.partitionBy(*keys, "__bucket").orderBy("__at", "__side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_bucket = (
        tagged_series.unionByName(tagged_probes)
        .withColumn("__found", F.last("__found", ignorenulls=True).over(running))
        .where(F.col("__side") == 1)
    )

    # Last series row of every non-empty bucket, carried forward to every bucket that holds probes.
    bucket_last = tagged_series.groupBy(*keys, "__bucket").agg(F.max("__found").alias("__found"))
    probe_buckets = tagged_probes.where(F.col("__bucket").isNotNull()).select(*keys, "__bucket").distinct()
    earlier = Window.partitionBy(*keys).orderBy("__bucket", "__side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    carried = (
        bucket_last.withColumn("__side", F.lit(1))
        .unionByName(probe_buckets.withColumn("__side", F.lit(0)).withColumn("__found", F.lit(None).cast(found_type)))
        .withColumn("__found", F.last("__found", ignorenulls=True).over(earlier))
        .where(F.col("__side") == 0)
        .select(*keys, "__bucket", F.col("__found").alias("__carried"))
    )
    result = in_bucket.join(carried, keys + ["__bucket"], "left").select(
        "__probe", F.coalesce(F.col("__found"), F.col("__carried")).alias("__found")
    )
    return result.select(
        *[F.col(f"__probe.{c}").alias(c) for c in probe_cols],
        F.col(f"__found.{matched_at}").alias(matched_at),
        *[F.col(f"__found.{v}").alias(v) for v in values],
    )
