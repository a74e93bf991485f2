"""As-of join: each event with the version that held at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.skew import BUCKET, range_buckets


def with_latest(events: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, out: str) -> DataFrame:
    """Add ``out``: the version of the event's keys with the latest ``time`` that is not after the event's own.

    Both frames have ``keys`` and ``time``, never NULL; ``versions`` has one row for each combination of them, whose
    other columns make up the struct ``out``. It is NULL for an event before the first version.

    Events and versions of one key stand in one order, and each event takes the last version before it. A key with very
    many rows is split over buckets (:func:`range_buckets`), and a bucket starts with the last version of those before.
    The bucket number stays as a column, for running totals over the same order.
    """
    own = [c for c in events.columns if c not in (*keys, time)]
    rows = events.select(*keys, time, F.struct(*own).alias("_event"), F.lit(True).alias("_is_event")).unionByName(
        versions.select(*keys, time, F.struct(*[c for c in versions.columns if c not in (*keys, time)]).alias(out), F.lit(False).alias("_is_event")),
        allowMissingColumns=True,
    )
    ordered = range_buckets(rows, keys, [F.col(time).asc(), F.col("_is_event").asc()])
    inside = Window.partitionBy(*keys, BUCKET).orderBy(time, "_is_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    last = ordered.groupBy(*keys, BUCKET).agg(F.max_by(out, F.when(~F.col("_is_event"), F.col(time))).alias("_last"))
    carried = last.select(*keys, BUCKET, F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = ordered.withColumn(out, F.last(out, ignorenulls=True).over(inside)).where("_is_event").join(carried, [*keys, BUCKET])
    return found.select(*keys, time, *(F.col("_event")[c].alias(c) for c in own), F.coalesce(out, "_carried").alias(out), BUCKET)
