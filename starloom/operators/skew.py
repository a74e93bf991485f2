"""Skew-safe building blocks for hot keys.

A single consumer, place or domain may hold a large share of all visits. Ordered scans within a group
(visit ranks, sessions, running maxima) then need care. A window partitioned by
the group key sends a hot group to one task. :func:`range_buckets` instead range-partitions on
(group key, order), which samples the distribution and splits a hot group across many buckets,
then freezes the bucket numbers with a reliable checkpoint. Work then runs per (group, bucket),
and a small per-(group, bucket) summary carries totals across bucket borders; a hot group
appears in that summary at most once per bucket.

Joins need no help here: adaptive execution splits the large partitions of a join by their measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import work_dir

BUCKET = "_bucket"

# Number of range buckets for ordered scans; None follows spark.sql.shuffle.partitions (and AQE).
BUCKETS: int | None = None


def range_buckets(df: DataFrame, keys: Sequence[str], order: Sequence[Column], buckets: int | None = None) -> DataFrame:
    """Add ``_bucket``: an order-preserving bucket number within each group, frozen by a checkpoint.

    Rows of one group with smaller order values never land in a larger bucket, and a hot group is
    split over several buckets.
    """
    buckets = BUCKETS if buckets is None else buckets
    work_dir(df.sparkSession)
    spec = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    ranged = df.repartitionByRange(buckets, *spec) if buckets else df.repartitionByRange(*spec)
    return ranged.withColumn(BUCKET, F.spark_partition_id()).checkpoint(eager=True)


def _group_columns(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add non-NULL stand-ins for the group keys: a value column and a NULL flag per key.

    NULL keys then form one group under plain equality, so a window and a join on these columns
    share one hash partitioning and the large side is shuffled once.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        value = F.col(k) if isinstance(dtype, T.StringType) else F.col(k).cast("string")
        df = df.withColumn(f"_gv{i}", F.coalesce(value, F.lit(""))).withColumn(f"_gn{i}", F.col(k).isNull())
        cols += [f"_gv{i}", f"_gn{i}"]
    return df, cols


def rank_within_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out`` = 1..n within each group of ``keys`` (NULL keys form one group), following ``order``.

    Equivalent to ``row_number() over (partition by keys order by order)`` but skew-safe: a hot
    group is ranked in pieces, each piece offset by the row count of the pieces before it.
    """
    grouped, gcols = _group_columns(df, keys)
    b = range_buckets(grouped, gcols, order)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy(*gcols, BUCKET).orderBy(*order)))
    counts = b.groupBy(*gcols, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*gcols).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = counts.select(*gcols, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_prior"))
    joined = local.join(prior, [*gcols, BUCKET])
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        (F.col("_prior") + F.col("_local")).cast("long").alias(out),
    )


def with_previous(bucketed: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the row before in its group, NULL for a group's first row.

    ``bucketed`` comes from :func:`range_buckets` with the same ``keys`` (never NULL here) and ``order``, which is
    ascending with NULLs first. The first row of a bucket gets the last value of the group's bucket before it.
    """
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    last = bucketed.groupBy(*keys, BUCKET).agg(F.max_by(value, F.struct(*order)).alias("_last"))
    carried = last.select(*keys, BUCKET, F.lag("_last").over(Window.partitionBy(*keys).orderBy(BUCKET)).alias("_carried"))
    return (
        bucketed.withColumn(out, F.lag(value).over(inside)).join(carried, [*keys, BUCKET])
        .withColumn(out, F.coalesce(out, "_carried")).drop("_carried")
    )


def with_running_total(bucketed: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the group up to and including this one.

    Takes the same input as :func:`with_previous`.
    """
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = bucketed.groupBy(*keys, BUCKET).agg(F.sum(value).alias("_total"))
    carried = totals.select(*keys, BUCKET, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carried"))
    return (
        bucketed.withColumn(out, F.sum(value).over(inside)).join(carried, [*keys, BUCKET])
        .withColumn(out, F.col(out) + F.col("_carried")).drop("_carried")
    )


def join_shared(left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_task: int = 1000) -> DataFrame:
    """Inner join on ``keys`` where one combination of values may be shared by very many rows of both tables.

    Such a combination gives the product of its rows, which adaptive execution does not foresee from the size of the
    input. Its left rows are dealt over one part per ``rows_per_task`` of them, and its right rows go to each part.
    Both sides are shuffled by part, since a broadcast would leave the left rows of one combination in one task.
    """
    keys = list(keys)
    parts = left.dropna(subset=keys).groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_task).cast("int").alias("_parts")).where("_parts > 1")
    n = F.coalesce("_parts", F.lit(1))
    dealt = left.join(parts, keys, "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), n).cast("int")).drop("_parts")
    copied = right.join(parts, keys, "left").withColumn("_part", F.explode(F.sequence(F.lit(0), n - 1))).drop("_parts")
    return dealt.join(copied.hint("merge"), [*keys, "_part"]).drop("_part")
