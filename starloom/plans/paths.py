"""Longer paths through page categories that many consumers follow.

A path grows by one category at a time, and only while enough consumers follow it. For each consumer who does, only the
earliest visit at which the path can end is kept. Every visit knows the next visit to each category, so the next step
is one lookup by visit, however long a consumer's history is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.skew import BUCKET, range_buckets
from starloom.session import work_dir
from starloom.sources.tables import read_table

SHARE, SHORTEST = 0.2, 3
ORDER = ["activity_timestamp", "activity_id"]


def next_visits(visits: DataFrame, categories: list[str]) -> DataFrame:
    """``(activity_id, category, onward)``: for each visit, the consumer's next visit to each of ``categories``.

    A busy consumer is split over buckets, and a bucket's last visits look on into the buckets after it. Visits are read
    from the last to the first, so that a running value holds the next visit and each visit is read once.
    """
    ordered = range_buckets(visits, ["agrid20"], [F.col(c).asc() for c in ORDER])
    seen = (Window.unboundedPreceding, -1)
    after = Window.partitionBy("agrid20", BUCKET).orderBy(*(F.desc(c) for c in ORDER)).rowsBetween(*seen)
    later = Window.partitionBy("agrid20").orderBy(F.desc(BUCKET)).rowsBetween(*seen)
    place = F.struct(*ORDER)
    wanted = {f"n{i}": F.when(F.col("category") == c, F.col("activity_id")) for i, c in enumerate(categories)}
    firsts = ordered.groupBy("agrid20", BUCKET).agg(*(F.min_by(c, F.when(c.isNotNull(), place)).alias(n) for n, c in wanted.items()))
    carried = firsts.select("agrid20", BUCKET, *(F.last(n, ignorenulls=True).over(later).alias(f"later_{n}") for n in wanted))
    inside = ordered.select("*", *(F.last(c, ignorenulls=True).over(after).alias(n) for n, c in wanted.items()))
    onward = F.array(*(F.struct(F.lit(c).alias("next"), F.coalesce(n, f"later_{n}").alias("visit")) for n, c in zip(wanted, categories, strict=True)))
    return inside.join(carried, ["agrid20", BUCKET]).select("activity_id", F.filter(onward, lambda x: x["visit"].isNotNull()).alias("onward"))


def frequent_category_paths(web_activity: DataFrame, share: float = SHARE, shortest: int = SHORTEST) -> DataFrame:
    """``(path, consumers, share)`` of paths that at least ``share`` of the consumers follow.

    Neighbouring categories of a path differ, and other visits may lie between its steps.
    """
    spark = web_activity.sparkSession
    work_dir(spark)
    visits = web_activity.select("agrid20", *ORDER, F.col("page_level_cat1").alias("category")).dropna()
    everyone = visits.select("agrid20").distinct().count()
    first = visits.groupBy("agrid20", "category").agg(F.min_by("activity_id", F.struct(*ORDER)).alias("activity_id"))
    followed = first.select(F.array("category").alias("path"), "activity_id")
    onward, found = None, []
    while True:
        followed = followed.checkpoint()
        counts = followed.groupBy("path").agg(F.count(F.lit(1)).alias("consumers")).where(F.col("consumers") >= share * everyone).checkpoint()
        if counts.isEmpty():
            break
        found.append(counts)
        if onward is None:  # at most one category for each visit that a consumer of the required share makes
            categories = sorted(r.path[0] for r in counts.collect())
            onward = next_visits(visits.where(F.col("category").isin(categories)), categories).checkpoint()
        steps = followed.join(counts, "path", "left_semi").join(onward, "activity_id").select("path", F.inline("onward"))
        followed = steps.where(F.col("next") != F.element_at("path", -1)).select(
            F.concat("path", F.array("next")).alias("path"), F.col("visit").alias("activity_id")
        )
    none = spark.createDataFrame([], "path array<string>, consumers long")
    return reduce(DataFrame.unionByName, found[shortest - 1 :], none).withColumn("share", F.col("consumers") / everyone)


def frequent_category_paths_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return frequent_category_paths(read_table(spark, sf_dir, "web_activity"))
