"""Approximate summaries for dashboards that must stay cheap as visits grow.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with 1% relative standard error:
  each task keeps a fixed-size sketch per group and only sketches are shuffled.
* Heavy-hitter domains use the frequent-items sketch (``DataFrame.stat.freqItems``), whose
  candidate list has at most ``1/support`` entries by construction; only those candidates are
  then counted exactly, through a broadcast of that bounded list.
* Price quantiles use the Greenwald–Khanna sketch behind ``percentile_approx``; with accuracy
  10,000 the rank error is at most 0.01% of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import month_start
from starloom.sources.tables import read_table

DISTINCT_RSD = 0.01
HEAVY_SHARE = 0.01
CANDIDATE_SUPPORT = 0.005
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_distinct_consumers_by_month(web_activity: DataFrame) -> DataFrame:
    """Estimated distinct visiting consumers per calendar month."""
    rows = web_activity.where(F.col("agrid20").isNotNull() & F.col("activity_timestamp").isNotNull())
    return rows.groupBy(month_start(F.col("activity_timestamp")).alias("activity_month")).agg(
        F.approx_count_distinct("agrid20", DISTINCT_RSD).alias("consumers_estimate")
    )


def approx_distinct_visitors_by_domain(web_activity: DataFrame) -> DataFrame:
    """Estimated distinct consumers reaching each domain."""
    rows = web_activity.where(F.col("agrid20").isNotNull() & F.col("domain").isNotNull())
    return rows.groupBy("domain").agg(F.approx_count_distinct("agrid20", DISTINCT_RSD).alias("visitors_estimate"))


def approx_top_domains(web_activity: DataFrame, share: float = HEAVY_SHARE, support: float = CANDIDATE_SUPPORT) -> DataFrame:
    """Domains holding at least ``share`` of all visits with a known domain, with their visit counts.

    The frequent-items pass never misses a domain above ``support`` (< ``share``), so every heavy
    hitter is among the candidates; counting the candidates exactly then keeps exactly those at or
    above the share.
    """
    rows = web_activity.where(F.col("domain").isNotNull()).select("domain")
    n = rows.count()
    candidates = rows.stat.freqItems(["domain"], support).select(F.explode("domain_freqItems").alias("domain"))
    counts = rows.join(F.broadcast(candidates.distinct()), "domain").groupBy("domain").agg(
        F.count(F.lit(1)).alias("visits_estimate")
    )
    return counts.where(F.col("visits_estimate") >= F.lit(share * n))


def approx_price_quantiles(properties: DataFrame, quantiles: tuple[float, ...] = QUANTILES) -> DataFrame:
    """One row per quantile with a purchase price observed at about that rank (NULL if no prices)."""
    prices = properties.where(F.col("purchase_price").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    sketch = prices.agg(F.percentile_approx("purchase_price", qs, QUANTILE_ACCURACY).alias("_p"))
    return sketch.select(F.posexplode(qs).alias("_i", "quantile"), "_p").select(
        F.col("quantile").cast("double"),
        F.element_at(F.col("_p"), F.col("_i") + 1).cast("decimal(15,2)").alias("price"),
    )


def approx_distinct_consumers_by_month_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_distinct_consumers_by_month(read_table(spark, sf_dir, "web_activity"))


def approx_distinct_visitors_by_domain_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_distinct_visitors_by_domain(read_table(spark, sf_dir, "web_activity"))


def approx_top_domains_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_top_domains(read_table(spark, sf_dir, "web_activity"))


def approx_price_quantiles_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_price_quantiles(read_table(spark, sf_dir, "properties"))
