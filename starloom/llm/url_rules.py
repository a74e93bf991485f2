"""Allow and block rules for URLs, by host and path prefix.

A rule fits its host, every subdomain and every path that starts with its own. On canonical keys, the
reversed host followed by the path, a rule covers one interval, and intervals are nested or apart.
Rules and URLs are sorted together; a sweep over that order keeps a stack of open rules, whose top is
the longest rule of that host that fits the URL.

The stack is expressed with two running windows: the first counts how many rules are open at each row,
the second finds the last rule opened at that depth, which is the one still open. A URL takes part once
for each parent domain that could have a rule. No Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path after the first ``://``; both empty for null or without one."""
    host, path = (F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def canonical_key(host: Column, path: Column) -> Column:
    """Bytes that sort by domain from the right, then by path."""
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ".")
    return F.concat(labels.cast("binary"), F.lit(b"\x00"), path.cast("binary"))


def judge_urls(
    pages: DataFrame, rules: DataFrame, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``, all strings and not null. The rule with the most
    characters wins, then the one with the longer host; of equal rules, the one whose verdict sorts
    last ("block" before "allow"). Pages without a fitting rule get ``otherwise`` and a null rule.
    Repeated pages are judged once and returned as often as they occur.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
    # Pages of one domain are split over about as many parts as the square root of the row count.
    parts = math.isqrt(pages.count()) + 1
    level = F.explode(F.sequence(F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(deepest))))
    probes = urls.select("*", F.pmod(F.xxhash64("id", "host", "path"), F.lit(parts)).alias("part"), level.alias("level")).withColumn(
        "domain", F.expr("substring_index(host, '.', -level)")
    )

    named = rules.select(
        F.col("host").alias("domain"), F.struct(
            F.length(F.concat("host", "path")).alias("chars"), F.length("host").alias("host_chars"),
            F.concat("host", "path").alias("name"), "verdict",
        ).alias("rule"),
        canonical_key(F.col("host"), F.col("path")).alias("from"),
    )
    # A rule is only needed in the parts where its domain has pages. No UTF-8 text holds the byte FF.
    events = named.join(probes.select("domain", "part").distinct(), "domain").select(
        "domain", "part", "rule", F.inline(F.array(
            F.struct(F.col("from").alias("key"), F.lit(1).alias("opens")),
            F.struct(F.concat("from", F.lit(b"\xff")).alias("key"), F.lit(-1).alias("opens")),
        )),
    )
    rows = probes.withColumns({"key": canonical_key(F.col("domain"), F.col("path")), "opens": F.lit(0)}).unionByName(
        events, allowMissingColumns=True
    )
    order = [F.col("key"), F.desc("opens"), F.col("rule")]
    so_far = Window.partitionBy("domain", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    depth = Window.partitionBy("domain", "part", "depth").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    top = rows.withColumn("depth", F.sum("opens").over(so_far)).withColumn(
        "top", F.last(F.when(F.col("opens") == 1, F.col("rule")), ignorenulls=True).over(depth)
    )
    judged = top.where("opens = 0").groupBy("id", "host", "path").agg(
        F.max(F.when(F.col("depth") > 0, F.col("top"))).alias("rule"), F.count_if(F.col("level") == 1).alias("copies")
    )
    return judged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("id").alias(id_col), "host", "path", F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.lit(otherwise)).alias("verdict"),
    )


#: The rules of the page filter: verdict, host, path prefix.
PAGE_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page with the rule that decides whether it may be used."""
    rules = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in PAGE_RULES))
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.range(1).select(F.inline(rules)))
