"""Identity resolution: group consumer ids that are one person or household.

Two ids are linked when consumer rows of both carry the same e-mail digest, or visits of both came
from the same device. Clusters are the connected components of those links, labelled by their
smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.sources.tables import read_table


def identity_links(consumers: DataFrame, web_activity: DataFrame) -> DataFrame:
    """(node, token) pairs: each id with its e-mail digests and its devices, deduplicated.

    Deduplication aggregates partially per task, so a busy consumer's visits shrink to its few
    devices before they are shuffled.
    """
    mail = consumers.where(F.col("agrid20").isNotNull() & F.col("md5_email").isNotNull()).select(
        F.col("agrid20").alias("node"), F.concat(F.lit("m:"), F.col("md5_email")).alias("token")
    )
    device = web_activity.where(F.col("agrid20").isNotNull() & F.col("device_id").isNotNull()).select(
        F.col("agrid20").alias("node"), F.concat(F.lit("d:"), F.col("device_id")).alias("token")
    )
    return mail.unionByName(device).distinct()


def consumer_identity_clusters(consumers: DataFrame, web_activity: DataFrame) -> DataFrame:
    """One row per id seen in either table: (agrid20, cluster_id = smallest id of its component)."""
    nodes = (
        consumers.where(F.col("agrid20").isNotNull()).select(F.col("agrid20").alias("node"))
        .unionByName(web_activity.where(F.col("agrid20").isNotNull()).select(F.col("agrid20").alias("node")))
        .distinct()
    )
    comps = connected_components(nodes, identity_links(consumers, web_activity))
    return comps.select(F.col("node").alias("agrid20"), F.col("component").alias("cluster_id"))


def consumer_identity_clusters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    return consumer_identity_clusters(read_table(spark, sf_dir, "consumers"), read_table(spark, sf_dir, "web_activity"))


# Connected components by recursive reachability (DuckDB); cluster = smallest reachable id.
CONSUMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT agrid20 AS node, 'm:' || md5_email AS token FROM consumers
  WHERE agrid20 IS NOT NULL AND md5_email IS NOT NULL
  UNION SELECT agrid20, 'd:' || device_id FROM web_activity WHERE agrid20 IS NOT NULL AND device_id IS NOT NULL),
edges AS (SELECT DISTINCT a.node AS a, b.node AS b FROM links a JOIN links b ON a.token = b.token),
nodes AS (SELECT agrid20 AS node FROM consumers WHERE agrid20 IS NOT NULL
          UNION SELECT agrid20 FROM web_activity WHERE agrid20 IS NOT NULL),
reach(a, b) AS (SELECT node, node FROM nodes UNION SELECT r.a, e.b FROM reach r JOIN edges e ON r.b = e.a)
SELECT a AS agrid20, min(b) AS cluster_id FROM reach GROUP BY a
"""
