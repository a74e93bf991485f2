"""Connected components of large graphs by star contraction.

Two steps alternate until every component is a star around its smallest node. In the large step a node
links its larger neighbours to the smallest one it knows; in the small step it does so with its smaller
neighbours. Both are a grouped minimum and an equi-join, which Spark can split if one node has very
many links, and the number of links never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a`` and ``b``) that is not itself a root.

    The root is the component's smallest node. Nodes may be of any type that can be compared.
    """
    work_dir(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        edges = small.unionByName(nearest.withColumnRenamed("low", "b")).distinct().checkpoint()
        inner = edges.select(F.col("b").alias("a")).distinct().join(edges.select("a"), "a", "left_semi")
        if inner.isEmpty() and edges.groupBy("a").count().where("count > 1").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
