"""Connected components of a node–token graph, by iterated minimum-label propagation.

Nodes are linked through shared tokens (an e-mail hash, a device). Every node starts labelled with
itself; each round (1) gives every token the smallest label among its nodes, (2) gives every node
the smallest label among its tokens, and (3) short-cuts each label to its own label's label, which
roughly halves long label chains. Rounds repeat until no label changes, so components are taken
transitively to the end; the final label is the smallest node of the component.

Every step is a grouped minimum (partial aggregation collapses a token shared by very many nodes
before the shuffle) or a plain join, whose large partitions Spark splits. The label table is checkpointed to the
shared checkpoint folder after each round, which keeps the plan short and lets a lost executor
recompute only the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir

MAX_ROUNDS = 1000


def connected_components(nodes: DataFrame, links: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``links`` has ``node`` and ``token``. Returns
    ``(node, component)``. Raises if the labels still change after ``max_rounds`` rounds.
    """
    work_dir(nodes.sparkSession)
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint(eager=True)
    edges = links.select("node", "token").distinct().checkpoint(eager=True)
    for _ in range(max_rounds):
        token_min = edges.join(labels, ["node"]).groupBy("token").agg(
            F.min("label").alias("tlabel")
        )
        node_min = edges.join(token_min, ["token"]).groupBy("node").agg(
            F.min("tlabel").alias("cand")
        )
        stepped = labels.join(node_min, "node", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("cand"), F.col("label"))).alias("label")
        )
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        shortcut = stepped.join(hop, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = shortcut.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = shortcut
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"labels still changing after {max_rounds} rounds")
