"""Connected components of a bipartite graph, by min-label propagation.

Nodes (for example consumers) link through shared groups (for example
household ids).  Labels flow node -> group -> node as minima, so no pairs
of nodes are ever formed: the work per round is two grouped minima over the
edge list, each combined on the map side.  From the third round on, each
round also jumps pointers (a node takes the label of its label), which halves the remaining distance
along long chains, so a chain of length L settles in about log L rounds
rather than L.  After every round the labels are checkpointed to the shared
folder, which cuts the lineage and lets a lost executor recompute only the
last round.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.sources.tables import materialize

# Rounds before pointer jumping starts; short chains settle without it.
PLAIN_ROUNDS = 2


def components(
    nodes: DataFrame,
    edges: DataFrame,
    node: str,
    group: str,
    plain_rounds: int = PLAIN_ROUNDS,
) -> DataFrame:
    """``(node, label)`` where label is the smallest node of the node's component.

    ``nodes`` holds one column ``node``; ``edges`` holds ``(node, group)``.
    Nodes without edges are components of one.  Rounds stop once no label
    changes (each round ends with one small count on the Spark driver).
    ``edges`` are computed once, however many rounds follow.
    """
    links = materialize(edges.select(node, group).distinct())
    labels = materialize(nodes.select(node).distinct().withColumn("label", F.col(node)))
    round_no = 0
    while True:
        by_group = links.join(labels, node).groupBy(group).agg(F.min("label").alias("group_label"))
        offered = links.join(by_group, group).groupBy(node).agg(F.min("group_label").alias("offer"))
        stepped = labels.join(offered, node, "left").select(
            node,
            F.col("label").alias("before"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        jumped = stepped
        if round_no >= plain_rounds:
            parents = stepped.select(F.col(node).alias("_parent"), F.col("label").alias("_parent_label"))
            jumped = stepped.join(parents, F.col("label") == F.col("_parent"), "left").select(
                node,
                F.least(F.col("label"), F.coalesce(F.col("_parent_label"), F.col("label"))).alias("label"),
                F.col("before"),
            )
        updated = materialize(jumped.withColumn("moved", F.col("label") < F.col("before")).drop("before"))
        moved = updated.where(F.col("moved")).count()
        labels = updated.select(node, "label")
        if moved == 0:
            return labels
        round_no += 1


def component_sizes(labels: DataFrame, node: str) -> DataFrame:
    """``(node, group_id, group_size)``: each node with its component label and size."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("group_id"), "group_size")
