"""Connected components of a graph held as DataFrames.

Min-label propagation in the style of the large-star / small-star algorithm
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014): every
node repeatedly adopts the least label among itself and its neighbours' labels, with
pointer jumping (a node takes its label's label) so long chains collapse in
logarithmically many rounds. Each round is a few joins and aggregations; the label
table is checkpointed into the shared checkpoint folder every round so the plan
does not grow. Only the count of changed labels returns to the driver.

Nodes may be any orderable type (structs included); the component id is the least
node of the component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``nodes`` (column ``node``).

    ``edges`` has columns ``src`` and ``dst`` of the node type and is treated as
    undirected. A node without edges is its own component.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.filter(F.col("src") != F.col("dst")).dropDuplicates())
    labels = cut_lineage(nodes.select("node").dropDuplicates().withColumn("label", F.col("node")))
    while True:
        # Least label among each node's neighbours.
        nb = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy("src").agg(
            F.min("label").alias("nb_label")
        )
        step = labels.join(nb.withColumnRenamed("src", "node"), "node", "left").select(
            "node", "label", F.least("label", F.coalesce("nb_label", "label")).alias("new")
        )
        # Pointer jumping: take the label of the new label.
        hop = step.alias("s").join(
            labels.alias("l"), F.col("s.new") == F.col("l.node"), "left"
        ).select(
            F.col("s.node").alias("node"), F.col("s.label").alias("old"),
            F.least(F.col("s.new"), F.coalesce(F.col("l.label"), F.col("s.new"))).alias("label"),
        )
        # Propagate the improved label back to the previous label holder as well.
        back = hop.groupBy(F.col("old").alias("node")).agg(F.min("label").alias("back"))
        merged = hop.join(back, "node", "left").select(
            "node", "old", F.least("label", F.coalesce("back", "label")).alias("label")
        )
        merged = cut_lineage(merged)
        changed = merged.filter(F.col("old") != F.col("label")).limit(1).count()
        labels = merged.select("node", "label")
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
