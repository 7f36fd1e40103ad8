"""Connected components of a large graph with DataFrames.

Members of a group that share a value are linked to the group's smallest
vertex ("star" edges), so a value shared by millions of rows yields one edge
per row, never one per pair. Components are then found by iterated minimum
label propagation with pointer jumping: every vertex takes the smallest label
among itself and its neighbours, then the label of its label. Each round is
two joins and an aggregation; the loop ends when no label changes. Both steps of
a round are checkpointed: the neighbours are joined once though their labels are
used twice, the plan never grows with the number of rounds, and a lost executor
recomputes at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasehold.session import shared_dir


def star_edges(members: DataFrame, vertex: str, value: str) -> DataFrame:
    """Edges ``(src, dst)`` from each member to the smallest member sharing its
    (non-null) value."""
    m = members.where(F.col(value).isNotNull()).select(F.col(vertex).alias("v"), F.col(value).alias("k"))
    centers = m.groupBy("k").agg(F.min("v").alias("c"))
    return (m.join(centers, "k").where(F.col("v") != F.col("c"))
            .select(F.col("v").alias("src"), F.col("c").alias("dst")).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame,
                         checkpoint: bool = True) -> DataFrame:
    """``(vertex, component)`` where component is the smallest vertex id of the
    component. ``vertices`` has a ``vertex`` column, ``edges`` ``src, dst``."""
    if checkpoint:
        shared_dir(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct()
    if checkpoint:
        both = both.checkpoint()
    labels = vertices.select(F.col("vertex"), F.col("vertex").alias("label")).distinct()
    changed = 1
    while changed:
        offered = both.join(labels.withColumnRenamed("vertex", "src"), "src").select(
            F.col("dst").alias("vertex"), "label")
        best = labels.unionByName(offered).groupBy("vertex").agg(F.min("label").alias("label"))
        if checkpoint:
            best = best.checkpoint()
        hop = best.select(F.col("vertex").alias("lv"), F.col("label").alias("ll"))
        jumped = (best.join(hop, best.label == hop.lv, "left")
                  .select("vertex", F.least("label", F.coalesce("ll", "label")).alias("label")))
        if checkpoint:
            jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "vertex")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
    return labels.withColumnRenamed("label", "component")
