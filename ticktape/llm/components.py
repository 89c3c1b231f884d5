"""Connected components of a graph given as links, by passing on the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticktape.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``): the smallest node it can reach.

    In each round a node takes the smallest label among itself and its neighbours, then the
    label of that label, which at least doubles the distance covered. Labels are combined
    before the shuffle, so a node with many links gathers one row per task.
    """
    both = stored(links.union(links.select("b", "a")).toDF("node", "near").distinct(), "links")
    labels = both.groupBy("node").agg(F.least("node", F.min("near")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (both.join(labels.toDF("near", "component"), "near").groupBy("node").agg(F.min("component").alias("nearest")))
        nearer = labels.join(near, "node").select("node", "component", F.least("component", "nearest").alias("nearest"))
        jump = labels.toDF("nearest", "beyond")
        moved = stored(nearer.join(jump, "nearest").select("node", F.col("component").alias("before"), F.col("beyond").alias("component")),
                       "labels")
        labels = moved.select("node", "component")
        if moved.where("before != component").isEmpty():
            return labels
