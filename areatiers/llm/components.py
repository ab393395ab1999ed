"""Connected components of an edge table, as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areatiers.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) reaches.

    Every round a node takes the smallest label among its neighbours and then that
    label's own label, which shortens long chains quickly.  Rounds are written to the
    shared folder, so a lost executor repeats one round at most.
    """
    links = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(links.distinct(), "links")
    labels = links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    labels = stored(labels, "labels")
    while True:
        near = (links.join(labels.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        closer = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("next"))
        ends = labels.select(F.col("node").alias("next"), F.col("component").alias("end"))
        moved = stored(closer.join(ends, "next").select("node", "component", F.least("next", "end").alias("next")),
                       "labels")
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("component != next").isEmpty():
            return labels
