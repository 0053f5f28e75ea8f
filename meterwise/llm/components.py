"""Connected components of a graph given by its links, without gathering any component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwise.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to (node, root): the smallest node that each node reaches.

    Every pass takes the smallest root among the neighbours and then the root's own root, so the number of passes
    grows with the logarithm of the longest path. Repeated links and links from a node to itself do no harm;
    links with a null end are dropped; no links give no rows.
    """
    links = links.where("a is not null and b is not null and a <> b")
    edges = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("root"))
    while True:
        near = (edges.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), "root")
        above = lower.select(F.col("node").alias("next"), F.col("next").alias("above"))
        moved = materialize(lower.join(above, "next").select("node", "root", F.least("next", "above").alias("next")))
        done = moved.where("next <> root").isEmpty()
        roots = moved.select("node", F.col("next").alias("root"))
        if done:
            return roots
