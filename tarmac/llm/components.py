"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.storage import fresh_path, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Every round takes the smallest root among a node's neighbours and then the
    root of that root, so long chains shrink by half or more a round. Each
    round's labels are written to the shared folder, which bounds the lineage.
    """
    spark = links.sparkSession
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = write_table(both, fresh_path(spark, "links"))
    labels = write_table(both.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct(), fresh_path(spark, "roots"))
    while True:
        near = both.join(labels.hint("merge"), both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        lower = labels.join(near.hint("merge"), labels.node == near.a).select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        step = lower.join(above.hint("merge"), "root").select("node", "was", F.least("root", "above").alias("root"))
        step = write_table(step, fresh_path(spark, "roots"))
        labels = step.select("node", "root")
        if step.where("root <> was").isEmpty():
            return labels
