"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.intermediate import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a long, b long)``; component is its smallest node.

    Every round gives a node the smallest label among itself and its
    neighbours, then that label's own label, so chains shorten by half.  Each
    round is one written table; rounds end when no label changes.
    """
    both = saved(
        links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links"
    )
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        best = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("best"))
        jump = labels.select(F.col("node").alias("best"), F.col("label").alias("jumped"))
        after = saved(best.join(jump, "best").select("node", "label", F.least("best", "jumped").alias("next")), "labels")
        changed = after.where("next < label").limit(1).count()
        labels = after.select("node", F.col("next").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
