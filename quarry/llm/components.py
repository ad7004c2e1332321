"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``label``.

    ``links`` has columns ``a`` and ``b`` (long).  In each step a node takes the smallest label
    among its neighbours, then the label of its label, so chains shorten by more than half.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        lower = stored(lower, "labels")
        jump = lower.select(F.col("node").alias("label"), F.col("label").alias("further"))
        changed = lower.where("label != old").limit(1).count() > 0
        if not changed:
            return lower.select("node", "label")
        labels = stored(lower.join(jump, "label", "left").select(
            "node", F.coalesce(F.least("label", "further"), "label").alias("label")), "labels")
