"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import stored


def components(links: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node named in ``links`` (a, b).

    Each round gives a node the smallest label among its own and its neighbours', then
    follows labels to the labels of the nodes they name, which halves long chains.  It ends
    when a round changes nothing.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        jump = labels.select(F.col("node").alias("lower"), F.col("component").alias("below"))
        new = stored(lower.join(jump, "lower").select("node", F.least("lower", "below").alias("component"),
                                                      (F.least("lower", "below") != F.col("component")).alias("changed")))
        if new.where("changed").isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
