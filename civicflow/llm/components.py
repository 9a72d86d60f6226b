"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.arrow_text import stored


def components(edges: DataFrame) -> DataFrame:
    """(a, b) links -> (node, root): the least node reachable from each linked node.

    Each round sends the least label seen over every link, then lets a node
    take its label's label, so a chain of n links needs about log(n) rounds.
    All steps are grouped minima, which Spark reduces before it shuffles; a
    node with very many links is no more work for one task than others.
    Labels are written out each round, so lost executors repeat one round at
    most.  Links to null are ignored.
    """
    both = edges.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").select("a", "b")
    both = stored(both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")).select("node", F.least("node", "root").alias("root")))
    while True:
        seen = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("seen"))
        own = labels.join(seen, "node").select("node", F.col("root").alias("old"), F.least("root", "seen").alias("root"))
        above = labels.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = stored(own.join(above, "root", "left").select("node", F.least("root", F.coalesce("above", "root")).alias("root"), "old"))
        if new.where("root <> old").isEmpty():
            return new.select("node", "root")
        labels = new.select("node", "root")
