"""Groups of requests linked by a shared tax lot or a shared address.

Connected components by label propagation over the key-attribute graph:
every key starts with its own key as label; each round, an attribute takes
the least label among its keys and a key the least label among its
attributes.  Both steps are grouped minima (partial aggregates, so an
attribute shared by a great many keys is reduced on the map side), and
rounds continue until no label changes.  Each round also lets a key take
its label's own label (pointer jumping), so a long chain of links
converges in about log(length) rounds instead of one round per link.
Each round's labels are checkpointed, so the plan stays one round deep
however many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow import preset as P
from civicflow.session import checkpoint_dir

KEY = "chave_unica"


def link_attributes(stg: DataFrame) -> DataFrame:
    """(key, attribute) pairs: a tax lot, or an address within a borough."""
    keyed = stg.where(F.col(KEY).isNotNull())
    lots = keyed.where(F.col("bbl").isNotNull()).select(
        KEY, F.concat(F.lit("lot:"), F.col("bbl").cast("string")).alias("attr"))
    addr_ok = (F.col("endereco_incidente") != P.NOT_PROVIDED_TITLE) & (F.col("bairro") != P.NOT_PROVIDED)
    addrs = keyed.where(addr_ok).select(
        KEY, F.concat(F.lit("addr:"), F.col("bairro"), F.lit("\u0001"), F.col("endereco_incidente")).alias("attr"))
    return lots.unionByName(addrs).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` (key) and ``edges`` (key, attr) -> (key, label), the label
    being the least key of the component."""
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    labels = nodes.select(KEY, F.col(KEY).alias("label")).checkpoint()
    edges = edges.checkpoint()
    while True:
        attr_label = edges.join(labels, KEY).groupBy("attr").agg(F.min("label").alias("label"))
        pulled = edges.join(attr_label, "attr").groupBy(KEY).agg(F.min("label").alias("pulled"))
        hop = (labels.join(pulled, KEY, "left")
               .select(KEY, F.least("label", F.coalesce("pulled", "label")).alias("label")))
        parent = hop.select(F.col(KEY).alias("label"), F.col("label").alias("grand"))
        new = (hop.join(parent, "label", "left")
               .select(KEY, F.least("label", F.coalesce("grand", "label")).alias("label"))
               .checkpoint())
        changed = new.join(labels.withColumnRenamed("label", "old"), KEY).where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            return labels


def linked_request_groups(stg: DataFrame) -> DataFrame:
    """Per key: its group (least key of its component) and the group size."""
    nodes = stg.where(F.col(KEY).isNotNull()).select(KEY).distinct()
    labels = connected_components(nodes, link_attributes(stg))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(KEY, F.col("label").alias("group_id"), "group_size")
