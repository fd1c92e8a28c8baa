"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to, as (node, component).

    Every round first links a node's larger neighbours to its smallest one and
    then does the same for its smaller neighbours, until each node is linked
    only to the smallest of its component. A few rounds suffice, even for long
    chains. Neighbours are never gathered: minima are formed before the
    shuffle, and a node with very many links is only joined to, which Spark
    splits. Nodes can be of any type that has an order. Links may repeat and go
    either way; a link with NULL is ignored.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    pairs = stored(pairs, "links")
    before = None
    while True:
        both = pairs.union(pairs.select("lo", "hi")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi")
        pairs = stored(
            small.where("lo <> m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .union(least.select("hi", F.col("m").alias("lo")))
            .distinct(),
            "links",
        )
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo") % (1 << 31))).first()
        if state == before:
            break
        before = state
    roots = pairs.select("lo").distinct()
    return pairs.union(roots.select("lo", "lo")).toDF("node", "component")
