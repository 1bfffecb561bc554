"""Connected components of an edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.session import stored


def components(edges: DataFrame, name: str) -> DataFrame:
    """The smallest node that each node reaches, as (node, root), for edges (a, b).

    Roots themselves have no row. Each step links every node's neighbours to
    the smallest of them; the table never grows beyond the edges, and no
    neighbourhood is gathered in one task. Every step's table is written, so
    the plan stays short. Joins are merge joins, since tables broadcast step
    after step would add up in the driver's memory.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(), name
    )
    before = None
    while (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = now
        if not now[0]:
            break
        around = links.union(links.select("root", "node"))
        least = around.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = around.where("root > node").join(least.hint("merge"), "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least.hint("merge"), "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        links = stored(small.union(least).distinct(), name)
    return links
