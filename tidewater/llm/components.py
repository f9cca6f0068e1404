"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import land


def _stars(links: DataFrame) -> DataFrame:
    """One contraction: every node moves its links to the smallest node it sees.

    ``links`` holds (node, root) with root < node.  First each node's larger
    neighbours are linked to its smallest neighbour, then the smaller ones.
    """
    both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    large = (both.join(least, "node").where("root > node")
             .select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
             .distinct())
    least = large.groupBy("node").agg(F.min("root").alias("least"))
    small = (large.join(least, "node").where("root > least")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return small.union(least.withColumnRenamed("least", "root")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Map each linked node to the smallest node it can reach.

    ``links``: two long columns, any order, repeats and self-links allowed.
    Returns ``node, root`` for nodes other than the roots themselves; an
    empty link table gives an empty result.  Work per pass grows with the
    number of links, and the number of passes with the logarithm of a
    component's longest path.
    """
    a, b = links.columns
    links = land(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                 .where("node > root").distinct(), "components")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            return links
        state = now
        links = land(_stars(links), "components")
