"""Connected components of a link table, found with joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.corpus import broadcast_if_small, materialise, release


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of a table (a, b) to the smallest node that it can reach: node, root.

    Each round hangs a node's larger neighbours on its smallest one, then its smaller
    neighbours; paths shrink until every component is a star around its smallest node.
    Minima are summed up before they are shuffled, so a node with very many links
    costs one row per task.
    """
    links = links.select("a", "b").where("a <> b")
    links = materialise(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = (links.count(), None)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(broadcast_if_small(least, 2 * state[0]), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Now every row leads from a larger to a smaller node.
        large = materialise(large, "larger-neighbours")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(broadcast_if_small(least, 2 * state[0]), "a")
        small = joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        before, links = links, materialise(small.select("col.*").where("a <> b").distinct(), "links")
        release(before, large)
        new = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
