"""Graph-shape operators over adjacency rows (``id, neighbors``).

Every operator is lazy and built from Spark's own aggregations, so partial
(map-side) aggregation absorbs hot keys: a node that receives a tenth of all
links costs one row per map task before the shuffle, not one row per link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def all_edges(adjacency: DataFrame) -> DataFrame:
    """One ``src, dst`` row per target occurrence, repeats and self-links kept."""
    return adjacency.select(F.col("id").alias("src"), F.explode("neighbors").alias("dst"))


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One row per link: repeats kept, self-links dropped."""
    return all_edges(adjacency).where(F.col("src") != F.col("dst"))


def heads(adjacency: DataFrame) -> DataFrame:
    """Distinct ids that head at least one line."""
    return adjacency.select("id").distinct()


def vertices(adjacency: DataFrame) -> DataFrame:
    """Every node that gets a rank: heads and all targets."""
    ids = adjacency.select("id").union(all_edges(adjacency).select(F.col("dst").alias("id")))
    return ids.distinct()


def out_degrees(adjacency: DataFrame) -> DataFrame:
    """Targets per head over all its lines, repeats and self-links included."""
    return adjacency.groupBy("id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("out_degree"))


def in_degrees(adjacency: DataFrame) -> DataFrame:
    """Target occurrences per ranked node (0 for a head nobody links to)."""
    marks = adjacency.select("id", F.lit(0).alias("hit")).union(
        all_edges(adjacency).select(F.col("dst").alias("id"), F.lit(1).alias("hit"))
    )
    return marks.groupBy("id").agg(F.sum("hit").cast("bigint").alias("in_degree"))


def degree_stats(degrees: DataFrame, degree_col: str = "out_degree") -> DataFrame:
    """The five statistics over a per-node degree table (one row).

    Empty input gives ``0, 0, null, null, null``.
    """
    d = F.col(degree_col)
    return degrees.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_nodes"),
        F.coalesce(F.sum(d), F.lit(0)).cast("bigint").alias("total_edges"),
        F.max(d).cast("bigint").alias("max_degree"),
        F.min(d).cast("bigint").alias("min_degree"),
        (F.sum(d) / F.count(F.lit(1))).cast("double").alias("avg_degree"),
    )


def graph_stats(adjacency: DataFrame) -> DataFrame:
    """Node count, edge count and max / min / average out-degree of the heads."""
    return degree_stats(out_degrees(adjacency))


def edge_stats(edges: DataFrame) -> DataFrame:
    """The same statistics from ``src, dst, n`` rows, where a null ``dst`` marks a head."""
    listed = F.sum(F.when(F.col("dst").isNotNull(), F.col("n")).otherwise(0.0))
    return degree_stats(edges.groupBy("src").agg(listed.cast("bigint").alias("out_degree")))


def merged_adjacency(adjacency: DataFrame) -> DataFrame:
    """One row per head with the targets of all its lines.

    The neighbour array of a hub holds all its targets in one row; ranking
    never builds it and works on edge rows instead.
    """
    return adjacency.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.flatten(F.collect_list("neighbors")).alias("neighbors"),
    ).select("id", "lines", "neighbors", F.size("neighbors").cast("bigint").alias("out_degree"))


def _per_head_counts(adjacency: DataFrame) -> DataFrame:
    """Per head: total targets and targets other than itself."""
    others = F.size(F.filter("neighbors", lambda x: x != F.col("id")))
    return adjacency.groupBy("id").agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("out_degree"),
        F.sum(others).cast("bigint").alias("out_links"),
    )


def target_only_nodes(adjacency: DataFrame) -> DataFrame:
    """Nodes that are linked to but head no line, with their link count."""
    received = all_edges(adjacency).groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_links")
    )
    return received.join(heads(adjacency), "id", "left_anti")


def dangling_nodes(adjacency: DataFrame) -> DataFrame:
    """Ranked nodes with no link to another node: ``declared`` heads or ``target_only``."""
    declared = (
        _per_head_counts(adjacency)
        .where(F.col("out_links") == 0)
        .select("id", F.lit("declared").alias("kind"))
    )
    targets = target_only_nodes(adjacency).select("id", F.lit("target_only").alias("kind"))
    return declared.unionByName(targets)


def self_links(adjacency: DataFrame) -> DataFrame:
    """Heads that list themselves as a target, with how often."""
    own = F.size(F.filter("neighbors", lambda x: x == F.col("id")))
    return (
        adjacency.where(own > 0)
        .groupBy("id")
        .agg(F.sum(own).cast("bigint").alias("self_links"))
    )


def repeated_links(adjacency: DataFrame) -> DataFrame:
    """``src, dst`` pairs listed at least twice over the head's lines (self pairs too)."""
    return (
        all_edges(adjacency)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def repeated_source_nodes(lines: DataFrame) -> DataFrame:
    """Heads of two or more lines: line count, lines identical to another, targets.

    ``lines`` are parsed adjacency rows that still carry the raw ``line`` text.
    """
    per_text = lines.groupBy("id", "line").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(F.size("neighbors")).alias("targets"),
    )
    return (
        per_text.groupBy("id")
        .agg(
            F.sum("copies").cast("bigint").alias("lines"),
            F.sum(F.when(F.col("copies") >= 2, F.col("copies")).otherwise(0)).cast("bigint").alias(
                "identical_lines"
            ),
            F.sum("targets").cast("bigint").alias("targets"),
        )
        .where(F.col("lines") >= 2)
    )


def degree_histogram(adjacency: DataFrame) -> DataFrame:
    """Number of heads per out-degree value."""
    return out_degrees(adjacency).groupBy("out_degree").agg(F.count(F.lit(1)).alias("nodes"))


def in_degree_histogram(adjacency: DataFrame) -> DataFrame:
    """Number of ranked nodes per in-degree value."""
    return in_degrees(adjacency).groupBy("in_degree").agg(F.count(F.lit(1)).alias("nodes"))


def reciprocal_links(adjacency: DataFrame) -> DataFrame:
    """Unordered pairs of different ids that link both ways, with both counts.

    One aggregation keyed by the ordered pair, so no self-join is needed.
    """
    e = to_edges(adjacency)
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (
        e.groupBy(a.alias("node_a"), b.alias("node_b"))
        .agg(
            F.count_if(F.col("src") < F.col("dst")).alias("a_to_b"),
            F.count_if(F.col("src") > F.col("dst")).alias("b_to_a"),
        )
        .where((F.col("a_to_b") > 0) & (F.col("b_to_a") > 0))
    )


def nodes_without_inlinks(adjacency: DataFrame) -> DataFrame:
    """Heads that no other node links to (self-links do not count)."""
    linked = to_edges(adjacency).select(F.col("dst").alias("id")).distinct()
    return out_degrees(adjacency).join(linked, "id", "left_anti")


def id_case_collisions(adjacency: DataFrame) -> DataFrame:
    """Groups of distinct ids equal after lower-casing; reported, never merged."""
    folded = vertices(adjacency).select(F.lower("id").alias("folded_id"), "id")
    return (
        folded.groupBy("folded_id")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("members"))
        .where(F.col("members") >= 2)
    )
