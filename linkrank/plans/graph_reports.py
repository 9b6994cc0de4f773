"""Reports on the shape of the text graph (``adjacency_lines``).

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import tokens
from ..operators import graph as G
from ..operators.topk import top_k
from ..session import scratch_path, store
from ..sources.adjacency import parse_adjacency
from ..sources.ranks import read_graph_stats, write_graph_stats
from ..sources.tables import load_table

APPROX_RSD = 0.007
QUANTILE_ACCURACY = 10_000


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed adjacency rows of ``adjacency_lines``."""
    return parse_adjacency(load_table(spark, tables_dir, "adjacency_lines"))


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return adjacency(spark, tables_dir)


def to_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.to_edges(adjacency(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degrees(adjacency(spark, tables_dir))


def vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.vertices(adjacency(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.in_degrees(adjacency(spark, tables_dir))


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five statistics, written as text lines and read back."""
    path = scratch_path(spark, "graph")
    write_graph_stats(G.graph_stats(adjacency(spark, tables_dir)), path)
    return read_graph_stats(spark, path)


def merged_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = G.merged_adjacency(adjacency(spark, tables_dir))
    return m.select("id", F.col("lines").cast("bigint"), F.sort_array("neighbors").alias("neighbors"), "out_degree")


def dangling_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dangling_nodes(adjacency(spark, tables_dir))


def target_only_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.target_only_nodes(adjacency(spark, tables_dir))


def self_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.self_links(adjacency(spark, tables_dir))


def repeated_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.repeated_links(adjacency(spark, tables_dir))


def repeated_source_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load_table(spark, tables_dir, "adjacency_lines")
    parsed = lines.select("line", tokens("line").alias("t")).where(F.size("t") > 0).select(
        "line", F.get("t", 0).alias("id"), F.slice("t", 2, F.size("t")).alias("neighbors")
    )
    return G.repeated_source_nodes(parsed)


def degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.degree_histogram(adjacency(spark, tables_dir))


def in_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.in_degree_histogram(adjacency(spark, tables_dir))


def top_out_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = G.out_degrees(adjacency(spark, tables_dir))
    return top_k(d, 20, [F.desc("out_degree"), F.asc("id")]).select(
        F.col("position").cast("int"), "id", "out_degree"
    )


def top_in_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = G.in_degrees(adjacency(spark, tables_dir))
    return top_k(d, 20, [F.desc("in_degree"), F.asc("id")]).select(
        F.col("position").cast("int"), "id", "in_degree"
    )


def id_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.id_case_collisions(adjacency(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reciprocal_links(adjacency(spark, tables_dir))


def nodes_without_inlinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.nodes_without_inlinks(adjacency(spark, tables_dir))


def adjacency_flags(lines: DataFrame) -> DataFrame:
    """``file, offset, reason`` for every validation finding on a text line.

    Reasons: ``blank`` (no token), ``irregular_whitespace`` (not the tokens
    joined by single spaces), ``self_link`` and ``repeated_target``.  A line
    can give several rows; clean lines give none.
    """
    t = tokens("line")
    targets = F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0)))
    flagged = lines.select("file", "offset", "line", t.alias("_t")).select(
        "file",
        "offset",
        F.array_compact(
            F.array(
                F.when(F.size("_t") == 0, F.lit("blank")),
                F.when(
                    (F.size("_t") > 0) & (F.col("line") != F.array_join("_t", " ")),
                    F.lit("irregular_whitespace"),
                ),
                F.when(
                    (F.size("_t") > 1) & F.array_contains(targets, F.get("_t", 0)), F.lit("self_link")
                ),
                F.when(
                    (F.size("_t") > 2) & (F.size(F.array_distinct(targets)) < F.size(targets)),
                    F.lit("repeated_target"),
                ),
            )
        ).alias("reasons"),
    )
    return flagged.select("file", "offset", F.explode("reasons").alias("reason"))


def adjacency_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags of irregular lines, written apart from the graph."""
    return store(adjacency_flags(load_table(spark, tables_dir, "adjacency_lines")), "flagged-lines")


def approx_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of ranked nodes and heads (2% bound; rsd 0.7%, a 2.9 sigma margin)."""
    adj = adjacency(spark, tables_dir)
    ids = adj.select("id", F.lit(True).alias("head")).union(
        G.all_edges(adj).select(F.col("dst").alias("id"), F.lit(False).alias("head"))
    )
    return ids.agg(
        F.approx_count_distinct("id", APPROX_RSD).cast("double").alias("ranked_nodes"),
        F.approx_count_distinct(F.when(F.col("head"), F.col("id")), APPROX_RSD).cast("double").alias("heads"),
    )


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-degree quantiles from mergeable sketches (rank error 1 / 10,000)."""
    probs = [0.5, 0.9, 0.99]
    d = G.out_degrees(adjacency(spark, tables_dir))
    q = d.agg(F.percentile_approx("out_degree", probs, QUANTILE_ACCURACY).alias("q"))
    rows = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("out_degree"))
    return q.select(F.inline(rows)).select(
        F.col("p").cast("double"), F.col("out_degree").cast("bigint")
    )
