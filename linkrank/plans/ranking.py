"""Ranking runs over the text graph and the reports built on their result.

Each function takes a session and the folder holding the input tables.
Runs write their per-step state under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import rank as R
from ..operators.topk import exact_quantiles, top_k, top_k_per_group
from ..session import default_parallelism, scratch_path
from ..sources.ranks import read_ranks, write_ranks
from ..sources.state import load_state, save_state
from .graph_reports import adjacency

SWEEP_DAMPINGS = [0.5, 0.85, 0.95]
QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]
FIXED_POINT_REL_ERROR = 0.001


def rank_order() -> list:
    """Best first: rank descending, ties by id ascending (byte order)."""
    return [F.desc("rank"), F.asc("id")]


def converged_run(spark: SparkSession, tables_dir: str, **kwargs) -> R.RankRun:
    """A ranking run of ``adjacency_lines`` (defaults: d 0.85, tol 0.001, 200 steps)."""
    return R.rank_until_converged(adjacency(spark, tables_dir), **kwargs)


def init_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.init_ranks(adjacency(spark, tables_dir))


def rank_one_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = R.graph_from_adjacency(adjacency(spark, tables_dir))
    run = R.run_ranking(g, max_iter=1, stop_early=False)
    return run.state.select("id", "rank", "prev_rank")


def count_unconverged(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = R.graph_from_adjacency(adjacency(spark, tables_dir))
    run = R.run_ranking(g, max_iter=1, stop_early=False)
    return run.state.agg(R.unconverged_count(run.state).cast("bigint").alias("unconverged"))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = R.graph_from_adjacency(adjacency(spark, tables_dir))
    return R.rank_contributions(g, R.initial_state(g))


def rank_until_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return converged_run(spark, tables_dir).ranks()


def rank_ten_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return converged_run(spark, tables_dir, max_iter=10).ranks()


def convergence_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return converged_run(spark, tables_dir).trace_frame()


def rank_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = converged_run(spark, tables_dir)
    return run.state.agg(
        F.count(F.lit(1)).cast("bigint").alias("ranked_nodes"),
        F.lit(run.iterations).cast("int").alias("steps"),
        F.lit(run.converged).alias("converged"),
        F.sum("rank").alias("rank_sum"),
        F.min("rank").alias("rank_min"),
        F.max("rank").alias("rank_max"),
    )


def dangling_mass(state: DataFrame) -> DataFrame:
    """How much of the final rank sits on nodes that pass none on.

    Nodes without a link to another node keep their rank; in the
    unnormalised form it is never redistributed.  One aggregation over the
    final state, whose ``out_links`` already says which nodes these are.
    """
    dangling = F.col("out_links") == 0
    return state.agg(
        F.count(F.lit(1)).cast("bigint").alias("ranked_nodes"),
        F.count_if(dangling).cast("bigint").alias("dangling_nodes"),
        F.sum("rank").alias("rank_sum"),
        F.coalesce(F.sum(F.when(dangling, F.col("rank"))), F.lit(0.0)).alias("dangling_rank_sum"),
    ).select(
        "*", (F.col("dangling_rank_sum") / F.col("rank_sum")).alias("dangling_share")
    )


def dangling_rank_mass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_mass(converged_run(spark, tables_dir).state)


def rank_buckets(ranks: DataFrame, base: float = 0.15) -> DataFrame:
    """Doubling buckets above the base rank: ``floor(log2(rank / base))``, at least 0."""
    bucket = F.greatest(F.floor(F.log2(F.col("rank") / F.lit(base))), F.lit(0)).cast("int")
    return ranks.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("nodes"), F.sum("rank").alias("rank_sum")
    )


def rank_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rank_buckets(converged_run(spark, tables_dir).ranks())


def rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = converged_run(spark, tables_dir).ranks()
    q = exact_quantiles(ranks, "rank", QUANTILES, "id", default_parallelism(spark))
    schema = T.StructType([T.StructField("p", T.DoubleType()), T.StructField("rank", T.DoubleType())])
    return spark.createDataFrame([(p, q[p]) for p in QUANTILES], schema)


def top_k_ranks(ranks: DataFrame, k: int) -> DataFrame:
    """``position, id, rank`` of the ``k`` best nodes, ties by id."""
    return top_k(ranks, k, rank_order()).select(F.col("position").cast("int"), "id", "rank")


def top_k_nodes(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return top_k_ranks(converged_run(spark, tables_dir).ranks(), k)


def top_contributors_of(graph: R.RankGraph, state: DataFrame, best: int = 10, per_node: int = 5) -> DataFrame:
    """For the ``best`` nodes, their ``per_node`` largest incoming shares.

    The ten target ids are a bounded broadcast side; a hot target's links are
    cut to the best five per map task before the window's shuffle.
    """
    winners = top_k(state.select("id", "rank"), best, rank_order(), position=None).select(
        F.col("id").alias("dst")
    )
    senders = state.select(F.col("id").alias("src"), "rank", "out_links")
    shares = (
        graph.links.join(F.broadcast(winners), "dst")
        .join(senders, "src")
        .select("dst", "src", (F.col("rank") * F.col("n") / F.col("out_links")).alias("share"))
    )
    ranked = top_k_per_group(shares, ["dst"], per_node, [F.desc("share"), F.asc("src")])
    return ranked.select("dst", F.col("position").cast("int"), "src", "share")


def top_contributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = R.graph_from_adjacency(adjacency(spark, tables_dir))
    run = R.run_ranking(g)
    return top_contributors_of(g, run.state)


def damping_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    with R.LoopGraph(R.graph_from_adjacency(adjacency(spark, tables_dir))) as graph:
        for d in SWEEP_DAMPINGS:
            run = R.run_ranking(graph, damping=d)
            parts.append(
                top_k_ranks(run.ranks(), 10).select(F.lit(d).cast("double").alias("damping"), "position", "id", "rank")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rank_fixed_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = R.graph_from_adjacency(adjacency(spark, tables_dir))
    return R.rank_fixed_point(g, FIXED_POINT_REL_ERROR).ranks()


def state_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = R.graph_from_adjacency(adjacency(spark, tables_dir))
    run = R.run_ranking(g, max_iter=3, stop_early=False)
    path = scratch_path(spark, "state")
    save_state(run.state, path)
    return load_state(spark, path)


def write_ranks_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranks = converged_run(spark, tables_dir).ranks()
    path = scratch_path(spark, "ranks")
    write_ranks(ranks, path)
    return read_ranks(spark, path).select("id", "rank")
