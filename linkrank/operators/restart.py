"""Topic-focused ranking: the base term goes only to a topic's seeds, so rank spreads from them alone.

All topics are ranked in one loop.  Each has a column in the state, so one join and one
shuffle a step serve them all, and a topic that has converged sends nothing more.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import store
from .loop import LoopGraph
from .rank import DEFAULT_DAMPING, DEFAULT_MAX_ITER, DEFAULT_TOLERANCE, base_term

#: More topics than this are ranked in several loops, which bounds the width of the state.
TOPICS_AT_ONCE = 24


@dataclass
class TopicRanks:
    """``ranks``: topic, id, rank of every node; ``steps``: how many each topic took; ``converged``: whether it settled."""

    ranks: DataFrame
    steps: dict[str, int]
    converged: dict[str, bool]


def _rank_topics(loop: LoopGraph, seeds: DataFrame, topics: list[str], damping: float, tol: float, max_iter: int) -> tuple[DataFrame, dict, dict]:
    numbers = range(len(topics))
    chosen = [F.max(F.when(F.col("topic") == topic, 1.0).otherwise(0.0)).alias(f"seed{k}") for k, topic in enumerate(topics)]
    own = loop.nodes.join(seeds.groupBy("id").agg(*chosen), "id", "left")
    marks = [F.coalesce(f"seed{k}", F.lit(0.0)).alias(f"seed{k}") for k in numbers]
    state = own.select("id", "out_links", *marks, *(F.coalesce(f"seed{k}", F.lit(0.0)).alias(f"rank{k}") for k in numbers))
    steps, active = dict.fromkeys(topics, 0), list(numbers)
    for _ in range(max_iter):
        if not active:
            break
        sends = (F.col("out_links") > 0) & (F.greatest(F.lit(0.0), *(F.col(f"rank{k}") for k in active)) > 0)
        units = [(F.col(f"rank{k}") / F.col("out_links")).alias(f"unit{k}") for k in active]
        shares = loop.links.follow(state.where(sends).select(F.col("id").alias("src"), *units))
        shares = shares.select(F.col("dst").alias("id"), *((F.col(f"unit{k}") * F.col("n")).alias(f"share{k}") for k in active))
        rows = shares.unionByName(state, allowMissingColumns=True)
        kept = ["out_links", *(f"{name}{k}" for name in ("seed", "rank") for k in numbers)]
        total = rows.groupBy("id").agg(*(F.sum(f"share{k}").alias(f"share{k}") for k in active), *(F.max(name).alias(name) for name in kept))
        new = [
            (base_term(damping) * F.col(f"seed{k}") + damping * F.coalesce(f"share{k}", F.lit(0.0)) if k in active else F.col(f"rank{k}")).alias(f"new{k}")
            for k in numbers
        ]
        total = total.select("id", *kept, *new)
        seen = Observation()
        moved = [F.count_if(F.abs(F.col(f"new{k}") - F.col(f"rank{k}")) > tol).alias(f"moved{k}") for k in active]
        total = total.observe(seen, *moved)
        state = total.select("id", "out_links", *(f"seed{k}" for k in numbers), *(F.col(f"new{k}").alias(f"rank{k}") for k in numbers)).checkpoint()
        for k in active:
            steps[topics[k]] += 1
        active = [k for k in active if seen.get[f"moved{k}"]]
    rows = F.array(*(F.struct(F.lit(topic).alias("topic"), F.col("id"), F.col(f"rank{k}").alias("rank")) for k, topic in enumerate(topics)))
    return store(state.select(F.inline(rows)), "topic-ranks", loop.caller), steps, {topic: k not in active for k, topic in enumerate(topics)}


def rank_from_seeds(
    loop: LoopGraph, seeds: DataFrame, damping: float = DEFAULT_DAMPING, tol: float = DEFAULT_TOLERANCE, max_iter: int = DEFAULT_MAX_ITER
) -> TopicRanks:
    """Rank all nodes once for every topic of ``seeds`` (``topic, id``) that has a seed in the graph.

    Seeds start at 1 and get the base term ``1 - damping`` in each step, other nodes start at 0 and
    get none.  Each topic stops after its first step in which no rank moves by more than ``tol``.
    """
    seeds = loop.nodes.select("id").join(seeds, "id").select("topic", "id").checkpoint()
    topics = sorted(row["topic"] for row in seeds.select("topic").distinct().collect())
    ranks = loop.caller.createDataFrame([], "topic string, id string, rank double")
    result = TopicRanks(ranks, {}, {})
    for first in range(0, len(topics), TOPICS_AT_ONCE):
        part, steps, converged = _rank_topics(loop, seeds, topics[first : first + TOPICS_AT_ONCE], damping, tol, max_iter)
        result = TopicRanks(result.ranks.union(part) if first else part, result.steps | steps, result.converged | converged)
    return result
