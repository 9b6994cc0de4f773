"""Exact top-k search by inner product with a ball tree in every shard.

Candidates are dealt over shards, and each shard builds a tree of balls.  A query
visits a shard's balls in the order of the highest inner product that they could
hold, and stops at the first that cannot beat its current k-th score.  Queries are
searched in blocks.  A first round over one shard gives every query a k-th score,
which the search of the other shards then starts from.

Vectors become integers, floor(scale * x), so scores are exact.  Defined results: a
vector that is null, or holds a null or non-finite component, takes no part.  Vectors
of different lengths are not compared.  Rows of the query's own id are never its
neighbours.  A repeated row counts as a candidate of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.corpus import materialise, read_table

LEAF_ROWS = 256
QUERY_BLOCK = 2_048
SHARD_ROWS = 50_000

_FOUND = "query_id long, vec_id long, score long"


def _matrix(values: pd.Series) -> np.ndarray:
    return np.stack(values.to_numpy()).astype(np.float64)


class BallTree:
    """Leaves of a tree of balls: rows are halved along their widest spread until a leaf holds few."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.ids, self.rows, self.leaves = ids, rows, []
        waiting = [np.arange(len(ids))]
        while waiting:
            members = waiting.pop()
            own = rows[members]
            centre = own.mean(axis=0)
            if len(members) <= leaf_rows:
                radius = np.sqrt(((own - centre) ** 2).sum(axis=1).max())
                self.leaves.append((members, centre, radius))
                continue
            far = own[((own - centre) ** 2).sum(axis=1).argmax()]
            along = own @ (far - own[((own - far) ** 2).sum(axis=1).argmax()])
            order = np.argsort(along, kind="stable")
            waiting += [members[order[: len(order) // 2]], members[order[len(order) // 2 :]]]
        self.centres = np.stack([centre for _, centre, _ in self.leaves])
        self.radii = np.array([radius for _, _, radius in self.leaves])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, kth: np.ndarray) -> Iterator[tuple]:
        """Best k rows of each query that reach its k-th score so far: positions, row ids, scores."""
        norms = np.sqrt((queries**2).sum(axis=1))
        bounds = queries @ self.centres.T + norms[:, None] * self.radii
        bounds += 1e-9 * (1 + np.abs(bounds))  # rounding must not hide a ball
        order = np.argsort(-bounds, axis=1)
        best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0))] * len(queries)
        kth = kth.copy()
        active = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[active, step]
            reach = bounds[active, leaf] >= kth[active]
            active, leaf = active[reach], leaf[reach]
            if not len(active):
                break
            for at in np.unique(leaf):
                asking = active[leaf == at]
                members = self.leaves[at][0]
                scores = queries[asking] @ self.rows[members].T
                scores[query_ids[asking][:, None] == self.ids[members]] = -np.inf
                for q, own in zip(asking, scores):
                    good = np.flatnonzero((own >= kth[q]) & (own > -np.inf))
                    if not len(good):
                        continue
                    ids = np.concatenate((best[q][0], self.ids[members[good]]))
                    found = np.concatenate((best[q][1], own[good]))
                    top = np.lexsort((ids, -found))[:k]
                    best[q] = ids[top], found[top]
                    if len(top) == k:
                        kth[q] = max(kth[q], found[top[-1]])
        for q, (ids, found) in enumerate(best):
            if len(ids):
                yield q, ids, found


def _search_shard(k: int):
    def run(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        tree = BallTree(shard.vec_id.to_numpy(), _matrix(shard.whole))
        ids = queries.query_id.to_numpy()
        parts = []
        for at in range(0, len(queries), QUERY_BLOCK):
            block = queries.iloc[at : at + QUERY_BLOCK]
            own = ids[at : at + QUERY_BLOCK]
            for q, found, scores in tree.search(own, _matrix(block.whole), k, block.kth.to_numpy()):
                parts.append(pd.DataFrame({"query_id": own[q], "vec_id": found, "score": scores.astype("int64")}))
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """Return query_id, rank, vec_id and score of the k best candidates of every query.

    Both frames have vec_id and embedding (array of numbers).  Ties go to the smaller id.
    """

    def whole(frame: DataFrame) -> DataFrame:
        fit = "size(x) > 0 and not exists(x, c -> c is null or isnan(c) or abs(c) = double('infinity'))"
        rows = frame.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x"))
        values = F.transform("x", lambda c: F.floor(c * scale).cast("double"))
        return rows.where("vec_id is not null and x is not null").where(fit).select("vec_id", values.alias("whole"), F.size("x").alias("length"))

    rows = materialise(whole(vectors), "vectors")
    shards = max(4, -(-rows.count() // SHARD_ROWS))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(shards)))
    dealt = materialise(dealt, "shards")
    asked = materialise(whole(queries).dropDuplicates(["vec_id", "whole"]).withColumnRenamed("vec_id", "query_id"), "queries")
    blocks = F.pmod(F.xxhash64("query_id"), F.lit(-(-max(1, asked.count()) // (4 * QUERY_BLOCK))))
    asked = asked.withColumn("block", blocks)

    def search(asking: DataFrame, among: DataFrame, numbers: list[int]) -> DataFrame:
        """Every query block meets every shard once."""
        meet = asking.withColumn("shard", F.explode(F.lit(numbers).cast("array<long>")))
        sides = asked.select(F.col("block").alias("met_by"), F.col("length").alias("met_length")).distinct()
        met = among.join(sides, F.col("length") == F.col("met_length")).select("met_by", "shard", "length", "vec_id", "whole")
        groups = met.groupBy("met_by", "shard", "length")
        return meet.groupBy("block", "shard", "length").cogroup(groups).applyInPandas(_search_shard(k), _FOUND)

    start = asked.withColumn("kth", F.lit(float("-inf")))
    first = materialise(_best(search(start, dealt.where("shard = 0"), [0]), k).drop("rank"), "first-shard")
    kth = first.groupBy("query_id").agg(F.min("score").cast("double").alias("kth"), F.count("*").alias("n")).where(F.col("n") == k)
    rest = asked.join(kth.drop("n"), "query_id", "left").fillna(float("-inf"), ["kth"])
    others = search(rest, dealt.where("shard > 0"), list(range(1, shards)))
    return _best(first.union(others), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search_top_k(vectors.where("vec_id % 20 = 0"), vectors)
