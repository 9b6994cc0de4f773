"""Top-k, top-k per group and exact quantiles, without a global single-task sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], position: str | None = "position") -> DataFrame:
    """The first ``k`` rows by ``order``, optionally numbered 1..k.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every partition
    keeps only its best ``k`` rows, so at most ``k x partitions`` rows meet in
    one task.  Numbering runs on those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(int(k))
    if position is None:
        return best
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], position: str = "position"
) -> DataFrame:
    """The best ``k`` rows of every group, numbered per group.

    A ``row_number() <= k`` filter lets Spark insert a partial window group
    limit before the shuffle, so a hot group sends at most ``k`` rows per map
    task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= int(k))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], tie: str, partitions: int) -> dict[float, float]:
    """Nearest-rank quantiles: smallest ``v`` with at least ``p x N`` values ``<= v``.

    The values are range partitioned by ``(value, tie)`` so equal values spread
    over partitions; only the per-partition counts (one row per partition)
    reach the driver.  Each wanted position is then read from its own
    partition by a numbered scan of that partition alone.
    """
    ranged = df.select(value, tie).repartitionByRange(partitions, value, tie).withColumn(
        "_pid", F.spark_partition_id()
    )
    ranged = ranged.persist()
    try:
        counts = sorted(
            (r["_pid"], r["count"]) for r in ranged.groupBy("_pid").count().collect()
        )
        total = sum(c for _, c in counts)
        if total == 0:
            return {p: None for p in probs}
        wanted: dict[float, tuple[int, int]] = {}
        for p in probs:
            idx = max(1, math.ceil(round(p * total, 9)))
            seen = 0
            for pid, c in counts:
                if seen + c >= idx:
                    wanted[p] = (pid, idx - seen)
                    break
                seen += c
        pids = sorted({pid for pid, _ in wanted.values()})
        numbered = ranged.where(F.col("_pid").isin(pids)).withColumn(
            "_n", F.row_number().over(Window.partitionBy("_pid").orderBy(value, tie))
        )
        cond = None
        for pid, n in set(wanted.values()):
            c = (F.col("_pid") == pid) & (F.col("_n") == n)
            cond = c if cond is None else (cond | c)
        hits = {(r["_pid"], r["_n"]): r[value] for r in numbered.where(cond).collect()}
        return {p: hits[wanted[p]] for p in probs}
    finally:
        ranged.unpersist()
