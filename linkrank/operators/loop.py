"""A graph made ready for jobs that walk its links step by step.

Ranking and graph traversal repeat one join, links with the nodes reached so far, until
nothing changes.  Opening a :class:`LoopGraph` writes the graph once, so its input is read
once however many runs follow, and caches the links hash partitioned by source.  Tables
about nodes, partitioned by id into the same number of partitions, then join them without
an exchange of the links; a reliable ``checkpoint()`` keeps that partitioning.

Ranking moves a row for nearly every link in each step, so it works on numbers in place of
ids (:class:`NumberedGraph`): eight bytes each, however long the ids are.

Sources with more links than one task should carry are kept apart: their links are spread
over several partitions by a hash of the target and joined with a broadcast of the hot
sources' own rows.  At most as many sources as there are partitions can be hot.

All steps run in a session of their own, with adaptive execution off, because coalescing
would break the common partitioning.  The caller's session keeps its settings, and several
loops can run at once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from threading import Lock

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..session import default_parallelism, delete_scratch, ensure_checkpoint_dir, scratch_path

LINKS_PER_PARTITION = 2_000_000


@dataclass
class RankGraph:
    """A graph as ``edges``: ``src, dst, n``, one row per pair with its number of listings.

    Self-links are included.  A row with a null ``dst`` marks a node that heads a line.
    """

    edges: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.edges.sparkSession

    @property
    def links(self) -> DataFrame:
        """``src, dst, n`` without self-links."""
        return self.edges.where(F.col("src") != F.col("dst"))

    @property
    def nodes(self) -> DataFrame:
        """``id, start, out_links`` of every node.

        ``start`` is 1 for heads and 0 for nodes that are only targets; ``out_links`` counts
        listed targets other than the node itself.
        """
        sent = F.when(F.col("src") != F.col("dst"), F.col("n")).otherwise(0.0)
        ends = F.array(
            F.struct(F.col("src").alias("id"), F.lit(1.0).alias("start"), sent.alias("out_links")),
            F.struct(F.col("dst").alias("id"), F.lit(0.0).alias("start"), F.lit(0.0).alias("out_links")),
        )
        marks = self.edges.select(F.inline(ends)).where(F.col("id").isNotNull())
        return marks.groupBy("id").agg(F.max("start").alias("start"), F.sum("out_links").alias("out_links"))

    def reversed(self) -> RankGraph:
        """The same nodes with every link turned round."""
        turned = self.links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
        alone = self.nodes.select(F.col("id").alias("src"), F.lit(None).cast("string").alias("dst"), F.lit(0.0).alias("n"))
        return RankGraph(turned.union(alone))


def loop_partitions(spark: SparkSession, total_links: float) -> int:
    """Partitions for the loop's links and node tables.

    Enough that each holds at most ``LINKS_PER_PARTITION`` links.  A small
    graph gets one per core, or ``spark.sql.shuffle.partitions`` if fewer.
    """
    small = min(default_parallelism(spark), spark.sparkContext.defaultParallelism)
    return max(1, small, math.ceil(total_links / LINKS_PER_PARTITION))


def hot_sources(nodes: DataFrame, hot_links: float) -> dict[str | int, int]:
    """Sources with more than ``hot_links`` links, mapped to their salt counts."""
    rows = (
        nodes.where(F.col("out_links") > hot_links)
        .select("id", F.ceil(F.col("out_links") / F.lit(float(hot_links))).cast("int").alias("salts"))
        .collect()
    )
    return {r["id"]: int(r["salts"]) for r in rows}


@dataclass
class PreparedLinks:
    """Cached link tables: co-partitioned ``main``, salted ``hot``."""

    main: DataFrame
    hot: DataFrame | None
    hot_table: DataFrame | None

    def unpersist(self) -> None:
        self.main.unpersist()
        if self.hot is not None:
            self.hot.unpersist()

    def follow(self, rows: DataFrame) -> DataFrame:
        """Join ``rows`` (``src``, further columns) to the links of their sources."""
        reached = self.main.join(rows.hint("shuffle_hash"), "src")
        if self.hot is not None:
            hot_rows = rows.join(self.hot_table.drop("salts"), "src", "left_semi")
            reached = reached.unionByName(self.hot.join(F.broadcast(hot_rows), "src"))
        return reached


def prepare_links(graph: RankGraph, hot: dict[str | int, int], partitions: int) -> PreparedLinks:
    """Cache the links: by ``src`` for ordinary sources, salted for hot ones."""
    links = graph.links.select("src", "dst", "n")
    if not hot:
        main = links.repartition(partitions, "src").persist(StorageLevel.MEMORY_AND_DISK)
        return PreparedLinks(main=main, hot=None, hot_table=None)
    # Fewer rows than the loop has partitions.
    table = F.broadcast(graph.spark.createDataFrame(list(hot.items()), f"src {dict(links.dtypes)['src']}, salts int"))
    main = links.join(table, "src", "left_anti").repartition(partitions, "src").persist(StorageLevel.MEMORY_AND_DISK)
    spread = (
        links.join(table, "src")
        .withColumn("salt", F.pmod(F.xxhash64("dst"), F.col("salts")))
        .repartition(partitions, "src", "salt")
        .drop("salt", "salts")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    return PreparedLinks(main=main, hot=spread, hot_table=table)


def node_number(name: str, seed: int) -> Column:
    """A 64-bit number for the id in a column; two ids of one graph may share it for some seeds."""
    return F.xxhash64(F.lit(seed), name)


@dataclass
class NumberedGraph:
    """A graph whose links name nodes by number.

    ``nodes`` is ``id, start, out_links, node``: every id with its own number ``node``.
    """

    nodes: DataFrame
    links: PreparedLinks

    def with_ids(self, state: DataFrame) -> DataFrame:
        """A table about nodes with ids in place of its column ``node``."""
        return self.nodes.select("id", "node").join(state, "node").drop("node")


class LoopGraph:
    """A stored graph with its links cached by source; use it in a ``with`` block.

    ``nodes`` is ``id, start, out_links``, partitioned by id like the links.  Links and nodes are
    prepared when they are first asked for, with ids or (``numbered``) with numbers.
    """

    def __init__(self, graph: RankGraph, hot_links: float | None = None) -> None:
        self.caller = graph.spark
        ensure_checkpoint_dir(self.caller)
        self.path = scratch_path(self.caller, "graph")
        self.numbers_path = scratch_path(self.caller, "node-numbers")
        size = Observation()
        sent = F.when(F.col("src") != F.col("dst"), F.col("n"))
        graph.edges.observe(size, F.sum(sent).alias("links")).write.parquet(self.path)
        total = float(size.get["links"] or 0.0)
        self.session = self.caller.newSession()
        self.partitions = loop_partitions(self.caller, total)
        self.session.conf.set("spark.sql.adaptive.enabled", "false")
        self.session.conf.set("spark.sql.shuffle.partitions", str(self.partitions))
        # Else a join with the tables of all steps so far becomes one join, and one hash table, for each.
        self.session.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PushDownLeftSemiAntiJoin")
        # A step's shuffle files are of no use once its result is written.
        self.session.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        self.graph = RankGraph(self.session.read.schema(graph.edges.schema).parquet(self.path))
        self.hot_links = hot_links or max(math.ceil(total / self.partitions), 1)
        self._numbering = Lock()
        self._numbered: NumberedGraph | None = None

    @cached_property
    def nodes(self) -> DataFrame:
        return self.graph.nodes.repartition(self.partitions, "id").checkpoint()

    @cached_property
    def links(self) -> PreparedLinks:
        return prepare_links(self.graph, hot_sources(self.nodes, self.hot_links), self.partitions)

    @property
    def numbered(self) -> NumberedGraph:
        """The graph with numbers for ids, made once for all runs."""
        with self._numbering:
            if self._numbered is None:
                self._numbered = self._number_nodes()
            return self._numbered

    def _number_nodes(self) -> NumberedGraph:
        for seed in count():
            path = f"{self.numbers_path}/{seed}"
            self.graph.nodes.withColumn("node", node_number("id", seed)).write.parquet(path)
            nodes = self.session.read.schema("id string, start double, out_links double, node bigint").parquet(path)
            if nodes.groupBy("node").count().where("count > 1").isEmpty():
                break
        links = self.graph.links.select(node_number("src", seed).alias("src"), node_number("dst", seed).alias("dst"), "n")
        hot = hot_sources(nodes.select(F.col("node").alias("id"), "out_links"), self.hot_links)
        return NumberedGraph(nodes, prepare_links(RankGraph(links), hot, self.partitions))

    def __enter__(self) -> LoopGraph:
        return self

    def __exit__(self, *error: object) -> None:
        if "links" in self.__dict__:
            self.links.unpersist()
        if self._numbered is not None:
            self._numbered.links.unpersist()
        delete_scratch(self.caller, self.path)
        delete_scratch(self.caller, self.numbers_path)
