"""Near-duplicate documents found with bottom-k sketches from a single hash function.

A document's sketch is its smallest shingle hashes.  Similar documents share many of
them, so an inverted index from retained hash to documents brings them together.  The
smallest hashes of two sketches' union tell how similar the documents are; pairs that
may reach the threshold are compared on their full shingle sets.

Equal sets count as one document until the end.  First every set is compared with one
partner, the most typical set of the lists that it stands in, which joins most groups of
copies.  Then sets that share a retained hash but not yet a group meet by the rarest of
all their shingles, so that a large group of copies that differ too much from each other
is not compared pair by pair.

The estimate misses a pair at the threshold with a probability below ``MISS``.  A set
that fits into its sketch is known whole, so such pairs are never missed.

Defined results: null, empty and blank texts have no shingles and link with nothing.  A
text shorter than a shingle has its word sequence as its only shingle.  Rows without an
id take part and get the smallest id of their group, if any.  Repeated rows link unless
they are empty.  Columns other than doc_id and text are ignored.  A worker needs about 40
times the size of a single text while it looks for its shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components
from linkrank.llm.corpus import broadcast_if_small, materialise, read_table, release
from linkrank.llm.pair_check import compared_pairs, pairs_by_differences, texts_of
from linkrank.llm.words import shingle_sets

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 85
SKETCH_VALUES = 64
MISS = 1e-12
#: At most so many retained values can be known as frequent; the others count as equally rare.
FREQUENT_VALUES = 1 << 20

_SIGN = np.uint64(1 << 63)


def least_common(size: int, percent: int) -> int:
    """Fewest of ``size`` union values that a pair at the threshold shares, but for a chance of ``MISS``."""
    share, total = percent / 100, 0.0
    for common in range(size + 1):
        total += math.comb(size, common) * share**common * (1 - share) ** (size - common)
        if total > MISS:
            return common
    return size


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    """Set size, set digest and sketch of every row; ``text_id`` tells apart texts under one id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, ends, kept = [], [], [0], []
            for _, shingles in shingle_sets(batch.column(2), size):
                sizes.append(len(shingles))
                ids.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None)
                kept.append(shingles[:SKETCH_VALUES])
                ends.append(ends[-1] + len(kept[-1]))
            # With the highest bit turned, signed numbers keep the order of the hashes.
            values = (np.concatenate(kept) ^ _SIGN).view(np.int64) if kept else np.zeros(0, np.int64)
            sketches = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            columns = [*batch.columns[:2], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), sketches]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_id", "n_shingles", "set_id", "sketch"])

    rows = texts.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return rows.mapInArrow(run, "doc_id long, text_id long, n_shingles long, set_id long, sketch array<long>")


def _frequent_values(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted retained values that stand in very many sets, and in how many."""
    total = sets.agg(F.sum(F.size("sketch"))).first()[0] or 0
    counts = sets.select(F.explode("sketch").alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    found = counts.where(F.col("n") > max(8, total // FREQUENT_VALUES)).toArrow()
    values, numbers = (found.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(values)
    return values[order], numbers[order]


def _index(sets: DataFrame, percent: int, known: int | None = None) -> DataFrame:
    """Inverted index: the rarest values of every set, as many as similar sets cannot all avoid.

    ``known`` is how many values of a set are retained, all if it is left out.  ``place`` counts
    a set's values from the rarest on; ``weight`` sums up how frequent all of them are, so it is
    highest for the most typical set.
    """
    frequent = sets.sparkSession.sparkContext.broadcast(_frequent_values(sets))
    sampled = least_common(known, percent) if known else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, numbers = frequent.value
        names = ["value", "set_id", "n_shingles", "place", "weight"]
        for batch in batches:
            found: list[list[np.ndarray]] = [[] for _ in names]
            for own, n, sketch in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                values = sketch.values.to_numpy()
                rarity = np.ones(len(values), np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                    rarity = np.where(common[at] == values, numbers[at], 1)
                needed = -(-n * percent // 100)
                # A partner that does not fit into its sketch shares the sampled number at least.
                if known and n * 100 > known * percent:
                    needed = min(needed, sampled)
                chosen = values[np.argsort(rarity, kind="stable")[: len(values) - needed + 1]]
                ends = (np.full(len(chosen), x) for x in (own, n))
                for column, part in zip(found, (chosen, *ends, np.arange(len(chosen)), np.full(len(chosen), rarity.sum()))):
                    column.append(part)
            if len(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in found], names=names)

    return sets.select("set_id", "n_shingles", "sketch").mapInArrow(run, "value long, set_id long, n_shingles long, place long, weight long")


def _may_be_similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose union sketch does not rule out a similarity at the threshold."""
    sketches = sets.select("set_id", "sketch")
    both = pairs.join(sketches.toDF("a", "x"), "a").join(sketches.toDF("b", "y"), "b")
    union = F.slice(F.array_sort(F.array_union("x", "y")), 1, SKETCH_VALUES)
    both = both.select("a", "b", F.array_intersect("x", "y").alias("shared"), union.alias("u"))
    both = both.select("a", "b", F.size("u").alias("n"), F.size(F.array_intersect("shared", "u")).alias("common"))
    sampled = (F.col("n") == SKETCH_VALUES) & (F.col("common") >= least_common(SKETCH_VALUES, percent))
    return both.where(sampled | (F.col("common") * 100 >= F.col("n") * percent)).select("a", "b")


def _similar(texts: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the full sets of the pairs (a, b) that their sketches do not rule out."""
    pairs = materialise(_may_be_similar(sets, pairs, percent), "possible-pairs")
    links = compared_pairs(texts, sets.select("set_id", "source"), pairs, size, percent)
    release(pairs)
    return links


def _with_groups(index: DataFrame, roots: DataFrame) -> DataFrame:
    """Index rows of values that several groups share, with the group of each set."""
    grouped = index.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    spread = grouped.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    return grouped.join(spread.select("value"), "value")


def _unjoined(texts: DataFrame, sets: DataFrame, index: DataFrame, compared: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of sets that may be similar and have no group in common yet.

    Sets that were compared with the same partner meet by what they changed in it.  For the
    others a sketch cannot tell well enough how little two changed copies of one text share, so
    they are indexed once more by the rarest of all their shingles.
    """
    roots = materialise(connected_components(compared.where("similar")).withColumnRenamed("node", "set_id"), "roots")
    roots = broadcast_if_small(roots, roots.count())
    wanted = materialise(_with_groups(index, roots).select("set_id").distinct().join(sets.select("set_id", "source"), "set_id"), "open-sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(shingles ^ _SIGN).view(np.int64) for _, shingles in shingle_sets(batch.column(1), size)]
            columns = [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "n_shingles", "sketch"])

    whole = texts_of(texts, wanted).select("set_id", "text").mapInArrow(run, "set_id long, n_shingles long, sketch array<long>")
    whole = materialise(whole.dropDuplicates(["set_id"]), "whole-sets")
    partners = compared.where("differences is not null").select(F.col("a").alias("set_id"), F.col("b").alias("partner"))
    rows = _with_groups(_index(whole, percent), roots).drop("weight").join(broadcast_if_small(partners, sets.count()), "set_id", "left")
    rows = materialise(rows.select("value", "set_id", "n_shingles", "place", "root", F.coalesce("partner", "set_id").alias("partner")), "open-rows")
    other = rows.toDF("value", "b", "m", "other_place", "other_root", "other_partner")
    # Sets that first meet at these places share what follows at most.
    rest = F.least(F.col("n_shingles") - F.col("place"), F.col("m") - F.col("other_place"))
    enough = rest * (100 + percent) >= (F.col("n_shingles") + F.col("m")) * percent
    apart = (F.col("root") != F.col("other_root")) & (F.col("partner") != F.col("other_partner"))
    pairs = rows.join(other, "value").where((F.col("set_id") < F.col("b")) & apart & enough).select(F.col("set_id").alias("a"), "b").distinct()
    pairs = materialise(pairs.union(pairs_by_differences(compared, roots, percent)), "unjoined-pairs")
    release(wanted, whole, rows)
    return pairs


def link_by_sketches(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of (doc_id, text).

    ``component_id`` is the smallest doc_id that links lead to, the row's own included;
    ``kept`` marks the document that stands for its group.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = materialise(_sketches(texts, size), "sketches")
    sets = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_id")).alias("source"),
        F.min("doc_id").alias("least_id"),
        F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"),
    )
    sets = materialise(sets, "distinct-sets")
    full = materialise(_index(sets, percent, SKETCH_VALUES), "retained-values")
    lists = full.groupBy("value").agg(F.count("*").alias("n"), F.max_by("set_id", F.struct("weight", "set_id")).alias("typical"))
    index = materialise(full.join(lists.where("n > 1").drop("n"), "value"), "shared-values")
    release(full)

    typical = index.where("set_id <> typical").groupBy("set_id", "typical").agg(F.count("*").alias("n"))
    first = typical.groupBy("set_id").agg(F.max_by("typical", F.struct("n", "typical")).alias("b"))
    compared = _similar(texts, sets, first.select(F.col("set_id").alias("a"), "b"), size, percent)
    compared = compared.union(_similar(texts, sets, _unjoined(texts, sets, index, compared, size, percent), size, percent))

    roots = connected_components(compared.where("similar")).withColumnRenamed("node", "set_id")
    named = materialise(sets.select("set_id", "least_id").join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id")), "groups")
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    result = rows.select("doc_id", "n_shingles", "set_id").join(named.join(least, "root").select("set_id", "component_id"), "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copies among the documents: the group of each one and whether it stands for the group."""
    return link_by_sketches(read_table(spark, tables_dir, "documents"))
