"""Exact comparison of pairs of shingle sets, made anew from the texts that they stand for."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.corpus import broadcast_if_small, materialise, release
from linkrank.llm.words import shingle_sets

#: A set with more partners than this is sent to several tasks, with a part of them each.
PARTNERS_AT_ONCE = 2_000


def texts_of(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Join to each row the text that its ``source`` (doc_id, text_id) names; an id may be null or stand on several texts."""
    same = F.col("doc_id").eqNullSafe(F.col("source.doc_id")) & (F.xxhash64("text") == F.col("source.text_id"))
    return texts.join(broadcast_if_small(wanted, wanted.count()), same)


def compared_pairs(texts: DataFrame, sources: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare pairs (a, b) of sets: whether they are ``similar``, the size of a, and in what they differ.

    ``similar`` says whether the Jaccard similarity reaches the threshold.  ``differences`` are the shingles
    that only one of the two has, if they share half of all their shingles at least, else null.

    ``pairs`` is a written table and ``sources`` names a text for each ``set_id``.  The text of ``b`` is sent to
    where its partners are once, that of ``a`` once for each pair, so ``b`` should be the one with many partners.
    Texts are smaller on the way than the sets made from them.
    """
    crowds = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS_AT_ONCE).alias("places"))
    partners = pairs.join(crowds, "b").select("b", F.pmod("a", "places").alias("place"), F.lit(1).alias("turn"), F.col("a").alias("set_id"))
    places = F.explode(F.sequence(F.lit(0).cast("long"), F.col("places") - 1))
    heads = crowds.select("b", places.alias("place"), F.lit(0).alias("turn"), F.col("b").alias("set_id"))
    wanted = materialise(partners.union(heads).join(sources, "set_id"), "wanted-texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            turns, similar, sizes, differences = batch.column(2).to_pylist(), [], [], []
            for at, shingles in shingle_sets(batch.column(3), size):
                if not turns[at]:
                    head = shingles
                    continue
                found = np.minimum(np.searchsorted(head, shingles), len(head) - 1)
                common = int((head[found] == shingles).sum())
                together = len(head) + len(shingles) - common
                similar.append(100 * common >= percent * together)
                sizes.append(len(shingles))
                differences.append(np.setxor1d(head, shingles, assume_unique=True).view(np.int64) if 2 * common >= together else None)
            kept = batch.select([0, 1]).filter(pa.array([turn == 1 for turn in turns], pa.bool_()))
            columns = [*kept.columns, pa.array(similar, pa.bool_()), pa.array(sizes, pa.int64()), pa.array(differences, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "similar", "n", "differences"])

    dealt = texts_of(texts, wanted).select("set_id", "b", "turn", "text", "place")
    dealt = dealt.repartition("b", "place").sortWithinPartitions("b", "place", "turn")
    compared = materialise(dealt.mapInArrow(compare, "a long, b long, similar boolean, n long, differences array<long>"), "compared-pairs")
    release(wanted)
    return compared


def pairs_by_differences(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that may be similar, among those compared with the same set but not joined yet.

    Two sets differ from each other where just one of them differs from the common partner ``b``.
    For a similar pair of which one is not similar to ``b`` this means that they share differences,
    and how many.  So of many changed copies of one text only those with the same changes meet.
    ``roots`` maps set_id to the root of its group.
    """
    members = compared.where("differences is not null").select("a", "b", "n", "differences").dropDuplicates(["a", "b"])
    members = members.join(roots.toDF("a", "root"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    split = members.groupBy("b").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    members = members.join(split.select("b"), "b")
    counts = members.select("b", F.explode("differences").alias("value")).groupBy("b", "value").agg(F.count("*").alias("times"))
    rows = members.select("b", "a", "n", "root", F.size("differences").alias("d"), F.explode("differences").alias("value"))
    # A change that one copy alone has is shared with none, but counts for the places of the others.
    rows = rows.join(counts, ["b", "value"]).withColumn("place", F.row_number().over(Window.partitionBy("b", "a").orderBy("times", "value")) - 1)
    rows = materialise(rows.where("times > 1").drop("times"), "differences")
    other = rows.toDF("b", "value", "a2", "n2", "root2", "d2", "place2")
    rest = F.least(F.col("d") - F.col("place"), F.col("d2") - F.col("place2"))
    shared = (F.col("d") + F.col("d2")) * (100 + percent) - (F.col("n") + F.col("n2")) * (100 - percent)
    met = rows.join(other, ["b", "value"]).where((F.col("a") < F.col("a2")) & (F.col("root") != F.col("root2")) & (rest * 2 * (100 + percent) >= shared))
    pairs = materialise(met.select("a", F.col("a2").alias("b")).distinct(), "pairs-by-differences")
    release(rows)
    return pairs
