"""Clean a corpus for training: toxicity, repeated lines, near copies, benchmark leaks, then encoding.

Each stage takes the documents that the one before it kept.  Between stages the
documents are written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.byte_bpe import encode_texts
from linkrank.llm.corpus import free_name, materialise, read_table, release
from linkrank.llm.decontaminate import find_benchmark_items
from linkrank.llm.line_dedup import remove_repeated_lines
from linkrank.llm.ngram_join import link_documents
from linkrank.llm.toxicity import score_toxicity


def _with_keys(docs: DataFrame, stage: str) -> tuple[DataFrame, str]:
    """``docs`` with a number for every row, and that column's name.

    Ids serve as numbers if every row has one of its own.  Else the rows are written with new numbers,
    so a task that runs again finds the same ones; that takes a copy of all texts.
    """
    key = free_name(docs, "row_key")
    number = F.col("doc_id").cast("long")
    if docs.groupBy(number.alias("id")).count().where("id is null or count > 1").isEmpty():
        return docs.withColumn(key, number), key
    return materialise(docs.withColumn(key, F.monotonically_increasing_id()), f"{stage}-rows"), key


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """The texts of ``rows`` with the row's key for an id."""
    return rows.select(F.col(key).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels table, does not reject."""
    rows, key = _with_keys(docs, "toxicity")
    scores = score_toxicity(rows.select("doc_id", "text", F.col(key).alias("row_key")), read_table(spark, sf_dir, "labels"), key="row_key")
    return rows.join(scores.where("predicted = 1").select(F.col("row_key").alias(key)), key, "left_anti").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that stand earlier in the corpus; those left without any word by it go."""
    removed = free_name(docs, "n_removed")
    shorter = F.col(removed) > 0
    kept = remove_repeated_lines(docs, removed=removed).where(~shorter | F.col("text").rlike(r"[^ \t-\r]"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(shorter, F.length("text")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-identical ones: that with the smallest id, a missing id last."""
    rows, key = _with_keys(docs, "near-copies")
    groups = link_documents(_by_key(rows, key)).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(key).alias("row"))
    first = rows.select("doc_id", key).join(groups, key).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.row").alias(key)), key, "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item was found."""
    rows, key = _with_keys(docs, "benchmark")
    found = find_benchmark_items(_by_key(rows, key), read_table(spark, sf_dir, "benchmark"))
    return rows.join(found.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document that is left."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), digests_only=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        release(before)
    return docs
