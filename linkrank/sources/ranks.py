"""Rank text files (``node<TAB>rank``) and the statistics text file.

Writers refuse an existing target folder (``errorifexists``), as a finished
run's output must never be silently replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_decimal, tokens
from .adjacency import TEXT_SCHEMA

# Labels of the five statistics lines, in the order they are written.
STAT_LABELS = ["total nodes", "total edges", "max degree", "min degree", "average degree"]


def classify_rank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``id``, ``rank`` and ``reason`` (null for a valid line) to rank text lines.

    A valid line has exactly two tokens and the second is a finite decimal
    number; its rank is the nearest double.
    """
    t = tokens(line_col)
    n = F.size(t)
    second = F.get(t, 1)
    reason = (
        F.when(n == 0, F.lit("blank"))
        .when(n == 1, F.lit("missing_rank"))
        .when(n >= 3, F.lit("extra_field"))
        .when(~is_decimal(second), F.lit("bad_number"))
    )
    return lines.withColumn("_t", t).select(
        "*",
        F.get("_t", 0).alias("id"),
        F.when(reason.isNull(), F.get("_t", 1).try_cast("double")).alias("rank"),
        reason.alias("reason"),
    ).drop("_t")


def parse_rank_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid rank lines as ``file, offset, id, rank``; invalid lines are dropped."""
    c = classify_rank_lines(lines, line_col)
    keep = [x for x in ("file", "offset") if x in lines.columns]
    return c.where(F.col("reason").isNull()).select(*keep, "id", "rank")


def read_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read ``node<TAB>rank`` text from a file or folder; invalid lines are skipped."""
    raw = spark.read.schema(TEXT_SCHEMA).text(path, lineSep="\n")
    lines = raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return parse_rank_lines(lines)


def format_rank(rank: str = "rank") -> F.Column:
    """Shortest decimal text that reads back as the same double."""
    return F.col(rank).cast("string")


def write_ranks(ranks: DataFrame, path: str, sort_by_id: bool = False) -> None:
    """Write ``id<TAB>rank`` lines.  Fails if ``path`` exists.

    ``sort_by_id`` orders lines by id within each output file (no global sort).
    """
    out = ranks.select("id", "rank")
    if sort_by_id:
        out = out.sortWithinPartitions("id")
    out.select(F.concat_ws("\t", "id", format_rank()).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def write_top_ranks(top: DataFrame, path: str) -> None:
    """Write a small, already ordered ranking best first into a single file.

    ``top`` must be bounded (a top-k result); it is gathered into one partition
    so that the file is in rank order.
    """
    ordered = top.select("id", "rank").coalesce(1).sortWithinPartitions(F.desc("rank"), F.asc("id"))
    ordered.select(F.concat_ws("\t", "id", format_rank()).alias("value")).write.mode(
        "errorifexists"
    ).text(path)


def stats_lines(stats: DataFrame) -> DataFrame:
    """The five statistics as ``position, label, value`` rows.

    Counts print as integers, the average as shortest round-trip decimal text,
    and a null statistic as an empty value.
    """
    values = [
        F.col("total_nodes").cast("string"),
        F.col("total_edges").cast("string"),
        F.col("max_degree").cast("string"),
        F.col("min_degree").cast("string"),
        F.col("avg_degree").cast("string"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(label).alias("label"),
                F.coalesce(v, F.lit("")).alias("value"),
            )
            for i, (label, v) in enumerate(zip(STAT_LABELS, values))
        ]
    )
    return stats.select(F.inline(rows))


def write_graph_stats(stats: DataFrame, path: str) -> DataFrame:
    """Write five ``label<TAB>value`` lines in fixed order to a new folder.

    Returns the lines as ``position, label, value`` rows.
    """
    lines = stats_lines(stats)
    (
        lines.coalesce(1)
        .sortWithinPartitions("position")
        .select(F.concat_ws("\t", "label", "value").alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )
    return lines


def read_graph_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read a statistics folder back into one typed row."""
    raw = spark.read.schema(TEXT_SCHEMA).text(path, lineSep="\n")
    kv = raw.select(
        F.split("value", "\t", 2).alias("kv")
    ).select(F.get("kv", 0).alias("label"), F.get("kv", 1).alias("value"))
    wide = kv.groupBy().agg(
        *[F.max(F.when(F.col("label") == lab, F.nullif("value", F.lit("")))).alias(lab) for lab in STAT_LABELS]
    )
    return wide.select(
        F.col("`total nodes`").cast("bigint").alias("total_nodes"),
        F.col("`total edges`").cast("bigint").alias("total_edges"),
        F.col("`max degree`").cast("bigint").alias("max_degree"),
        F.col("`min degree`").cast("bigint").alias("min_degree"),
        F.col("`average degree`").cast("double").alias("avg_degree"),
    )

