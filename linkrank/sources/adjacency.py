"""Adjacency-list text: ``node target target ...``, one line per head node.

Tokens are separated by any run of ASCII whitespace, so tabs, repeated spaces,
leading or trailing blanks and a trailing CR change nothing.  Lines without a
token are skipped.  A head may head several lines; the graph operators combine
them.  Ids are opaque strings and compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import tokens

TEXT_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])

ADJACENCY_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("id", T.StringType(), False),
        T.StructField("neighbors", T.ArrayType(T.StringType(), False), False),
    ]
)


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed rows ``file, offset, id, neighbors`` from a table of text lines.

    ``lines`` needs the column ``line_col``; ``file`` and ``offset`` are kept
    when present and null otherwise.  Neighbours keep line order, repeats and
    self-links.  This is a narrow, per-row transformation: no shuffle.
    """
    cols = lines.columns
    file_col = F.col("file") if "file" in cols else F.lit(None).cast("string")
    offset_col = F.col("offset").cast("bigint") if "offset" in cols else F.lit(None).cast("bigint")
    t = lines.select(
        file_col.alias("file"), offset_col.alias("offset"), tokens(line_col).alias("t")
    ).where(F.size("t") > 0)
    return t.select(
        "file",
        "offset",
        F.get("t", 0).alias("id"),
        F.slice("t", 2, F.size("t")).alias("neighbors"),
    )


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or a folder of text files as adjacency rows.

    ``file`` is the path of the source file.  The text source does not expose
    byte offsets, so ``offset`` is null here.
    """
    raw = spark.read.schema(TEXT_SCHEMA).text(path, lineSep="\n")
    lines = raw.select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"))
    return parse_adjacency(lines)

