"""Small graphs built by the tests, with helpers to rank them."""

from __future__ import annotations

from pyspark.sql import types as T
from linkrank.sources.adjacency import parse_adjacency

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def lines_frame(spark, lines):
    rows = [("g/part-0", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def adjacency_of(spark, lines):
    return parse_adjacency(lines_frame(spark, lines))
