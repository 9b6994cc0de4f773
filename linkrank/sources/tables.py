"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, and selecting only what a job
needs lets the Parquet scan prune columns (``ReadSchema``) and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # The graph as text lines: file, byte offset of the line, the line itself.
    "adjacency_lines": _schema(("file", S), ("offset", L), ("line", S)),
    # Feed of link additions and removals.
    "link_events": _schema(
        ("event_id", L), ("src", S), ("dst", S), ("action", S), ("event_time", TS),
        ("arrival_time", TS), ("crawler", S), ("anchor", S),
    ),
    # Saved rank output as text lines.
    "rank_lines": _schema(("file", S), ("offset", L), ("line", S)),
    # Ranks saved by an interrupted run.
    "rank_checkpoints": _schema(
        ("id", S), ("step", I), ("rank", D), ("prev_rank", D), ("saved_at", TS)
    ),
    # Fetch log of page metadata.
    "page_nodes": _schema(
        ("id", S), ("host", S), ("lang", S), ("fetched_at", TS), ("http_status", I), ("title", S)
    ),
    # Ranking runs that users asked for.
    "rank_requests": _schema(
        ("request_id", L), ("damping", S), ("max_iter", I), ("top_k", I),
        ("output_prefix", S), ("requested_at", TS),
    ),
    # Pages that editors chose as starting points of a topic.
    "topic_seeds": _schema(("topic", S), ("id", S)),
    # The time whose link graph a ranking request asks for.
    "request_cutoffs": _schema(("request_id", L), ("as_of", TS)),
    # Shared order tables, used for the stand-in graph.
    "customer": _schema(("c_custkey", L)),
    "orders": _schema(("o_orderkey", L), ("o_custkey", L)),
    "lineitem": _schema(("l_orderkey", L), ("l_partkey", L), ("l_quantity", D)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
