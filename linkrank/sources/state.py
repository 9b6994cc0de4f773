"""Typed, columnar storage of ranking state so that a stopped run can resume."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import default_parallelism, delete_scratch

STATE_SCHEMA = "id string, rank double, prev_rank double, out_links double"
STATE_COLUMNS = ["id", "rank", "prev_rank"]
#: A ranking run also keeps each node's number of links to others.
WORKING_COLUMNS = [*STATE_COLUMNS, "out_links"]


def save_state(state: DataFrame, path: str) -> None:
    """Write ``id, rank, prev_rank``, and ``out_links`` if known, to a new folder (fails if it exists).

    A state with ``node`` numbers in place of ids is written in buckets by node, one for each shuffle
    partition, so that the next step can read it with :func:`step_table` and need not move it.
    """
    columns = [name for name in ("node", *WORKING_COLUMNS) if name in state.columns]
    writer = state.select(columns).write.mode("errorifexists")
    if "node" in columns:
        buckets = default_parallelism(state.sparkSession)
        writer.bucketBy(buckets, "node").option("path", path).format("parquet").saveAsTable(_table_name(path))
    else:
        writer.parquet(path)


def _table_name(path: str) -> str:
    return "linkrank_" + re.sub(r"\W", "_", path.rsplit("/", 1)[-1])


def step_table(spark: SparkSession, path: str) -> DataFrame:
    """A numbered state that this run saved, partitioned by node."""
    return spark.table(_table_name(path))


def delete_step(spark: SparkSession, path: str) -> None:
    """Delete a numbered state that this run saved."""
    spark.sql(f"DROP TABLE IF EXISTS {_table_name(path)}")
    delete_scratch(spark, path)


def load_state(spark: SparkSession, path: str, columns: Sequence[str] = STATE_COLUMNS) -> DataFrame:
    """Read a folder written by :func:`save_state`; ``out_links`` is null where it was not saved."""
    return spark.read.schema(STATE_SCHEMA).parquet(path).select(*columns)
