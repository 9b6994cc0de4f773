"""Small helpers that the corpus operators share: reading tables, scratch tables, size checks."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import delete_scratch, held_setting, scratch_path

#: A frame is only broadcast when it was counted and has no more rows than this.
BROADCAST_ROWS = 500_000

#: Where the scratch tables that are still in use lie.
_written: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def read_file(spark: SparkSession, path: str) -> bytes:
    """Content of a small file, on any file system that Spark can read."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, or with underscores after it where the frame has such a column already."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to the shared scratch folder and return the written table.

    The shuffle files behind it are removed at once, as the written table replaces them.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, purpose)
    with held_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _written[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables that :func:`materialise` returned, once all that is made from them is written."""
    for table in tables:
        path = _written.pop(table, None)
        if path is not None:
            delete_scratch(table.sparkSession, path)


def broadcast_if_small(frame: DataFrame, rows: int) -> DataFrame:
    """Mark a written frame of narrow rows for broadcast, unless its row count is over the bound."""
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame
