"""Graph statistics kept current while adjacency text files land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import degree_stats
from ..sources.adjacency import TEXT_SCHEMA, parse_adjacency


def stream_graph_stats(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Five statistics over all text lines seen so far, a head counting once.

    The streaming aggregation keeps one row per head (its out-degree over all
    files) in the state store; each micro-batch sees the complete per-head
    table and rewrites the one-row result.  The file source picks up each
    file once, and the checkpoint makes a restart skip files already counted.
    """
    lines = (
        spark.readStream.schema(TEXT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(source, lineSep="\n")
        .select(F.col("value").alias("line"))
    )
    degrees = parse_adjacency(lines).groupBy("id").agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("out_degree")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        degree_stats(batch).write.mode("overwrite").parquet(sink)

    query = (
        degrees.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.parquet(sink)
