"""Structured Streaming jobs over the link feed.

Every job reads a folder of Parquet files holding link events (new files are
picked up as they land), keeps its progress in a checkpoint folder and can be
stopped and restarted without losing or repeating events.  Runs use the
``availableNow`` trigger: process everything that has landed, in several
micro-batches, then stop.

* :func:`stream_distinct_events` relies on Spark's own exactly-once file sink
  and streaming de-duplication by ``event_id``.
* :func:`stream_link_counts_hourly` counts valid adds and removes per hour of
  event time with a streaming aggregation; late events still count because
  no watermark drops them (the state is one row per hour).
* :func:`maintain_link_table` merges each micro-batch into a versioned link
  table, keyed by ``(src, dst)``, holding the latest valid event of every
  pair (removes included, so an older, late event cannot resurrect a link).
  Version ``k`` is a pure function of version ``k - 1`` and batch ``k``, so a
  replayed batch rewrites the same folder and the table stays exactly-once.
  The same step quarantines invalid events and keeps per-target in-degrees
  up to date from the pairs whose presence changed.  Only the two newest
  versions are kept; a replay needs just the one before it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import links as L
from ..operators import rank as R
from ..sources.tables import SCHEMAS

EVENT_SCHEMA = SCHEMAS["link_events"]
LINK_TABLE_COLUMNS = ["src", "dst", "action", "event_id", "event_time"]


def read_event_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Link events as a stream from a folder of Parquet files, oldest files first."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .select(*EVENT_SCHEMA.fieldNames())
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_distinct_events(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Write each event once to a Parquet sink although the feed redelivers some.

    The de-duplication state holds every seen ``event_id`` (copies may arrive
    at any time, so no watermark bounds it); it is sharded by ``event_id``
    across the state store's partitions.
    """
    events = read_event_stream(spark, source).dropDuplicates(["event_id"])
    _run(events.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.schema(EVENT_SCHEMA).parquet(sink)


def hourly_counts(events: DataFrame) -> DataFrame:
    """Valid adds and removes per UTC hour of event time, each event once."""
    valid = L.valid_events(events).dropDuplicates(["event_id"])
    return valid.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count_if(F.col("action") == "add").alias("adds"),
        F.count_if(F.col("action") == "remove").alias("removes"),
    ).select(F.col("w.start").alias("window_start"), "adds", "removes")


def stream_link_counts_hourly(spark: SparkSession, source: str, sink: str, checkpoint: str) -> DataFrame:
    """Keep the hourly counts table current; each batch rewrites the small result."""
    counts = hourly_counts(read_event_stream(spark, source))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)
    return spark.read.parquet(sink)


@dataclass
class LinkTablePaths:
    """Folders of the maintained link table, its quarantine and in-degrees."""

    root: str

    def version(self, batch_id: int) -> str:
        return f"{self.root}/links/v={batch_id:08d}"

    def degrees(self, batch_id: int) -> str:
        return f"{self.root}/in_degree/v={batch_id:08d}"

    def quarantine(self, batch_id: int) -> str:
        return f"{self.root}/quarantine/batch={batch_id:08d}"

    def ranks(self, batch_id: int) -> str:
        return f"{self.root}/ranks/v={batch_id:08d}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _delete(spark: SparkSession, path: str) -> None:
    """Remove an old version folder that this job wrote."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def merge_latest(table: DataFrame | None, batch_latest: DataFrame) -> DataFrame:
    """Upsert: per ``(src, dst)`` keep the event latest by (event time, event id)."""
    rows = batch_latest if table is None else table.select(*LINK_TABLE_COLUMNS).unionByName(batch_latest)
    last = F.max_by(F.struct("action", "event_id", "event_time"), F.struct("event_time", "event_id"))
    return rows.groupBy("src", "dst").agg(last.alias("l")).select(
        "src", "dst", "l.action", "l.event_id", "l.event_time"
    )


def degree_changes(before: DataFrame | None, after: DataFrame, touched: DataFrame) -> DataFrame:
    """``dst, delta``: +1 for pairs that became present, -1 for pairs that vanished."""
    keys = touched.select("src", "dst").distinct()
    now = after.join(keys, ["src", "dst"]).select("src", "dst", (F.col("action") == "add").alias("now"))
    if before is None:
        was = keys.select("src", "dst", F.lit(False).alias("was"))
    else:
        was = keys.join(before, ["src", "dst"], "left").select(
            "src", "dst", F.coalesce(F.col("action") == "add", F.lit(False)).alias("was")
        )
    diff = now.join(was, ["src", "dst"], "left").select(
        "dst", (F.col("now").cast("int") - F.coalesce(F.col("was"), F.lit(False)).cast("int")).alias("delta")
    )
    return diff.where(F.col("delta") != 0)


def maintain_link_table(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    refresh_ranks: bool = False,
    rank_rel_error: float = 0.01,
) -> LinkTablePaths:
    """Merge the feed into the link table batch by batch (see the module notes).

    With ``refresh_ranks`` every batch also refreshes the ranks of the current
    link set, starting from the previous batch's ranks and iterating until
    every rank's relative error is at most ``rank_rel_error``.
    """
    paths = LinkTablePaths(root.rstrip("/"))
    events = read_event_stream(spark, source, files_per_batch)

    def previous(batch_id: int, kind) -> DataFrame | None:
        for k in range(batch_id - 1, -1, -1):
            if _exists(spark, kind(k)):
                return spark.read.parquet(kind(k))
        return None

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            invalid = L.quarantine_events(batch)
            if batch_id and _exists(spark, f"{paths.root}/quarantine"):  # redelivered events are there already
                kept = spark.read.parquet(f"{paths.root}/quarantine").where(F.col("batch") < batch_id)
                invalid = invalid.join(kept.select("event_id"), "event_id", "left_anti").select(*invalid.columns)
            invalid.write.mode("overwrite").parquet(paths.quarantine(batch_id))
            latest = L.latest_per_link(L.valid_events(batch))
            before = previous(batch_id, paths.version)
            after = merge_latest(before, latest)
            after.write.mode("overwrite").parquet(paths.version(batch_id))
            after = spark.read.parquet(paths.version(batch_id))
            deg_before = previous(batch_id, paths.degrees)
            delta = degree_changes(before, after, latest)
            merged = delta if deg_before is None else deg_before.select(
                "dst", F.col("in_links").alias("delta")
            ).unionByName(delta)
            degrees = merged.groupBy("dst").agg(F.sum("delta").cast("bigint").alias("in_links")).where(
                F.col("in_links") > 0
            )
            degrees.write.mode("overwrite").parquet(paths.degrees(batch_id))
            if refresh_ranks:
                _refresh_ranks(spark, paths, batch_id, after, previous(batch_id, paths.ranks), rank_rel_error)
            for kind in (paths.version, paths.degrees, paths.ranks):
                for old in range(max(batch_id - 3, 0), batch_id - 1):
                    if _exists(spark, kind(old)):
                        _delete(spark, kind(old))
        finally:
            batch.unpersist()

    _run(events.writeStream.foreachBatch(merge), checkpoint)
    return paths


def _refresh_ranks(
    spark: SparkSession, paths: LinkTablePaths, batch_id: int, table: DataFrame,
    prior: DataFrame | None, rel_error: float,
) -> None:
    links = table.where(F.col("action") == "add").select("src", "dst")
    graph = R.graph_from_edges(links.select(F.col("src").alias("id")), links)
    R.rank_fixed_point(graph, rel_error, initial=prior).ranks().write.mode("overwrite").parquet(paths.ranks(batch_id))


def newest(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version under ``folder`` (``v=<batch>`` subfolders), also when it has no rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [status.getPath().getName() for status in files.listStatus(path)]
    complete = [name for name in versions if name.startswith("v=") and _exists(spark, f"{folder}/{name}/_SUCCESS")]
    return spark.read.parquet(f"{folder}/{max(complete)}")


def current_links_from_table(spark: SparkSession, paths: LinkTablePaths) -> DataFrame:
    return newest(spark, f"{paths.root}/links").where(F.col("action") == "add").select(
        "src", "dst", "event_id", "event_time"
    )


def in_degrees_from_table(spark: SparkSession, paths: LinkTablePaths) -> DataFrame:
    return newest(spark, f"{paths.root}/in_degree").select("dst", "in_links")


def ranks_from_table(spark: SparkSession, paths: LinkTablePaths) -> DataFrame:
    return newest(spark, f"{paths.root}/ranks").select("id", "rank")
