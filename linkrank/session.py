"""Spark session helpers: sensible defaults and the shared scratch folder.

Every job that cuts lineage or writes intermediate tables does so under the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder must be on
shared storage (HDFS, S3, ...); it is read from the session and never invented
there.  Only a local session without the setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "linkrank",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the defaults the jobs assume (UTC, AQE on, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "so that iterative jobs survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/linkrank-{purpose}-{uuid.uuid4().hex[:12]}"


def store(frame: DataFrame, purpose: str, reader: SparkSession | None = None) -> DataFrame:
    """Write a frame to a fresh scratch folder and return the written table, read by ``reader``'s session."""
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


def _hadoop_path(spark: SparkSession, path: str):
    """A path as the JVM knows it, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, files = _hadoop_path(spark, path)
    return files.exists(found)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    root, files = _hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(root)) if files.exists(root) else []


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder whose writing ended well.

    A folder without the marker that ends a successful write is a partial one.
    """
    return [name for name in names_in(spark, path) if path_exists(spark, f"{path}/{name}/_SUCCESS")]


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself in this run."""
    target, files = _hadoop_path(spark, path)
    files.delete(target, True)


_settings_lock = threading.Lock()
#: Per session and setting: how many blocks hold it now, and its value before the first of them.
_held: dict[tuple[int, str], tuple[int, str | None]] = {}


@contextmanager
def held_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Give a session's setting this value for a block.

    Blocks of several threads may overlap; the last one to end restores what was set before
    the first.  All blocks of one setting must ask for the same value.
    """
    place = (id(spark), key)
    with _settings_lock:
        users, before = _held.get(place, (0, None))
        if not users:
            before = spark.conf.get(key, None)
            spark.conf.set(key, value)
        _held[place] = (users + 1, before)
    try:
        yield
    finally:
        with _settings_lock:
            users, before = _held.pop(place)
            if users > 1:
                _held[place] = (users - 1, before)
            elif before is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, before)


def default_parallelism(spark: SparkSession) -> int:
    """Number of partitions used for data that is hash partitioned by node id."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
