"""The link feed: redelivered copies, validation and the current link set.

Events are ``event_id, src, dst, action, event_time, arrival_time, crawler,
anchor``.  Copies of one ``event_id`` are identical.  An event is valid when
its trimmed ``src`` and ``dst`` are non-empty, ``event_time`` is set and the
trimmed, lower-cased action is ``add`` or ``remove``.  The current link set
holds each ``(src, dst)`` whose latest valid event (by event time, then event
id) is an add, so arrival order and redelivery change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import trim_ascii
from .graph import degree_stats
from .merge import KeyedTable

ACTIONS = ["add", "remove"]
LATE_AFTER_SECONDS = 3600


def clean_action(action: Column | str = "action") -> Column:
    c = F.col(action) if isinstance(action, str) else action
    return F.lower(trim_ascii(c))


def invalid_reason() -> Column:
    """First failing check of an event, or null when it is valid."""
    src = trim_ascii("src")
    dst = trim_ascii("dst")
    act = clean_action()
    return (
        F.when(src.isNull() | (src == ""), F.lit("missing_src"))
        .when(dst.isNull() | (dst == ""), F.lit("missing_dst"))
        .when(F.col("event_time").isNull(), F.lit("missing_time"))
        .when(act.isNull() | ~act.isin(*ACTIONS), F.lit("bad_action"))
    )


def valid_events(events: DataFrame) -> DataFrame:
    """Valid events with trimmed ids and the clean action; copies are kept.

    Copies carry the same values, so consumers that take a latest event or a
    distinct count need no separate de-duplication pass.
    """
    return events.where(invalid_reason().isNull()).select(
        "event_id",
        trim_ascii("src").alias("src"),
        trim_ascii("dst").alias("dst"),
        clean_action().alias("action"),
        "event_time",
        "arrival_time",
        "crawler",
        "anchor",
    )


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``, values as stored."""
    return events.dropDuplicates(["event_id"])


def quarantine_events(events: DataFrame) -> DataFrame:
    """``event_id, reason`` of every invalid event, once per event."""
    return events.select("event_id", invalid_reason().alias("reason")).where(
        F.col("reason").isNotNull()
    ).dropDuplicates(["event_id"])


def latest_per_link(valid: DataFrame, *columns: str) -> DataFrame:
    """Per ``(src, dst)`` action, id and time of its latest valid event, and further columns of it.

    ``max_by`` aggregates partially on the map side, so a link seen in many
    events costs one row per map task.
    """
    order = F.struct("event_time", "event_id")
    last = F.max_by(F.struct("action", "event_id", "event_time", *columns), order)
    return valid.groupBy("src", "dst").agg(last.alias("last")).select(
        "src", "dst", "last.*"
    )


def link_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored link table, keyed by ``(src, dst)``."""
    return KeyedTable(spark, path, keys=["src", "dst"], order=["event_time", "event_id"])


def link_changes(events: DataFrame) -> DataFrame:
    """Valid events as changes to a stored link table: adds insert, removes delete."""
    return valid_events(events).select("src", "dst", "event_id", "event_time", (F.col("action") == "remove").alias("deleted"))


def current_links(events: DataFrame) -> DataFrame:
    """The current link set: ``src, dst, event_id, event_time`` of the winning add."""
    latest = latest_per_link(valid_events(events))
    return latest.where(F.col("action") == "add").select("src", "dst", "event_id", "event_time")


def late_events(events: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Valid events that arrived more than ``after_seconds`` after they happened."""
    delay = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (
        valid_events(events)
        .select("event_id", delay.alias("delay_seconds"))
        .where(F.col("delay_seconds") > after_seconds)
        .dropDuplicates(["event_id"])
    )


def link_churn(events: DataFrame) -> DataFrame:
    """Per source: valid adds, removes and distinct destinations."""
    v = dedupe_events(valid_events(events))
    per_pair = v.groupBy("src", "dst").agg(
        F.count_if(F.col("action") == "add").alias("adds"),
        F.count_if(F.col("action") == "remove").alias("removes"),
    )
    return per_pair.groupBy("src").agg(
        F.sum("adds").cast("bigint").alias("adds"),
        F.sum("removes").cast("bigint").alias("removes"),
        F.count(F.lit(1)).cast("bigint").alias("destinations"),
    )


def link_set_stats(links: DataFrame) -> DataFrame:
    """Five statistics of a link set: sources, links, max / min / average per source."""
    per_src = links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    return degree_stats(per_src)


def adjacency_from_links(links: DataFrame) -> DataFrame:
    """``id, neighbors``: one row per source, its destinations sorted by bytes."""
    return links.groupBy(F.col("src").alias("id")).agg(
        F.sort_array(F.collect_list("dst")).alias("neighbors")
    )


def crawler_report(events: DataFrame, after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per crawler: distinct events, redelivered, invalid and late ones."""
    reason = invalid_reason()
    late = reason.isNull() & (
        (F.unix_micros("arrival_time") - F.unix_micros("event_time")) > F.lit(after_seconds * 1_000_000)
    )
    # Copies of an event share its crawler, so grouping by both keeps one row
    # per event while the aggregation buffer stays fixed-width (hash-based).
    per_event = events.groupBy("event_id", "crawler").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(reason.isNotNull()).alias("invalid"),
        F.max(late).alias("late"),
    )
    return per_event.groupBy("crawler").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"),
        F.count_if(F.col("copies") > 1).cast("bigint").alias("redelivered"),
        F.count_if("invalid").cast("bigint").alias("invalid"),
        F.count_if("late").cast("bigint").alias("late"),
    )


def add_counts_per_destination(events: DataFrame) -> DataFrame:
    """``dst, adds``: valid add events per destination, each event once."""
    adds = valid_events(events).where(F.col("action") == "add").select("event_id", "dst")
    return adds.dropDuplicates(["event_id"]).groupBy("dst").agg(F.count(F.lit(1)).alias("adds"))
