"""Streaming jobs: exactly-once results across restarts (events made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from linkrank.operators import links as L
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming import graph_stats as SG
from linkrank.streaming import links as SL

T0 = dt.datetime(2026, 11, 1, 12, 0, 0)


def rows(n, start=0, dup_every=5):
    out = []
    for i in range(start, start + n):
        src, dst = f"s{i % 7}", f"d{i % 5}"
        action = "remove" if i % 4 == 3 else "add"
        t = T0 + dt.timedelta(minutes=37 * i)
        out.append((i, src, dst, action, t, t + dt.timedelta(seconds=5), "crawler-00", None))
        if i % dup_every == 0:
            out.append(out[-1])
    return out


def land(spark, folder, name, data):
    spark.createDataFrame(data, SCHEMAS["link_events"]).coalesce(1).write.parquet(f"{folder}/{name}")


def test_link_table_restart_equals_batch(spark, tmp_dir):
    feed, root, ckpt = f"{tmp_dir}/feed", f"{tmp_dir}/table", f"{tmp_dir}/ckpt"
    first, second = rows(40), rows(40, start=40)
    land(spark, feed, "slice-000", first)
    land(spark, feed, "slice-001", first[:10])
    paths = SL.maintain_link_table(spark, f"{feed}/*", root, ckpt)
    land(spark, feed, "slice-002", second)
    paths = SL.maintain_link_table(spark, f"{feed}/*", root, ckpt)
    expected = L.current_links(spark.createDataFrame(first + second, SCHEMAS["link_events"]))
    got = SL.current_links_from_table(spark, paths)
    assert sorted(got.collect()) == sorted(expected.collect())
    degrees = {r["dst"]: r["in_links"] for r in SL.in_degrees_from_table(spark, paths).collect()}
    want = {r["dst"]: r["n"] for r in expected.groupBy("dst").agg(F.count("*").alias("n")).collect()}
    assert degrees == want


def test_distinct_events_and_hourly_counts_across_restart(spark, tmp_dir):
    feed = f"{tmp_dir}/feed"
    data = rows(30)
    land(spark, feed, "slice-000", data[:20])
    SL.stream_distinct_events(spark, f"{feed}/*", f"{tmp_dir}/sink", f"{tmp_dir}/c1")
    SL.stream_link_counts_hourly(spark, f"{feed}/*", f"{tmp_dir}/hours", f"{tmp_dir}/c2")
    land(spark, feed, "slice-001", data[15:])
    distinct = SL.stream_distinct_events(spark, f"{feed}/*", f"{tmp_dir}/sink", f"{tmp_dir}/c1")
    hours = SL.stream_link_counts_hourly(spark, f"{feed}/*", f"{tmp_dir}/hours", f"{tmp_dir}/c2")
    all_events = spark.createDataFrame(data, SCHEMAS["link_events"])
    assert distinct.count() == all_events.select("event_id").distinct().count() == distinct.select("event_id").distinct().count()
    expected = SL.hourly_counts(all_events)
    assert sorted(hours.collect()) == sorted(expected.collect())


def test_stream_graph_stats_counts_each_file_once(spark, tmp_dir):
    src = f"{tmp_dir}/text"
    import os

    os.makedirs(src)
    with open(f"{src}/part-0", "w") as f:
        f.write("a b c\nb c\n")
    SG.stream_graph_stats(spark, src, f"{tmp_dir}/stats", f"{tmp_dir}/ck")
    with open(f"{src}/part-1", "w") as f:
        f.write("a d\n\nd\n")
    got = SG.stream_graph_stats(spark, src, f"{tmp_dir}/stats", f"{tmp_dir}/ck")
    assert tuple(got.first()) == (3, 4, 3, 0, 4 / 3)
