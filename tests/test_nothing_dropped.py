"""Work is neither capped nor dropped silently: saves, partitions, requests, empty link tables."""

import datetime
import os
import time

import pytest
from linkrank.operators.loop import loop_partitions
from linkrank.sources.adjacency import read_adjacency_text
from linkrank.streaming import links as S

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_partitions_follow_the_links(spark):
    assert loop_partitions(spark, 4e9) == 2000
    assert loop_partitions(spark, 10) <= 4


def test_lone_carriage_return_separates_tokens_not_lines(spark, tmp_dir):
    with open(f"{tmp_dir}/part", "wb") as file:
        file.write(b"a b\rc\nd\n")
    rows = read_adjacency_text(spark, tmp_dir).select("id", "neighbors").collect()
    assert sorted((r.id, r.neighbors) for r in rows) == [("a", ["b", "c"]), ("d", [])]


def test_newest_link_table_may_be_empty(spark, tmp_dir):
    schema = spark.read.parquet(f"{DATA}/link_events.parquet").schema
    day = datetime.datetime(2026, 10, 1)
    for number, action in enumerate(["add", "remove"]):
        at = day + datetime.timedelta(hours=number)
        values = {"event_id": number, "src": "a", "dst": "b", "action": action, "event_time": at, "arrival_time": at, "crawler": "c"}
        bad = values | {"event_id": 9, "src": None}
        frame = spark.createDataFrame([[row.get(f.name) for f in schema] for row in (values, bad)], schema)
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/feed")
    paths = S.maintain_link_table(spark, f"{tmp_dir}/feed", f"{tmp_dir}/table", f"{tmp_dir}/state")
    assert S.in_degrees_from_table(spark, paths).count() == 0
    assert S.current_links_from_table(spark, paths).count() == 0
    assert spark.read.parquet(f"{paths.root}/quarantine").where("event_id = 9").count() == 1
