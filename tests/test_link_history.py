"""Stored link tables, link periods, ages, refreshed graphs and the anchor index, on hand-written events."""

import datetime as dt
import random
from linkrank.operators import links as L
from linkrank.operators.anchors import anchor_words, look_up, write_index
from linkrank.session import names_in
from linkrank.sources.ranks import read_ranks
from linkrank.sources.tables import SCHEMAS
from pyspark.sql import functions as F

DAY = dt.datetime(2026, 10, 1)


def events_of(spark, rows):
    """``(src, dst, action, hour[, anchor])`` rows as feed events, ids in the given order."""
    full = []
    for number, (src, dst, action, hour, *anchor) in enumerate(rows):
        at = None if hour is None else DAY + dt.timedelta(hours=hour)
        full.append((number, src, dst, action, at, DAY, "crawler-00", anchor[0] if anchor else None))
    return spark.createDataFrame(full + full[:2], SCHEMAS["link_events"])


FEED = [
    ("a", "b", "add", 1), ("a", "b", "add", 2), ("a", "b", "remove", 5), ("a", "b", "add", 8), ("a", "b", " ADD", 9),
    ("a", "c", "remove", 1), ("a", "c", "add", 3), ("b", "a", "add", 4), ("b", "a", "remove", 4), ("a", "a", "add", 2),
    ("c", "a", "add", 6), ("c", "a", "remove", 7), ("a", "d", "add", 7), (None, "d", "add", 1), ("a", "e", "purge", 1), ("a", "e", "add", None),
]


def hours(frame):
    hour = lambda t: None if t is None else (t - DAY).total_seconds() / 3600
    return {(r.src, r.dst, hour(r.valid_from), hour(r.valid_to)) for r in frame.collect()}


def test_slices_in_any_order_give_one_table(spark, tmp_dir):
    slices = [FEED[:6], FEED[6:]]
    events = events_of(spark, FEED).dropDuplicates(["event_id"])
    want = {tuple(r) for r in L.current_links(events).collect()}
    for name, order in {"forward": [0, 1], "back": [1, 0], "again": [0, 1, 0]}.items():
        table = L.link_table(spark, f"{tmp_dir}/{name}")
        assert table.read() is None
        for k in order:
            inside = (F.col("event_id") < len(slices[0])) == (k == 0)
            table.merge(L.link_changes(events.where(inside)))
        assert {tuple(r) for r in table.read().select("src", "dst", "event_id", "event_time").collect()} == want


def test_a_lookup_reads_its_own_part_of_the_index(spark, tmp_dir):
    rng = random.Random(1)
    rows = [("s", "p", "add", 1, "old words"), ("s", "p", "add", 2, "New\tthe THE é\x0b"), ("s", "s", "add", 1, "self"), ("t", "p", "add", 1, "the"), ("u", "p", "remove", 3, "gone"), ("v", "p", "add", 1)]
    rows += [(f"s{k}", f"p{k % 50}", "add", 1, f"the w{rng.randrange(200)}") for k in range(400)]
    events = events_of(spark, rows)
    words = anchor_words(events)
    got = {(r.word, r.links) for r in words.where("id = 'p'").collect()}
    assert got == {("new", 1), ("the", 2), ("é", 1)}
    ranks = L.current_links(events).select(F.col("dst").alias("id")).distinct().withColumn("rank", F.length("id") / 10)
    write_index(words, ranks, f"{tmp_dir}/index")
    found = look_up(spark, f"{tmp_dir}/index", "THE")
    assert found.count() == 51 and {r["rank"] for r in found.where("id = 'p'").collect()} == {0.1}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(word)" in plan
    assert len(names_in(spark, f"{tmp_dir}/index")) > 100
