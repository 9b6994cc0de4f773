"""Text sources and sinks: parsing edge cases and round trips through new folders."""

import os

import pytest
from pyspark.sql import functions as F

from graphs import adjacency_of, lines_frame
from linkrank.operators import graph as G
from linkrank.plans.graph_reports import adjacency_flags
from linkrank.sources.adjacency import read_adjacency_text
from linkrank.sources.ranks import classify_rank_lines, read_graph_stats, read_ranks, stats_lines, write_graph_stats, write_ranks
from linkrank.sources.state import load_state, save_state


def test_tokens_ignore_all_ascii_whitespace(spark):
    adj = adjacency_of(spark, ["  a\tb  c\r", "\x0bd\x0ce", "", " \t "])
    rows = {r["id"]: r["neighbors"] for r in adj.collect()}
    assert rows == {"a": ["b", "c"], "d": ["e"]}


def test_unicode_space_is_part_of_an_id(spark):
    adj = adjacency_of(spark, ["a b c"])
    assert [(r["id"], r["neighbors"]) for r in adj.collect()] == [("a b", ["c"])]


def test_read_text_folder(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/graph")
    with open(f"{tmp_dir}/graph/part-00000", "w") as f:
        f.write("\na b c\nb\tc\n")
    with open(f"{tmp_dir}/graph/part-00001", "w") as f:
        f.write("c a\r\na c\n")
    adj = read_adjacency_text(spark, f"{tmp_dir}/graph")
    out = {r["id"]: r["out_degree"] for r in G.out_degrees(adj).collect()}
    assert out == {"a": 3, "b": 1, "c": 1}


def test_rank_line_validation(spark):
    rows = [
        ("", "blank"), ("x", "missing_rank"), ("x 1 2", "extra_field"), ("x NaN", "bad_number"),
        ("x Infinity", "bad_number"), ("x 1,25", "bad_number"), ("x n/a", "bad_number"),
        ("x\t0.15", None), ("x 2.5310E-01", None), ("x 5.", None), ("x .5", None), ("x +1e3 ", None),
        ("x -0.5\r", None),
    ]
    df = spark.createDataFrame([(line,) for line, _ in rows], "line string")
    got = [(r["line"], r["reason"], r["rank"]) for r in classify_rank_lines(df).collect()]
    assert [g[1] for g in got] == [e for _, e in rows]
    assert [g[2] for g in got if g[1] is None] == [0.15, 0.2531, 5.0, 0.5, 1000.0, -0.5]


def test_write_ranks_round_trip_and_refuses_existing(spark, tmp_dir):
    ranks = spark.createDataFrame([("a", 0.1 + 0.2), ("b~$", 1e-300), ("ノード", 123456789.123456789)], "id string, rank double")
    write_ranks(ranks, f"{tmp_dir}/out", sort_by_id=True)
    back = {r["id"]: r["rank"] for r in read_ranks(spark, f"{tmp_dir}/out").collect()}
    assert back == {r["id"]: r["rank"] for r in ranks.collect()}
    with pytest.raises(Exception):
        write_ranks(ranks, f"{tmp_dir}/out")


def test_stats_lines_text(spark, tmp_dir):
    adj = adjacency_of(spark, ["a b c", "b c", "c a", "d c"])
    stats = G.graph_stats(adj)
    write_graph_stats(stats, f"{tmp_dir}/graph")
    text = "".join(open(os.path.join(f"{tmp_dir}/graph", f)).read() for f in sorted(os.listdir(f"{tmp_dir}/graph")) if f.startswith("part"))
    assert text == "total nodes\t4\ntotal edges\t5\nmax degree\t2\nmin degree\t1\naverage degree\t1.25\n"
    assert tuple(read_graph_stats(spark, f"{tmp_dir}/graph").first()) == (4, 5, 2, 1, 1.25)
    empty = G.graph_stats(adjacency_of(spark, [""]))
    assert [r["value"] for r in stats_lines(empty).orderBy("position").collect()] == ["0", "0", "", "", ""]


def test_state_round_trip_is_bit_exact(spark, tmp_dir):
    state = spark.createDataFrame([("a", 0.1 + 0.2, 1 / 3), ("b", 2.0 ** -1074, None)], "id string, rank double, prev_rank double")
    save_state(state, f"{tmp_dir}/state")
    assert sorted(load_state(spark, f"{tmp_dir}/state").collect()) == sorted(state.collect())


def test_adjacency_flags(spark):
    df = lines_frame(spark, ["", "a b", "a  b", "a a b b", "b\tc"])
    got = sorted((r["offset"], r["reason"]) for r in adjacency_flags(df).collect())
    assert got == [(0, "blank"), (2, "irregular_whitespace"), (3, "repeated_target"), (3, "self_link"), (4, "irregular_whitespace")]
