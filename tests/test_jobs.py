"""Whole jobs on small tables written by the test (requests and feed are made up)."""

import datetime as dt
import os

import pytest

from graphs import LINES_SCHEMA
from linkrank.sources.tables import SCHEMAS
from linkrank.streaming import links as SL

LINES = ["a b c", "b c", "c a", "d c a", "e a", "f f", "a b"]


def write_tables(spark, folder, requests):
    spark.createDataFrame([("g/p0", i, s) for i, s in enumerate(LINES)], LINES_SCHEMA).write.parquet(
        f"{folder}/adjacency_lines.parquet"
    )
    spark.createDataFrame(requests, SCHEMAS["rank_requests"]).write.parquet(f"{folder}/rank_requests.parquet")


def exact_fixed_point(pairs, d=0.85):
    """Brute force: solve r = (1 - d) + d * M r for a small link set."""
    import numpy as np

    ids = sorted({x for p in pairs for x in p})
    pos = {v: i for i, v in enumerate(ids)}
    out = {}
    for s, t in pairs:
        if s != t:
            out[s] = out.get(s, 0) + 1
    m = np.zeros((len(ids), len(ids)))
    for s, t in pairs:
        if s != t:
            m[pos[t], pos[s]] += 1.0 / out[s]
    r = np.linalg.solve(np.eye(len(ids)) - d * m, np.full(len(ids), 1 - d))
    return dict(zip(ids, r))


def test_stream_rank_refresh_close_to_fixed_point(spark, tmp_dir):
    t0 = dt.datetime(2026, 11, 1)
    rows = []
    for i in range(60):
        src, dst = f"n{i % 9}", f"n{(i * 7 + 3) % 11}"
        action = "remove" if i % 6 == 5 else "add"
        rows.append((i, src, dst, action, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=3), "crawler-00", None))
    feed = f"{tmp_dir}/feed"
    for part, chunk in enumerate((rows[:30], rows[30:])):
        spark.createDataFrame(chunk, SCHEMAS["link_events"]).coalesce(1).write.parquet(f"{feed}/slice-{part}")
    paths = SL.maintain_link_table(spark, f"{feed}/*", f"{tmp_dir}/table", f"{tmp_dir}/ck", refresh_ranks=True)
    got = {r["id"]: r["rank"] for r in SL.ranks_from_table(spark, paths).collect()}
    pairs = [(r["src"], r["dst"]) for r in SL.current_links_from_table(spark, paths).collect()]
    want = exact_fixed_point(pairs)
    assert got.keys() == want.keys()
    assert max(abs(got[k] - v) / v for k, v in want.items()) <= 0.01
