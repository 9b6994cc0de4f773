"""Exact quantiles and top-k helpers against brute force on built data."""

import math
import random

from pyspark.sql import functions as F

from linkrank.operators.topk import exact_quantiles, top_k, top_k_per_group


def test_exact_quantiles_match_nearest_rank(spark):
    rnd = random.Random(3)
    values = [round(rnd.choice([0.15, 0.15, 0.15, rnd.random() * 5]), 3) for _ in range(997)]
    df = spark.createDataFrame([(f"id{i}", v) for i, v in enumerate(values)], "id string, rank double")
    probs = [0.0001, 0.5, 0.9, 0.99, 0.999, 1.0]
    got = exact_quantiles(df, "rank", probs, "id", 7)
    s = sorted(values)
    for p in probs:
        assert got[p] == s[max(1, math.ceil(round(p * len(s), 9))) - 1]


def test_top_k_and_per_group(spark):
    df = spark.createDataFrame([(f"g{i % 3}", f"id{i:03d}", float(i % 7)) for i in range(60)], "g string, id string, rank double")
    best = top_k(df, 5, [F.desc("rank"), F.asc("id")]).orderBy("position").collect()
    brute = sorted(df.collect(), key=lambda r: (-r["rank"], r["id"]))[:5]
    assert [r["id"] for r in best] == [r["id"] for r in brute]
    per = top_k_per_group(df, ["g"], 2, [F.desc("rank"), F.asc("id")]).collect()
    for g in ("g0", "g1", "g2"):
        want = sorted([r for r in df.collect() if r["g"] == g], key=lambda r: (-r["rank"], r["id"]))[:2]
        got = sorted([r for r in per if r["g"] == g], key=lambda r: r["position"])
        assert [r["id"] for r in got] == [r["id"] for r in want]
