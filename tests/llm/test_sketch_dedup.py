"""Sketch-based near-duplicates against a comparison of all pairs; all texts here are made up."""

import random
import re

import pytest
from linkrank.llm import sketch_dedup

SCHEMA = "doc_id long, text string, set_id long, sketch string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, percent):
    sets = [(i, shingles(text)) for i, text in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, x) in enumerate(sets):
        for j, y in sets[:k]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = root(i), root(j)
                group[max(a, b)] = min(a, b)
    return {(i, len(x), root(i), root(i) == i) for i, x in sets}


def corpus(seed):
    """Chains of small changes, copies of a typical text, one passage in unlike texts, and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeionrstäé漢") for _ in range(rng.randint(1, 8))) for _ in range(500)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    texts = []
    for length in (6, 20, 70, 75, 90, 400):
        base = prose(length)
        chain = list(base)
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randint(1, 1 + length // 50)):
                own[rng.randrange(length)] = rng.choice(words)
            chain[rng.randrange(length)] = rng.choice(words)
            texts += [" ".join(own), "\n".join(chain)]
    passage = prose(60)
    texts += [" ".join(prose(12) + passage + prose(rng.randint(0, 12))) for _ in range(30)]
    texts += [None, "", " \n\t", "one two", "One  two", "It's <|endoftext|> 12!", "a b c d", texts[0].upper(), texts[1], "w " * 4000]
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [85, 70])
def test_groups_equal_a_comparison_of_all_pairs(spark, percent):
    rows = corpus(percent)
    docs = spark.createDataFrame([(i, text, i, "x") for i, text in rows], SCHEMA).repartition(7)
    got = {tuple(r) for r in sketch_dedup.link_by_sketches(docs, percent=percent).collect()}
    assert got == brute_force(rows, percent)


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    text, other = "a b c d e f g", "h i j k l m n"
    docs = spark.createDataFrame([(None, text, 0, ""), (5, text, 0, ""), (5, other, 0, ""), (7, other, 0, ""), (7, other, 0, ""), (None, None, 0, "")], SCHEMA)
    got = sorted(map(tuple, sketch_dedup.link_by_sketches(docs).collect()), key=str)
    # The id 5 stands on two unlike texts, each of which has its own group.
    assert got == sorted([(None, 3, 5, False), (5, 3, 5, True), (5, 3, 5, True), (7, 3, 5, False), (7, 3, 5, False), (None, 0, None, True)], key=str)
    assert sketch_dedup.link_by_sketches(docs.limit(0)).count() == 0


def test_least_common_is_a_lower_tail():
    assert sketch_dedup.least_common(64, 85) == 30
    assert sketch_dedup.least_common(64, 100) == 64
