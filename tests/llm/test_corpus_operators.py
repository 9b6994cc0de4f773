"""Each corpus operator against a plain version of itself; all texts here are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken
import tokenizers
from linkrank.llm import (
    byte_bpe,
    decontaminate,
    license_scan,
    preference_format,
    repeated_bytes,
    token_counts,
    toxicity,
    vector_search,
)

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, score double"


def corpus():
    """Random prose with near copies, shared lines, odd spacing, null and empty texts and a repeated row."""
    rng = random.Random(3)
    words = ["".join(rng.choice("etaoinsrh") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    line = lambda n: " ".join(rng.choice(words) for _ in range(n))
    common = line(20)
    texts = ["\n".join([line(rng.randint(1, 40)) for _ in range(rng.randint(1, 6))]) for _ in range(60)]
    for k in range(40):
        own = texts[k % 5].split(" ")
        own[rng.randrange(len(own))] = f"changed{k}"
        texts.append(" ".join(own) + "\n" + common)
    texts += [None, "", " \n\t", "one two", "One  two", "a  b  c\n\n d\x1ce", "x" * 3000, texts[0], common, common]
    return [(i, text) for i, text in enumerate(texts)] + [(0, texts[0])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, "s", 0.5) for i, text in corpus()], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_token_counts_equal_the_library_and_are_cached(spark, docs, nothing, tmp_dir):
    path = f"{FOLDER}/word_bpe_49k.json"
    tokenizer = tokenizers.Tokenizer.from_file(path)
    want = sorted((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in corpus())
    for _ in range(2):
        got = token_counts.count_tokens(docs, path, f"{tmp_dir}/cache")
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == want
    cache = spark.read.parquet(f"{tmp_dir}/cache")
    # The repeated row stands twice under one id and digest; a second run adds nothing.
    assert cache.select("content").distinct().count() <= cache.count() <= cache.select("content").distinct().count() + 1
    assert token_counts.count_tokens(nothing, path, f"{tmp_dir}/cache").count() == 0


def test_encoding_equals_the_library_and_decodes_back(docs, nothing):
    path = f"{FOLDER}/byte_bpe_multi_50k.tiktoken"
    ranks = byte_bpe.read_ranks(None, path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted((r.doc_id, r.ids, r.decoded) for r in byte_bpe.encode_texts(docs, path).collect())
    assert got == sorted((i, library.encode_ordinary(t or ""), t or "") for i, t in corpus())
    digests = byte_bpe.encode_texts(docs.where("doc_id = 1"), path, digests_only=True).first()
    ids = ",".join(map(str, library.encode_ordinary(corpus()[1][1])))
    assert digests.ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert byte_bpe.encode_texts(nothing, path).count() == 0


def test_toxicity_learns_and_sees_through_disguise(spark, nothing):
    rng = random.Random(1)
    plain = ["the", "river", "runs", "to", "town", "with", "idle", "boats", "and", "green", "hills", "ahead"]
    toxic = lambda i: i % 3 == 0
    texts = [(i, " ".join(rng.choices(plain, k=20) + ["moron"] * toxic(i)), "s", 0.5) for i in range(300)]
    texts += [(1000, "the m0r0n runs to town", "s", 0.5), (1001, "m o r o n", "s", 0.5), (1002, None, "s", 0.5), (None, "", "s", 0.5)]
    hidden = ["the mo ron runs", "see a m o r o n", "idle m0rön ahead", "(mor\non)", "möron", "m.o.r.o.n", "moroooon!", "M O R 0 N."]
    clean = ["more on the river", "tom or one", "mo run on", "m o r e hills"]
    texts += [(2000 + i, text, "s", 0.5) for i, text in enumerate(hidden)] + [(3000 + i, text, "s", 0.5) for i, text in enumerate(clean)]
    labels = spark.createDataFrame([(i, int(toxic(i))) for i in range(300)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(texts, SCHEMA)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all(got[i].predicted == toxic(i) for i in range(300))
    assert (got[1000].predicted, got[1001].predicted, got[1002].predicted) == (1, 1, 0)
    assert [got[2000 + i].predicted for i in range(len(hidden))] == [1] * len(hidden)
    assert [got[3000 + i].predicted for i in range(len(clean))] == [0] * len(clean)
    assert toxicity.score_toxicity(nothing, labels).count() == 0
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, rng.normal(size=8).round(1).tolist()) for i in range(700)] + [(3, None), (801, [None] * 8), (802, [float("nan")] * 8)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    ids, whole = range(700), np.floor(64 * np.array([v for _, v in vectors[:700]]))
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in ids if i != q)[:20]
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(best)]
    got = vector_search.search_top_k(frame.where("vec_id % 50 = 0"), frame)
    assert sorted(map(tuple, got.collect())) == want
    assert vector_search.search_top_k(frame.limit(0), frame).count() == 0


def test_reworded_questions_are_found(spark, nothing):
    item = "A train leaves Paris at 10 and drives 350 km to Lyon at 90 km per hour, when does it arrive in Lyon?"
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    other = item.replace("Paris", "Berlin").replace("350 km", "1,200.5 km").replace("km", "miles")
    texts = [f"Quiz. {item}", other.replace("Lyon", "Rome"), other.replace("in Lyon", "in Oslo"), None, "", "No train today."]
    docs = spark.createDataFrame([(i, text, "s", 0.5) for i, text in enumerate(texts)], SCHEMA)
    found = decontaminate.find_benchmark_items(docs, benchmark)
    assert sorted((r.doc_id, r.item_id, r.changed_slots > 0) for r in found.collect()) == [(0, 1, False), (1, 1, True)]
    assert decontaminate.find_benchmark_items(nothing, benchmark).count() == 0
    assert decontaminate.find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_equal_values_may_have_different_roles(spark):
    items = [
        "A boy buys 2 apples for 2 dollars and wants to know how much each of them costs",
        "A girl adds 3 and 5 on her slate and wonders what number she gets from that",
        "Today the farmer Smith sold corn to a man and then Smith went home with his dog while it rained on Smith",
    ]
    texts = [items[0].replace("2 apples for 2", "3 apples for 5"), items[1].replace("3 and 5", "4 and 4"), items[2].replace("then Smith", "then Jones")]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (1, 1), (2, 2)]


def test_short_and_number_heavy_questions_are_found(spark):
    items = ["12 km in 3 hours and 8 km in 2 hours", "What is the capital of France?", "3 5 7 9 11 13 15 17 19", "Add 2 and 3"]
    texts = [f"We read: {item} Then we went on." for item in items]
    texts += ["We ran 15 km in 4 hours and 9 km in 1 hours today", "1 2 3 4 5 6 7 8 9 10 11 12 13 14", "add 4 and 5", "The capital of France"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_slots > 0) for r in found) == [(0, 0, False), (1, 1, False), (2, 2, False), (3, 3, False), (4, 0, True)]


def test_licences_are_found_with_their_place(spark, nothing):
    text = "Été. Released under the  MIT License. Released under the MIT License."
    docs = spark.createDataFrame([(1, text, "s", 0.5), (2, None, "s", 0.5), (3, "Released under pressure", "s", 0.5)], SCHEMA)
    rows = license_scan.find_licenses(docs).orderBy("start").collect()
    assert [(r.doc_id, text.encode()[r.start : r.end].decode()) for r in rows] == [
        (1, "Released under the  MIT License"),
        (1, "Released under the MIT License"),
    ]
    assert license_scan.find_licenses(nothing).count() == 0


@pytest.mark.parametrize("name", sorted(license_scan.LICENSE_TEMPLATES))
def test_each_notice_is_one_match_from_start_to_end(spark, name):
    text = " ".join(license_scan.LICENSE_TEMPLATES[name].split())
    docs = spark.createDataFrame([(1, f"See 1. {text} The end of the file.")], "doc_id long, text string")
    (row,) = license_scan.find_licenses(docs).collect()
    assert (row.license, row.coverage, row.start) == (name, 1.0, 7)
    # The match ends with the last word, before any sign after it.
    assert row.end == 7 + len(text.rstrip(".>/"))


def test_whole_notices_and_their_parts_are_told_apart(spark):
    whole = " ".join(license_scan.LICENSE_TEMPLATES["MIT"].split())
    part = whole[: whole.index(" THE SOFTWARE IS PROVIDED")]
    prose = " and so the people of the town went to the river in the morning" * 12
    docs = spark.createDataFrame([(1, f"Hello. {whole}{prose}"), (2, f"Hello. {part}{prose}"), (3, prose)], "doc_id long, text string")
    one, two = license_scan.find_licenses(docs).orderBy("doc_id").collect()
    assert (one.license, one.coverage, one.start, one.end) == ("MIT", 1.0, 7, 6 + len(whole))
    assert (two.license, two.start, two.end) == ("MIT", 7, 6 + len(part)) and 0.5 < two.coverage < 0.7


def test_preference_pairs_share_one_prompt(spark):
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, None, None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Go"), (None, 0, "user", "x")], schema)
    one, two = preference_format.format_preferences(chosen, rejected, ("<", ":", ">")).orderBy("conv_id").collect()
    assert (one.prompt, one.n_shared_turns) == ("<user:Hi>", 1)
    assert [tuple(piece) for piece in one.chosen] == [("<assistant:", False), ("Hello>", True)]
    assert [tuple(piece) for piece in one.rejected] == [("<assistant:", False), ("Go>", True)]
    assert (two.prompt, [p.text for p in two.chosen], two.rejected) == ("", ["<user:", ">"], [])


def test_removed_bytes_equal_brute_force(spark, nothing):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("aab é") for _ in range(n))
    common = letters(180)
    texts = [letters(50) + common[rng.randint(0, 40) :] + letters(90) for _ in range(25)]
    texts += [texts[3], "a" * 400, "b" * 250 + common, None, "", "ab" * 150, common[:99]]
    seen, want = set(), []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = [True] * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, out in zip(data, gone) if not out)
        spans = sum(out and not before for out, before in zip(gone, [False, *gone]))
        want.append((i, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame([(i, text, "s", 0.5) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    assert sorted(map(tuple, repeated_bytes.remove_repeated_bytes(docs).collect())) == want
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_bytes_are_only_removed_where_they_repeat(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", 1000)
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    common = letters(150)
    rows = [(1, common), (None, common + letters(200)), (None, letters(400)), (7, letters(60) + common), (7, letters(300)), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_bytes.remove_repeated_bytes(docs).collect()
    # The row without an id comes first, so the others lose the passage.
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in got) == [(0, 350, 0), (0, 400, 0), (1, 150, 150), (7, 0, 0), (7, 210, 150), (7, 300, 0)]
