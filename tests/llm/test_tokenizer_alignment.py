"""Tokenizer alignment against a plain version on top of the tokenizers' own libraries; all texts are made up."""

import os
import random
from collections import Counter

import sentencepiece
import tokenizers
from linkrank.llm import tokenizer_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, content string, pair int"


def corpus():
    rng = random.Random(5)
    words = "it's We'LL naïve 漢字 mißt <|endoftext|> <s> <0x41> 3,141.59 кот   end.\n\n a\tb ﬁne é 🙂 the running of tokens".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    return [*texts, None, "", " ", "  two  spaces  ", "▁ underlined", "x" * 5000, "\x00", "\r\n", texts[0], texts[0]]


def plain_alignment(texts):
    first = tokenizers.Tokenizer.from_file(PATHS[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    alphabet = ta.byte_alphabet()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        x = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        y = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(x) == b"".join(y) == b" " + text.encode():
            found.append(([], [], [], []))
            continue
        spans = [[(sum(map(len, side[:k])), sum(map(len, side[: k + 1]))) for k in range(len(side))] for side in (x, y)]
        links = [(i, j) for i, p in zip(a, spans[0]) for j, q in zip(b, spans[1]) if p[0] < q[1] and q[0] < p[1]]
        cuts = sorted({end for _, end in spans[0]} & {end for _, end in spans[1]})
        groups = []
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s in zip(ids, side) if low <= s[0] < high) for ids, side in zip((a, b), spans)))
        found.append((a, b, groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    highest = {i: max(n for (k, _), n in counts.items() if k == i) for i, _ in counts}
    return [
        (len(a), len(b), len(groups), len(links), sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links), ";".join(groups))
        for a, b, groups, links in found
    ]


def test_alignment_equals_a_plain_version(spark, monkeypatch):
    texts = corpus()
    files = [ta.read_file(spark, path) for path in PATHS]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    want = [(i, *row) for i, row in enumerate(plain_alignment(texts))]
    assert sum(row[1] > 0 for row in want) > 50
    assert sorted(map(tuple, ta.align_tokenizers(docs, *files).collect())) == want
    # Pairs counted in several slices, and texts encoded in small batches, give the same.
    monkeypatch.setattr(ta, "PAIRS_AT_ONCE", 100)
    assert sorted(map(tuple, ta.align_tokenizers(docs, *files).collect())) == want


def test_missing_ids_and_an_empty_table(spark):
    files = [ta.read_file(spark, path) for path in PATHS]
    docs = spark.createDataFrame([(None, "a b", "", 0), (1, "a b", "", 0), (1, None, "", 0)], SCHEMA)
    got = sorted((tuple(r)[:5] for r in ta.align_tokenizers(docs, *files, digests_only=True).collect()), key=str)
    assert got == [(1, 0, 0, 0, 0), (1, 2, 2, 2, 2), (None, 2, 2, 2, 2)]
    assert ta.align_tokenizers(docs.limit(0), *files).count() == 0
