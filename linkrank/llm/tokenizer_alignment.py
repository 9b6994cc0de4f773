"""How the tokens of two tokenizers line up in the texts of a corpus.

Both tokenizers cut the same bytes.  Where both end a token, the tokens so far form a
group; two tokens are linked where their bytes overlap.  How many documents link two
token ids tells which id of the second tokenizer usually stands for one of the first.

Equal texts are brought together by a shuffle on the full text.  Each distinct text is
encoded and aligned once, its links count as often as the text occurs, and its measures
are joined back to the documents.

Defined results: null and empty texts, and texts that a tokenizer does not give back byte
for byte, have no tokens, groups or links.  Rows without an id or with a repeated one get
a result row each.  Columns other than doc_id and text are ignored.  A single text needs
about 300 times its size in memory while it is aligned.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import materialise, read_file, read_table, release

#: The words that the byte-level tokenizer encodes one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Linked id pairs that are broadcast at once; a pair takes about 40 bytes.
PAIRS_AT_ONCE = 4_000_000
BATCH_CHARS = 1_000_000

COUNTED = ["n_a", "n_b", "n_groups", "n_links"]


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in own]
    return {chr(byte): byte for byte in own} | {chr(256 + n): byte for n, byte in enumerate(others)}


class BytePairs:
    """A byte-level BPE tokenizer, from its JSON definition.  Special tokens are plain text to it."""

    def __init__(self, definition: bytes):
        read = json.loads(definition)
        alphabet, special = byte_alphabet(), {token["id"] for token in read["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in word): n for word, n in read["model"]["vocab"].items() if n not in special}
        merged = [m if isinstance(m, str) else " ".join(m) for m in read["model"]["merges"]]
        order = [ranks[bytes(alphabet[c] for c in pair if c != " ")] for pair in merged]
        if order != sorted(order) or read["normalizer"] is not None or read["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE definition with ids in merge order")
        self.encoding = tiktoken.Encoding("byte-pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (1 + max(ranks.values()))
        for token, n in ranks.items():
            self.tokens[n] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A SentencePiece tokenizer, from its model; it puts a space before each text itself."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.tokens = [self._bytes(n) for n in range(self.processor.vocab_size())]

    def _bytes(self, n: int) -> bytes:
        piece = self.processor.id_to_piece(n)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(n) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)


class Aligner:
    """Aligns the tokens of a text by both tokenizers."""

    def __init__(self, definition: bytes, model: bytes):
        self.sides = [BytePairs(definition), Pieces(model)]
        self.lengths = [np.array([len(token) for token in side.tokens]) for side in self.sides]
        self.names = [[str(n) for n in range(len(side.tokens))] for side in self.sides]

    def align(self, texts: list[str]) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """Counts, groups as ``a1,a2|b1;a3|b2``, distinct linked pairs and how often each is linked."""
        for text, a, b in zip(texts, *(side.encode(texts) for side in self.sides)):
            wanted = b" " + text.encode()
            if not text or any(b"".join(map(side.tokens.__getitem__, ids)) != wanted for side, ids in zip(self.sides, (a, b))):
                yield [0, 0, 0, 0], "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            ids = [np.array(x) for x in (a, b)]
            ends = [np.cumsum(length[x]) for length, x in zip(self.lengths, ids)]
            # Each stretch between neighbouring ends lies in one token of either side.
            stretches = np.union1d(*ends)
            at = [np.searchsorted(end, stretches) for end in ends]
            pairs, times = np.unique(ids[0][at[0]] * len(self.names[1]) + ids[1][at[1]], return_counts=True)
            shared = (ends[0][at[0]] == stretches) & (ends[1][at[1]] == stretches)
            cuts = [(x[shared] + 1).tolist() for x in at]
            named = [list(map(names.__getitem__, x)) for names, x in zip(self.names, (a, b))]
            groups, i, j = [], 0, 0
            for k, m in zip(*cuts):
                groups.append(f"{named[0][i]}|{named[1][j]}" if k - i == m - j == 1 else f"{','.join(named[0][i:k])}|{','.join(named[1][j:m])}")
                i, j = k, m
            yield [len(a), len(b), len(groups), len(stretches)], ";".join(groups), pairs, times


_aligners: dict[str, Aligner] = {}


def align_distinct_texts(docs: DataFrame, definition: bytes, model: bytes, digests_only: bool = False) -> DataFrame:
    """Align every distinct text of (doc_id, text) once.

    Returns content (SHA-256 of the text), copies, the counts, the groups or their digest, and
    the distinct linked id pairs, numbered ``first id * size of the second vocabulary + second id``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, model))
    version = hashlib.sha256(definition + model).hexdigest()
    texts = docs.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    texts = texts.select(F.unhex(F.sha2("text", 256)).alias("content"), "copies", "text")
    columns = ["content", "copies", *COUNTED, "groups", "pairs", "times"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _aligners:
            _aligners.clear()
            _aligners[version] = Aligner(*shared.value)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            borders = np.flatnonzero(np.diff(np.cumsum([0, *map(len, texts)]) // BATCH_CHARS)) + 1
            for first, last in zip([0, *borders], [*borders, len(texts)]):
                if first == last:
                    continue
                counts, groups, pairs, times = zip(*_aligners[version].align(texts[first:last]))
                ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), t)) for x, t in ((pairs, pa.int64()), (times, pa.int32()))]
                if digests_only:
                    groups = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]
                part = batch.slice(first, last - first)
                numbers = [pa.array(x, pa.int64()) for x in zip(*counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *numbers, pa.array(groups), *lists], names=columns)

    kinds = ["binary", "long", *["long"] * len(COUNTED), "string", "array<long>", "array<int>"]
    return texts.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in zip(columns, kinds)))


def pair_counts(aligned: DataFrame, second_size: int) -> DataFrame:
    """pair, n_documents that link it, and whether no pair of its first id stands in more."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("n_documents"))
    counts = materialise(counts.withColumn("first_id", F.expr(f"pair div {second_size}")), "pair-counts")
    # One row for each id of the vocabulary at most.
    highest = F.broadcast(counts.groupBy("first_id").agg(F.max("n_documents").alias("highest")))
    found = materialise(counts.join(highest, "first_id").select("pair", "n_documents", (F.col("n_documents") == F.col("highest")).alias("best")), "best-pairs")
    release(counts)
    return found


def align_tokenizers(docs: DataFrame, definition: bytes, model: bytes, digests_only: bool = False) -> DataFrame:
    """Return for every row of (doc_id, text) how its tokens by both tokenizers line up.

    n_a and n_b tokens, n_groups, n_links, n_best (links to the usual partner of their first
    id in the corpus), count_sum (over the links, how many documents hold their pair), and
    the groups, or with ``digests_only`` groups_sha256.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    second_size = sentencepiece.SentencePieceProcessor(model_proto=model).vocab_size()
    aligned = materialise(align_distinct_texts(docs, definition, model, digests_only), "aligned-texts")
    counts = pair_counts(aligned, second_size)

    links = aligned.select("content", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select("content", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    # More pairs than fit a broadcast are handled in slices, each with a pass over the links.
    slices = -(-counts.count() // PAIRS_AT_ONCE) or 1
    sums = []
    for k in range(slices):
        part = F.broadcast(counts.where(F.pmod(F.xxhash64("pair"), F.lit(slices)) == k))
        joined = links.join(part, "pair").groupBy("content")
        sums.append(joined.agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("n_documents") * F.col("times")).alias("count_sum")))
        sums[k] = materialise(sums[k], "link-sums")
    total = sums[0]
    for part in sums[1:]:
        total = total.union(part)
    total = total.groupBy("content").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    groups = "groups_sha256" if digests_only else "groups"
    measures = aligned.select("content", *COUNTED, F.col("groups").alias(groups)).join(total, "content", "left")
    measures = materialise(measures, "measures")
    release(aligned, counts, *sums)
    found = docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("content")).join(measures, "content", "left")
    numbers = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in [*COUNTED, "n_best", "count_sum"]]
    return found.select("doc_id", *numbers, F.coalesce(groups, F.lit("")).alias(groups))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut the documents, with digests of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(read_table(spark, tables_dir, "documents"), *(read_file(spark, path) for path in paths), digests_only=True)
