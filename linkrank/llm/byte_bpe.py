"""Byte-level BPE encoding and decoding of whole corpora by replaying the merges.

Texts repeat their words, so a batch is encoded through its distinct words.
They are laid out side by side, and an inverted index leads from each mergeable
token pair to the positions where it stands.  Merges are then applied in rank
order to all words at once; each one touches only the pairs next to it.

Results match the reference library for the same ranks and split pattern.  Null
and empty texts have no tokens.  Repeated rows are encoded alike, one row each.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_table

#: How texts are split before merging; no merge crosses the border of a match.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Distinct words whose encoding a worker keeps; the store starts anew when it is full.
KEPT_WORDS = 500_000


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a vocabulary file: one base64 token and its rank per line."""
    if "://" in path:
        lines = [row.value.encode() for row in spark.read.text(path).collect()]
    else:
        with open(path, "rb") as file:
            lines = file.read().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


class MergeTable:
    """Which token each pair of neighbouring tokens merges into, for lookups in bulk."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.decimal = [str(rank) for rank in range(len(self.tokens))]
        self.by_decimal = dict(zip(self.decimal, self.tokens))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        splits = [
            (ranks[token[:k]] << 32 | ranks[token[k:]], rank)
            for token, rank in ranks.items()
            for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        self.keys, self.merged = np.array(sorted(splits), np.int64).T.copy()
        # Tokens that can merge on with a better rank than their own: such a merge takes precedence
        # over the remaining places of the merge that made the token.
        self.hasty = np.zeros(len(self.tokens), bool)
        for part in (self.keys >> 32, self.keys & 0xFFFFFFFF):
            self.hasty[part[self.merged <= part]] = True

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, or -1 where the pair does not merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], -1)


def replay_merges(words: list[bytes], table: MergeTable) -> list[list[int]]:
    """Token ids of every word: apply each merge, best rank first, wherever its pair stands."""
    if not words:
        return []
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths  # a border before, between and after the words
    tokens = np.full(int(lengths.sum()) + len(words) + 1, -1, np.int64)
    inside = np.ones(len(tokens), bool)
    inside[0] = inside[starts + lengths] = False
    tokens[inside] = table.single[np.frombuffer(b"".join(words), np.uint8)]
    following, before = np.arange(1, len(tokens) + 1), np.arange(-1, len(tokens) - 1)
    places: dict[int, list[np.ndarray]] = {}
    queue: list[int] = []

    def note(at: np.ndarray, ranks: np.ndarray) -> None:
        """Add places where a pair now stands to the index."""
        at, ranks = at[ranks >= 0], ranks[ranks >= 0]
        if not len(at):
            return
        order = np.argsort(ranks, kind="stable")
        at, ranks = at[order], ranks[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        edges = [0, *cuts.tolist(), len(at)]
        for rank, a, b in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
            if rank not in places:
                places[rank] = []
                heappush(queue, rank)
            places[rank].append(at[a:b])

    note(np.arange(len(tokens) - 1), table.ranks_of(tokens[:-1], tokens[1:]))
    while queue:
        rank = heappop(queue)
        found = places.pop(rank)
        at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
        right = following[at]
        stands = (tokens[at] >= 0) & (right < len(tokens))
        at, right = at[stands], right[stands]
        stands = table.ranks_of(tokens[at], tokens[right]) == rank
        at, right = at[stands], right[stands]
        if not len(at):
            continue
        word = np.searchsorted(starts, at, "right")
        if table.hasty[rank]:  # one place a word at a time
            now = np.concatenate(([True], word[1:] != word[:-1]))
        else:  # of places that share a token, every second one from the left
            chained = np.concatenate(([False], at[1:] == right[:-1]))
            nth = np.arange(len(at))
            now = (nth - np.maximum.accumulate(np.where(chained, 0, nth))) % 2 == 0
        if not now.all():
            note(at[~now], np.full(int((~now).sum()), rank))
            at, right = at[now], right[now]
        after = following[right]
        tokens[at], tokens[right] = rank, -2
        following[at], before[after] = after, at
        left = before[at]
        note(left, table.ranks_of(tokens[left], tokens[at]))
        note(at, table.ranks_of(tokens[at], tokens[after]))
    ids = tokens[tokens >= 0].tolist()
    cuts = np.concatenate(([0], np.cumsum(tokens >= 0)[starts + lengths])).tolist()
    return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


class CorpusEncoder:
    """Encodes batches of texts and keeps what their words encode to, ids as decimals joined by commas."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.table, self.pattern = MergeTable(ranks), regex.compile(pattern)
        self.known: dict[str, str | None] = {}

    def _joined(self, texts: list[str]) -> list[str]:
        """Encode texts through their distinct pieces."""
        split = [self.pattern.findall(text) for text in texts]
        distinct = list({piece: None for pieces in split for piece in pieces})
        ids = replay_merges([piece.encode() for piece in distinct], self.table)
        decimal = self.table.decimal
        joined = {piece: ",".join([decimal[i] for i in own]) for piece, own in zip(distinct, ids)}
        return [",".join([joined[piece] for piece in pieces]) for pieces in split]

    def _learn(self, words: set[str]) -> None:
        """Encode words that begin at a text's start or at a space, and decode them again.

        White space right after that space would match together with it, across
        the word's border; such words get None and their texts are split whole.
        """
        crossing = {word for word in words if word[:1] == " " and (len(word) == 1 or word[1].isspace())}
        self.known.update(dict.fromkeys(crossing))
        plain = list(words - crossing)
        for word, joined in zip(plain, self._joined(plain)):
            decoded = self.decode(joined).decode()
            self.known[word] = joined, word if word == decoded else decoded

    def decode(self, joined: str) -> bytes:
        return b"".join(map(self.table.by_decimal.__getitem__, joined.split(","))) if joined else b""

    def encode_batch(self, texts: list[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of each text as decimals joined by commas, and the bytes they decode to."""
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        split = [_space_words(text) for text in texts]
        missing: set[str] = set()
        for words in split:
            missing.update(itertools.filterfalse(self.known.__contains__, words))
        self._learn(missing)
        for text, words in zip(texts, split):
            found = list(map(self.known.__getitem__, words))
            if None in found:
                joined = self._joined([text])[0]
                yield joined, self.decode(joined)
            else:
                yield ",".join([ids for ids, _ in found]), "".join([part for _, part in found]).encode()


def _space_words(text: str) -> list[str]:
    """Cut a text before every space; joined again, the parts are the text."""
    words = text.replace(" ", "\0 ").split("\0") if "\0" not in text else [" ", text]
    return words if words[0] else words[1:]


_encoders: dict[str, CorpusEncoder] = {}


def _small_batches(texts: pa.Array, limit: int = 8_000_000) -> Iterator[list[str]]:
    group: list[str] = []
    size = 0
    for value in texts:
        group.append(value.as_py() or "")
        size += len(group[-1])
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, digests_only: bool = False) -> DataFrame:
    """Encode every text and decode it again.

    Returns doc_id, n_tokens and either the ids (array) and the decoded text, or,
    with ``digests_only``, the SHA-256 of the ids as decimals joined by commas
    and of the decoded bytes.
    """
    spark = docs.sparkSession
    ranks = read_ranks(spark, ranks_path)
    shared = spark.sparkContext.broadcast(ranks)
    version = hashlib.sha256(repr((sorted(ranks.items()), pattern)).encode()).hexdigest()
    if digests_only:
        schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    else:
        schema = "doc_id long, n_tokens long, ids array<int>, decoded string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if version not in _encoders:
            _encoders.clear()
            _encoders[version] = CorpusEncoder(shared.value, pattern)
        encoder = _encoders[version]
        for batch in batches:
            at = 0
            for texts in _small_batches(batch.column(1)):
                counts, ids, decoded = [], [], []
                for joined, text in encoder.encode_batch(texts):
                    counts.append(joined.count(",") + 1 if joined else 0)
                    if digests_only:
                        ids.append(hashlib.sha256(joined.encode()).hexdigest())
                        decoded.append(hashlib.sha256(text).hexdigest())
                    else:
                        ids.append([int(i) for i in joined.split(",")] if joined else [])
                        decoded.append(text.decode())
                columns = [
                    batch.column(0).slice(at, len(texts)),
                    pa.array(counts, pa.int64()),
                    pa.array(ids, pa.string() if digests_only else pa.list_(pa.int32())),
                    pa.array(decoded, pa.string()),
                ]
                names = [field.split()[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays(columns, names=names)
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def encoded_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(read_table(spark, tables_dir, "documents"), path, digests_only=True)
