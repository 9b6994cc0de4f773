"""Removal of long byte strings that stand earlier in the corpus, found with suffix arrays.

Every 100-byte string is filed under the smallest hash of the short strings inside it,
so equal strings always meet.  Neighbouring strings with the same hash form a block.
Equal blocks settle each other: all but the first go.  Blocks that share a hash but differ
are laid side by side and suffix-sorted in two stages.  Suffixes smaller than their
successor are sorted directly, scans over the first bytes place the rest.  Neighbours
with a common prefix of 100 bytes are repeats.

A null text is empty, and a null doc_id comes before all others.  Rows with the same doc_id
and text count as one place, so they do not remove each other's text; other texts under that
id are places of their own.  All blocks of one hash meet in one task, which sorts the blocks of
a few hashes at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.corpus import broadcast_if_small, materialise, read_table
from linkrank.llm.words import mix, text_groups

LENGTH = 100
GRAM = 16
#: Blocks of whole hashes are sorted together up to about this many bytes.
SORTED_BYTES = 4_000_000

_NO_ID = -(2**63)


def _eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts like them; zeros follow the end."""
    x = np.concatenate((data, np.zeros(LENGTH + 16, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] << np.uint64(8 * step) | x[step:]
    return x


def blocks_of(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every run of 100-byte strings with the same smallest hash inside.

    Returns the hash, the first and last start, and whether the run may hold a string
    twice; then its smallest hash stands in the text again, close by.
    """
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    x = _eight_bytes(data)
    grams = least = mix(x[: len(data) - GRAM + 1] * np.uint64(0x9E3779B97F4A7C15) + x[8 : len(data) - GRAM + 9])
    width, reach = LENGTH - GRAM + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    prints = least[first]
    chosen = np.zeros(1 << 16, bool)
    chosen[(prints & np.uint64(0xFFFF)).astype(np.int64)] = True
    at = np.flatnonzero(chosen[(grams & np.uint64(0xFFFF)).astype(np.int64)])
    order = at[np.argsort(grams[at], kind="stable")]
    close = (grams[order[1:]] == grams[order[:-1]]) & (np.diff(order) <= 2 * width)
    again = np.isin(prints, grams[order[1:][close]]) if close.any() else np.zeros(len(prints), bool)
    return prints, first, np.concatenate((first[1:], [len(least)])) - 1, again


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in the order of their first 100 bytes or more, sorted in two stages."""
    n, x = len(data), _eight_bytes(data)
    change = np.concatenate((data[1:] != data[:-1], [True]))
    turn = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]  # where the run of a byte ends
    direct = np.flatnonzero((turn < n - 1) & (data[np.minimum(turn + 1, n - 1)] > data))

    order, group = direct, np.zeros(len(direct), np.int64)
    tied = np.arange(len(direct))
    for offset in range(0, LENGTH + 8, 8):
        if not len(tied):
            break
        keys = x[order[tied] + offset] if offset else x[order]
        new = np.lexsort((keys, group[tied]))
        order[tied], keys, groups = order[tied][new], keys[new], group[tied][new]
        starts = np.concatenate(([True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])))
        group[tied] = tied[np.maximum.accumulate(np.where(starts, np.arange(len(tied)), 0))]
        alone = starts & np.concatenate((starts[1:], [True]))
        tied = tied[~alone]

    edges = np.searchsorted(data[order], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[data[-1]].append(np.array([n - 1]))
    result = []
    for byte in range(256):
        placed = wave = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        parts = [placed]
        while len(wave):
            wave = wave[wave > 0] - 1
            wave = wave[data[wave] == byte]
            parts.append(wave)
        bucket = np.concatenate([*parts, order[edges[byte] : edges[byte + 1]]])
        result.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[data[before] > byte]
        before = before[np.argsort(data[before], kind="stable")]
        cuts = np.searchsorted(data[before], np.arange(257))
        for later in np.unique(data[before]).tolist():
            waiting[later].append(before[cuts[later] : cuts[later + 1]])
    return np.concatenate(result)


def repeated_starts(data: np.ndarray) -> np.ndarray:
    """Starts of 100-byte strings without a zero byte that also start earlier."""
    order, x = suffix_array(data), _eight_bytes(data)
    same = np.ones(len(order) - 1, bool)
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        same &= x[order[1:] + offset] == x[order[:-1] + offset]
    heads = np.flatnonzero(np.concatenate(([True], ~same)))
    first = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.concatenate((heads, [len(order)]))))
    found = np.sort(order[order != first])
    zeros = np.concatenate(([0], np.cumsum(data == 0)))
    found = found[found + LENGTH <= len(data)]
    return found[zeros[found + LENGTH] == zeros[found]]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, owns = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for first, data, offsets in text_groups(batch.column(2)):
            for t, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
                own = data[a:b]
                prints, starts, lasts, again = blocks_of(own)
                if len(prints):
                    raw = own.tobytes()
                    texts = [int.from_bytes(hashlib.blake2b(raw[i : j + LENGTH], digest_size=8).digest(), "big", signed=True) for i, j in zip(starts.tolist(), lasts.tolist())]
                    columns = [pa.array(prints.view(np.int64)), pa.array(texts, pa.int64()), *[pa.array([keys[first + t]] * len(prints), pa.int64()) for keys in (ids, owns)], pa.array(starts), pa.array(lasts + LENGTH), pa.array(again)]
                    yield pa.RecordBatch.from_arrays(columns, names=["print", "digest", "id", "own", "start", "stop", "again"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ("print", "id", "own", "start", "block")
    schema = pa.schema([(name, pa.binary() if name == "block" else pa.int64()) for name in names])
    for batch in batches:
        rows = []
        for key, own, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            data = (text or "").encode()
            rows += [(span["print"], key, own, span["start"], data[span["start"] : span["stop"]]) for span in spans]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among blocks that come sorted by their hash; equal strings have the same one."""
    # Repeated rows of a document bring the same places; one of each counts.
    found: dict[tuple[int, ...], bytes] = {}
    held, last = 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] != last and held > SORTED_BYTES:
                yield _repeats(found)
                found, held = {}, 0
            last = row[0]
            if row[:4] not in found:
                found[row[:4]] = row[4]
                held += len(row[4])
    if found:
        yield _repeats(found)


def _repeats(found: dict[tuple[int, ...], bytes]) -> pa.RecordBatch:
    """Spans of the blocks, given by (hash, id, text digest, start), that stand in an earlier place too."""
    rows = sorted(((key, own), start, block) for (_, key, own, start), block in found.items())
    # A zero ends each block; zero bytes inside texts read as 255, which UTF-8 never uses.
    data = np.frombuffer(b"".join(block.replace(b"\0", b"\xff") + b"\0" for _, _, block in rows), np.uint8)
    begins = np.cumsum([0, *[len(block) + 1 for _, _, block in rows]])
    found = repeated_starts(data)
    row = np.searchsorted(begins, found, "right") - 1
    start = np.array([start for _, start, _ in rows])[row] + found - begins[row]
    heads = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 1) | (np.diff(row) != 0)))) if len(found) else found
    tails = np.concatenate((heads[1:], [len(found)])) - 1 if len(found) else found
    keys = [pa.array([rows[r][0][k] for r in row[heads].tolist()], pa.int64()) for k in (0, 1)]
    return pa.RecordBatch.from_arrays([*keys, pa.array(start[heads]), pa.array(start[tails] + LENGTH)], names=["id", "own", "start", "stop"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
            data = (text or "").encode()
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *[edge for span in merged for edge in span], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((key, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [()] * 5, kinds)]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of (doc_id, text)."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"))
    texts = texts.withColumn("own", F.xxhash64(F.coalesce("text", F.lit(""))))
    blocks = texts.select("id", "own", "text").mapInArrow(_blocks, "print long, digest long, id long, own long, start long, stop long, again boolean")
    same = Window.partitionBy("print")
    blocks = blocks.withColumn("met", F.col("again") | (F.count("*").over(same) > 1)).where("met").drop("met")
    blocks = materialise(blocks, "shared-blocks")
    place = F.struct("id", "own", "start", "stop")
    firsts = blocks.groupBy("print", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.max("again").alias("again"))
    firsts = materialise(firsts, "first-blocks")
    copies = blocks.join(firsts.where("n > 1").select("print", "digest", "first"), ["print", "digest"])
    copies = copies.where(place != F.col("first")).select("id", "own", "start", "stop")
    differ = firsts.groupBy("print").agg((F.max("again") | (F.min("digest") != F.max("digest"))).alias("differ"))
    spans = firsts.join(differ.where("differ"), "print").select("first.id", "first.own", F.struct("print", "first.start", "first.stop").alias("span"))
    spans = materialise(spans.groupBy("id", "own").agg(F.collect_list("span").alias("spans")), "block-places")
    places = spans.agg(F.coalesce(F.sum(F.size("spans")), F.lit(0))).first()[0]
    cut = texts.join(broadcast_if_small(spans, places), ["id", "own"]).select("id", "own", "text", "spans").mapInArrow(_cut_out, "print long, id long, own long, start long, block binary")
    by_hash = cut.repartition("print").sortWithinPartitions("print")
    gone = copies.union(by_hash.mapInArrow(_sort_suffixes, "id long, own long, start long, stop long")).groupBy("id", "own").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    whole = texts.join(gone, ["id", "own"], "left").select("doc_id", "text", "spans")
    return whole.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, removed bytes and digest of what remains."""
    return remove_repeated_bytes(read_table(spark, tables_dir, "documents"))
