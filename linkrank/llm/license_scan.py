"""Search for licence texts in documents, by fingerprints first and alignment second.

Each template is cut into runs of three words; winnowing keeps the smallest hash of
every few neighbours.  An inverted index leads from these fingerprints to templates.
Where a document holds one, its words are aligned with the template's in a band around
the fingerprint's diagonal.  The result tells how much of the template was matched
and where it stands.  A long passage of a notice is reported too, with its smaller share.
Where matches of several templates overlap, the one with most matched words stands for the place.

Defined results: null and empty texts match nothing.  A licence that stands in a document
several times is reported each time.  Repeated rows are reported alike.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import read_table
from linkrank.llm.license_templates import LICENSE_TEMPLATES
from linkrank.llm.words import Words, text_groups, windows

GRAM_WORDS = 3
WINNOW_GRAMS = 4
#: Words by which document and template may be out of step.
BAND = 12
LEAST_COVERAGE = 0.8
#: Matched words from which on a passage of a longer template is reported; different notices share up to 22.
PART_WORDS = 25

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def winnow(grams: np.ndarray, window: int = WINNOW_GRAMS) -> list[int]:
    """Places of the smallest hash of every ``window`` neighbours, the last one if several are equal."""
    chosen = {}
    for start in range(max(1, len(grams) - window + 1)):
        part = grams[start : start + window]
        if len(part):
            chosen[start + len(part) - 1 - int(part[::-1].argmin())] = None
    return list(chosen)


def align(template: list[int], text: list[int], band: int = BAND) -> tuple[int, int, int]:
    """Most template words matched in order inside the text, and the span of text words they cover.

    ``text`` begins ``band`` words before the template's expected start.  Word i of the template
    may match word i to i + 2 * band of the text.  Of equal matches the shortest span wins, then the first.
    """
    width = 2 * band + 1
    best = [(0, 0, 0)] * (width + 1)  # matched, minus the length of the span, its end
    for i, word in enumerate(template):
        row = []
        for k in range(width):
            j = i + k
            value = best[k + 1]  # template word left out
            if row:
                value = max(value, row[-1])  # text word left out
            if j < len(text) and text[j] == word:
                matched, length, end = best[k]
                value = max(value, (matched + 1, length - (j + 1 - end) if matched else -1, j + 1))
            row.append(value)
        best = [*row, (0, 0, 0)]
    matched, length, end = max(best, key=lambda found: (found[0], found[1], -found[2]))
    return matched, end + length, end


def align_part(template: list[int], text: list[int], band: int = BAND) -> tuple[int, int, int]:
    """Matched words and span of the passage that template and text share most closely, placed as in :func:`align`.

    A matched word counts for the passage, a word left out on either side against it.
    """
    width = 2 * band + 1
    none = (0, 0, 0, 0)  # score, matched, start, end
    best, top = [none] * (width + 1), none
    for i, word in enumerate(template):
        row, left = [], none
        for k in range(width):
            j = i + k
            value = max(best[k + 1], left)
            value = (value[0] - 1, *value[1:]) if value[0] > 1 else none
            if j < len(text) and text[j] == word:
                score, matched, start, _ = best[k]
                value = max(value, (score + 1, matched + 1, start if score else j, j + 1))
                top = max(top, value, key=lambda found: found[0])
            row.append(value)
            left = value
        best = [*row, none]
    return top[1:]


def without_overlaps(found: list[tuple]) -> list[tuple]:
    """Of matches (row, name, share, start, end, matched words) that share bytes those with most words, in the order of their places."""
    kept: list[tuple] = []
    for match in sorted(found, key=lambda m: (-m[5], m[4] - m[3], m[1])):
        if all(match[4] <= other[3] or other[4] <= match[3] for other in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m[3])


def find_licenses(
    docs: DataFrame, templates: Mapping[str, str] = LICENSE_TEMPLATES, coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """Return doc_id, license, coverage, start and end (UTF-8 bytes) of every licence text found.

    Templates are sent to every task, so they should be a collection of notices, not a corpus.
    """
    words_of, index = {}, {}
    for name, text in templates.items():
        data = np.frombuffer(text.encode(), np.uint8)
        hashes = Words(data, np.array([0, len(data)]), _BETWEEN).hashes
        words_of[name] = hashes.tolist()
        grams = windows(hashes, GRAM_WORDS)
        for at in winnow(grams):
            index.setdefault(int(grams[at]), []).append((name, at))
    shared = docs.sparkSession.sparkContext.broadcast((words_of, index, np.sort(np.array(list(index), np.uint64))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, index, prints = shared.value
        for batch in batches:
            found = []
            for first, data, offsets in text_groups(batch.column(1)):
                words = Words(data, offsets, _BETWEEN)
                grams = windows(words.hashes, GRAM_WORDS)
                if not len(grams) or not len(prints):
                    continue
                hits = np.flatnonzero(prints[np.minimum(np.searchsorted(prints, grams), len(prints) - 1)] == grams)
                done: dict[tuple[int, str], int] = {}  # word up to which a template's matches are reported
                for at in hits.tolist():
                    text = int(np.searchsorted(words.bounds, at, "right")) - 1
                    low, high = int(words.bounds[text]), int(words.bounds[text + 1])
                    if at + GRAM_WORDS > high:
                        continue
                    for name, place in index[int(grams[at])]:
                        if done.get((text, name), -1) > at:
                            continue
                        template, begin = words_of[name], at - place - BAND
                        free = max(begin, low, done.get((text, name), 0))
                        part = words.hashes[free : min(begin + len(template) + 2 * BAND, high)].tolist()
                        matched, start, end = align(template, [-1] * (free - begin) + part)
                        whole = matched >= coverage * len(template)
                        if not whole and matched >= PART_WORDS:
                            matched, start, end = align_part(template, [-1] * (free - begin) + part)
                        if whole or matched >= PART_WORDS:
                            a, b = begin + start, begin + end
                            done[text, name] = b
                            shift = offsets[text]
                            found.append((first + text, name, matched / len(template), int(words.starts[a] - shift), int(words.ends[b - 1] - shift), matched))
            found = [match for _, own in groupby(found, key=lambda m: m[0]) for match in without_overlaps(list(own))]
            found = [match[:5] for match in found]
            rows, *rest = zip(*found) if found else ((),) * 5
            columns = [batch.column(0).take(pa.array(rows, pa.int64()))]
            columns += [pa.array(x, kind) for x, kind in zip(rest, (pa.string(), pa.float64(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "license", "coverage", "start", "end"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts found in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
