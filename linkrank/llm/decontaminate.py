"""Search for benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders.  Every
window of a benchmark item's template is hashed and joined to the windows of the
documents.  Numbers and units may change freely, as equal ones can have different roles.
Along an alignment of an item and a document, a name must be replaced by the same new
name each time, unless most values are unchanged.  Windows without a changed value always
count.  This keeps reworded questions and drops texts that only share a pattern.

A window of many placeholders says little.  It counts if its values are equal, or if the
pattern goes on for some more words.  An item shorter than a window is one window.

Defined results: null and empty texts match nothing.
Repeated items are reported under each of their ids; repeated documents once per doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import materialise, read_table
from linkrank.llm.words import Words, mix, text_groups

WINDOW_WORDS = 8
#: Share of an item's words that must appear in a document.
LEAST_COVERAGE = 0.4
#: A window needs one more word for each placeholder over this number, unless its values are equal.
MOST_SLOTS = 4
#: Other words that a pattern must hold, one less if it is longer than a window.  Shorter items and lists
#: of numbers match by equal values only.
LEAST_PLAIN = 4
#: Share of an alignment's old names that must have one new name.
LEAST_CONSISTENT_PERCENT = 75
#: Benchmark windows searched for in one pass; a larger benchmark takes several passes.
PASS_WINDOWS = 2_000_000

#: Units of measure, money and time that may follow a number.
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons pound pounds ounce ounces
ml l litre litres liter liters gallon gallons ms s second seconds minute minutes h hour hours day days week weeks
month months year years dollar dollars euro euros cent cents percent meter meters metre metres gram grams""".split()

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMBER, _UNIT, _NAME = (np.uint64(n) for n in (11, 12, 13))


def _hashes_of(words: list[str]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    return np.sort(Words(data, np.array([0, len(data)]), _BETWEEN).hashes)


_UNIT_HASHES = _hashes_of(UNITS)


class Templates:
    """Template words of a group of texts: ``hashes`` with placeholders, ``values`` without."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        padded = np.concatenate(([10, 10], data, [10]))
        # A point or comma between digits belongs to the number.
        inner = np.isin(data, (44, 46)) & _DIGIT[padded[1:-2]] & _DIGIT[padded[3:]]
        words = Words(np.where(inner, np.uint8(48), data), offsets, _BETWEEN)
        self.bounds, self.values, starts = words.bounds, words.hashes, words.starts
        number = _DIGIT[data[starts]]
        unit = np.zeros(len(starts), bool)
        at = np.minimum(np.searchsorted(_UNIT_HASHES, self.values), len(_UNIT_HASHES) - 1)
        unit[1:] = number[:-1] & (_UNIT_HASHES[at] == self.values)[1:]
        first, second = data[starts], padded[np.minimum(starts + 3, len(padded) - 1)]
        capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
        before, earlier = padded[starts + 1], padded[starts]
        opening = (before == 10) | np.isin(before, (33, 46, 63)) | (before == 32) & np.isin(earlier, (10, 33, 46, 58, 63))
        opening[self.bounds[:-1][self.bounds[:-1] < len(starts)]] = True
        name = capital & ~opening
        self.slots, self.names = number | unit | name, name & ~number & ~unit
        self.hashes = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], self.values)


def _runs(hashes: np.ndarray, at: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``length`` words from each place of ``at`` on."""
    total = np.full(len(at), length + seed, np.uint64)
    for k in range(length):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[at + k]
    return mix(total)


def _candidates(t: Templates, size: int, short: list[int] | None) -> Iterator[tuple[np.ndarray, np.ndarray, int, bool]]:
    """Yield places, hashes, length and whether placeholders are hashed, for all windows of a group of texts.

    ``short`` has the lengths of short items to look for; None takes the texts for items.
    """
    words = np.repeat(np.diff(t.bounds), np.diff(t.bounds))
    left = np.repeat(t.bounds[1:], np.diff(t.bounds)) - np.arange(len(t.hashes))
    before = np.concatenate(([0], np.cumsum(t.slots)))
    for length in [*(range(1, size) if short is None else short), size]:
        whole = short is None and length < size
        at = np.flatnonzero((left == length) & (words == length) if whole else left >= length)
        yield at, _runs(t.values, at, length, seed=1 << 32), length, False
        slots = before[at + length] - before[at]
        plain = at[(length - slots >= LEAST_PLAIN) & (slots <= MOST_SLOTS)]
        yield plain, _runs(t.hashes, plain, length), length, True
    for extra in range(1, size - MOST_SLOTS + 1):
        longer = size + extra
        own = at[(slots == MOST_SLOTS + extra) & (left[at] >= longer)]
        own = own[longer - before[own + longer] + before[own] >= LEAST_PLAIN - 1]
        yield own, _runs(t.hashes, own, longer), longer, True


def _find_windows(wanted, size: int, short: list[int] | None = None):
    """Windows of (id, text) rows: all, or those whose hash is in the broadcast sorted array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_groups(batch.column(1)):
                t = Templates(data, offsets)
                # The last bit of a value tells names from numbers and units.
                marked = (t.values & ~np.uint64(1) | t.names).view(np.int64)
                for at, runs, length, pattern in _candidates(t, size, short):
                    if wanted is not None:
                        among = wanted.value
                        good = among[np.minimum(np.searchsorted(among, runs), len(among) - 1)] == runs
                        at, runs = at[good], runs[good]
                    if not len(at):
                        continue
                    text = np.searchsorted(t.bounds, at, "right") - 1
                    values = [marked[i : i + length][t.slots[i : i + length]] if pattern else marked[:0] for i in at]
                    columns = [
                        batch.column(0).take(pa.array(first + text)),
                        pa.array(runs.view(np.int64)),
                        pa.array(at - t.bounds[text], pa.int64()),
                        pa.array(np.full(len(at), length), pa.int64()),
                        pa.array(values, pa.list_(pa.int64())),
                        pa.array(np.diff(t.bounds)[text], pa.int64()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "window", "at", "length", "slots", "n_words"])

    return run


_WINDOWS = "id long, window long, at long, length long, slots array<long>, n_words long"


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, coverage: float = LEAST_COVERAGE
) -> DataFrame:
    """Return doc_id, item_id, coverage, changed_slots and start_word of every item found in a document.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``changed_slots`` counts the
    numbers, names and units that differ from the benchmark; 0 means a plain copy.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    items = materialise(items.mapInArrow(_find_windows(None, size), _WINDOWS), "benchmark-windows")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    passes = -(-items.count() // PASS_WINDOWS)
    short = sorted(row.n_words for row in items.where(F.col("n_words") < size).select("n_words").distinct().collect())
    found = spark.createDataFrame([], _WINDOWS)
    for number in range(passes):
        part = items.select("window").distinct().where(F.pmod("window", F.lit(passes)) == number)
        wanted = np.sort(np.array([row.window for row in part.collect()], np.int64).view(np.uint64))
        if len(wanted):
            shared = spark.sparkContext.broadcast(wanted)
            found = found.union(texts.mapInArrow(_find_windows(shared, size, short), _WINDOWS))
    found = found.withColumnRenamed("slots", "new_slots").select("id", "window", F.col("at").alias("doc_at"), "new_slots")
    known = items.select(F.col("id").alias("item_id"), "window", "at", "length", "slots", "n_words")
    both = found.join(known, "window").select(
        F.col("id").alias("doc_id"), "item_id", "n_words", "at", "length", (F.col("doc_at") - F.col("at")).alias("shift"),
        F.arrays_zip(F.col("slots").alias("old"), F.col("new_slots").alias("new")).alias("values"),
    )
    place = F.struct("at", "length", F.exists("values", lambda v: v["old"] != v["new"]).alias("changed"))
    # An alignment has at most two rows for each window of the item.
    lined_up = both.groupBy("doc_id", "item_id", "n_words", "shift").agg(
        F.collect_set(place).alias("places"), F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")
    )
    changed = F.size(F.filter("values", lambda v: v["old"] != v["new"]))
    names = F.filter("values", lambda v: v["old"].bitwiseAND(F.lit(1)) == 1)
    old_names = F.size(F.array_distinct(F.transform(names, lambda v: v["old"])))
    consistent = (old_names * 100 >= LEAST_CONSISTENT_PERCENT * F.size(names)) | (2 * changed <= F.size("values"))
    counted = F.filter("places", lambda p: F.col("consistent") | ~p["changed"])
    covered = F.array_distinct(F.flatten(F.transform(counted, lambda p: F.sequence(p["at"], p["at"] + p["length"] - 1))))
    lined_up = lined_up.withColumn("consistent", consistent)
    lined_up = lined_up.select("doc_id", "item_id", "n_words", covered.alias("covered"), changed.alias("changed"), F.greatest("shift", F.lit(0)).alias("shift"))
    lined_up = lined_up.where(F.size("covered") > 0)
    # Words may be missing or added inside a copy, so its parts can lie on several alignments.
    whole = lined_up.groupBy("doc_id", "item_id", "n_words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).alias("words"),
        F.max("changed").alias("changed_slots"), F.min("shift").alias("start_word"),
    )
    whole = whole.withColumn("coverage", F.col("words") / F.col("n_words")).where(F.col("coverage") >= coverage)
    return whole.groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.min("changed_slots").alias("changed_slots"), F.min("start_word").alias("start_word"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in each document."""
    return find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
