"""Toxicity scores that see through disguised spelling.

Disguised words ("1d10t", "i d i o t", "id iot", "ïdiooot") are treated as noisy readings of
plain ones.  Every character opens the letters that it may stand for, a space may end a
word or only break it up, and a Viterbi search picks the likeliest spelling under a character
model of the whole corpus.  A logistic model then scores a text by the restored words that it contains.

Spaces are put to the search where the pieces of text between them, taken together, may
spell a word that the model knows; all other words are searched one by one.

Defined results: a null or empty text has no words and gets the score of the model's
bias alone.  Without labelled rows every score is 0.  Repeated rows score alike.
"""

from __future__ import annotations

import math
import re
import unicodedata
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import materialise, read_table, release
from linkrank.llm.words import text_groups

#: Letters that digits and signs stand for in disguised words.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
#: Signs put between letters to break a word up.
BREAKS = ".-_*~'’·"

#: Labelled rows that the word weights are fitted on at most; the rows are chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: A word is used when it is this many standard errors more common in one class than in the other.
LEAST_Z = 2.5
KEPT_WORDS = 1_000_000

_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»“”„’¿¡…"
_REPEATED = re.compile(r"(.)\1\1")
_A = 27  # letters and the border that stands for everything else

#: Accented letters and the plain ones under them.
PLAIN = {c: base for c in map(chr, range(0xDF, 0x180)) if "a" <= (base := unicodedata.normalize("NFD", c)[0]) <= "z"}
_FOLD = str.maketrans(PLAIN)
#: Letters as the character model counts them.
_SOUNDS = PLAIN | {"ß": "s"}
#: One letter for all that a sign may stand for, to look words up whatever their disguise.
_LOOSE = str.maketrans(PLAIN | {sign: letters[0] for sign, letters in STANDS_FOR.items()} | {"l": "i"} | dict.fromkeys(BREAKS + _EDGES.translate(str.maketrans("", "", "".join(STANDS_FOR)))))


def character_model(texts: DataFrame) -> np.ndarray:
    """Log probability of each letter after the two before it, counted over every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter = np.zeros(256, np.int32)
        letter[97:123] = letter[65:91] = np.arange(1, _A)
        # The accented letters of western languages are two bytes, the first of them 0xC3.
        accented = np.zeros(256, np.int32)
        for n in range(0x80, 0xC0):
            accented[n] = ord(_SOUNDS.get(chr(n + 0x40).lower(), "`")) - 96
        total = np.zeros(_A**3, np.int64)
        for batch in batches:
            for _, data, _ in text_groups(batch.column(0)):
                second = np.zeros(len(data), bool)
                second[1:] = data[:-1] == 0xC3
                c = np.where(second, accented[data], letter[data])[data != 0xC3]
                total += np.bincount((c[:-2] * _A + c[1:-1]) * _A + c[2:], minlength=_A**3) if len(c) > 2 else 0
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["triple", "n"])

    rows = texts.mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.full(_A**3, 0.1)
    for row in rows:  # 27 ** 3 rows at most
        counts[row.triple] += row.n
    counts = counts.reshape(_A, _A, _A)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Finds the likeliest plain spelling of disguised words."""

    def __init__(self, model: np.ndarray):
        self.model = model.tolist()

    def disguised(self, word: str) -> bool:
        """Letters mixed with stand-ins or breaks, or a letter three times running."""
        if word.isalpha():
            return bool(_REPEATED.search(word))
        return any(c.isalpha() for c in word) and all(c.isalpha() or c in STANDS_FOR or c in BREAKS for c in word)

    def restore(self, text: str) -> str:
        """Viterbi search over the letters that each character may stand for.

        A state is the last two letters.  A sign that breaks a word up may vanish, and so may a space
        or a letter that repeats the one before it; repeats are free only if the text has such a run.
        Letters outside the model stay as they are and count as a border.
        """
        repeats = bool(_REPEATED.search(text))
        best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for c in text:
            letters = STANDS_FOR.get(c, "" if c in BREAKS else c)
            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (score, found) in best.items():
                options = [((a, b), score, found)] if c == " " or not letters else []
                for x in letters:
                    n = ord(_SOUNDS.get(x, x)) - 96
                    n = n if 0 < n < _A else 0
                    options.append(((b, n), score + self.model[a][b][n], found + x))
                if repeats and found and found[-1] in letters:
                    options.append(((a, b), score - 1.0, found))
                for state, value, reading in options:
                    if state not in step or value > step[state][0]:
                        step[state] = value, reading
            best = step
        return max((score + self.model[a][b][0], found) for (a, b), (score, found) in best.items())[1]


class LooseForms(dict):
    """Each piece of text with one letter for all that its signs may stand for."""

    def __missing__(self, piece: str) -> str:
        self[piece] = found = piece.lstrip("(").translate(_LOOSE)
        return found


class WordFinder(dict):
    """Plain words behind each piece of text between white space, as a tuple.

    With ``only``, other words are left out, and these are also found where spaces break them up.
    """

    def __init__(self, model: np.ndarray, only: Iterable[str] | None = None):
        self.restorer, self.only = Restorer(model), None if only is None else frozenset(only)
        self.loose = LooseForms()
        self.known = ahocorasick.Automaton()
        for word in self.only or ():
            if len(plain := word.translate(_LOOSE)) > 1:
                self.known.add_word(plain, len(plain))
        self.known.make_automaton()

    def __missing__(self, piece: str) -> tuple[str, ...]:
        core = piece.strip(BREAKS)
        if core.isascii() and core.isalpha() and not _REPEATED.search(core):
            self[piece] = found = (core,) if self.only is None or core in self.only else ()
            return found
        words = {piece.strip(_EDGES)}
        for word in {piece, *words}:
            if self.restorer.disguised(word):
                words.add(self.restorer.restore(word))
        words.update([word.translate(_FOLD) for word in words])
        words.discard("")
        self[piece] = found = tuple(words if self.only is None else words & self.only)
        return found

    def broken_up(self, pieces: list[str]) -> set[str]:
        """Known words that several neighbouring pieces spell together."""
        loose = list(map(self.loose.__getitem__, pieces))
        ends = list(accumulate(map(len, loose)))
        borders, words = {0, *ends}, set()
        for last, length in self.known.iter("".join(loose)):
            if last + 1 in borders and last + 1 - length in borders:
                first, end = bisect_left(ends, last + 2 - length), bisect_left(ends, last + 1)
                if first < end:
                    for word in self.restorer.restore(" ".join(pieces[first : end + 1]).strip(_EDGES)).split(" "):
                        words.update({word, word.translate(_FOLD)})
        return words & self.only

    def words(self, text: str) -> set[str]:
        if len(self) > KEPT_WORDS:
            self.clear()
            self.loose.clear()
        pieces = text.lower().split()
        found = {word for found in map(self.__getitem__, set(pieces)) if found for word in found}
        return found | self.broken_up(pieces) if self.only else found


def fit_weights(rows: list[tuple[int, list[int]]], words: int) -> tuple[float, np.ndarray]:
    """Bias and word weights of a ridge logistic model, by gradient steps over the sampled rows."""
    labels = np.array([label for label, _ in rows], float)
    row = np.repeat(np.arange(len(rows)), [len(found) for _, found in rows])
    column = np.array([w for _, found in rows for w in found], np.int64)
    share = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    bias, weights = math.log(share / (1 - share)), np.zeros(words)
    rate = 4.0 / (1 + np.bincount(column, minlength=words))
    for _ in range(300):
        z = bias + np.bincount(row, weights[column], len(rows))
        error = labels - 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        bias += 2.0 * error.mean()
        weights += 0.5 * rate * (np.bincount(column, error[row], words) - 0.02 * weights)
    return bias, weights


def held_out(doc_id: F.Column) -> F.Column:
    """Rows that no model is fitted on: a fifth of all ids, by checksum."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str | None = None) -> DataFrame:
    """Return doc_id, held_out, score and predicted for every row of (doc_id, text).

    ``key`` names a whole-number column of ``docs`` to return too, which tells rows with the same id apart.

    ``labels`` has doc_id and toxic (0 or 1).  Rows that :func:`held_out` names, and
    rows without a label, are never learned from.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = spark.sparkContext.broadcast(character_model(texts.select("text")))

    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    known = known.where("doc_id is not null and toxic in (0, 1)").where(~held_out(F.col("doc_id")))
    chosen = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")

    def find_words(only: list[str] | None = None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = WordFinder(model.value, only)
            for batch in batches:
                found = [sorted(finder.words(text or "")) for text in batch.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["toxic", "words"])

        return training.mapInArrow(run, "toxic int, words array<string>")

    training = materialise(texts.join(F.broadcast(chosen.limit(TRAINING_ROWS)), "doc_id").select("toxic", "text"), "toxicity-rows")
    rows, toxic = training.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    bias, weights = -math.inf, {}
    if rows:
        a, b = (F.col("hits") + 0.5) / (toxic + 1), (F.col("n") - F.col("hits") + 0.5) / (rows - toxic + 1)
        error = F.sqrt(1 / (F.col("hits") + 0.5) + 1 / (F.col("n") - F.col("hits") + 0.5))
        by_word = find_words().select("toxic", F.explode("words").alias("word")).groupBy("word")
        telling = by_word.agg(F.sum("toxic").alias("hits"), F.count("*").alias("n"))
        words = [row.word for row in telling.where(F.abs(F.log(a / b)) / error >= LEAST_Z).select("word").orderBy("word").collect()]
        numbers = {word: i for i, word in enumerate(words)}
        bias, fitted = fit_weights([(label, [numbers[w] for w in own]) for label, own in find_words(words).collect()], len(words))
        weights = dict(zip(words, fitted.tolist()))
    release(training)
    fitted_model = spark.sparkContext.broadcast((bias, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = fitted_model.value
        finder = WordFinder(model.value, weights)
        for batch in batches:
            scores = []
            for text in batch.column(1):
                z = bias + sum(map(weights.__getitem__, sorted(finder.words(text.as_py() or ""))))
                scores.append(1 / (1 + math.exp(-z)) if z > -700 else 0.0)
            columns = [batch.column(0), pa.array(scores, pa.float64()), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", *keys])

    keys = [key] if key else []
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *[F.col(name).cast("long") for name in keys])
    scored = rows.mapInArrow(score, ", ".join(["doc_id long", "score double", *[f"{name} long" for name in keys]]))
    return scored.select(
        *keys,
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels table."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
