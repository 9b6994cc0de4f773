"""Token counts of texts, kept in a cache keyed by what the text and the tokenizer are.

Counting is the slow part, and corpora repeat texts within and between runs.
The cache is a Parquet folder of (content digest, tokenizer digest, count).  A run
joins its texts to it, encodes one text for each digest that is missing, and
appends the new counts.

Null and empty texts have no tokens.  Repeated rows get one result row each.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.corpus import materialise, read_table
from linkrank.session import scratch_path

CACHE_SCHEMA = "content binary, tokenizer string, n_tokens long"

#: Distinct words whose token count a worker keeps; the store starts anew when it is full.
KEPT_WORDS = 1_000_000

_SPACES = str.maketrans("\t\n\v\f\r", "     ")


class WordCounts(dict):
    """Token count of each word between ASCII white space, by the given tokenizer.

    The tokenizer drops white space before it looks for tokens, so the count of a
    text is the sum over its words.
    """

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def count_batch(self, texts: list[str]) -> list[int]:
        if len(self) > KEPT_WORDS:
            self.clear()
        split = [text.translate(_SPACES).split(" ") for text in texts]
        missing = list({word for words in split for word in words if word not in self})
        found = self.tokenizer.encode_batch_fast(missing, add_special_tokens=False)
        self.update(zip(missing, map(len, found)))
        return [sum(map(self.__getitem__, words)) for words in split]


_counters: dict[str, WordCounts] = {}


def _read_definition(spark: SparkSession, path: str) -> str:
    if "://" in path:
        return spark.read.text(path, wholetext=True).first().value
    with open(path, encoding="utf-8") as file:
        return file.read()


def content_digest(text: F.Column) -> F.Column:
    """SHA-256 of a text whose runs of ASCII white space count as one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " "), 256))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str, max_tokens: int = 2048) -> DataFrame:
    """Return doc_id, n_bytes, n_tokens and over_limit for every row of (doc_id, text).

    ``tokenizer_path`` names a tokenizer definition that splits at white space.
    ``cache_path`` is created on first use; it may serve several tokenizers.
    """
    spark = docs.sparkSession
    definition = _read_definition(spark, tokenizer_path)
    version = hashlib.sha256(f"{tokenizers.__version__}\0{definition}".encode()).hexdigest()
    shared = spark.sparkContext.broadcast(definition)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = rows.withColumn("content", content_digest(F.col("text")))
    keyed = materialise(
        rows.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "content"),
        "content-digests",
    )
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache_path)

    def cached() -> DataFrame:
        kept = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        return kept.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if version not in _counters:
            _counters.clear()
            _counters[version] = WordCounts(shared.value)
        counter = _counters[version]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                counts = counter.count_batch([text or "" for text in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([version] * len(part)), pa.array(counts, pa.int64())],
                    names=["content", "tokenizer", "n_tokens"],
                )

    # One row stands for all rows of a digest; it is found again by its id and digest.
    chosen = keyed.groupBy("content").agg(F.min("doc_id").alias("chosen_id")).join(cached(), "content", "left_anti")
    chosen = chosen.withColumnRenamed("content", "chosen_content")
    same = (F.col("content") == F.col("chosen_content")) & F.col("doc_id").eqNullSafe(F.col("chosen_id"))
    rows.join(chosen, same, "left_semi").select("content", "text").mapInArrow(run, CACHE_SCHEMA).write.mode(
        "append"
    ).parquet(cache_path)

    counted = keyed.join(cached(), "content")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, cache_path: str | None = None
) -> DataFrame:
    """Token count of every document; without a cache folder the cache serves this run alone."""
    return count_tokens(
        read_table(spark, tables_dir, "documents"),
        tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        cache_path or scratch_path(spark, "token-counts"),
    )
