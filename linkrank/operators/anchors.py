"""A search index over link texts: for each word the pages that links with it lead to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import ASCII_WHITESPACE
from .links import latest_per_link, valid_events

INDEX_SCHEMA = "word string, id string, links bigint, rank double"
#: Folders that the words are dealt to; a lookup reads one.
INDEX_BUCKETS = 256


def anchor_words(events: DataFrame) -> DataFrame:
    """``word, id, links``: how many current links lead to a page with a word in their text.

    Words are lower-cased and stand between ASCII white space.  A link counts once however
    often its text repeats the word; links of a page to itself don't count.
    """
    links = latest_per_link(valid_events(events), "anchor").where((F.col("action") == "add") & (F.col("src") != F.col("dst")))
    plain = F.translate(F.lower("anchor"), ASCII_WHITESPACE, " " * len(ASCII_WHITESPACE))
    words = F.array_remove(F.array_distinct(F.split(plain, " ")), "")
    return links.select(F.explode(words).alias("word"), F.col("dst").alias("id")).groupBy("word", "id").agg(F.count("*").alias("links"))


def write_index(words: DataFrame, ranks: DataFrame, path: str) -> None:
    """Write an index with each page's rank, the best pages of a word first.

    Words are dealt to folders by a hash.  Within a folder rows are sorted by word, and a very
    common word is spread over several files.
    """
    rows = words.join(ranks.select("id", "rank"), "id").select("word", "id", "links", "rank")
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("word"), F.lit(INDEX_BUCKETS)).cast("int"))
    order = ["bucket", "word", F.desc("rank"), "id"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{INDEX_SCHEMA}, bucket int").parquet(path)


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """``word, id, links, rank``: the pages of a word, from its own folder of the index alone."""
    wanted = F.lower(F.lit(word))
    bucket = spark.range(1).select(F.pmod(F.xxhash64(wanted), F.lit(INDEX_BUCKETS)).alias("n")).first()["n"]
    return read_index(spark, path).where((F.col("bucket") == bucket) & (F.col("word") == wanted)).drop("bucket")
