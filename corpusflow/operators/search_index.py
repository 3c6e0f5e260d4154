"""An inverted index of posts that grows with the posts: which posts hold a word on a day.

Each addition stores its own lists; readers merge them, so adding posts again, late or in
any order gives the same lists.  A list is stored in ``BLOCKS`` parts by post id, so a word
that half of all posts hold fills no single row, and two words' lists are intersected part
by part.  Files hold neighbouring words and are sorted by word: a search skips the files,
and the parts of files, of other words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions.text import query_tokens, text_tokens
from corpusflow.sinks.versions import read_all, write_version

#: Parts of one day's list of a word.
BLOCKS = 16
SCHEMA = "term string, day date, block int, post_ids array<bigint>"


def add_posts(posts: DataFrame, index_dir: str) -> None:
    """Add ``post_id, day, text`` rows to the index; all tokens count, stop words too."""
    key = ["term", "day", "block"]
    block = F.pmod(F.xxhash64("post_id"), F.lit(BLOCKS)).cast("int").alias("block")
    words = posts.select(F.explode(F.array_distinct(text_tokens("text"))).alias("term"), "day", block, "post_id")
    # Split before the lists are made: a text grows manyfold into its words, and one shuffle serves lists and files.
    lists = words.repartitionByRange(*key).groupBy(*key).agg(F.collect_set("post_id").alias("post_ids"))
    write_version(lists.sortWithinPartitions("term"), index_dir)


def _merged(rows: DataFrame) -> DataFrame:
    lists = F.array_distinct(F.flatten(F.collect_list("post_ids")))
    return rows.groupBy("term", "day", "block").agg(lists.alias("post_ids"))


def posting_lists(spark: SparkSession, index_dir: str) -> DataFrame:
    """``term, day, post_ids``: each word's posts of each day, ascending."""
    ids = F.array_distinct(F.flatten(F.collect_list("post_ids")))
    return read_all(spark, index_dir, SCHEMA).groupBy("term", "day").agg(F.sort_array(ids).alias("post_ids"))


def search(spark: SparkSession, index_dir: str, query: str) -> DataFrame:
    """``post_id, day`` of the posts with every word of the query, from those words' lists alone."""
    words = sorted(set(query_tokens(spark, query)))
    asked = read_all(spark, index_dir, SCHEMA).filter(F.col("term").isin(words))
    together = _merged(asked).groupBy("day", "block").agg(F.collect_list("post_ids").alias("lists"))
    shared = F.aggregate("lists", F.element_at("lists", 1), F.array_intersect)
    return together.filter(F.size("lists") == len(words)).select(F.explode(shared).alias("post_id"), "day")
