"""Jobs that explore topics: a stored search index, words related to a query, and rising words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import associations, search_index
from corpusflow.plans.posts import DAILY_TERM_COUNTS, DEFAULT_QUERY, STOP_WORDS, TOKENS, VALID_POSTS, posts, stop_words_table
from corpusflow.plans.posts import daily_term_counts
from corpusflow.storage import new_table_path, write_and_reload


def tweet_search_index(spark: SparkSession, tables_dir: str, index_dir: str | None = None) -> DataFrame:
    """Add all valid posts to the search index and return its lists: ``term, day, post_ids``."""
    index_dir = index_dir or new_table_path(spark, "search_index")
    search_index.add_posts(posts(spark, tables_dir), index_dir)
    return search_index.posting_lists(spark, index_dir)


def query_related_terms(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, min_len: int = 3) -> DataFrame:
    """The topic words that people use together with a query, and how much more often than in all posts."""
    return associations.related_terms(posts(spark, tables_dir), stop_words_table(spark, tables_dir), query, min_len)


def rising_topics(spark: SparkSession, tables_dir: str, min_len: int = 3, min_score: float = 5.0) -> DataFrame:
    """The topic words that take off on a day, measured against their own past."""
    counts = write_and_reload(daily_term_counts(spark, tables_dir, min_len), new_table_path(spark, "term_counts"))
    per_day = posts(spark, tables_dir).groupBy(F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("n_posts"))
    return associations.rising_topics(counts, per_day, min_score)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the base tables.

TWEET_SEARCH_INDEX = (
    "WITH v AS (" + VALID_POSTS + "), t AS (SELECT DISTINCT post_id, CAST(created_utc AS DATE) AS day, unnest("
    + TOKENS.replace("{col}", "text") + ") AS term FROM v) SELECT term, day, list(post_id ORDER BY post_id) FROM t GROUP BY term, day"
)

QUERY_RELATED_TERMS = (
    "WITH v AS (" + VALID_POSTS + "), sw AS (" + STOP_WORDS + "), "
    "t AS (SELECT post_id, " + TOKENS.replace("{col}", "text") + " AS toks FROM v), "
    "m AS (SELECT post_id, toks, list_has_all(toks, {words}) AS hit FROM t), "
    "w AS (SELECT DISTINCT post_id, hit, unnest(toks) AS term FROM m), "
    "c AS (SELECT term, count(*) FILTER (WHERE hit) AS n, count(*) AS everywhere FROM w WHERE length(term) >= {min_len} "
    "AND term NOT IN (SELECT word FROM sw) AND NOT list_contains({words}, term) GROUP BY term) "
    "SELECT term, CAST(n AS BIGINT) AS \"count\", (n / (SELECT count(*) FROM m WHERE hit)) / (everywhere / (SELECT count(*) FROM m)) "
    "AS lift FROM c WHERE n > 0"
)

RISING_TOPICS = (
    "WITH v AS (" + VALID_POSTS + "), c AS (" + DAILY_TERM_COUNTS + "), "
    "d AS (SELECT CAST(created_utc AS DATE) AS \"date\", count(*) AS n FROM v GROUP BY 1), "
    "s AS (SELECT c.term, c.\"date\", c.\"count\", d.n, (SELECT sum(e.n) FROM d e WHERE e.\"date\" < c.\"date\") AS m, "
    "coalesce((SELECT sum(b.\"count\") FROM c b WHERE b.term = c.term AND b.\"date\" < c.\"date\"), 0) AS p "
    "FROM c JOIN d ON c.\"date\" = d.\"date\"), x AS (SELECT *, n * (p + 1) / m AS expected FROM s WHERE m > 0), "
    "y AS (SELECT *, (\"count\" - expected) / sqrt(expected * (1 + n / m) + 1) AS score FROM x) "
    "SELECT term, \"date\", \"count\", expected, score FROM y WHERE score >= {min_score}"
)
