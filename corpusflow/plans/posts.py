"""Post (tweet) jobs over a folder holding ``tweets`` and ``stop_words``.

The batch flow is: ingest the captured posts once into a clean posts table
partitioned by UTC day (re-deliveries dropped, unusable rows quarantined), then
run the text jobs over valid posts.  Jobs that only scan and count apply their
row filters first and drop copies afterwards, so the de-duplication shuffle
carries only the rows that matter.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import text as text_fns
from corpusflow.operators import tfidf as tfidf_ops
from corpusflow.operators import trends
from corpusflow.operators.stopwords import remove_stopwords as drop_stop_words
from corpusflow.sinks.csv_reports import read_counts_csv, write_counts_csv
from corpusflow.sources.tweets import (
    POST_COLUMNS,
    TWEET_SCHEMA,
    parse_created_at,
    read_tweet_lines,
    rejected_posts,
    select_tweet_fields as select_fields,
    utc_day,
    valid_posts,
)
from corpusflow.storage import new_table_path, read_table, write_and_reload

DEFAULT_QUERY = "weer"
DEFAULT_QUERIES = ("weer", "wind kans", "meef lirk", "graden", "kat hond")


def tweets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweets", TWEET_SCHEMA)


def stop_words_table(spark: SparkSession, tables_dir: str, lang: str = "nl") -> DataFrame:
    return text_fns.prepare_stop_words(read_table(spark, tables_dir, "stop_words"), lang)


def valid_rows(tweets: DataFrame) -> DataFrame:
    """Valid post rows, copies not yet removed (``post_id, day, text, ...``)."""
    created = parse_created_at("created_at")
    return tweets.select(
        F.col("id").alias("post_id"),
        created.alias("created_at"),
        utc_day(created).alias("day"),
        F.col("user.id").alias("user_id"),
        "lang",
        "text",
        "received_at",
    ).filter(F.col("created_at").isNotNull() & F.col("text").isNotNull())


# ---------------------------------------------------------------- ingestion


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def ingest_posts(tweets: DataFrame, posts_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Append the valid posts not yet stored to the posts table at ``posts_path``.

    The table is partitioned by UTC ``day``.  New rows are de-duplicated by id
    and anti-joined with the stored ids of the same days, so re-running over
    the same input, or over it plus new rows, keeps one row per valid id.
    Unusable rows go to ``quarantine_path`` (one row per id, with a reason).
    Returns the stored posts table.
    """
    spark = tweets.sparkSession
    new = valid_posts(tweets)
    stored = _existing(spark, posts_path)
    if stored is not None:
        new = new.join(stored.select("day", "post_id"), ["day", "post_id"], "left_anti")
    # Rebalanced by day, so that a day's posts fill few files and a busy day several.
    new.select(*POST_COLUMNS).hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(posts_path)
    if quarantine_path is not None:
        bad = rejected_posts(tweets)
        kept = _existing(spark, quarantine_path)
        if kept is not None:
            bad = bad.join(kept.select("id"), "id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)
    return spark.read.parquet(posts_path).select(*POST_COLUMNS)


def ingest_tweets(spark: SparkSession, tables_dir: str, posts_path: str | None = None) -> DataFrame:
    """Load captured posts into the clean posts table and return it."""
    posts_path = posts_path or new_table_path(spark, "posts")
    quarantine = posts_path.rstrip("/") + "-quarantine"
    return ingest_posts(tweets_table(spark, tables_dir), posts_path, quarantine)


def ingest_tweet_lines(spark: SparkSession, path: str, posts_path: str) -> DataFrame:
    """Load the crawler's JSON-lines files at ``path`` into the posts table at ``posts_path`` and return it.

    Damaged lines are kept unaltered, with their file, in ``<posts_path>-damaged``; loading the
    same files again adds none twice.  Readable posts that cannot be used go to
    ``<posts_path>-quarantine``.  Every line is parsed once: the result is stored before it is split,
    with the text of damaged lines only.
    """
    posts_path = posts_path.rstrip("/")
    parsed = read_tweet_lines(spark, path).withColumn("line", F.when(F.col("tweet").isNull(), F.col("line")))
    read = write_and_reload(parsed, new_table_path(spark, "tweet_lines"))
    damaged = read.filter(F.col("tweet").isNull()).groupBy("file", "line").agg(F.count(F.lit(1)).alias("copies"))
    kept = _existing(spark, posts_path + "-damaged")
    if kept is not None:
        damaged = damaged.join(kept, ["file", "line"], "left_anti")
    damaged.write.mode("append").parquet(posts_path + "-damaged")
    return ingest_posts(read.filter(F.col("tweet").isNotNull()).select("tweet.*"), posts_path, posts_path + "-quarantine")


def quarantine_tweets(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the unusable captured posts with their reason and return them."""
    path = path or new_table_path(spark, "quarantine")
    return write_and_reload(rejected_posts(tweets_table(spark, tables_dir)), path)


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts, one row per id, computed from the captured table."""
    return valid_posts(tweets_table(spark, tables_dir))


# ---------------------------------------------------------------- text steps


def select_tweet_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return select_fields(tweets_table(spark, tables_dir))


def normalize_tweet_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select("post_id", text_fns.normalize_text("text").alias("text"))


def remove_special_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select(
        "post_id", text_fns.remove_special_chars(text_fns.normalize_text("text")).alias("text")
    )


def tokenize_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select("post_id", text_fns.text_tokens("text").alias("tokens"))


def prepare_stop_words(spark: SparkSession, tables_dir: str, lang: str = "nl") -> DataFrame:
    return stop_words_table(spark, tables_dir, lang)


def remove_stopwords(spark: SparkSession, tables_dir: str, lang: str = "nl") -> DataFrame:
    toks = posts(spark, tables_dir).select("post_id", text_fns.text_tokens("text").alias("tokens"))
    return drop_stop_words(toks, stop_words_table(spark, tables_dir, lang)).select("post_id", "terms")


# ---------------------------------------------------------------- search and counts


def search_tweets(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    rows = trends.search_posts(valid_rows(tweets_table(spark, tables_dir)), query)
    return rows.select("post_id", "day", "text").dropDuplicates(["post_id"])


def daily_query_counts(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Per UTC day, the number of valid posts containing every query word.

    The query filter runs on raw rows before copies are dropped, so the
    de-duplication shuffle only carries matching posts.
    """
    term = text_fns.query_term(text_fns.query_tokens(spark, query))
    return trends.count_by_day(search_tweets(spark, tables_dir, query), term)


def multi_query_daily_counts(spark: SparkSession, tables_dir: str, queries=DEFAULT_QUERIES) -> DataFrame:
    rows = valid_rows(tweets_table(spark, tables_dir)).dropDuplicates(["post_id"])
    return trends.multi_query_daily_counts(rows, list(queries))


def daily_term_counts(spark: SparkSession, tables_dir: str, min_len: int = 3) -> DataFrame:
    return trends.daily_term_counts(posts(spark, tables_dir), stop_words_table(spark, tables_dir), min_len)


def daily_trends(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return trends.daily_trends(daily_term_counts(spark, tables_dir), k)


def top_trends(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    return trends.top_trends(daily_trends(spark, tables_dir, k), n)


def _stored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid posts written once so several steps can reuse them."""
    return write_and_reload(posts(spark, tables_dir), new_table_path(spark, "posts"), ["day"])


def _trend_series(spark: SparkSession, tables_dir: str, k: int, n: int) -> DataFrame:
    """The trend report; only the daily counts, which several steps read, are stored on the way."""
    counts = write_and_reload(daily_term_counts(spark, tables_dir), new_table_path(spark, "term_counts"))
    return trends.report_from_counts(counts, *trends.day_range(valid_rows(tweets_table(spark, tables_dir))), k, n)


def trend_counts(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    return _trend_series(spark, tables_dir, k, n).select("term", "date", "count")


def trend_slopes(spark: SparkSession, tables_dir: str, k: int = 10, n: int = 5) -> DataFrame:
    report = _trend_series(spark, tables_dir, k, n)
    return report.groupBy("term").agg(F.first("slope").alias("slope"))


def tweet_trend_report(
    spark: SparkSession,
    tables_dir: str,
    k: int = 10,
    n: int = 5,
    min_len: int = 3,
) -> DataFrame:
    """Ingest posts, then store and return the chart-ready trend report."""
    stored = ingest_tweets(spark, tables_dir)
    report = trends.trend_report(stored, stop_words_table(spark, tables_dir), k, n, min_len)
    return write_and_reload(report, new_table_path(spark, "trend_report"))


def query_trend_slope(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    days = trends.day_range(valid_rows(tweets_table(spark, tables_dir)))
    term = text_fns.query_term(text_fns.query_tokens(spark, query))
    return trends.slope_of_counts(daily_query_counts(spark, tables_dir, query), term, *days)


def tweet_query_counts_csv(
    spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY, report_dir: str | None = None
) -> DataFrame:
    """Ingest posts, count a query per day and write the ``term,date,count`` CSV."""
    text_fns.query_tokens(spark, query)  # reject an empty query before any work
    stored = ingest_tweets(spark, tables_dir)
    report_dir = report_dir or new_table_path(spark, "query_counts_csv")
    write_counts_csv(trends.daily_query_counts(stored, query), report_dir)
    return read_counts_csv(spark, report_dir)


def trend_counts_csv(
    spark: SparkSession, tables_dir: str, k: int = 10, n: int = 5, report_dir: str | None = None
) -> DataFrame:
    """Write the top trends' zero-filled daily counts as a CSV report."""
    report_dir = report_dir or new_table_path(spark, "trend_counts_csv")
    write_counts_csv(trend_counts(spark, tables_dir, k, n), report_dir)
    return read_counts_csv(spark, report_dir)


# ---------------------------------------------------------------- weights


def tweet_tfidf(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store and return TF-IDF weights of every term of every valid post."""
    weights = tfidf_ops.tf_idf(posts(spark, tables_dir), stop_words_table(spark, tables_dir))
    return write_and_reload(weights, path or new_table_path(spark, "tfidf"))


def top_tfidf_terms_per_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    weights = tfidf_ops.tf_idf(posts(spark, tables_dir), stop_words_table(spark, tables_dir))
    return tfidf_ops.top_terms_per_post(weights, 3)


# ---------------------------------------------------------------- arrival


def tweet_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per creation day: posts, posts over an hour late, and the largest lag."""
    p = posts(spark, tables_dir)
    lag_us = F.unix_micros("received_at") - F.unix_micros("created_at")
    return (
        p.select("day", lag_us.alias("lag_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count(F.when(F.col("lag_us") > 3_600_000_000, 1)).alias("late_posts"),
            F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        )
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return, over the base tables
# registered as views; tests compare the jobs with them.  Parameters appear as
# ``{name}`` and are filled with ``fill_sql``.


def fill_sql(sql: str, **params) -> str:
    """Replace each ``{name}`` placeholder of a reference statement."""
    for key, value in params.items():
        sql = sql.replace("{" + key + "}", str(value))
    return sql


# Valid posts: text present and creation time parsed; copies collapse by id.
VALID_POSTS = r"""
  SELECT DISTINCT ON (id) id AS post_id, text,
         timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS created_utc,
         received_at, "user".id AS user_id
  FROM tweets
  WHERE text IS NOT NULL
    AND regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
    AND try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') IS NOT NULL
"""

TOKENS = (
    r"regexp_extract_all(regexp_replace(lower({col}), 'https?://[^\x{0009}-\x{000D}\x{001C}-\x{0020}"
    r"\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*', ' ', 'g'),"
    r" '[\p{L}\p{M}\p{N}]+')"
)

DAILY_QUERY_COUNTS = (
    "WITH v AS (" + VALID_POSTS + "), t AS (SELECT post_id, CAST(created_utc AS DATE) AS d, "
    + TOKENS.replace("{col}", "text")
    + " AS toks FROM v) "
    "SELECT '{term}' AS term, d AS \"date\", CAST(count(*) AS BIGINT) AS \"count\" FROM t "
    "WHERE list_has_all(toks, {words}) GROUP BY d"
)

STOP_WORDS = (
    "SELECT DISTINCT unnest(" + TOKENS.replace("{col}", "word") + ") AS word FROM stop_words WHERE lang = '{lang}'"
)

DAILY_TERM_COUNTS = (
    "WITH v AS (" + VALID_POSTS + "), sw AS (" + STOP_WORDS + "), "
    "t AS (SELECT DISTINCT post_id, CAST(created_utc AS DATE) AS d, unnest("
    + TOKENS.replace("{col}", "text")
    + ") AS term FROM v) "
    "SELECT term, d AS \"date\", CAST(count(*) AS BIGINT) AS \"count\" FROM t "
    "WHERE length(term) >= {min_len} AND term NOT IN (SELECT word FROM sw) GROUP BY term, d"
)

DAILY_TRENDS = (
    "WITH c AS (" + DAILY_TERM_COUNTS + "), r AS (SELECT \"date\", CAST(row_number() OVER "
    "(PARTITION BY \"date\" ORDER BY \"count\" DESC, term) AS INTEGER) AS rank, term, \"count\" FROM c) "
    "SELECT * FROM r WHERE rank <= {k}"
)

TOP_TRENDS = (
    "WITH d AS (" + DAILY_TRENDS + "), g AS (SELECT term, CAST(count(*) AS BIGINT) AS days_in_top, "
    "CAST(sum(\"count\") AS BIGINT) AS top_total FROM d GROUP BY term), r AS (SELECT CAST(row_number() OVER "
    "(ORDER BY days_in_top DESC, top_total DESC, term) AS INTEGER) AS rank, term, days_in_top, top_total FROM g) "
    "SELECT * FROM r WHERE rank <= {n}"
)

TREND_REPORT = (
    "WITH v AS (" + VALID_POSTS + "), c AS (" + DAILY_TERM_COUNTS + "), top AS (" + TOP_TRENDS + "), "
    "days AS (SELECT unnest(generate_series(min(CAST(created_utc AS DATE)), max(CAST(created_utc AS DATE)), "
    "INTERVAL 1 DAY)) AS d FROM v), "
    "s AS (SELECT top.term, CAST(days.d AS DATE) AS \"date\", CAST(coalesce(c.\"count\", 0) AS BIGINT) AS \"count\" "
    "FROM top CROSS JOIN days LEFT JOIN c ON c.term = top.term AND c.\"date\" = CAST(days.d AS DATE)), "
    "f AS (SELECT min(\"date\") AS f FROM s) "
    "SELECT term, \"date\", \"count\", CASE WHEN count(*) OVER (PARTITION BY term) >= 2 THEN "
    "regr_slope(CAST(\"count\" AS DOUBLE), CAST(\"date\" - (SELECT f FROM f) AS DOUBLE)) OVER (PARTITION BY term) END AS slope "
    "FROM s"
)

TWEET_TFIDF = (
    "WITH v AS (" + VALID_POSTS + "), sw AS (" + STOP_WORDS + "), "
    "n AS (SELECT count(*) AS n FROM v), "
    "t AS (SELECT post_id, unnest(" + TOKENS.replace("{col}", "text") + ") AS term FROM v), "
    "tf AS (SELECT post_id, term, CAST(count(*) AS BIGINT) AS tf FROM t WHERE term NOT IN (SELECT word FROM sw) "
    "GROUP BY post_id, term), df AS (SELECT term, CAST(count(*) AS BIGINT) AS df FROM tf GROUP BY term) "
    "SELECT post_id, term, tf, df, tf * ln((n.n + 1.0) / (df + 1.0)) AS tfidf FROM tf JOIN df USING (term), n"
)

TWEET_ARRIVAL_LAG = (
    "WITH v AS (" + VALID_POSTS + "), l AS (SELECT CAST(created_utc AS DATE) AS day, "
    "epoch_us(timezone('UTC', received_at)) - epoch_us(created_utc) AS lag_us FROM v) "
    "SELECT day, CAST(count(*) AS BIGINT) AS posts, CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) "
    "AS late_posts, CAST(floor(max(lag_us) / 1000000.0) AS BIGINT) AS max_lag_seconds FROM l GROUP BY day"
)

QUARANTINE_TWEETS = r"""
  SELECT DISTINCT ON (id) id, created_at AS raw_created_at,
         CASE WHEN created_at IS NULL OR NOT regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
                   OR try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') IS NULL THEN 'bad_time'
              WHEN text IS NULL THEN 'no_text' END AS reason
  FROM tweets
  WHERE created_at IS NULL OR text IS NULL OR NOT regexp_matches(created_at, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ')
        OR try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') IS NULL
"""


def approx_daily_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct posting accounts per UTC day (HLL sketches)."""
    from corpusflow.operators.sketches import approx_daily_distinct_users as estimate

    return estimate(posts(spark, tables_dir))


EXACT_DAILY_DISTINCT_USERS = (
    "WITH v AS (" + VALID_POSTS + ") SELECT CAST(created_utc AS DATE) AS day, "
    "CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM v WHERE user_id IS NOT NULL GROUP BY 1"
)


def _topics_and_days(spark: SparkSession, tables_dir: str, min_len: int):
    p = _stored_posts(spark, tables_dir)
    topics = trends.topics(p, stop_words_table(spark, tables_dir), min_len)
    per_day = p.groupBy("day").agg(F.count(F.lit(1)).alias("n_posts"))
    return topics, per_day


def approx_term_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.005, min_len: int = 3) -> DataFrame:
    """Per day, topic words used by at least ``share`` of the posts (approximate counts)."""
    from corpusflow.operators import sketches

    topics, per_day = _topics_and_days(spark, tables_dir, min_len)
    return sketches.approx_term_heavy_hitters(topics, per_day, share)


def approx_daily_trends(spark: SparkSession, tables_dir: str, k: int = 10, min_len: int = 3) -> DataFrame:
    """Each day's k leading topic words from bounded per-day summaries."""
    from corpusflow.operators import sketches

    topics, per_day = _topics_and_days(spark, tables_dir, min_len)
    return sketches.approx_daily_trends(topics, per_day, k)
