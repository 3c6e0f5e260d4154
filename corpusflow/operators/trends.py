"""Keyword search, daily counts, daily trends, top trends and trend slopes.

Input is a table of valid posts with at least ``post_id``, ``day`` and
``text`` (one row per post).  The rules, which the original tool only
described in prose, are fixed here:

* a post matches a query when its tokens (before stop-word removal) include
  every query token;
* a topic is a non-stop-word token of at least ``min_len`` code points, counted
  once per post;
* daily rank is count descending, then term; overall rank is days in the daily
  top ``k`` descending, then the summed counts on those days, then term;
* a trend's series covers every day from the first to the last post day, with
  zeros; its slope is least squares of count on day number (posts per day).

Everything is built from native expressions: counts aggregate map-side before
the shuffle, and the per-day top ``k`` is cut before and after the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import query_term, query_tokens, text_tokens
from corpusflow.operators.stopwords import drop_stop_terms
from corpusflow.storage import new_table_path, write_and_reload


def with_tokens(posts: DataFrame) -> DataFrame:
    """Add ``tokens`` (prepared text tokens) to a posts table."""
    return posts.withColumn("tokens", text_tokens("text"))


def _matches_all(tokens_col, words: list[str]):
    cond = None
    for w in words:
        c = F.array_contains(tokens_col, F.lit(w))
        cond = c if cond is None else (cond & c)
    return cond


def search_posts(posts: DataFrame, query: str) -> DataFrame:
    """Posts whose tokens contain every query token as a whole token."""
    words = query_tokens(posts.sparkSession, query)
    return posts.filter(_matches_all(text_tokens("text"), sorted(set(words))))


def count_by_day(matched: DataFrame, term: str) -> DataFrame:
    """``term, date, count`` of already matched posts (one row per post)."""
    return (
        matched.groupBy(F.col("day").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.lit(term).alias("term"), "date", "count")
    )


def daily_query_counts(posts: DataFrame, query: str) -> DataFrame:
    """Per UTC day, the number of posts containing every query word.

    Columns ``term, date, count``; days without a match are absent.
    """
    words = query_tokens(posts.sparkSession, query)
    matched = posts.filter(_matches_all(text_tokens("text"), sorted(set(words))))
    return count_by_day(matched, query_term(words))


def multi_query_daily_counts(posts: DataFrame, queries: list[str]) -> DataFrame:
    """Answer many queries in one scan: ``term, date, count`` per query and day.

    Queries with the same tokens share one term.  The query list is a literal
    array, so each post is tested against all queries inside one projection and
    only (term, day) pairs reach the shuffle, already partially counted.
    """
    spark = posts.sparkSession
    prepared: dict[str, list[str]] = {}
    for q in queries:
        toks = query_tokens(spark, q)
        prepared[query_term(toks)] = sorted(set(toks))
    qarr = F.array(
        *[
            F.struct(F.lit(term).alias("term"), F.array(*[F.lit(w) for w in ws]).alias("words"))
            for term, ws in sorted(prepared.items())
        ]
    )
    tokens = text_tokens("text")
    hits = posts.select(
        "day",
        F.filter(qarr, lambda q: F.forall(q["words"], lambda w: F.array_contains(tokens, w))).alias(
            "hits"
        ),
    )
    return (
        hits.select("day", F.explode("hits").alias("q"))
        .groupBy(F.col("q.term").alias("term"), F.col("day").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def topics(posts: DataFrame, stop: DataFrame, min_len: int = 3) -> DataFrame:
    """One row per (post, distinct topic word): ``post_id, day, term``."""
    words = F.filter(text_tokens("text"), lambda t: F.char_length(t) >= F.lit(min_len))
    exploded = posts.select("post_id", "day", F.explode(F.array_distinct(words)).alias("term"))
    return drop_stop_terms(exploded, stop)


def daily_term_counts(posts: DataFrame, stop: DataFrame, min_len: int = 3) -> DataFrame:
    """Posts per (topic word, UTC day): ``term, date, count``; zeros absent."""
    return (
        topics(posts, stop, min_len)
        .groupBy("term", F.col("day").alias("date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_trends(counts: DataFrame, k: int = 10) -> DataFrame:
    """Each day's ``k`` most frequent terms: ``date, rank, term, count``.

    Ties on count break by term in code-point order.  Spark turns the
    ``rank <= k`` filter into a group limit applied before the shuffle.
    """
    w = Window.partitionBy("date").orderBy(F.desc("count"), F.asc("term"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("date", "rank", "term", "count")
    )


def top_trends(trends: DataFrame, n: int = 5) -> DataFrame:
    """Overall leaders of the daily trends: ``rank, term, days_in_top, top_total``."""
    per_term = trends.groupBy("term").agg(
        F.count(F.lit(1)).alias("days_in_top"), F.sum("count").cast("long").alias("top_total")
    )
    ordered = per_term.orderBy(F.desc("days_in_top"), F.desc("top_total"), F.asc("term")).limit(n)
    w = Window.orderBy(F.desc("days_in_top"), F.desc("top_total"), F.asc("term"))
    # At most n rows reach this window, so a single partition is fine.
    return ordered.withColumn("rank", F.row_number().over(w)).select(
        "rank", "term", "days_in_top", "top_total"
    )


def day_range(posts: DataFrame) -> tuple:
    """First and last post day (a two-value summary computed by Spark)."""
    row = posts.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    return row["first"], row["last"]


def zero_filled(counts: DataFrame, terms: DataFrame, first, last) -> DataFrame:
    """``term, date, count`` for every term of ``terms`` and every day in range.

    The grid is ``terms`` (a bounded, top-n table) times the calendar range.  No more
    counts than the grid has cells belong to it, so they are broadcast; missing days get 0.
    """
    if first is None:
        return counts.sparkSession.createDataFrame([], "term string, date date, count bigint")
    grid = terms.select(
        "term", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date")
    )
    own = counts.select("term", "date", "count").join(F.broadcast(terms.select("term")), "term", "left_semi")
    return grid.join(F.broadcast(own), ["term", "date"], "left").select(
        "term", "date", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def trend_counts(counts: DataFrame, top: DataFrame, first, last) -> DataFrame:
    """Each top trend's post count on every day from ``first`` to ``last``."""
    return zero_filled(counts, top.select("term"), first, last)


def trend_slopes(series: DataFrame, first) -> DataFrame:
    """Least-squares slope of count on days since ``first``: ``term, slope``.

    Null when a term has fewer than two rows.
    """
    x = F.datediff(F.col("date"), F.lit(first)).cast("double")
    return series.groupBy("term").agg(
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope(F.col("count").cast("double"), x)).alias("slope")
    )


def trend_report(posts: DataFrame, stop: DataFrame, k: int = 10, n: int = 5, min_len: int = 3) -> DataFrame:
    """Chart-ready report: ``term, date, count, slope`` for every top trend and day.

    ``posts`` should be a stored (or cached) table: it is scanned once for the
    term counts and once for the day range.  The counts, which several steps read,
    are stored on the way.
    """
    counts = write_and_reload(daily_term_counts(posts, stop, min_len), new_table_path(posts.sparkSession, "term_counts"))
    return report_from_counts(counts, *day_range(posts), k, n)


def report_from_counts(counts: DataFrame, first, last, k: int = 10, n: int = 5) -> DataFrame:
    """The trend report of daily term counts, for the days from ``first`` to ``last``."""
    top = top_trends(daily_trends(counts, k), n)
    series = trend_counts(counts, top, first, last)
    slopes = trend_slopes(series, first) if first is not None else series.select("term").withColumn("slope", F.lit(None).cast("double"))
    return series.join(F.broadcast(slopes), "term", "left").select("term", "date", "count", "slope")


def query_trend_slope(posts: DataFrame, query: str) -> DataFrame:
    """A query's zero-filled daily counts with its total and slope on every row."""
    term = query_term(query_tokens(posts.sparkSession, query))
    return slope_of_counts(daily_query_counts(posts, query), term, *day_range(posts))


def slope_of_counts(counts: DataFrame, term: str, first, last) -> DataFrame:
    """One term's daily counts with zeros filled in, and their total and slope on every row."""
    terms = counts.sparkSession.range(1).select(F.lit(term).alias("term"))
    series = zero_filled(counts, terms, first, last)
    w = Window.partitionBy("term")
    x = F.datediff(F.col("date"), F.lit(first)).cast("double") if first is not None else F.lit(0.0)
    return series.select(
        "term",
        "date",
        "count",
        F.sum("count").over(w).cast("long").alias("total"),
        F.when(F.count(F.lit(1)).over(w) >= 2, F.regr_slope(F.col("count").cast("double"), x).over(w)).alias(
            "slope"
        ),
    )
