"""Approximate per-day summaries built from Spark's mergeable sketches.

Distinct accounts per day use Spark's HyperLogLog sketches
(``hll_sketch_agg``): each task builds a small sketch per day, sketches merge
in the shuffle, and the per-day state is a few kilobytes however many posts
there are.  Below a few thousand distinct values the sketch is still in its
exact list/set mode, so small days are counted exactly.

Frequent topic words per day use ``approx_top_k``: each task keeps a bounded number
of counters per day, and only those are shuffled, whatever the vocabulary.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LG_CONFIG_K = 14  # about 0.8% relative standard error

#: A summary with ``m`` counters over-estimates by at most this times (items seen / m).
COUNTER_ERROR = 3.5
#: Counters that ``approx_top_k`` accepts at most.
MOST_COUNTERS = 1_000_000


def approx_daily_distinct_users(posts: DataFrame, lg_config_k: int = LG_CONFIG_K) -> DataFrame:
    """``day, users``: estimated distinct non-null ``user_id`` per UTC day."""
    return (
        posts.groupBy("day")
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
        .select("day", F.hll_sketch_estimate("sketch").cast("long").alias("users"))
    )


def frequent_terms(topics: DataFrame, posts_per_day: DataFrame, error_share: float = 0.001) -> DataFrame:
    """``day, term, count, n_posts``: each day's frequent topic words with estimated counts.

    ``topics`` has one row per (post, distinct topic): ``day, term``.  A count is at
    least the true one and exceeds it by at most ``error_share * n_posts``.  Terms
    that are absent have a true count of at most twice that error.  Raises
    ``ValueError`` where so small an error needs more counters than Spark allows.
    """
    totals = topics.groupBy("day").agg(F.count("term").alias("t")).join(posts_per_day, "day")
    topics_per_post = totals.agg(F.max(F.col("t") / F.col("n_posts"))).first()[0] or 1.0
    counters = math.ceil(COUNTER_ERROR * topics_per_post / error_share)
    if counters > MOST_COUNTERS:
        raise ValueError(f"an error share of {error_share} needs {counters} counters a day; at most {MOST_COUNTERS} are possible")
    leaders = topics.groupBy("day").agg(F.expr(f"approx_top_k(term, {counters}, {counters})").alias("top"))
    return leaders.select("day", F.inline("top").alias("term", "count")).join(posts_per_day, "day")


def approx_term_heavy_hitters(topics: DataFrame, posts_per_day: DataFrame, share: float = 0.005,
                              error_share: float = 0.001) -> DataFrame:
    """``term, date, count``: topic words used by at least ``share`` of a day's posts."""
    freq = frequent_terms(topics, posts_per_day, error_share)
    return freq.filter(F.col("count") >= F.lit(share) * F.col("n_posts")).select("term", F.col("day").alias("date"), "count")


def approx_daily_trends(topics: DataFrame, posts_per_day: DataFrame, k: int = 10,
                        error_share: float = 0.001) -> DataFrame:
    """``date, rank, term, count``: each day's ``k`` leading topic words."""
    freq = frequent_terms(topics, posts_per_day, error_share)
    w = Window.partitionBy("day").orderBy(F.desc("count"), F.asc("term"))
    return freq.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("day").alias("date"), "rank", "term", "count"
    )
