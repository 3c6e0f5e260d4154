"""Words that belong to a query, and words that take off on a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import query_tokens, text_tokens
from corpusflow.operators.stopwords import drop_stop_terms


def related_terms(posts: DataFrame, stop: DataFrame, query: str, min_len: int = 3) -> DataFrame:
    """``term, count, lift`` of every other topic word in the posts that match the query.

    ``count`` is the number of matching posts with the word; ``lift`` is its share of the
    matching posts over its share of all posts, so 1 means no relation.  ``posts`` needs one
    row per post.  A query that nothing matches gives no rows; one without words is an error.
    """
    asked = F.array(*[F.lit(w) for w in sorted(set(query_tokens(posts.sparkSession, query)))])
    flagged = posts.select(text_tokens("text").alias("tokens")).withColumn("hit", F.size(F.array_except(asked, "tokens")) == 0)
    others = F.filter(F.array_except("tokens", asked), lambda t: F.char_length(t) >= min_len)
    terms = drop_stop_terms(flagged.select("hit", F.explode(others).alias("term")), stop)
    counts = terms.groupBy("term").agg(F.count_if("hit").alias("count"), F.count(F.lit(1)).alias("all_count"))
    sizes = flagged.agg(F.count_if("hit").alias("n_matched"), F.count(F.lit(1)).alias("n_posts"))  # one row
    lift = (F.col("count") / F.col("n_matched")) / (F.col("all_count") / F.col("n_posts"))
    return counts.filter(F.col("count") > 0).crossJoin(F.broadcast(sizes)).select("term", "count", lift.alias("lift"))


def rising_topics(counts: DataFrame, posts_per_day: DataFrame, min_score: float = 5.0) -> DataFrame:
    """``term, date, count, expected, score`` of the words that are unusually frequent on a day.

    A word's share of all earlier posts, with one post added, gives the count to expect.  The
    score is the excess in standard deviations of that count, where both the day and the
    past are uncertain.  New words can rise; a word that keeps its share cannot, however
    frequent it is.  The first day has no past and gives no rows, and later days never
    change a day's rows.  ``counts`` has ``term, date, count`` and ``posts_per_day`` has
    ``date, n_posts``.
    """
    earlier = lambda window: window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    # One row per day, so one partition is enough.
    days = posts_per_day.select("date", "n_posts", F.sum("n_posts").over(earlier(Window.partitionBy())).alias("past_posts"))
    before = F.coalesce(F.sum("count").over(earlier(Window.partitionBy("term"))), F.lit(0))
    known = counts.withColumn("past_count", before).join(days, "date").filter(F.col("past_posts") > 0)
    expected = F.col("n_posts") * (F.col("past_count") + 1) / F.col("past_posts")
    spread = F.sqrt(F.col("expected") * (1 + F.col("n_posts") / F.col("past_posts")) + 1)
    scored = known.withColumn("expected", expected).withColumn("score", (F.col("count") - F.col("expected")) / spread)
    return scored.filter(F.col("score") >= min_score).select("term", "date", "count", "expected", "score")
