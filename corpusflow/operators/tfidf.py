"""TF-IDF term weights per post, and each post's most characteristic terms.

``tfidf = tf * ln((N + 1) / (df + 1))`` with raw ``tf`` and ``N`` posts, the
same smoothing as Spark ML's ``IDF``.  The terms of a post are counted inside its
row and stored, so no task keeps a table of all (post, term) pairs.  Frequent terms
find their document frequency in a broadcast list of bounded length; only pairs of
rarer terms are shuffled, and their frequencies are summed where they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from corpusflow.functions.text import text_tokens
from corpusflow.operators.stopwords import drop_stop_terms
from corpusflow.storage import new_table_path, write_and_reload

#: Terms whose document frequencies every task holds (some 20 MB), the most frequent ones.
BROADCAST_TERMS = 200_000


def _run_starts(items: str) -> Column:
    """Where each run of equal items of a sorted array column begins, and the array's length at the end."""
    places = F.transform(items, lambda x, i: F.when((i == 0) | (F.get(items, i - 1) != x), i))
    return F.concat(F.filter(places, lambda i: i.isNotNull()), F.array(F.size(items)))


def _run_length(starts: str, run: Column) -> Column:
    return (F.get(starts, run + 1) - F.get(starts, run)).cast("long")


def post_terms(posts: DataFrame) -> DataFrame:
    """``post_id, posts, terms``: one row per post id, with the number of rows that share it.

    ``terms`` has each distinct token with ``tf``, its occurrences, and ``posts``, the rows that hold it.
    """
    texts = posts.groupBy("post_id").agg(F.count(F.lit(1)).alias("posts"), F.collect_list("text").alias("texts"))
    tokens = texts.select("post_id", "posts", F.transform("texts", text_tokens).alias("tokens"))
    both = tokens.select(
        "post_id",
        "posts",
        F.array_sort(F.flatten("tokens")).alias("every"),
        F.array_sort(F.flatten(F.transform("tokens", F.array_distinct))).alias("once"),
    )
    runs = both.select("*", _run_starts("every").alias("every_at"), _run_starts("once").alias("once_at"))
    # Both arrays hold the same terms in the same order.
    first = F.slice("every_at", F.lit(1), F.size("every_at") - 1)
    term = lambda at, run: F.struct(
        F.get("every", at).alias("term"), _run_length("every_at", run).alias("tf"), _run_length("once_at", run).alias("posts")
    )
    return runs.select("post_id", "posts", F.transform(first, term).alias("terms"))


def tf_idf(posts: DataFrame, stop: DataFrame, n_posts: int | None = None) -> DataFrame:
    """``post_id, term, tf, df, tfidf`` for every term occurring in a post.

    ``N`` is the number of rows of ``posts`` (posts without terms count too), and
    ``df`` the number of rows that hold the term.  Where several rows share a
    ``post_id``, ``tf`` sums over them.
    """
    spark = posts.sparkSession
    size = Observation()
    counted = post_terms(posts).observe(size, F.sum("posts").alias("posts"), F.sum(F.size("terms")).alias("pairs"))
    stored = write_and_reload(counted, new_table_path(spark, "post_terms"))
    n = (size.get["posts"] or 0) if n_posts is None else n_posts
    pairs = drop_stop_terms(stored.select("post_id", F.inline("terms")), stop)
    df = pairs.groupBy("term").agg(F.sum("posts").alias("df"))
    if (size.get["pairs"] or 0) <= BROADCAST_TERMS:
        found = pairs.join(F.broadcast(df), "term")
    else:
        held = Observation()
        most = df.orderBy(F.desc("df"), "term").limit(BROADCAST_TERMS).observe(held, F.count(F.lit(1)).alias("terms"))
        frequent = F.broadcast(write_and_reload(most, new_table_path(spark, "frequent_terms")))
        found = pairs.join(frequent, "term")
        if held.get["terms"] == BROADCAST_TERMS:
            # The same broadcast list serves both joins.  Rarer terms have few pairs each, so their windows are small.
            rarer = pairs.join(frequent, "term", "left").filter(F.col("df").isNull())
            found = found.unionByName(rarer.withColumn("df", F.sum("posts").over(Window.partitionBy("term"))))
    return found.select(
        "post_id",
        "term",
        "tf",
        "df",
        (F.col("tf") * F.log((F.lit(n) + 1.0) / (F.col("df") + 1.0))).alias("tfidf"),
    )


def top_terms_per_post(weights: DataFrame, k: int = 3) -> DataFrame:
    """Each post's ``k`` highest-weighted terms: ``post_id, rank, term, tfidf``."""
    w = Window.partitionBy("post_id").orderBy(F.desc("tfidf"), F.asc("term"))
    return (
        weights.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("post_id", "rank", "term", "tfidf")
    )
