"""Dropping stop words from token arrays and exploded term rows.

Stop words are applied with an anti-join, whatever the length of the list: Spark
broadcasts a list that it has measured to be small and shuffles a large one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_stop_terms(rows: DataFrame, stop: DataFrame, term_col: str = "term") -> DataFrame:
    """Rows whose ``term_col`` is not a stop word.  ``stop`` has one column ``word``."""
    return rows.join(stop.select(F.col("word").alias(term_col)), term_col, "left_anti").select(*rows.columns)


def remove_stopwords(posts: DataFrame, stop: DataFrame, tokens_col: str = "tokens", id_col: str = "post_id") -> DataFrame:
    """``terms``: each post's tokens without stop words, in order, repeats kept.

    Keeps every other column.  ``id_col`` must be unique; a post that loses all its
    tokens keeps an empty array.
    """
    tokens = posts.select(id_col, F.posexplode(tokens_col).alias("_pos", "_token"))
    kept = drop_stop_terms(tokens, stop, "_token").groupBy(id_col).agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_token"))).alias("_kept")
    )
    terms = F.coalesce(F.col("_kept._token"), F.array().cast("array<string>"))
    return posts.join(kept, id_col, "left").select(*posts.columns, terms.alias("terms"))
