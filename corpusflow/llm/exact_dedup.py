"""Exact deduplication that stays balanced when one text makes up much of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.common import ascii_lower, shuffle_partitions, whole_text


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int | None = None) -> DataFrame:
    """One row per document with the document that represents its text.

    Texts are equal when identical after lower-casing A-Z; a null text counts as
    empty.  The row with the largest id of a group stays.  Groups form in three
    steps, each of which compares the whole text and not only its digest:

    1. each task combines the equal texts that it reads;
    2. the partial groups of one digest meet in up to ``salts`` sub-groups, so
       that no task gathers all copies of a frequent text;
    3. one row per sub-group joins the final choice.

    Result: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of
    the normalised text).  Rows that share an id stay separate rows of a group.
    A row without id counts in its group but never represents others: ``keep_id``
    is null, and ``kept`` false, only where no row of the group has an id.
    Columns other than the two named are ignored; an empty table gives no rows.
    """
    salts = salts or shuffle_partitions(docs.sparkSession)
    text = ascii_lower(whole_text(F.col(text_col)))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("content")).select(
        "id",
        "content",
        F.sha2("content", 256).alias("digest"),
        F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt"),
    )
    partial = rows.groupBy("digest", "salt", "content").agg(
        F.max("id").alias("top"), F.collect_list(F.struct("id")).alias("members")
    )
    same_text = Window.partitionBy("digest", "content")
    groups = partial.select(
        "digest",
        "salt",
        "members",
        F.max("top").over(same_text).alias("keep_id"),
        F.sum(F.size("members").cast("long")).over(same_text).alias("group_size"),
    )
    # Deal the sub-groups out again before unfolding them: a frequent text has
    # one row per salt here, but up to a large share of all documents below.
    dealt = groups.repartition(shuffle_partitions(docs.sparkSession), "digest", "salt")
    return dealt.select("digest", "keep_id", "group_size", F.explode("members").alias("member")).select(
        F.col("member.id").alias(id_col),
        "keep_id",
        "group_size",
        F.coalesce(F.col("member.id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
