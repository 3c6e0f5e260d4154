"""Connected components of a link table that may not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component``: every linked node with the smallest node it can reach.

    ``links`` has two columns of comparable ids.  Rounds of two steps turn the
    links into stars: first each node's larger neighbours move to its smallest
    one, then its smaller neighbours do.  The number of links never grows, and each
    round is written to the shared folder.  Null ids and links of a node to itself
    are ignored; a table without links gives no rows.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct(),
        "links",
    )
    while not edges.join(edges.select(F.col("node").alias("to")), "to", "left_semi").isEmpty() or _forks(edges):
        both = edges.union(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        nearest = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("least"))
        larger = (
            both.join(nearest, "node")
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .distinct()
        )
        larger = stored(larger, "links")
        lowest = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = (
            larger.join(lowest, "node")
            .where(F.col("to") != F.col("least"))
            .select(F.col("to").alias("node"), F.col("least").alias("to"))
            .union(lowest.select("node", F.col("least").alias("to")))
            .distinct()
        )
        edges = stored(smaller, "links")
    return edges.select("node", F.col("to").alias("component"))


def _forks(edges: DataFrame) -> bool:
    """Whether a node still points to several others."""
    return not edges.groupBy("node").count().where("count > 1").isEmpty()
