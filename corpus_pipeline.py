"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and is written out, so
a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import line_dedup, near_dedup, packing, quality, repeated_passages
from corpusflow.llm.common import stored
from corpusflow.storage import read_table

#: Bytes that a passage repeats to be removed: about fifty short words.
PASSAGE_BYTES = 200


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of ``documents``, with ``n_chars`` brought up to date."""
    length = F.char_length("text")
    return docs.select(*[length.cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in columns])


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return quality.keep_good_documents(docs, labels)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop long lines that many documents share from all but one of them."""
    return _with_text(line_dedup.drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    groups = near_dedup.near_duplicates(docs)
    dropped = groups.where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of about fifty words or more that stand more than once."""
    cleaned = repeated_passages.remove_repeated_passages(docs, length=PASSAGE_BYTES)
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.try_validate_utf8(F.make_valid_utf8(F.col("kept").cast("string"))))
    return _with_text(cleaned.withColumn("text", text), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-passage removal", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
