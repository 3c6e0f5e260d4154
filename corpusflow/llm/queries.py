"""Jobs over a folder of tables: each runs one training-data operator on its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.llm import exact_dedup, importance, language_model, line_dedup, main_text, near_dedup, neighbours
from corpusflow.llm import packing, phrase_index, piece_sampling, quality, repeated_passages
from corpusflow.llm.common import crc_share
from corpusflow.storage import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document under a language model that never saw one share in seven."""
    return language_model.language_model_scores(_documents(spark, tables_dir), crc_share("doc_id", 7) == 2)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 2048 tokens with an even source mix."""
    return packing.pack_documents(_documents(spark, tables_dir), packing.default_tokenizer())


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents with the same text; the newest of each group stays."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that share at least 85 % of their five-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir), similarity=0.85)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def shared_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the long lines that five or more documents share, and digest what stays."""
    cleaned = line_dedup.drop_repeated_lines(_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, learnt from two thirds of the labelled ones."""
    held_out = crc_share("doc_id", 3) == 1
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scores = quality.score_documents(_documents(spark, tables_dir), labels.select(F.col("doc_id").alias("id"), F.col("quality").alias("label")))
    return scores.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment every document into sampled pieces, and check that they spell its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_sampling.encode_sampled(_documents(spark, tables_dir).select("doc_id", "text"), model)
    decoded = piece_sampling.decode_pieces(encoded, model)
    return decoded.select(
        "doc_id", "pieces", F.size("pieces").alias("n_pieces"), (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless")
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every string of 400 bytes that stands more than once, and digest what stays."""
    cleaned = repeated_passages.remove_repeated_passages(_documents(spark, tables_dir), length=400)
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the article text of every web page."""
    return main_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that repeat ten words in a row of a benchmark item."""
    found = phrase_index.contamination(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", "n_items", items.alias("items_sha256"), "contaminated")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of the documents whose words are most like the benchmark's."""
    return importance.resample_by_importance(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), max_words=1)
