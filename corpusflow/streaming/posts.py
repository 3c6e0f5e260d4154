"""Continuous post ingestion and continuously updated daily counts.

The crawler drops Parquet files of captured posts into a folder; these jobs
read it with ``readStream`` and keep their progress in a checkpoint folder, so
a stopped job restarts where it left off.

* ``ingest_stream`` appends each micro-batch to the posts table through the
  batch ingestion step, which drops copies by anti-joining the stored ids of
  the same days.  A replayed batch therefore adds nothing twice.
* ``daily_term_count_stream`` and ``query_count_stream`` count each valid post
  once on its UTC creation day, however late it arrives.  Every micro-batch
  publishes its count deltas as one committed attempt; current counts are the
  sums of committed deltas.
* ``classify_stream`` labels posts with a model that was trained before.

Counting and labelling drop copies by Spark's keyed state, so a batch looks up
its own posts only, not all earlier ones.  A copy may come at any time, so ids
stay in the state; keep it in RocksDB for large streams
(``spark.sql.streaming.stateStore.providerClass``).  A batch that is replayed
after a stop finds the state as it was before, and its result committed or not
at all, so every post counts exactly once.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from corpusflow.functions.text import query_term, query_tokens, text_tokens
from corpusflow.operators.classify import predict_topics
from corpusflow.operators.trends import daily_term_counts
from corpusflow.plans.posts import ingest_posts
from corpusflow.sources.tweets import TWEET_SCHEMA, parse_created_at, utc_day


def post_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Captured posts as a stream of files with the declared schema."""
    reader = spark.readStream.schema(TWEET_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def new_posts(tweets: DataFrame) -> DataFrame:
    """``post_id, day, text`` of each valid post of the stream, once."""
    created = parse_created_at("created_at")
    valid = tweets.filter(created.isNotNull() & F.col("text").isNotNull())
    return valid.select(F.col("id").alias("post_id"), utc_day(created).alias("day"), "text").dropDuplicates(["post_id"])


def _start(df_writer, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df_writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_stream(
    spark: SparkSession,
    source_dir: str,
    posts_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest delivered post files into the posts table, batch by batch."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_posts(batch, posts_path, quarantine_path)

    stream = post_stream(spark, source_dir, max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now, None)


# ---------------------------------------------------------------- committed deltas


def _committed(spark: SparkSession, out_dir: str, part: str) -> DataFrame | None:
    """Rows of ``part`` written by committed batch attempts, or None."""
    try:
        commits = spark.read.schema("batch_id long, attempt string").json(os.path.join(out_dir, "commits", "batch=*"))
        rows = spark.read.parquet(os.path.join(out_dir, part, "batch=*", "attempt=*"))
    except AnalysisException:
        return None
    return rows.join(F.broadcast(commits), ["batch_id", "attempt"]).drop("attempt")


def _delta_publisher(out_dir: str, keys: list[str], counted):
    """foreachBatch sink: publish the counts of each batch's new posts.

    The counts are written as one attempt, then committed.  A batch committed
    before a restart is skipped; attempts never committed are ignored by readers.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commit_dir = os.path.join(out_dir, "commits", f"batch={batch_id}")
        try:
            spark.read.schema("batch_id long, attempt string").json(commit_dir).first()
            return
        except AnalysisException:
            pass
        attempt = uuid.uuid4().hex
        tag = [F.lit(batch_id).cast("long").alias("batch_id"), F.lit(attempt).alias("attempt")]
        counted(batch).select(*keys, "count", *tag).write.mode("errorifexists").parquet(
            os.path.join(out_dir, "deltas", f"batch={batch_id}", f"attempt={attempt}")
        )
        record = spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string")
        record.coalesce(1).write.mode("errorifexists").json(commit_dir)

    return each_batch


def current_counts(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """Current counts of a count stream: the sum of its committed deltas."""
    deltas = _committed(spark, out_dir, "deltas")
    if deltas is None:
        raise FileNotFoundError(f"no committed batch under {out_dir}")
    return deltas.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def daily_term_count_stream(
    spark: SparkSession,
    source_dir: str,
    stop: DataFrame,
    out_dir: str,
    checkpoint: str,
    min_len: int = 3,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``term, date, count`` of topic words per UTC creation day up to date."""

    def counted(posts: DataFrame) -> DataFrame:
        return daily_term_counts(posts, stop, min_len)

    stream = new_posts(post_stream(spark, source_dir, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(_delta_publisher(out_dir, ["term", "date"], counted))
    return _start(writer, checkpoint, available_now, None)


def query_count_stream(
    spark: SparkSession,
    source_dir: str,
    query: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``term, date, count`` of posts matching every query word up to date."""
    words = sorted(set(query_tokens(spark, query)))
    term = query_term(query_tokens(spark, query))

    def counted(posts: DataFrame) -> DataFrame:
        toks = text_tokens("text")
        cond = None
        for w in words:
            c = F.array_contains(toks, F.lit(w))
            cond = c if cond is None else cond & c
        return posts.filter(cond).groupBy(F.col("day").alias("date")).agg(F.count(F.lit(1)).alias("count")).select(
            F.lit(term).alias("term"), "date", "count"
        )

    stream = new_posts(post_stream(spark, source_dir, max_files_per_trigger))
    writer = stream.writeStream.foreachBatch(_delta_publisher(out_dir, ["term", "date"], counted))
    return _start(writer, checkpoint, available_now, None)


def classify_stream(
    spark: SparkSession,
    source_dir: str,
    model: PipelineModel,
    labels_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``post_id, label, probability`` of each valid post to the table at ``labels_path``.

    Every post is labelled once, also if copies arrive in later batches or the job is
    stopped and started again.  Read the table with Spark, which skips unfinished batches.
    """
    labelled = predict_topics(model, new_posts(post_stream(spark, source_dir, max_files_per_trigger)))
    writer = labelled.writeStream.format("parquet").option("path", labels_path)
    return _start(writer, checkpoint, available_now, None)
