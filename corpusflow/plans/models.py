"""Classifier jobs: post topics from annotator labels, and document labels.

Fitted models are saved under the shared work folder so later runs can load
them instead of training again.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.operators import classify
from corpusflow.plans.posts import posts, stop_words_table
from corpusflow.sinks.versions import commit_version, latest_version, new_version_name
from corpusflow.storage import new_table_path, read_table, write_and_reload

log = logging.getLogger(__name__)


def label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify.label_consensus(read_table(spark, tables_dir, "tweet_labels"))


def _split(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    return classify.train_test_split(label_consensus(spark, tables_dir), posts(spark, tables_dir), test_share)


def tweet_train_test_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2) -> DataFrame:
    return _split(spark, tables_dir, test_share).select("post_id", "label", "side")


def _stop_list(spark: SparkSession, tables_dir: str) -> list[str]:
    # All of the stop list becomes a parameter of the model.
    return [r["word"] for r in stop_words_table(spark, tables_dir).collect()]


def train_topic_model(spark: SparkSession, tables_dir: str, model_path: str | None = None):
    """Fit on the train side only, save the model, and return (model, split)."""
    split = write_and_reload(_split(spark, tables_dir), new_table_path(spark, "label_split"))
    model = classify.fit_topic_model(split.filter(F.col("side") == "train"), _stop_list(spark, tables_dir))
    model.write().save(model_path or new_table_path(spark, "topic_model"))
    return model, split


def classify_tweets(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Topic label and confidence for every valid post."""
    model, _ = train_topic_model(spark, tables_dir, model_path)
    return classify.predict_topics(model, posts(spark, tables_dir))


def evaluate_tweet_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall per true label on the held-out side, plus accuracy."""
    model, split = train_topic_model(spark, tables_dir)
    test = split.filter(F.col("side") == "test")
    report = classify.evaluate(classify.predict_topics(model, test), test)
    stored = write_and_reload(report, new_table_path(spark, "topic_scores"))
    _, share = classify.majority_share(split.filter(F.col("side") == "train"))
    acc = stored.filter(F.col("label") == "all").first()
    if acc is not None:
        log.info("topic accuracy %.3f, majority share %.3f", acc["precision"] or 0.0, share)
    return stored


def stored_topic_model(spark: SparkSession, tables_dir: str, models_dir: str) -> PipelineModel:
    """The newest topic model under ``models_dir``; trained and stored first if there is none."""
    path = latest_version(spark, models_dir)
    if path is None:
        name = new_version_name("model")
        path = os.path.join(models_dir, name)
        train_topic_model(spark, tables_dir, path)
        commit_version(spark, models_dir, name)
    return PipelineModel.load(path)


def classify_documents(spark: SparkSession, tables_dir: str, target: str = "quality") -> DataFrame:
    """Predict a 0/1 document label for every document from labelled ones.

    Training uses the labelled documents on the train side of a text-hash
    split; the held-out accuracy and the majority-class rate are stored beside
    the predictions and logged.
    """
    if target not in ("quality", "toxic"):
        raise ValueError("target must be 'quality' or 'toxic'")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col(target).alias(target))
    labelled = docs.join(labels.filter(F.col(target).isNotNull()), "doc_id").withColumn(
        "side", classify.hash_side(F.col("text"))
    )
    labelled = write_and_reload(labelled, new_table_path(spark, "doc_label_split"))
    train = labelled.filter(F.col("side") == "train")
    model = classify.fit_binary_model(train, target, [])
    model.write().save(new_table_path(spark, f"doc_model_{target}"))
    test = labelled.filter(F.col("side") == "test")
    scored = classify.predict_binary(model, test).join(test.select("doc_id", target), "doc_id")
    majority, share = classify.majority_share(train, target)
    metrics = scored.agg(
        F.avg((F.col("prediction") == F.col(target)).cast("double")).alias("accuracy"),
        F.avg((F.lit(majority) == F.col(target)).cast("double")).alias("majority_rate"),
        F.count(F.lit(1)).alias("test_rows"),
    )
    stored = write_and_reload(metrics, new_table_path(spark, f"doc_scores_{target}"))
    m = stored.first()
    log.info("document %s accuracy %s, majority rate %s", target, m["accuracy"], m["majority_rate"])
    return classify.predict_binary(model, docs)

