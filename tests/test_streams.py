import os

import pytest
from pyspark.sql import functions as F

from corpusflow.operators.classify import fit_topic_model, predict_topics
from corpusflow.operators.trends import daily_term_counts
from corpusflow.sources.tweets import TWEET_SCHEMA, valid_posts
from corpusflow.streaming import posts as sp


@pytest.fixture
def deliver(spark, tmp_dir):
    """Writes made-up captured posts as one more file of the crawler."""

    def write(*posts):
        rows = [(i, "Fri Jan 0%d 10:00:00 +0000 2012" % (1 + i % 5), text, "nl", None, None) for i, text in posts]
        spark.createDataFrame(rows, TWEET_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(tmp_dir, "files"))

    return write


def test_counts_survive_restarts_and_copies(spark, tmp_dir, deliver):
    files, out = os.path.join(tmp_dir, "files"), os.path.join(tmp_dir, "counts")
    stop = spark.createDataFrame([("de",)], "word string")

    def run():
        sp.daily_term_count_stream(spark, files, stop, out, out + "-checkpoint", max_files_per_trigger=1).awaitTermination()
        return sorted(tuple(r) for r in sp.current_counts(spark, out, ["term", "date"]).collect())

    deliver((1, "de kat"), (2, "hond"), (1, "de kat"))
    assert [r[0] for r in run()] == ["hond", "kat"]
    deliver((2, "hond"), (3, "kat"), (4, None))
    deliver((3, "kat"), (6, "kat vis"))
    posts = valid_posts(spark.read.schema(TWEET_SCHEMA).parquet(files))
    assert run() == run() == sorted(tuple(r) for r in daily_term_counts(posts, stop, 3).collect())


def test_labels_survive_restarts_and_copies(spark, tmp_dir, deliver):
    train = spark.createDataFrame([(i, *row) for i, row in enumerate([("goal bal", "sport"), ("regen zon", "weer")] * 10)], "post_id long, text string, label string")
    model = fit_topic_model(train, ["de"], reg=0.01)
    files, out = os.path.join(tmp_dir, "files"), os.path.join(tmp_dir, "labels")
    deliver((1, "bal"), (2, "de zon"))
    sp.classify_stream(spark, files, model, out, out + "-checkpoint").awaitTermination()
    deliver((2, "de zon"), (3, ""), (4, None))
    deliver((1, "bal"), (5, "goal"))
    for _ in range(2):
        sp.classify_stream(spark, files, model, out, out + "-checkpoint", max_files_per_trigger=1).awaitTermination()
    found = sorted(tuple(r) for r in spark.read.parquet(out).withColumn("probability", F.round("probability", 9)).collect())
    expected = predict_topics(model, valid_posts(spark.read.schema(TWEET_SCHEMA).parquet(files)))
    assert found == sorted(tuple(r) for r in expected.withColumn("probability", F.round("probability", 9)).collect())
    assert [r[0] for r in found] == [1, 2, 3, 5] and [r[1] for r in found][:2] == ["sport", "weer"]
