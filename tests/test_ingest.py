import datetime as dt
import os

from corpusflow.plans.posts import ingest_posts
from corpusflow.sources.tweets import TWEET_SCHEMA

# Captured posts are made up for the test.
R = dt.datetime(2012, 1, 9)


def _rows(ids):
    return [(i, "Fri Jan 06 10:00:00 +0000 2012", f"post {i}", "nl", (i, "u"), R) for i in ids]


def test_ingest_rerun_and_append(spark, tmp_dir):
    path = os.path.join(tmp_dir, "posts")
    q = os.path.join(tmp_dir, "quarantine")
    first = spark.createDataFrame(_rows([1, 2, 2, 3]) + [(9, None, "x", None, None, R)], TWEET_SCHEMA)
    assert ingest_posts(first, path, q).count() == 3
    assert ingest_posts(first, path, q).count() == 3
    more = spark.createDataFrame(_rows([3, 4]), TWEET_SCHEMA)
    stored = ingest_posts(more, path, q)
    assert sorted(r.post_id for r in stored.collect()) == [1, 2, 3, 4]
    assert {r.day for r in stored.collect()} == {dt.date(2012, 1, 6)}
    assert [r.id for r in spark.read.parquet(q).collect()] == [9]
