import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpusflow.operators import search_index
from corpusflow.operators.associations import related_terms, rising_topics
from corpusflow.operators.tfidf import tf_idf
from corpusflow.operators.trends import search_posts

DAY = dt.date(2012, 1, 6)


@pytest.fixture
def posts(spark):
    """Made-up posts of consecutive days, numbered from 1; a tuple gives the day's offset and the text."""

    def table(*texts, first=1):
        rows = [(first + i, DAY + dt.timedelta(t[0]), t[1]) if isinstance(t, tuple) else (first + i, DAY, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "post_id long, day date, text string")

    return table


@pytest.fixture
def stop(spark):
    return spark.createDataFrame([("het",)], "word string")


def test_related_terms(posts, stop):
    table = posts("kat vis", "kat vis vis", "Kat, #hond het", "boom hond", "")
    found = {r.term: (r["count"], round(r.lift, 3)) for r in related_terms(table, stop, "KAT!").collect()}
    assert found == {"vis": (2, 1.667), "hond": (1, 0.833)}
    assert related_terms(table, stop, "kat boom").count() == 0
    assert {r.term for r in related_terms(table, stop, "vis kat vis").collect()} == set()
    with pytest.raises(ValueError):
        related_terms(table, stop, "!?")


def test_rising_topics_find_a_burst_and_ignore_steady_words(spark):
    day = lambda n: DAY + dt.timedelta(n)
    n_posts = spark.createDataFrame([(day(i), 50) for i in (0, 1)] + [(day(i), 100) for i in (2, 3)], "date date, n_posts long")
    steady = [("steady", day(0), 40), ("steady", day(1), 40), ("steady", day(2), 80), ("steady", day(3), 80)]
    counts = spark.createDataFrame(steady + [("burst", day(0), 3), ("burst", day(2), 22), ("new", day(3), 30)], "term string, date date, count long")
    found = {(r.term, r.date): (r["count"], r.expected, round(r.score, 6)) for r in rising_topics(counts, n_posts).collect()}
    assert set(found) == {("burst", day(2)), ("new", day(3))} and found["burst", day(2)] == (22, 4.0, 6.0)
    until = lambda table: table.filter(table.date <= day(2))
    assert [r.term for r in rising_topics(until(counts), until(n_posts)).collect()] == ["burst"]


def test_index_grows_and_answers_like_a_search(spark, posts, tmp_dir):
    early = posts("Kat, kat", "de #kat", "hond http://kat.nl", "", (1, "de kat en de hond"))
    late = posts("kat de", (1, "de"), (2, "hond, de kat!"), first=100)
    grown, whole = os.path.join(tmp_dir, "grown"), os.path.join(tmp_dir, "whole")
    for part in (late, early, early.filter("post_id < 3")):
        search_index.add_posts(part, grown)
    search_index.add_posts(early.union(late), whole)
    lists = lambda folder: {(r.term, r.day): r.post_ids for r in search_index.posting_lists(spark, folder).collect()}
    assert lists(grown) == lists(whole)
    assert lists(whole)["kat", DAY] == [1, 2, 100] and lists(whole)["de", DAY] == [2, 100]
    for query in ("kat", "De kat", "kat de hond", "vis kat", "hond hond"):
        found = sorted(r.post_id for r in search_index.search(spark, grown, query).collect())
        assert found == sorted(r.post_id for r in search_posts(early.union(late), query).collect())


def test_search_reads_only_its_own_words(spark, posts, tmp_dir):
    search_index.add_posts(posts("kat hond vis"), tmp_dir + "/index")
    plan = search_index.search(spark, tmp_dir + "/index", "kat")._jdf.queryExecution().toString()
    scan = next(line for line in plan[plan.index("== Physical Plan ==") :].splitlines() if "FileScan" in line)
    assert "EqualTo(term,kat)" in scan


def test_a_word_of_every_post_is_spread_over_files(spark, posts, tmp_dir):
    small = "spark.sql.adaptive.coalescePartitions.enabled"  # joins the small partitions of a test
    spark.conf.set(small, "false")
    try:
        search_index.add_posts(posts(*[(i % 9, "kat") for i in range(300)]), tmp_dir + "/index")
    finally:
        spark.conf.unset(small)
    stored = spark.read.parquet(tmp_dir + "/index/v-*").groupBy(F.input_file_name()).agg(F.sum(F.size("post_ids")).alias("posts"))
    held = [r.posts for r in stored.collect()]
    assert sum(held) == 300 and max(held) < 200


def test_index_of_odd_rows(spark, tmp_dir):
    rows = [(1, DAY, "kat kat"), (1, DAY, "kat kat"), (1, None, "kat"), (2, DAY, None), (3, DAY, ""), (None, DAY, "vis"), (4, DAY, "Vis")]
    table = spark.createDataFrame(rows, "post_id long, day date, text string")
    search_index.add_posts(table.limit(0), tmp_dir + "/index")
    assert search_index.posting_lists(spark, tmp_dir + "/index").count() == 0
    search_index.add_posts(table, tmp_dir + "/index")
    lists = {(r.term, r.day): r.post_ids for r in search_index.posting_lists(spark, tmp_dir + "/index").collect()}
    assert lists == {("kat", DAY): [1], ("kat", None): [1], ("vis", DAY): [4]}


def test_weights_where_rows_share_an_id(spark, stop):
    rows = spark.createDataFrame([(1, "kat kat het vis"), (1, "kat"), (2, "vis")], "post_id long, text string")
    assert sorted((r.post_id, r.term, r.tf, r.df) for r in tf_idf(rows, stop).collect()) == [(1, "kat", 3, 2), (1, "vis", 1, 2), (2, "vis", 1, 2)]
