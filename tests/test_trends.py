import datetime as dt
import math

from pyspark.sql import functions as F

from corpusflow.operators import tfidf, trends
from corpusflow.sources.tweets import TWEET_SCHEMA, valid_posts

# Posts, accounts and times are made up for the tests.
D = {6: "Fri Jan 06 10:00:00 +0000 2012", 7: "Sat Jan 07 10:00:00 +0000 2012", 8: "Sun Jan 08 10:00:00 +0000 2012"}
POSTS = [
    (1, 6, "De kat en de hond"),
    (2, 6, "Een hond!"),
    (3, 7, "KAT kat kat"),
    (4, 7, "#kat en vis"),
    (5, 8, "kat, hond"),
    (6, 8, "de kat http://t.example/x"),
    (7, 8, "kat vis"),
]
RECEIVED = dt.datetime(2012, 1, 9)


def _posts(spark):
    rows = [(i, D[d], t, "nl", (100 + i, f"u{i}"), RECEIVED) for i, d, t in POSTS]
    rows.append(rows[2])  # a re-delivered copy
    rows.append((99, "Thu Jan 32 25:61:00 +0000 2012", "kat", "nl", None, RECEIVED))  # impossible time
    return valid_posts(spark.createDataFrame(rows, TWEET_SCHEMA))


def _stop(spark):
    return spark.createDataFrame([(w,) for w in ["de", "en", "een"]], "word string")


def test_search_and_daily_counts(spark):
    p = _posts(spark)
    assert sorted(r.post_id for r in trends.search_posts(p, "kat hond").collect()) == [1, 5]
    assert trends.search_posts(p, "ka").count() == 0
    got = sorted((r.date.day, r["count"], r.term) for r in trends.daily_query_counts(p, "KAT").collect())
    assert got == [(6, 1, "kat"), (7, 2, "kat"), (8, 3, "kat")]


def test_multi_query(spark):
    got = trends.multi_query_daily_counts(_posts(spark), ["kat", "Kat!", "kat hond"]).collect()
    got = sorted((r.term, r.date.day, r["count"]) for r in got)
    assert got == [("kat", 6, 1), ("kat", 7, 2), ("kat", 8, 3), ("kat hond", 6, 1), ("kat hond", 8, 1)]


def test_trend_chain(spark):
    p = _posts(spark)
    counts = trends.daily_term_counts(p, _stop(spark))
    daily = trends.daily_trends(counts, 1).orderBy("date").collect()
    assert [r.term for r in daily] == ["hond", "kat", "kat"]
    top = trends.top_trends(trends.daily_trends(counts, 1), 2).orderBy("rank").collect()
    assert [r.term for r in top] == ["kat", "hond"]
    report = trends.trend_report(p, _stop(spark), k=1, n=2).collect()
    series = {}
    for r in report:
        series.setdefault(r.term, []).append((r.date.day, r["count"], r.slope))
    assert [c for _, c, _ in sorted(series["kat"])] == [1, 2, 3]
    assert [c for _, c, _ in sorted(series["hond"])] == [2, 0, 1]
    assert {s for _, _, s in series["kat"]} == {1.0}
    assert {s for _, _, s in series["hond"]} == {-0.5}


def test_trend_report_counts_words_once(spark):
    plan = trends.trend_report(_posts(spark), _stop(spark))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "regexp_extract_all" not in plan and "SortMergeJoin" not in plan


def test_trend_report_of_odd_rows(spark):
    day = lambda n: dt.date(2012, 1, n)
    rows = [(1, day(6), None), (None, day(7), "kat"), (2, day(7), "kat kat"), (2, day(7), "kat"), (3, None, "vis"), (4, day(8), ""), (5, day(9), "de")]
    p = spark.createDataFrame(rows, "post_id long, day date, text string").filter("day IS NOT NULL")
    report = trends.trend_report(p, _stop(spark)).collect()
    assert sorted((r.term, r.date.day, r["count"]) for r in report) == [("kat", 6, 0), ("kat", 7, 3), ("kat", 8, 0), ("kat", 9, 0)]
    assert {round(r.slope, 6) for r in report} == {-0.3}
    assert trends.trend_report(p.limit(0), _stop(spark)).count() == 0


def test_query_trend_slope(spark):
    rows = trends.query_trend_slope(_posts(spark), "kat").orderBy("date").collect()
    assert [r["count"] for r in rows] == [1, 2, 3]
    assert {r.total for r in rows} == {6} and {r.slope for r in rows} == {1.0}


def test_tfidf(spark):
    p = _posts(spark)
    w = tfidf.tf_idf(p, _stop(spark))
    r = w.filter((F.col("post_id") == 3) & (F.col("term") == "kat")).first()
    assert (r.tf, r.df) == (3, 6)
    assert math.isclose(r.tfidf, 3 * math.log(8 / 7), rel_tol=1e-9)
    top = tfidf.top_terms_per_post(w, 3).filter("post_id = 4").orderBy("rank").collect()
    assert [t.term for t in top] == ["vis", "kat"]


def test_tfidf_counts_rows_that_share_an_id_as_separate_posts(spark):
    p = spark.createDataFrame([(1, "kat kat vis"), (1, "kat"), (2, "vis"), (3, None)], "post_id long, text string")
    got = {(r.post_id, r.term): (r.tf, r.df) for r in tfidf.tf_idf(p, _stop(spark)).collect()}
    assert got == {(1, "kat"): (3, 2), (1, "vis"): (1, 2), (2, "vis"): (1, 2)}


def test_tfidf_shuffles_only_rare_terms(spark, monkeypatch):
    p, stop = _posts(spark), _stop(spark)
    held = tfidf.tf_idf(p, stop)
    plan = held._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(post_id" not in plan
    monkeypatch.setattr(tfidf, "BROADCAST_TERMS", 1)
    assert sorted(tfidf.tf_idf(p, stop).collect()) == sorted(held.collect())


def test_tfidf_sums_document_frequencies_once(spark, monkeypatch):
    monkeypatch.setattr(tfidf, "BROADCAST_TERMS", 1)
    plan = tfidf.tf_idf(_posts(spark), _stop(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "partial_sum" not in plan


def test_tfidf_of_odd_rows(spark, monkeypatch):
    rows = [(None, "kat vis"), (None, "kat"), (1, None), (2, ""), (2, "de vis"), (2, "de vis"), (3, "hond")]
    p = spark.createDataFrame(rows, "post_id long, text string")
    expected = {(None, "kat", 2, 2), (None, "vis", 1, 3), (2, "vis", 2, 3), (3, "hond", 1, 1)}
    for held in (1, 2, 3, 4, 100):  # frequent terms that every task holds
        monkeypatch.setattr(tfidf, "BROADCAST_TERMS", held)
        weights = tfidf.tf_idf(p, _stop(spark)).collect()
        assert len(weights) == 4 and {(r.post_id, r.term, r.tf, r.df) for r in weights} == expected
        assert all(math.isclose(r.tfidf, r.tf * math.log(8 / (r.df + 1))) for r in weights)
        assert tfidf.tf_idf(p.limit(0), _stop(spark)).count() == 0


def test_arrival_lag_and_quarantine(spark):
    from corpusflow.sources.tweets import rejected_posts

    rows = [
        (1, D[6], "a", "nl", None, dt.datetime(2012, 1, 6, 12, 0, 1)),
        (2, None, "b", "nl", None, RECEIVED),
        (3, "2012-01-03T10:11:12Z", "c", "nl", None, RECEIVED),
        (4, D[7], None, "nl", None, RECEIVED),
        (4, D[7], None, "nl", None, RECEIVED),
    ]
    df = spark.createDataFrame(rows, TWEET_SCHEMA)
    got = sorted((r.id, r.reason) for r in rejected_posts(df).collect())
    assert got == [(2, "bad_time"), (3, "bad_time"), (4, "no_text")]
    assert valid_posts(df).count() == 1


def test_trend_plans_stay_in_jvm(spark):
    p = _posts(spark)
    for df in (trends.daily_term_counts(p, _stop(spark)), trends.daily_query_counts(p, "kat"), tfidf.tf_idf(p, _stop(spark), 7)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "partial_count" in plan or "partial_" in plan
