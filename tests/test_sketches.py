import datetime as dt
import random

from pyspark.sql import functions as F

from corpusflow.operators import sketches


def _topics(spark):
    rng = random.Random(7)
    rows = []
    pid = 0
    for day in (dt.date(2012, 1, 6), dt.date(2012, 1, 7)):
        for _ in range(3000):
            pid += 1
            words = {"hot"} if rng.random() < 0.4 else set()  # one word in a third of the posts
            words |= {f"w{rng.randint(0, 400)}" for _ in range(rng.randint(0, 5))}
            rows += [(pid, day, w) for w in words]
            if not words:
                rows.append((pid, day, None))
    df = spark.createDataFrame(rows, "post_id long, day date, term string").repartition(6)
    per_day = df.groupBy("day").agg(F.countDistinct("post_id").alias("n_posts"))
    return df.filter(F.col("term").isNotNull()), per_day


def test_heavy_hitters_within_bounds(spark):
    topics, per_day = _topics(spark)
    n = {r.day: r.n_posts for r in per_day.collect()}
    exact = {(r.term, r.day): r["count"] for r in topics.groupBy("term", "day").count().collect()}
    got = {(r.term, r.date): r["count"] for r in sketches.approx_term_heavy_hitters(topics, per_day, 0.005).collect()}
    for (term, day), true in exact.items():
        if true >= 0.005 * n[day]:
            assert (term, day) in got
    for key, c in got.items():
        true = exact.get(key, 0)
        assert true <= c <= true + 0.001 * n[key[1]]
        assert true >= 0.004 * n[key[1]]


def test_summaries_stay_within_bounds_when_words_outnumber_counters(spark):
    # 60,000 words used once against about 4,000 counters, so that counters are given up.
    day = F.lit(dt.date(2012, 1, 6))
    rare = spark.range(60_000).select(day.alias("day"), F.concat(F.lit("w"), "id").alias("term"))
    hot = spark.range(3_000).select(day.alias("day"), F.lit("hot").alias("term"))
    per_day = spark.range(1).select(day.alias("day"), F.lit(60_000).cast("long").alias("n_posts"))
    [row] = sketches.approx_term_heavy_hitters(rare.union(hot).repartition(6), per_day, 0.005).collect()
    assert row.term == "hot" and 3_000 <= row["count"] <= 3_060


def test_summaries_run_without_python(spark):
    topics, per_day = _topics(spark)
    plan = sketches.approx_daily_trends(topics, per_day)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_trends_keep_the_leader(spark):
    topics, per_day = _topics(spark)
    rows = sketches.approx_daily_trends(topics, per_day, 3).filter("rank = 1").collect()
    assert {r.term for r in rows} == {"hot"}


def test_distinct_users_exact_when_small(spark):
    rows = [(dt.date(2012, 1, 6), u % 57) for u in range(500)] + [(dt.date(2012, 1, 6), None)]
    df = spark.createDataFrame(rows, "day date, user_id long")
    assert sketches.approx_daily_distinct_users(df).first()["users"] == 57
