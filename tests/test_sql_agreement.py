"""The jobs agree with their reference SQL over the sf0.001 tables."""

import datetime
import os

import duckdb
import pytest

from corpusflow.plans import books, documents, pages, posts, topics


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            elif isinstance(v, datetime.datetime) and v.tzinfo:
                v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
            elif isinstance(v, (bytearray, memoryview)):
                v = bytes(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


CASES = [
    (posts.daily_query_counts, posts.fill_sql(posts.DAILY_QUERY_COUNTS, term="weer", words="['weer']")),
    (posts.daily_term_counts, posts.fill_sql(posts.DAILY_TERM_COUNTS, lang="nl", min_len=3)),
    (posts.tweet_trend_report, posts.fill_sql(posts.TREND_REPORT, lang="nl", min_len=3, k=10, n=5)),
    (posts.tweet_tfidf, posts.fill_sql(posts.TWEET_TFIDF, lang="nl")),
    (topics.tweet_search_index, topics.TWEET_SEARCH_INDEX),
    (topics.query_related_terms, posts.fill_sql(topics.QUERY_RELATED_TERMS, words="['weer']", lang="nl", min_len=3)),
    (topics.rising_topics, posts.fill_sql(topics.RISING_TOPICS, lang="nl", min_len=3, min_score=5)),
    (posts.tweet_arrival_lag, posts.TWEET_ARRIVAL_LAG),
    (posts.quarantine_tweets, posts.QUARANTINE_TWEETS),
    (documents.clean_document_text, documents.CLEAN_DOCUMENT_TEXT),
    (documents.split_lines, documents.SPLIT_LINES),
    (documents.clean_shared_pages, documents.CLEAN_SHARED_PAGES),
    (books.parse_manifests, books.PARSE_MANIFESTS),
    (books.book_paths, books.BOOK_PATHS.replace("{root}", "/")),
    (pages.store_latest_pages, pages.STORE_LATEST_PAGES),
    (books.dedupe_titles, books.DEDUPE_TITLES),
    (books.merge_reading_list_items, books.MERGE_READING_LIST_ITEMS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    tables = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for f in os.listdir(tables):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(tables, f)}')")
    expected = _norm(con.sql(sql).fetchall())
    got = _norm(tuple(r) for r in job(spark, tables).collect())
    assert got == expected
