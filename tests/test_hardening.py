import os
import time
import zipfile

import pytest
from pyspark.sql import functions as F
from corpusflow.operators.stopwords import drop_stop_terms, remove_stopwords
from corpusflow.plans import books, pages


def test_long_stop_list_leaves_each_post_its_own_terms(spark):
    stop = spark.range(25_000).select(F.concat(F.lit("s"), "id").alias("word"))
    posts = spark.createDataFrame([(i, [f"s{i}", f"w{i}", "x", f"w{i}"]) for i in range(50)] + [(99, ["s1"])], "post_id long, tokens array<string>")
    found = {r.post_id: r.terms for r in remove_stopwords(posts.repartition(3), stop).collect()}
    assert found == {i: [f"w{i}", "x", f"w{i}"] for i in range(50)} | {99: []}
    terms = spark.createDataFrame([(1, "s7"), (2, "a")], "post_id long, term string")
    assert [tuple(r) for r in drop_stop_terms(terms, stop).collect()] == [(2, "a")]


@pytest.fixture
def tables(spark, tmp_dir):
    """A folder with two reading-list manifests and one URL manifest that share a title."""
    target = lambda system, folder, rest="": f'{{"from": {{"system": "{system}"}}, "to": {{"mode": "remote", "filePath": "{folder}"}}{rest}}}'
    manifests = [
        ("m1", target("readlater", "one")),
        ("m2", target("readlater", "../two")),
        ("m3", target("url", "one", ', "articles": [{"url": "http://p/1", "title": "Same"}, {"url": "http://p/2", "title": "/lead"}]')),
    ]
    saved = '{"list": {"1": {"item_id": "1", "given_url": "http://p/2", "resolved_title": "Same", "time_added": "5", "is_article": "1", "status": "0"}}}'
    page = lambda i: f"<p>This is the long enough text of page number {i}, with more than a few words in it.</p>".encode()
    now = F.current_timestamp()
    spark.createDataFrame(manifests, "manifest_path string, body string").withColumn("uploaded_at", now).write.parquet(f"{tmp_dir}/manifests.parquet")
    spark.createDataFrame([(1, 7, saved)], "response_id long, account_id long, body string").withColumn("fetched_at", now).write.parquet(f"{tmp_dir}/reading_lists.parquet")
    fetches = [(i, f"http://p/{i}", 200, "text/html", page(i)) for i in range(1, 4)]
    spark.createDataFrame(fetches, "fetch_id long, url string, http_status int, content_type string, body binary").withColumn(
        "fetched_at", now
    ).write.parquet(f"{tmp_dir}/web_pages.parquet")
    return tmp_dir


def test_every_manifest_gives_books_with_their_own_text(spark, tables):
    root = os.path.join(tables, "books")
    rows = books.book_job_entry(spark, tables, root).collect()
    assert sorted((r.source, r.url) for r in rows) == [("readlater", "http://p/2")] * 2 + [("url", "http://p/1"), ("url", "http://p/2")]
    assert len({r.path for r in rows}) == 4 and {os.path.dirname(r.path) for r in rows} == {root + "/one", root + "/two"}
    for r in rows:
        with zipfile.ZipFile(r.path) as book:
            text = "".join(book.read(n).decode() for n in book.namelist() if n.endswith("html"))
        assert f"page number {r.url[-1]}" in text


def test_equal_books_in_several_places_take_up_disk_space_once(spark, tables):
    rows = books.book_job_entry(spark, tables, os.path.join(tables, "books")).collect()
    saved = [os.stat(r.path) for r in rows if r.source == "readlater"]
    assert len(saved) == 2 and len({s.st_ino for s in saved}) == 1
    assert len({os.stat(r.path).st_ino for r in rows}) == 3


def test_resumed_conversion_lists_every_book(spark, tables):
    root = os.path.join(tables, "resumed")
    books.convert_manifest_books(spark, tables, root)
    lead = os.path.join(root, "one", "_lead.epub")
    os.rename(lead, os.path.join(tables, "moved.epub"))
    assert {r.path for r in books.resume_book_conversion(spark, tables, root).collect()} == {lead, os.path.join(root, "one", "Same.epub")}


def test_stored_pages_merge(spark, tables):
    path = os.path.join(tables, "stored")
    assert pages.store_latest_pages(spark, tables, path).count() == 3
    assert pages.store_latest_pages(spark, tables, path).count() == 3
