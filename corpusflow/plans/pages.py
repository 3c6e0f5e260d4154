"""Web page jobs: the current page store, decoding, visible and clean text.

These read the fetch log ``web_pages``; the article converter uses the same
steps for the pages it packages as books.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.functions import cleanup
from corpusflow.sources import web_pages
from corpusflow.sinks.versions import read_latest, write_version
from corpusflow.storage import new_table_path, read_table


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_pages")


def store_latest_pages(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Merge the fetch log into the page table at ``path``; returns its new version."""
    path = path or new_table_path(spark, "pages")
    fetches, known = fetch_log(spark, tables_dir), read_latest(spark, path)
    pages = web_pages.latest_pages(fetches) if known is None else web_pages.merge_latest_pages(known, fetches)
    return spark.read.parquet(write_version(pages, path))


def decode_page_bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_pages.decoded_pages(fetch_log(spark, tables_dir))


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``url, text`` of every current page."""
    return web_pages.page_text(web_pages.latest_pages(fetch_log(spark, tables_dir)))


def clean_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    text = extract_page_text(spark, tables_dir)
    return text.select("url", cleanup.clean_text("text").alias("content"))


def clean_page_text_portable(
    spark: SparkSession, tables_dir: str, charset: str = "windows-1252", keep_layout: bool = True
) -> DataFrame:
    text = extract_page_text(spark, tables_dir)
    return text.select("url", cleanup.clean_text_portable("text", charset, keep_layout).alias("content"))


def page_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per phrase of every page: how it is cut, marker-free, and judged."""
    text = extract_page_text(spark, tables_dir)
    return text.select("url", F.explode(cleanup.phrase_rows("text")).alias("r")).select(
        "url", "r.line_no", "r.phrase_no", "r.chunk", "r.n_fields", "r.label"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statement of what store_latest_pages returns.

STORE_LATEST_PAGES = """
  SELECT url, fetch_id, fetched_at, http_status, content_type, body FROM web_pages
  WHERE http_status = 200 AND body IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
